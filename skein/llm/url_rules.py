"""Allow or block pages by rules on their address.

A rule is a host and the start of a path, such as ``example.net/en/``, with
``*`` for any characters.  Each rule is filed under the rarest of its literal
tokens, counted over all addresses.  An address looks up its own tokens, and
only the rules found there run their regular expression.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile("[a-z0-9]+")
HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the path, in lower case, and the path; both empty without ``://``."""
    found = [F.coalesce(F.regexp_extract(url, HOST_AND_PATH, i), F.lit("")) for i in (1, 2)]
    return lower_ascii(found[0]), found[1]


def literal_tokens(rule: str) -> set[str]:
    """The tokens that every address under the rule holds: not those that may go on at the rule's end or at a ``*``."""
    rule = rule.lower()
    return {m[0] for m in TOKEN.finditer(rule) if rule[m.end() : m.end() + 1] not in ("", "*") and rule[max(0, m.start() - 1) : m.start()] != "*"}


def rule_pattern(rule: str) -> re.Pattern:
    """Matches host and path of the rule's host and its subdomains."""
    return re.compile(r"(?:[^/]*\.)?" + ".*".join(map(re.escape, rule.split("*"))), re.DOTALL)


def index_rules(rules: list[str], counts: dict[str, int]) -> dict[str, list[tuple[str, re.Pattern]]]:
    """Rules by their rarest literal token; those without any under the empty string."""
    index = defaultdict(list)
    for rule in rules:
        rarest = min(literal_tokens(rule), key=lambda t: (counts.get(t, 0), t), default="")
        index[rarest].append((rule, rule_pattern(rule)))
    return dict(index)


def token_counts(addresses: DataFrame, rules: list[str]) -> dict[str, int]:
    """How many ``host`` and ``path`` hold each token of the rules; no more entries than the rules have tokens."""
    tokens = sorted(set().union(*map(literal_tokens, rules)))
    if not tokens:
        return {}
    held = F.array_distinct(F.split(lower_ascii(F.concat("host", "path")), "[^a-z0-9]+"))
    wanted = addresses.sparkSession.createDataFrame([(t,) for t in tokens], "token string")
    found = addresses.select(F.explode(held).alias("token")).join(F.broadcast(wanted), "token")
    return {r["token"]: r["count"] for r in found.groupBy("token").count().collect()}


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` maps each rule to its verdict.  The longest rule that fits wins;
    of equally long ones, the first by code point.  Where none fits, which goes
    for a null address too, ``rule`` is null and the verdict ``default``.
    Other columns pass through; those named like the new ones are replaced.
    """
    host, path = host_and_path(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    counts = token_counts(pages.select("host", "path"), list(rules))

    @F.pandas_udf("string")
    def best_rule(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        index = index_rules(list(rules), counts)

        def best(address: str) -> str | None:
            candidates = (c for token in {"", *TOKEN.findall(address.lower())} for c in index.get(token, ()))
            return min((rule for rule, pattern in candidates if pattern.match(address)), key=lambda r: (-len(r), r), default=None)

        for hosts, paths in batches:
            yield pd.Series([best(h + p) for h, p in zip(hosts, paths, strict=True)], dtype=object)

    verdict = F.lit(default)
    for value in sorted(set(rules.values())):
        verdict = F.when(F.col("rule").isin([r for r, v in rules.items() if v == value]), value).otherwise(verdict)
    return pages.withColumn("rule", best_rule("host", "path")).withColumn("verdict", verdict)
