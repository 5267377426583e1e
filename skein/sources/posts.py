"""Ingest a Q&A site's post dump: one ``<row .../>`` XML element per line.

The dump arrives as raw text lines (``line_no``, ``line``).  Only lines that
start with ``<row`` once a byte-order mark and surrounding spaces and tabs are
removed are candidates; the prolog, the ``<posts>`` wrapper and blank lines
give nothing.  Each candidate is parsed once by Spark's built-in ``from_xml``
with every attribute read as text, and typed afterwards, so one bad value
nulls only its own column.  A candidate that is not one well-formed element
goes to the quarantine output with its line number.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.parsing import iso_utc_timestamp, strict_integer, with_computed
from skein.functions.text import tag_list
from skein.sources.raw import read_text_lines

# Typed post columns, in table order, with the XML attribute each comes from.
POST_FIELDS: list[tuple[str, str, str]] = [
    ("id", "Id", "bigint"),
    ("post_type_id", "PostTypeId", "int"),
    ("accepted_answer_id", "AcceptedAnswerId", "bigint"),
    ("parent_id", "ParentId", "bigint"),
    ("owner_user_id", "OwnerUserId", "bigint"),
    ("creation_date", "CreationDate", "timestamp"),
    ("last_activity_date", "LastActivityDate", "timestamp"),
    ("closed_date", "ClosedDate", "timestamp"),
    ("score", "Score", "int"),
    ("view_count", "ViewCount", "bigint"),
    ("answer_count", "AnswerCount", "int"),
    ("comment_count", "CommentCount", "int"),
    ("title", "Title", "string"),
    ("body", "Body", "string"),
    ("tags", "Tags", "array<string>"),
]
POST_COLUMNS = ["line_no"] + [name for name, _, _ in POST_FIELDS]
POST_SCHEMA = ", ".join(["line_no bigint", *(f"{name} {kind}" for name, _, kind in POST_FIELDS)])

CORRUPT = "_corrupt_record"
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    # Attribute values are kept exactly as decoded.
    "ignoreSurroundingSpaces": "false",
}
# The whole candidate must be a single <row> element: attributes, then either
# "/>" or ">" ... "</row>".  from_xml checks names, quoting and entities but
# stops reading after the first element, so trailing content is caught here.
SINGLE_ROW_RE = (
    r"(?s)^<row(?:\s+[^\s=<>/\"']+\s*=\s*(?:\"[^\"]*\"|'[^']*'))*\s*(?:/>|>.*</row\s*>)\z"
)


def candidate_text(line: Column) -> Column:
    """The line without a leading byte-order mark and surrounding blanks."""
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.regexp_replace(no_bom, r"^[ \t]+|[ \t]+$", "")


def _typed(name: str, attr: str, type_name: str) -> Column:
    raw = F.col("_" + attr)
    if type_name == "timestamp":
        value = iso_utc_timestamp(raw)
    elif type_name in ("int", "bigint"):
        value = strict_integer(raw, type_name)
    elif type_name == "array<string>":
        value = tag_list(raw)
    else:
        value = raw
    return value.alias(name)


def tag_posts(lines: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Every candidate line as a typed post plus ``reason``: NULL for a good line.

    ``columns`` narrows the parse to the post columns a caller needs; the
    XML is still validated in full, so the verdict is the same either way.
    ``line_no`` is always kept.  One parse serves both the rows and the
    quarantine.
    """
    wanted = set(POST_COLUMNS if columns is None else columns)
    fields = [f for f in POST_FIELDS if f[0] in wanted]
    schema = T.StructType(
        [T.StructField("_" + attr, T.StringType()) for _, attr, _ in fields]
        + [T.StructField(CORRUPT, T.StringType())]
    )
    # Computed through a generator, so each filter below reads the value instead of working it out again.
    stripped = with_computed(lines.select("line_no", "line"), text=candidate_text(F.col("line"))).drop("line")
    candidates = stripped.where(F.col("text").startswith("<row"))
    parsed = candidates.select(
        "line_no",
        F.col("text").rlike(SINGLE_ROW_RE).alias("_single"),
        F.inline(F.array(F.from_xml(F.col("text"), schema, XML_OPTIONS))),
    )
    reason = (
        F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed XML"))
        .when(~F.col("_single"), F.lit("not a single row element"))
    )
    return parsed.select("line_no", *[_typed(*f) for f in fields], reason.alias("reason"))


def parse_posts(lines: DataFrame, columns: Iterable[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse raw dump lines into ``(posts, quarantine)``."""
    tagged = tag_posts(lines, columns)
    good = F.col("reason").isNull()
    return tagged.where(good).drop("reason"), tagged.where(~good).select("line_no", "reason")


def posts(lines: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """The typed posts of a dump, one row per well-formed post line."""
    return parse_posts(lines, columns)[0]


def questions(posts_df: DataFrame) -> DataFrame:
    """Posts of type 1, the questions."""
    return posts_df.where(F.col("post_type_id") == 1)


def read_posts(spark, path: str, columns: Iterable[str] | None = None) -> DataFrame:
    """The typed posts of XML dump files at ``path`` (one ``<row/>`` per line)."""
    return parse_posts(read_text_lines(spark, path), columns)[0]
