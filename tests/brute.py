"""Plain-Python versions of the parsers and questions, used to check the Spark jobs.

They load whole tables into memory and loop row by row: exactly the design
the library avoids, and the simplest thing to trust on small data.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import regex

INT = re.compile(r"^[+-]?[0-9]+\Z")
NUM0 = re.compile(r"^([+-]?[0-9]+)(\.0+)?\Z")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\Z")
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?\Z")
EPOCH = dt.datetime(1970, 1, 1)


def to_int(v, bits):
    if v is None or not INT.match(v):
        return None
    x = int(v)
    return x if -(1 << (bits - 1)) <= x < (1 << (bits - 1)) else None


def zero_fraction_int(v, bits=32):
    m = NUM0.match(v) if v is not None else None
    return to_int(m.group(1), bits) if m else None


def to_ts(v):
    m = ISO.match(v) if v is not None else None
    if not m:
        return None
    frac = m.group(7) or ""
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        return dt.datetime(*map(int, m.groups()[:6]), micros)
    except ValueError:
        return None


def millis(ts):
    return (ts - EPOCH) // dt.timedelta(milliseconds=1)


def read_rows(path):
    return pq.read_table(path).to_pylist()


# ---------------------------------------------------------------- parsers

POST_FIELDS = [
    ("id", "Id", 64), ("post_type_id", "PostTypeId", 32), ("accepted_answer_id", "AcceptedAnswerId", 64),
    ("parent_id", "ParentId", 64), ("owner_user_id", "OwnerUserId", 64), ("creation_date", "CreationDate", "ts"),
    ("last_activity_date", "LastActivityDate", "ts"), ("closed_date", "ClosedDate", "ts"), ("score", "Score", 32),
    ("view_count", "ViewCount", 64), ("answer_count", "AnswerCount", 32), ("comment_count", "CommentCount", 32),
    ("title", "Title", "s"), ("body", "Body", "s"), ("tags", "Tags", "tags"),
]


def parse_posts(rows):
    posts, bad = [], []
    for r in rows:
        text = r["line"]
        if text.startswith("\ufeff"):  # byte-order mark
            text = text[1:]
        text = text.strip(" \t")
        if not text.startswith("<row"):
            continue
        try:
            el = ET.fromstring(text)
        except ET.ParseError:
            bad.append(r["line_no"])
            continue
        rec = {"line_no": r["line_no"]}
        for name, attr, kind in POST_FIELDS:
            v = el.attrib.get(attr)
            if kind == "s":
                rec[name] = v
            elif kind == "ts":
                rec[name] = to_ts(v)
            elif kind == "tags":
                rec[name] = None if v is None else re.findall(r"[^<>| ]+", v)
            else:
                rec[name] = to_int(v, kind)
        posts.append(rec)
    return posts, bad


def csv_split(line):
    return next(csv.reader([line])) if line else [""]


def parse_passengers(rows):
    out, bad = [], []
    for r in rows:
        f = csv_split(r["line"])
        pid = to_int(f[0], 64)
        if len(f) < 11 or pid is None:
            bad.append(r["line_no"])
            continue

        def tx(i):
            return None if f[i] in ("", "NA") else f[i]

        out.append(dict(
            line_no=r["line_no"], passenger_id=pid, pclass=tx(1), survived=zero_fraction_int(f[2]), name=tx(3),
            age=float(f[4]) if DEC.match(f[4]) else None, embarked=tx(5), home_dest=tx(6), room=tx(7),
            ticket=tx(8), boat=tx(9), sex=tx(10),
        ))
    return out, bad


def parse_medals(rows):
    out, bad = [], []
    for r in rows:
        f = csv_split(r["line"])
        if len(f) < 10:
            bad.append(r["line_no"])
            continue

        def tx(i):
            return None if f[i] == "" else f[i]

        out.append(dict(
            line_no=r["line_no"], athlete=tx(0), age=zero_fraction_int(f[1]), country=tx(2),
            year=zero_fraction_int(f[3]), closing_date=tx(4), sport=tx(5), gold=zero_fraction_int(f[6]),
            silver=zero_fraction_int(f[7]), bronze=zero_fraction_int(f[8]), total=zero_fraction_int(f[9]),
        ))
    return out, bad


def _reject_constant(name):
    raise ValueError(name)


def _json_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v if -(1 << 63) <= v < (1 << 63) else None
    if isinstance(v, str):
        return to_int(v, 64)
    return None


def parse_tweets(rows):
    out, bad = [], []
    for r in rows:
        body = r["body"]
        if re.match(r"^\s*$", body):
            continue
        try:
            doc = json.loads(body, parse_constant=_reject_constant)
            if not isinstance(doc, dict):
                raise ValueError("not an object")
        except ValueError:
            bad.append(r["seq"])
            continue
        ms = _json_int(doc.get("timestamp_ms"))
        text = doc.get("text")
        out.append(dict(
            seq=r["seq"], arrived_at=r["arrived_at"].replace(tzinfo=None), id=_json_int(doc.get("id")),
            event_time=None if ms is None else EPOCH + dt.timedelta(milliseconds=ms),
            text=text if text is None or isinstance(text, str) else json.dumps(text),
        ))
    return out, bad


# ---------------------------------------------------------------- posts


def _q(posts):
    return [p for p in posts if p["post_type_id"] == 1]


def _month(ts):
    return ts.strftime("%Y-%m")


def _nulls_last_desc(v):
    return (v is None, -(v or 0))


def _nulls_last_asc(v):
    return (v is None, v or 0)


def similarity(one, other):
    return len(one & other) / len(one | other)


def duplicate_answers(titles, threshold=0.5):
    """Of ``(id, title)`` pairs, those with an alike earlier title: the first of the most similar ones."""
    sets = sorted((i, frozenset(re.findall(r"\w+", t.lower()))) for i, t in titles if t is not None)
    found = []
    for n, (i, one) in enumerate(sets):
        best = max(((similarity(one, other), -j) for j, other in sets[:n] if one and other), default=(0, 0))
        if best[0] >= threshold:
            found.append((i, -best[1], best[0]))
    return found


def index_answers(questions):
    """Of ``(id, title, body)`` triples, the Okapi weight of every word of every question."""
    texts = {}
    for i, title, body in questions:
        plain = re.sub(r"&[A-Za-z0-9#]+;", " ", re.sub(r"<[^<>]+>", " ", body or ""))
        if found := re.findall(r"\w+", f"{title or ''} {plain}".lower()):
            texts[i] = Counter(found)
    uses = Counter(w for t in texts.values() for w in t)
    mean = sum(t.total() for t in texts.values()) / max(1, len(texts))
    return [
        (w, i, n, math.log(1 + (len(texts) - uses[w] + 0.5) / (uses[w] + 0.5)) * 2.2 * n / (n + 0.3 + 0.9 * t.total() / mean))
        for i, t in texts.items()
        for w, n in t.items()
    ]


def exact_influence(votes, passed_on=0.85):
    """The solution of the linear equations, from ``{(voter, member): votes}``."""
    people = sorted({p for pair in votes for p in pair})
    at = {p: i for i, p in enumerate(people)}
    given = np.zeros((len(people), len(people)))
    for (voter, member), n in votes.items():
        given[at[member], at[voter]] = n
    cast = given.sum(axis=0)
    given = np.where(cast > 0, given / np.where(cast > 0, cast, 1), 1 / len(people))
    solved = np.linalg.solve(np.eye(len(people)) - passed_on * given, np.full(len(people), (1 - passed_on) / len(people)))
    return {p: (int(sum(n for (_, m), n in votes.items() if m == p)), solved[at[p]]) for p in people}


def current_post_answers(posts):
    """Answers to the questions about the latest version of every post."""
    a, q = {}, {p["id"]: p for p in _q(posts)}
    replies = [p for p in posts if p["post_type_id"] == 2]
    of = defaultdict(list)
    for p in replies:
        of[p["parent_id"]].append(p)
    a["orphaned_answers"] = [(p["id"], p["parent_id"]) for p in replies if p["parent_id"] not in q]
    a["question_threads"] = []
    for p in q.values():
        order = sorted(of[p["id"]], key=lambda r: (r["id"] != p["accepted_answer_id"], r["score"] is None, -(r["score"] or 0), r["id"]))
        shown = [tuple(r[c] for c in ("id", "owner_user_id", "creation_date", "score", "body")) + (r["id"] == p["accepted_answer_id"],) for r in order]
        a["question_threads"].append((p["id"], p["creation_date"], p["title"], p["tags"], p["body"], shown))
    uses, pairs, experts = Counter(), Counter(), defaultdict(lambda: [0, 0, 0])
    for p in q.values():
        tags = sorted(set(p["tags"] or []))
        uses.update(tags)
        pairs.update((x, y) for i, x in enumerate(tags) for y in tags[i + 1 :])
        for r in of[p["id"]]:
            for tag in tags if r["owner_user_id"] is not None else []:
                e = experts[tag, r["owner_user_id"]]
                e[0] += r["id"] == p["accepted_answer_id"]
                e[1] += 1
                e[2] += r["score"] or 0
    a["related_tags"] = [(x, y, n, n / (uses[x] + uses[y] - n)) for (x, y), n in pairs.items()]
    a["tag_experts"] = []
    for tag in {t for t, _ in experts}:
        order = sorted((-e[0], -e[2], -e[1], owner) for (t, owner), e in experts.items() if t == tag)
        a["tag_experts"] += [(tag, rank, owner, -acc, -n, -score) for rank, (acc, score, n, owner) in enumerate(order[:10], 1)]
    a["duplicate_questions"] = duplicate_answers([(p["id"], p["title"]) for p in q.values()])
    a["question_search_index"] = index_answers([(p["id"], p["title"], p["body"]) for p in q.values()])
    months = defaultdict(set)
    for p in posts:
        if p["owner_user_id"] is not None and p["creation_date"] is not None:
            months[p["owner_user_id"]].add((p["creation_date"].year, p["creation_date"].month))
    active = Counter((min(m), 12 * (y - min(m)[0]) + n - min(m)[1]) for m in months.values() for y, n in m)
    a["contributor_retention"] = [("%04d-%02d" % c, since, active[c, 0], n, n / active[c, 0]) for (c, since), n in active.items()]
    return a


def post_answers(posts):
    q = _q(posts)
    a = {}
    a["question_count"] = [(len(q),)]
    a["question_ids"] = [(p["id"],) for p in q]
    a["questions_per_month"] = list(Counter(_month(p["creation_date"]) for p in q if p["creation_date"]).items())

    def title_has(words):
        return [(sum(1 for p in q if p["title"] is not None and any(w in p["title"].lower() for w in words)),)]

    a["title_keyword_count"] = title_has(["hadoop"])
    a["title_topic_count"] = title_has(["data", "science", "nosql", "hadoop", "spark"])
    top = sorted(q, key=lambda p: (-(p["score"] or 0), *_nulls_last_asc(p["id"]), p["line_no"]))[:10]
    a["top_questions_by_score"] = [(i + 1, p["id"], p["score"] or 0, p["title"]) for i, p in enumerate(top)]
    exact = [p for p in q if p["tags"] and set(p["tags"]) & {"hadoop", "spark"}]
    tv = sorted(exact, key=lambda p: (*_nulls_last_desc(p["view_count"]), *_nulls_last_desc(p["score"]),
                                      *_nulls_last_asc(p["id"]), p["line_no"]))[:10]
    a["top_viewed_questions"] = [(i + 1, p["id"], p["view_count"], p["score"], p["title"]) for i, p in enumerate(tv)]
    tt = sorted(exact, key=lambda p: (*_nulls_last_desc(p["score"]), *_nulls_last_asc(p["id"]), p["line_no"]))[:10]
    a["top_tagged_questions"] = [(i + 1, p["id"], p["score"], p["title"]) for i, p in enumerate(tt)]
    a["unanswered_count"] = [(sum(1 for p in q if not p["answer_count"]),)]
    a["well_answered_count"] = [(sum(1 for p in q if (p["answer_count"] or 0) > 2),)]

    def whole_days(p):
        d = millis(p["last_activity_date"]) - millis(p["creation_date"])
        return abs(d) // 86_400_000 * (1 if d >= 0 else -1)

    a["long_lived_count"] = [(sum(1 for p in q if p["creation_date"] and p["last_activity_date"] and whole_days(p) > 180),)]
    lo, hi = dt.datetime(2016, 9, 1), dt.datetime(2017, 3, 1)
    a["recently_active_count"] = [(sum(1 for p in q if p["last_activity_date"] and lo <= p["last_activity_date"] <= hi),)]
    a["closed_per_month"] = list(Counter(_month(p["closed_date"]) for p in q if p["closed_date"]).items())
    a["closed_per_tag_month"] = [
        (t, m, n) for (t, m), n in Counter(
            (t, _month(p["closed_date"])) for p in q if p["closed_date"] for t in (p["tags"] or [])
        ).items()
    ]
    a["tag_counts"] = sorted(Counter(t for p in q for t in (p["tags"] or [])).items(), key=lambda kv: kv[0].encode("utf-8"))
    sub = [p for p in q if any(("hadoop" in t or "spark" in t) for t in (p["tags"] or []))]
    sub.sort(key=lambda p: (*_nulls_last_desc(p["score"]), *_nulls_last_asc(p["id"]), p["line_no"]))
    a["tagged_questions_by_score"] = [
        (p["line_no"], i + 1, p["id"], p["score"], p["title"], p["tags"]) for i, p in enumerate(sub)
    ]
    s, e = dt.datetime(2015, 1, 1), dt.datetime(2015, 1, 31)
    a["tagged_questions_in_range"] = [
        (p["line_no"], p["id"], p["creation_date"], p["tags"]) for p in q
        if p["creation_date"] and s < p["creation_date"] < e
        and any(any(w in t.lower() for w in ("bigdata", "hadoop", "spark")) for t in (p["tags"] or []))
    ]
    y0, y1 = dt.datetime(2015, 1, 1), dt.datetime(2016, 1, 1)
    a["tagged_count_in_year"] = [(sum(
        1 for p in q if p["creation_date"] and y0 <= p["creation_date"] < y1
        and set(p["tags"] or []) & {"nosql", "bigdata"}
    ),)]
    by_id = defaultdict(list)
    for p in posts:
        if p["id"] is not None and p["creation_date"] is not None:
            by_id[p["id"]].append(millis(p["creation_date"]))
    pairs = []  # (asking post, gap ms)
    for p in posts:
        if p["accepted_answer_id"] is not None and p["creation_date"] is not None:
            for ams in by_id.get(p["accepted_answer_id"], []):
                pairs.append((p, ams - millis(p["creation_date"])))
    a["avg_hours_to_accepted_answer"] = [
        (len(pairs), sum(g for _, g in pairs) / len(pairs) / 3_600_000 if pairs else None)
    ]
    groups = defaultdict(list)
    for p, g in pairs:
        groups[_month(p["creation_date"])].append(g)
    a["avg_hours_to_accepted_answer_by_month"] = [(m, len(v), sum(v) / len(v) / 3_600_000) for m, v in groups.items()]
    groups = defaultdict(list)
    for p, g in pairs:
        for t in p["tags"] or []:
            groups[t].append(g)
    a["avg_hours_to_accepted_answer_by_tag"] = [(t, len(v), sum(v) / len(v) / 3_600_000) for t, v in groups.items()]
    a["questions_per_month_by_tag"] = [
        (t, m, n) for (t, m), n in Counter(
            (t, _month(p["creation_date"])) for p in q if p["creation_date"] for t in (p["tags"] or [])
        ).items()
    ]
    qs, un = Counter(), Counter()
    for p in q:
        for t in p["tags"] or []:
            qs[t] += 1
            un[t] += not p["answer_count"]
    a["unanswered_by_tag"] = [(t, qs[t], un[t]) for t in qs]
    ids = {p["id"] for p in posts if p["id"] is not None}
    a["dangling_accepted_answers"] = [
        (p["line_no"], p["id"], p["accepted_answer_id"]) for p in q
        if p["accepted_answer_id"] is not None and p["accepted_answer_id"] not in ids
    ]
    present = Counter(p["parent_id"] for p in posts if p["post_type_id"] == 2 and p["parent_id"] is not None)
    a["answer_count_mismatches"] = [
        (p["line_no"], p["id"], p["answer_count"], present[p["id"]]) for p in q
        if p["id"] is not None and (p["answer_count"] is None or p["answer_count"] != present[p["id"]])
    ]
    latest = {}
    for p in posts:
        if p["id"] is None:
            continue
        key = (p["last_activity_date"] is not None, p["last_activity_date"] or EPOCH, p["line_no"])
        if p["id"] not in latest or key > latest[p["id"]][0]:
            latest[p["id"]] = (key, p)
    a["upsert_posts"] = [tuple(p.values()) for _, p in latest.values()]
    a |= current_post_answers([p for _, p in latest.values()])
    owners = defaultdict(lambda: [0, 0, 0])
    for p in posts:
        o = owners[p["owner_user_id"]]
        o[0] += 1
        o[1] += p["post_type_id"] == 1
        o[2] += p["post_type_id"] == 2
    a["posts_per_owner"] = [(k, n, q, an, n / len(posts)) for k, (n, q, an) in owners.items()]
    return a


# ---------------------------------------------------------------- passengers


def passenger_answers(ps):
    a = {}

    def mean(vals):
        vals = [v for v in vals if v is not None]
        return sum(vals) / len(vals) if vals else None

    a["avg_age_by_survival"] = [(s, mean(p["age"] for p in ps if p["survived"] == s)) for s in (0, 1)]

    def band(age):
        if age is not None and age <= 20:
            return 1
        if age is not None and age <= 50:
            return 2
        return 3

    def bands(rows):
        c = Counter((p["sex"], band(p["age"])) for p in rows)
        return [(s, b, c[(s, b)]) for s in ("male", "female") for b in (1, 2, 3)]

    a["sex_age_bands"] = bands(ps)
    a["survivor_sex_age_bands"] = bands([p for p in ps if p["survived"] == 1])
    emb = Counter(p["embarked"] for p in ps)
    a["embarkation_counts"] = sorted(emb.items(), key=lambda kv: (kv[1], kv[0] is not None, kv[0] or ""))
    a["survivors_by_class"] = list(Counter(p["pclass"] for p in ps if p["survived"] == 1).items())

    def young(rows):
        return [(sum(1 for p in rows if p["survived"] == 1 and p["pclass"] == "2nd" and p["age"] is not None and p["age"] < 30),)]

    a["young_survivor_count"] = young(ps)
    a["young_male_survivor_count"] = young([p for p in ps if p["sex"] == "male"])
    tot, sur = Counter(), Counter()
    for p in ps:
        if p["survived"] is not None:
            tot[(p["pclass"], p["sex"])] += 1
            sur[(p["pclass"], p["sex"])] += p["survived"] == 1
    a["survival_rate_by_class_sex"] = [(c, s, n, sur[(c, s)], sur[(c, s)] / n) for (c, s), n in tot.items()]
    return a


# ---------------------------------------------------------------- medals


def _sum_or_none(vals):
    vals = [v for v in vals if v is not None]
    return sum(vals) if vals else None


def _str_key(v):
    return (v is None, (v or "").encode("utf-8"))


def identities(ms):
    """Medal rows with the first birth year of the person they belong to."""
    def trim(v):
        return None if v is None else v.strip(" ")

    rows = [(m["line_no"], trim(m["athlete"]), trim(m["country"]), None if None in (m["year"], m["age"]) else m["year"] - m["age"]) for m in ms]
    years, found = defaultdict(set), []
    for _, athlete, country, year in rows:
        years[athlete, country].add(year)
    for line_no, athlete, country, year in rows:
        while year is not None and year - 1 in years[athlete, country]:
            year -= 1
        found.append((line_no, athlete, country, None if None in (athlete, country) else year))
    return found


def medal_answers(ms):
    a = {"athlete_identities": identities(ms)}
    a["entries_per_year"] = list(Counter(m["year"] for m in ms).items())
    ath = defaultdict(set)
    for m in ms:
        ath[m["year"]]
        if m["athlete"] is not None:
            ath[m["year"]].add(m["athlete"])
    a["athletes_per_year"] = [(y, len(s)) for y, s in ath.items()]
    cy = defaultdict(list)
    for m in ms:
        cy[(m["country"], m["year"])].append(m["total"])
    table = [(c, y, _sum_or_none(v)) for (c, y), v in cy.items()]
    a["medal_table"] = sorted(table, key=lambda r: (_nulls_last_asc(r[1]), _nulls_last_desc(r[2]), _str_key(r[0])))
    a["medal_table_ascending"] = sorted(table, key=lambda r: (_nulls_last_asc(r[2]), _nulls_last_asc(r[1]), _str_key(r[0])))
    by_ath = defaultdict(list)
    for m in ms:
        by_ath[m["athlete"]].append(m)
    totals = [(k, _sum_or_none(r["total"] for r in v)) for k, v in by_ath.items()]
    a["athlete_medal_totals"] = sorted(totals, key=lambda r: (_nulls_last_desc(r[1]), _str_key(r[0])))
    golds = [(k, _sum_or_none(r["gold"] for r in v) or 0) for k, v in by_ath.items() if k is not None]
    golds.sort(key=lambda r: (-r[1], r[0].encode("utf-8")))
    a["top_gold_athletes"] = [(i + 1, k, g) for i, (k, g) in enumerate(golds[:10])]
    yg = [m for m in ms if m["age"] is not None and m["age"] < 20 and (m["gold"] or 0) > 0]
    a["young_gold_count"] = [(len(yg),)]
    a["young_gold_athlete_count"] = [(len({m["athlete"] for m in yg if m["athlete"] is not None}),)]
    cols = ["line_no", "athlete", "age", "country", "year", "sport", "gold", "silver", "bronze", "total"]
    ages = [m["age"] for m in ms if m["age"] is not None and m["age"] > 0]
    low = min(ages) if ages else None
    a["gold_at_minimum_age"] = [
        tuple(m[c] for c in cols) for m in ms if low is not None and m["age"] == low and (m["gold"] or 0) > 0
    ]
    g = [m for m in ms if (m["gold"] or 0) > 0 and (m["age"] or 0) > 0 and m["sport"] is not None and m["year"] is not None]
    youngest = {}
    for m in g:
        k = (m["sport"], m["year"])
        youngest[k] = min(youngest.get(k, m["age"]), m["age"])
    a["youngest_gold_per_sport_year"] = [
        (m["line_no"], m["sport"], m["year"], m["athlete"], m["age"], m["country"], m["gold"])
        for m in g if m["age"] == youngest[(m["sport"], m["year"])]
    ]
    e3 = Counter((m["country"], m["year"], m["sport"]) for m in ms)
    a["entries_by_country_year_sport"] = sorted(
        [(c, y, s, n) for (c, y, s), n in e3.items()],
        key=lambda r: (_nulls_last_asc(r[1]), -r[3], _str_key(r[0]), _str_key(r[2])),
    )
    med = defaultdict(set)
    for m in ms:
        if (m["total"] or 0) > 0:
            med[(m["country"], m["year"], m["sport"])]
            if m["athlete"] is not None:
                med[(m["country"], m["year"], m["sport"])].add(m["athlete"])
    a["medallists_by_country_year_sport"] = [(*k, len(v)) for k, v in med.items()]
    es = Counter(m["sport"] for m in ms)
    a["entries_per_sport"] = sorted(es.items(), key=lambda kv: (-kv[1], _str_key(kv[0])))
    mps = defaultdict(set)
    for m in ms:
        if (m["total"] or 0) > 0:
            mps[m["sport"]]
            if m["athlete"] is not None:
                mps[m["sport"]].add(m["athlete"])
    a["medallists_per_sport"] = sorted([(k, len(v)) for k, v in mps.items()], key=lambda kv: (-kv[1], _str_key(kv[0])))
    cr = defaultdict(list)
    for m in ms:
        if m["sport"] == "Wrestling" and m["year"] == 2012:
            cr[m["country"]].append(m["total"])
    ranking = sorted([(c, _sum_or_none(v)) for c, v in cr.items()], key=lambda r: (_nulls_last_desc(r[1]), _str_key(r[0])))
    a["country_ranking"] = ranking
    best = max((r[1] for r in ranking if r[1] is not None), default=None)
    a["leading_country"] = [r for r in ranking if best is not None and r[1] == best]
    career = defaultdict(list)
    for m in ms:
        if m["athlete"] is not None:
            career[m["athlete"]].append(m)
    a["athlete_career_totals"] = [
        (k, len({r["year"] for r in v if r["year"] is not None}),
         *[_sum_or_none(r[c] for r in v) or 0 for c in ("gold", "silver", "bronze", "total")])
        for k, v in career.items()
    ]
    ev = defaultdict(int)
    for m in ms:
        if m["sport"] is not None and m["year"] is not None and m["country"] is not None:
            ev[(m["sport"], m["year"], m["country"])] += m["total"] or 0
    rows = []
    for (s, y, c), n in ev.items():
        better = sum(1 for (s2, y2, _), n2 in ev.items() if s2 == s and y2 == y and n2 > n)
        rows.append((s, y, c, n, better + 1))
    a["country_ranking_all_events"] = rows
    return a


# ---------------------------------------------------------------- feed

TRACKED = ("hadoop", "big data", "apache spark", "apache flink", "data science", "analytics")
WORD = regex.compile(r"[\p{L}\p{N}_]+")
BODY = regex.compile(r"^[\p{L}\p{N}_]*")


def _phrases_of(text):
    ws = set(WORD.findall(text.lower()))
    return [p for p in TRACKED if all(w in ws for w in p.split())]


def _occurrences(msgs):
    return [
        (m["seq"], i, m["id"], m["event_time"], piece)
        for m in msgs if m["text"] is not None
        for i, piece in enumerate(m["text"].split(" ")) if piece.startswith("#")
    ]


def _windows(t):
    step = dt.timedelta(seconds=30)
    base = EPOCH + ((t - EPOCH) // step) * step
    return [base - k * step for k in range(4)]


def _window_counts(pairs):
    c = Counter()
    for t, key in pairs:
        if t is None:
            continue
        for s in _windows(t):
            c[(s, key)] += 1
    return [(s, s + dt.timedelta(seconds=120), key, n) for (s, key), n in c.items()]


def _top(counts, k=10):
    by_w = defaultdict(list)
    for s, e, h, n in counts:
        by_w[s].append((s, e, h, n))
    out = []
    for rows in by_w.values():
        rows.sort(key=lambda r: (-r[3], r[2].encode("utf-8")))
        out += [(s, e, i + 1, h, n) for i, (s, e, h, n) in enumerate(rows[:k])]
    return out


def feed_answers(msgs):
    a = {}
    a["tracked_messages"] = [
        (m["seq"], m["id"], m["event_time"], m["text"]) for m in msgs if m["text"] is not None and _phrases_of(m["text"])
    ]
    occ = _occurrences(msgs)
    a["extract_hashtags"] = occ
    counts = _window_counts((o[3], o[4]) for o in occ)
    a["hashtag_window_counts"] = counts
    a["top_hashtags_per_window"] = _top(counts)
    tracked = {m["seq"] for m in msgs if m["text"] is not None and _phrases_of(m["text"])}
    a["trending_tracked_hashtags"] = _top(_window_counts((o[3], o[4]) for o in occ if o[0] in tracked))
    arrival = {m["seq"]: m["arrived_at"] for m in msgs}
    a["trending_hashtags_by_arrival"] = _top(_window_counts((arrival[o[0]], o[4]) for o in occ))
    a["hashtag_totals"] = list(Counter(o[4] for o in occ).items())
    a["tracked_phrase_window_counts"] = _window_counts(
        (m["event_time"], p) for m in msgs if m["text"] is not None for p in _phrases_of(m["text"])
    )
    first = {}
    for m in msgs:
        if m["id"] is not None and (m["id"] not in first or m["seq"] < first[m["id"]]["seq"]):
            first[m["id"]] = m
    a["trending_hashtags_deduplicated"] = _top(_window_counts((o[3], o[4]) for o in _occurrences(first.values())))
    tags = ((o[3], BODY.match(o[4][1:]).group(0).lower()) for o in occ)
    a["normalized_hashtag_window_counts"] = _window_counts((t, g) for t, g in tags if g)
    by_id = defaultdict(list)
    for m in msgs:
        if m["id"] is not None:
            by_id[m["id"]].append(m)
    hours = defaultdict(list)
    for m in msgs:
        if m["event_time"] is not None:
            hours[m["event_time"].replace(minute=0, second=0, microsecond=0)].append(
                millis(m["arrived_at"]) - millis(m["event_time"])
            )
    a["feed_lateness_by_hour"] = [
        (h, len(d), sum(x > 120_000 for x in d), max(d), sum(x > 120_000 for x in d) / len(d)) for h, d in hours.items()
    ]
    by_tag = defaultdict(dict)
    for s_, e_, h, n in counts:
        by_tag[h][s_] = (e_, n)
    bursts = []
    feed_start = min((s_ for series in by_tag.values() for s_ in series), default=None)
    for h, series in by_tag.items():
        for s_, (e_, n) in series.items():
            # The 120 windows that ended before this one began.
            earlier = [s_ - dt.timedelta(seconds=120 + 30 * i) for i in range(120)]
            if earlier[-1] < feed_start:
                continue
            prior = sum(series[t][1] for t in earlier if t in series)
            base = prior / 120
            if n >= 5 and n >= 3 * base:
                bursts.append((s_, e_, h, n, base))
    a["hashtag_bursts"] = bursts
    a["repeated_deliveries"] = []
    for i, v in by_id.items():
        if len(v) > 1:
            f, last = min(v, key=lambda m: m["seq"]), max(v, key=lambda m: m["seq"])
            a["repeated_deliveries"].append(
                (i, len(v), f["seq"], last["seq"], millis(last["arrived_at"]) - millis(f["arrived_at"]))
            )
    return a
