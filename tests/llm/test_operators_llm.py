"""The training-data operators on small rows, against plain computations."""

import hashlib
import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from skein.llm import caps, id_files, jaccard, language, mixing, packing, permutation, shards, url_rules, warc
from skein.llm.components import components
from skein.llm.tokens import tokenizer_file

WORD_BPE, BYTE_BPE, PIECES = map(tokenizer_file, ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, lang string, source string, copies string, offset string"
LONG = " ".join(f"word{i}" for i in range(3000))
# A null in every column, empty and very long texts, a repeated row, and columns named like new ones.
ODD = [
    (1, "one two three four five six", "en", "b", "x", "y"),
    (2, "one two three four five six", None, "a", None, None),
    (2, "one two three four five six", None, "a", None, None),
    (3, None, "en", None, None, None),
    (4, "", "en", "a", None, None),
    (5, LONG, "en", "b", None, None),
    (6, LONG + " more", "fr", "b", None, None),
    (7, "ONE two", None, None, None, None),
]


@pytest.fixture(params=[ODD, []], ids=["odd", "empty"])
def docs(spark, request):
    return spark.createDataFrame(request.param, SCHEMA)


def test_packing(docs):
    rows = packing.pack(packing.token_pieces(docs, WORD_BPE, capacity=64), capacity=64).collect()
    plain, places = Tokenizer.from_file(WORD_BPE), {}
    whole = {}
    for r in rows:
        whole.setdefault(r.doc_id, set()).add((r.start, r.ids))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc in docs.collect():
        ids = np.array([*plain.encode(doc.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(i for _, i in sorted(whole[doc.doc_id])) == ids
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= math.ceil(sum(r.length for r in rows) / 64) + 1


def test_packing_merges_the_rest_of_many_tasks(spark):
    items = spark.range(1000).select("id", (F.col("id") % 37 + 1).alias("length")).repartition(50)
    rows = packing.pack(items, capacity=100, task_items=40).collect()
    assert len(rows) == 1000
    # Each task first sees 20 pieces only, and a bin once filled above half cannot join another such bin.
    assert len({r.sequence_id for r in rows}) <= 1.05 * math.ceil(sum(r.length for r in rows) / 100)


@pytest.mark.parametrize("width", [1, 3, 8, 13, 16, 17, 31, 32])
def test_bits_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1001).astype(np.uint32)
    packed = id_files.pack_bits(ids, width)
    assert len(packed) == math.ceil(1001 * width / 8)
    assert (id_files.unpack_bits(packed, 1001, width) == ids).all()


def test_id_files(docs):
    manifest = id_files.write_ids(docs, BYTE_BPE)
    found = sorted((r.doc_id, r.start, r.ids) for r in id_files.read_ids(manifest).collect())
    plain = Tokenizer.from_file(BYTE_BPE)
    start = 0
    for (doc_id, at, ids), doc in zip(found, sorted(docs.collect(), key=lambda d: d.doc_id), strict=True):
        assert (doc_id, at) == (doc.doc_id, start)
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(doc.text or "", add_special_tokens=False).ids, 0]
        start += len(ids) // 4


def test_shards(docs):
    rows = shards.shard(docs.withColumn("length", F.length("text")), ["length"], 3).collect()
    assert sorted(r.size for r in rows) == sorted(len((d.text or "").encode()) + 8 for d in docs.collect())
    for s in range(3):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))


def test_shards_are_even_with_a_hot_text(spark):
    text = F.when(F.col("id") % 3 == 0, "the same text everywhere").otherwise(F.concat(F.lit("text "), F.sha2(F.col("id").cast("string"), 256)))
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text")).withColumn("length", F.length("text"))
    sizes = [r["sum(size)"] for r in shards.shard(docs, ["length"], 7).groupBy("shard").sum("size").collect()]
    assert len(sizes) == 7 and max(sizes) < 1.02 * min(sizes)


def test_mixing(spark, docs):
    key = mixing.sampling_key(F.col("doc_id"), mixing.letter_share(F.col("text")))
    rows = docs.withColumn("size", mixing.word_count(F.col("text"))).withColumn("key", key)
    found = mixing.apply_mix(rows, mixing.plan_mix(rows)).collect()
    assert len(found) == docs.count()
    assert all(0 <= r.copies <= 2 for r in found)


def test_mixing_meets_targets(spark):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "a").when(F.col("id") % 2 == 0, "b").alias("source"), (F.col("id") % 50 + 1).alias("size"))
    rows = rows.withColumn("key", mixing.sampling_key(F.col("doc_id"), F.lit(1)))
    found = mixing.apply_mix(rows, mixing.plan_mix(rows)).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    assert sum(r.target for r in found) == pytest.approx(1.5 * sum(r["size"] for r in found))
    assert all(abs(r.taken - r.target) <= 25 for r in found)


def test_url_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/a*z/": "block"}
    urls = ["http://x.net/", "http://X.Example.NET/en/1", "https://net/q?x", "http://net", "http://anet/", "x.net/", None, "http://o.org/abcz/1", "http://o.org/abc", "http://example.net/EN/"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    expected = ["net/", "example.net/en/", "net/", None, None, None, None, "org/a*z/", None, "net/"]
    assert [found[i] for i in range(len(urls))] == [(r, rules.get(r, "allow")) for r in expected]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_language(spark):
    english, french = "the house and the garden of the old man", "la maison et le jardin du vieux monsieur"
    taught = spark.createDataFrame([(i, f"{t} {i}", lang) for i in range(40) for t, lang in ((english, "en"), (french, "fr"))], "doc_id long, text string, lang string")
    model = language.fit_languages(taught, PIECES, sample=100)
    asked = spark.createDataFrame([("the old garden",), ("le vieux jardin",), (None,), ("",), ("12 !?",), ("x" * 100_000,)], "text string")
    found = [r.f for r in asked.select(language.language_of(model)("text").alias("f")).collect()]
    assert [f.lang for f in found][:5] == ["en", "fr", "und", "und", "und"]
    assert all(0 <= f.score <= 1 for f in found)
    assert language.fit_languages(taught.limit(0), PIECES) == {}


def test_pipeline_drops_languages_that_no_label_teaches(spark):
    english, french = "the house and the garden of the old man", "la maison et le jardin du vieux monsieur"
    rows = [(i, f"{text} {i}", lang) for i, (text, lang) in enumerate([(english, "en"), (french, "fr")] * 40)]
    foreign = ["Все люди рождаются свободными и равными", "Wszyscy ludzie rodzą się wolni i równi w swojej godności", "12 !?", "", None]
    docs = spark.createDataFrame(rows + [(100 + i, text, None) for i, text in enumerate(foreign)] + [(200, "the old garden", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(80), 200]
    assert corpus_pipeline.known_language(spark, docs.where("lang is null"), "").count() == 0


def test_forward_sums_all_segmentations():
    identifier = language.Identifier({"x": {"▁": 0.1, "a": 0.2, "b": 0.3, "▁a": 0.05, "ab": 0.07, "▁ab": 0.01}})
    chances = {"ab": 0.1 * 0.2 * 0.3 + 0.05 * 0.3 + 0.1 * 0.07 + 0.01, "b": 0.1 * 0.3, "aab": (0.1 * 0.2 + 0.05) * (0.2 * 0.3 + 0.07), "c": 0.1 * language.UNKNOWN}
    assert np.exp(identifier.word_scores(list(chances))[:, 0]) == pytest.approx(list(chances.values()))


def test_web_archives(spark):
    same, small = "<p>" + "x" * 200, "tiny"
    pages = [(5, "http://a/", same), (2, None, same), (9, "http://b/\r\nX: y", same), (3, "u", small), (4, "u", small), (6, "u", None), (7, "ü", "é" * 50_000)]
    archives = warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r.page_id: r for r in warc.read_pages(archives).collect()}
    for page_id, _, html in pages:
        body = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert found[page_id].payload == (None if page_id in (5, 9) else body)
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {5: 2, 9: 2}
    assert warc.read_pages(warc.write_pages(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


def test_damaged_record_is_refused():
    data = warc.record(1, "u", b"abc", hashlib.sha256(b"abc").hexdigest(), None, "1970-01-01T00:00:00Z")
    assert warc.parse_record(data)[-1] == b"abc"
    for bad in (data.replace(b"abc", b"abd"), data[:-1], data.replace(b"WARC/1.1", b"WARC/9")):
        with pytest.raises(ValueError):
            warc.parse_record(bad)


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 100), (7, 7)] + [(200, i) for i in range(201, 260)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 61)}, 100: 90, **{i: 200 for i in range(201, 260)}}


def test_near_vectors(spark, monkeypatch):
    r = np.random.default_rng(5)
    centre = r.normal(size=16)
    vectors = [centre + r.normal(size=16) * 0.12 for _ in range(60)] + list(r.normal(size=(100, 16)))
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(500, rows[3][1], 1), (501, None, 1), (502, [0.0] * 16, 1), (503, [math.nan] * 16, 1), (504, rows[3][1], None), (505, [None] * 16, 1)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 501}
    label = {i: lab for i, _, lab in rows}
    linked = {i: {j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.98} for i in unit}
    first = {i: i for i in label}
    for _ in unit:
        first |= {i: min(first[j] for j in linked[i] | {i}) for i in unit}
    expected = {i: (len(linked.get(i, ())), first[i], first[i] == i) for i in label}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for cell in (2000, 10):  # the second deals each crowded filter out over several cells
        monkeypatch.setattr(caps, "CELL", cell)
        assert {x.vec_id: (x.n_links, x.component_id, x.kept) for x in caps.near_vectors(table, within=0.2).collect()} == expected
    assert caps.near_vectors(table.limit(0)).count() == 0


def test_nearest(spark):
    r = np.random.default_rng(6)
    vectors = {i: r.normal(size=8) for i in range(300)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(300, None), (301, [0.0] * 8), (302, vectors[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = permutation.nearest(table, table.where("vec_id % 20 = 0"), k=5, share=0.5).collect()
    vectors[302] = vectors[0]
    hits = 0
    for q in range(0, 300, 20):
        mine = sorted((x for x in found if x.query_id == q), key=lambda x: x.rank)
        assert [x.rank for x in mine] == [1, 2, 3, 4, 5]
        assert all(x.score == pytest.approx(vectors[q] @ vectors[x.vec_id]) for x in mine)
        best = sorted((i for i in vectors if i != q), key=lambda i: (-(vectors[q] @ vectors[i]), i))[:5]
        hits += len(set(best) & {x.vec_id for x in mine})
    assert hits >= 0.9 * 75
    assert permutation.nearest(table.limit(0), table.limit(0)).count() == 0


def test_nearest_among_copies(spark):
    r = np.random.default_rng(8)
    vectors = r.normal(size=(900, 8))
    vectors[1:60:3] = vectors[0] + r.normal(size=(20, 8)) * 0.3
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::3] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = permutation.nearest(table, table.where("vec_id < 60 or vec_id = 897"), k=5).orderBy("query_id", "rank").collect()
    scores = {q: [math.fsum(v * vectors[q]) for v in vectors] for q in (*range(0, 60, 3), 897, *range(1, 60, 3))}
    for q, score in scores.items():
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-score[i], i))[:5]
        assert [x.vec_id for x in found if x.query_id == q] == best


def test_similar_documents(docs):
    found = sorted(tuple(r) for r in jaccard.similar_documents(docs).collect())
    expected = [(1, 2, 1), (2, 2, 1), (2, 2, 1), (3, 0, 3), (4, 0, 4), (5, 2996, 5), (6, 2997, 5), (7, 1, 7)]
    assert found == (expected if docs.count() else [])


def test_similar_documents_against_all_pairs(spark):
    r = np.random.default_rng(7)
    base = [[f"w{x}" for x in r.integers(0, 5000, 80)] for _ in range(6)]
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for i in range(240):
        words = list(base[i % 6])
        for at in r.integers(0, 80, r.integers(0, 5)):
            words[at] = f"c{i}"
        texts.append(" ".join(words) if i % 4 else " ".join(passage + [f"u{i}-{k}" for k in range(i % 30)]))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (t.split() for t in texts)]
    first = list(range(240))
    links = [[j for j in range(240) if 100 * len(a & sets[j]) >= 75 * len(a | sets[j])] for a in sets]
    for _ in range(240):
        after = [min(first[j] for j in near) for near in links]
        if after == first:
            break
        first = after
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(rows).collect()} == {i: (len(s), first[i]) for i, s in enumerate(sets)}


def test_digest_is_unsigned(spark):
    assert spark.range(1).select(F.crc32(F.lit(b"a"))).first()[0] == zlib.crc32(b"a")


def test_nearest_with_unequal_lengths(spark):
    """At least 0.95 of the largest inner products are found when vectors differ in length."""
    pick = np.random.default_rng(5)
    values = pick.normal(size=(4000, 24)) * pick.uniform(0.5, 2, (4000, 1))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    found = permutation.nearest(vectors, vectors.where("vec_id % 40 = 0"), k=10).collect()
    products = values[::40] @ values.T
    products[np.arange(100), np.arange(100) * 40] = -np.inf
    best = np.argsort(-products, axis=1)[:, :10]
    assert len(found) == 1000
    assert sum(r["vec_id"] in best[r["query_id"] // 40] for r in found) >= 950
