"""Join documents whose sets of word shingles are alike.

T-occurrence search: two documents with a Jaccard similarity of ``t`` share at
least ``T = t * n`` of the ``n`` shingles of either, so each occurs in ``T`` of the
other's inverted lists.  The ``T - c`` longest lists are left aside at first.  A
partner must occur ``c`` times in the other, short ones; occurrences there are
counted, and only for documents that reach ``c`` are the long lists probed.

Documents with equal sets are one class and are searched once.  Only which
classes are connected is asked for, so a list is not expanded into all its
pairs.  Its members are compared with one leader, then with another.  Jaccard
distance is a metric: two members whose distances to a leader differ by more than
a link allows are not alike.  Only the pairs that are left, neither connected nor
ruled out, are compared themselves.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.components import components
from skein.llm.shingles import document_sets, mix
from skein.session import materialize

SLOTS = 2**22
CHUNK = 2**16
FILTER_BITS = 2**26
LIST_CHUNKS = 2**12  # of the lists' keys, which have 32 more bits
MOST_LIST_BITS = 30  # 128 MB for the table of shared lists in a Python worker
KEYS_AT_ONCE = 2_000_000
SETS = "doc_id long, n_shingles long, class long, parities long, short array<long>"


def needed(n: int | np.ndarray) -> int | np.ndarray:
    """In how many short lists a document of ``n`` shingles must meet others to have a partner."""
    return 1 + n // 8


def list_lengths(docs: DataFrame, words: int) -> np.ndarray:
    """About how many documents hold a shingle, as a power of two, by the shingle's slot.

    The table has a fixed size.  Shingles that share a slot count together,
    which may put a list among the longer ones but never loses a pair.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SLOTS, np.uint32)
        for _, shingles in document_sets(batches, words):
            np.add.at(table, (shingles % np.uint64(SLOTS)).astype(np.int64), 1)
        if table.any():
            # Small numbers, nearly all of them: an eighth of the size when packed.
            parts = [zlib.compress(table[i : i + CHUNK].tobytes(), 1) for i in range(0, SLOTS, CHUNK)]
            yield pa.RecordBatch.from_pydict({"chunk": pa.array(range(len(parts)), pa.int32()), "counts": parts})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(zlib.decompress(counts.as_py()), np.uint32).astype(np.uint64)
        if sums:
            powers = [np.log2(s + 1.0).astype(np.uint8).tobytes() for s in sums.values()]
            yield pa.RecordBatch.from_pydict({"chunk": pa.array(sums, pa.int32()), "counts": powers})

    schema = "chunk int, counts binary"
    found = docs.mapInArrow(count, schema).repartition(SLOTS // CHUNK, "chunk").mapInArrow(add, schema).collect()
    table = np.zeros(SLOTS, np.uint8)
    for chunk, counts in found:
        table[chunk * CHUNK : (chunk + 1) * CHUNK] = np.frombuffer(counts, np.uint8)
    return table


def by_list_length(shingles: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Names of the shingles that sort by their lists' lengths, so all documents agree on which of two lists is the shorter."""
    length = lengths[(shingles % np.uint64(SLOTS)).astype(np.int64)].astype(np.uint64)
    return (length << np.uint64(57)) | (shingles >> np.uint64(7))


def short_lists(docs: DataFrame, lengths: np.ndarray, words: int, percent: int) -> DataFrame:
    """Each document's number of shingles, its class, their ``parities``, and the shingles of its short lists.

    Bit ``i`` of the parities tells whether an odd number of shingles falls to
    ``i``.  Where two documents' bits differ, there is a shingle that only one has.
    The last two stand with the first document of a class that a task meets only.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, seen = [], 0, set()
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "n_shingles", "class", "parities", "short"])

        for doc_id, shingles in document_sets(batches, words):
            n, parities, short = len(shingles), None, None
            name = int((shingles.sum(dtype=np.uint64) + np.uint64(n)).astype(np.int64)) if n else None
            if n and doc_id is not None and name not in seen:
                seen.add(name)
                ordered = by_list_length(shingles, lengths)
                parities = int(np.bitwise_xor.reduce(np.uint64(1) << (shingles & np.uint64(63))).view(np.int64))
                merged = n - -(-percent * n // 100) + needed(n)
                short = np.sort(np.partition(ordered, merged - 1)[:merged]).astype(np.int64)
                held += merged
            rows.append((doc_id, n, name, parities, short))
            if held > 500_000 or len(rows) >= 10_000:
                yield batch()
                rows, held = [], 0
        if rows:
            yield batch()

    return docs.mapInArrow(find, SETS)


def bit_filter(keys: DataFrame) -> np.ndarray:
    """A table of ``FILTER_BITS`` bits with those of all ``key`` set: what it lacks is no key."""
    slot = F.pmod("key", F.lit(FILTER_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(64)).cast("int"))
    words = keys.groupBy(F.floor(slot / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    table = np.zeros(FILTER_BITS // 64, np.int64)
    for part in words.toArrow().to_batches():  # no more rows than the table has words
        table[part.column(0).to_numpy()] = part.column(1).to_numpy()
    return table


def in_filter(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys % FILTER_BITS
    return (table[slots >> 6] >> (slots & 63)) & 1 == 1


def list_keys(shingles: np.ndarray) -> np.ndarray:
    """44 bits that stand for a list; the upper ones name its chunk."""
    return mix(shingles.view(np.uint64)) >> np.uint64(20)


def lists_with_several(sets: DataFrame, firsts: np.ndarray) -> np.ndarray:
    """A table of bits, set for the short lists that hold several documents.

    ``firsts`` is a filter for the documents that stand for their classes.  Four
    bytes of each entry are shuffled.  Lists with equal keys or bits count as
    one, which may keep a list too many but never loses one.  The table grows
    with the number of entries.
    """
    entries = sets.agg(F.sum(F.size("short").cast("long"))).first()[0] or 0
    bits = min(max(entries.bit_length(), 20), MOST_LIST_BITS)

    def chunks(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.sort(np.concatenate(held))
        found, starts = np.unique(keys >> np.uint64(32), return_index=True)
        parts = np.split(keys.astype(np.uint32), starts[1:])
        return pa.RecordBatch.from_pydict({"chunk": pa.array(found, pa.int32()), "keys": pa.array([p.tobytes() for p in parts], pa.binary())})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            batch = batch.filter(pa.array(in_filter(firsts, batch.column(0).to_numpy())))
            held.append(list_keys(batch.column(1).flatten().to_numpy()))
            if sum(map(len, held)) > KEYS_AT_ONCE:
                yield chunks(held)
                held = []
        if sum(map(len, held)):
            yield chunks(held)

    def several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(list)
        for batch in batches:
            for chunk, keys in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held[chunk].append(np.frombuffer(keys.as_buffer(), np.uint32))
        for chunk, parts in held.items():
            keys = np.sort(np.concatenate(parts))
            table = np.zeros(2**bits // LIST_CHUNKS, bool)
            table[keys[1:][keys[1:] == keys[:-1]] >> np.uint32(44 - bits)] = True
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int32()), "keys": pa.array([np.packbits(table).tobytes()], pa.binary())})

    schema = "chunk int, keys binary"
    listed = sets.where("short is not null and doc_id is not null").select("doc_id", "short")
    found = listed.mapInArrow(deal, schema).repartition("chunk").mapInArrow(several, schema).toArrow()  # a row for each chunk
    table = np.zeros((LIST_CHUNKS, 2**bits // LIST_CHUNKS // 8), np.uint8)
    for chunk, keys in zip(found["chunk"].to_pylist(), found["keys"], strict=True):
        table[chunk] = np.frombuffer(keys.as_buffer(), np.uint8)
    return table.ravel()


def shared_lists(sets: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``shingle``, ``node``, ``n``, ``indexed`` and ``place`` of the short lists with several entries.

    Only for classes that stand in enough of them, and for the ``node`` that
    stands for its class.  Two documents of sizes ``a <= b`` share
    ``t / (1 + t) * (a + b)`` shingles at least, so they meet in one of the
    shortest lists of the smaller one, fewer than those that the larger one has
    to search: these are its ``indexed`` ones.  ``place`` counts the document's
    shorter lists.
    """
    firsts = bit_filter(classes.select(F.col("node").alias("key")))
    table = lists_with_several(sets, firsts)
    shift = np.uint64(44 - (len(table) * 8).bit_length() + 1)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_filter(firsts, batch.column(0).to_numpy())))
            shingles = batch.column(2).flatten().to_numpy()
            owners = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column(2)).to_numpy())
            bits = (list_keys(shingles) >> shift).astype(np.int64)
            kept = (table[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8)) & 1 == 1
            # A partner may have fewer shingles, down to this many.
            n = batch.column(1).to_numpy()
            least = needed(-(-percent * n // 100))
            kept &= (np.bincount(owners[kept], minlength=batch.num_rows) >= least)[owners]
            place = np.arange(len(owners)) - np.searchsorted(owners, owners)
            kept &= place <= (n - -(-percent * n // 100))[owners]
            indexed = place <= (n - -(-2 * percent * n // (100 + percent)))[owners]
            found = {"node": batch.column(0).to_numpy()[owners], "shingle": shingles, "n": n[owners], "indexed": indexed, "place": place}
            yield pa.RecordBatch.from_pydict({name: column[kept] for name, column in found.items()})

    schema = "node long, shingle long, n long, indexed boolean, place long"
    listed = sets.where("short is not null and doc_id is not null").select("doc_id", "n_shingles", "short")
    return listed.mapInArrow(keep, schema)


def different_lists(members: DataFrame) -> DataFrame:
    """The ``members`` of lists that hold several documents; of lists that hold the same ones, those of the shortest.

    Near copies have most of their lists in common.  The first list in which
    two documents meet stays: one that holds the same documents comes after it.
    """
    members = materialize(members, "jaccard-members")
    # Each sum is far below 2**63: its terms have 44 bits and either sign.
    together = F.sum(F.shiftright(F.xxhash64("node"), 20)).alias("together")
    lists = members.groupBy("shingle").agg(F.min("node").alias("a"), F.max("node").alias("b"), F.count("*").alias("n"), together).where("a < b")
    shortest = materialize(lists.groupBy("a", "b", "n", "together").agg(F.min("shingle").alias("shingle")).select("shingle"), "jaccard-lists")
    table = bit_filter(shortest.select(F.col("shingle").alias("key")))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_filter(table, batch.column("shingle").to_numpy())))

    return members.mapInArrow(likely, members.schema).join(shortest, "shingle")


def candidate_sets(docs: DataFrame, wanted: DataFrame, lengths: np.ndarray, words: int) -> DataFrame:
    """``node`` and the shingles, those with short lists first, of the documents that ``wanted`` lists, and perhaps of a few others."""
    table = bit_filter(wanted.select(F.col("node").alias("key")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def likely() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(in_filter(table, batch.column(0).to_numpy())))

        for node, shingles in document_sets(likely(), words):
            yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.int64()), "shingles": pa.array([np.sort(by_list_length(shingles, lengths)).tobytes()], pa.binary())})

    found = docs.where("doc_id is not null").mapInArrow(find, "node long, shingles binary")
    # Dealt by node once, so that no comparison deals the sets again.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return found.repartition(parts, "node").groupBy("node").agg(F.first("shingles").alias("shingles"))


def compared(pairs: DataFrame, sets: DataFrame, percent: int, measure: bool) -> DataFrame:
    """The pairs ``a``, ``b`` with ``alike`` and their distance ``apart``; without ``measure`` the alike ones only.

    Counts in how many short lists of the smaller document the other one occurs,
    then probes the long lists if it can still reach the overlap needed.
    """

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def occurrences(few: np.ndarray, many: np.ndarray) -> int:
            return int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum())

        for batch in batches:
            alike, apart = [], []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                few, many = sorted((np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right)), key=len)
                least = -(-percent * (len(few) + len(many)) // (100 + percent))
                short = min(len(few), len(few) - least + needed(len(few)))
                both = occurrences(few[:short], many)
                if measure or both + len(few) - short >= least:
                    both += occurrences(few[short:], many)
                alike.append(both >= least)
                apart.append(1 - both / (len(few) + len(many) - both))
            found = pa.RecordBatch.from_pydict({"a": batch.column(0), "b": batch.column(1), "alike": pa.array(alike, pa.bool_()), "apart": pa.array(apart, pa.float64())})
            yield found if measure else found.filter(found.column("alike"))

    with_left = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
    with_both = with_left.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
    return with_both.select("a", "b", "left", "right").mapInArrow(probe, "a long, b long, alike boolean, apart double")


def _connected(members: DataFrame, links: DataFrame | None) -> DataFrame:
    """``members`` with the component of each node, of lists that still hold several."""
    members = members.drop("component")
    if links is None:
        found = members.withColumn("component", F.col("node"))
    else:
        found = members.join(materialize(components(links), "jaccard-components"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    found = materialize(found, "jaccard-members")
    useful = F.bool_or("indexed") & F.bool_or("close")
    split = found.groupBy("shingle").agg(F.min("component").alias("a"), F.max("component").alias("b"), useful.alias("useful")).where("a < b and useful").select("shingle")
    return materialize(found.join(materialize(split, "jaccard-split"), "shingle"), "jaccard-members")


def _pairs_left(lists: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """``a`` and ``b`` that meet in a list, are not connected yet and may be alike.

    In the shortest list that two have in common, neither's shorter ones hold the
    other.  These count against the pair, so one of two that are alike has few:
    it is ``close``.  Documents that share only a passage have many, and are not
    paired, nor are two whose distances to a leader of the list are too different,
    or whose parities show too many shingles that only one of them has.
    """
    lists = lists.join(parities, "node")
    one, other = (lists.select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "component", "n", "indexed", "place", "close", "apart", "parities"))) for x in "ab")
    smaller = (F.struct("n_a", "node_a") < F.struct("n_b", "node_b")) & (100 * F.col("n_a") >= percent * F.col("n_b"))
    common = F.least(F.expr("n_a - place_a"), F.expr("n_b - place_b"))
    alike = smaller & (F.col("component_a") != F.col("component_b")) & ((100 - percent) * common >= percent * F.expr("place_a + place_b"))
    both = F.expr("n_a + n_b")
    unshared = F.coalesce(F.bit_count(F.col("parities_a").bitwiseXOR(F.col("parities_b"))), F.lit(0))
    alike &= ((100 + percent) * common >= percent * both) & ((100 + percent) * unshared <= (100 - percent) * both)
    far = F.zip_with("apart_a", "apart_b", lambda x, y: F.coalesce(F.abs(x - y) > 1 - percent / 100 + 1e-9, F.lit(False)))
    alike &= ~F.array_contains(far, True)
    one = one.where("indexed_a")
    sides = ((one.where("close_a"), other), (one.where("not close_a"), other.where("close_b")))
    near, far = (a.join(b, "shingle").where(alike).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")) for a, b in sides)
    return near.unionAll(far)


def similar_documents(docs: DataFrame, percent: int = 75, words: int = 5) -> DataFrame:
    """For every document ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    Two documents link when ``100 * intersection >= percent * union`` of their
    shingle sets.  Reads ``doc_id`` and ``text`` only.  Null and empty texts
    have no shingles and link with nothing; such a document is its own
    component, as is one with a null ``doc_id``.  Repeated rows stay.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    lengths = list_lengths(docs, words)
    sets = materialize(short_lists(docs, lengths, words, percent), "jaccard-sets")
    # A class is searched under the id of a document that its short lists stand with.
    node = F.min(F.when(F.col("short").isNotNull(), F.col("doc_id"))).alias("node")
    classes = materialize(sets.where("class is not null").groupBy("class").agg(node, F.min("doc_id").alias("least")).where("node is not null"), "jaccard-classes")
    close = 2 * percent * F.col("place") <= (100 - percent) * (F.col("n") - F.col("place"))
    members = different_lists(shared_lists(sets, classes, percent)).withColumns({"close": close, "apart": F.expr("cast(array() as array<double>)")})
    open_lists = _connected(members, None)
    texts = candidate_sets(docs, open_lists.select("node").distinct(), lengths, words).persist(StorageLevel.DISK_ONLY)

    links, rounds, before = None, 0, None
    while True:
        parts = open_lists.groupBy("shingle", "component").agg(F.count("*").alias("n"), F.count_if("close").alias("i"))
        in_list = parts.groupBy("shingle").agg(F.sum("n").alias("n"), (F.sum("n") * F.sum("i") - F.sum(F.col("n") * F.col("i"))).alias("pairs"))
        size = in_list.agg(F.sum("n").alias("members"), F.sum("pairs").alias("pairs")).first()
        if not size["members"]:
            break
        # Leaders connect large groups with few comparisons; once they no longer do, the other pairs are compared.
        last = size["pairs"] <= 2 * size["members"] or (before is not None and size["pairs"] > 0.8 * before)
        before = size["pairs"]
        if last:
            parities = sets.where("parities is not null").groupBy(F.col("doc_id").alias("node")).agg(F.when(F.min("parities") == F.max("parities"), F.min("parities")).alias("parities"))
            pairs = _pairs_left(open_lists, parities, percent)
        else:
            # First the document with the least besides the list, which is like most others.
            order = F.struct(~F.col("close"), F.lit(0) if rounds else F.col("place") / F.col("n"), F.xxhash64("node", F.lit(rounds)))
            leaders = open_lists.groupBy("shingle").agg(F.min_by(F.struct("node", "component"), order).alias("leader"))
            open_lists = open_lists.join(materialize(leaders, "jaccard-leaders"), "shingle").withColumn("a", F.col("leader.node"))
            pairs = open_lists.where("component != leader.component").select("a", F.col("node").alias("b"))
        found = materialize(compared(pairs.distinct(), texts, percent, not last), "jaccard-compared")
        alike = found.where("alike").select("a", "b")
        links = alike if links is None else links.unionAll(alike)
        if last:
            break
        distances = found.select("a", F.col("b").alias("node"), F.col("apart").alias("_apart"))
        measured = open_lists.join(distances, ["a", "node"], "left").withColumn("apart", F.concat("apart", F.array("_apart")))
        open_lists = _connected(measured.drop("a", "leader", "_apart"), links)
        rounds += 1

    texts.unpersist()
    nodes = classes.select("class", F.col("least").alias("component_id"))
    if links is not None:
        found = classes.join(materialize(components(links), "jaccard-components"), "node", "left")
        found = materialize(found.select("class", "least", F.coalesce("component", "node").alias("component")), "jaccard-classes")
        least = materialize(found.groupBy("component").agg(F.min("least").alias("component_id")), "jaccard-least")
        nodes = materialize(found.join(least, "component").select("class", "component_id"), "jaccard-classes")
    return sets.select("doc_id", "n_shingles", "class").join(nodes, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
