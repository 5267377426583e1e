"""Mix sources of documents to target weights.

Efraimidis-Spirakis sampling: every document draws an exponential key at the
rate of its quality weight, so better documents tend to come first.  A source's
target is met by complete epochs of all its documents and then by the documents
with the smallest keys, up to the budget that is left.

Where that budget ends is found without sorting a source: sizes are summed in
slots of the key, and only the documents of the slot that holds the end are put
in order.  The result is one row for each source, which selects documents by
their own key wherever they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """The number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A quality weight from 0.01 to 1: how much of the text is letters."""
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    return F.coalesce(F.greatest(letters / F.greatest(F.length(text), F.lit(1)), F.lit(0.01)), F.lit(0.01))


def sampling_key(doc_id: Column, quality: Column, seed: int = 0) -> Column:
    """The document's exponential key; the same at every run. The smallest are taken first.

    A quality that is null or not above 0 counts as 0.000001.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / F.greatest(F.coalesce(quality.cast("double"), F.lit(0.0)), F.lit(1e-6))


def source_targets(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """For each ``source``: ``source_size``, ``documents`` and ``target``.

    Sources in code-point order, null last, get ``weights`` in turn and divide
    ``share`` of all sizes.  No target exceeds ``most`` times its source's size;
    what is above goes to the others by weight.
    """
    sources = documents.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    # These windows see one row for each source.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    all_rows = Window.partitionBy()
    rising = Window.orderBy("_full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    sources = (
        sources.withColumn("_weight", weight)
        .withColumn("_cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))  # the level of water at which this source is full
        .withColumn("_total", F.sum("source_size").over(all_rows) * F.lit(float(share)))
        .withColumn("_weights_left", F.sum("_weight").over(all_rows) - F.sum("_weight").over(rising))
        .withColumn("_capped", F.sum("_cap").over(rising) + F.col("_full_at") * F.col("_weights_left") <= F.col("_total"))
    )
    rest = F.col("_total") - F.sum(F.when(F.col("_capped"), F.col("_cap")).otherwise(0.0)).over(all_rows)
    open_weights = F.sum(F.when(F.col("_capped"), 0.0).otherwise(F.col("_weight"))).over(all_rows)
    target = F.when(F.col("_capped"), F.col("_cap")).otherwise(F.least("_cap", F.col("_weight") * rest / F.nullif(open_weights, F.lit(0.0))))
    return sources.select("source", "source_size", "documents", target.alias("target"))


def plan_mix(documents: DataFrame, **targets) -> DataFrame:
    """For each source its target, the whole ``epochs``, and ``last_key``, up to which documents come once more.

    ``documents`` has ``source``, ``size`` (not null) and ``key`` and is read
    three times, so it should be a written, narrow table.  The document at the
    end of the budget is taken if at least half of it fits, so a source misses
    its target by half a document at most.  ``targets`` go to :func:`source_targets`.
    """
    size = F.greatest("source_size", F.lit(1))
    sources = source_targets(documents, **targets).withColumn("epochs", F.floor(F.col("target") / size))
    sources = materialize(sources.withColumn("_left", F.col("target") - F.col("epochs") * F.col("source_size")).withColumn("_slots", F.ceil(F.sqrt("documents"))), "mix-sources")

    other = sources.select(F.col("source").alias("_source"), "_left", "_slots")
    # exp(-key) is near uniform, so slots hold about as many documents as there are slots.
    slot = F.floor((1 - F.exp(-F.col("key"))) * F.col("_slots"))
    in_slots = documents.join(other, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_slot", slot)
    order = Window.partitionBy("source")
    so_far = order.orderBy("_slot").rowsBetween(Window.unboundedPreceding, 0)
    sums = in_slots.groupBy("source", "_slot").agg(F.sum("size").alias("_size"), F.first("_left").alias("_left"))
    sums = sums.withColumn("_before", F.sum("_size").over(so_far) - F.col("_size"))
    ends = sums.where((F.col("_before") < F.col("_left")) & (F.col("_before") + F.col("_size") >= F.col("_left")))
    ends = materialize(ends.select(F.col("source").alias("_end_source"), F.col("_slot").alias("_end_slot"), "_before"), "mix-ends")

    last = in_slots.join(ends, F.col("source").eqNullSafe(F.col("_end_source")) & (F.col("_slot") == F.col("_end_slot")))
    before = F.col("_before") + F.sum("size").over(order.orderBy("key").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    last = last.withColumn("_at", before).groupBy("source", "_slots", "_end_slot").agg(F.max(F.when(F.col("_at") + F.col("size") / 2 <= F.col("_left"), F.col("key"))).alias("_key"))
    # If no document of that slot fits, the budget ends with the slot before.
    slot_start = -F.log(1 - F.col("_end_slot") / F.col("_slots"))
    last = last.select(F.col("source").alias("_source"), F.coalesce("_key", F.when(F.col("_end_slot") > 0, slot_start), F.lit(-1.0)).alias("last_key"))
    return sources.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").select("source", "source_size", "target", "epochs", F.coalesce("last_key", F.lit(-1.0)).alias("last_key"))


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """``documents`` with ``copies``: how often the mix takes each one; and its source's ``source_size`` and ``target``.

    Needs ``source`` and ``key``; other columns pass through, and columns named
    like the new ones are replaced.  Rows that repeat a ``doc_id`` share its key
    and are taken alike.
    """
    plan = materialize(plan, "mix-plan").withColumnRenamed("source", "_source")
    documents = documents.drop("copies", "source_size", "target", "epochs", "last_key", "_source")
    copies = F.col("epochs") + F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
    return documents.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn("copies", copies).drop("_source", "epochs", "last_key")
