"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.jaccard import similar_documents
from skein.llm.language import fit_languages, in_taught_language, language_of
from skein.llm.mixing import apply_mix, letter_share, plan_mix, sampling_key, word_count
from skein.llm.packing import pack_texts
from skein.llm.tokens import tokenizer_file
from skein.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; others, and those without letters, go."""
    # Documents can be long: fewer at once keep Python workers small, here and in the later stages.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    model = fit_languages(docs, tokenizer_file("piece_bpe_32k.model"))
    # Written, as every text is scored before it is known what is usual.
    scored = materialize(docs.select(F.struct("*").alias("document"), language_of(model)("text").alias("found")), "pipeline-languages")
    taught = in_taught_language(scored.select("document.lang", "found"))
    return scored.where(taught(F.col("found"))).select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share most of their word shingles, keep the one with the smallest id."""
    groups = similar_documents(docs)
    copies = materialize(groups.where("doc_id != component_id").select("doc_id"), "pipeline-copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of the words."""
    key = sampling_key(F.col("doc_id"), letter_share(F.col("text")))
    # A whole document is one column here, so its own columns meet none of the plan's.
    keyed = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key"), F.struct("*").alias("document"))
    narrow = materialize(keyed.drop("document"), "mix-documents")
    taken = apply_mix(keyed, plan_mix(narrow)).where("copies > 0")
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies").cast("long")))
    return taken.select("document", copies.alias("copy")).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids and their places in sequences of 4,096 tokens."""
    # Fewer words in memory than when packing runs alone: the stages before leave executors fuller.
    return pack_texts(docs, tokenizer_file("word_bpe_49k.json"), most_words=200_000)


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("mixing sources to target weights", mixed),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` of a data set folder."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
