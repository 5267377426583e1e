"""The operators applied to the tables of a data set folder."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.alignment import align, vocabulary_size, with_counts
from skein.llm.caps import near_vectors
from skein.llm.id_files import read_ids, write_ids
from skein.llm.jaccard import similar_documents
from skein.llm.language import fit_languages, language_of
from skein.llm.merkle import digest_of, folded, prove, siblings_digest
from skein.llm.mixing import apply_mix, letter_share, plan_mix, sampling_key, word_count
from skein.llm.packing import pack, token_pieces
from skein.llm.permutation import nearest
from skein.llm.repeats import remove_repeats
from skein.llm.shards import shard
from skein.llm.tokens import tokenizer_file
from skein.llm.url_rules import judge_urls
from skein.llm.warc import read_pages, write_pages
from skein.session import materialize

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4,096 tokens."""
    pieces = token_pieces(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(digests).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids, read the files back and describe each document."""
    manifest = write_ids(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return read_ids(manifest).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, split by length and by bytes a character.

    Copies of a text agree in both and share a shard, unless they are so many
    that the shards' sizes would differ.
    """
    docs = _table(spark, data_dir, "documents")
    length = F.length("text")
    docs = docs.select("doc_id", "text", F.log2(length + 1).alias("length"), (F.octet_length("text") / F.nullif(length, F.lit(0))).alias("density"))
    found = shard(docs, ["length", "density"], 24)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes."""
    docs = _table(spark, data_dir, "documents")
    key = sampling_key(F.col("doc_id"), letter_share(F.col("text")))
    narrow = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key")), "mix-documents")
    taken = (F.col("copies") * F.col("size")).cast("long")
    return apply_mix(narrow, plan_mix(narrow)).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = fit_languages(docs.where("not held_out"), tokenizer_file("piece_bpe_32k.model"))
    found = docs.select("doc_id", "held_out", language_of(model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read those back and describe each record."""
    return read_pages(write_pages(_table(spark, data_dir, "pages"))).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles or more."""
    return similar_documents(_table(spark, data_dir, "documents"))


def near_equal_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return near_vectors(_table(spark, data_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle proof for every document, tried on its own text or, for a third of them, on one in lower case."""
    docs = _table(spark, data_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    shown = digest_of(*fields, F.when(tampered, lower).otherwise(F.col("text")))
    rows = docs.select("doc_id", "lang", digest_of(*fields, F.col("text")).alias("leaf"), shown.alias("shown"))
    proved = prove(rows, F.col("lang"), F.col("doc_id"), F.col("leaf"))
    proved = proved.withColumns({"proof_sha256": siblings_digest(F.col("path")), "folded_root": folded(F.col("shown"), F.col("path"))})
    return proved.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 20 words and more that also stand earlier."""
    found = remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers match in every document, and how usual their matches are."""
    piece_model = tokenizer_file("piece_bpe_32k.model")
    found = align(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), piece_model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = materialize(found.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    counted = with_counts(found, vocabulary_size(piece_model))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
