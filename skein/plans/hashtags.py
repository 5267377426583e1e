"""Feed jobs: each reads the captured feed in ``base_dir`` and answers one question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import hashtags as ops
from skein.plans.ingest import ingested
from skein.session import pin_utc
from skein.sources.raw import read_raw
from skein.sources.tweets import parse_tweets


def load_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    pin_utc(spark)
    return parse_tweets(read_raw(spark, base_dir, "tweet_feed"))[0]


def ingest_tweets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed event that is one JSON object, as a typed message; keep-alives dropped."""
    return ingested(spark, base_dir, "tweets")


def tweet_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed bodies that are not exactly one strict JSON object."""
    pin_utc(spark)
    return parse_tweets(read_raw(spark, base_dir, "tweet_feed"))[1]


def tracked_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages mentioning any tracked phrase: every word of it, any case, any order."""
    return ops.tracked_messages(load_messages(spark, base_dir))


def extract_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per hashtag occurrence: ``seq, position, id, event_time, hashtag``."""
    return ops.extract_hashtags(load_messages(spark, base_dir))


def hashtag_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences per sliding window on event time and hashtag."""
    return ops.hashtag_window_counts(ops.extract_hashtags(load_messages(spark, base_dir)))


def top_hashtags_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trending list: the ten most frequent hashtags of each window."""
    return ops.top_hashtags_per_window(ops.extract_hashtags(load_messages(spark, base_dir)))


def trending_tracked_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trending list counted only over messages mentioning a tracked phrase."""
    return ops.trending_tracked_hashtags(load_messages(spark, base_dir))


def trending_hashtags_by_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trending list with windows on arrival time; untimed messages count too."""
    return ops.trending_hashtags_by_arrival(load_messages(spark, base_dir))


def hashtag_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every hashtag over the whole feed."""
    return ops.hashtag_totals(ops.extract_hashtags(load_messages(spark, base_dir)))


def tracked_phrase_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages mentioning each tracked phrase per sliding window on event time."""
    return ops.tracked_phrase_window_counts(load_messages(spark, base_dir))


def trending_hashtags_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trending list counting each message once despite repeated deliveries."""
    return ops.trending_hashtags_deduplicated(load_messages(spark, base_dir))


def normalized_hashtag_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window counts after folding case and cutting trailing punctuation (``#Spark:`` is ``spark``)."""
    return ops.normalized_hashtag_window_counts(ops.extract_hashtags(load_messages(spark, base_dir)))


def repeated_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message ids delivered more than once, with first and last delivery and the delay between."""
    return ops.repeated_deliveries(load_messages(spark, base_dir))


def feed_lateness_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of event time: messages, how many arrived later than the allowance, and the worst delay."""
    return ops.feed_lateness_by_hour(load_messages(spark, base_dir))


def hashtag_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows in which a hashtag's count is at least three times its mean over the preceding hour."""
    return ops.hashtag_bursts(ops.hashtag_window_counts(ops.extract_hashtags(load_messages(spark, base_dir))))
