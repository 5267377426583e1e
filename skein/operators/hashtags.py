"""Hashtag and keyword trends over a social-message feed.

Messages are the typed rows of the feed (``seq, arrived_at, id, event_time,
text``).  Hashtags are cut the way the streaming job cuts them: the text is
split at the space character only and every piece starting with ``#`` is one
occurrence, kept exactly.  Windows are 120 seconds long and start every 30
seconds on the epoch-aligned clock, so one occurrence lands in four windows.
All counting is partial aggregation; the per-window top-k is a window
function partitioned by window, which Spark limits per partition before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.parsing import with_computed
from skein.functions.text import normalized_tag, space_pieces, words

WINDOW_SECONDS = 120
SLIDE_SECONDS = 30
TOP_K = 10
# The phrases the feed is tracked for.
TRACKED_PHRASES = ("hadoop", "big data", "apache spark", "apache flink", "data science", "analytics")


# ---------------------------------------------------------------- tokens


def _phrase_conditions(words_col: Column, phrases: Sequence[str]) -> list[tuple[str, Column]]:
    """For each phrase, the condition that all of its words occur among ``words_col``.

    The phrase list is a small parameter, so it is unrolled into plain
    ``array_contains`` tests, which stay inside generated code.
    """
    conds = []
    for p in phrases:
        cond = F.lit(True)
        for w in p.lower().split():
            cond = cond & F.array_contains(words_col, w)
        conds.append((p, cond))
    return conds


def _with_words(messages: DataFrame) -> DataFrame:
    """Add ``_words``, the text's words, computed once per message."""
    return with_computed(messages.where(F.col("text").isNotNull()), _words=words(F.col("text")))


def mentions_tracked(messages: DataFrame, phrases: Sequence[str] = TRACKED_PHRASES) -> DataFrame:
    """The message rows (all columns) that mention any tracked phrase."""
    any_phrase = F.lit(False)
    for _, cond in _phrase_conditions(F.col("_words"), phrases):
        any_phrase = any_phrase | cond
    return _with_words(messages).where(any_phrase).drop("_words")


def blank_untracked(messages: DataFrame, phrases: Sequence[str] = TRACKED_PHRASES) -> DataFrame:
    """All message rows, with an empty text where it mentions no tracked phrase.

    A stream keeps these rows: their event times close windows too.
    """
    any_phrase = F.lit(False)
    for _, cond in _phrase_conditions(F.col("_words"), phrases):
        any_phrase = any_phrase | cond
    worded = with_computed(messages, _words=words(F.coalesce("text", F.lit(""))))
    return worded.withColumn("text", F.when(any_phrase, F.col("text")).otherwise("")).drop("_words")


def tracked_messages(messages: DataFrame, phrases: Sequence[str] = TRACKED_PHRASES) -> DataFrame:
    """Messages mentioning any tracked phrase: every word of it, any case, any order."""
    return mentions_tracked(messages, phrases).select("seq", "id", "event_time", "text")


def extract_hashtags(messages: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: ``seq, position, id, event_time, hashtag``."""
    pieces = messages.where(F.col("text").isNotNull()).select(
        "seq", "id", "event_time", F.posexplode(space_pieces("text")).alias("position", "hashtag")
    )
    return pieces.where(F.col("hashtag").startswith("#")).select(
        "seq", F.col("position").cast("int"), "id", "event_time", "hashtag"
    )


# ---------------------------------------------------------------- windows


def _windowed_counts(occ: DataFrame, key: str, length: int, slide: int) -> DataFrame:
    """Rows per sliding window on ``event_time`` and ``key``, for stored tables.

    Windows overlap, so a row lies in several.  Rows are counted once, by the
    slot of ``slide`` seconds they fall in, and each window adds up its slots.
    """
    if length % slide:
        raise ValueError(f"a window of {length} s is not made of whole slots of {slide} s")
    slot = F.floor(F.unix_seconds("event_time") / slide) * slide
    slots = occ.where(F.col("event_time").isNotNull()).groupBy(slot.alias("_slot"), key).agg(F.count(F.lit(1)).alias("n"))
    starts = F.explode(F.sequence(F.col("_slot") - (length - slide), F.col("_slot"), F.lit(slide).cast("bigint")))
    counts = slots.select(starts.alias("_start"), key, "n").groupBy("_start", key).agg(F.sum("n").alias("n"))
    start = F.col("_start")
    return counts.select(F.timestamp_seconds(start).alias("window_start"), F.timestamp_seconds(start + length).alias("window_end"), key, "n")


def hashtag_window_counts(occurrences: DataFrame, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> DataFrame:
    """Occurrences per sliding window of ``length`` seconds on event time and hashtag."""
    return _windowed_counts(occurrences, "hashtag", length, slide)


def hashtag_window_stream(occurrences: DataFrame, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> DataFrame:
    """The same counts over a stream: a window's rows appear once the watermark on ``event_time`` has passed its end."""
    window = F.window("event_time", f"{length} seconds", f"{slide} seconds")
    counts = occurrences.where(F.col("event_time").isNotNull()).groupBy(window.alias("w"), "hashtag").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hashtag", "n")


def rank_hashtags(counts: DataFrame, k: int | None = TOP_K) -> DataFrame:
    """Number the hashtags of each window by count, then hashtag; keep the first ``k``."""
    w = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col("hashtag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("window_start", "window_end", "rank", "hashtag", "n")


def top_hashtags_per_window(occurrences: DataFrame, k: int = TOP_K) -> DataFrame:
    """The trending list: the ``k`` most frequent hashtags of each window."""
    return rank_hashtags(hashtag_window_counts(occurrences), k)


def trending_tracked_hashtags(messages: DataFrame, phrases: Sequence[str] = TRACKED_PHRASES, k: int = TOP_K) -> DataFrame:
    """The trending list counted only over messages mentioning a tracked phrase."""
    # The phrase test is row-local, so filtering before tokenising needs no join.
    return top_hashtags_per_window(extract_hashtags(mentions_tracked(messages, phrases)), k)


def trending_hashtags_by_arrival(messages: DataFrame, k: int = TOP_K) -> DataFrame:
    """The trending list with windows on arrival time; untimed messages count too."""
    occ = extract_hashtags(messages.withColumn("event_time", F.col("arrived_at")))
    return top_hashtags_per_window(occ, k)


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Each message id once: the delivery with the smallest ``seq``.

    The pick is a min over a (seq, ...) struct, a partial aggregate, so an
    id delivered many times is reduced on each partition before the shuffle.
    """
    keyed = messages.where(F.col("id").isNotNull())
    first = keyed.groupBy("id").agg(F.min(F.struct("seq", "arrived_at", "event_time", "text")).alias("m"))
    return first.select(F.col("m.seq").alias("seq"), F.col("m.arrived_at").alias("arrived_at"), "id",
                        F.col("m.event_time").alias("event_time"), F.col("m.text").alias("text"))


def trending_hashtags_deduplicated(messages: DataFrame, k: int = TOP_K) -> DataFrame:
    """The trending list counting each message once despite repeated deliveries."""
    return top_hashtags_per_window(extract_hashtags(first_deliveries(messages)), k)


def hashtag_totals(occurrences: DataFrame) -> DataFrame:
    """Occurrences of every hashtag over the whole feed."""
    return occurrences.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))


def tracked_phrase_window_counts(
    messages: DataFrame, phrases: Sequence[str] = TRACKED_PHRASES,
    length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS,
) -> DataFrame:
    """Messages mentioning each tracked phrase per sliding window on event time."""
    m = _with_words(messages.where(F.col("event_time").isNotNull()))
    matched = F.array_compact(
        F.array(*[F.when(cond, F.lit(p)) for p, cond in _phrase_conditions(F.col("_words"), phrases)])
    )
    hits = m.select("event_time", F.explode(matched).alias("phrase"))
    return _windowed_counts(hits, "phrase", length, slide)


def normalized_hashtag_window_counts(
    occurrences: DataFrame, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS
) -> DataFrame:
    """Window counts after folding case and cutting trailing punctuation (``#Spark:`` is ``spark``)."""
    tags = occurrences.select("event_time", normalized_tag("hashtag").alias("tag")).where(F.col("tag") != "")
    return _windowed_counts(tags, "tag", length, slide)


def repeated_deliveries(messages: DataFrame) -> DataFrame:
    """Message ids delivered more than once, with first and last delivery and the delay between."""
    keyed = messages.where(F.col("id").isNotNull())
    agg = keyed.groupBy("id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by("arrived_at", "seq").alias("first_at"),
        F.max_by("arrived_at", "seq").alias("last_at"),
    )
    return agg.where(F.col("deliveries") > 1).select(
        "id",
        "deliveries",
        "first_seq",
        "last_seq",
        (F.unix_millis("last_at") - F.unix_millis("first_at")).alias("delay_ms"),
    )


def feed_lateness_by_hour(messages: DataFrame, allowance_ms: int = 120_000) -> DataFrame:
    """Per hour of event time: messages, how many arrived later than the allowance, and the worst delay.

    The trending stream drops occurrences for windows already published, so
    this profile shows how much of each hour a given lateness allowance
    would keep.  Messages without an event time are left out.
    """
    timed = messages.where(F.col("event_time").isNotNull())
    delay = F.unix_millis(F.col("arrived_at")) - F.unix_millis(F.col("event_time"))
    hourly = timed.groupBy(F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(delay > allowance_ms).alias("late"),
        F.max(delay).alias("max_delay_ms"),
    )
    return hourly.withColumn("late_share", F.col("late") / F.col("messages"))


def hashtag_bursts(
    counts: DataFrame, factor: float = 3.0, min_count: int = 5, history_seconds: int = 3600, slide_seconds: int = 30, window_seconds: int = 120
) -> DataFrame:
    """Windows in which a hashtag's count is at least ``factor`` times its mean over the preceding hour.

    ``counts`` are window counts (``window_start, window_end, hashtag, n``).
    The baseline is the mean count per window over the ``history_seconds`` of
    windows that ended before this one started, so a burst does not raise its
    own baseline; missing windows count as 0.  Windows that the feed gives less
    history than that are left out.  A burst also needs at least ``min_count`` occurrences.  The window
    function is partitioned by hashtag and sees one row per window in which
    the hashtag occurs, a number bounded by the time span, not by the volume
    of the feed.
    """
    start_s = F.unix_seconds(F.col("window_start"))
    oldest = window_seconds + history_seconds - slide_seconds
    history = Window.partitionBy("hashtag").orderBy(start_s).rangeBetween(-oldest, -window_seconds)
    feed_start = counts.agg(F.min(start_s)).scalar()
    windows_in_history = history_seconds // slide_seconds
    with_base = counts.withColumn(
        "baseline", F.coalesce(F.sum("n").over(history), F.lit(0)) / F.lit(float(windows_in_history))
    )
    bursts = with_base.where(
        (start_s - oldest >= feed_start) & (F.col("n") >= min_count) & (F.col("n") >= F.lit(factor) * F.col("baseline"))
    )
    return bursts.select("window_start", "window_end", "hashtag", "n", "baseline")
