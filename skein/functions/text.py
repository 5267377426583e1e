"""Tokenisers for tags, words and hashtags, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A post's tag list is written as <a><b> or |a|b|; a tag is a maximal run of
# characters other than the delimiters and the space.
TAG_RUN_RE = r"[^<>| ]+"
# A word is a maximal run of Unicode letters, digits and underscores.
WORD_RUN_RE = r"[\p{L}\p{N}_]+"
# The leading letters, digits and underscores of a hashtag body.
TAG_BODY_RE = r"^[\p{L}\p{N}_]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_list(tags_attr: Column | str) -> Column:
    """Split a decoded Tags attribute into its tags, in order, case kept.

    An absent attribute gives NULL; an empty one gives an empty array.
    """
    c = _col(tags_attr)
    return F.when(c.isNotNull(), F.regexp_extract_all(c, F.lit(TAG_RUN_RE), 0))


def words(text: Column | str) -> Column:
    """The lower-cased words of ``text`` (maximal letter/digit/underscore runs)."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_RUN_RE), 0)


def space_pieces(text: Column | str) -> Column:
    """``text`` split at every U+0020 space only, empty pieces kept."""
    return F.split(_col(text), " ", -1)


def normalized_tag(hashtag: Column | str) -> Column:
    """Fold a raw hashtag such as ``#Spark:`` to its tag ``spark``.

    Drops the leading ``#``, cuts at the first character that is not a
    letter, digit or underscore, and lower-cases what is left.
    """
    body = F.substring(_col(hashtag), 2, 1 << 30)
    return F.lower(F.regexp_extract(body, TAG_BODY_RE, 0))
