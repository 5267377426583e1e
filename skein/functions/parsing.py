"""Column expressions that turn raw text fields into typed values.

Every helper here is a plain Spark SQL expression, so parsing stays inside
whole-stage code generation and never leaves the JVM.  A value that does not
have the expected shape becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, the very end of the text: $ would also accept a trailing
# line terminator.
# A whole integer, optionally signed, with nothing around it.
INTEGER_RE = r"^[+-]?[0-9]+\z"
# A whole integer that may carry a zero fraction, such as 23.0 or 1.00.
ZERO_FRACTION_RE = r"^([+-]?[0-9]+)(\.0+)?\z"
# A plain decimal number such as 20.5, 0.1667, 7 or .5 (no exponent, no NaN).
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# An ISO local date-time with an optional fraction of a second.
ISO_LOCAL_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """The integer written in ``c``; NULL for anything else or on overflow."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_RE), c.try_cast(type_name))


def zero_fraction_integer(c: Column | str, type_name: str = "int") -> Column:
    """The integer in ``c``, also accepting a zero fraction (``23.0``)."""
    c = _col(c)
    whole = F.regexp_extract(c, ZERO_FRACTION_RE, 1)
    return F.when(c.rlike(ZERO_FRACTION_RE), whole.try_cast(type_name))


def decimal_number(c: Column | str) -> Column:
    """The decimal number in ``c`` as a double; NULL for ``NA``, blanks, words."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_RE), c.try_cast("double"))


def iso_utc_timestamp(c: Column | str) -> Column:
    """An ISO local date-time read as UTC; NULL when malformed or impossible.

    Appending ``Z`` makes the cast independent of the session time zone, and
    ``try_cast`` turns impossible dates such as February 30 into NULL.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_LOCAL_RE), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def null_if_in(c: Column | str, *markers: str) -> Column:
    """``c`` with the given marker strings replaced by NULL."""
    c = _col(c)
    return F.when(~c.isin(*markers), c)


def utc_month(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp on the UTC calendar, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86_400).cast("int"))
    return F.substring(day.cast("string"), 1, 7)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Whole milliseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.unix_millis(_col(end)) - F.unix_millis(_col(start))


def with_computed(df, **columns: Column):
    """``df`` plus ``columns``, each evaluated exactly once per row.

    Catalyst may push a filter below the projection that computes a column
    and inline the expression into every predicate that uses it, so an
    expensive parse would run once per reference.  Producing the columns
    through a one-row ``inline`` generator keeps them materialised: filters
    stay above the generator and read the computed values.
    """
    fields = [c.alias(name) for name, c in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
