"""Split one CSV line into its fields with a single JVM regular expression.

A field wholly enclosed in double quotes may hold commas, and a doubled quote
inside it stands for one quote character.  Splitting with a regex instead of
the CSV reader lets the caller count the fields, so short lines can be told
apart from lines whose last fields are empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field and the comma before it: either a quoted run ending at a comma or
# the end of the line, or any run of non-comma characters.  The line gets a comma
# in front, so no match is empty and a blank first field counts.  Possessive runs
# keep the match from recursing, however long the field is.
FIELD_RE = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'
QUOTED_RE = r'(?s)^"(.*)"\z'


def csv_fields(line: Column | str) -> Column:
    """The raw fields of a CSV line, quotes still in place."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(FIELD_RE), 1)


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and undouble the quotes inside."""
    inner = F.regexp_replace(F.regexp_extract(field, QUOTED_RE, 1), '""', '"')
    return F.when(field.rlike(QUOTED_RE), inner).otherwise(field)


def field(fields: Column, position: int) -> Column:
    """The unquoted text of the field at ``position`` (0-based)."""
    return unquote(F.get(fields, position))
