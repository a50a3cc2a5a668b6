"""CSV fields of a single line, as Spark expressions.

Used where quoting is honoured: comma separator, a field may be wrapped in double quotes and
then holds commas and doubled quotes. Each field is found by one ``regexp_extract_all`` over
the line with a comma put in front, so every match starts with its separator and empty fields
are never skipped. A quoted field only counts as quoted when its closing quote is followed by
a comma or the end of the line; anything else is taken literally.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field with its leading comma: a properly quoted field, or a run of non-commas.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
QUOTED_PATTERN = r'^"(?:[^"]++|"")*+"\z'
NEEDS_QUOTES_PATTERN = r'[,"\r\n]'


def unquote(field: Column) -> Column:
    """Strip the quotes of a properly quoted field and undouble its inner quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(field.rlike(QUOTED_PATTERN), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(line: Column) -> Column:
    """All fields of a CSV line, unquoted. An empty line has one empty field."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote)


def quote_field(field: Column) -> Column:
    """Quote a field that holds a comma, quote or line break; inner quotes are doubled."""
    return F.when(
        field.rlike(NEEDS_QUOTES_PATTERN),
        F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')),
    ).otherwise(field)


def csv_join(fields: Column) -> Column:
    """Join fields into one CSV line, quoting where needed."""
    return F.array_join(F.transform(fields, quote_field), ",")
