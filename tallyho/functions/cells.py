"""Expressions for the lines of count files.

A count file is UTF-8 CSV: a header ``JMÉNO,1900,…,2016``, then one line per name with 117
yearly counts. Lines may end in a carriage return (files with CRLF endings) and cells may be
malformed; these expressions encode how a line is cleaned, split and how a cell is judged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header of a count file and of the raw export: the first field's name.
NAME_FIELD = "JMÉNO"
HEADER_PREFIX = "JMÉNO,"
FIRST_YEAR = 1900
LAST_YEAR = 2016
YEARS = tuple(range(FIRST_YEAR, LAST_YEAR + 1))
N_YEARS = len(YEARS)

# A valid count: optional sign and ASCII digits (after trimming spaces); \z is the absolute
# end, so a cell ending in a stray carriage return does not pass.
COUNT_CELL_PATTERN = r"^[+-]?[0-9]+\z"


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return (a CRLF file read as LF-separated lines)."""
    return F.regexp_replace(line, r"\r\z", "")


def is_header(line: Column, prefix: str = HEADER_PREFIX) -> Column:
    return line.startswith(prefix)


def split_fields(line: Column) -> Column:
    """Split on every comma; quotes are not special. Trailing empty fields are kept."""
    return F.split(line, ",", -1)


def count_value(cell: Column) -> Column:
    """The cell as a bigint, or NULL when it is absent, malformed or does not fit 64 bits."""
    trimmed = F.trim(cell)
    return F.when(trimmed.rlike(COUNT_CELL_PATTERN), trimmed.try_cast("bigint"))


def is_valid_count(cell: Column) -> Column:
    """True when ``cell`` holds a count that :func:`count_value` accepts."""
    return F.coalesce(count_value(cell).isNotNull(), F.lit(False))


def year_cells(fields: Column, n_years: int = N_YEARS) -> Column:
    """Exactly ``n_years`` cells after the name: absent trailing cells become NULL, surplus
    cells are dropped, so every line lines up with the year range."""
    padding = F.array_repeat(F.lit(None).cast("string"), n_years)
    return F.slice(F.concat(fields, padding), 2, n_years)


def present_year_cells(fields: Column, n_years: int = N_YEARS) -> Column:
    """The year cells a line actually has (at most ``n_years``), without padding."""
    return F.slice(fields, 2, n_years)
