"""Token expressions for text lines.

A token is a maximal run of characters other than space, tab, line feed, carriage return and
form feed (the delimiters of a classic string tokenizer). Vertical tab, no-break space and all
other Unicode spaces belong to tokens. Splitting with ``\\s+`` would be wrong twice over: it
yields empty tokens at the ends and splits on vertical tab.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokens(line: Column) -> Column:
    """Array of the line's tokens in order; empty for an empty or blank line."""
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def first_char(token: Column) -> Column:
    """The first Unicode code point of ``token`` (an emoji stays whole)."""
    return F.substring(token, 1, 1)
