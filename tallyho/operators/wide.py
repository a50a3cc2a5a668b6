"""Operators for yearly count tables: one name per line, one count per year.

Two shapes of input are handled:

* *lines*: a DataFrame with a ``line`` column (plus ``line_id``, ``file_name``, ``line_no``
  when read from the ``count_lines`` table), split on every comma as plain text;
* *wide*: a DataFrame with the name column and one string or integer column per year, as
  read from headed CSV (quotes honoured).

The long form (one row per line and year) is produced with ``posexplode`` over a fixed-length
array of cells, which keeps the expansion inside whole-stage code generation and lets the
following aggregation combine rows map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.functions import cells as C


# ---------------------------------------------------------------------------------- lines


def data_lines(lines: DataFrame, prefix: str = C.HEADER_PREFIX, column: str = "line") -> DataFrame:
    """Drop every header line (a line starting with ``prefix``) and one trailing CR."""
    return lines.filter(~C.is_header(F.col(column), prefix)).withColumn(
        column, C.strip_cr(F.col(column))
    )


def skip_header(lines: DataFrame, prefix: str = C.HEADER_PREFIX, column: str = "line") -> DataFrame:
    """Remove header lines from raw text lines, wherever they occur."""
    return lines.filter(~C.is_header(F.col(column), prefix))


def with_fields(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add ``fields``: the line split on every comma, and ``name``: the first field."""
    fields = C.split_fields(F.col(column))
    return lines.withColumn("fields", fields).withColumn("name", F.col("fields")[0])


def unpivot_lines(
    lines: DataFrame,
    keep: Sequence[str] = ("line_id",),
    strict: bool = False,
    first_year: int = C.FIRST_YEAR,
    n_years: int = C.N_YEARS,
) -> DataFrame:
    """One row per data line and year: ``keep`` columns, ``name``, ``year``, ``count``.

    ``lines`` must already be data lines with ``fields`` (see :func:`with_fields`). Lenient
    mode makes an absent or malformed cell NULL. Strict mode fails the job on the first line
    that is short or holds a malformed cell: each cell value is guarded by ``raise_error``,
    so the check runs inside the same scan and nothing is written once a task fails.
    """
    cols = [F.col(c) for c in keep] + [F.col("name")]
    exploded = lines.select(*cols, F.posexplode(C.year_cells(F.col("fields"), n_years)).alias("pos", "cell"))
    value = C.count_value(F.col("cell"))
    if strict:
        where = _where(keep)
        value = F.when(value.isNull(), F.raise_error(F.concat(F.lit("malformed count line: "), where, F.lit(" year "), (F.col("pos") + first_year).cast("string")))).otherwise(value)
    return exploded.select(
        *[F.col(c) for c in keep],
        "name",
        (F.col("pos") + F.lit(first_year)).cast("int").alias("year"),
        value.alias("count"),
    )


def _where(keep: Iterable[str]) -> Column:
    parts = []
    for c in keep:
        parts += [F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("NULL")), F.lit(" ")]
    return F.concat(*parts) if parts else F.lit("")


def parse_wide_lines(
    lines: DataFrame, years: Sequence[int] = C.YEARS, strict: bool = True, column: str = "line", name: str = C.NAME_FIELD
) -> DataFrame:
    """Data lines split on commas into a wide table: ``name``, then one bigint per year.

    Cells are taken by position (field 2 holds ``years[0]``). Strict mode fails the job on
    a short line or a malformed cell; lenient mode makes them NULL. Surplus cells are
    ignored. Header lines must have been removed (see :func:`skip_header`).
    """
    fields = C.split_fields(C.strip_cr(F.col(column)))
    cells = []
    for i, year in enumerate(years):
        value = C.count_value(F.try_element_at(fields, F.lit(i + 2)))
        if strict:
            value = F.when(value.isNull(), F.raise_error(F.concat(F.lit(f"malformed count line (year {year}): "), F.col(column)))).otherwise(value)
        cells.append(value.alias(str(year)))
    return lines.select(fields[0].alias(name), *cells)


def select_year_cells(lines: DataFrame, years: Sequence[int], keep: Sequence[str] = ()) -> DataFrame:
    """Long form restricted to ``years`` before expanding: only the chosen cells are
    extracted, so a filter on year costs one cell per line instead of 117."""
    wanted = sorted({y for y in years if C.FIRST_YEAR <= y <= C.LAST_YEAR})
    if not wanted:
        return lines.select(*keep, F.lit(None).cast("int").alias("year"), F.lit(None).cast("bigint").alias("count")).filter(F.lit(False))
    picked = F.array(
        *[
            F.struct(F.lit(y).alias("year"), C.count_value(F.try_element_at(F.col("fields"), F.lit(y - C.FIRST_YEAR + 2))).alias("count"))
            for y in wanted
        ]
    )
    return lines.select(*keep, F.inline(picked))


def strict_line_guard(fields: Column, where: Column) -> Column:
    """NULL when every present year cell is valid; otherwise raises (fails the job)."""
    bad = F.exists(C.present_year_cells(fields), lambda c: ~C.is_valid_count(c))
    return F.when(bad, F.raise_error(F.concat(F.lit("malformed count line: "), where)))


def line_problem(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add ``reason``: why a data line fails strict parsing, or NULL when it is well formed.

    ``empty`` for an empty line, ``short`` for fewer than 118 fields, ``bad_cell`` when one of
    the 117 count cells is malformed.
    """
    fields = F.col("fields")
    bad_cell = F.exists(C.present_year_cells(fields), lambda c: ~C.is_valid_count(c))
    reason = (
        F.when(F.col(column) == "", F.lit("empty"))
        .when(F.size(fields) < C.N_YEARS + 1, F.lit("short"))
        .when(bad_cell, F.lit("bad_cell"))
    )
    return lines.withColumn("reason", reason)


# ---------------------------------------------------------------------------------- wide


def drop_positions(df: DataFrame, positions: Sequence[int] = (1, 2, -2, -1)) -> DataFrame:
    """Drop columns by 0-based position; negative positions count from the end."""
    n = len(df.columns)
    dropped = {p % n for p in positions if -n <= p < n}
    return df.select(*[F.col(f"`{c}`") for i, c in enumerate(df.columns) if i not in dropped])


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Keep rows whose ``column`` starts with ``prefix``: code points compared exactly, no
    case folding, trimming or normalization. NULL never matches."""
    return df.filter(F.col(f"`{column}`").startswith(prefix))


def select_years(df: DataFrame, years: Sequence[int], name_column: str | None = None) -> DataFrame:
    """Keep only the given year columns (and ``name_column``) of a wide table, or the given
    years' rows of a long one (``year`` column). On the wide form this runs before any
    unpivot, so the other years are never read."""
    if "year" in df.columns:
        return df.filter(F.col("year").isin([int(y) for y in years]))
    cols = ([name_column] if name_column else []) + [str(y) for y in years if str(y) in df.columns]
    return df.select(*[F.col(f"`{c}`") for c in cols])


def wide_counts(df: DataFrame, name_column: str = C.NAME_FIELD) -> DataFrame:
    """Turn every year column of a wide table into a validated bigint count."""
    return df.select(
        *[
            F.col(f"`{c}`") if c == name_column else C.count_value(F.col(f"`{c}`").cast("string")).alias(c)
            for c in df.columns
        ]
    )


def sum_columns(wide: DataFrame, name_column: str = C.NAME_FIELD) -> DataFrame:
    """Sum every year column into one row (one NULL row when there is no input row)."""
    return wide.agg(*[F.sum(F.col(f"`{c}`")).alias(f"sum({c})") for c in wide.columns if c != name_column])


def unpivot_years(wide: DataFrame, name_column: str = C.NAME_FIELD) -> DataFrame:
    """Wide to long: ``name``, ``year``, ``count`` for every year column, zeros included."""
    years = [c for c in wide.columns if c != name_column]
    return wide.unpivot(F.col(f"`{name_column}`").alias("name"), [F.col(f"`{y}`") for y in years], "year", "count").select(
        "name", F.col("year").cast("int").alias("year"), F.col("count").cast("bigint").alias("count")
    )


def sum_by_key(df: DataFrame, key: str | Sequence[str], value: str = "count", name: str = "total") -> DataFrame:
    """Total of ``value`` per key; partial sums are combined map-side before the shuffle."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def sort_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*keys)
