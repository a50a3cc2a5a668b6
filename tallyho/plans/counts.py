"""Queries over count files: a name per line and one count for each year 1900-2016.

Input is the ``count_lines`` table (``line_id, file_name, line_no, line``), its well-formed
counterpart ``clean_count_lines`` for strict jobs, or the ``export_lines`` table for the raw
spreadsheet export. Lines are split on every comma
(quotes not special) unless a query says it reads headed CSV.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions import cells as C
from tallyho.functions import csv as CSV
from tallyho.operators import headed_csv, wide
from tallyho.sources import tables

DEFAULT_PREFIX = "MA"  # name prefix of the prefix totals
DEFAULT_YEAR = 2016  # year of the prefix total


def _count_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.COUNT_LINES)


def _clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.CLEAN_COUNT_LINES)


def _parsed(lines: DataFrame) -> DataFrame:
    return wide.with_fields(wide.data_lines(lines))


# ------------------------------------------------------------------------- year totals


def year_totals(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Total of each year 1900-2016 over all data lines: ``year int, total bigint``.

    Lenient: malformed or absent cells add nothing, a year without any valid cell is NULL.
    Strict: the job fails on a data line that is empty, short or holds a malformed cell.
    """
    long = wide.unpivot_lines(_parsed(lines), keep=("file_name", "line_no"), strict=strict)
    return wide.sum_by_key(long, "year").select("year", "total")


def totals_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Year totals of the well-formed count files; a malformed data line fails the whole job."""
    return wide.sort_by_key(year_totals(_clean_lines(spark, folder), strict=True), "year")


def totals_by_year_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Year totals where malformed cells count as missing."""
    return wide.sort_by_key(year_totals(_count_lines(spark, folder), strict=False), "year")


def selected_years(lines: DataFrame, years: Sequence[int] = (DEFAULT_YEAR,)) -> DataFrame:
    """Totals for the listed years only; only those cells are read from each line."""
    picked = wide.select_year_cells(_parsed(lines), years)
    return wide.sum_by_key(picked, "year")


def selected_year_totals(spark: SparkSession, folder: str, years: Sequence[int] = (DEFAULT_YEAR,)) -> DataFrame:
    """Totals over all count files for a chosen list of years (default: 2016).

    Years outside 1900-2016 give no rows.
    """
    years = [y for y in years if y in C.YEARS]
    return wide.sort_by_key(_every_year(selected_years(_count_lines(spark, folder), years), years), "year")


def _every_year(totals: DataFrame, years: Sequence[int]) -> DataFrame:
    """``totals`` with a row for each of ``years``, also where there was no line to add up."""
    listed = totals.sparkSession.createDataFrame([(y,) for y in sorted(set(years))], "year int")
    return listed.join(totals, "year", "left")


def prefix_totals(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Totals of every year over data lines whose name starts with ``prefix``.

    No rows when no line matches. The prefix filter runs on the raw line (a line starts with
    its name), so it reaches the Parquet scan as a pushed ``StringStartsWith`` filter.
    """
    if "," in prefix:
        parsed = _parsed(lines).filter(F.col("name").startswith(prefix))
        long = wide.unpivot_lines(parsed, keep=("line_id",))
        return wide.sum_by_key(long, "year").select("year", "total")
    matching = lines.filter(F.col("line").startswith(prefix)) if prefix else lines
    return year_totals(matching, strict=False)


def prefix_totals_by_year(spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Totals for every year over names with a given prefix (default 'MA')."""
    return wide.sort_by_key(prefix_totals(_count_lines(spark, folder), prefix), "year")


# ------------------------------------------------------------------------- long form


def name_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data line and year: ``line_id, name, year, count`` (NULL if malformed)."""
    long = wide.unpivot_lines(_parsed(_count_lines(spark, folder)), keep=("line_id",))
    return long.select("line_id", "name", "year", "count")


def name_totals_of(lines: DataFrame) -> DataFrame:
    """Per distinct name: total of all valid cells over all years, and number of lines.

    The per-line total is summed before the shuffle, so the exchange carries one row per
    line (and, after the partial aggregate, one per name and partition).
    """
    parsed = _parsed(lines)
    per_line = parsed.select(
        "name",
        F.aggregate(
            F.transform(C.year_cells(F.col("fields")), C.count_value),
            F.lit(None).cast("bigint"),
            lambda acc, v: F.when(v.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast("bigint")) + v),
        ).alias("line_total"),
    )
    return per_line.groupBy("name").agg(F.sum("line_total").alias("total"), F.count(F.lit(1)).alias("lines"))


def name_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total count of each name over all years and all count files."""
    return name_totals_of(_count_lines(spark, folder))


def file_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Year totals per count file: ``file_name, year, total``."""
    long = wide.unpivot_lines(_parsed(_count_lines(spark, folder)), keep=("file_name",))
    return wide.sum_by_key(long, ["file_name", "year"]).select("file_name", "year", "total")


def initial_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per year for names grouped by their first code point (as stored)."""
    parsed = _parsed(_count_lines(spark, folder)).filter(F.col("name") != "")
    long = wide.unpivot_lines(parsed.withColumn("initial", F.substring("name", 1, 1)), keep=("initial",))
    return wide.sum_by_key(long, ["initial", "year"]).select("initial", "year", "total")


TOP_NAMES = 10  # names reported per year


def top_names_by_year(spark: SparkSession, folder: str, top: int = TOP_NAMES) -> DataFrame:
    """The ``top`` names with the highest valid count in each year (lenient parsing):
    ``year, rank, name, total``; ties go to the smaller name.

    Counts are summed per name and year first (combined map-side), so each year's ranking
    sorts one row per distinct name, however many lines and files repeat it.
    """
    long = wide.unpivot_lines(_parsed(_count_lines(spark, folder)), keep=())
    totals = wide.sum_by_key(long.filter(F.col("count").isNotNull()), ["year", "name"])
    order = Window.partitionBy("year").orderBy(F.col("total").desc(), F.col("name"))
    ranked = totals.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= top).select("year", F.col("rank").cast("int").alias("rank"), "name", "total")


def name_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per name with at least one positive count: the year of its highest total (the
    earliest such year on ties), that total, and its first and last year with a positive
    total: ``name, peak_year, peak_total, first_year, last_year`` (lenient parsing)."""
    long = wide.unpivot_lines(_parsed(_count_lines(spark, folder)), keep=())
    totals = wide.sum_by_key(long.filter(F.col("count").isNotNull()), ["name", "year"]).filter(F.col("total") > 0)
    peak = F.max(F.struct("total", (-F.col("year")).alias("neg_year")))
    per_name = totals.groupBy("name").agg(
        peak.alias("peak"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    return per_name.select(
        "name",
        (-F.col("peak.neg_year")).cast("int").alias("peak_year"),
        F.col("peak.total").alias("peak_total"),
        "first_year",
        "last_year",
    )


def name_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each name's share of all valid counts of its year (lenient parsing):
    ``name, year, total, share``, for every name and year with a valid count.

    The per-year totals have one row per year of the format (117 at most), a bound that
    holds whatever the input size, so they are broadcast to the per-name totals; a shuffle
    join on 117 keys would put each year in one task.
    """
    long = wide.unpivot_lines(_parsed(_count_lines(spark, folder)), keep=())
    totals = wide.sum_by_key(long.filter(F.col("count").isNotNull()), ["name", "year"])
    per_year = wide.sum_by_key(totals, "year", "total", "year_total")
    joined = totals.join(F.broadcast(per_year), "year")
    share = F.when(F.col("year_total") != 0, F.col("total").cast("double") / F.col("year_total"))
    return joined.select("name", "year", "total", share.alias("share"))


RISING_TOP = 20  # names reported by the rising-names report


def rising_names(spark: SparkSession, folder: str, from_year: int = 2000, to_year: int = 2016, top: int = RISING_TOP) -> DataFrame:
    """The ``top`` names whose share of their year's counts grew most from ``from_year`` to
    ``to_year``: ``rank, name, share_from, share_to, change`` (a name absent in a year has
    share 0; ties go to the smaller name).

    Only the two years' cells are read from each line. The ranking is an ordered take (each
    task keeps its best ``top`` rows), not a window over all names.
    """
    picked = wide.select_year_cells(_parsed(_count_lines(spark, folder)), [from_year, to_year], keep=("name",))
    totals = wide.sum_by_key(picked.filter(F.col("count").isNotNull()), ["name", "year"])
    per_year = wide.sum_by_key(totals, "year", "total", "year_total")
    share = F.when(F.col("year_total") != 0, F.col("total").cast("double") / F.col("year_total"))
    shares = totals.join(F.broadcast(per_year), "year").select("name", "year", share.alias("share"))
    per_name = shares.groupBy("name").agg(
        F.coalesce(F.max(F.when(F.col("year") == from_year, F.col("share"))), F.lit(0.0)).alias("share_from"),
        F.coalesce(F.max(F.when(F.col("year") == to_year, F.col("share"))), F.lit(0.0)).alias("share_to"),
    )
    change = (F.col("share_to") - F.col("share_from")).alias("change")
    best = per_name.select("name", "share_from", "share_to", change).orderBy(F.col("change").desc(), "name").limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("change").desc(), "name")).cast("int")
    return best.select(rank.alias("rank"), "name", "share_from", "share_to", "change")


# ------------------------------------------------------------------------- checks


def bad_lines(lines: DataFrame) -> DataFrame:
    """Each malformed data line with the reason it fails strict parsing."""
    checked = wide.line_problem(_parsed(lines))
    return checked.filter(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")


def bad_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """List each malformed count-file data line with the reason (empty, short, bad_cell)."""
    return bad_lines(_count_lines(spark, folder))


def file_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per count file: data lines, malformed lines (strict rule), distinct names, and how
    many of those names also occur in another file: ``file_name, lines, malformed, names,
    shared_names``. Spots duplicated or partial exports."""
    return file_coverage_of(_count_lines(spark, folder))


def file_coverage_of(lines: DataFrame) -> DataFrame:
    """:func:`file_coverage` over a table of count-file lines.

    Names are reduced to distinct ``(name, file)`` pairs before counting files per name,
    so a name repeated in every file costs one row per file, not per line.
    """
    checked = wide.line_problem(_parsed(lines))
    per_file = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("reason").alias("malformed"),
        F.countDistinct("name").alias("names"),
    )
    pairs = checked.select("name", "file_name").distinct()
    files_per_name = pairs.groupBy("name").agg(F.count(F.lit(1)).alias("files"))
    shared = (
        pairs.join(files_per_name.filter(F.col("files") > 1), "name")
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("shared_names"))
    )
    return per_file.join(shared, "file_name", "left").select(
        "file_name", "lines", "malformed", "names", F.coalesce("shared_names", F.lit(0)).cast("bigint").alias("shared_names")
    )


# ------------------------------------------------------------------------- prefix total


def prefix_year_total_of(lines: DataFrame, prefix: str = DEFAULT_PREFIX, year: int = DEFAULT_YEAR) -> DataFrame:
    """One ``(year, total)`` row for names starting with ``prefix``, from headed CSV records.

    Only the name and the one year column are parsed. No rows when no record matches; the
    total is NULL when none of the matching cells is valid.
    """
    header = headed_csv.header_line(lines)
    name_col = headed_csv.header_names(header)[0]
    records = headed_csv.parse_headed(headed_csv.name_candidates(lines, prefix), header)
    chosen = wide.select_years(wide.filter_prefix(records, name_col, prefix), [year], name_column=name_col)
    counted = wide.wide_counts(chosen, name_col)
    summed = counted.agg(F.sum(F.col(f"`{year}`")).alias("total"), F.count(F.lit(1)).alias("rows"))
    return summed.filter(F.col("rows") > 0).select(F.lit(year).cast("int").alias("year"), "total")


def prefix_year_total(spark: SparkSession, folder: str) -> DataFrame:
    """Total for 2016 over names starting with 'MA', with each file read as headed CSV."""
    return prefix_year_total_of(_count_lines(spark, folder))


def prefix_year_pairs_of(lines: DataFrame, prefix: str = DEFAULT_PREFIX, year: int = DEFAULT_YEAR) -> DataFrame:
    """The same total computed as ``(year, count)`` pairs summed by key.

    The year is chosen before the wide rows are unpivoted into pairs: a filter on the pair's
    key cannot be pushed through the unpivot, so choosing first avoids 116 pairs per row.
    """
    header = headed_csv.header_line(lines)
    name_col = headed_csv.header_names(header)[0]
    records = headed_csv.parse_headed(headed_csv.name_candidates(lines, prefix), header)
    chosen = wide.select_years(wide.filter_prefix(records, name_col, prefix), [year], name_column=name_col)
    pairs = wide.unpivot_years(wide.wide_counts(chosen, name_col), name_col)
    return wide.sum_by_key(wide.select_years(pairs, [year]), "year")


def prefix_year_total_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The 2016 total for 'MA' names, summed as (year, count) pairs."""
    return prefix_year_pairs_of(_count_lines(spark, folder))


def prefix_year_lines_of(lines: DataFrame, prefix: str = DEFAULT_PREFIX, year: int = DEFAULT_YEAR) -> DataFrame:
    """The total for ``year`` from raw lines split on commas, strictly parsed.

    A matching line with a malformed count cell fails the job; a short matching line adds
    only the years it has. The prefix is tested on the raw line, so a quoted name never
    matches a prefix that does not start with a quote.
    """
    matching = _parsed(lines.filter(F.col("line").startswith(prefix)))
    where = F.concat(F.lit("file_name="), F.col("file_name"), F.lit(" line_no="), F.col("line_no").cast("string"))
    guard = wide.strict_line_guard(F.col("fields"), where)
    cell = C.count_value(F.try_element_at(F.col("fields"), F.lit(year - C.FIRST_YEAR + 2)))
    value = F.coalesce(guard.cast("bigint"), cell)
    summed = matching.agg(F.sum(value).alias("total"), F.count(F.lit(1)).alias("rows"))
    return summed.filter(F.col("rows") > 0).select(F.lit(year).cast("int").alias("year"), "total")


def prefix_year_total_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The 2016 total for 'MA' names from raw lines, strictly parsed."""
    return prefix_year_lines_of(_clean_lines(spark, folder))


# ------------------------------------------------------------------------- raw export

EXPORT_HEAD_FIELDS = 3  # name, code and sex precede the counts in the export
EXPORT_TAIL_FIELDS = 2  # source tag and note follow them


def cleaned_export(export: DataFrame) -> DataFrame:
    """Export lines rebuilt as count-file lines: field 1 and fields 4 … n-2 of each line.

    Lines are parsed as CSV (quotes honoured); empty lines are dropped; a kept field that
    holds a comma, quote or line break is quoted again. ``line_id, file_name, line_no, line``.
    """
    stripped = export.select("line_id", "file_name", "line_no", C.strip_cr(F.col("line")).alias("text"))
    with_fields = stripped.filter(F.col("text") != "").withColumn("fields", CSV.csv_fields(F.col("text")))
    n = F.size("fields")
    kept = F.when(
        n >= EXPORT_HEAD_FIELDS + EXPORT_TAIL_FIELDS,
        F.concat(F.slice("fields", 1, 1), F.slice("fields", EXPORT_HEAD_FIELDS + 1, n - EXPORT_HEAD_FIELDS - EXPORT_TAIL_FIELDS)),
    ).otherwise(F.slice("fields", 1, 1))
    return with_fields.select("line_id", "file_name", "line_no", CSV.csv_join(kept).alias("line"))


def export_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """The raw spreadsheet export turned into count-file lines."""
    return cleaned_export(tables.read_table(spark, folder, tables.EXPORT_LINES))


def export_year_totals(export: DataFrame) -> DataFrame:
    """Lenient year totals straight from the export (quotes honoured)."""
    text = C.strip_cr(F.col("line"))
    rows = export.select(text.alias("text")).filter(F.col("text") != "").select(CSV.csv_fields(F.col("text")).alias("fields"))
    rows = rows.filter(F.col("fields")[0] != C.NAME_FIELD)
    cells = F.slice(
        F.concat(F.col("fields"), F.array_repeat(F.lit(None).cast("string"), EXPORT_HEAD_FIELDS + C.N_YEARS)),
        EXPORT_HEAD_FIELDS + 1,
        C.N_YEARS,
    )
    long = rows.select(F.posexplode(cells).alias("pos", "cell")).select(
        (F.col("pos") + C.FIRST_YEAR).cast("int").alias("year"), C.count_value(F.col("cell")).alias("count")
    )
    return wide.sum_by_key(long, "year")


def export_totals_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Year totals from the raw export: clean-up followed by lenient year totals."""
    return wide.sort_by_key(_every_year(export_year_totals(tables.read_table(spark, folder, tables.EXPORT_LINES)), C.YEARS), "year")


def headed_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Year totals over raw exports and count files together: ``year, total, files``.

    Each file's own header says which of its columns hold which years.
    """
    columns = ["file_name", "line_no", "line_id", "line"]
    read = lambda table: tables.read_table(spark, folder, table).select(F.lit(table).alias("source"), *columns)
    return headed_csv.totals_by_header(read(tables.COUNT_LINES).unionByName(read(tables.EXPORT_LINES)), ("source", "file_name"))


# ------------------------------------------------------------------------- DuckDB SQL
# DuckDB statements over views named after the tables; they state each result
# independently of the Spark plans above and are compared with them in the tests.

_COUNT_CELLS_SQL = r"""
WITH d AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM count_lines WHERE NOT starts_with(line, 'JMÉNO,')
), f AS (SELECT *, string_split(text, ',') AS fields FROM d),
c AS (
  SELECT line_id, file_name, line_no, text, fields[1] AS name, (1900 + k)::INTEGER AS year,
         fields[k + 2] AS cell,
         CASE WHEN regexp_full_match(trim(fields[k + 2], ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(fields[k + 2], ' ') AS BIGINT) END AS count
  FROM f, range(117) t(k)
)
"""

_CLEAN_CELLS_SQL = _COUNT_CELLS_SQL.replace("FROM count_lines", "FROM clean_count_lines")

STRICT_YEAR_TOTALS_SQL = _CLEAN_CELLS_SQL + r"""
SELECT year, (CASE WHEN (SELECT count(*) FROM c WHERE count IS NULL) > 0 THEN error('malformed count line')
                   ELSE sum(count) END)::BIGINT AS total
FROM c GROUP BY year ORDER BY year
"""

STRICT_PREFIX_LINES_TOTAL_SQL = r"""
WITH d AS (
  SELECT CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM clean_count_lines WHERE NOT starts_with(line, 'JMÉNO,') AND starts_with(line, 'MA')
), f AS (SELECT string_split(text, ',') AS fields FROM d),
c AS (
  SELECT len(list_filter(fields[2:118], lambda x: NOT coalesce(regexp_full_match(trim(x, ' '), '[+-]?[0-9]+')
                                                   AND TRY_CAST(trim(x, ' ') AS BIGINT) IS NOT NULL, false))) AS bad,
         CASE WHEN regexp_full_match(trim(fields[118], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(fields[118], ' ') AS BIGINT) END AS v
  FROM f
)
SELECT 2016 AS year, (CASE WHEN max(bad) > 0 THEN error('malformed count line') ELSE sum(v) END)::BIGINT AS total
FROM c HAVING count(*) > 0
"""

LENIENT_YEAR_TOTALS_SQL = _COUNT_CELLS_SQL + "SELECT year, sum(count)::BIGINT AS total FROM c GROUP BY year ORDER BY year"

SELECTED_YEAR_TOTALS_SQL = _COUNT_CELLS_SQL + "SELECT year, sum(count)::BIGINT AS total FROM c WHERE year IN (2016) GROUP BY year"

PREFIX_YEAR_TOTALS_SQL = (
    _COUNT_CELLS_SQL + "SELECT year, sum(count)::BIGINT AS total FROM c WHERE starts_with(text, 'MA') GROUP BY year"
)

NAME_YEAR_COUNTS_SQL = _COUNT_CELLS_SQL + "SELECT line_id, name, year, count FROM c"

NAME_TOTALS_SQL = (
    _COUNT_CELLS_SQL
    + "SELECT name, sum(count)::BIGINT AS total, count(DISTINCT line_id)::BIGINT AS lines FROM c GROUP BY name"
)

FILE_YEAR_TOTALS_SQL = (
    _COUNT_CELLS_SQL + "SELECT file_name, year, sum(count)::BIGINT AS total FROM c GROUP BY file_name, year"
)

INITIAL_YEAR_TOTALS_SQL = (
    _COUNT_CELLS_SQL
    + "SELECT substring(name, 1, 1) AS initial, year, sum(count)::BIGINT AS total FROM c WHERE name <> '' GROUP BY 1, 2"
)

BAD_COUNT_LINES_SQL = _COUNT_CELLS_SQL + r"""
, per_line AS (
  SELECT line_id, file_name, line_no, any_value(text) AS text, any_value(len(string_split(text, ','))) AS n_fields,
         bool_or(cell IS NOT NULL AND count IS NULL) AS bad_cell
  FROM c GROUP BY line_id, file_name, line_no
)
SELECT line_id, file_name, line_no,
       CASE WHEN text = '' THEN 'empty' WHEN n_fields < 118 THEN 'short' WHEN bad_cell THEN 'bad_cell' END AS reason
FROM per_line WHERE text = '' OR n_fields < 118 OR bad_cell
"""

_CSV_FIELDS_SQL = r"""list_transform(regexp_extract_all(',' || {text}, ',("(?:[^"]|"")*"|[^,]*)', 1),
  lambda x: CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:-2], '""', '"') ELSE x END)"""

HEADED_PREFIX_TOTAL_SQL = r"""
WITH d AS (
  SELECT CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM count_lines WHERE line_no <> 1
), f AS (SELECT """ + _CSV_FIELDS_SQL.format(text="text") + r""" AS fields FROM d)
SELECT 2016 AS year,
       sum(CASE WHEN regexp_full_match(trim(fields[118], ' '), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(fields[118], ' ') AS BIGINT) END)::BIGINT AS total
FROM f WHERE starts_with(fields[1], 'MA') HAVING count(*) > 0
"""

EXPORT_YEAR_TOTALS_SQL = r"""
WITH d AS (
  SELECT CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM export_lines
), f AS (SELECT """ + _CSV_FIELDS_SQL.format(text="text") + r""" AS fields FROM d WHERE text <> ''),
c AS (
  SELECT (1900 + k)::INTEGER AS year,
         CASE WHEN regexp_full_match(trim(fields[k + 4], ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(fields[k + 4], ' ') AS BIGINT) END AS count
  FROM f, range(117) t(k) WHERE fields[1] <> 'JMÉNO'
)
SELECT year, sum(count)::BIGINT AS total FROM c GROUP BY year ORDER BY year
"""

EXPORT_CLEANUP_SQL = r"""
WITH d AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM export_lines
), f AS (SELECT line_id, file_name, line_no, """ + _CSV_FIELDS_SQL.format(text="text") + r""" AS fields FROM d WHERE text <> ''),
k AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN len(fields) >= 5 THEN list_concat(fields[1:1], fields[4:len(fields) - 2]) ELSE fields[1:1] END AS kept
  FROM f
)
SELECT line_id, file_name, line_no,
       array_to_string(list_transform(kept, lambda x: CASE WHEN regexp_matches(x, '[,"\r\n]')
                                                     THEN '"' || replace(x, '"', '""') || '"' ELSE x END), ',') AS line
FROM k
"""

TOP_NAMES_BY_YEAR_SQL = _COUNT_CELLS_SQL + r"""
, totals AS (SELECT year, name, sum(count)::BIGINT AS total FROM c WHERE count IS NOT NULL GROUP BY year, name)
SELECT year, rank::INTEGER AS rank, name, total FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY total DESC, name) AS rank FROM totals
) WHERE rank <= 10
"""

NAME_TREND_SQL = _COUNT_CELLS_SQL + r"""
, totals AS (SELECT name, year, sum(count)::BIGINT AS total FROM c WHERE count IS NOT NULL GROUP BY name, year HAVING sum(count) > 0)
SELECT name, arg_max(year, (total, -year))::INTEGER AS peak_year, max(total)::BIGINT AS peak_total,
       min(year)::INTEGER AS first_year, max(year)::INTEGER AS last_year
FROM totals GROUP BY name
"""

NAME_SHARE_BY_YEAR_SQL = _COUNT_CELLS_SQL + r"""
, totals AS (SELECT name, year, sum(count)::BIGINT AS total FROM c WHERE count IS NOT NULL GROUP BY name, year),
per_year AS (SELECT year, sum(total) AS year_total FROM totals GROUP BY year)
SELECT name, year, total, CASE WHEN year_total <> 0 THEN total::DOUBLE / year_total::DOUBLE END AS share
FROM totals JOIN per_year USING (year)
"""

RISING_NAMES_SQL = _COUNT_CELLS_SQL + r"""
, totals AS (SELECT name, year, sum(count)::BIGINT AS total FROM c WHERE count IS NOT NULL AND year IN (2000, 2016) GROUP BY name, year),
per_year AS (SELECT year, sum(total) AS year_total FROM totals GROUP BY year),
shares AS (SELECT name, year, CASE WHEN year_total <> 0 THEN total::DOUBLE / year_total::DOUBLE END AS share
           FROM totals JOIN per_year USING (year)),
per_name AS (
  SELECT name, coalesce(max(share) FILTER (WHERE year = 2000), 0.0) AS share_from,
         coalesce(max(share) FILTER (WHERE year = 2016), 0.0) AS share_to
  FROM shares GROUP BY name
)
SELECT rank::INTEGER AS rank, name, share_from, share_to, change FROM (
  SELECT *, share_to - share_from AS change, row_number() OVER (ORDER BY share_to - share_from DESC, name) AS rank FROM per_name
) WHERE rank <= 20
"""

FILE_COVERAGE_SQL = _COUNT_CELLS_SQL + r"""
, lines AS (
  SELECT line_id, any_value(file_name) AS file_name, any_value(name) AS name, any_value(text) AS text,
         any_value(len(string_split(text, ','))) AS n_fields, bool_or(cell IS NOT NULL AND count IS NULL) AS bad_cell
  FROM c GROUP BY line_id
), per_file AS (
  SELECT file_name, count(*)::BIGINT AS lines,
         count(*) FILTER (WHERE text = '' OR n_fields < 118 OR bad_cell)::BIGINT AS malformed,
         count(DISTINCT name)::BIGINT AS names
  FROM lines GROUP BY file_name
), pairs AS (SELECT DISTINCT name, file_name FROM lines),
multi AS (SELECT name FROM pairs GROUP BY name HAVING count(*) > 1),
shared AS (SELECT file_name, count(*) AS shared_names FROM pairs JOIN multi USING (name) GROUP BY file_name)
SELECT file_name, lines, malformed, names, coalesce(shared_names, 0)::BIGINT AS shared_names
FROM per_file LEFT JOIN shared USING (file_name)
"""

HEADED_YEAR_TOTALS_SQL = r"""
WITH l AS (
  SELECT source || file_name AS file, line_no, line_id, starts_with(line, 'JMÉNO,') AS header,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM (SELECT 'c' AS source, * FROM count_lines UNION ALL SELECT 'e', * FROM export_lines)
), f AS (SELECT *, """ + _CSV_FIELDS_SQL.format(text="text") + r""" AS fields FROM l),
h AS (SELECT file, arg_min(fields, (line_no, line_id)) AS names FROM f WHERE header GROUP BY file),
y AS (SELECT file, unnest(names) AS name, generate_subscripts(names, 1) AS pos FROM h),
years AS (SELECT file, pos, name::INTEGER AS year FROM y WHERE regexp_full_match(name, '[0-9]{4}')),
sums AS (
  SELECT file, year, sum(CASE WHEN regexp_full_match(trim(fields[pos], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(fields[pos], ' ') AS BIGINT) END) AS total
  FROM years LEFT JOIN (SELECT * FROM f WHERE NOT header) USING (file) GROUP BY ALL
)
SELECT year, sum(total)::BIGINT AS total, count(*)::BIGINT AS files FROM sums GROUP BY year
"""
