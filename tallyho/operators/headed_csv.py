"""Count files read as headed CSV, from a table of their lines.

Each file's line 1 is its header; every other line is a record parsed with ``from_csv``
(comma separator, double quotes honoured, doubled quotes inside). Column names come from the
header, so the year columns are found by name, not position. All files must share the
first file's header; a file with a different header is rejected before any work is done.
Only the distinct header lines (one per distinct header, normally one) reach the driver.

:func:`totals_by_header` instead takes files of any layout together, each with its own header.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions import cells as C
from tallyho.functions.csv import csv_fields

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def header_line(lines: DataFrame) -> str:
    """The header shared by all files; raises naming a file whose header differs."""
    heads = lines.filter(F.col("line_no") == 1).select("file_name", C.strip_cr(F.col("line")).alias("header"))
    distinct = heads.groupBy("header").agg(F.min("file_name").alias("first_file")).orderBy("first_file").limit(2).collect()
    if not distinct:
        raise ValueError("no header line (line 1) in any file")
    if len(distinct) > 1:
        raise ValueError(
            f"file {distinct[1]['first_file']} has header {distinct[1]['header'][:60]!r}, "
            f"which differs from that of {distinct[0]['first_file']}"
        )
    return distinct[0]["header"]


def header_names(header: str) -> list[str]:
    return next(csv.reader(io.StringIO(header)))


def name_candidates(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines whose first CSV field can start with ``prefix``: the line itself starts with
    it, or the field is quoted. An exact superset, and a filter Parquet can apply."""
    if not prefix:
        return lines
    return lines.filter(F.col("line").startswith(prefix) | F.col("line").startswith('"'))


def parse_headed(lines: DataFrame, header: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records of all files as a wide DataFrame named by ``header``; cells stay strings.

    Header repeats inside a file are ordinary records. Missing cells are NULL, surplus
    cells are dropped. Only the columns used later are parsed (Catalyst narrows the
    ``from_csv`` schema to them).
    """
    names = header_names(header)
    schema = ", ".join(f"`{n}` STRING" for n in names)
    records = lines.filter(F.col("line_no") != 1).select(
        *keep, F.from_csv(C.strip_cr(F.col("line")), schema, CSV_OPTIONS).alias("r")
    )
    return records.select(*keep, *[F.col("r").getField(n).alias(n) for n in names])


def totals_by_header(lines: DataFrame, file: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """``year, total, files`` over files whose headers list any years in any order.

    Columns ``file`` tell files apart. A file's first line starting with ``JMÉNO,``, by
    ``line_no`` then ``line_id``, names its columns; those named by four digits are years. A file
    without one gives nothing, later headers are left out, and all other lines are data.

    Cells are added up by their place in the line before it is known what the place means, so
    one pass over the lines serves files of every layout. Headers come out of the same pass, one
    row for each of their cells.
    """
    header = C.is_header(F.col("line"))
    place = [F.when(header, F.col(c)).alias(c) for c in ("line_no", "line_id")]
    cells = lines.select(*file, header.alias("header"), *place, F.posexplode(csv_fields(C.strip_cr(F.col("line")))).alias("at", "cell"))
    named, count = F.when(F.col("header"), F.col("cell")).alias("name"), F.when(~F.col("header"), C.count_value(F.col("cell")))
    summed = cells.groupBy(*file, "at", "line_no", "line_id", named).agg(F.sum(count).alias("total"))
    # From here on, rows number as many as the files' columns and header cells.
    first = F.min(F.when(F.col("name").isNotNull(), F.struct("line_no", "line_id"))).over(Window.partitionBy(*file))
    naming = F.when(F.struct("line_no", "line_id") == F.col("first"), F.col("name"))
    columns = summed.withColumn("first", first).groupBy(*file, "at").agg(F.max(naming).alias("name"), F.sum("total").alias("total"))
    years = columns.filter(F.col("name").rlike(r"^[0-9]{4}\z")).groupBy(*file, F.col("name").cast("int").alias("year")).agg(F.sum("total").alias("total"))
    return years.groupBy("year").agg(F.sum("total").alias("total"), F.count("*").alias("files"))
