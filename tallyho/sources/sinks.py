"""Text sinks: headed CSV, ``key<TAB>value`` lines, ``(key,value)`` lines, hourly folders.

All writers go through ``DataFrameWriter`` so that output is committed by Spark's output
committer: a failed job leaves no partial files, and a retried task never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_COLUMN = "bucket"
# Output files roll at about 1 MiB. Spark closes files by record count, so the count is
# derived from the size and a typical (key,total) line of 16 bytes.
ROLL_BYTES = 1024 * 1024
TYPICAL_LINE_BYTES = 16
ROLL_RECORDS = ROLL_BYTES // TYPICAL_LINE_BYTES


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headed CSV; ``mode`` ``overwrite`` replaces earlier output, ``errorifexists`` refuses."""
    df.write.mode(mode).option("header", True).csv(path)


def tsv_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    return df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))


def write_tsv(df: DataFrame, path: str, key: str = "year", value: str = "total", mode: str = "overwrite") -> None:
    """``key<TAB>value`` lines without a header, in ``key`` order."""
    tsv_lines(df.orderBy(key), key, value).write.mode(mode).text(path)


def tuple_text(key: Column, value: Column) -> Column:
    """``(key,value)`` with nothing escaped; a NULL value prints as ``null``."""
    return F.concat(F.lit("("), key.cast("string"), F.lit(","), F.coalesce(value.cast("string"), F.lit("null")), F.lit(")"))


def tuple_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    return df.select(tuple_text(F.col(key), F.col(value)).alias("value"))


def write_tuples(df: DataFrame, path: str, key: str, value: str, mode: str = "overwrite") -> None:
    """``(key,value)`` text lines."""
    tuple_lines(df, key, value).write.mode(mode).text(path)


def hour_bucket(at: datetime | None = None) -> str:
    """The hourly folder name for ``at`` (default: now), in UTC."""
    at = at or datetime.now(timezone.utc)
    return at.astimezone(timezone.utc).strftime("%Y-%m-%d--%H")


def utc_hour(at: Column) -> Column:
    """Name of the hourly output folder of a timestamp, e.g. ``2024-11-22--13``, in UTC.

    Counted from the epoch, as a detour through the session's time zone would shift hours
    where its clocks change.
    """
    hours = F.floor(F.unix_seconds(at) / 3600)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(hours / 24).cast("int"))
    return F.concat(day.cast("string"), F.lit("--"), F.lpad(F.pmod(hours, F.lit(24)).cast("string"), 2, "0"))


def write_bucketed(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    bucket: str | Column | None = None,
    max_records_per_file: int = ROLL_RECORDS,
) -> None:
    """Append ``(key,value)`` lines to hourly folders below ``path``.

    With ``bucket`` a fixed hour string (default: the current hour, as a rolling file sink
    names it) the lines go to the folder ``path/<yyyy-MM-dd--HH>``. With ``bucket`` a
    column, each row goes to ``path/bucket=<its hour>``. Files roll after
    ``max_records_per_file`` lines, which bounds their size.
    """
    lines = tuple_text(F.col(key), F.col(value)).alias("value")
    writer_opts = {"maxRecordsPerFile": max_records_per_file}
    if bucket is None or isinstance(bucket, str):
        hour = bucket or hour_bucket()
        df.select(lines).write.mode("append").options(**writer_opts).text(f"{path.rstrip('/')}/{hour}")
        return
    out = df.select(bucket.alias(BUCKET_COLUMN), lines)
    out.write.mode("append").options(**writer_opts).partitionBy(BUCKET_COLUMN).text(path)


def write_files_per_key(df: DataFrame, path: str, key: str, order: Sequence[str], mode: str = "overwrite") -> None:
    """One text file per value of ``key`` (folder ``key=value``), lines in ``order``.

    All lines of one key go to one task so the file is whole and ordered; the writer keeps
    the sort, as it only needs the rows clustered by ``key``.
    """
    (
        df.repartition(F.col(key))
        .sortWithinPartitions(key, *order)
        .select(key, "value")
        .write.mode(mode)
        .partitionBy(key)
        .text(path)
    )
