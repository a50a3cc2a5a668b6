"""Idempotent micro-batch sinks for streams whose output is not append-only.

Spark's file sink only takes appended rows. Update streams (running totals) and streams
that keep their own tables go through ``foreachBatch``, which may run a batch again after
a failure. Each batch therefore writes to its own partition ``bucket=<hour>/batch=<id>``
with dynamic partition overwrite: a replay replaces exactly what the first attempt wrote.
The hour is taken from the batch timestamp, which Spark keeps in its offset log, so a
replayed batch lands in the same hourly folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.sources import sinks

BATCH_COLUMN = "batch"


def batch_hour() -> Column:
    """The hourly bucket of the current micro-batch, ``yyyy-MM-dd--HH`` in UTC."""
    return sinks.utc_hour(F.current_timestamp())


def write_batch_lines(df: DataFrame, batch_id: int, path: str, key: str, value: str) -> None:
    """Write one batch's ``(key,value)`` lines below ``path/bucket=<hour>/batch=<id>``.

    ``df`` must carry the ``bucket`` column (see :func:`batch_hour`).
    """
    lines = df.select(
        sinks.BUCKET_COLUMN, F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN), sinks.tuple_text(F.col(key), F.col(value)).alias("value")
    )
    (
        lines.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(sinks.BUCKET_COLUMN, BATCH_COLUMN)
        .text(path)
    )


def read_tuple_lines(spark, path: str, key: str, value: str, key_type: str = "string") -> DataFrame:
    """Read ``(key,value)`` lines written by the sinks, with their bucket and batch.

    The value follows the last comma, so a key may itself hold commas or parentheses.
    """
    return parse_tuple_lines(spark.read.text(path), key, value, key_type)


def parse_tuple_lines(raw: DataFrame, key: str, value: str, key_type: str = "string") -> DataFrame:
    """Parse ``(key,value)`` text lines (column ``value``); bucket and batch columns are kept."""
    line = F.col("value")
    tail = F.substring_index(line, ",", -1)
    number = F.substr(tail, F.lit(1), F.length(tail) - 1)
    parsed = raw.select(
        F.substr(line, F.lit(2), F.length(line) - F.length(tail) - 2).cast(key_type).alias(key),
        F.when(number != "null", number).cast("bigint").alias(value),
        *[c for c in (sinks.BUCKET_COLUMN, BATCH_COLUMN) if c in raw.columns],
    )
    return parsed


def last_per_key(updates: DataFrame, key: str, value: str) -> DataFrame:
    """The value of each key in the latest batch that updated it."""
    return updates.groupBy(key).agg(F.max_by(value, BATCH_COLUMN).alias(value))
