"""Queries over text lines (``text_lines``): tokens, word counts and counts per initial.

Every row of the table counts, including files delivered twice, unless a query says
otherwise. Counting is a plain aggregation, so a hot key (a file with a tenth of all lines,
an initial with a third of all tokens) is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions import text as T
from tallyho.operators import text as ops
from tallyho.sources import sinks, tables


def _text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.TEXT_LINES)


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every line with its 1-based position: ``line_id, position, token``."""
    return ops.tokenize(_text_lines(spark, folder), keep=("line_id",), positions=True)


def initial_counts_of(lines: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Token count per initial (first code point), optionally per extra ``keys``."""
    initials = ops.with_initial(ops.tokenize(lines, keep=keys))
    return ops.count_by(initials, [*keys, "initial"])


def word_counts_of(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct token, compared exactly: ``word, total``."""
    return ops.count_by(ops.tokenize(lines), ["token"]).withColumnRenamed("token", "word")


def initial_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts by first character over all text files: ``initial, total``."""
    return initial_counts_of(_text_lines(spark, folder))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every distinct token over all text files: ``word, total``."""
    return word_counts_of(_text_lines(spark, folder))


def initial_counts_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per initial for each text file: ``file_name, initial, total``."""
    return initial_counts_of(_text_lines(spark, folder), ("file_name",))


def initial_counts_by_dir(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per initial for each watched folder: ``dir, initial, total``."""
    return initial_counts_of(_text_lines(spark, folder), ("dir",))


def arrival_buckets(lines: DataFrame) -> DataFrame:
    """Add ``bucket``: the line's arrival hour in UTC, ``yyyy-MM-dd--HH``."""
    return lines.withColumn("bucket", sinks.utc_hour(F.col("arrived_at")))


def initial_counts_by_arrival_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per initial in hourly buckets of arrival time: ``bucket, initial, total``."""
    return initial_counts_of(arrival_buckets(_text_lines(spark, folder)), ("bucket",))


def initial_counts_distinct_files(spark: SparkSession, folder: str) -> DataFrame:
    """Initial counts where a file delivered more than once counts once (latest delivery).

    Lines are reduced to their tokens' initials first, so no text is shuffled.
    """
    initials = F.transform(T.tokens(F.col("line")), T.first_char).alias("initials")
    lines = _text_lines(spark, folder).select("file_name", "line_no", "line_id", "arrived_at", initials)
    latest = ops.latest_delivery(lines, "initials")
    return ops.count_by(latest.select(F.explode("initials").alias("initial")), ["initial"])


# ------------------------------------------------------------------------- deliveries


def deliveries_of(lines: DataFrame) -> DataFrame:
    """One row per delivery of a file (a file name and the time it was found):
    ``dir, file_name, modified_at, arrived_at, lines``. Pre-aggregated map-side, so a file
    holding a tenth of all lines shuffles one row per task."""
    return lines.groupBy("dir", "file_name", "arrived_at").agg(
        F.max("modified_at").alias("modified_at"), F.count(F.lit(1)).alias("lines")
    )


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once: ``file_name, deliveries, lines, first_arrived_at,
    last_arrived_at`` (lines summed over all deliveries)."""
    per_delivery = deliveries_of(_text_lines(spark, folder))
    files = per_delivery.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("lines").alias("lines"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    return files.filter(F.col("deliveries") > 1)


LATE_AFTER_HOURS = 24  # a delivery arriving more than a day after the file was modified is late


def late_text_files(spark: SparkSession, folder: str, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Deliveries found more than ``hours`` after their file was modified:
    ``dir, file_name, modified_at, arrived_at, lag_hours, lines``."""
    per_delivery = deliveries_of(_text_lines(spark, folder))
    lag_us = F.unix_micros("arrived_at") - F.unix_micros("modified_at")
    late = per_delivery.filter(lag_us > F.lit(hours * 3_600_000_000))
    return late.select(
        "dir", "file_name", "modified_at", "arrived_at", (lag_us / F.lit(3_600_000_000.0)).alias("lag_hours"), "lines"
    )


def arrival_lag_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival hour (UTC, ``yyyy-MM-dd--HH``): deliveries, lines, and the mean and
    largest lag of a delivery behind its file's modification, in hours."""
    per_delivery = arrival_buckets(deliveries_of(_text_lines(spark, folder)))
    lag_us = F.unix_micros("arrived_at") - F.unix_micros("modified_at")
    hours = F.lit(3_600_000_000.0)
    per_hour = per_delivery.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("lines").alias("lines"),
        F.sum(lag_us).alias("lag_us"),
        F.max(lag_us).alias("max_lag_us"),
    )
    return per_hour.select(
        "bucket",
        "deliveries",
        "lines",
        (F.col("lag_us") / F.col("deliveries") / hours).alias("mean_lag_hours"),
        (F.col("max_lag_us") / hours).alias("max_lag_hours"),
    )


# ------------------------------------------------------------------------- DuckDB SQL
# DuckDB statements over views named after the tables, compared with the plans in tests.

_TOKENS_SQL = r"""
WITH tok AS (
  SELECT line_id, file_name, dir, line_no, arrived_at, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token
  FROM text_lines
)
"""

TOKEN_POSITIONS_SQL = r"""
SELECT line_id, (generate_subscripts(t, 1))::INTEGER AS position, unnest(t) AS token
FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM text_lines)
"""

INITIAL_COUNTS_SQL = _TOKENS_SQL + "SELECT substring(token, 1, 1) AS initial, count(*)::BIGINT AS total FROM tok GROUP BY 1"

WORD_COUNTS_SQL = _TOKENS_SQL + "SELECT token AS word, count(*)::BIGINT AS total FROM tok GROUP BY 1"

INITIAL_COUNTS_PER_FILE_SQL = (
    _TOKENS_SQL + "SELECT file_name, substring(token, 1, 1) AS initial, count(*)::BIGINT AS total FROM tok GROUP BY 1, 2"
)

INITIAL_COUNTS_BY_DIR_SQL = (
    _TOKENS_SQL + "SELECT dir, substring(token, 1, 1) AS initial, count(*)::BIGINT AS total FROM tok GROUP BY 1, 2"
)

INITIAL_COUNTS_BY_ARRIVAL_HOUR_SQL = _TOKENS_SQL + r"""
SELECT strftime(timezone('UTC', arrived_at), '%Y-%m-%d--%H') AS bucket, substring(token, 1, 1) AS initial,
       count(*)::BIGINT AS total
FROM tok GROUP BY 1, 2
"""

LATEST_DELIVERY_INITIAL_COUNTS_SQL = r"""
WITH latest AS (
  SELECT line FROM text_lines
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY arrived_at DESC, line_id DESC) = 1
), tok AS (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM latest)
SELECT substring(token, 1, 1) AS initial, count(*)::BIGINT AS total FROM tok GROUP BY 1
"""

DUPLICATE_DELIVERIES_SQL = r"""
WITH d AS (SELECT file_name, arrived_at, count(*) AS lines FROM text_lines GROUP BY dir, file_name, arrived_at)
SELECT file_name, count(*)::BIGINT AS deliveries, sum(lines)::BIGINT AS lines,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM d GROUP BY file_name HAVING count(*) > 1
"""

LATE_TEXT_FILES_SQL = r"""
WITH d AS (
  SELECT dir, file_name, arrived_at, max(modified_at) AS modified_at, count(*) AS lines
  FROM text_lines GROUP BY dir, file_name, arrived_at
)
SELECT dir, file_name, modified_at, arrived_at,
       (epoch_us(arrived_at) - epoch_us(modified_at)) / 3600000000.0 AS lag_hours, lines::BIGINT AS lines
FROM d WHERE epoch_us(arrived_at) - epoch_us(modified_at) > 24 * 3600000000
"""

ARRIVAL_LAG_BY_HOUR_SQL = r"""
WITH d AS (
  SELECT arrived_at, max(modified_at) AS modified_at, count(*) AS lines
  FROM text_lines GROUP BY dir, file_name, arrived_at
)
SELECT strftime(timezone('UTC', arrived_at), '%Y-%m-%d--%H') AS bucket, count(*)::BIGINT AS deliveries,
       sum(lines)::BIGINT AS lines,
       sum(epoch_us(arrived_at) - epoch_us(modified_at))::DOUBLE / count(*) / 3600000000.0 AS mean_lag_hours,
       max(epoch_us(arrived_at) - epoch_us(modified_at)) / 3600000000.0 AS max_lag_hours
FROM d GROUP BY 1
"""
