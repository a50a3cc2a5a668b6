"""Streaming queries over the tables: each table's files are read as a stream.

Each query starts its stream with an ``availableNow`` trigger (read everything there is,
then stop), keeps its checkpoint and output in a fresh folder below the session's
checkpoint folder, and returns the final result read back from what the stream wrote.
The same ``start_*`` functions run continuously when given a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyho.operators import heavy_hitters as hh
from tallyho.operators import text as text_ops
from tallyho.operators import wide
from tallyho.plans.text import arrival_buckets
from tallyho.session import scratch_folder
from tallyho.sources import tables
from tallyho.streaming import archive
from tallyho.streaming import frames as sframes
from tallyho.streaming import render as srender
from tallyho.streaming import running
from tallyho.streaming import sinks as ssinks
from tallyho.streaming.sources import stream_table


def _folders(spark: SparkSession, purpose: str) -> tuple[str, str, str]:
    root = scratch_folder(spark, purpose)
    return f"{root}/output", f"{root}/checkpoint", f"{root}/state"


def year_cells_stream(count_lines: DataFrame) -> DataFrame:
    """Long form ``year, count`` of a stream of count-file lines (lenient parsing)."""
    return wide.unpivot_lines(wide.with_fields(wide.data_lines(count_lines)), keep=())


def totals_by_year_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running year totals as count files arrive; the final total per year."""
    output, checkpoint, _ = _folders(spark, "totals-by-year-stream")
    cells = year_cells_stream(stream_table(spark, folder, tables.COUNT_LINES))
    running.run_to_end(lambda: running.start_running_totals(cells, "year", output, checkpoint, value="count"))
    updates = ssinks.read_tuple_lines(spark, output, "year", "total", key_type="int")
    return ssinks.last_per_key(updates, "year", "total")


def _tokens_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of the table's files as a stream; a table is a few large files, so each
    micro-batch is spread over all cores before tokenizing."""
    lines = stream_table(spark, folder, tables.TEXT_LINES)
    return text_ops.tokenize(lines, partitions=spark.sparkContext.defaultParallelism)


def initial_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running token counts per initial as text files arrive; the last total per initial."""
    output, checkpoint, _ = _folders(spark, "initial-counts-stream")
    initials = text_ops.with_initial(_tokens_stream(spark, folder))
    running.run_to_end(lambda: running.start_running_totals(initials, "initial", output, checkpoint))
    return ssinks.last_per_key(ssinks.read_tuple_lines(spark, output, "initial", "total"), "initial", "total")


def word_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per distinct token as text files arrive; the last total per word."""
    output, checkpoint, _ = _folders(spark, "word-counts-stream")
    words = _tokens_stream(spark, folder).withColumnRenamed("token", "word")
    running.run_to_end(lambda: running.start_running_totals(words, "word", output, checkpoint))
    return ssinks.last_per_key(ssinks.read_tuple_lines(spark, output, "word", "total"), "word", "total")


def initial_counts_updates(spark: SparkSession, folder: str) -> DataFrame:
    """One running total per token: ``(initial, 1) … (initial, n)`` for each initial."""
    output, checkpoint, _ = _folders(spark, "initial-counts-updates")
    initials = text_ops.with_initial(_tokens_stream(spark, folder))
    running.run_to_end(lambda: running.start_per_record_updates(initials, "initial", output, checkpoint))
    return ssinks.read_tuple_lines(spark, output, "initial", "total").select("initial", "total")


def word_counts_updates(spark: SparkSession, folder: str) -> DataFrame:
    """One running total per token occurrence: ``(word, 1) … (word, n)`` for each word."""
    output, checkpoint, _ = _folders(spark, "word-counts-updates")
    words = _tokens_stream(spark, folder).withColumnRenamed("token", "word")
    running.run_to_end(lambda: running.start_per_record_updates(words, "word", output, checkpoint))
    return ssinks.read_tuple_lines(spark, output, "word", "total").select("word", "total")


def assemble_frames_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's frame, emitted once when all its rows have arrived on the stream."""
    output, checkpoint, _ = _folders(spark, "assemble-frames-stream")
    scanlines = stream_table(spark, folder, tables.SCANLINE_RESULTS)
    requests = tables.read_table(spark, folder, tables.RENDER_REQUESTS)
    running.run_to_end(lambda: srender.frames_sink(sframes.frames_from_stream(scanlines, requests), output, checkpoint))
    return spark.read.parquet(output).select("work_id", "width", "height", "pixels")


def render_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Requests rendered as they arrive (invalid ones quarantined); all pixels written."""
    output, checkpoint, _ = _folders(spark, "render-stream")
    requests = stream_table(spark, folder, tables.RENDER_REQUESTS)
    running.run_to_end(lambda: srender.start_render_stream(requests, output, checkpoint))
    return srender.rendered(spark, output)


def word_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate counts of frequent tokens in bounded memory (Misra-Gries summaries)."""
    tokens = text_ops.tokenize(tables.read_table(spark, folder, tables.TEXT_LINES))
    return hh.frequent(hh.summarize(tokens))


def archive_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines archived as they arrive, in hourly folders and files of about 1 MiB.

    Every row of the table with its ``bucket`` and ``archive_file``.
    """
    output, checkpoint, state = _folders(spark, "archive-text-stream")
    lines = arrival_buckets(stream_table(spark, folder, tables.TEXT_LINES)).select("line_id", "file_name", "line_no", "line", "bucket")
    running.run_to_end(lambda: archive.start_archive(lines, output, state, checkpoint))
    return archive.archived(spark, output, state).select("line_id", "file_name", "line_no", "line", "bucket", "archive_file")


# ------------------------------------------------------------------------- DuckDB SQL
# DuckDB statements for the final results, compared with the streams in tests.

_TOKEN_COUNTS_SQL = r"""
WITH tok AS (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM text_lines)
"""

PER_TOKEN_INITIAL_UPDATES_SQL = _TOKEN_COUNTS_SQL + r"""
SELECT initial, unnest(range(1, n + 1))::BIGINT AS total
FROM (SELECT substring(token, 1, 1) AS initial, count(*) AS n FROM tok GROUP BY 1)
"""

PER_TOKEN_WORD_UPDATES_SQL = _TOKEN_COUNTS_SQL + r"""
SELECT word, unnest(range(1, n + 1))::BIGINT AS total
FROM (SELECT token AS word, count(*) AS n FROM tok GROUP BY 1)
"""
