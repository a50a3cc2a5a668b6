"""File-to-file jobs: read folders of text or CSV files, write the text formats.

Each job is what a scheduler runs: input paths (folders or files, local or on a cluster
file system) and one output folder. Writers replace or refuse existing output as the
``mode`` says (``overwrite`` or ``errorifexists``); hourly sinks append.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyho.functions import cells as C
from tallyho.operators import raster, wide
from tallyho.operators import text as text_ops
from tallyho.plans import counts
from tallyho.session import scratch_folder
from tallyho.sources import files, sinks, tables
from tallyho.streaming import archive, running
from tallyho.streaming.sinks import batch_hour, parse_tuple_lines
from tallyho.streaming.sources import watch_lines

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def year_totals_job(spark: SparkSession, inputs: Sequence[str], output: str, strict: bool = True, mode: str = "errorifexists") -> None:
    """Year totals of every count file below ``inputs`` as ``year<TAB>total`` lines.

    Header lines are dropped wherever they occur. In strict mode a malformed data line
    fails the job before anything is written.
    """
    lines = wide.with_fields(wide.data_lines(files.read_lines(spark, inputs)))
    long = wide.unpivot_lines(lines, keep=("file_name",), strict=strict)
    sinks.write_tsv(wide.sum_by_key(long, "year"), output, "year", "total", mode=mode)


def prefix_total_csv_job(
    spark: SparkSession, inputs: Sequence[str], output: str, prefix: str = counts.DEFAULT_PREFIX, year: int = counts.DEFAULT_YEAR, mode: str = "overwrite"
) -> None:
    """The prefix total from headed CSV files, written as headed CSV ``sum(<year>)``.

    Every file's header must match the expected columns; the read fails otherwise.
    """
    records = files.read_wide_csv(spark, inputs)
    chosen = wide.select_years(wide.filter_prefix(records, C.NAME_FIELD, prefix), [year], name_column=C.NAME_FIELD)
    summed = wide.sum_columns(wide.wide_counts(chosen))
    sinks.write_csv(summed.coalesce(1), output, mode=mode)


def prefix_pairs_job(
    spark: SparkSession, inputs: Sequence[str], output: str, prefix: str = counts.DEFAULT_PREFIX, year: int = counts.DEFAULT_YEAR, mode: str = "overwrite"
) -> None:
    """The prefix total summed as ``(year, count)`` pairs, written as ``(year,total)`` lines."""
    records = files.read_wide_csv(spark, inputs)
    chosen = wide.select_years(wide.filter_prefix(records, C.NAME_FIELD, prefix), [year], name_column=C.NAME_FIELD)
    pairs = wide.unpivot_years(wide.wide_counts(chosen))
    sinks.write_tuples(wide.sum_by_key(pairs, "year"), output, "year", "total", mode=mode)


def prefix_lines_job(
    spark: SparkSession, inputs: Sequence[str], output: str, prefix: str = counts.DEFAULT_PREFIX, year: int = counts.DEFAULT_YEAR, mode: str = "overwrite"
) -> None:
    """The prefix total from raw lines (strict), written as ``(year,total)`` lines."""
    lines = files.read_lines(spark, inputs).withColumn("line_no", F.lit(0))
    result = counts.prefix_year_lines_of(wide.skip_header(lines), prefix, year)
    sinks.write_tuples(result, output, "year", "total", mode=mode)


def export_cleanup_job(export: DataFrame, output: str, mode: str = "overwrite") -> None:
    """Cleaned export lines, one CSV file per input file (``file_name=…`` folders), in
    line order. ``export`` has the columns of the ``export_lines`` table."""
    cleaned = counts.cleaned_export(export).withColumnRenamed("line", "value")
    sinks.write_files_per_key(cleaned, output, "file_name", ["line_no"], mode=mode)


def run_text_job(
    spark: SparkSession,
    inputs: Sequence[str] | DataFrame,
    output: str,
    discovery_interval: str | None = None,
    checkpoint: str | None = None,
    key: str = "initial",
    max_records_per_file: int = sinks.ROLL_RECORDS,
):
    """Token counts over the text files below ``inputs``, per initial (``key="initial"``)
    or per word (``key="word"``). ``inputs`` may also be a DataFrame with a column ``line``,
    a streaming one if there is a ``discovery_interval``.

    Without ``discovery_interval`` the job reads what is there, appends the totals as
    ``(key,total)`` lines to the folder of the current hour and ends. With one (e.g.
    ``"10 seconds"``) it watches the folders for new files and appends each micro-batch's
    changed totals to hourly folders; it returns the running query. Both modes end with
    the same last total per key.
    """
    if key not in ("initial", "word"):
        raise ValueError("key must be 'initial' or 'word'")

    def keyed(lines: DataFrame) -> DataFrame:
        tokens = text_ops.tokenize(lines)
        return text_ops.with_initial(tokens) if key == "initial" else tokens.withColumnRenamed("token", "word")

    if discovery_interval is None:
        lines = inputs if isinstance(inputs, DataFrame) else files.read_lines(spark, inputs)
        totals = text_ops.count_by(keyed(lines), [key])
        sinks.write_bucketed(totals, output, key, "total", max_records_per_file=max_records_per_file)
        return None
    if checkpoint is None:
        raise ValueError("a stream needs a checkpoint folder")
    lines = inputs if isinstance(inputs, DataFrame) else watch_lines(spark, inputs)
    return running.start_running_totals(keyed(lines), key, output, checkpoint, processing_time=discovery_interval)


def initial_counts_job(
    spark: SparkSession,
    inputs: Sequence[str] | DataFrame,
    output: str,
    discovery_interval: str | None = None,
    checkpoint: str | None = None,
    max_records_per_file: int = sinks.ROLL_RECORDS,
):
    """Token counts per initial: :func:`run_text_job` with ``key="initial"``."""
    return run_text_job(spark, inputs, output, discovery_interval, checkpoint, "initial", max_records_per_file)


def initial_counts_output(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`initial_counts_job` over table ``text_lines`` and read back its output."""
    output = scratch_folder(spark, "initial-counts")
    initial_counts_job(spark, tables.read_table(spark, folder, tables.TEXT_LINES), output)
    lines = spark.read.option("recursiveFileLookup", True).text(output)
    return parse_tuple_lines(lines, "initial", "total").select("initial", "total")


def archive_text_job(
    spark: SparkSession, inputs: Sequence[str], output: str, checkpoint: str, processed: str | None = None, discovery_interval: str | None = None
):
    """Archive the lines of text files arriving below ``inputs`` in hourly folders of 1 MiB files.

    Read them with :func:`tallyho.streaming.archive.archived` (state: ``checkpoint/sizes``).
    Files already archived are moved to ``processed`` if given. Without ``discovery_interval`` the
    job takes what is there and ends. Returns the streaming query.
    """
    lines = watch_lines(spark, inputs, processed=processed).withColumn(sinks.BUCKET_COLUMN, batch_hour())
    return archive.start_archive(lines, output, f"{checkpoint}/sizes", f"{checkpoint}/stream", processing_time=discovery_interval)


def word_counts_job(spark: SparkSession, inputs: Sequence[str], output: str) -> None:
    """Occurrences of every token below ``inputs``, appended as ``(word,total)`` lines to
    the folder of the current hour."""
    totals = text_ops.count_by(text_ops.tokenize(files.read_lines(spark, inputs)), ["token"])
    sinks.write_bucketed(totals, output, "token", "total")


def arrival_hour_job(text_lines: DataFrame, output: str) -> None:
    """Initial counts per arrival hour, each hour's ``(initial,total)`` lines written below
    ``bucket=yyyy-MM-dd--HH``."""
    from tallyho.plans.text import arrival_buckets, initial_counts_of

    counted = initial_counts_of(arrival_buckets(text_lines), ("bucket",))
    sinks.write_bucketed(counted, output, "initial", "total", bucket=F.col("bucket"))


def quarantine_job(requests: DataFrame, output: str, mode: str = "overwrite") -> None:
    """Invalid render requests with their reason, kept aside as Parquet."""
    raster.quarantine(requests).write.mode(mode).parquet(output)


def _write_pngs(output: str):
    def write(batches):
        import pandas as pd
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(output) if "://" in output else (pafs.LocalFileSystem(), output)
        fs.create_dir(base, recursive=True)
        for pdf in batches:
            paths = []
            for work_id, data in zip(pdf["work_id"], pdf["png"]):
                path = f"{base}/{int(work_id)}.png"
                with fs.open_output_stream(path) as out:
                    out.write(bytes(data))
                paths.append(path)
            yield pd.DataFrame({"work_id": pdf["work_id"], "path": paths})

    return write


def png_files_job(pngs: DataFrame, output: str) -> DataFrame:
    """Write each row's ``png`` bytes to ``output/<work_id>.png``; returns the paths.

    A retried task rewrites the same file names, so the folder ends with one file per
    request. Files are written by the tasks, never gathered on the driver.
    """
    schema = T.StructType([T.StructField("work_id", T.LongType()), T.StructField("path", T.StringType())])
    return pngs.select("work_id", "png").mapInPandas(_write_pngs(output), schema)
