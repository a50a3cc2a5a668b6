"""Streaming sources: new files of a table folder, or new text files in watched folders."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.sources import tables


# A file source forgets, and skips, files dated this long before the newest one it has seen.
# The default keeps every file. It remembers their names on the driver, so move processed
# files out of a folder that gathers millions of them, or pass a shorter age.
KEEP_ALL = "36500d"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_file_age: str = KEEP_ALL) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, or one file) as they appear.

    The schema is taken from the files present when the stream starts. A single file is
    streamed through its folder with a file-name filter, as file sources watch folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``: each new Parquet file is new input."""
    return stream_parquet(spark, tables.table_path(folder, name), max_files_per_trigger)


def watch_lines(
    spark: SparkSession,
    paths: Sequence[str],
    max_files_per_trigger: int | None = None,
    max_file_age: str = KEEP_ALL,
    processed: str | None = None,
) -> DataFrame:
    """Lines of new text files in each watched folder and below it: ``dir, file_name, line``.

    With ``processed``, a folder outside those watched, Spark moves files there once a later batch
    has begun, so watched folders stay small.

    Each folder is its own file source, so folders can live on different file systems;
    the sources are unioned into one stream.
    """
    streams = []
    for path in paths:
        reader = spark.readStream.format("text").option("recursiveFileLookup", True).option("maxFileAge", max_file_age)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if processed:
            reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", processed)
        lines = reader.load(path).select(
            F.lit(path).alias("dir"), F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
        )
        streams.append(lines)
    return reduce(DataFrame.unionByName, streams)
