"""Batch readers for files: text lines of whole folders, and headed CSV count files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyho.functions import cells as C


def read_lines(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Every line of every file below ``paths`` (folders are read recursively):
    ``file_name, line``. Lines are split on LF, CR or CRLF."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.option("recursiveFileLookup", True).text(paths)
    return df.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def wide_schema(years: Sequence[int] = C.YEARS, name: str = C.NAME_FIELD) -> T.StructType:
    """Schema of a count file: the name, then one integer column per year."""
    return T.StructType([T.StructField(name, T.StringType())] + [T.StructField(str(y), T.StringType()) for y in years])


def read_wide_csv(spark: SparkSession, paths: Sequence[str] | str, schema: T.StructType | None = None) -> DataFrame:
    """Headed CSV count files as a wide table (cells as strings, validated later).

    The columns are those of ``schema``, or else of the first file's header, whatever years it
    names. Every file's header must name them all in this order: a file whose header differs
    fails the read instead of being misread by position. Spark compares only the columns it
    parses, so all are parsed, whichever the query uses.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if schema is None:
        schema = spark.read.option("header", True).option("quote", '"').option("escape", '"').csv(paths).schema
    return (
        spark.read.schema(schema)
        .option("columnPruning", False)
        .option("header", True)
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )
