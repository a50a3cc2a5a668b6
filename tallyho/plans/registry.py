"""A clean registry of people per name, sex and birth year, loaded from the raw export."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions import cells as C
from tallyho.functions.csv import csv_fields
from tallyho.sources import tables

# name, code, sex, one count for each year, source, note
EXPORT_FIELDS = C.N_YEARS + 5
SEXES = ("M", "Ž")


def folded(name: Column) -> Column:
    """``name`` in upper case and Unicode NFC, so that spellings of one name compare equal."""

    @F.pandas_udf("string")
    def fold(names: pd.Series) -> pd.Series:
        return names.map(lambda x: unicodedata.normalize("NFC", x.upper()), na_action="ignore")

    return fold(name)


def _judged(export: DataFrame) -> DataFrame:
    """Data lines of the export as ``file_name, line_id, line, text, name, sex, counts, good``."""
    text = C.strip_cr(F.col("line"))
    lines = export.select("file_name", "line_id", "line", text.alias("text"), csv_fields(text).alias("f"))
    data = lines.filter((F.col("text") != "") & (F.get("f", F.lit(0)) != C.NAME_FIELD))
    count = lambda cell: F.when(F.trim(cell).rlike(r"^[0-9]+\z"), F.trim(cell).try_cast("bigint"))
    parts = data.select(
        "file_name",
        "line_id",
        "line",
        "text",
        F.size("f").alias("n"),
        F.trim(F.get("f", F.lit(0))).alias("name"),
        F.get("f", F.lit(2)).alias("sex"),
        F.transform(F.slice("f", 4, C.N_YEARS), count).alias("counts"),
    )
    good = (F.col("n") == EXPORT_FIELDS) & F.col("sex").isin(*SEXES) & (F.col("name") != "") & F.forall("counts", lambda x: x.isNotNull())
    return parts.withColumn("good", F.coalesce(good, F.lit(False))).drop("n")


def bad_export_lines(export: DataFrame) -> DataFrame:
    """Lines that the registry leaves out as malformed: ``line_id, line``."""
    return _judged(export).filter("NOT good").select("line_id", "line")


def registry_of(export: DataFrame) -> DataFrame:
    """``name, sex, year, total`` of all good lines; a line repeated in one file counts once.

    Counts are added up per spelling before spellings are folded together, so Python sees one
    row for each spelling, sex and year and task, not one for each line.
    """
    lines = _judged(export).filter("good").dropDuplicates(["file_name", "text"])
    cells = lines.select("name", "sex", F.posexplode("counts").alias("at", "count")).filter("count > 0")
    spelled = cells.groupBy("name", "sex", "at").agg(F.sum("count").alias("total"))
    year = (F.col("at") + C.FIRST_YEAR).cast("int").alias("year")
    return spelled.select(folded(F.col("name")).alias("name"), "sex", year, "total").groupBy("name", "sex", "year").agg(F.sum("total").alias("total"))


def export_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The registry of table ``export_lines``."""
    return registry_of(tables.read_table(spark, folder, tables.EXPORT_LINES))


def registry_job(export: DataFrame, output: str, bad_lines: str, mode: str = "overwrite") -> None:
    """Write the registry to ``output`` and malformed lines to ``bad_lines``, both as Parquet."""
    bad_export_lines(export).write.mode(mode).parquet(bad_lines)
    registry_of(export).write.mode(mode).parquet(output)
