"""Access to the Parquet tables a job runs over.

Each table is one Parquet dataset named ``<name>.parquet`` in a folder. Reading goes through
``spark.read.parquet`` so that column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COUNT_LINES = "count_lines"
CLEAN_COUNT_LINES = "clean_count_lines"
EXPORT_LINES = "export_lines"
TEXT_LINES = "text_lines"
RENDER_REQUESTS = "render_requests"
SCANLINE_RESULTS = "scanline_results"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
