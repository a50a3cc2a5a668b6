"""Frequent tokens of a stream in bounded memory.

Each micro-batch is summarised with Misra-Gries counters (see
``tallyho.operators.heavy_hitters``), added to the summary left by the previous batch and
cut back to ``k`` counters. The summary is a table of at most ``k + 1`` rows written per
batch (``state/batch=<id>``), so state never grows with the number of distinct tokens, and
a replayed batch recomputes the same summary from the same predecessor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyho.operators import heavy_hitters as hh


class FrequentBatch:
    def __init__(self, state: str, k: int = hh.DEFAULT_COUNTERS, column: str = "token"):
        self.state, self.k, self.column = state, k, column

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        merged = hh.summarize(df, self.k, self.column)
        if batch_id > 0:
            merged = hh.merge_all(merged.unionByName(spark.read.parquet(f"{self.state}/batch={batch_id - 1}")), self.k)
        merged.write.mode("overwrite").parquet(f"{self.state}/batch={batch_id}")


def start_frequent_words(tokens: DataFrame, state: str, checkpoint: str, k: int = hh.DEFAULT_COUNTERS, processing_time: str | None = None) -> StreamingQuery:
    writer = tokens.writeStream.foreachBatch(FrequentBatch(state, k)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def latest_summary(spark, state: str) -> DataFrame:
    """The summary written by the latest batch."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(state)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(path) if st.getPath().getName().startswith("batch=")]
    return spark.read.parquet(f"{state}/batch={max(batches)}")


def frequent_words(spark, state: str, fraction: float = hh.DEFAULT_REPORT_FRACTION) -> DataFrame:
    """Words whose estimate after the latest batch reaches ``fraction`` of all tokens."""
    return hh.frequent(latest_summary(spark, state), fraction)
