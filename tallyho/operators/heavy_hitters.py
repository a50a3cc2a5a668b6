"""Frequent tokens in bounded memory: mergeable Misra-Gries summaries.

A summary with ``k`` counters undercounts every item by at most ``N / (k + 1)`` for a
stream of ``N`` items and never overcounts; two summaries merge by adding counters and then
subtracting the ``(k+1)``-th largest counter from all of them (Agarwal et al., "Mergeable
Summaries", 2012), which keeps the same bound for the union.

Each task summarises its own tokens batch by batch with at most ``k`` counters, so memory
per task is bounded by ``k`` plus one Arrow batch, whatever the number of distinct tokens.
The task summaries then merge as a tree in which every node keeps ``k`` counters, so the error of
the whole is at most ``N / (k + 1)`` again.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyho.session import scratch_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
# Error bound 0.0001 N needs more than 10,000 counters; items reported from 0.0007 N on,
# which lies between the lowest estimate of an item at 0.001 N and 0.0005 N.
DEFAULT_COUNTERS = 10_000
DEFAULT_REPORT_FRACTION = 0.0007
# Summaries that one task merges.
FAN_IN = 16


def reduce_counters(counters: pd.Series, k: int) -> pd.Series:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest and drop non-positive."""
    if len(counters) <= k:
        return counters
    cut = counters.nlargest(k + 1).iloc[-1]
    reduced = counters - cut
    return reduced[reduced > 0]


def summarize_batches(batches: Iterator[pd.DataFrame], k: int, column: str = "token") -> Iterator[pd.DataFrame]:
    """One task's summary; the row with a NULL word carries the number of tokens seen."""
    counters = pd.Series(dtype="int64")
    seen = 0
    for pdf in batches:
        seen += len(pdf)
        counters = reduce_counters(counters.add(pdf[column].value_counts(), fill_value=0).astype("int64"), k)
    out = pd.DataFrame({"word": counters.index.astype(object), "count": counters.values.astype("int64")})
    yield pd.concat([out, pd.DataFrame({"word": [None], "count": [seen]})], ignore_index=True)


def _merge_batches(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """One summary of at most ``k`` counters from any rows of several."""
    counters, seen = pd.Series(dtype="int64"), 0
    for pdf in batches:
        total = pdf["word"].isna()
        seen += int(pdf.loc[total, "count"].sum())
        counters = reduce_counters(counters.add(pdf[~total].groupby("word")["count"].sum(), fill_value=0).astype("int64"), k)
    yield pd.DataFrame({"word": [*counters.index, None], "count": [*counters.values, seen]})


def merge_all(summaries: DataFrame, k: int = DEFAULT_COUNTERS, tasks: int = 1) -> DataFrame:
    """One summary of at most ``k + 1`` rows from the rows of any number of summaries.

    They merge as a tree whose first level has ``tasks`` tasks and each next one
    :data:`FAN_IN` times fewer, so no later task reads more than ``FAN_IN * (k + 1)`` rows.
    """
    while True:
        summaries = summaries.repartition(tasks, "word").mapInPandas(lambda it: _merge_batches(it, k), SUMMARY_SCHEMA)
        if tasks == 1:
            return summaries
        tasks = -(-tasks // FAN_IN)


def summarize(tokens: DataFrame, k: int = DEFAULT_COUNTERS, column: str = "token") -> DataFrame:
    """Merged summary of all tokens: ``word, count`` (estimates) plus the NULL-word total."""
    per_task = tokens.select(column).mapInPandas(lambda it: summarize_batches(it, k, column), SUMMARY_SCHEMA)
    return merge_all(per_task, k, int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def frequent(summary: DataFrame, fraction: float = DEFAULT_REPORT_FRACTION) -> DataFrame:
    """Items whose estimate reaches ``fraction`` of all tokens: ``word, total``.

    The summary (at most ``k`` rows per task) is written once to a fresh folder below the
    shared checkpoint folder, so the total and the filter read it instead of tokenizing
    twice (a plain ``checkpoint()`` would compute it twice: once to count, once to save).
    """
    spark = summary.sparkSession
    path = scratch_folder(spark, "token-summary")
    summary.write.parquet(path)
    summary = spark.read.parquet(path)
    total = summary.filter(F.col("word").isNull()).select(F.max("count")).scalar()
    return summary.filter(F.col("word").isNotNull() & (F.col("count") >= F.lit(fraction) * total)).select(
        "word", F.col("count").alias("total")
    )
