"""Running totals over streams.

Two forms are offered:

* per micro-batch (:func:`start_running_totals`): Spark's streaming aggregation keeps one
  total per key in the state store and, in ``update`` mode, emits the new total of every
  key a batch changed. Partial aggregation happens before the state shuffle.
* per record (:func:`start_per_record_updates`): for a key that had total ``t`` and gets ``m``
  new records, the rows ``t+1 … t+m`` are emitted, one per record. The state store holds one
  total per key, so a batch writes only the totals that it changes. Records are counted where
  they are read, before they meet by key, and the rows are generated in chunks spread over all
  tasks; a key holding a third of all records fills no task in either step.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyho.sources import sinks
from tallyho.streaming import sinks as ssinks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UPDATE_CHUNK = 100_000  # running totals emitted by one generator row


def _trigger(writer, processing_time: str | None):
    return writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)


def start_running_totals(
    keyed: DataFrame,
    key: str,
    output: str,
    checkpoint: str,
    value: str | None = None,
    processing_time: str | None = None,
    name: str = "total",
) -> StreamingQuery:
    """Start a stream that keeps ``count(*)`` (or ``sum(value)``) per ``key`` and appends each
    batch's changed totals as ``(key,total)`` lines to hourly folders below ``output``.

    Without ``processing_time`` the stream processes what is there and stops.
    """
    agg = F.count(F.lit(1)) if value is None else F.sum(value)
    totals = keyed.groupBy(key).agg(agg.alias(name)).withColumn(sinks.BUCKET_COLUMN, ssinks.batch_hour())

    def write(df: DataFrame, batch_id: int) -> None:
        ssinks.write_batch_lines(df, batch_id, output, key, name)

    writer = totals.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, processing_time).start()


def _count_where_read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pdf.value_counts(dropna=False).rename("n").reset_index()


def _advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a batch's records to the key's total; gives the total before and the records."""
    n = sum(int(pdf["n"].sum()) for pdf in batches)
    before = state.get[0] if state.exists else 0
    state.update((before + n,))
    yield pd.DataFrame({"key": [key[0]], "base": [before], "n": [n]})


def one_by_one(changes: DataFrame, chunk: int = UPDATE_CHUNK) -> DataFrame:
    """``total = base + 1 … base + n`` for every row of ``changes``; other columns stay.

    Rows are generated in chunks of at most ``chunk`` that are spread over all tasks.
    """
    kept = [c for c in changes.columns if c not in ("base", "n")]
    starts = F.sequence(F.col("base"), F.col("base") + F.col("n") - 1, F.lit(chunk).cast("bigint"))
    chunks = changes.select(*kept, (F.col("base") + F.col("n")).alias("end"), F.explode(starts).alias("start"))
    spread = chunks.repartition(changes.sparkSession.sparkContext.defaultParallelism)
    return spread.select(*kept, F.explode(F.sequence(F.col("start") + 1, F.least(F.col("start") + chunk, "end"))).alias("total"))


def start_per_record_updates(
    keyed: DataFrame,
    key: str,
    output: str,
    checkpoint: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a stream emitting ``(key, running total)`` for every record (see module doc).

    A batch that runs again starts from the same totals and replaces the lines it wrote.
    """
    key_type = keyed.schema[key].dataType.simpleString()
    counts = keyed.select(F.col(key).alias("key")).mapInPandas(_count_where_read, f"key {key_type}, n bigint")
    changes = counts.groupBy("key").applyInPandasWithState(
        _advance, f"key {key_type}, base bigint, n bigint", "total bigint", "update", GroupStateTimeout.NoTimeout
    )

    def write(df: DataFrame, batch_id: int) -> None:
        ssinks.write_batch_lines(one_by_one(df), batch_id, output, "key", "total")

    stamped = changes.withColumn(sinks.BUCKET_COLUMN, ssinks.batch_hour())
    writer = stamped.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, processing_time).start()


def running_count(
    stream: DataFrame,
    key: str,
    output: str,
    checkpoint: str,
    per_record: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep a count per ``key`` of a stream of records (each record adds 1).

    ``per_record=False`` emits each key's new total once per micro-batch that changed it;
    ``per_record=True`` emits one running total per record, ``(k,1) … (k,n)``.
    """
    if not per_record:
        return start_running_totals(stream, key, output, checkpoint, processing_time=processing_time)
    return start_per_record_updates(stream, key, output, checkpoint, processing_time=processing_time)


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a stream with an ``availableNow`` trigger and wait until it has read everything."""
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
