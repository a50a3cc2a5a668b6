"""Sharding into parts of nearly equal size by sampled splitters.

Rows are ordered by the hash of their text, then by id. A sample weighted by size gives the
boundaries of many small ranges; ranges that turn out too full are divided again. A shard is made
up of ranges, dealt out largest first so that sizes come out even. Equal texts stay in one shard,
unless there are so many that they would fill more than one.

The driver sees the sample and one sum for each range. Ranges number a few thousand at any size of
the input.
"""

from __future__ import annotations

from bisect import bisect_right
from heapq import heapify, heapreplace
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.common import documents, stored

SHARDS = 24
RANGES_PER_SHARD = 100
SAMPLES_PER_RANGE = 8
ORDER = ("text_hash", "id_hash", "row_id")
_LEAST = -(1 << 63)


def _with_range(rows: DataFrame, splitters: list[tuple[int, int, int]]) -> DataFrame:
    @F.arrow_udf("int")
    def place(a: pa.Array, b: pa.Array, c: pa.Array) -> pa.Array:
        return pa.array([bisect_right(splitters, key) for key in zip(a.to_pylist(), b.to_pylist(), c.to_pylist())], pa.int32())

    return rows.withColumn("range", place(*ORDER))


def _splitters(rows: DataFrame, step: float, seed: int) -> list[tuple[int, int, int]]:
    """Keys at every ``step`` bytes of ``rows``, estimated from a sample weighted by size."""
    each = step / SAMPLES_PER_RANGE
    chance = F.pmod(F.xxhash64(*ORDER, F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.filter(chance * each < F.col("size")).select(*ORDER, F.greatest("size", F.lit(each)).alias("weight")).collect()
    keys, seen = [], 0.0
    for *key, weight in sorted(map(tuple, sample)):
        if int((seen + weight) / step) > int(seen / step):
            keys.append(tuple(key))
        seen += weight
    return keys


def _dealt(sums: dict[int, Row], splitters: list[tuple[int, int, int]], shards: int, most: float) -> list[tuple[int, int, int]]:
    """``range, shard, first_slot`` for every range, the largest dealt first to the emptiest shard.

    Ranges of one text go together if they fit in a shard of size ``most``.
    """
    text = lambda i: splitters[i - 1][0] if i else None  # of the first row that may lie in the range
    units = []
    for _, ranges in groupby(sorted(sums), text):
        ranges = list(ranges)
        together = sum(sums[i].size for i in ranges) <= most
        units += [ranges] if together else [[i] for i in ranges]
    size = lambda unit: sum(sums[i].size for i in unit)
    heap, filled, places = [(0, shard) for shard in range(shards)], [0] * shards, []
    heapify(heap)
    for unit in sorted(units, key=lambda unit: (-size(unit), unit)):
        held, shard = heap[0]
        heapreplace(heap, (held + size(unit), shard))
        for i in unit:
            places.append((i, shard, filled[shard]))
            filled[shard] += sums[i].n
    return places


def assign_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    ``rows`` has ``size`` (positive long), ``text_hash`` and ``id_hash`` (long, never null), and
    none of the columns ``shard``, ``slot``, ``range``, ``row_id`` and ``first_slot``. It is stored
    once, so equal rows too have a fixed order.
    """
    rows = stored(rows.withColumn("row_id", F.monotonically_increasing_id()), "shard-rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    step = max(total / (shards * RANGES_PER_SHARD), 1.0)
    splitters = sorted({(text, _LEAST, _LEAST) for text, *_ in _splitters(rows, step, 0)})
    seed = 0
    while True:
        ranged = _with_range(rows, splitters)
        found = ranged.groupBy("range").agg(F.sum("size").alias("size"), F.max("size").alias("largest"), F.count("*").alias("n"))
        sums = {r.range: r for r in found.collect()}
        full = [i for i, r in sums.items() if r.size - r.largest > 2 * step]
        if not full:
            break
        seed += 1
        more = _splitters(ranged.filter(F.col("range").isin(full)), step / 2, seed)
        texts = {text for text, *_ in more}
        edges = {(x, _LEAST, _LEAST) for text in texts for x in (text, text + 1) if x < -_LEAST}
        # Texts are parted from each other first; only one that still overfills a range is divided.
        splitters = sorted({*splitters, *edges} if edges - set(splitters) else {*splitters, *more})
    places = _dealt(sums, splitters, shards, total / shards)
    table = F.broadcast(rows.sparkSession.createDataFrame(places, "range int, shard int, first_slot long"))
    in_range = Window.partitionBy("range").orderBy(*ORDER)
    numbered = ranged.withColumn("slot", F.row_number().over(in_range) - 1).join(table, "range")
    return numbered.withColumn("slot", F.col("first_slot") + F.col("slot")).drop("range", "row_id", "first_slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document of table ``documents`` into one of 24 shards of nearly equal bytes.

    A document's size is its UTF-8 text and 8 bytes for its id. Null texts count as empty ones and
    lie with them; a very long text may make its shard larger than others.
    """
    text = F.col("text")
    rows = documents(spark, folder).select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash"),
        F.xxhash64("doc_id").alias("id_hash"),
    )
    return assign_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
