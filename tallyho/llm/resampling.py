"""Drawing documents that look like a target distribution.

Every run of one to three words is hashed into a bucket. A bucket's gain is the log of how much
more likely the target has it than the corpus; a document's weight is the sum of its gains, read
from one array of fixed length. Random noise drawn from the document's id is added, so that the
highest scores are a sample without replacement in which likely documents come up more often.

The score of the last document drawn is found by quickselect: a few random pivots and exact counts
around them narrow the range in each round. Only the documents drawn are then sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.common import documents, stored
from tallyho.sources.tables import read_table

BUCKETS = 10_000
SAMPLE_PERCENT = 5
MIN_WORDS = 20
NOISE_SEED = 42
PIVOTS = 15
# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_ROW_BITS = 33  # monotonically_increasing_id counts rows in these bits, partitions above them


def text_features(text: bytes, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words of a UTF-8 text, and the bucket of every run of one to three words.

    The checksum of a run continues that of the run one word shorter.
    """
    words = text.translate(_WORD_BYTES).split()
    later = [b" " + w for w in words[1:]]
    one = list(map(crc32, words))
    two = list(map(crc32, later, one))
    three = map(crc32, later[1:], two)
    n = len(words) + len(later) + max(len(later) - 1, 0)
    return len(words), np.fromiter(chain(one, two, three), np.int64, n) % buckets


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (x.as_buffer().to_pybytes() if x.is_valid else b"" for x in column)


def feature_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How often all texts of ``docs`` have each bucket; every task sends one sum for a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in _texts(batch.column(0)):
                total += np.bincount(text_features(text, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for r in found.collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of target to corpus probability, rounded down.

    One is added to every count, so buckets without counts are defined.
    """
    n, s, t = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n)))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def _weighed(text: Column, gains: np.ndarray) -> Column:
    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        found = [(n, len(at), int(gains[at].sum())) for n, at in (text_features(x, len(gains)) for x in _texts(texts))]
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["n_words", "n_features", "weight"])

    return weigh(text.cast("string"))


def _noise(id_col: str, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, that depends on the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(chance)))


def kth_key(rows: DataFrame, names: list[str], k: int) -> Row:
    """The ``k``-th row (from 1) of ``rows`` in the order of columns ``names``, which tell rows apart.

    Each round picks random pivots from the rows still in question and counts exactly how many
    lie before each and at it. Needs at least ``k`` rows. Nulls come first.
    """
    key = F.struct(*names)
    fields = {f.name: f.dataType for f in rows.schema}
    at = lambda pivot: F.struct(*(F.lit(pivot[c]).cast(fields[c]).alias(c) for c in names))
    left, seed = rows.select(*names), 0
    while True:
        pivots = sorted(left.orderBy(F.xxhash64(F.lit(seed), *names)).limit(PIVOTS).collect(), key=lambda r: [(x is not None, x) for x in r])
        counts = left.agg(*chain.from_iterable((F.count_if(key < at(p)), F.count_if(key == at(p))) for p in pivots)).first()
        low = high = None
        passed = 0
        for pivot, before, equal in zip(pivots, counts[::2], counts[1::2]):
            if before >= k:
                high = pivot
                break
            if before + equal >= k:
                return pivot
            low, passed = pivot, before + equal
        k -= passed
        if low:
            left = left.filter(key > at(low))
        if high:
            left = left.filter(key < at(high))
        seed += 1


def ranked(rows: DataFrame, names: list[str]) -> DataFrame:
    """``rows`` with ``rank`` (long, from 1) in the order of columns ``names``.

    Rows are range-partitioned and sorted; a partition's ranks start after the rows before it.
    """
    placed = stored(rows.orderBy(*names).withColumn("_at", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("_at", _ROW_BITS).alias("_part")
    sizes = placed.groupBy(part).agg(F.count("*").alias("n"))
    before = sizes.select("_part", (F.sum("n").over(Window.orderBy("_part")) - F.col("n")).alias("_before"))
    inside = F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1)
    # One row for each shuffle partition.
    return placed.withColumn("_part", part).join(F.broadcast(before), "_part").withColumn("rank", F.col("_before") + inside + 1).drop("_at", "_part", "_before")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = NOISE_SEED,
) -> DataFrame:
    """``id_col, n_features, weight, score, rank`` for every row of ``docs``.

    ``target`` holds texts in ``text_col``. ``rank`` numbers the documents drawn, highest score
    first and smaller ids first on ties; it is null for the others. ``percent`` of the documents
    with at least ``min_words`` words are drawn, rounded down. Null and empty texts have no
    features and weigh 0. Rows that share an id are drawn each on its own. Columns of ``docs``
    other than the id and the text are not looked at.
    """
    gains = bucket_gains(feature_counts(docs, text_col), feature_counts(target, text_col))
    weighed = docs.select(F.col(id_col).alias("id"), _weighed(F.col(text_col), gains).alias("w"), _noise(id_col, seed).alias("noise"))
    scored = weighed.select("id", "w.*", (F.col("w.weight") + F.col("noise")).alias("score"), F.monotonically_increasing_id().alias("row"))
    scored = stored(scored, "scored")
    able = scored.filter(F.col("n_words") >= min_words).select((-F.col("score")).alias("far"), "id", "row")
    k = able.count() * percent // 100
    names = ["far", "id", "row"]
    if k:
        last = kth_key(able, names, k)
        drawn = able.filter(F.struct(*names) <= F.struct(*(F.lit(last[c]).cast(able.schema[c].dataType).alias(c) for c in names)))
    else:
        drawn = able.filter("false")
    out = scored.join(ranked(drawn, names).select("row", "rank"), "row", "left")
    return out.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Score all of table ``documents`` by likeness to table ``benchmark`` and draw a twentieth."""
    return resample(documents(spark, folder), read_table(spark, folder, "benchmark"))
