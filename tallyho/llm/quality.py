"""Quality rules: text statistics and an importance score against a trusted target.

A document's score is the log-likelihood ratio of its hashed words and word pairs between
two multinomials, one of a trusted sample and one of the whole corpus, divided by the number
of n-grams. Documents written like the trusted sample score near or above zero; symbol noise
and word lists score far below. One fixed threshold decides every document.

Everything is a DataFrame expression. The corpus is counted by one aggregate into a fixed
number of buckets, so the model is one array of fixed length whatever the input's size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import documents, let, words
from tallyho.sources.tables import read_table

BUCKETS = 1 << 14
# Most documents taken as the trusted sample; their ids are broadcast.
TRUSTED_ROWS = 20_000
# Counts added to the trusted sample's, spread like the corpus: ten for each bucket. A small
# sample thus moves the weights little, and unusual but good text isn't rejected for its sake.
PRIOR_COUNTS = 10.0 * BUCKETS
# Mean log-likelihood ratio per n-gram below which a document is rejected.
MIN_SCORE = -0.045
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _hashed(text: Column) -> Column:
    """The hash of every word, in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def _buckets(hashes: Column) -> Column:
    """Buckets of all words and of all pairs of neighbouring words."""
    pairs = F.transform(hashes, lambda h, i: F.shiftrightunsigned(h, 9).bitwiseXOR(F.get(hashes, i + 1)).bitwiseAND(BUCKETS - 1))
    return F.concat(F.transform(hashes, lambda h: h.bitwiseAND(BUCKETS - 1)), F.slice(pairs, 1, F.greatest(F.size(hashes) - 1, F.lit(0))))


def importance_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """Per bucket, the log of its trusted over its corpus probability.

    The corpus multinomial counts every document of ``docs``. ``trusted`` holds at most
    :data:`TRUSTED_ROWS` ids in ``id_col``. Buckets without counts weigh 0, and so
    do all without a trusted text. The result has
    :data:`BUCKETS` numbers at any input size.
    """
    ids = trusted.select(F.col(id_col).alias("id")).distinct().withColumn("trusted", F.lit(1))
    counts = (
        docs.select(F.col(id_col).alias("id"), _hashed(F.col(text_col)).alias("hashes"))
        .join(F.broadcast(ids), "id", "left")
        .select("trusted", F.explode(_buckets(F.col("hashes"))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.count("trusted").alias("t"))
        .collect()
    )
    n, t = sum(r.n for r in counts), sum(r.t for r in counts)
    weights = [0.0] * BUCKETS
    for r in counts:
        p = r.n / n
        weights[r.bucket] = round(math.log((r.t / p + PRIOR_COUNTS) / (t + PRIOR_COUNTS)), 3)
    return weights


def _repeated_words(hashes: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Each window becomes one number, part of its hash followed by its position, so that sorting
    brings equal windows together; whole hashes are then compared. The starts of repeated
    windows, sorted again, tell how many words their union covers.
    """
    triples = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)),
    )
    shift = lambda number, bits: F.call_function("shiftleft", number, bits)

    def starts(windows: Column, bits: Column, mask: Column) -> Column:
        place = lambda number: number.bitwiseAND(mask).cast("int")
        numbers = F.sort_array(F.transform(windows, lambda h, i: shift(h, bits).bitwiseOR(i.cast("long"))))
        ordered = lambda sorted_numbers: F.transform(sorted_numbers, lambda x: F.struct(place(x).alias("i"), F.get(windows, place(x)).alias("h")))
        near = lambda o, x, i: x["h"].eqNullSafe(F.get(o, i + 1)["h"]) | x["h"].eqNullSafe(F.get(o, i - 1)["h"])
        return F.sort_array(F.transform(let(let(numbers, ordered), lambda o: F.filter(o, lambda x, i: near(o, x, i))), lambda x: x["i"]))

    covered = lambda s: F.transform(s, lambda x, i: F.coalesce(F.least(F.get(s, i + 1) - x, F.lit(3)), F.lit(3)))
    every_start = let(
        F.length(F.bin(F.size(hashes))),  # bits that hold every position
        lambda bits: let(shift(F.lit(1).cast("long"), bits) - 1, lambda mask: let(triples, lambda windows: starts(windows, bits, mask))),
    )
    return F.aggregate(let(every_start, covered), F.lit(0), lambda a, b: a + b)


def _verdict(text: Column, weights: list[float], min_score: float) -> Column:
    """A struct of the statistics, ``score``, ``base_failed`` and ``kept``.

    It is one expression, so that a filter on it never computes the word hashes again for
    every use.
    """
    text = F.coalesce(text, F.lit(""))
    model = F.split(F.lit(" ".join(map(str, weights))), " ").cast("array<double>")  # folded to one literal
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^ \t-\r]"))
    score = lambda b: F.aggregate(b, F.lit(0.0), lambda total, x: total + F.get(model, x)) / F.greatest(F.size(b), F.lit(1))
    measured = lambda hashes: F.struct(
        F.size(hashes).alias("n_words"),
        F.length(F.regexp_replace(text, r"[ \t-\r]+", "")).alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        _repeated_words(hashes).alias("n_repeat_words"),
        let(_buckets(hashes), score).alias("score"),
    )
    failed = lambda m: (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"].cast("long") * 100 > m["n_words"].cast("long") * MAX_REPEAT_PERCENT)
    judged = lambda m: F.struct(
        *(m[c].cast("long").alias(c) for c in STATISTICS),
        m["score"].alias("score"),
        failed(m).alias("base_failed"),
        (~failed(m) & (m["score"] >= min_score)).alias("kept"),
    )
    return let(let(_hashed(text), measured), judged)


def judge(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """``id_col``, :data:`STATISTICS` (long), ``score``, ``base_failed`` and ``kept`` for every row.

    The statistics are the numbers of words, of characters in words, of symbol characters, of
    lines (with a word) equal to an earlier line, and of words inside repeated three-word
    windows. ``base_failed``: under :data:`MIN_WORDS` words, or over half of them repeated.
    ``kept``: not so, and a score of at least ``min_score``. Null and empty texts count zero
    and score 0. Rows with equal or null ids are judged by their own texts.
    """
    weights = importance_weights(docs, trusted, id_col, text_col)
    return docs.select(id_col, _verdict(F.col(text_col), weights, min_score).alias("verdict")).select(id_col, "verdict.*")


def good_documents(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns."""
    weights = importance_weights(docs, trusted, id_col, text_col)
    return docs.filter(_verdict(F.col(text_col), weights, min_score)["kept"])


def trusted_sample(labels: DataFrame, id_col: str = "doc_id", rows: int = TRUSTED_ROWS) -> DataFrame:
    """Ids of at most ``rows`` documents labelled good and not toxic, picked by hash."""
    good = labels.filter("quality = 1 AND toxic = 0").select(id_col).filter(F.col(id_col).isNotNull())
    return good.orderBy(F.xxhash64(id_col), id_col).limit(rows)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document of table ``documents``."""
    return judge(documents(spark, folder), trusted_sample(read_table(spark, folder, "labels")))
