"""Line deduplication across documents.

A line is found in many documents when its key, the line without outer white space and with
A-Z in lower case, is. Only the document with the smallest id keeps it. Hashes of the keys,
never the text, are range-partitioned and sorted by hash, document and position; each task
streams through its range and sees first occurrences before their repeats. The few lines that
would fill a range alone, such as one in a third of all documents, are settled where they lie,
by the smallest id found for each. Decisions come back as one keep bitmap for a document.

Everything is a DataFrame expression.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.common import documents, stored

MIN_KEY_CHARS = 10
WHITE_SPACE = " \t\n\x0b\f\r"
WORD_BITS = 64
# Lines sampled for each shuffle partition to find the most frequent ones.
SAMPLED = 1000


def split_lines(text: Column) -> Column:
    """The lines of a text; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _row_key(id_col: str, text_col: str) -> list[Column]:
    """Tells rows apart, also those that share an id; equal rows get equal decisions."""
    return [F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("version")]


def line_hashes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, version, pos, h1, h2`` for every line whose key has at least :data:`MIN_KEY_CHARS`.

    Two 64-bit hashes make chance matches negligible among any number of lines.
    """
    lower = F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    key = F.btrim("line", F.lit(WHITE_SPACE))
    return (
        docs.select(*_row_key(id_col, text_col), F.posexplode(F.split(lower, "\n", -1)).alias("pos", "line"))
        .select("doc", "version", "pos", key.alias("key"))
        .filter(F.length("key") >= MIN_KEY_CHARS)
        .select("doc", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )


def _frequent(lines: DataFrame) -> DataFrame:
    """``h1, h2, first`` of lines so frequent that one of them would fill much of a range.

    They are picked from a sample of :data:`SAMPLED` lines for each shuffle partition, at most
    four for each partition, which bounds the table. Missing one costs balance, not results;
    ``first`` is the smallest id among all its lines.
    """
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, SAMPLED * partitions / max(lines.count(), 1))
    picked = lines.select("h1", "h2").sample(fraction, seed=1).groupBy("h1", "h2").count()
    picked = stored(picked.filter(F.col("count") >= SAMPLED // 4).select("h1", "h2"), "frequent-lines")
    firsts = lines.join(F.broadcast(picked), ["h1", "h2"]).groupBy("h1", "h2").agg(F.min("doc").alias("first"))
    return stored(firsts, "frequent-lines")


def repeated_lines(lines: DataFrame) -> DataFrame:
    """``doc, version, pos`` of the ``lines`` that are not in the first document holding them.

    Each task reads one range of hashes in the order of hash, document and position, and
    passes on what follows a first occurrence in another document. Null ids come last.
    """
    frequent = F.broadcast(_frequent(lines))
    in_order = Window.partitionBy("h1", "h2").orderBy(F.col("doc").asc_nulls_last(), "pos")
    ranges = lines.join(frequent, ["h1", "h2"], "left_anti").repartitionByRange("h1", "h2")
    found = ranges.withColumn("first", F.first("doc").over(in_order))
    settled = lines.join(frequent, ["h1", "h2"]).select(found.columns)
    return found.unionByName(settled).filter(~F.col("doc").eqNullSafe(F.col("first"))).select("doc", "version", "pos")


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, version, keep`` for the documents that lose lines.

    ``keep`` is an array of longs with one bit for each line, from the lowest; 1 keeps the
    line. Lines after the last long are kept, so the array ends with the last one that drops
    a line. Rows that share an id count as one document; rows with a null id count together as
    one document after all others.
    """
    lines = stored(line_hashes(docs, id_col, text_col), "line-hashes")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("pos") % WORD_BITS)
    return (
        repeated_lines(lines)
        .groupBy("doc", "version", F.expr(f"pos div {WORD_BITS}").cast("int").alias("word"))
        .agg(F.bit_or(bit).alias("dropped"))
        .groupBy("doc", "version")
        .agg(F.array_sort(F.collect_list(F.struct("word", F.bitwise_not("dropped").alias("bits")))).alias("words"))
        .select("doc", "version", _dense(F.col("words")).alias("keep"))
    )


def _dense(words: Column) -> Column:
    """Fill the gaps between sorted ``(word, bits)`` with longs that keep every line."""
    gap = lambda x, i: x["word"] - F.coalesce(F.get(words, i - 1)["word"], F.lit(-1)) - 1
    every = F.lit(-1).cast("long")
    return F.flatten(F.transform(words, lambda x, i: F.concat(F.array_repeat(every, gap(x, i)), F.array(x["bits"]))))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``text_col`` less its repeated lines, and ``n_lines``, ``n_dropped`` (long).

    Other columns stay; those called ``n_lines`` and ``n_dropped`` are replaced. A null text
    becomes an empty one.
    """
    bitmaps = keep_bitmaps(docs, id_col, text_col).withColumnsRenamed({"doc": "_doc", "version": "_version", "keep": "_keep"})
    same = docs[id_col].eqNullSafe(bitmaps["_doc"]) & (F.xxhash64(docs[text_col]) == bitmaps["_version"])
    keep = F.col("_keep")
    word = lambda i: F.coalesce(F.get(keep, F.shiftright(i, 6)), F.lit(-1).cast("long"))
    kept = F.filter(split_lines(F.col(text_col)), lambda line, i: F.call_function("shiftrightunsigned", word(i), i % WORD_BITS) % 2 != 0)
    dropped = F.aggregate(keep, F.lit(0), lambda n, x: n + WORD_BITS - F.bit_count(x))
    return (
        docs.join(bitmaps, same, "left")
        .withColumn("n_lines", F.size(split_lines(F.col(text_col))).cast("long"))
        .withColumn("n_dropped", F.coalesce(dropped, F.lit(0)).cast("long"))
        .withColumn(text_col, F.when(keep.isNull(), F.coalesce(text_col, F.lit(""))).otherwise(F.array_join(kept, "\n")))
        .drop("_keep", "_doc", "_version")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and dropped, and SHA-256 of the kept text, for every document."""
    out = drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
