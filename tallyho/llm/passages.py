"""Removal of passages that repeat within or across documents.

Texts are cut into pieces at places that only the nearby words decide, so a copy is cut like its
original wherever it stands. Every run of several consecutive pieces is hashed and found again
anywhere in the corpus. The first run of each hash, by document and position, stays; text covered
by any later one is removed. Any 51 words that two places share hold a whole run, if their line
breaks agree; at most a piece at each end of a copy stays.

Only hashes are shuffled. A passage that a third of all documents hold is reduced to its first
place by a map-side aggregate and joined back, which Spark can split over tasks.
"""

from __future__ import annotations

from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import documents, let, stored

# A run has this many pieces, and more until it has so many words or characters: shorter ones
# are too common to mean a copied passage.
RUN = 4
MIN_RUN_WORDS = 12
MIN_RUN_CHARS = 60
# The most words in a piece. A whole run lies in any (RUN + 1) * PIECE words.
PIECE = 10
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
_STOP = np.isin(np.arange(256), list(b".!?"))


def _cuts(words: list[bytes], stops: np.ndarray) -> np.ndarray:
    """Numbers of the words that start a piece, and the number of words.

    A piece ends after each of ``stops``, and after the word of least hash in any ``PIECE`` words
    without one; of equal words, the last counts.
    """
    keys = np.fromiter(map(crc32, words), np.int64, len(words)) + 1
    keys[stops] = 0
    last = stops.copy()
    if len(words) >= PIECE:
        windows = np.lib.stride_tricks.sliding_window_view(keys[::-1], PIECE)
        last[len(words) - 1 - np.arange(len(windows)) - windows.argmin(1)] = True
    last[-1] = True
    return np.concatenate([[0], np.flatnonzero(last) + 1])


def text_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and 64-bit hash of every run of a UTF-8 text.

    A run takes in the white space before it.
    """
    words = text.split()
    if len(words) < RUN:
        return np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.int64)
    raw = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[raw], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    lines = np.searchsorted(np.flatnonzero(raw == 10), ends)
    stops = _STOP[raw[ends - 1]] | (np.diff(lines, append=lines[-1]) > 0)
    cuts = _cuts(words, stops)
    bytes_at = np.concatenate([[0], ends])[cuts]
    chars_at = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[bytes_at]
    enough = np.minimum(np.searchsorted(cuts, cuts + MIN_RUN_WORDS), np.searchsorted(chars_at, chars_at + MIN_RUN_CHARS))
    until = np.maximum(np.arange(len(cuts)) + RUN, enough)
    first = np.flatnonzero(until < len(cuts))
    until = until[first]
    hashes = b"".join(blake2b(b" ".join(words[i:j]), digest_size=8).digest() for i, j in zip(cuts[first].tolist(), cuts[until].tolist()))
    return bytes_at[first].astype(np.int32), bytes_at[until].astype(np.int32), np.frombuffer(hashes, np.int64)


def _runs(text: Column) -> Column:
    @F.arrow_udf("array<struct<start:int,end:int,hash:long>>")
    def find(texts: pa.Array) -> pa.Array:
        found = [text_runs(b"")] + [text_runs(x.as_buffer().to_pybytes() if x.is_valid else b"") for x in texts]
        rows = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["start", "end", "hash"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([len(x[0]) for x in found]), pa.int32()), rows)

    return find(text)


def _merged(spans: Column) -> Column:
    """Sorted spans with those that touch or overlap made one."""

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def merge(lists: pa.Array) -> pa.Array:
        out = []
        for found in lists.to_pylist():
            joined = found[:1]
            for x in found[1:]:
                if x["start"] <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], x["end"])
                else:
                    joined.append(x)
            out.append(joined)
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return merge(spans)


def runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, version, start, end, hash`` for every run of pieces; places count bytes.

    ``version`` is the text's hash and tells apart rows that share an id.
    """
    found = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("version"), _runs(text_col).alias("runs"))
    return found.select("doc", "version", F.inline("runs"))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, version, removed, first_docs`` for the documents that lose passages.

    ``removed`` lists the passages as ``(start, end)`` in bytes, ``first_docs`` the documents in
    which they come first. Rows equal in id and text count as one document.
    """
    table = stored(runs(docs, id_col, text_col), "runs")
    place = F.struct("doc", "version", "start")
    first = table.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    first = stored(first, "first-runs")  # Spark splits a hot key of a join only between plain inputs
    later = table.join(first, "hash").filter(~place.eqNullSafe(F.col("first")))
    spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    found = later.groupBy("doc", "version").agg(spans.alias("removed"), F.sort_array(F.collect_set("first.doc")).alias("first_docs"))
    return found.withColumn("removed", _merged("removed"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``text_col`` less its repeated passages, ``removed_text`` and ``first_docs``.

    Both added columns are null where nothing is removed, and the text is then unchanged. They
    replace columns of these names. Null and empty texts hold no passages; texts may be of any length.
    """
    docs = docs.drop("removed_text", "first_docs")
    found = repeated_spans(docs, id_col, text_col).withColumnsRenamed({"doc": "_doc", "version": "_version", "removed": "_removed"})
    same = docs[id_col].eqNullSafe(found["_doc"]) & (F.xxhash64(docs[text_col]) == found["_version"])
    spans = F.col("_removed")
    part = lambda raw, start, end: F.substring(raw, start + 1, end - start).cast("string")
    cut = lambda raw: F.array_join(F.transform(spans, lambda x: part(raw, x["start"], x["end"])), "")
    before = lambda raw: F.transform(spans, lambda x, i: part(raw, F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(0), x["start"]))
    kept = lambda raw: F.concat(F.array_join(before(raw), ""), part(raw, F.element_at(spans, -1)["end"], F.length(raw)))
    gone, raw = spans.isNotNull(), F.col(text_col).cast("binary")
    return (
        docs.join(found, same, "left")
        .withColumn("removed_text", F.when(gone, let(raw, cut)))
        .withColumn(text_col, F.when(gone, let(raw, kept)).otherwise(F.col(text_col)))
        .drop("_doc", "_version", "_removed")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of table ``documents`` that repeats earlier passages.

    ``doc_id``, ``first_docs`` (documents that hold the passages first), ``removed_text`` and
    the remaining ``text``.
    """
    out = without_repeats(documents(spark, folder).select("doc_id", "text"))
    return out.filter("removed_text IS NOT NULL").select("doc_id", "first_docs", "removed_text", "text")
