"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each decided by the majority of the hashes of a text's shingles.
Documents whose fingerprints differ in few bits are linked, and linked documents form groups.

Fingerprints are split into blocks. Two that differ in at most ``d`` bits agree in all but
``d`` blocks at least, so a join on every choice of that many blocks finds all close pairs;
their distance is then checked. Only distinct fingerprints are joined. Where very many share
a block, pairs would grow with the square of their number; those are linked through the
patterns one bit away from them instead, which finds the same groups in linear size.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import documents, stored
from tallyho.llm.components import components

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
BLOCKS = 5
# Fingerprints in one block above which they are linked through one-bit patterns.
CROWDED = 50
_CHUNK = 1 << 14


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint, as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased; words are runs without ASCII white space. A text with fewer words than
    a shingle is one shingle.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    last = ends[min(shingle_words, len(found)) - 1 :].tolist()
    digest, counts, n = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64), len(last)
    for at in range(0, n, _CHUNK):
        part = zip(starts[at : at + _CHUNK], last[at : at + _CHUNK])
        hashes = np.array([digest(joined[i:j], SEED) for i, j in part], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint (long) of a text; 0 for null."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(x.as_py() or b"", shingle_words) for x in texts], pa.int64())

    return prints(text.cast("binary"))


def distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges ``a, b`` between nodes of ``prints (node, fp)``, whose ``fp`` are distinct.

    The edges connect exactly the nodes that chains of fingerprints within ``max_distance``
    (at most 2) connect.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    width = -(-BITS // BLOCKS)
    masks = [((1 << width) - 1 << i * width) & (1 << BITS) - 1 for i in range(BLOCKS)]
    choices = [sum(c) for c in combinations(masks, BLOCKS - max_distance)]
    signed = lambda mask: mask - (1 << BITS) if mask >> BITS - 1 else mask
    keys = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(signed(m))).alias("part")) for i, m in enumerate(choices)))
    keyed = prints.select("node", "fp", F.explode(keys).alias("key")).select("node", "fp", "key.*")
    sizes = keyed.groupBy("choice", "part").agg(F.count("*").alias("n")).filter("n > 1")
    sizes = stored(sizes, "block-sizes")
    sharing = stored(keyed.join(sizes, ["choice", "part"]), "shared-blocks")
    few = sharing.filter(F.col("n") <= CROWDED)
    other = few.select("choice", "part", F.col("node").alias("b"), F.col("fp").alias("other"))
    pairs = few.join(other, ["choice", "part"]).filter((F.col("node") > F.col("b")) & (distance(F.col("fp"), F.col("other")) <= max_distance))
    many = sharing.filter(F.col("n") > CROWDED).select("node", "fp").distinct()
    return pairs.select(F.col("node").alias("a"), "b").unionByName(_by_pattern(many, max_distance)).distinct()


def _by_pattern(prints: DataFrame, max_distance: int) -> DataFrame:
    """Edges through patterns at most one bit from a fingerprint.

    Two fingerprints within two bits share such a pattern, and two that share one are within
    two bits. At most 65 distinct fingerprints share a pattern.
    """
    flips = [0, *(1 << i if i < BITS - 1 else -(1 << i) for i in range(BITS))]
    patterns = F.transform(F.array(*map(F.lit, flips)), lambda x: F.col("fp").bitwiseXOR(x))
    groups = prints.select(F.struct("node", "fp").alias("m"), F.explode(patterns).alias("pattern")).groupBy("pattern").agg(F.collect_list("m").alias("members"))
    if max_distance == 2:
        hub = F.array_min("members")
        linked = groups.filter(F.size("members") > 1).select(hub.alias("h"), F.explode("members").alias("m"))
    else:
        each = groups.filter(F.size("members") > 1).select("members", F.explode("members").alias("h"))
        linked = each.select("h", F.explode("members").alias("m"))
    near = distance(F.col("h.fp"), F.col("m.fp")) <= max_distance
    return linked.filter((F.col("h.node") < F.col("m.node")) & near).select(F.col("m.node").alias("a"), F.col("h.node").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``id_col``, ``fp`` (long) and ``component`` for every row of ``docs``.

    ``component`` is the smallest id reachable over fingerprints at most ``max_distance`` bits
    apart. Texts without words have fingerprint 0 and are linked like any other. Rows with a
    null id link nothing; they belong to the component of their fingerprint if it has one.
    """
    marked = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")), "fingerprints")
    nodes = marked.filter("id IS NOT NULL").groupBy("fp").agg(F.min("id").alias("node"))
    roots = components(close_pairs(nodes, max_distance))
    named = nodes.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component"))
    return marked.join(named, "fp", "left").select(F.col("id").alias(id_col), "fp", "component")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: int) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows that share an id are one document; rows with a null id stay.
    """
    groups = near_duplicates(docs, id_col, text_col, **limits)
    surplus = groups.filter(F.col(id_col) != F.col("component")).select(F.col(id_col).alias("_surplus")).distinct()
    return docs.join(surplus, docs[id_col] == surplus["_surplus"], "left_anti")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and group of every document of table ``documents``."""
    groups = near_duplicates(documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))
