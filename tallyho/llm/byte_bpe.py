"""Byte-level BPE encoding and decoding of whole texts.

A text is split by a pattern into pre-tokens. A minimal perfect hash finds those that are
vocabulary entries; the others are merged from single bytes. The vocabulary, of fixed size, is
read where the job starts and sent to the executors once.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Mapping
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import documents, tokenizer_file
from tallyho.llm.merges import Remembered, merge

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"


class PerfectHash:
    """A minimal perfect hash: ``n`` keys in ``n`` slots, found with at most two hashes.

    Keys fall into buckets. A bucket of several keys stores a seed that sends each of them to
    a free slot; a bucket of one key stores its slot as a negative number.
    """

    def __init__(self, table: Mapping[bytes, int]):
        n = len(table)
        self.keys: list[bytes | None] = [None] * n
        self.values = array("q", [0]) * n
        self.seeds = array("q", [0]) * n
        buckets: dict[int, list[bytes]] = {}
        for key in table:
            buckets.setdefault(xxhash.xxh64_intdigest(key) % n, []).append(key)
        free = iter(range(n))
        for bucket, keys in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(keys) == 1:
                slots = [next(i for i in free if self.keys[i] is None)]
                self.seeds[bucket] = -slots[0] - 1
            else:
                seed = 1
                while len(set(slots := [xxhash.xxh64_intdigest(k, seed) % n for k in keys])) < len(keys) or any(self.keys[s] is not None for s in slots):
                    seed += 1
                self.seeds[bucket] = seed
            for slot, key in zip(slots, keys):
                self.keys[slot], self.values[slot] = key, table[key]

    def get(self, key: bytes) -> int | None:
        n = len(self.keys)
        if not n:
            return None
        seed = self.seeds[xxhash.xxh64_intdigest(key) % n]
        slot = -seed - 1 if seed < 0 else xxhash.xxh64_intdigest(key, seed) % n
        return self.values[slot] if self.keys[slot] == key else None


class Vocabulary:
    """Ranks of byte strings; a rank is also the token's id. Every single byte has one."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.whole = PerfectHash(ranks)

    @classmethod
    def read(cls, path: str, pattern: str = PATTERN) -> Vocabulary:
        """Read a file with one base64 token and its rank a line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, pattern)

    def __getstate__(self):
        return self.ranks, self.pattern, self.whole

    def __setstate__(self, state):
        self.ranks, self.pattern, self.whole = state

    @cached_property
    def _pre_tokens(self):
        return regex.compile(self.pattern).findall

    @cached_property
    def _remembered(self) -> Remembered:
        return Remembered(self.encode_word)

    @cached_property
    def _tokens(self) -> pa.Array:
        known = {rank: token for token, rank in self.ranks.items()}
        return pa.array([known.get(i) for i in range(max(known) + 1)], pa.binary())

    def encode_word(self, word: str) -> tuple[int, ...]:
        raw = word.encode()
        if (whole := self.whole.get(raw)) is not None:
            return (whole,)
        return tuple(self.ranks[raw[i:end]] for i, end in enumerate(merge(raw, self.ranks.get)) if end)

    def encode(self, text: str) -> chain[int]:
        return chain.from_iterable(map(self._remembered.__getitem__, self._pre_tokens(text)))

    def decode(self, lists: pa.Array) -> pa.Array:
        """The bytes of each list of ids; none for a null list.

        The tokens of all lists, taken in order, already lie end to end in one buffer; only the
        places where lists end are looked up.
        """
        raw = self._tokens.take(lists.flatten())
        if raw.null_count:
            raise ValueError("ids outside the vocabulary")
        token_ends = np.cumsum(pc.binary_length(raw), dtype=np.int32)
        list_ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0), dtype=np.int64)
        ends = np.concatenate(([0], token_ends)).astype(np.int32)[np.concatenate(([0], list_ends))]
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), raw.buffers()[2]])


def _encoded(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    flat, ends = array("i"), array("i", [0])
    for text in texts:
        flat.extend(vocabulary.encode(text.as_py() or ""))
        ends.append(len(flat))
    return pa.ListArray.from_arrays(pa.array(np.frombuffer(ends, np.int32)), pa.array(np.frombuffer(flat, np.int32)))


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids (``array<int>``) of a text; none for a null or empty text."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _encoded(texts, shared.value)

    return ids(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes (``binary``) that token ids stand for; empty for null."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def raw(lists: pa.Array) -> pa.Array:
        return shared.value.decode(lists)

    return raw(ids)


def with_tokens(df: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """``df`` with ``ids`` and ``decoded``, the bytes decoded from them, in place of such columns.

    One function does both, as Spark would otherwise encode again for each use of the ids.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, shared.value)
        return pa.StructArray.from_arrays([ids, shared.value.decode(ids)], ["ids", "decoded"])

    return df.withColumn("ids", both(F.col(text_col))).withColumns({"decoded": F.col("ids.decoded"), "ids": F.col("ids.ids")})


def token_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids and of the decoded bytes."""
    encoded = with_tokens(docs.select("doc_id", "text"), Vocabulary.read(tokenizer_file(RANKS_FILE, folder)))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document of table ``documents``."""
    return token_digests(documents(spark, folder))
