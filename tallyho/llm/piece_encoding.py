"""Encoding and decoding of whole texts with a sentence-piece BPE model.

A sequence of pieces is what merging would give exactly if every two neighbours in it are: merged
on their own, they stay two. So each prefix of a word has one last piece, the only one that ends
there and is compatible with the last piece of what comes before it. An automaton finds the pieces
that end at every character, a table keeps the last one of each prefix, and the ids are read from
the table backwards.
"""

from __future__ import annotations

from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import documents, tokenizer_file
from tallyho.llm.merges import Remembered, merge
from tallyho.llm.piece_counts import MODEL_FILE, SPACE, Pieces

ID_BYTES = 4
# Memory for the ids of words that a Python worker remembers.
WORD_BYTES = 5 << 25


class PieceEncoder(Pieces):
    """Encodes texts as the model's library does, with begin and end ids."""

    @classmethod
    def read(cls, path: str) -> PieceEncoder:
        with open(path, "rb") as model:
            return cls(model.read())

    @cached_property
    def _ids(self) -> dict[str, int]:
        return {piece: self._processor.piece_to_id(piece) for piece in self._priority}

    @cached_property
    def _bytes(self) -> list[int]:
        return [self._processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]

    @cached_property
    def _endings(self) -> ahocorasick.Automaton:
        pieces = ahocorasick.Automaton()
        for piece in self._ids:
            pieces.add_word(piece, (piece, len(piece)))
        pieces.make_automaton()
        return pieces

    @cached_property
    def _compatible(self) -> Remembered:
        return Remembered(self.compatible)

    @cached_property
    def _encoded(self) -> Remembered:
        return Remembered(self.encode_word, WORD_BYTES)

    def compatible(self, pair: tuple[str, str]) -> bool:
        """Whether merging the two joined gives just these two; the left one may be empty."""
        left, right = pair
        ends = merge(left + right, self._priority.get)
        return ends[len(left)] == len(ends) and (not left or ends[0] == len(left))

    def last_pieces(self, word: str) -> list[str]:
        """The last piece of every prefix of ``word``, from the empty one, which has none.

        A character that the model lacks stands for itself.
        """
        last = [""] * (len(word) + 1)
        fits = self._compatible
        for end, (piece, length) in self._endings.iter(word):
            if not last[end + 1]:
                start = end + 1 - length
                if start and not last[start]:
                    last[start] = word[start - 1]
                if fits[last[start], piece]:
                    last[end + 1] = piece
        return last

    def encode_word(self, word: str) -> bytes:
        last, end, ids = self.last_pieces(word), len(word), []
        while end:
            piece = last[end] or word[end - 1]
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._bytes[b] for b in reversed(piece.encode()))
            end -= len(piece)
        return np.array(ids[::-1], "<u4").tobytes()

    @cached_property
    def _ends(self) -> tuple[bytes, bytes]:
        return tuple(i.to_bytes(ID_BYTES, "little") for i in (self._processor.bos_id(), self._processor.eos_id()))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers, end to end."""
        begin, end = self._ends
        return b"".join([begin, *map(self._encoded.__getitem__, self.parts(text)), end])

    @cached_property
    def _surfaces(self) -> pa.Array:
        """What each id adds to a text, in bytes."""
        sp = self._processor
        surface = lambda i: b"" if sp.is_control(i) else bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).replace(SPACE, " ").encode()
        return pa.array(map(surface, range(sp.get_piece_size())), pa.binary())

    def decode(self, packed: list[bytes]) -> pa.Array:
        """The texts that ids stand for, without the space that encoding puts in front.

        The pieces of all texts, taken in order, already lie end to end in one buffer; only the
        places where texts end are looked up.
        """
        pieces = self._surfaces.take(pa.array(np.frombuffer(b"".join(packed), "<u4")))
        piece_ends = np.concatenate(([0], np.cumsum(pc.binary_length(pieces), dtype=np.int32)))
        ends = piece_ends[np.cumsum([0, *map(len, packed)]) // ID_BYTES].astype(np.int32)
        texts = pa.Array.from_buffers(pa.binary(), len(packed), [None, pa.py_buffer(ends), pieces.buffers()[2]])
        return pa.array([text.removeprefix(b" ") for text in texts.to_pylist()], pa.binary()).cast(pa.string())


def with_pieces(df: DataFrame, encoder: PieceEncoder, text_col: str = "text", ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """``df`` with the ids of each text and the text decoded from them.

    Ids are ``binary``: little-endian unsigned 32-bit integers end to end, as training jobs read
    them. Null texts count as empty ones and have the begin and end ids alone. Texts may have any
    length. Columns already named like the two added are replaced. One function does both steps, as
    Spark would otherwise encode again for each use of the ids.
    """
    shared = df.sparkSession.sparkContext.broadcast(encoder)

    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        packed = [shared.value.encode(text.as_py() or "") for text in texts]
        return pa.StructArray.from_arrays([pa.array(packed, pa.binary()), shared.value.decode(packed)], ["ids", "decoded"])

    found = both(F.col(text_col))
    return df.withColumn(ids_col, found).withColumns({decoded_col: F.col(ids_col)["decoded"], ids_col: F.col(ids_col)["ids"]})


def piece_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document of table ``documents``.

    Number of ids with begin and end, and SHA-256 of the ids and of the decoded text.
    """
    encoder = PieceEncoder.read(tokenizer_file(MODEL_FILE, tokenizers))
    encoded = with_pieces(documents(spark, folder).select("doc_id", "text"), encoder)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
