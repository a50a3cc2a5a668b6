"""Token counts of whole texts under a sentence-piece BPE model.

Pieces are merged by a heap over a linked list of characters. The count is the number of
initial symbols less the merges made, so no token ids are produced. A character outside the
vocabulary counts one token for each of its UTF-8 bytes.
"""

from __future__ import annotations

import re
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyho.llm.common import documents, tokenizer_file
from tallyho.llm.merges import Remembered, merge

MODEL_FILE = "piece_bpe_32k.model"
# Tokens over which a document exceeds the training window.
TOKEN_LIMIT = 4096
SPACE = "▁"  # stands for a space inside pieces


class Pieces:
    """A BPE model's normaliser and the merge priority of its pieces.

    No piece may hold a space after another character; texts are cut there and the counts of
    the parts remembered.
    """

    def __init__(self, model: bytes):
        self.model = model

    def __getstate__(self):
        return self.model

    def __setstate__(self, model):
        self.model = model

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _priority(self) -> dict[str, float]:
        sp = self._processor
        own = (i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)))
        table = {sp.id_to_piece(i): -sp.get_score(i) for i in own}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in table):
            raise ValueError("the model has pieces that reach over a space")
        return table

    @cached_property
    def _remembered(self) -> Remembered:
        return Remembered(self.count_word)

    def count_word(self, word: str) -> int:
        known = self._priority
        symbols = sum(1 if c in known else len(c.encode()) for c in word)
        return symbols - merge(word, known.get).count(0)

    def parts(self, text: str) -> list[str]:
        """The normalised text, cut before its spaces."""
        return re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", self._processor.normalize(text))

    def count(self, text: str) -> int:
        return sum(map(self._remembered.__getitem__, self.parts(text)))


def count_tokens(text: Column, pieces: Pieces) -> Column:
    """Number of tokens (long) of a text; 0 for a null or empty text."""
    shared = SparkSession.active().sparkContext.broadcast(pieces)

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.count(x.as_py() or "") for x in texts], pa.int64())

    return counts(text)


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document of table ``documents``, and whether it is too long."""
    with open(tokenizer_file(MODEL_FILE, tokenizers), "rb") as model:
        pieces = Pieces(model.read())
    counted = documents(spark, folder).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count_tokens(F.col("text"), pieces).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
