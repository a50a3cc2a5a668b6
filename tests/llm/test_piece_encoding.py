"""Sentence-piece encoding against the model's library. All texts are invented for the tests."""

import random

import numpy as np
import sentencepiece

from tallyho.llm.common import tokenizer_file
from tallyho.llm.piece_counts import MODEL_FILE
from tallyho.llm.piece_encoding import PieceEncoder, with_pieces


def test_equals_the_library(spark):
    rng = random.Random(12)
    parts = ["▁", " ", "  ", "\n", "\t", "th", "The", "ing", "<s>", "</s>", "<0x41>", "é", "日", "🎈", "́", "ﬁ", "12", "0000", "....", "\xa0", "q"]
    texts = [None, "", " ", "x" * 20_000, "日本語のとても長い文" * 800] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(500)]
    path = tokenizer_file(MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    out = with_pieces(df, PieceEncoder.read(path))
    assert out.columns == ["doc_id", "text", "ids", "decoded"]
    for r in out.collect():
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.decoded == library.decode(ids)
    assert with_pieces(df.filter("false"), PieceEncoder.read(path)).isEmpty()


def test_compatible_pairs():
    encoder = PieceEncoder.read(tokenizer_file(MODEL_FILE))
    assert not encoder.compatible(("t", "h")) and encoder.compatible(("", "th"))
    assert encoder.last_pieces("▁the") == ["", "▁", "▁t", "▁th", "▁the"]
