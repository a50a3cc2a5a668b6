"""Drawing documents by likeness to a target, against a scalar version.

All texts are invented for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from tallyho.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target, percent):
    corpus, aim = (Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t in docs], target))
    s, t = sum(corpus.values()), sum(aim.values())
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
    rows = []
    for i, text in docs:
        words, found = features(text)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = able[: len(able) * percent // 100]
    return sorted([(*r[:4], n) for n, r in enumerate(drawn, 1)] + [(*r[:4], None) for r in rows if r not in drawn], key=repr)


def test_resample(spark):
    rng = random.Random(11)
    some = lambda n: " ".join(rng.choices(["Alpha", "beta9", "été", "日本", "x-y", "GAMMA"], k=n))
    docs = [(i, some(rng.randint(1, 60))) for i in range(400)] + [(500, None), (501, ""), (502, "?! --"), (503, some(50_000)), (None, some(30))]
    target = [some(20).replace("beta9", "Alpha") for _ in range(5)] + [None]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (5, 60, 100):
        got = resampling.resample(df, aims, percent).collect()
        assert sorted(map(tuple, got), key=repr) == expected(docs, target, percent)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(7, "one two three " * 9)] * 50
    df = spark.createDataFrame(rows, "doc_id long, text string")
    ranks = [r["rank"] for r in resampling.resample(df, df, 20).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 11)) and ranks.count(None) == 40
    assert resampling.resample(df.filter("false"), df).isEmpty()
    assert resampling.resample(df, df.filter("false")).count() == 50


def test_kth_key(spark):
    values = [(v % 13 if v % 5 else None, v) for v in range(700)]
    df = spark.createDataFrame(values, "a int, b int")
    order = sorted(values, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert [tuple(resampling.kth_key(df, ["a", "b"], k)) for k in (1, 350, 700)] == [order[0], order[349], order[699]]
