"""The text operators against brute-force versions, on rows built here.

All texts, addresses and numbers are invented for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tallyho.llm import byte_bpe, disclosure, lines, mixing, passages, piece_counts, quality, sharding, simhash
from tallyho.llm.common import tokenizer_file
from tallyho.llm.components import components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented_texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeéстш日") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    sentence = lambda n: " ".join(rng.choices(vocabulary, k=n)).capitalize() + "."
    prose = ["\n".join(" ".join(sentence(rng.randint(2, 14)) for _ in range(4)) for _ in range(rng.randint(1, 6))) for _ in range(40)]
    shared = "\n".join(sentence(9) for _ in range(9))
    odd = [None, "", " \t\n", "one", "two words", "Same LINE here\n same line HERE \n\nx", "x" * 5000, "same line here\r\n" * 30]
    copies = [prose[0]] * 9 + [prose[1] + f"\nline {i}" for i in range(9)] + [prose[i] + "\n" + shared for i in range(2, 8)]
    return prose + odd + copies + ["word " * 70, "🎈 " * 60]


TEXTS = invented_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 % 101, t, "clash") for i, t in enumerate(TEXTS)]
    rows.append(rows[0])  # a repeated row
    return spark.createDataFrame(rows, "doc_id long, text string, node string")


def ids_of(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_quality_statistics(spark, docs):
    texts = ids_of(docs)
    for r in quality.judge(docs, spark.createDataFrame([(0,), (3,)], "doc_id long")).collect():
        text = texts[r.doc_id] or ""
        found = WORD.findall(text)
        triples = Counter(zip(found, found[1:], found[2:]))
        inside = {i + j for i in range(len(found) - 2) if triples[tuple(found[i : i + 3])] > 1 for j in range(3)}
        filled = [x for x in text.split("\n") if WORD.search(x)]
        assert r[1:6] == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)), len(inside))
        assert r.base_failed == (len(found) < 50 or 100 * len(inside) > 50 * len(found))
        assert not (r.base_failed and r.kept)


def test_quality_prefers_text_like_the_trusted(spark):
    rng = random.Random(1)
    good = lambda: " ".join(rng.choices([f"w{i}" for i in range(2000)], k=3000))
    noise = lambda: " ".join(rng.choices([f"w{i}%%|" for i in range(2000)], k=3000))
    rows = [(i, good() if i % 2 else noise()) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(1, 30, 2)], "doc_id long")
    kept = {r.doc_id for r in quality.good_documents(df, trusted).collect()}
    assert kept == {i for i, _ in rows if i % 2}


def test_lines(docs):
    texts = ids_of(docs)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(i)
    for r in lines.drop_repeated_lines(docs).collect():
        every = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in every if key(x) not in holders or min(holders[key(x)]) == r.doc_id]
        assert (r.text, r.n_lines, r.n_dropped, r.node) == ("\n".join(kept), len(every), len(every) - len(kept), "clash")


def test_columns_with_the_names_used_inside(spark):
    """Operators keep columns of the caller that are called like their own."""
    rows = [(1, "some invented line\nown", 7, 7, 7, 7), (2, "some invented line\nother", 8, 8, 8, 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, doc int, version int, tokens int, first_docs int")
    assert sorted((r.doc_id, r.text, r.doc, r.version) for r in lines.drop_repeated_lines(df).collect()) == [(1, rows[0][1], 7, 7), (2, "other", 8, 8)]
    vocabulary = byte_bpe.Vocabulary.read(tokenizer_file(byte_bpe.RANKS_FILE))
    assert {r.tokens for r in byte_bpe.with_tokens(df, vocabulary).collect()} == {7, 8}
    assert [r.first_docs for r in passages.without_repeats(df).collect()] == [None, None]


def test_a_very_frequent_line_stays_in_its_first_document(spark):
    rows = [(i, f"in every document\nonly in number {i}\nshared by two: {i // 2}") for i in range(1, 601)] + [(None, "in every document")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert [tuple(r)[2] for r in lines._frequent(lines.stored(lines.line_hashes(df), "lines")).collect()] == [1]
    for r in lines.drop_repeated_lines(df).collect():
        i = r.doc_id
        left = [] if i is None else [f"only in number {i}"] + [f"shared by two: {i // 2}"] * (i % 2 == 0 or i == 1)
        assert r.text == "\n".join((["in every document"] if i == 1 else []) + left)


def test_line_bitmap_of_a_long_text(spark):
    text = "\n".join(f"line number {i}" for i in range(1000))
    rows = [(1, "line number 130\nline number 999"), (2, text), (None, "line number 130")]
    out = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.n_lines, r.n_dropped) for r in out.collect()) == [(1, 1), (2, 0), (1000, 2)]


def reference_fingerprint(text):
    found = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root
    return root


def test_near_duplicates(docs):
    texts = ids_of(docs)
    prints = {i: reference_fingerprint(t) for i, t in texts.items()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    root = smallest_reachable(links, prints)
    out = simhash.near_duplicates(docs).collect()
    assert {(r.doc_id, r.fp % (1 << 64), r.component) for r in out} == {(i, prints[i], root[i]) for i in prints}
    assert {r.doc_id for r in simhash.without_near_duplicates(docs).collect()} == set(root.values())


@pytest.mark.parametrize("max_distance", [1, 2])
def test_crowded_blocks_link_the_same_groups(spark, max_distance):
    rng = random.Random(5)
    base = rng.getrandbits(64)
    prints = sorted({base ^ rng.getrandbits(8) for _ in range(120)} | {base ^ (1 << 20 | 1 << 40 | 1 << 60)} | {rng.getrandbits(64) for _ in range(50)})
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    edges = simhash.close_pairs(spark.createDataFrame(signed, "node long, fp long"), max_distance)
    got = {r.node: r.root for r in components(edges).collect()}
    links = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if i < j and (a ^ b).bit_count() <= max_distance]
    want = smallest_reachable(links, range(len(prints)))
    assert {i: got.get(i, i) for i in want} == want


def test_components_of_a_chain(spark):
    order = random.Random(2).sample(range(200), 200)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {(r.node, r.root) for r in components(edges).collect()} == {(i, 0) for i in range(200)}


def test_passages(spark):
    sentence = lambda tag, i: f"Invented sentence {tag} number {i} with several words."
    passage = " ".join(sentence("shared", i) for i in range(8))
    own = lambda i: " ".join(sentence(f"own{i}", j) for j in range(6))
    rows = [(i, f"{own(i)}\n{passage} {own(i + 100)}" if i % 2 else own(i)) for i in range(8)] + [(90, None), (91, ""), (92, "x" * 9000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: r for r in passages.without_repeats(df).collect()}
    for i, text in rows:
        if i in (3, 5, 7):
            assert out[i].first_docs == [1] and out[i].removed_text.strip() == passage and "shared" not in out[i].text
        else:
            assert out[i].text == text and out[i].removed_text is None


def test_passages_at_every_offset(spark):
    rng = random.Random(6)
    some = lambda n: ["".join(rng.choices("abcdefgé", k=rng.randint(1, 8))) for _ in range(n)]
    shared = [" ".join(some(51)), " ".join(some(51)), " ".join(some(500)), " ".join(f"{a} {b}." for a, b in zip(some(26), some(26)))]
    own = lambda i, side, n: " ".join(f"{side}{i}x{j}" for j in range(n))
    rows = [(41 * k + i, f"{own(41 * k + i, 'left', i)} {x} {own(41 * k + i, 'right', 40 - i)}") for k, x in enumerate(shared) for i in range(41)]
    out = {r.doc_id: r for r in passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        passage, gone = shared[i // 41], out[i].removed_text
        if i % 41 == 0:
            assert gone is None and out[i].text == text
        else:
            assert gone and gone.strip() in passage and len(gone.split()) > len(passage.split()) - 2 * passages.PIECE
            assert out[i].text == text.replace(gone, "", 1)


def test_personal_data(spark):
    texts = [
        "Write to ann@mail.example.com, or b@c.d_e@f.g now",
        "Hosts 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8",
        "Card 4111 1111 1111 1111. Not 4111 1111 1111 1112",
        "Call +1 (017) 555-7713 🎈 +12 34 or +123456789012345678",
        None, "", "a" * 4000 + "@", "7" * 4000,
        " ".join(f"u{i}@mail.example.com 10.0.{i // 200}.{i % 200}" for i in range(600)),
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: Counter(e.kind for e in r.entities) for r in disclosure.find_personal_data(df).collect()}
    assert got[0] == {"email": 3} and got[1] == {"ip": 3} and got[2] == {"card": 1} and got[3] == {"phone": 1}
    assert not any(got[i] for i in range(4, 8)) and got[8] == {"email": 600, "ip": 600}
    clean = df.select("doc_id", disclosure.sanitised(F.col("text"), disclosure.entities(F.col("text")), F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("t"))
    assert {r.doc_id: r.t for r in clean.collect()}[3] == "Call [phone] 🎈 +12 34 or +123456789012345678"


def test_revealing_words(spark):
    texts = [f"The mayor Quibblesworth , at q@town.example.com , spoke about item{i} today" for i in range(6)]
    texts += [f"The mayor spoke about item{i} today and left" for i in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: [texts[r.doc_id][t.start : t.end] for t in r.terms] for r in disclosure.find_personal_data(df).collect()}
    assert all(out[i] == (["Quibblesworth"] if i < 6 else []) for i in out)


def test_revealing_words_far_away_and_by_kind(spark):
    plain = "the mayor spoke about roads and bridges " * 5
    texts = [f"Quibblesworth came. {plain} Li wrote from q@town.example.com today. {plain} Quibblesworth"]
    texts += [f"{plain} Quibblesworth and Li {'and so on ' * i} q@town.example.com" for i in range(1, 5)]
    texts += [f"Zanzifer {plain} {'and so on ' * i} +1 017 555 77{i}3" for i in range(4)]
    texts += [f"{plain} {i} today" for i in range(90)] + ["Copied by Ottokar: +1 017 555 7799"] * 5
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: [texts[r.doc_id][t.start : t.end] for t in r.terms] for r in disclosure.find_personal_data(df).collect()}
    assert out[0] == ["Quibblesworth", "Li", "Quibblesworth"]
    assert all(out[i] == ["Quibblesworth", "Li"] for i in range(1, 5)) and all(out[i] == ["Zanzifer"] for i in range(5, 9))
    assert not any(out[i] for i in range(9, len(texts)))


def test_tokenizers(docs):
    texts = ids_of(docs)
    vocabulary = byte_bpe.Vocabulary.read(tokenizer_file(byte_bpe.RANKS_FILE))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    with open(tokenizer_file(piece_counts.MODEL_FILE), "rb") as model:
        pieces = piece_counts.Pieces(model.read())
    processor = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], piece_counts.MODEL_FILE))
    out = byte_bpe.with_tokens(docs, vocabulary).withColumn("n", piece_counts.count_tokens(F.col("text"), pieces))
    for r in out.withColumn("again", byte_bpe.decode(byte_bpe.encode(F.col("text"), vocabulary), vocabulary)).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.decoded) == bytes(r.again) == text.encode()
        assert r.n == len(processor.encode(text))


def test_perfect_hash_is_minimal():
    table = {f"key {i}".encode(): i for i in range(3000)}
    found = byte_bpe.PerfectHash(table)
    assert len(found.keys) == 3000 and all(found.get(k) == v for k, v in table.items())
    assert found.get(b"absent") is None and byte_bpe.PerfectHash({}).get(b"x") is None


def test_shards(spark):
    rows = [(i, 1 + i % 50, 7 if i % 3 else i, i // 2) for i in range(6000)]
    out = sharding.assign_shards(spark.createDataFrame(rows, "n long, size long, text_hash long, id_hash long"), 8).toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert len(out) == 6000 and len(sizes) == 8 and sizes.max() - sizes.min() < 0.05 * sizes.mean()
    assert all(sorted(x) == list(range(len(x))) for _, x in out.groupby("shard")["slot"])


def test_document_shards_keep_equal_texts_together(spark, tmp_path):
    rng = random.Random(13)
    texts = [None, "", None, ""] + [f"{'invented ' * rng.randint(1, 40)}{i}" for i in range(3000)]
    texts += [f"copied {'é' * 150} {i}" for i in range(30) for _ in range(40)] + ["x" * 9000] + ["everywhere " * 9] * 3000
    rng.shuffle(texts)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    out = sharding.document_shards(spark, str(tmp_path)).collect()
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in out:
        text = texts[r.doc_id] or ""
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[text].add(r.shard)
    assert len(out) == len(texts) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert set(sizes) == set(range(24)) and max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values()) / 24
    assert all(len(found) == 1 for text, found in homes.items() if not text.startswith("everywhere"))


def test_mixing_meets_the_targets(spark):
    rng = random.Random(4)
    own = {0: "low", 1: "fine", 2: "rude"}
    text = lambda d: " ".join(rng.choices([f"{own[d]}{i}" for i in range(30)] + [f"any{i}" for i in range(30)], k=60))
    rows = [(i, i % 3, text(i % 3)) for i in range(600)] + [(601, 0, None), (602, 0, "")]
    df = spark.createDataFrame(rows, "doc_id long, domain int, text string")
    targets = (0.1, 0.7, 0.2)
    out = mixing.mix(df.drop("domain"), df.filter("doc_id < 300").select("doc_id", "domain"), targets).toPandas()
    truth = {i: d for i, d, _ in rows}
    held_out = out[(out.doc_id >= 300) & (out.tokens > 0)]
    assert (held_out.shares.map(lambda s: max(range(3), key=s.__getitem__)) == held_out.doc_id.map(truth)).mean() > 0.95
    for d, target in enumerate(targets):
        assert abs((out.tokens * out.rate * out.shares.map(lambda s: s[d])).sum() / out.tokens.sum() - target) < 0.02 * target + 1e-3
    assert abs(out.copies.sum() - out.rate.sum()) < 60 and (out.copies >= 0).all()
    nothing = mixing.mix(df.drop("domain"), df.filter("false").select("doc_id", "domain"), targets)
    assert nothing.filter("shares[0] <> shares[1]").isEmpty()


def test_mixing_reports_targets_out_of_reach(spark):
    shares = spark.createDataFrame([(10, [0.9, 0.1]), (30, [0.8, 0.2])], "tokens long, shares array<double>")
    with pytest.warns(UserWarning, match="can't be met"):
        rates = mixing.fit_rates(shares, (0.1, 0.9)).toPandas().rate
    assert (rates >= 0).all() and rates.sum() > 0


def test_mixing_goes_on_until_rare_domains_meet_their_target(spark):
    rng = np.random.default_rng(3)
    rare = rng.beta(0.05, 5, 2000)
    shares = [(int(n), [float(1 - p), float(p)]) for n, p in zip(rng.integers(1, 3000, 2000), rare)]
    out = mixing.fit_rates(spark.createDataFrame(shares, "tokens long, shares array<double>"), (0.8, 0.2)).toPandas()
    got = (out.tokens * out.rate * out.shares.str[1]).sum() / out.tokens.sum()
    assert abs(got - 0.2) <= 0.2 * 1.5 * mixing.TOLERANCE


def test_mixing_leaves_out_domains_found_only_as_traces(spark):
    rng = np.random.default_rng(5)
    rude = np.where(rng.random(2000) < 0.1, 0.95, 0.02)
    trace = rng.beta(0.05, 50, 2000) * (1 - rude)
    shares = [(int(n), [float(t), float(1 - t - r), float(r)]) for n, t, r in zip(rng.integers(1, 3000, 2000), trace, rude)]
    with pytest.warns(UserWarning, match="can't be met"):
        out = mixing.fit_rates(spark.createDataFrame(shares, "tokens long, shares array<double>"), (0.1, 0.84, 0.06)).toPandas()
    got = [(out.tokens * out.rate * out.shares.str[i]).sum() / out.tokens.sum() for i in (1, 2)]
    assert got == pytest.approx([0.84, 0.06], rel=2 * mixing.TOLERANCE) and out.rate.max() < 3


def test_empty_tables(spark, docs):
    none = docs.filter("false")
    ids = none.select("doc_id")
    assert quality.judge(none, ids).isEmpty() and lines.drop_repeated_lines(none).isEmpty()
    assert simhash.without_near_duplicates(none).isEmpty() and passages.without_repeats(none).isEmpty()
    assert disclosure.find_personal_data(none).isEmpty()
    assert mixing.mixed(none, none.select("doc_id", F.lit(1).alias("domain"))).isEmpty()
    hashed = none.select(F.lit(1).cast("long").alias("size"), F.lit(1).cast("long").alias("text_hash"), F.lit(1).cast("long").alias("id_hash"))
    assert sharding.assign_shards(hashed).isEmpty()


def test_pipeline_keeps_one_copy(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, small)
        assert docs.columns == columns
    assert 0 < docs.count() < before
