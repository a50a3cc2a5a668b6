"""Streams: final results equal batch results, per-record updates are exact, and a restart
from the checkpoint neither loses nor repeats input."""

import datetime as dt
import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyho.operators import heavy_hitters as hh
from tallyho.operators import raster
from tallyho.operators import text as text_ops
from tallyho.plans import counts, jobs, streams, text
from tallyho.streaming import frames as sframes
from tallyho.streaming import render as srender
from tallyho.streaming import running
from tallyho.streaming import sinks as ssinks
from tallyho.streaming.sources import stream_parquet, watch_lines

T0 = dt.datetime(2024, 11, 1, 6, 0)


def write_parts(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files, one per ``part`` value."""
    for i in range(parts):
        df.filter(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(folder)


def text_rows(spark, lines_per_file):
    rows, lid = [], 0
    for f, lines in enumerate(lines_per_file):
        for no, line in enumerate(lines, 1):
            lid += 1
            rows.append((lid, "inbox/a", f"inbox/a/f{f}.txt", no, T0, T0 + dt.timedelta(hours=f), line, f))
    schema = "line_id bigint, dir string, file_name string, line_no int, modified_at timestamp, arrived_at timestamp, line string, part int"
    return spark.createDataFrame(rows, schema)


def initials(spark, src, tmp, name):
    stream = stream_parquet(spark, src, max_files_per_trigger=1)
    return text_ops.with_initial(text_ops.tokenize(stream)), f"{tmp}/{name}-out", f"{tmp}/{name}-ck"


def test_per_batch_updates_of_fixture_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "1.txt").write_text("ANNA ADAM\nMARIE\n", encoding="utf-8")
    (inbox / "2.txt").write_text("ALENA\nŠÁRKA\n", encoding="utf-8")
    keyed = text_ops.with_initial(text_ops.tokenize(watch_lines(spark, [str(inbox)], max_files_per_trigger=1)))
    out = str(tmp_path / "out")
    running.run_to_end(lambda: running.start_running_totals(keyed, "initial", out, str(tmp_path / "ck")))
    rows = ssinks.read_tuple_lines(spark, out, "initial", "total").collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["batch"], set()).add((r["initial"], r["total"]))
    assert [by_batch[b] for b in sorted(by_batch)] == [{("A", 2), ("M", 1)}, {("A", 3), ("Š", 1)}]
    assert all(r["bucket"] for r in rows)


def test_restart_counts_old_and_nested_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / "deep" / "er").mkdir(parents=True)

    def put(name, text, days_old=0):
        (inbox / name).write_text(text, encoding="utf-8")
        then = time.time() - days_old * 86400
        os.utime(inbox / name, (then, then))

    def run():
        keyed = text_ops.with_initial(text_ops.tokenize(watch_lines(spark, [str(inbox)])))
        out = str(tmp_path / "out")
        running.run_to_end(lambda: running.start_running_totals(keyed, "initial", out, str(tmp_path / "ck")))
        totals = {}
        for r in ssinks.read_tuple_lines(spark, out, "initial", "total").collect():
            totals[r["initial"]] = max(totals.get(r["initial"], 0), r["total"])
        return totals

    put("new.txt", "ANNA BRUNO\n")
    assert run() == {"A": 1, "B": 1}
    put("old.txt", "ADAM\n", days_old=30)
    put("deep/er/nested.txt", "BORIS CYRIL\n", days_old=400)
    assert run() == {"A": 2, "B": 2, "C": 1}


def test_restart_counts_old_table_files(spark, tmp_path):
    src = tmp_path / "table"
    write = lambda: text_rows(spark, [["ANNA"]]).drop("part").coalesce(1).write.mode("append").parquet(str(src))

    def count():
        stream = stream_parquet(spark, str(src)).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ck"))
        stream.trigger(availableNow=True).start(str(tmp_path / "out")).awaitTermination()
        return spark.read.parquet(str(tmp_path / "out")).count()

    write()
    assert count() == 1
    before = set(src.glob("*.parquet"))
    write()
    then = time.time() - 30 * 86400
    for path in set(src.glob("*.parquet")) - before:
        os.utime(path, (then, then))
    assert count() == 2


def test_stream_restart_counts_every_file_once(spark, tmp_path):
    df = text_rows(spark, [["A B", "C"], ["A a", ""], ["Ž 😀x A"]])
    src = str(tmp_path / "src")
    write_parts(df, src, 2)
    keyed, out, ck = initials(spark, src, tmp_path, "restart")
    running.run_to_end(lambda: running.start_running_totals(keyed, "initial", out, ck))
    write_parts(df.filter(F.col("part") == 2).withColumn("part", F.lit(0)), src, 1)
    keyed, _, _ = initials(spark, src, tmp_path, "restart")
    running.run_to_end(lambda: running.start_running_totals(keyed, "initial", out, ck))
    final = {r["initial"]: r["total"] for r in ssinks.last_per_key(ssinks.read_tuple_lines(spark, out, "initial", "total"), "initial", "total").collect()}
    assert final == {"A": 3, "B": 1, "C": 1, "a": 1, "Ž": 1, "😀": 1}


def test_per_record_updates_are_exact_across_restart(spark, tmp_path):
    df = text_rows(spark, [["A B A", "A"], ["B A"], ["A C"]])
    src = str(tmp_path / "src")
    write_parts(df, src, 2)
    keyed, out, ck = initials(spark, src, tmp_path, "records")
    running.run_to_end(lambda: running.start_per_record_updates(keyed, "initial", out, ck))
    write_parts(df.filter(F.col("part") == 2).withColumn("part", F.lit(0)), src, 1)
    keyed, _, _ = initials(spark, src, tmp_path, "records")
    running.run_to_end(lambda: running.start_per_record_updates(keyed, "initial", out, ck))
    got = Counter((r["initial"], r["total"]) for r in ssinks.read_tuple_lines(spark, out, "initial", "total").collect())
    assert got == Counter([("A", i) for i in range(1, 6)] + [("B", 1), ("B", 2), ("C", 1)])


def test_per_record_chunks_split_hot_keys(spark):
    changes = spark.createDataFrame([("x", 0, 10), ("y", 4, 1), ("z", 7, 3)], "k string, base bigint, n bigint")
    got = sorted((r["k"], r["total"]) for r in running.one_by_one(changes, chunk=3).collect())
    assert got == [("x", i) for i in range(1, 11)] + [("y", 5), ("z", 8), ("z", 9), ("z", 10)]


def test_per_record_batches_write_only_changed_totals(spark, tmp_path):
    """A later batch adds the one total that it changes to the state store, not all of them."""
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    write_parts(text_rows(spark, [[f"{chr(i)}x" for i in range(0x4E00, 0x4E00 + 3000)], ["A"]]), src, 2)
    keyed = text_ops.with_initial(text_ops.tokenize(stream_parquet(spark, src, max_files_per_trigger=1)))
    running.run_to_end(lambda: running.start_per_record_updates(keyed, "initial", out, ck))
    size = lambda version: sum(f.stat().st_size for f in (tmp_path / "ck" / "state").rglob(f"{version}.delta"))
    assert 0 < min(size(1), size(2)) < max(size(1), size(2)) / 10


def test_table_streams_equal_batch(spark, small):
    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(streams.initial_counts_stream(spark, small)) == rows(text.initial_counts(spark, small))
    assert rows(streams.word_counts_stream(spark, small)) == rows(text.word_counts(spark, small))
    assert rows(streams.totals_by_year_stream(spark, small)) == rows(counts.totals_by_year_lenient(spark, small))
    updates = Counter(tuple(r) for r in streams.initial_counts_updates(spark, small).collect())
    expected = Counter((r["initial"], i) for r in text.initial_counts(spark, small).collect() for i in range(1, r["total"] + 1))
    assert updates == expected


def scanlines(spark, rows):
    schema = "work_id bigint, y int, width int, height int, pixels array<int>, received_at timestamp, worker string, part int"
    return spark.createDataFrame(rows, schema)


def test_frames_stream_emits_each_frame_once(spark, tmp_path):
    req = spark.createDataFrame(
        [(1, T0, 2, 2, 10, 1.0, 0.0, 0.0), (2, T0, 1, 3, 10, 1.0, 0.0, 0.0)],
        "work_id bigint, requested_at timestamp, width int, height int, max_iterations int, zoom double, offset_x double, offset_y double",
    )
    rows = [
        (1, 1, 2, 2, [3, 4], T0, "w", 0),
        (2, 0, 1, 3, [1], T0, "w", 0),
        (1, 0, 2, 2, [1, 2], T0, "w", 1),
        (1, 0, 2, 2, [1, 2], T0, "w", 2),
        (2, 2, 1, 3, [1, 2], T0, "w", 2),
        (2, 2, 1, 3, [5], T0, "w", 2),
        (9, 0, 1, 1, [1], T0, "w", 2),
    ]
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_parts(scanlines(spark, rows), src, 3)
    run = lambda: srender.frames_sink(sframes.frames_from_stream(stream_parquet(spark, src, 1), req), out, ck)
    running.run_to_end(run)
    write_parts(scanlines(spark, [(1, 1, 2, 2, [3, 4], T0, "w", 0), (2, 1, 1, 3, [7], T0, "w", 0)]), src, 1)
    running.run_to_end(run)
    got = sorted((r["work_id"], r["pixels"]) for r in spark.read.parquet(out).collect())
    assert got == [(1, [1, 2, 3, 4]), (2, [1, 7, 5])]


def test_render_stream_equals_batch_and_quarantines(spark, tmp_path):
    rows = [(1, T0, 5, 4, 20, 1.0, 0.0, 0.0, 0), (2, T0, 0, 4, 20, 1.0, 0.0, 0.0, 0), (3, T0, 3, 3, 50, 2.0, -0.5, 0.1, 1)]
    schema = "work_id bigint, requested_at timestamp, width int, height int, max_iterations int, zoom double, offset_x double, offset_y double, part int"
    df = spark.createDataFrame(rows, schema)
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_parts(df, src, 2)
    running.run_to_end(lambda: srender.start_render_stream(stream_parquet(spark, src, 1), out, ck))
    running.run_to_end(lambda: srender.start_render_stream(stream_parquet(spark, src, 1), out, ck))
    got = sorted(tuple(r) for r in srender.rendered(spark, out).collect())
    want = sorted(tuple(r) for r in raster.render_pixels(df.drop("part")).select("work_id", "x", "y", "iterations", "grey").collect())
    assert got == want and len(got) == 5 * 4 + 3 * 3
    assert [(r["work_id"], r["reason"]) for r in srender.quarantined(spark, out).collect()] == [(2, "width")]


def test_frequent_words_within_bounds(spark, small):
    tokens = text_ops.tokenize(spark.read.parquet(f"{small}/text_lines.parquet"))
    exact = {r["token"]: r["n"] for r in tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    for k in (10_000, 50):
        summary = hh.summarize(tokens.repartition(7), k=k)
        est = {r["word"]: r["count"] for r in summary.filter(F.col("word").isNotNull()).collect()}
        assert len(est) <= k and all(0 <= exact[w] - c <= n / (k + 1) for w, c in est.items())
    got = {r["word"]: r["total"] for r in streams.word_counts_approx(spark, small).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(exact[w] >= 0.0005 * n and abs(got[w] - exact[w]) <= 0.0001 * n for w in got)


def test_merged_summaries_keep_bound(spark):
    a = spark.createDataFrame([("x", 5), ("y", 3), (None, 8)], "word string, count bigint")
    b = spark.createDataFrame([("x", 2), ("z", 4), (None, 6)], "word string, count bigint")
    got = {r["word"]: r["count"] for r in hh.merge_all(a.unionByName(b), k=2).collect()}
    assert got == {"x": 4, "z": 1, None: 14}


@pytest.mark.parametrize("interval", [None, "1 second"])
def test_initial_counts_job_modes_agree(spark, tmp_path, interval):
    for d, content in {"a": "ANNA ADAM\nMARIE\n", "b": "ALENA\nŠÁRKA x\n"}.items():
        (tmp_path / d).mkdir()
        (tmp_path / d / "f.txt").write_text(content, encoding="utf-8")
    out = str(tmp_path / "out")
    inputs = [str(tmp_path / "a"), str(tmp_path / "b")]
    query = jobs.initial_counts_job(spark, inputs, out, discovery_interval=interval, checkpoint=str(tmp_path / "ck"))
    if query is not None:
        query.processAllAvailable()
        query.stop()
        got = ssinks.last_per_key(ssinks.read_tuple_lines(spark, out, "initial", "total"), "initial", "total")
    else:
        import os

        (hour,) = os.listdir(out)
        got = ssinks.read_tuple_lines(spark, f"{out}/{hour}", "initial", "total")
    assert {r["initial"]: r["total"] for r in got.collect()} == {"A": 3, "M": 1, "Š": 1, "x": 1}


def test_frequent_words_stream_within_bounds(spark, tmp_path):
    from tallyho.streaming import frequent

    words = [f"w{i % 37}" if i % 3 else f"r{i}" for i in range(3000)] + ["hot"] * 900
    df = text_rows(spark, [[" ".join(words[j : j + 50]) for j in range(0, len(words), 50)][i::3] for i in range(3)])
    src = str(tmp_path / "src")
    write_parts(df, src, 3)
    tokens = text_ops.tokenize(stream_parquet(spark, src, max_files_per_trigger=1))
    state, ck = str(tmp_path / "state"), str(tmp_path / "ck")
    running.run_to_end(lambda: frequent.start_frequent_words(tokens, state, ck, k=40))
    assert all(spark.read.parquet(f"{state}/batch={i}").count() <= 41 for i in range(3))
    exact = Counter(words)
    n = len(words)
    est = {r["word"]: r["count"] for r in frequent.latest_summary(spark, state).filter(F.col("word").isNotNull()).collect()}
    assert len(est) <= 40 and all(0 <= exact[w] - c <= n / 41 for w, c in est.items())
    assert est["hot"] >= 900 - n / 41
