"""Checking and repairing frames, on rows with known faults made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from tallyho.operators import frames, raster

REQUESTS = "work_id long, width int, height int, max_iterations int, zoom double, offset_x double, offset_y double"
SCANLINES = "work_id long, y int, pixels array<int>, received_at timestamp, worker string"


def escape_count(x, y, width, height, cap):
    cx, cy = (x - width / 2.0) * 4.0 / width, (y - height / 2.0) * 4.0 / height
    zx = zy = 0.0
    n = 0
    while zx * zx + zy * zy < 4 and n < cap:
        zx, zy, n = zx * zx - zy * zy + cx, 2.0 * zx * zy + cy, n + 1
    return n


def right_row(y, width=5, height=3, cap=20):
    return [escape_count(x, y, width, height, cap) for x in range(width)]


def at(second):
    return dt.datetime(2024, 11, 1, 0, 0, second)


def received(spark):
    requests = spark.createDataFrame([(1, 5, 3, 20, 1.0, 0.0, 0.0), (2, 5, 3, 20, 1.0, 0.0, 0.0), (3, 0, 3, 20, 1.0, 0.0, 0.0)], REQUESTS)
    off, gap = right_row(1), right_row(2)
    off[0] += 1
    gap[4] = None
    rows = [
        (1, 0, right_row(0), at(5), "a"),
        (1, 1, off, at(3), "b"),  # one wrong value, and earlier than the right copy
        (1, 1, right_row(1), at(4), "a"),
        (1, 2, gap, at(1), "b"),
        (1, 2, right_row(2)[:4], at(0), "b"),  # too short
        (1, 3, right_row(0), at(0), "b"),  # below the image
        (3, 0, [], at(0), "c"),  # invalid request
        (9, 0, right_row(0), at(0), "c"),  # unknown request
    ]
    return spark.createDataFrame(rows, SCANLINES), requests, off, gap


def test_wrong_pixels_are_counted_per_received_row(spark):
    scanlines, requests, _, _ = received(spark)
    rows = frames.checked_rows(scanlines, requests).collect()
    assert sorted((r.y, r.worker, r.wrong_pixels) for r in rows) == [(0, "a", 0), (1, "a", 0), (1, "b", 1), (2, "b", 1)]


def test_missing_rows_are_computed_and_received_ones_kept(spark):
    scanlines, requests, off, gap = received(spark)
    out = {r.work_id: r for r in frames.repaired_frames(scanlines, requests).collect()}
    assert set(out) == {1, 2}
    assert (out[1].pixels, out[1].computed_rows) == (right_row(0) + off + gap, 0)
    assert (out[2].pixels, out[2].computed_rows) == (right_row(0) + right_row(1) + right_row(2), 3)


def test_missing_rows_are_computed_in_many_tasks(spark, monkeypatch):
    requests = spark.createDataFrame([(i, 5, 40, 20, 1.0, 0.0, 0.0) for i in range(5)], REQUESTS)
    scanlines = spark.createDataFrame([(0, 0, right_row(0), at(5), "a")], SCANLINES)
    tasks = []
    render = raster.render_image_rows

    def spied(rows):
        tasks.append(rows.select(F.spark_partition_id().alias("task")).distinct().count())
        return render(rows)

    monkeypatch.setattr(raster, "render_image_rows", spied)
    frames.repaired_frames(scanlines, requests)
    assert tasks == [int(spark.conf.get("spark.sql.shuffle.partitions"))]


def test_tallies_add_up_to_the_pixels(spark):
    _, requests, _, _ = received(spark)
    tallies = raster.render_tallies(requests).filter("work_id = 1").groupBy("iterations").agg(F.sum("pixels").alias("n")).collect()
    pixels = right_row(0) + right_row(1) + right_row(2)
    assert {r.iterations: r.n for r in tallies} == {n: pixels.count(n) for n in set(pixels)}


def test_only_queries_that_return_pixels_shuffle_them(spark):
    scanlines, requests, _, _ = received(spark)
    plan = frames.frame_status(scanlines, requests)._jdf.queryExecution().optimizedPlan().toString()
    assert "min_by" not in plan and "collect_list" not in plan
