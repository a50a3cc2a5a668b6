"""Escape-time rendering, request checks and frame assembly."""

import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyho.functions.escape import escape_counts
from tallyho.functions.png import encode_grey_png
from tallyho.operators import frames as fr
from tallyho.operators import raster
from tallyho.plans import raster as plans
from tests.oracle import assert_same

REQUEST_SCHEMA = "work_id bigint, requested_at timestamp, width int, height int, max_iterations int, zoom double, offset_x double, offset_y double"


def requests(spark, rows):
    return spark.createDataFrame([(r[0], None, *r[1:]) for r in rows], REQUEST_SCHEMA)


def scalar_escape(cx, cy, cap):
    zx = zy = 0.0
    n = 0
    while zx * zx + zy * zy < 4 and n < cap:
        t = zx * zx - zy * zy + cx
        zy = 2.0 * zx * zy + cy
        zx = t
        n += 1
    return n


def test_escape_counts_equal_scalar_loop():
    rng = random.Random(7)
    pts = [(rng.uniform(-2.2, 1.2), rng.uniform(-1.5, 1.5), rng.choice([1, 2, 10, 50, 300])) for _ in range(3000)]
    pts += [(-2.0, 0.0, 10), (0.0, 0.0, 5), (0.25, 0.0, 400), (-0.75, 0.1, 1000)]
    cx, cy, cap = (np.array(v) for v in zip(*pts))
    assert escape_counts(cx, cy, cap).tolist() == [scalar_escape(*p) for p in pts]


def test_four_by_four_fixture(spark):
    px = raster.render_pixels(requests(spark, [(1, 4, 4, 10, 1.0, 0.0, 0.0)])).collect()
    it = {(r["x"], r["y"]): (r["iterations"], r["grey"]) for r in px}
    assert [it[(x, 1)][0] for x in range(4)] == [1, 3, 10, 2]
    assert [it[(x, 2)][1] for x in range(4)] == [230, 0, 0, 204]
    assert [it[(x, 0)] for x in range(4)] == [(1, 230)] * 4


def test_invalid_requests_are_quarantined(spark):
    # Made-up requests, each breaking one rule (and one valid request).
    df = requests(
        spark,
        [
            (1, 0, 5, 10, 1.0, 0.0, 0.0),
            (2, 5, -1, 10, 1.0, 0.0, 0.0),
            (3, 5, 5, 0, 1.0, 0.0, 0.0),
            (4, 5, 5, 10, None, 0.0, 0.0),
            (5, 5, 5, 10, float("nan"), 0.0, 0.0),
            (6, 5, 5, 10, 0.0, 0.0, 0.0),
            (7, 5, 5, 10, 1.0, None, None),
            (8, 5, 5, 10, 1.0, float("inf"), 0.0),
            (9, 5, 5, 10, 2.0, 0.5, -0.5),
        ],
    )
    got = {r["work_id"]: r["reason"] for r in raster.validate(df).collect()}
    assert got == {1: "width", 2: "height", 3: "max_iterations", 4: "zoom", 5: "zoom", 6: "zoom", 7: "offset", 8: "offset", 9: None}
    assert raster.render_pixels(df).select("work_id").distinct().collect() == [(9,)]
    assert {r["work_id"] for r in raster.quarantine(df).collect()} == set(range(1, 9))


def test_grey_floor_for_any_count(spark):
    df = spark.createDataFrame([(n, 7) for n in [-8, -1, 0, 1, 6, 7, 8, 100]], "n int, cap int")
    got = [r["g"] for r in df.select(raster.R.grey_level(F.col("n"), F.col("cap")).alias("g")).collect()]
    assert got == [0 if n == 7 else 255 - (n * 255) // 7 for n in [-8, -1, 0, 1, 6, 7, 8, 100]]


def scanline_rows(spark, rows):
    schema = "work_id bigint, y int, width int, height int, pixels array<int>, received_at timestamp, worker string"
    return spark.createDataFrame(rows, schema)


def test_frames_from_shuffled_and_repeated_rows(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 11, 1)
    # Made-up received rows: shuffled, repeated, out of range, too short, of an invalid and of an unknown request.
    req = requests(spark, [(1, 2, 3, 10, 1.0, 0.0, 0.0), (2, 2, 2, 10, 1.0, 0.0, 0.0), (3, 0, 2, 10, 1.0, 0.0, 0.0)])
    rows = [
        (1, 2, 2, 3, [5, 6], t0 + dt.timedelta(seconds=3), "w"),
        (1, 0, 2, 3, [1, 2], t0 + dt.timedelta(seconds=1), "w"),
        (1, 1, 2, 3, [3, 4], t0 + dt.timedelta(seconds=2), "w"),
        (1, 1, 2, 3, [9, 9], t0 + dt.timedelta(seconds=9), "w"),
        (1, 3, 2, 3, [7, 7], t0, "w"),
        (1, 0, 2, 3, [1], t0, "w"),
        (2, 0, 2, 2, [1, 1], t0, "w"),
        (3, 0, 0, 2, [1, 1], t0, "w"),
        (77, 0, 2, 2, [1, 1], t0, "w"),
    ]
    random.Random(3).shuffle(rows)
    frames = fr.complete_frames(scanline_rows(spark, rows), req).collect()
    assert [(r["work_id"], r["pixels"], r["completed_at"]) for r in frames] == [(1, [1, 2, 3, 4, 5, 6], t0 + dt.timedelta(seconds=3))]
    status = {r["work_id"]: tuple(r)[1:] for r in fr.frame_status(scanline_rows(spark, rows), req).collect()}
    assert status == {1: (3, 3, 0, 1, 2, True), 2: (2, 1, 1, 0, 0, False)}
    assert [r["work_id"] for r in fr.orphans(scanline_rows(spark, rows), req).collect()] == [77]


def decode_grey_png(data):
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    pos, idat, width = 8, b"", None
    while pos < len(data):
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        kind, body = data[pos + 4 : pos + 8], data[pos + 8 : pos + 8 + length]
        assert struct.unpack(">I", data[pos + 8 + length : pos + 12 + length])[0] == zlib.crc32(kind + body)
        if kind == b"IHDR":
            width, height = struct.unpack(">II", body[:8])
        if kind == b"IDAT":
            idat += body
        pos += 12 + length
    raw = zlib.decompress(idat)
    rows = [raw[i * (width + 1) : (i + 1) * (width + 1)] for i in range(height)]
    assert all(r[0] == 0 for r in rows)
    return width, height, [list(r[1:]) for r in rows]


def test_png_round_trip(spark):
    grey = [0, 10, 20, 30, 40, 255]
    assert decode_grey_png(encode_grey_png(3, 2, grey)) == (3, 2, [[0, 10, 20], [30, 40, 255]])


@pytest.mark.parametrize(
    "query,sql",
    [
        (plans.validate_requests, plans.REQUEST_CHECKS_SQL),
        (plans.pixel_plane_points, plans.PLANE_POINTS_SQL),
        (plans.render, plans.RENDERED_PIXELS_SQL),
        (plans.render_scanlines, plans.SCANLINE_ARRAYS_SQL),
        (plans.render_frames, plans.ITERATION_FRAMES_SQL),
        (plans.render_grey_frames, plans.GREY_FRAMES_SQL),
        (plans.render_summary, plans.RENDER_SUMMARY_SQL),
        (plans.iteration_histogram, plans.ITERATION_HISTOGRAM_SQL),
        (plans.client_render_load, plans.CLIENT_RENDER_LOAD_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", None),
)
def test_render_matches_duckdb_sql(spark, small, query, sql):
    assert_same(query(spark, small), small, sql)


@pytest.mark.parametrize("folder_name", ["small", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (plans.assemble_frames, plans.COMPLETE_FRAMES_SQL),
        (plans.assemble_grey_frames, plans.COMPLETE_GREY_FRAMES_SQL),
        (plans.frame_status, plans.FRAME_STATUS_SQL),
        (plans.orphan_scanlines, plans.ORPHAN_SCANLINES_SQL),
        (plans.render_latency, plans.RENDER_LATENCY_SQL),
        (plans.worker_receipts, plans.WORKER_RECEIPTS_SQL),
        (plans.worker_latency, plans.WORKER_LATENCY_SQL),
        (plans.client_request_bursts, plans.CLIENT_REQUEST_BURSTS_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", None),
)
def test_received_rows_match_duckdb_sql(spark, request, folder_name, query, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(query(spark, folder), folder, sql)


def test_png_query_decodes_to_grey_frames(spark, small):
    frames = {r["work_id"]: (r["width"], r["height"], r["grey"]) for r in plans.render_grey_frames(spark, small).collect()}
    for r in plans.render_png(spark, small).collect():
        w, h, grey = frames[r["work_id"]]
        assert decode_grey_png(bytes(r["png"])) == (w, h, [grey[y * w : (y + 1) * w] for y in range(h)])


def test_default_view_counts_requests(spark):
    view = plans.default_view_requests(
        requests(spark, [(1, 1200, 900, 1000, 1.0, -0.0, 0.0), (2, 1200, 900, 1000, 1.0, 0.0, 0.0), (3, 1200, 900, 1000, None, 0.0, 0.0), (4, 1200, 900, 999, 1.0, 0.0, 0.0)])
    )
    assert view.select("requests").collect() == [(2,)]


def test_scanlines_need_no_second_shuffle(spark, small):
    plan = plans.render_scanlines(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "ObjectHashAggregate" not in plan, plan


def test_interior_shortcut_matches_loop_near_boundaries():
    from tallyho.functions.escape import in_main_bulbs

    rng = np.random.default_rng(11)
    t = rng.uniform(0, 2 * np.pi, 4000)
    r = rng.uniform(0.97, 1.03, 4000)
    # Points scattered around the cardioid boundary (c = e^it/2 - e^2it/4) and the bulb circle.
    card = (np.exp(1j * t) / 2 - np.exp(2j * t) / 4) * r + 0.25 * (1 - r)
    bulb = -1 + 0.25 * r * np.exp(1j * t)
    pts = np.concatenate([card, bulb])
    cap = np.full(pts.size, 2000)
    got = escape_counts(pts.real, pts.imag, cap)
    assert in_main_bulbs(pts.real, pts.imag).sum() > 1000
    assert got.tolist() == [scalar_escape(p.real, p.imag, 2000) for p in pts]
    assert escape_counts(np.array([0.0]), np.array([0.0]), np.array([0])).tolist() == [0]


def test_sql_escape_agrees_with_kernel(spark):
    rng = random.Random(5)
    pts = [(i, rng.uniform(-2.1, 0.7), rng.uniform(-1.2, 1.2), rng.choice([1, 7, 40, 120])) for i in range(400)]
    df = spark.createDataFrame(pts, "id int, cx double, cy double, max_iterations int")
    sql = {r["id"]: r["iterations"] for r in raster.escape_time_sql(df).collect()}
    udf = {r["id"]: r["iterations"] for r in raster.escape_time(df).collect()}
    assert sql == udf == {i: scalar_escape(x, y, c) for i, x, y, c in pts}


def test_packing_pixels_equals_rendered_rows(spark, small):
    req = spark.read.parquet(f"{small}/render_requests.parquet")
    packed = {(r["work_id"], r["y"]): r["pixels"] for r in raster.assemble_scanlines(raster.render_pixels(req)).collect()}
    rows = {(r["work_id"], r["y"]): r["pixels"] for r in raster.render_scanlines(req).collect()}
    assert packed == rows


def test_copies_are_combined_before_the_shuffle(spark, small):
    for query in (plans.assemble_frames, plans.worker_receipts):
        plan = query(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "partial_min_by" in plan and "Window" not in plan, plan


def test_many_copies_of_one_row(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 11, 1)
    req = requests(spark, [(1, 2, 2, 10, 1.0, 0.0, 0.0)])
    rows = [(1, 0, 2, 2, [5, 5], t0 + dt.timedelta(seconds=i % 50 + 1), "w") for i in range(3000)]
    rows += [(1, 0, 2, 2, [1, 2], t0, "w"), (1, 1, 2, 2, [3, 4], t0, "w")]
    df = scanline_rows(spark, rows).repartition(6)
    frames = fr.complete_frames(df, req).collect()
    assert [(r["work_id"], r["pixels"]) for r in frames] == [(1, [1, 2, 3, 4])]
    assert [tuple(r)[1:] for r in fr.frame_status(df, req).collect()] == [(2, 2, 0, 3000, 0, True)]


def test_grey_rows_equal_shaded_counts(spark, small):
    req = spark.read.parquet(f"{small}/render_requests.parquet")
    grey = {(r["work_id"], r["y"]): r["pixels"] for r in raster.render_scanlines(req, grey=True).collect()}
    shaded = {(r["work_id"], r["y"]): r["pixels"] for r in raster.shade_scanlines(raster.render_scanlines(req)).collect()}
    assert grey == shaded


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_worker_quantiles_within_rank_error(spark, request, folder_name):
    import math

    small = request.getfixturevalue(folder_name)
    scan = spark.read.parquet(f"{small}/scanline_results.parquet")
    req = spark.read.parquet(f"{small}/render_requests.parquet")
    exact = {}
    for r in plans.worker_delays(scan, req).collect():
        exact.setdefault(r["worker"], []).append(r["delay_us"])
    got = plans.worker_latency_quantiles(spark, small).collect()
    assert {r["worker"] for r in got} == set(exact)
    for r in got:
        values = sorted(exact[r["worker"]])
        n = len(values)
        assert r["rows"] == n
        slack = n / plans.QUANTILE_ACCURACY + 1
        for q, seconds in ((0.5, r["p50_delay_s"]), (0.99, r["p99_delay_s"])):
            value = round(seconds * 1_000_000)
            lo, hi = values.index(value), n - 1 - values[::-1].index(value)
            target = math.ceil(q * n) - 1
            assert lo - slack <= target <= hi + slack


def test_default_view_known_totals(spark, small):
    view = plans.render_default_view(spark, small)
    got = view.agg(
        F.count(F.lit(1)), F.sum("iterations"), F.count(F.when(F.col("iterations") == 1000, 1)), F.max("requests")
    ).first()
    assert tuple(got) == (1_080_000, 105_775_562, 102_079, 0)


def test_bursts_of_a_hot_client_across_partitions(spark):
    import datetime as dt

    # Made-up requests: one client sends most of them, alternating repeats and new views.
    t0 = dt.datetime(2024, 11, 1)
    rng = random.Random(9)
    rows, t = [], t0
    for i in range(400):
        client = "hot" if i % 5 else f"c{i % 3}"
        t = t + dt.timedelta(seconds=rng.choice([1, 30, 59, 60, 61, 300]))
        view = (8, 8, 10, rng.choice([1.0, 2.0]), 0.0, rng.choice([0.0, None]))
        rows.append((i, t, client, *view))
    schema = "work_id bigint, requested_at timestamp, client string, width int, height int, max_iterations int, zoom double, offset_x double, offset_y double"
    got = {r["client"]: (r["requests"], r["repeats"]) for r in plans.request_bursts_of(spark.createDataFrame(rows, schema)).collect()}
    want, last = {}, {}
    for row in sorted(rows, key=lambda r: (r[2], r[1], r[0])):
        n, k = want.get(row[2], (0, 0))
        prev = last.get(row[2])
        hit = prev is not None and prev[3:] == row[3:] and (row[1] - prev[1]).total_seconds() <= 60
        want[row[2]] = (n + 1, k + hit)
        last[row[2]] = row
    assert got == want


def test_bursts_match_a_plain_window_without_exchange_reuse(spark):
    from pyspark.sql import Window

    # Made-up requests of three clients, one of which sends most, over two weeks.
    n = F.col("id")
    requests = spark.range(300_000).select(
        n.alias("work_id"),
        F.timestamp_seconds(F.lit(1730419200) + n * 4 + F.pmod(F.xxhash64(n), F.lit(4))).alias("requested_at"),
        F.when(n % 10 < 8, "hot").otherwise(F.concat(F.lit("c"), (n % 2).cast("string"))).alias("client"),
        *(F.lit(8).alias(c) for c in ("width", "height", "max_iterations")),
        (F.pmod(F.xxhash64(n, F.lit(1)), F.lit(3)) + 1.0).alias("zoom"),
        *(F.lit(0.0).alias(c) for c in ("offset_x", "offset_y")),
    )
    order = Window.partitionBy("client").orderBy("requested_at", "work_id")
    repeat = (F.lag("zoom").over(order) == F.col("zoom")) & (F.unix_seconds("requested_at") - F.unix_seconds(F.lag("requested_at").over(order)) <= 60)
    plain = requests.withColumn("r", repeat).groupBy("client").agg(F.count("*").alias("requests"), F.count(F.when(F.col("r"), 1)).alias("repeats"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert sorted(plans.request_bursts_of(requests).collect()) == sorted(plain.collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
