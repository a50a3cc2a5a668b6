"""Queries over render requests: checks, pixel coordinates, rendered pixels and frames.

A request is rendered under its own ``work_id`` even when another request asks for the same
view; invalid requests are never rendered and can be listed with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions import png
from tallyho.operators import frames as fr
from tallyho.operators import raster
from tallyho.sources import tables

# The view a client gets without parameters: 1200 x 900 pixels, cap 1000, zoom 1, centred.
DEFAULT_VIEW = {"width": 1200, "height": 900, "max_iterations": 1000, "zoom": 1.0, "offset_x": 0.0, "offset_y": 0.0}


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.RENDER_REQUESTS)


def _scanlines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.SCANLINE_RESULTS)


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every request with ``valid`` and the first rule it breaks (``reason``)."""
    return raster.validate(_requests(spark, folder))


def pixel_plane_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every pixel of every valid request with its point of the complex plane."""
    return raster.pixel_grid(_requests(spark, folder)).select("work_id", F.col("x").cast("int"), F.col("y").cast("int"), "cx", "cy")


def render(spark: SparkSession, folder: str) -> DataFrame:
    """Iteration count and grey level of every pixel of every valid request."""
    return raster.render_pixels(_requests(spark, folder)).select("work_id", "x", "y", "iterations", "grey")


def render_scanlines(spark: SparkSession, folder: str) -> DataFrame:
    """One array of iteration counts per valid request and image row."""
    return raster.render_scanlines(_requests(spark, folder)).select("work_id", "y", "width", "pixels")


def render_frames_of(requests: DataFrame, grey: bool = False) -> DataFrame:
    """One row-major frame per valid request, of iteration counts or grey levels."""
    rows = raster.render_scanlines(requests, grey=grey)
    return raster.assemble_frames(rows).select("work_id", "width", "height", "pixels")


def render_frames(spark: SparkSession, folder: str) -> DataFrame:
    """One row-major frame of iteration counts per valid request."""
    return render_frames_of(_requests(spark, folder))


def render_grey_frames(spark: SparkSession, folder: str) -> DataFrame:
    """One row-major frame of grey levels per valid request (the served image)."""
    return render_frames_of(_requests(spark, folder), grey=True).withColumnRenamed("pixels", "grey")


def render_png(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid request's grey frame encoded as a PNG file: ``work_id, png``."""
    frames = render_frames_of(_requests(spark, folder), grey=True)
    return frames.select("work_id", png.grey_png_udf("width", "height", "pixels").alias("png"))


def render_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid request: pixels, total iterations and pixels that reached the cap."""
    return _render_totals(_requests(spark, folder))


def _render_totals(requests: DataFrame) -> DataFrame:
    at_cap = F.when(F.col("iterations") == F.col("max_iterations"), F.col("pixels")).otherwise(0)
    return raster.render_tallies(requests).groupBy("work_id").agg(
        F.sum("pixels").alias("pixels"),
        F.sum(F.col("iterations") * F.col("pixels")).alias("total_iterations"),
        F.sum(at_cap).alias("at_cap"),
    )


def iteration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid request: number of pixels for each iteration count that occurs."""
    return raster.render_tallies(_requests(spark, folder)).groupBy("work_id", "iterations").agg(F.sum("pixels").alias("pixels"))


def default_view_requests(requests: DataFrame) -> DataFrame:
    """One row: the default view's parameters and how many requests asked for exactly it."""
    match = F.lit(True)
    for name, value in DEFAULT_VIEW.items():
        match = match & F.col(name).isNotNull() & (F.col(name) == F.lit(value))
    counted = requests.filter(match).agg(F.count(F.lit(1)).alias("requests"))
    return counted.select(
        F.lit(-1).cast("bigint").alias("work_id"),
        *[F.lit(v).alias(k) for k, v in DEFAULT_VIEW.items()],
        "requests",
    )


def render_default_view(spark: SparkSession, folder: str) -> DataFrame:
    """The default view rendered once, with the number of requests asking for it."""
    view = default_view_requests(_requests(spark, folder))
    rows = raster.render_scanlines(view, partitions=spark.sparkContext.defaultParallelism * 2, keep=("requests",))
    pixels = raster.shade(rows.select("requests", "y", "max_iterations", F.posexplode("pixels").alias("x", "iterations")))
    return pixels.select(F.col("x").cast("int"), "y", "iterations", "grey", "requests")


# ------------------------------------------------------------------ received image rows


def assemble_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Complete frames from received image rows (any order, repeats allowed)."""
    return fr.complete_frames(_scanlines(spark, folder), _requests(spark, folder)).select(
        "work_id", "width", "height", "pixels", "completed_at"
    )


def assemble_grey_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Complete frames from received rows, shaded to grey with the request's cap."""
    frames = fr.complete_frames(_scanlines(spark, folder), _requests(spark, folder))
    return frames.select("work_id", "width", "height", fr.shade_frame().alias("grey"))


def frame_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid request: image rows received, missing, repeated and unusable."""
    return fr.frame_status(_scanlines(spark, folder), _requests(spark, folder))


def orphan_scanlines(spark: SparkSession, folder: str) -> DataFrame:
    """Received image rows whose work_id belongs to no request."""
    return fr.orphans(_scanlines(spark, folder), _requests(spark, folder))


def render_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Time from request to the last needed image row, for every complete frame."""
    frames = fr.complete_frames(_scanlines(spark, folder), _requests(spark, folder))
    return frames.select(
        "work_id",
        "requested_at",
        "completed_at",
        (F.unix_micros("completed_at") - F.unix_micros("requested_at")).alias("latency_us"),
    )


def repair_frames(spark: SparkSession, folder: str) -> DataFrame:
    """A whole frame for every valid request; image rows that never arrived are computed."""
    return fr.repaired_frames(_scanlines(spark, folder), _requests(spark, folder))


def wrong_scanlines(spark: SparkSession, folder: str) -> DataFrame:
    """Received image rows with wrong pixels: ``work_id, y, worker, received_at, wrong_pixels``."""
    return fr.checked_rows(_scanlines(spark, folder), _requests(spark, folder)).filter("wrong_pixels > 0")


def audit_scanlines(spark: SparkSession, folder: str) -> DataFrame:
    """Per worker: image rows checked against a new computation, wrong ones and their wrong
    pixels. :func:`wrong_scanlines` lists the wrong rows."""
    rows = fr.checked_rows(_scanlines(spark, folder), _requests(spark, folder))
    return rows.groupBy("worker").agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count(F.when(F.col("wrong_pixels") > 0, 1)).alias("wrong_rows"),
        F.sum("wrong_pixels").alias("wrong_pixels"),
    )


# ------------------------------------------------------------------ service analytics


def client_render_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: requests sent, valid ones, and the pixels and iterations they cost.

    The rendered rows are reduced to one row per request first, so the join with the
    requests and the grouping by client move one row per request: a client sending a third
    of all requests costs no more shuffle than any other.
    """
    requests = _requests(spark, folder)
    per_request = _render_totals(requests).withColumnRenamed("total_iterations", "iterations")
    joined = requests.select("work_id", "client").join(per_request, "work_id", "left")
    return joined.groupBy("client").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("pixels").alias("valid_requests"),
        F.coalesce(F.sum("pixels"), F.lit(0)).cast("bigint").alias("pixels"),
        F.coalesce(F.sum("iterations"), F.lit(0)).cast("bigint").alias("iterations"),
        F.coalesce(F.sum("at_cap"), F.lit(0)).cast("bigint").alias("at_cap"),
    )


def worker_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Per worker tag: image rows received, usable, repeated copies, unusable, orphans.

    A copy is repeated when an earlier usable copy of the same image row was received (ties
    on receipt time go to the smaller worker tag); unusable rows belong to a valid request
    but have a bad ``y`` or length; orphans belong to no request; rows of invalid requests
    count as ``invalid_request``. Repeats are usable rows minus first copies, and the first
    copy of each image row is found by an aggregate that combines copies map-side, so a row
    received very many times never gathers in one task.
    """
    scan = _scanlines(spark, folder)
    requests = _requests(spark, folder)
    side = requests.select(
        "work_id",
        raster._problem(requests).isNull().alias("valid"),
        F.col("width").alias("req_width"),
        F.col("height").alias("req_height"),
    )
    rows = scan.select("work_id", "y", F.size("pixels").alias("length"), "received_at", "worker").join(side, "work_id", "left")
    usable = F.col("valid") & (F.col("y") >= 0) & (F.col("y") < F.col("req_height")) & (F.col("length") == F.col("req_width"))
    rows = rows.select("work_id", "y", "received_at", "worker", "valid", F.coalesce(usable, F.lit(False)).alias("usable"))
    firsts = (
        rows.filter("usable")
        .groupBy("work_id", "y")
        .agg(F.min_by("worker", F.struct("received_at", "worker")).alias("worker"))
        .groupBy("worker")
        .agg(F.count(F.lit(1)).alias("firsts"))
    )
    totals = rows.groupBy("worker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("usable"), 1)).alias("usable"),
        F.count(F.when(~F.col("usable") & F.col("valid"), 1)).alias("unusable"),
        F.count(F.when(F.col("valid").isNull(), 1)).alias("orphans"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid_request"),
    )
    joined = totals.join(firsts, "worker", "left")
    return joined.select(
        "worker",
        "rows",
        "usable",
        (F.col("usable") - F.coalesce("firsts", F.lit(0))).alias("repeats"),
        "unusable",
        "orphans",
        "invalid_request",
    )


def worker_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per worker tag: rows received for known requests, and the mean and largest delay
    from the request to the row's receipt, in seconds: ``worker, rows, mean_delay_s,
    max_delay_s``. Rows of unknown requests have no request time and are left out."""
    scan = _scanlines(spark, folder).select("work_id", "worker", "received_at")
    requests = _requests(spark, folder).select("work_id", "requested_at")
    delay_us = F.unix_micros("received_at") - F.unix_micros("requested_at")
    per_worker = scan.join(requests, "work_id").groupBy("worker").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(delay_us).alias("delay_us"), F.max(delay_us).alias("max_delay_us")
    )
    second = F.lit(1_000_000.0)
    return per_worker.select(
        "worker",
        "rows",
        (F.col("delay_us") / F.col("rows") / second).alias("mean_delay_s"),
        (F.col("max_delay_us") / second).alias("max_delay_s"),
    )


QUANTILE_ACCURACY = 10_000  # percentile_approx accuracy: rank error at most rows / 10,000


def worker_delays(scanlines: DataFrame, requests: DataFrame) -> DataFrame:
    """Delay from request to receipt of every received row of a known request:
    ``worker, delay_us``."""
    rows = scanlines.select("work_id", "worker", "received_at").join(requests.select("work_id", "requested_at"), "work_id")
    return rows.select("worker", (F.unix_micros("received_at") - F.unix_micros("requested_at")).alias("delay_us"))


def worker_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per worker tag: rows, and the approximate median and 99th-percentile delay from
    request to receipt, in seconds: ``worker, rows, p50_delay_s, p99_delay_s``.

    Quantiles come from ``percentile_approx``, a mergeable sketch built per task and
    combined, so a worker that sent a third of all rows is summarised in bounded memory;
    each value's rank is within ``rows / QUANTILE_ACCURACY`` of the exact one.
    """
    delays = worker_delays(_scanlines(spark, folder), _requests(spark, folder))
    per_worker = delays.groupBy("worker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("delay_us", [0.5, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    second = F.lit(1_000_000.0)
    return per_worker.select("worker", "rows", (F.col("q")[0] / second).alias("p50_delay_s"), (F.col("q")[1] / second).alias("p99_delay_s"))


BURST_SECONDS = 60  # a repeat sent within this many seconds of the previous request is a burst
VIEW_COLUMNS = ("width", "height", "max_iterations", "zoom", "offset_x", "offset_y")


def _same_view(prefix: str):
    cond = F.lit(True)
    for c in VIEW_COLUMNS:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
    return cond


def client_request_bursts(spark: SparkSession, folder: str, seconds: int = BURST_SECONDS) -> DataFrame:
    """Per client: requests, and repeats, the requests whose six view parameters equal
    those of the client's previous request (by time, then work_id; NULLs equal) sent at
    most ``seconds`` earlier: ``client, requests, repeats``.

    The previous request is found without sorting a client in one task: each hour of a
    client's requests is ordered on its own, and its first request takes the last one of the
    client's hour before, from a table with one row per client and hour.
    """
    return request_bursts_of(_requests(spark, folder), seconds)


def request_bursts_of(requests: DataFrame, seconds: int = BURST_SECONDS) -> DataFrame:
    """:func:`client_request_bursts` over a requests DataFrame."""
    hour = F.floor(F.unix_seconds("requested_at") / 3600).alias("part")
    ranged = requests.select("client", "requested_at", "work_id", *VIEW_COLUMNS, hour)
    order = Window.partitionBy("part", "client").orderBy("requested_at", "work_id")
    prev = F.struct("requested_at", *VIEW_COLUMNS)
    rows = ranged.withColumn("prev", F.lag(prev).over(order))
    last = F.max_by(F.struct("requested_at", *VIEW_COLUMNS), F.struct("requested_at", "work_id"))
    ends = ranged.groupBy("part", "client").agg(last.alias("end"))
    ends = ends.withColumn("before", F.lag("end").over(Window.partitionBy("client").orderBy("part")))
    rows = rows.join(ends.select("part", "client", "before"), ["part", "client"])
    rows = rows.withColumn("prev", F.coalesce("prev", "before"))
    flat = rows.select("client", "requested_at", *VIEW_COLUMNS, *[F.col(f"prev.{c}").alias(f"p_{c}") for c in ("requested_at", *VIEW_COLUMNS)])
    gap_us = F.unix_micros("requested_at") - F.unix_micros("p_requested_at")
    repeat = F.col("p_requested_at").isNotNull() & _same_view("p_") & (gap_us <= F.lit(seconds * 1_000_000))
    return flat.groupBy("client").agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(repeat, 1)).alias("repeats"))


# ------------------------------------------------------------------------- DuckDB SQL
# DuckDB statements over views named after the tables, compared with the plans in tests.
# The escape loop is a recursive CTE keyed on the pixel, so only each pixel's latest
# step is kept.

VALID_REQUESTS_SQL = r"""
SELECT * FROM render_requests
WHERE width >= 1 AND height >= 1 AND max_iterations >= 1
  AND zoom IS NOT NULL AND isfinite(zoom) AND zoom > 0
  AND offset_x IS NOT NULL AND isfinite(offset_x) AND offset_y IS NOT NULL AND isfinite(offset_y)
"""

REQUEST_CHECKS_SQL = r"""
SELECT work_id, reason IS NULL AS valid, reason FROM (
  SELECT work_id,
    CASE WHEN width < 1 THEN 'width' WHEN height < 1 THEN 'height' WHEN max_iterations < 1 THEN 'max_iterations'
         WHEN zoom IS NULL OR NOT isfinite(zoom) OR zoom <= 0 THEN 'zoom'
         WHEN offset_x IS NULL OR NOT isfinite(offset_x) OR offset_y IS NULL OR NOT isfinite(offset_y) THEN 'offset'
    END AS reason
  FROM render_requests)
"""

PLANE_POINTS_SQL = r"""
WITH v AS (""" + VALID_REQUESTS_SQL + r""")
SELECT work_id, x::INTEGER AS x, y::INTEGER AS y,
       (x - width::DOUBLE / 2.0) * 4.0 / (width * zoom) + offset_x AS cx,
       (y - height::DOUBLE / 2.0) * 4.0 / (height * zoom) + offset_y AS cy
FROM v, range(width) xs(x), range(height) ys(y)
"""

_ORBIT_SQL = r"""
WITH RECURSIVE pts AS (
  SELECT p.work_id, p.x, p.y, p.cx, p.cy, v.max_iterations AS cap
  FROM (""" + PLANE_POINTS_SQL + r""") p JOIN (""" + VALID_REQUESTS_SQL + r""") v USING (work_id)
), orbit(work_id, x, y, cx, cy, cap, a, b, n) USING KEY (work_id, x, y) AS (
  SELECT work_id, x, y, cx, cy, cap, 0::DOUBLE, 0::DOUBLE, 0 FROM pts
  UNION
  SELECT work_id, x, y, cx, cy, cap, a * a - b * b + cx, 2.0 * a * b + cy, n + 1
  FROM orbit WHERE a * a + b * b < 4 AND n < cap
), px AS (
  SELECT work_id, x, y, n::INTEGER AS iterations, cap,
         (CASE WHEN n = cap THEN 0 ELSE 255 - (n * 255) // cap END)::INTEGER AS grey
  FROM orbit
)
"""

RENDERED_PIXELS_SQL = _ORBIT_SQL + "SELECT work_id, x, y, iterations, grey FROM px"

RENDER_SUMMARY_SQL = _ORBIT_SQL + r"""
SELECT work_id, count(*)::BIGINT AS pixels, sum(iterations)::BIGINT AS total_iterations,
       count(*) FILTER (WHERE iterations = cap)::BIGINT AS at_cap
FROM px GROUP BY work_id
"""

ITERATION_HISTOGRAM_SQL = _ORBIT_SQL + (
    "SELECT work_id, iterations, count(*)::BIGINT AS pixels FROM px GROUP BY work_id, iterations"
)

SCANLINE_ARRAYS_SQL = _ORBIT_SQL + r"""
SELECT work_id, y, any_value(w.width) AS width, list(iterations ORDER BY x) AS pixels
FROM px JOIN render_requests w USING (work_id) GROUP BY work_id, y
"""

ITERATION_FRAMES_SQL = _ORBIT_SQL + r"""
SELECT work_id, any_value(w.width) AS width, any_value(w.height) AS height, list(iterations ORDER BY y, x) AS pixels
FROM px JOIN render_requests w USING (work_id) GROUP BY work_id
"""

GREY_FRAMES_SQL = _ORBIT_SQL + r"""
SELECT work_id, any_value(w.width) AS width, any_value(w.height) AS height, list(grey ORDER BY y, x) AS grey
FROM px JOIN render_requests w USING (work_id) GROUP BY work_id
"""

_RECEIVED_ROWS_SQL = r"""
WITH v AS (""" + VALID_REQUESTS_SQL + r"""),
r AS (
  SELECT s.*, v.width AS req_width, v.height AS req_height, v.max_iterations AS cap, v.requested_at,
         (s.y >= 0 AND s.y < v.height AND len(s.pixels) = v.width) AS usable
  FROM scanline_results s JOIN v USING (work_id)
), chosen AS (
  SELECT work_id, y, any_value(req_width) AS width, any_value(req_height) AS height, any_value(cap) AS cap,
         any_value(requested_at) AS requested_at, arg_min(pixels, received_at) AS pixels,
         min(received_at) AS received_at, count(*) AS copies
  FROM r WHERE usable GROUP BY work_id, y
), frames AS (
  SELECT work_id, any_value(width) AS width, any_value(height) AS height, any_value(cap) AS cap,
         any_value(requested_at) AS requested_at, count(*) AS rows_received,
         flatten(list(pixels ORDER BY y)) AS pixels, max(received_at) AS completed_at
  FROM chosen GROUP BY work_id
)
"""

COMPLETE_FRAMES_SQL = _RECEIVED_ROWS_SQL + (
    "SELECT work_id, width, height, pixels, completed_at FROM frames WHERE rows_received = height"
)

COMPLETE_STREAM_FRAMES_SQL = _RECEIVED_ROWS_SQL + (
    "SELECT work_id, width, height, pixels FROM frames WHERE rows_received = height"
)

COMPLETE_GREY_FRAMES_SQL = _RECEIVED_ROWS_SQL + r"""
SELECT work_id, width, height,
       list_transform(pixels, lambda n: (CASE WHEN n = cap THEN 0 ELSE 255 - floor(n * 255 / cap) END)::INTEGER) AS grey
FROM frames WHERE rows_received = height
"""

RENDER_LATENCY_SQL = _RECEIVED_ROWS_SQL + r"""
SELECT work_id, requested_at, completed_at, (epoch_us(completed_at) - epoch_us(requested_at))::BIGINT AS latency_us
FROM frames WHERE rows_received = height
"""

FRAME_STATUS_SQL = r"""
WITH v AS (""" + VALID_REQUESTS_SQL + r"""),
r AS (
  SELECT s.work_id, s.y, (s.y >= 0 AND s.y < v.height AND len(s.pixels) = v.width) AS usable
  FROM scanline_results s JOIN v USING (work_id)
), agg AS (
  SELECT work_id, count(DISTINCT y) FILTER (WHERE usable) AS rows_received,
         count(*) FILTER (WHERE usable) - count(DISTINCT y) FILTER (WHERE usable) AS duplicates,
         count(*) FILTER (WHERE NOT usable) AS bad_rows
  FROM r GROUP BY work_id
)
SELECT v.work_id, v.height, coalesce(rows_received, 0)::BIGINT AS rows_received,
       (v.height - coalesce(rows_received, 0))::BIGINT AS rows_missing,
       coalesce(duplicates, 0)::BIGINT AS duplicates, coalesce(bad_rows, 0)::BIGINT AS bad_rows,
       v.height = coalesce(rows_received, 0) AS complete
FROM v LEFT JOIN agg USING (work_id)
"""

ORPHAN_SCANLINES_SQL = r"""
SELECT work_id, y, received_at, worker FROM scanline_results
WHERE work_id NOT IN (SELECT work_id FROM render_requests)
"""

CLIENT_RENDER_LOAD_SQL = _ORBIT_SQL + r"""
, per_request AS (
  SELECT work_id, count(*) AS pixels, sum(iterations) AS iterations, count(*) FILTER (WHERE iterations = cap) AS at_cap
  FROM px GROUP BY work_id
)
SELECT client, count(*)::BIGINT AS requests, count(p.work_id)::BIGINT AS valid_requests,
       coalesce(sum(pixels), 0)::BIGINT AS pixels, coalesce(sum(iterations), 0)::BIGINT AS iterations,
       coalesce(sum(at_cap), 0)::BIGINT AS at_cap
FROM render_requests r LEFT JOIN per_request p USING (work_id) GROUP BY client
"""

WORKER_RECEIPTS_SQL = r"""
WITH v AS (""" + VALID_REQUESTS_SQL + r"""),
r AS (
  SELECT s.*, (v.work_id IS NOT NULL) AS valid, (rr.work_id IS NULL) AS orphan,
         coalesce(v.work_id IS NOT NULL AND s.y >= 0 AND s.y < v.height AND len(s.pixels) = v.width, false) AS usable
  FROM scanline_results s LEFT JOIN v USING (work_id) LEFT JOIN render_requests rr ON rr.work_id = s.work_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY work_id, y, usable ORDER BY received_at, worker) AS copy FROM r
)
SELECT worker, count(*)::BIGINT AS rows, count(*) FILTER (WHERE usable)::BIGINT AS usable,
       count(*) FILTER (WHERE usable AND copy > 1)::BIGINT AS repeats,
       count(*) FILTER (WHERE NOT usable AND valid)::BIGINT AS unusable,
       count(*) FILTER (WHERE orphan)::BIGINT AS orphans,
       count(*) FILTER (WHERE NOT valid AND NOT orphan)::BIGINT AS invalid_request
FROM ranked GROUP BY worker
"""

WORKER_LATENCY_SQL = r"""
SELECT worker, count(*)::BIGINT AS rows,
       sum(epoch_us(received_at) - epoch_us(requested_at))::DOUBLE / count(*) / 1000000.0 AS mean_delay_s,
       max(epoch_us(received_at) - epoch_us(requested_at)) / 1000000.0 AS max_delay_s
FROM scanline_results JOIN render_requests USING (work_id) GROUP BY worker
"""

CLIENT_REQUEST_BURSTS_SQL = r"""
WITH r AS (
  SELECT *, lag(requested_at) OVER w AS p_at, lag(width) OVER w AS p_w, lag(height) OVER w AS p_h,
         lag(max_iterations) OVER w AS p_m, lag(zoom) OVER w AS p_z, lag(offset_x) OVER w AS p_x, lag(offset_y) OVER w AS p_y
  FROM render_requests WINDOW w AS (PARTITION BY client ORDER BY requested_at, work_id)
)
SELECT client, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE p_at IS NOT NULL AND width IS NOT DISTINCT FROM p_w AND height IS NOT DISTINCT FROM p_h
                        AND max_iterations IS NOT DISTINCT FROM p_m AND zoom IS NOT DISTINCT FROM p_z
                        AND offset_x IS NOT DISTINCT FROM p_x AND offset_y IS NOT DISTINCT FROM p_y
                        AND epoch_us(requested_at) - epoch_us(p_at) <= 60000000)::BIGINT AS repeats
FROM r GROUP BY client
"""
