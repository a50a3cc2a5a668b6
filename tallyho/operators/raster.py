"""Escape-time images as Spark jobs over a table of render requests.

A request ``(work_id, width, height, max_iterations, zoom, offset_x, offset_y)`` expands to
its ``width x height`` pixels. Requests first become image rows (scanlines); the rows are
hash-partitioned on ``(work_id, y)``, and each task renders its rows in NumPy, emitting one array of counts per row. A
single 1200 x 900 request is therefore spread over many tasks, and the uneven cost of rows
(the set's interior runs to the cap) averages out. Pixel tables, when wanted, are exploded
from the row arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyho.functions import raster as R
from tallyho.functions.escape import escape_time_udf, render_grey_rows, render_rows, tally_rows

REQUEST_COLUMNS = ("work_id", "width", "height", "max_iterations", "zoom", "offset_x", "offset_y")


def _problem(df: DataFrame):
    return R.request_problem(
        F.col("width"), F.col("height"), F.col("max_iterations"), F.col("zoom"), F.col("offset_x"), F.col("offset_y")
    )


def validate(requests: DataFrame) -> DataFrame:
    """Every request with ``valid`` and ``reason`` (the first rule it breaks, NULL if valid)."""
    return requests.select("work_id", _problem(requests).alias("reason")).select(
        "work_id", F.col("reason").isNull().alias("valid"), "reason"
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests that can be rendered; the others are left to :func:`quarantine`."""
    return requests.filter(_problem(requests).isNull()).select(*REQUEST_COLUMNS)


def quarantine(requests: DataFrame) -> DataFrame:
    """Invalid requests, all columns kept, with the ``reason`` they were refused."""
    return requests.withColumn("reason", _problem(requests)).filter(F.col("reason").isNotNull())


def scanline_grid(requests: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per valid request and image row ``y``, spread over ``partitions``
    (by default ``spark.sql.shuffle.partitions``).

    The explicit partition count keeps adaptive execution from merging these tiny rows
    into one task: a row's size says nothing of its cost.
    """
    valid = requests.filter(_problem(requests).isNull())
    n = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = valid.withColumn("y", F.explode(F.sequence(F.lit(0), F.col("height") - 1)))
    return rows.repartition(n, "work_id", "y")


def pixel_grid(requests: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per pixel of every valid request, with its point ``(cx, cy)`` of the plane."""
    rows = scanline_grid(requests, partitions)
    pixels = rows.withColumn("x", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
    return to_plane(pixels)


def to_plane(pixels: DataFrame) -> DataFrame:
    """Add ``cx, cy``; both axes span 4/zoom whatever the aspect ratio, y = 0 lowest."""
    return pixels.withColumn("cx", R.plane_coordinate(F.col("x"), F.col("width"), F.col("zoom"), F.col("offset_x"))).withColumn(
        "cy", R.plane_coordinate(F.col("y"), F.col("height"), F.col("zoom"), F.col("offset_y"))
    )


def escape_time(points: DataFrame) -> DataFrame:
    """Add ``iterations``: the escape-time count of ``(cx, cy)`` capped at ``max_iterations``."""
    return points.withColumn("iterations", escape_time_udf(F.col("cx"), F.col("cy"), F.col("max_iterations")))


def shade(pixels: DataFrame, n: str = "iterations", cap: str = "max_iterations") -> DataFrame:
    """Add ``grey``: 0 at the cap, else ``255 - floor(n * 255 / cap)``."""
    return pixels.withColumn("grey", R.grey_level(F.col(n), F.col(cap)))


def image_rows(requests: DataFrame, partitions: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`scanline_grid` with the columns that rendering needs, and ``keep``."""
    grid = scanline_grid(requests.select(*keep, *REQUEST_COLUMNS), partitions)
    return grid.select(*keep, *REQUEST_COLUMNS, F.col("y").cast("int").alias("y"))


def render_image_rows(rows: DataFrame, grey: bool = False) -> DataFrame:
    """Replace the view parameters of :func:`image_rows` by each row's ``pixels``."""
    fields = [f for f in rows.schema.fields if f.name not in ("zoom", "offset_x", "offset_y")]
    schema = T.StructType(fields + [T.StructField("pixels", T.ArrayType(T.IntegerType()))])
    return rows.mapInPandas(render_grey_rows if grey else render_rows, schema)


def render_tallies(requests: DataFrame, partitions: int | None = None) -> DataFrame:
    """Pixels per iteration count in each image row of every valid request: ``work_id,
    max_iterations, iterations, pixels``.

    Counted in NumPy where the row is rendered, so a few numbers leave Python and no pixels.
    """
    return image_rows(requests, partitions).mapInPandas(tally_rows, "work_id bigint, max_iterations int, iterations int, pixels bigint")


def render_scanlines(
    requests: DataFrame, partitions: int | None = None, keep: tuple[str, ...] = (), grey: bool = False
) -> DataFrame:
    """Iteration counts (or, with ``grey``, grey levels) of every image row of every valid
    request, as one array per row: ``keep…, work_id, width, height, max_iterations, y, pixels``.

    Each task renders its image rows together in NumPy (see ``escape.scanline_chunks``);
    no aggregation is needed to pack a row, as the row is the unit of work.
    """
    return render_image_rows(image_rows(requests, partitions, keep), grey)


def render_pixels(requests: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every pixel of every valid request with its iteration count and grey level."""
    rows = render_scanlines(requests, partitions)
    pixels = rows.select("work_id", "y", "width", "height", "max_iterations", F.posexplode("pixels").alias("x", "iterations"))
    return shade(pixels).select("work_id", F.col("x").cast("int"), "y", "iterations", "grey", "width", "height", "max_iterations")


def shade_scanlines(rows: DataFrame) -> DataFrame:
    """Replace each row's iteration counts by grey levels."""
    cap = F.col("max_iterations")
    return rows.withColumn("pixels", F.transform("pixels", lambda n: R.grey_level(n, cap)))


def assemble_scanlines(pixels: DataFrame, value: str = "iterations") -> DataFrame:
    """Pack a pixel table into one array per image row, in ``x`` order.

    For pixel tables from elsewhere; rendering produces packed rows directly. Pixels that
    arrive hash-partitioned on ``(work_id, y)`` need no further exchange.
    """
    grouped = pixels.groupBy("work_id", "y").agg(
        F.first("width").alias("width"),
        F.first("height").alias("height"),
        F.sort_array(F.collect_list(F.struct("x", value))).alias("px"),
    )
    return grouped.select("work_id", "y", "width", "height", F.transform("px", lambda p: p[value]).alias("pixels"))


def escape_time_sql(points: DataFrame) -> DataFrame:
    """``escape_time`` written with SQL's ``aggregate`` over ``sequence(1, cap)``.

    It cannot leave the loop early, so it costs ``cap`` steps per point; kept as an
    independent JVM-side statement of the same arithmetic, to check the NumPy kernel.
    """
    cap = F.col("max_iterations")
    start = F.struct(F.lit(0.0).alias("zx"), F.lit(0.0).alias("zy"), F.lit(0).alias("n"))

    def step(acc, _):
        zx, zy, n = acc["zx"], acc["zy"], acc["n"]
        go = (zx * zx + zy * zy < F.lit(4.0)) & (n < cap)
        nxt = F.struct((zx * zx - zy * zy + F.col("cx")).alias("zx"), (F.lit(2.0) * zx * zy + F.col("cy")).alias("zy"), (n + 1).alias("n"))
        return F.when(go, nxt).otherwise(acc)

    return points.withColumn("iterations", F.aggregate(F.sequence(F.lit(1), cap), start, step)["n"])


def assemble_frames(scanlines: DataFrame, column: str = "pixels") -> DataFrame:
    """Concatenate one image's rows, in ``y`` order, into one row-major array.

    A frame is a single value, so its size is bounded by the request's ``width * height``;
    keep very large images as scanline or pixel tables instead.
    """
    grouped = scanlines.groupBy("work_id").agg(
        F.first("width").alias("width"),
        F.first("height").alias("height"),
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_list(F.struct("y", column))).alias("r"),
    )
    return grouped.select("work_id", "width", "height", "rows", F.flatten(F.transform("r", lambda r: r[column])).alias(column))
