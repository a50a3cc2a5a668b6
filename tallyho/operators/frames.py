"""Assembling image rows received from render workers into frames.

Received rows may arrive in any order, more than once, with the wrong length, for requests
that do not exist, or not at all. A row is *usable* when its request is valid, its ``y`` lies
in ``0 … height-1`` and it holds exactly the request's ``width`` values (the row's own width
and height are not trusted). Per image row the earliest usable copy is used; a frame is
complete when every row has a usable copy.

Copies of one image row are combined before any shuffle (partial aggregation), so even if
one row were received millions of times no task would hold more than one copy per input
partition. The request side of the join is small; Spark's size check decides whether it
is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyho.functions import raster as R
from tallyho.functions.escape import count_wrong_pixels
from tallyho.operators import raster


def _request_side(requests: DataFrame) -> DataFrame:
    extra = ["requested_at"] if "requested_at" in requests.columns else []
    valid = requests.filter(raster._problem(requests).isNull())
    return valid.select(
        "work_id",
        F.col("width").alias("req_width"),
        F.col("height").alias("req_height"),
        F.col("max_iterations").alias("cap"),
        *extra,
    )


def _marked(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """``rows`` of valid requests with a ``usable`` flag; ``length`` is the number of values."""
    in_frame = (F.col("y") >= 0) & (F.col("y") < F.col("req_height")) & (F.col("length") == F.col("req_width"))
    return rows.join(_request_side(requests), "work_id").withColumn("usable", F.coalesce(in_frame, F.lit(False)))


def usable_rows(scanlines: DataFrame, requests: DataFrame) -> DataFrame:
    """Received rows of valid requests with a ``usable`` flag; rows of unknown or invalid
    requests are dropped here."""
    return _marked(scanlines.select("work_id", "y", "pixels", "received_at", F.size("pixels").alias("length")), requests)


def combined_copies(scanlines: DataFrame) -> DataFrame:
    """Received rows with the copies of one image row and length combined: the earliest one's
    ``pixels`` (ties: the smallest array) and ``received_at``, and the number of ``copies``."""
    return scanlines.groupBy("work_id", "y", F.size("pixels").alias("length")).agg(
        F.min_by("pixels", F.struct("received_at", "pixels")).alias("pixels"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def chosen_rows(scanlines: DataFrame, requests: DataFrame) -> DataFrame:
    """``work_id, y, pixels`` of the earliest usable copy of each image row."""
    return _marked(combined_copies(scanlines), requests).filter("usable").select("work_id", "y", "pixels")


def rows_per_frame(scanlines: DataFrame, requests: DataFrame) -> DataFrame:
    """Per valid request with received rows: the chosen copy of each image row, packed in ``y``
    order, with counts.

    ``rows_received`` (image rows with a usable copy), ``duplicates`` (usable copies beyond
    the first), ``bad_rows`` (copies that are not usable), ``completed_at`` (latest receipt
    among chosen copies), ``pixels`` (row-major frame, only meaningful when complete).

    Copies are combined before the join with the requests, so a frame's group holds at most
    one copy of each of its image rows. Callers that don't use ``pixels`` shuffle none.
    """
    rows = _marked(combined_copies(scanlines), requests)
    keys = [c for c in ("req_width", "req_height", "cap", "requested_at") if c in rows.columns]
    good = F.col("usable")
    frames = rows.groupBy("work_id", *keys).agg(
        F.count(F.when(good, 1)).alias("rows_received"),
        F.coalesce(F.sum(F.when(good, F.col("copies") - 1)), F.lit(0)).alias("duplicates"),
        F.coalesce(F.sum(F.when(~good, F.col("copies"))), F.lit(0)).alias("bad_rows"),
        F.max(F.when(good, F.col("received_at"))).alias("completed_at"),
        F.sort_array(F.collect_list(F.when(good, F.struct("y", "pixels")))).alias("r"),
    )
    return frames.withColumn("pixels", F.flatten(F.transform("r", lambda r: r["pixels"]))).drop("r")


def complete_frames(scanlines: DataFrame, requests: DataFrame) -> DataFrame:
    """Complete frames: ``work_id, width, height, pixels, completed_at`` (+ ``cap``)."""
    frames = rows_per_frame(scanlines, requests)
    done = frames.filter(F.col("rows_received") == F.col("req_height"))
    cols = [
        "work_id",
        F.col("req_width").alias("width"),
        F.col("req_height").alias("height"),
        "pixels",
        "completed_at",
        "cap",
    ]
    if "requested_at" in frames.columns:
        cols.append("requested_at")
    return done.select(*cols)


def frame_status(scanlines: DataFrame, requests: DataFrame) -> DataFrame:
    """Per valid request, with or without rows: rows received, missing, repeated, unusable."""
    frames = rows_per_frame(scanlines, requests).select("work_id", "rows_received", "duplicates", "bad_rows")
    valid = _request_side(requests.select(*raster.REQUEST_COLUMNS)).select("work_id", F.col("req_height").alias("height"))
    status = valid.join(frames, "work_id", "left").select(
        "work_id",
        "height",
        F.coalesce("rows_received", F.lit(0)).cast("bigint").alias("rows_received"),
        F.coalesce("duplicates", F.lit(0)).cast("bigint").alias("duplicates"),
        F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"),
    )
    return status.select(
        "work_id",
        "height",
        "rows_received",
        (F.col("height") - F.col("rows_received")).cast("bigint").alias("rows_missing"),
        "duplicates",
        "bad_rows",
        (F.col("height") == F.col("rows_received")).alias("complete"),
    )


def orphans(scanlines: DataFrame, requests: DataFrame) -> DataFrame:
    """Received rows whose ``work_id`` belongs to no request at all (valid or not)."""
    return scanlines.join(requests.select("work_id"), "work_id", "left_anti").select("work_id", "y", "received_at", "worker")


def shade_frame(pixels: str = "pixels", cap: str = "cap"):
    """Column: the frame's counts turned into grey levels with the request's cap."""
    return F.transform(F.col(pixels), lambda n: R.grey_level(n, F.col(cap)))


def checked_rows(scanlines: DataFrame, requests: DataFrame) -> DataFrame:
    """Every usable received row, repeated ones too, with its number of ``wrong_pixels``:
    ``work_id, y, worker, received_at, wrong_pixels``.

    Each row is computed anew where it was read, so no pixels are shuffled while the requests
    are few enough to broadcast.
    """
    view = raster.valid_requests(requests)
    rows = scanlines.select("work_id", "y", "worker", "received_at", "pixels").join(view, "work_id")
    usable = rows.filter((F.col("y") >= 0) & (F.col("y") < F.col("height")) & (F.size("pixels") == F.col("width")))
    kept = usable.select("work_id", "y", "worker", "received_at").schema
    return usable.mapInPandas(count_wrong_pixels, T.StructType(kept.fields + [T.StructField("wrong_pixels", T.LongType())]))


def repaired_frames(scanlines: DataFrame, requests: DataFrame) -> DataFrame:
    """A whole frame for every valid request: received image rows, and missing ones computed.

    ``work_id, width, height, pixels, computed_rows``. Only the missing rows are rendered.
    """
    received = chosen_rows(scanlines, requests)
    grid = raster.image_rows(requests)
    # Spread anew: after the join, adaptive execution would merge these tiny rows into one task.
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    missing = grid.join(received.select("work_id", "y"), ["work_id", "y"], "left_anti").repartition(tasks)
    computed = raster.render_image_rows(missing).select("work_id", "y", "pixels", F.lit(1).alias("computed"))
    rows = received.withColumn("computed", F.lit(0)).unionByName(computed)
    frames = rows.groupBy("work_id").agg(
        F.sort_array(F.collect_list(F.struct("y", "pixels"))).alias("r"), F.sum("computed").cast("int").alias("computed_rows")
    )
    pixels = F.flatten(F.transform("r", lambda r: r["pixels"])).alias("pixels")
    return frames.join(raster.valid_requests(requests), "work_id").select("work_id", "width", "height", pixels, "computed_rows")
