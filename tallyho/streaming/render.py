"""Rendering requests as they arrive.

Each micro-batch splits its requests into valid ones, whose pixels are rendered and written
to ``rows/batch=<id>`` (one array of counts per image row, the compact form of the pixel
table), and invalid ones, written with their reason to ``quarantine/batch=<id>``. Both
writes overwrite their batch's folder, so a batch replayed after a failure replaces its
first attempt: every request's pixels are written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyho.operators import raster


class RenderBatch:
    def __init__(self, output: str):
        self.output = output

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        raster.quarantine(df).write.mode("overwrite").parquet(f"{self.output}/quarantine/batch={batch_id}")
        rows = raster.render_scanlines(df).select("work_id", "y", "max_iterations", "pixels")
        rows.write.mode("overwrite").parquet(f"{self.output}/rows/batch={batch_id}")
        df.unpersist()


def start_render_stream(requests: DataFrame, output: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    writer = requests.writeStream.foreachBatch(RenderBatch(output)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def rendered(spark, output: str) -> DataFrame:
    """All pixels written so far: ``work_id, x, y, iterations, grey``."""
    rows = spark.read.parquet(f"{output}/rows")
    pixels = rows.select("work_id", "y", "max_iterations", F.posexplode("pixels").alias("x", "iterations"))
    return raster.shade(pixels).select("work_id", F.col("x").cast("int"), "y", "iterations", "grey")


def quarantined(spark, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/quarantine")


def frames_sink(frames: DataFrame, output: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Append emitted frames to a Parquet folder (exactly once, through the sink's log)."""
    writer = frames.writeStream.outputMode("append").format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


