"""Archiving lines of a stream into hourly folders of files that roll by size.

Deliveries are small, so one file for each would soon be millions. Here a bucket's bytes are laid
end to end, across batches, and cut every ``roll_bytes``: a line belongs to the file in which it
starts. A file that a batch left unfinished is written anew by the next one that adds to it.

Files lie in ``bucket=<hour>/batch=<id>/file=<n>`` and are never changed. A batch that runs again
after a failure replaces what its first attempt wrote, and a table of the buckets' sizes, written
last, makes the batch count. Of several versions of a file, the latest such batch holds the true
one; earlier versions written in the same run are removed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyho.sources.sinks import BUCKET_COLUMN, ROLL_BYTES

# Parts in which a bucket's lines are numbered, so that no task takes a busy hour alone.
PARTS = 32
_FILE = [BUCKET_COLUMN, "batch", "file"]


def _file_system(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


class ArchiveBatch:
    """``foreachBatch`` function that archives all rows of a batch.

    Rows have a text column ``line`` and the hour ``bucket``; other columns are kept too, but for
    ``batch`` and ``file``, which name folders. A line's size is its UTF-8 bytes and one.
    """

    def __init__(self, output: str, state: str, roll_bytes: int = ROLL_BYTES, parts: int = PARTS):
        self.output, self.state, self.roll_bytes, self.parts = output.rstrip("/"), state.rstrip("/"), roll_bytes, parts
        self.unfinished: dict[str, tuple[int, int]] = {}  # by bucket, the batch and number of the last file written here
        self.replaced: tuple[int, list[str]] = (0, [])  # a batch, and files written here that it replaced

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        spark, columns = df.sparkSession, df.columns
        self._remove_replaced(spark, batch_id)
        row = F.xxhash64(*columns)
        # Lines are laid in the order of two hashes, which a repeated batch gives them again.
        rows = df.withColumns({"_row": row, "_tie": F.xxhash64(F.lit(1), *columns), "_part": F.pmod(row, F.lit(self.parts)), "_size": (F.coalesce(F.octet_length("line"), F.lit(0)) + 1).cast("long")})
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        before = self._before(spark, batch_id)
        # One row for each hour and part.
        sums = rows.groupBy(BUCKET_COLUMN, "_part").agg(F.sum("_size").alias("size")).join(before, BUCKET_COLUMN, "left")
        running = F.sum("size").over(Window.partitionBy(BUCKET_COLUMN).orderBy("_part"))
        starts = sums.select(BUCKET_COLUMN, "_part", (F.coalesce("bytes", F.lit(0)) + running - F.col("size")).alias("_start"))
        inside = F.sum("_size").over(Window.partitionBy(BUCKET_COLUMN, "_part").orderBy("_row", "_tie").rowsBetween(Window.unboundedPreceding, 0))
        place = F.col("_start") + F.col("_inside") - F.col("_size")
        placed = rows.withColumn("_inside", inside).join(F.broadcast(starts), [BUCKET_COLUMN, "_part"]).withColumn("file", F.floor(place / self.roll_bytes))
        placed = placed.select(*columns, "file")
        last = placed.groupBy(BUCKET_COLUMN).agg(F.max("file").alias("file"))

        touched = rows.groupBy(BUCKET_COLUMN).agg(F.sum("_size").alias("added")).join(before, BUCKET_COLUMN, "left").collect()
        grown = [r for r in touched if r.bytes is not None and r.bytes // self.roll_bytes == r.file]
        if grown:
            paths = [self._path(r) for r in grown]
            schema = placed.withColumn("batch", F.lit(0)).schema
            placed = placed.unionByName(spark.read.schema(schema).option("basePath", self.output).parquet(*paths).select(placed.columns))
        written = placed.withColumn("batch", F.lit(batch_id)).repartition(BUCKET_COLUMN, "file")
        written.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*_FILE).parquet(self.output)

        added = rows.groupBy(BUCKET_COLUMN).agg(F.sum("_size").alias("added")).join(last, BUCKET_COLUMN)
        both = before.withColumnsRenamed({"file": "old_file", "batch": "old_batch"}).join(added, BUCKET_COLUMN, "full")
        sizes = both.select(
            BUCKET_COLUMN,
            (F.coalesce("bytes", F.lit(0)) + F.coalesce("added", F.lit(0))).alias("bytes"),
            F.coalesce("file", "old_file").alias("file"),
            F.when(F.col("file").isNotNull(), batch_id).otherwise(F.col("old_batch")).cast("long").alias("batch"),
        )
        sizes.write.mode("overwrite").parquet(f"{self.state}/batch={batch_id}")
        mine = [r for r in grown if self.unfinished.get(r[BUCKET_COLUMN]) == (r.batch, r.file)]
        self.replaced = batch_id, [self._path(r) for r in mine]
        for r in spark.read.parquet(f"{self.state}/batch={batch_id}").filter(F.col("batch") == batch_id).collect():
            self.unfinished[r[BUCKET_COLUMN]] = (r.batch, r.file)
        rows.unpersist()

    def _path(self, r: Row) -> str:
        return f"{self.output}/{BUCKET_COLUMN}={r[BUCKET_COLUMN]}/batch={r.batch}/file={r.file}"

    def _remove_replaced(self, spark: SparkSession, batch_id: int) -> None:
        """Remove what the batch before replaced; until this one starts, that batch may run again."""
        batch, paths = self.replaced
        if batch < batch_id:
            for name in paths:
                fs, path = _file_system(spark, name)
                fs.delete(path, True)

    def _before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Per bucket: its bytes before this batch, its last file, and the batch that wrote that."""
        schema = f"{BUCKET_COLUMN} string, bytes long, file long, batch long"
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.state}/batch={batch_id - 1}")


def start_archive(lines: DataFrame, output: str, state: str, checkpoint: str, roll_bytes: int = ROLL_BYTES, processing_time: str | None = None) -> StreamingQuery:
    """Start archiving a stream of rows with ``line`` and ``bucket`` below ``output``.

    Without ``processing_time`` the stream archives what is there and stops.
    """
    writer = lines.writeStream.foreachBatch(ArchiveBatch(output, state, roll_bytes)).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def archived(spark: SparkSession, output: str, state: str) -> DataFrame:
    """All archived rows, each once, with ``archive_file``, the path of the file that holds it."""
    fs, folder = _file_system(spark, state)
    done = [int(s.getPath().getName().removeprefix("batch=")) for s in fs.listStatus(folder) if fs.exists(s.getPath().suffix("/_SUCCESS"))]
    rows = spark.read.parquet(output).filter(F.col("batch") <= max(done)).withColumn("archive_file", F.col("_metadata.file_path"))
    versions = rows.groupBy(BUCKET_COLUMN, "file").agg(F.max("batch").alias("batch"))
    return rows.join(versions, _FILE).drop("batch", "file")
