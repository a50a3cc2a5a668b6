"""Archiving streams into files that roll by size, over made-up lines, batches and restarts."""

import os
from collections import Counter, defaultdict

from tallyho.plans import jobs, streams
from tallyho.streaming import archive
from tallyho.streaming.running import run_to_end

ROLL = 1000


def check_files(rows, roll):
    """File sizes and numbers as promised for every bucket."""
    sizes = defaultdict(list)
    for r in rows:
        sizes[r.bucket, r.archive_file].append(len((r.line or "").encode()) + 1)
    per_bucket = defaultdict(list)
    for (bucket, file), lines in sizes.items():
        assert f"bucket={bucket}/" in file and sum(lines) - max(lines) < roll
        per_bucket[bucket].append(sum(lines))
    assert all(len(files) <= sum(files) / roll + 1 for files in per_bucket.values())


def test_files_roll_across_batches_and_restarts(spark, tmp_path):
    source, output, state = (str(tmp_path / x) for x in ("source", "output", "state"))
    schema = "line_id long, line string, bucket string"
    every = []
    for day in range(4):
        rows = [(day * 1000 + i, "é" * (i * 7 % 90), f"2024-11-0{1 + i % 2 * day}--07") for i in range(120)]
        rows += [(day * 1000 + 500, "x" * 3500, "2024-11-01--07"), (day * 1000 + 501, None, "2024-11-01--07"), (0, "again", "2024-11-01--07")]
        every += rows
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        spark.createDataFrame(rows[:1], schema).limit(0).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        run_to_end(lambda: archive.start_archive(stream, output, state, str(tmp_path / "checkpoint"), ROLL))
        got = archive.archived(spark, output, state).collect()
        assert Counter((r.line_id, r.line, r.bucket) for r in got) == Counter(every)
        check_files(got, ROLL)


def test_repeated_batch_replaces_its_first_attempt(spark, tmp_path):
    output, state = str(tmp_path / "output"), str(tmp_path / "state")
    batch = lambda n: spark.createDataFrame([(n * 100 + i, "line " * 9, "2024-11-01--07") for i in range(50)], "line_id long, line string, bucket string")
    archive.ArchiveBatch(output, state, ROLL)(batch(0), 0)
    archive.ArchiveBatch(output, state, ROLL)(batch(1), 1)
    # The second batch's files were written but its sizes were lost; it runs again in a new process.
    os.rename(f"{state}/batch=1", str(tmp_path / "lost"))
    assert archive.archived(spark, output, state).count() == 50
    archive.ArchiveBatch(output, state, ROLL)(batch(1), 1)
    got = archive.archived(spark, output, state).collect()
    assert sorted(r.line_id for r in got) == [*range(50), *range(100, 150)]
    check_files(got, ROLL)


def test_replaced_files_go_once_their_batch_is_done(spark, tmp_path):
    output, state = str(tmp_path / "output"), str(tmp_path / "state")
    archiving = archive.ArchiveBatch(output, state, ROLL)
    batch = lambda n: spark.createDataFrame([(n, "few", "2024-11-01--07")], "line_id long, line string, bucket string")
    versions = lambda: sorted(x for x in os.listdir(f"{output}/bucket=2024-11-01--07") if os.listdir(f"{output}/bucket=2024-11-01--07/{x}"))
    for n in (0, 1, 2):
        archiving(batch(n), n)
    assert versions() == ["batch=1", "batch=2"]
    assert sorted(r.line_id for r in archive.archived(spark, output, state).collect()) == [0, 1, 2]


def test_job_moves_processed_files(spark, tmp_path):
    inbox, done, output, checkpoint = (str(tmp_path / x) for x in ("inbox", "done", "output", "checkpoint"))
    os.makedirs(inbox)
    for day in range(3):
        with open(f"{inbox}/{day}.txt", "w") as f:
            f.write(f"first {day}\n\nlast {day}\n")
        run_to_end(lambda: jobs.archive_text_job(spark, [inbox], output, checkpoint, processed=done))
    got = Counter(r.line for r in archive.archived(spark, output, f"{checkpoint}/sizes").collect())
    assert got == {"": 3, **{f"{end} {day}": 1 for end in ("first", "last") for day in range(3)}}
    assert "0.txt" not in os.listdir(inbox) and "0.txt" in {f for _, _, files in os.walk(done) for f in files}


def test_table_is_archived_whole(spark, odd):
    got = streams.archive_text_stream(spark, odd).collect()
    table = spark.read.parquet(f"{odd}/text_lines.parquet")
    assert Counter(map(tuple, table.select("line_id", "file_name", "line_no", "line").collect())) == Counter(tuple(r)[:4] for r in got)
    hours = {r.line_id: r.h for r in table.selectExpr("line_id", "date_format(arrived_at, 'yyyy-MM-dd--HH') AS h").collect()}
    assert all(r.bucket == hours[r.line_id] for r in got)
    check_files(got, 1 << 20)
