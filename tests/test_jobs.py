"""File jobs and sinks: round trips through real files in a fresh temporary folder."""

import os
import struct

import pytest
from pyspark.sql import functions as F

from tallyho.plans import jobs
from tallyho.sources import files, sinks
from tallyho.streaming import sinks as ssinks

FULL_HEADER = "JMÉNO," + ",".join(str(y) for y in range(1900, 2017))


def count_line(name, n2014=0, n2015=0, n2016=0, sep=","):
    cells = ["0"] * 117
    cells[114], cells[115], cells[116] = str(n2014), str(n2015), str(n2016)
    return sep.join([name] + cells)


def write(path, lines, newline="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(newline.join(lines).encode("utf-8") + newline.encode())


def read_text(folder):
    out = []
    for root, _, names in sorted(os.walk(folder)):
        for n in sorted(names):
            if n.startswith("part-"):
                with open(os.path.join(root, n), encoding="utf-8") as f:
                    out += f.read().splitlines()
    return out


@pytest.fixture
def count_files(tmp_path):
    write(tmp_path / "in" / "a.csv", [FULL_HEADER, count_line("MARIE", 3, 0, 5), count_line("MARTIN", 1, 2, 7), count_line("ANNA MARIE", 0, 4, 1)])
    write(tmp_path / "in" / "sub" / "b.csv", [FULL_HEADER, count_line("MÁŠA", 2, 0, 9), count_line("marek", 1, 1, 1)], newline="\r\n")
    return tmp_path


def test_year_totals_job_writes_sorted_tsv(spark, count_files):
    out = str(count_files / "out")
    jobs.year_totals_job(spark, [str(count_files / "in")], out)
    lines = read_text(out)
    assert len(lines) == 117 and lines[0] == "1900\t0" and lines[-3:] == ["2014\t7", "2015\t7", "2016\t23"]
    with pytest.raises(Exception):
        jobs.year_totals_job(spark, [str(count_files / "in")], out)
    jobs.year_totals_job(spark, [str(count_files / "in")], out, mode="overwrite")
    assert read_text(out)[-1] == "2016\t23"


def test_year_totals_job_fails_without_output(spark, count_files):
    # A made-up malformed file.
    write(count_files / "in" / "c.csv", [FULL_HEADER, "BAD,1,x"])
    out = str(count_files / "bad-out")
    with pytest.raises(Exception, match="malformed count line"):
        jobs.year_totals_job(spark, [str(count_files / "in")], out)
    assert not os.path.exists(os.path.join(out, "_SUCCESS"))
    jobs.year_totals_job(spark, [str(count_files / "in")], out, strict=False, mode="overwrite")
    assert read_text(out)[-1] == "2016\t23"


def test_prefix_jobs_write_their_formats(spark, count_files):
    csv_out, pairs_out, lines_out = (str(count_files / n) for n in ("csv", "pairs", "lines"))
    jobs.prefix_total_csv_job(spark, [str(count_files / "in")], csv_out)
    assert read_text(csv_out) == ["sum(2016)", "12"]
    jobs.prefix_pairs_job(spark, [str(count_files / "in")], pairs_out)
    assert read_text(pairs_out) == ["(2016,12)"]
    jobs.prefix_lines_job(spark, [str(count_files / "in")], lines_out)
    assert read_text(lines_out) == ["(2016,12)"]


def test_headed_csv_rejects_a_different_header(spark, tmp_path):
    write(tmp_path / "in" / "a.csv", [FULL_HEADER, count_line("MARIE", 1, 1, 1)])
    write(tmp_path / "in" / "b.csv", ["JMÉNO," + ",".join(str(y) for y in range(1901, 2018)), count_line("MARIE", 1, 1, 1)])
    with pytest.raises(Exception):
        files.read_wide_csv(spark, [str(tmp_path / "in")]).collect()


def test_export_cleanup_writes_one_file_per_input(spark, tmp_path):
    rows = [
        (1, "s/a.csv", 2, "MARIE,9,Ž,3,0,5,x,y"),
        (2, "s/a.csv", 1, "JMÉNO,KÓD,POHLAVÍ,2014,2015,2016,ZDROJ,POZNÁMKA"),
        (3, "s/b.csv", 1, '"E,F",1,M,1,2,3,src,'),
    ]
    export = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")
    out = tmp_path / "out"
    jobs.export_cleanup_job(export, str(out))
    folders = sorted(p for p in os.listdir(out) if p.startswith("file_name="))
    assert len(folders) == 2
    assert read_text(out / folders[0]) == ["JMÉNO,2014,2015,2016", "MARIE,3,0,5"]
    assert read_text(out / folders[1]) == ['"E,F",1,2,3']


def test_bucketed_sink_appends_and_rolls(spark, tmp_path):
    df = spark.createDataFrame([(chr(65 + i), i) for i in range(10)], "k string, v bigint")
    out = str(tmp_path / "out")
    sinks.write_bucketed(df, out, "k", "v", bucket="2024-11-22--13", max_records_per_file=3)
    sinks.write_bucketed(df, out, "k", "v", bucket="2024-11-22--13", max_records_per_file=3)
    folder = tmp_path / "out" / "2024-11-22--13"
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    assert len(parts) >= 8
    assert sorted(read_text(folder)) == sorted([f"({chr(65 + i)},{i})" for i in range(10)] * 2)


def test_tuple_lines_round_trip_keys_with_commas(spark, tmp_path):
    df = spark.createDataFrame([("ANNA,", 2), ("(x)", 1), ("a\x0bb", 3), ("t", None)], "k string, v bigint")
    out = str(tmp_path / "out")
    ssinks.write_batch_lines(df.withColumn("bucket", F.lit("h")), 0, out, "k", "v")
    got = {r["k"]: r["v"] for r in ssinks.read_tuple_lines(spark, out, "k", "v").collect()}
    assert got == {"ANNA,": 2, "(x)": 1, "a\x0bb": 3, "t": None}


def test_png_files_job(spark, tmp_path):
    from tallyho.functions.png import encode_grey_png

    pngs = spark.createDataFrame([(7, encode_grey_png(2, 1, [0, 255])), (8, encode_grey_png(1, 1, [5]))], "work_id bigint, png binary")
    out = str(tmp_path / "png")
    written = jobs.png_files_job(pngs, out).collect()
    assert sorted(os.path.basename(r["path"]) for r in written) == ["7.png", "8.png"]
    with open(os.path.join(out, "7.png"), "rb") as f:
        data = f.read()
    assert data[:8] == b"\x89PNG\r\n\x1a\n" and struct.unpack(">II", data[16:24]) == (2, 1)


def test_read_lines_reads_folders_recursively(spark, count_files):
    lines = files.read_lines(spark, [str(count_files / "in")])
    assert lines.count() == 7
    assert lines.filter(F.col("line").endswith("\r")).count() == 0


def test_word_counts_and_arrival_hour_jobs(spark, tmp_path):
    import datetime as dt

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("Anna ANNA, Anna\nx\n", encoding="utf-8")
    words_out = tmp_path / "words"
    jobs.word_counts_job(spark, [str(tmp_path / "in")], str(words_out))
    (hour,) = os.listdir(words_out)
    assert len(hour) == len("2024-11-22--13") and hour[10:12] == "--"
    got = {r["k"]: r["v"] for r in ssinks.read_tuple_lines(spark, str(words_out / hour), "k", "v").collect()}
    assert got == {"Anna": 2, "ANNA,": 1, "x": 1}
    t0 = dt.datetime(2024, 11, 22, 13, 5)
    rows = [(1, "inbox/a", "f", 1, t0, t0, "A b"), (2, "inbox/a", "g", 1, t0, t0 + dt.timedelta(hours=1), "A")]
    lines = spark.createDataFrame(rows, "line_id bigint, dir string, file_name string, line_no int, modified_at timestamp, arrived_at timestamp, line string")
    hours_out = tmp_path / "hours"
    jobs.arrival_hour_job(lines, str(hours_out))
    assert sorted(os.listdir(hours_out))[-2:] == ["bucket=2024-11-22--13", "bucket=2024-11-22--14"]
    assert sorted(read_text(hours_out / "bucket=2024-11-22--13")) == ["(A,1)", "(b,1)"]


def test_quarantine_job_keeps_reasons(spark, tmp_path):
    rows = [(1, 4, 4, 10, 1.0, 0.0, 0.0), (2, 4, 4, 10, -1.0, 0.0, 0.0), (3, 4, 4, 10, 1.0, float("nan"), 0.0)]
    requests = spark.createDataFrame(rows, "work_id bigint, width int, height int, max_iterations int, zoom double, offset_x double, offset_y double")
    out = str(tmp_path / "quarantine")
    jobs.quarantine_job(requests, out)
    assert sorted((r["work_id"], r["reason"]) for r in spark.read.parquet(out).collect()) == [(2, "zoom"), (3, "offset")]


def test_quoted_names_count_in_csv_but_not_in_raw_lines(spark, tmp_path):
    # A made-up count file whose second name is quoted and holds a comma.
    quoted = '"MA, X",' + ",".join(["0"] * 116 + ["4"])
    write(tmp_path / "in" / "a.csv", [FULL_HEADER, count_line("MARIE", 0, 0, 5), quoted])
    csv_out, lines_out = str(tmp_path / "csv"), str(tmp_path / "lines")
    jobs.prefix_total_csv_job(spark, [str(tmp_path / "in")], csv_out)
    jobs.prefix_lines_job(spark, [str(tmp_path / "in")], lines_out)
    assert read_text(csv_out) == ["sum(2016)", "9"]
    assert read_text(lines_out) == ["(2016,5)"]


def test_prefix_jobs_take_their_years_from_the_header(spark, tmp_path):
    write(tmp_path / "in" / "a.csv", ["JMÉNO,2015,2016,2017", "MARIE,1,2,3"])
    write(tmp_path / "in" / "b.csv", ["JMÉNO,2015,2016,2017", "MAX,10,20,30"])
    jobs.prefix_pairs_job(spark, [str(tmp_path / "in")], str(tmp_path / "out"), year=2017)
    assert read_text(tmp_path / "out") == ["(2017,33)"]


def test_prefix_jobs_refuse_swapped_years(spark, tmp_path):
    write(tmp_path / "in" / "a.csv", ["JMÉNO,2014,2015,2016", "MARIE,1,2,3"])
    write(tmp_path / "in" / "b.csv", ["JMÉNO,2015,2014,2016", "MARIE,1,2,3"])
    for job in (jobs.prefix_total_csv_job, jobs.prefix_pairs_job):
        with pytest.raises(Exception, match="header"):
            job(spark, [str(tmp_path / "in")], str(tmp_path / "out"))


def test_initial_counts_job_takes_a_table_of_lines(spark, tmp_path):
    lines = spark.createDataFrame([("Ana Bo Al",), ("",)], "line string")
    jobs.initial_counts_job(spark, lines, str(tmp_path / "out"))
    found = spark.read.option("recursiveFileLookup", True).text(str(tmp_path / "out")).collect()
    assert sorted(r.value for r in found) == ["(A,2)", "(B,1)"]
