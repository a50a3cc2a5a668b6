"""Tokenizing and token counts."""

import pytest
from pyspark.sql import functions as F

from tallyho.operators import text as ops
from tallyho.plans import text
from tests.oracle import assert_same


def lines(spark, values):
    rows = [(i + 1, "inbox/a", "inbox/a/f.txt", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, dir string, file_name string, line_no int, line string")


def test_tokenizer_case(spark):
    df = ops.tokenize(lines(spark, ["hello world hello you"]), keep=("line_id",), positions=True)
    assert [(r["position"], r["token"]) for r in df.orderBy("position").collect()] == [(1, "hello"), (2, "world"), (3, "hello"), (4, "you")]
    got = {r["initial"]: r["total"] for r in text.initial_counts_of(lines(spark, ["hello world hello you"])).collect()}
    assert got == {"h": 2, "w": 1, "y": 1}


def test_delimiters_and_code_points(spark):
    df = ops.tokenize(lines(spark, ["  a\tb\x0bc\xa0d  e\f😀x, Žena\r\n", "", "   ", "\t\f"]))
    assert [r["token"] for r in df.collect()] == ["a", "b\x0bc\xa0d", "e", "😀x,", "Žena"]
    initials = {r["initial"]: r["total"] for r in text.initial_counts_of(lines(spark, ["😀x, Žena ŽIVA a A"])).collect()}
    assert initials == {"😀": 1, "Ž": 2, "a": 1, "A": 1}


def test_words_compare_exactly(spark):
    got = {r["word"]: r["total"] for r in text.word_counts_of(lines(spark, ["Anna ANNA ANNA, Anna"])).collect()}
    assert got == {"Anna": 2, "ANNA": 1, "ANNA,": 1}


def test_latest_delivery_counts_once(spark):
    rows = [
        (1, "inbox/a", "inbox/a/f.txt", 1, "2024-11-01 00:00:00", "A B"),
        (2, "inbox/a", "inbox/a/f.txt", 1, "2024-11-02 00:00:00", "C D E"),
        (3, "inbox/a", "inbox/a/f.txt", 2, "2024-11-01 00:00:00", "F"),
        (4, "inbox/a", "inbox/a/f.txt", 2, "2024-11-01 00:00:00", "G"),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, dir string, file_name string, line_no int, arrived_at string, line string")
    df = df.withColumn("arrived_at", df["arrived_at"].cast("timestamp"))
    got = {r["initial"]: r["total"] for r in text.initial_counts_of(ops.latest_delivery(df)).collect()}
    assert got == {"C": 1, "D": 1, "E": 1, "G": 1}


@pytest.mark.parametrize("folder_name", ["small", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (text.tokenize_lines, text.TOKEN_POSITIONS_SQL),
        (text.initial_counts, text.INITIAL_COUNTS_SQL),
        (text.word_counts, text.WORD_COUNTS_SQL),
        (text.initial_counts_per_file, text.INITIAL_COUNTS_PER_FILE_SQL),
        (text.initial_counts_by_dir, text.INITIAL_COUNTS_BY_DIR_SQL),
        (text.initial_counts_by_arrival_hour, text.INITIAL_COUNTS_BY_ARRIVAL_HOUR_SQL),
        (text.initial_counts_distinct_files, text.LATEST_DELIVERY_INITIAL_COUNTS_SQL),
        (text.duplicate_deliveries, text.DUPLICATE_DELIVERIES_SQL),
        (text.late_text_files, text.LATE_TEXT_FILES_SQL),
        (text.arrival_lag_by_hour, text.ARRIVAL_LAG_BY_HOUR_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", None),
)
def test_matches_duckdb_sql(spark, request, folder_name, query, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(query(spark, folder), folder, sql)


def test_counts_stay_in_the_jvm(spark, small):
    plan = text.initial_counts(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "partial_count" in plan


def test_arrival_buckets_are_utc_whatever_the_session_zone(spark, small):
    before = sorted(tuple(r) for r in text.initial_counts_by_arrival_hour(spark, small).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(tuple(r) for r in text.initial_counts_by_arrival_hour(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_arrival_hour_is_utc_where_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = spark.range(1).select(F.timestamp_seconds(F.lit(1710037800)).alias("arrived_at"))  # 2024-03-10 02:30 UTC
        assert text.arrival_buckets(at).first()["bucket"] == "2024-03-10--02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
