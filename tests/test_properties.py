"""Property checks over generated text, one Spark job per generated batch."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyho.functions import csv as CSV
from tallyho.functions import text as T

DELIMITERS = " \t\n\r\f"
# Text drawn from delimiters, other spaces, punctuation, letters and an emoji.
ALPHABET = st.sampled_from(list(" \t\n\r\f\x0b\xa0 ,.;\"'aAžŽ😀x1"))
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LINES)
def test_tokens_are_the_line_without_delimiters(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["t"] for r in df.select("i", T.tokens(F.col("line")).alias("t")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == [t for t in re.split(r"[ \t\n\r\f]+", line) if t]
        assert "".join(got[i]) == "".join(c for c in line if c not in DELIMITERS)


FIELDS = st.lists(st.text(alphabet=st.sampled_from(list('ab ,"Ž\r')), max_size=6), min_size=1, max_size=6)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(FIELDS, min_size=1, max_size=30))
def test_csv_join_then_split_round_trips(spark, rows):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, fields array<string>")
    back = df.select("i", CSV.csv_fields(CSV.csv_join(F.col("fields"))).alias("f"))
    got = {r["i"]: r["f"] for r in back.collect()}
    assert all(got[i] == r for i, r in enumerate(rows))
