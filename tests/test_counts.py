"""Count-file queries: unit cases on small tables built here, and DuckDB SQL checks."""

import pytest

from tallyho.operators import headed_csv
from tallyho.plans import counts
from tests.oracle import assert_same

HEADER = "JMÉNO,2014,2015,2016"


def lines_df(spark, files):
    """``count_lines``-shaped rows from {file_name: [line, ...]} (line 1 of each file first)."""
    rows, line_id = [], 0
    for name, lines in files.items():
        for no, line in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, name, no, line))
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def full_line(name, cells):
    """A count line with 117 cells: ``cells`` maps year -> text, other years are 0."""
    return ",".join([name] + [cells.get(y, "0") for y in range(1900, 2017)])


FULL_HEADER = "JMÉNO," + ",".join(str(y) for y in range(1900, 2017))
NAMES = [
    ("MARIE", {2014: "3", 2015: "0", 2016: "5"}),
    ("MARTIN", {2014: "1", 2015: "2", 2016: "7"}),
    ("ANNA MARIE", {2014: "0", 2015: "4", 2016: "1"}),
    ("MÁŠA", {2014: "2", 2015: "0", 2016: "9"}),
    ("marek", {2014: "1", 2015: "1", 2016: "1"}),
    ("ŠÁRKA", {2014: "0", 2015: "0", 2016: "2"}),
]


@pytest.fixture
def clean(spark):
    return lines_df(spark, {"a.csv": [FULL_HEADER] + [full_line(n, c) for n, c in NAMES]})


def totals(df, years=(2014, 2015, 2016)):
    got = {r["year"]: r["total"] for r in df.collect()}
    return [got.get(y) for y in years]


def test_year_totals_all_names(clean):
    assert totals(counts.year_totals(clean, strict=True)) == [7, 7, 25]
    assert totals(counts.year_totals(clean, strict=False)) == [7, 7, 25]


def test_year_totals_second_file_with_header(spark):
    df = lines_df(
        spark,
        {"a.csv": [FULL_HEADER] + [full_line(n, c) for n, c in NAMES], "b.csv": [FULL_HEADER + "\r", full_line("MARIE", {2014: "1", 2015: "1", 2016: "1"}) + "\r"]},
    )
    assert totals(counts.year_totals(df, strict=True)) == [8, 8, 26]


def test_prefix_totals_exact_code_points(clean):
    assert totals(counts.prefix_totals(clean, "MA")) == [4, 2, 12]
    assert counts.prefix_totals(clean, "ZZ").count() == 0
    assert totals(counts.prefix_totals(clean, "")) == [7, 7, 25]


def test_prefix_total_headed_csv(spark, clean):
    assert [tuple(r) for r in counts.prefix_year_total_of(clean).collect()] == [(2016, 12)]
    assert [tuple(r) for r in counts.prefix_year_pairs_of(clean).collect()] == [(2016, 12)]
    assert counts.prefix_year_total_of(clean, prefix="ZZ").count() == 0


def test_headed_csv_honours_quotes_and_rejects_other_headers(spark):
    # Made-up files: a quoted name holding a comma, and a second file with a different header.
    quoted = lines_df(spark, {"a.csv": [FULL_HEADER, '"MA, X",' + ",".join(["1"] * 117), full_line("MARIE", {2016: " 5"})]})
    assert [tuple(r) for r in counts.prefix_year_total_of(quoted).collect()] == [(2016, 6)]
    mixed = lines_df(spark, {"a.csv": [FULL_HEADER, full_line("MARIE", {})], "b.csv": [HEADER, "MARIE,1,2,3"]})
    with pytest.raises(ValueError, match="differs"):
        counts.prefix_year_total_of(mixed)


def test_strict_totals_fail_on_bad_lines(spark):
    # Malformed lines made up for the test: blank cell, short line, letter, quoted comma, empty.
    for bad in ["A,1,,3", "B,1,2", "C,1,x,3", '"E,F",1,2,3', ""]:
        df = lines_df(spark, {"a.csv": [FULL_HEADER, full_line("OK", {}), bad]})
        with pytest.raises(Exception, match="malformed count line"):
            counts.year_totals(df, strict=True).collect()


def test_strict_totals_ignore_surplus_cells(spark):
    df = lines_df(spark, {"a.csv": [FULL_HEADER, full_line("D", {2014: "1", 2015: "2", 2016: "3"}) + ",4"]})
    assert totals(counts.year_totals(df, strict=True)) == [1, 2, 3]


def test_lenient_cells(spark):
    # Cells that are blank, non-numeric, decimal, spaced inside, too large or padded.
    cells = {2014: "", 2015: "x", 2016: " 5"}
    odd_cells = {2014: "5.0", 2015: "1 200", 2016: "99999999999999999999"}
    df = lines_df(spark, {"a.csv": [FULL_HEADER, full_line("A", cells), full_line("B", odd_cells), "C,+7"]})
    got = totals(counts.year_totals(df, strict=False), (1900, 2014, 2015, 2016))
    assert got == [7, None, None, 5]


def test_prefix_lines_strict_only_on_matching_lines(spark):
    # Made-up lines: a malformed line that does not match the prefix, and a short one that does.
    ok = lines_df(spark, {"a.csv": [FULL_HEADER, full_line("MARIE", {2016: "4"}), "XX,bad", "MAREK," + ",".join(["1"] * 10)]})
    assert [tuple(r) for r in counts.prefix_year_lines_of(ok).collect()] == [(2016, 4)]
    bad = lines_df(spark, {"a.csv": [FULL_HEADER, full_line("MARIE", {1950: "n/a"})]})
    with pytest.raises(Exception, match="malformed count line"):
        counts.prefix_year_lines_of(bad).collect()


def test_bad_line_reasons(spark):
    # Made-up malformed lines: empty, spaces only, short, a bad cell; then a good line and a header.
    df = lines_df(spark, {"a.csv": [FULL_HEADER, "", "   ", "A,1,2", full_line("B", {1990: "x"}), full_line("C", {}), FULL_HEADER]})
    got = {r["line_no"]: r["reason"] for r in counts.bad_lines(df).collect()}
    assert got == {2: "empty", 3: "short", 4: "short", 5: "bad_cell"}


def test_name_totals_and_initials(spark):
    nfd = "MÁŠA"  # decomposed Á
    df = lines_df(spark, {"a.csv": [FULL_HEADER, full_line("MARIE", {2016: "2"}), full_line("MARIE", {2015: "3"}), full_line(nfd, {2016: "1"}), ""]})
    got = {r["name"]: (r["total"], r["lines"]) for r in counts.name_totals_of(df).collect()}
    assert got == {"MARIE": (5, 2), nfd: (1, 1), "": (None, 1)}


def test_export_cleanup_rebuilds_lines(spark):
    export = lines_df(
        spark,
        {
            "s.csv": [
                "JMÉNO,KÓD,POHLAVÍ,2014,2015,2016,ZDROJ,POZNÁMKA\r",
                'MARIE,9,Ž,3,0,5,src,"a, note"',
                '"E,F",1,M,1,2,3,src,',
                "",
                "A,B,C",
                'Q"x,1,M,7,src,n',
            ]
        },
    )
    got = {r["line_no"]: r["line"] for r in counts.cleaned_export(export).collect()}
    assert got == {1: "JMÉNO,2014,2015,2016", 2: "MARIE,3,0,5", 3: '"E,F",1,2,3', 5: "A", 6: '"Q""x",7'}


def test_select_years_reads_listed_years_only(spark, clean):
    got = {r["year"]: r["total"] for r in counts.selected_years(clean, [2016, 2016, 1850, 2014]).collect()}
    assert got == {2014: 7, 2016: 25}


@pytest.mark.parametrize("folder_name", ["small", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (counts.totals_by_year, counts.STRICT_YEAR_TOTALS_SQL),
        (counts.prefix_year_total_lines, counts.STRICT_PREFIX_LINES_TOTAL_SQL),
        (counts.totals_by_year_lenient, counts.LENIENT_YEAR_TOTALS_SQL),
        (counts.selected_year_totals, counts.SELECTED_YEAR_TOTALS_SQL),
        (counts.prefix_totals_by_year, counts.PREFIX_YEAR_TOTALS_SQL),
        (counts.name_year_counts, counts.NAME_YEAR_COUNTS_SQL),
        (counts.name_totals, counts.NAME_TOTALS_SQL),
        (counts.file_year_totals, counts.FILE_YEAR_TOTALS_SQL),
        (counts.initial_year_totals, counts.INITIAL_YEAR_TOTALS_SQL),
        (counts.bad_count_lines, counts.BAD_COUNT_LINES_SQL),
        (counts.prefix_year_total, counts.HEADED_PREFIX_TOTAL_SQL),
        (counts.prefix_year_total_pairs, counts.HEADED_PREFIX_TOTAL_SQL),
        (counts.export_totals_by_year, counts.EXPORT_YEAR_TOTALS_SQL),
        (counts.export_cleanup, counts.EXPORT_CLEANUP_SQL),
        (counts.top_names_by_year, counts.TOP_NAMES_BY_YEAR_SQL),
        (counts.name_trend, counts.NAME_TREND_SQL),
        (counts.name_share_by_year, counts.NAME_SHARE_BY_YEAR_SQL),
        (counts.rising_names, counts.RISING_NAMES_SQL),
        (counts.file_coverage, counts.FILE_COVERAGE_SQL),
        (counts.headed_year_totals, counts.HEADED_YEAR_TOTALS_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", None),
)
def test_matches_duckdb_sql(spark, request, folder_name, query, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(query(spark, folder), folder, sql)


def test_strict_totals_fail_on_dirty_tables(spark, odd):
    dirty = spark.read.parquet(f"{odd}/count_lines.parquet")
    with pytest.raises(Exception, match="malformed count line"):
        counts.year_totals(dirty, strict=True).collect()
    with pytest.raises(Exception, match="malformed count line"):
        counts.prefix_year_lines_of(dirty).collect()


def test_prefix_filter_reaches_scan(spark, small):
    plan = counts.prefix_totals_by_year(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(line,MA)" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_no_python_in_year_totals(spark, small):
    plan = counts.totals_by_year_lenient(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_parse_wide_lines_strict_and_lenient(spark):
    from tallyho.operators import wide

    df = spark.createDataFrame([("MARIE,1, 2,+3",), ("A,1,x,3\r",), ("B,4",)], "line string")
    lenient = [tuple(r) for r in wide.parse_wide_lines(df, years=(2014, 2015, 2016), strict=False).collect()]
    assert lenient == [("MARIE", 1, 2, 3), ("A", 1, None, 3), ("B", 4, None, None)]
    with pytest.raises(Exception, match="malformed count line"):
        wide.parse_wide_lines(df, years=(2014, 2015, 2016)).collect()
    ok = wide.parse_wide_lines(df.filter(df.line.startswith("MARIE")), years=(2014, 2015, 2016))
    assert [tuple(r) for r in wide.sum_columns(ok).collect()] == [(1, 2, 3)]


def test_drop_positions_of_raw_export(spark):
    from tallyho.operators import wide

    df = spark.createDataFrame([("MARIE", "9", "9", "3", "0", "5", "9", "9")], "a string, b string, c string, d string, e string, f string, g string, h string")
    assert [tuple(r) for r in wide.drop_positions(df).collect()] == [("MARIE", "3", "0", "5")]


def test_wide_sum_gives_null_row_but_keyed_sum_no_rows(spark):
    from tallyho.operators import wide

    records = spark.createDataFrame([("MARIE", "3", "0", "5")], "`JMÉNO` string, `2014` string, `2015` string, `2016` string")
    none = wide.filter_prefix(records, "JMÉNO", "ZZ")
    assert [tuple(r) for r in wide.sum_columns(wide.wide_counts(none)).collect()] == [(None, None, None)]
    assert wide.sum_by_key(wide.unpivot_years(wide.wide_counts(none)), "year").count() == 0
    some = wide.filter_prefix(records, "JMÉNO", "MA")
    assert wide.sum_columns(wide.wide_counts(some)).columns == ["sum(2014)", "sum(2015)", "sum(2016)"]


def test_headed_files_with_a_second_file(spark):
    df = lines_df(
        spark,
        {"a.csv": [FULL_HEADER] + [full_line(n, c) for n, c in NAMES], "b.csv": [FULL_HEADER, full_line("MARIE", {2014: "1", 2015: "1", 2016: "1"}), FULL_HEADER]},
    )
    assert [tuple(r) for r in counts.prefix_year_total_of(df, prefix="").collect()] == [(2016, 26 + 2016)]
    assert [tuple(r) for r in counts.prefix_year_total_of(df).collect()] == [(2016, 13)]


def test_headed_prefix_total_pushes_prefilter_and_prunes(spark, small):
    plan = counts.prefix_year_total(spark, small)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "StringStartsWith(line,MA)" in scan and 'StringStartsWith(line,")' in scan
    assert "ReadSchema: struct<line_no:int,line:string>" in scan


def test_year_totals_are_broadcast_to_name_shares(spark, small):
    plan = counts.name_share_by_year(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_three_prefix_total_methods_agree(clean):
    results = [counts.prefix_year_total_of(clean), counts.prefix_year_pairs_of(clean), counts.prefix_year_lines_of(clean)]
    assert [[tuple(r) for r in df.collect()] for df in results] == [[(2016, 12)]] * 3


def test_rising_names_ranks_after_an_ordered_take(spark, small):
    plan = counts.rising_names(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    window_input = plan.split("Window")[1]
    assert "TakeOrderedAndProject" in window_input


def test_file_coverage_counts_shared_names(spark):
    df = lines_df(spark, {"a.csv": [FULL_HEADER, full_line("MARIE", {}), full_line("MARIE", {}), "X,1"], "b.csv": [FULL_HEADER, full_line("MARIE", {}), full_line("ANNA", {})]})
    got = {r["file_name"]: tuple(r)[1:] for r in counts.file_coverage_of(df).collect()}
    assert got == {"a.csv": (3, 1, 2, 1), "b.csv": (2, 0, 2, 1)}


def test_listed_years_have_a_row_without_data_lines(spark, tmp_path):
    header = "JMÉNO," + ",".join(map(str, range(1900, 2017)))
    table = spark.createDataFrame([(1, "a.csv", 1, header)], "line_id bigint, file_name string, line_no int, line string")
    table.write.parquet(str(tmp_path / "count_lines.parquet"))
    table.write.parquet(str(tmp_path / "export_lines.parquet"))
    assert [tuple(r) for r in counts.selected_year_totals(spark, str(tmp_path), [2016, 1950, 1850, 2017]).collect()] == [(1950, None), (2016, None)]
    assert counts.export_totals_by_year(spark, str(tmp_path)).count() == 117


def test_files_with_their_own_headers(spark):
    files = {
        "a.csv": ["MARIE,1,2,3", "JMÉNO,2015,2014,note\r", "JMÉNO,1999,1998,1997", "JAN, 10 ,x,7\r"],
        "b.csv": ["JMÉNO,code,2014,2013,2014", '"E, F","9,9",100,200,1000', '"E, F",5', ""],
        "c.csv": ["EVA,5,5,5"],
        "d.csv": ["JMÉNO,2030,12345,20 1"],
    }
    rows = [(i * 10 + n, name, n, line) for i, (name, lines) in enumerate(files.items()) for n, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")
    got = {tuple(r) for r in headed_csv.totals_by_header(df).collect()}
    assert got == {(2015, 11, 1), (2014, 1102, 2), (2013, 200, 1), (2030, None, 1)}
    plan = headed_csv.totals_by_header(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") == 1
    assert headed_csv.totals_by_header(df.filter("false")).isEmpty()
