"""Generations of names and birth years of people in texts, on invented counts."""

import datetime as dt
from collections import Counter
from itertools import product

import pytest

from tallyho.plans import names
from tests.oracle import duck_rows

LINES = "line_id bigint, file_name string, line_no int, line string"


def count_lines(spark, births):
    """One line for each ``name: {year: births}``."""
    rows = [f"{name}," + ",".join(str(years.get(y, 0)) for y in range(1900, 2017)) for name, years in births]
    header = "JMÉNO," + ",".join(map(str, range(1900, 2017)))
    return spark.createDataFrame([(i, "a.csv", i, line) for i, line in enumerate([header, *rows, "SHORT", "BAD,x,-5,n/a", ""])], LINES)


def error(profiles, groups):
    total = 0.0
    for g in set(groups):
        inside = [p for p, own in zip(profiles, groups) if own == g]
        mean = [sum(x) / len(inside) for x in zip(*inside)]
        total += sum((a - b) ** 2 for p in inside for a, b in zip(p, mean))
    return total


def test_generations_near_the_best_grouping(spark):
    born = [{1901: 9, 1915: 1}, {1905: 3}, {1915: 4, 1922: 4}, {1933: 2}, {1938: 7, 1941: 1}, {1966: 1, 1977: 1}, {1968: 5, 1979: 4}, {1999: 3, 2001: 5}, {2012: 2}]
    births = [(f"N{i}", years) for i, years in enumerate(born)]
    lines = count_lines(spark, births)
    profiles = {r["name"]: r.profile for r in names.name_profiles(lines).collect()}
    assert profiles["N0"] == [0.9, 0.1] + [0.0] * 10
    got = {r["name"]: r for r in names.generations_of(lines).collect()}
    assert got.keys() == profiles.keys() and got["N0"].total == 10
    assert {r.generation for r in got.values()} <= set(range(1, 6)) and got["N1"].generation < got["N8"].generation
    ordered = [profiles[n] for n in got]
    # The first name may always be in the first group.
    best = min(error(ordered, (0, *rest)) for rest in product(range(5), repeat=len(ordered) - 1) if max(rest) == 4 and len({0, *rest}) == 5)
    assert error(ordered, [r.generation for r in got.values()]) <= 1.25 * best


def test_few_profiles_get_their_own_generation(spark):
    lines = count_lines(spark, [("A", {1900: 2}), ("B", {1905: 7}), ("C", {1950: 1}), ("D", {2016: 1}), ("E", {})])
    got = {r["name"]: r.generation for r in names.generations_of(lines).collect()}
    assert got == {"A": 1, "B": 1, "C": 2, "D": 3}
    assert names.generations_of(lines.filter("false")).isEmpty()


def test_birth_years(spark):
    lines = count_lines(spark, [("Jan ", {1950: 3, 1960: 1}), ("JAN", {1960: 4}), ("Zoë", {2000: 5}), ("EVA", {})])
    day = lambda d: dt.datetime(2024, 11, d)
    texts = [
        (1, "a.txt", 1, day(1), "jan JAN, eva"),  # delivered again below
        (2, "a.txt", 1, day(2), "jan Jan JAN, eva"),
        (3, "a.txt", 2, day(1), "zoë\tnobody"),
        (4, "b.txt", 1, day(1), "nobody"),
    ]
    df = spark.createDataFrame(texts, "line_id bigint, file_name string, line_no int, arrived_at timestamp, line string")
    got = {tuple(r) for r in names.birth_years_of(df, lines).collect()}
    assert got == {("a.txt", 1950, 0.75), ("a.txt", 1960, 1.25), ("a.txt", 2000, 1.0)}


def test_birth_years_shuffle_no_single_years(spark):
    day = dt.datetime(2024, 11, 1)
    df = spark.createDataFrame([(1, "a.txt", 1, day, "jan")], "line_id bigint, file_name string, line_no int, arrived_at timestamp, line string")
    out = names.birth_years_of(df, count_lines(spark, [("JAN", {1950: 3, 1960: 1})]))
    plan = out._jdf.queryExecution().executedPlan().toString()
    # Texts move once, and the sums of each file once.
    assert plan.count("Exchange hashpartitioning") == 2 and "hashpartitioning(file_name#" in plan


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_birth_years_match_duckdb_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {(r.file_name, r.year): r.people for r in names.file_birth_years(spark, folder).collect()}
    want = {(file, year): people for file, year, people in duck_rows(folder, names.FILE_BIRTH_YEARS_SQL)[1]}
    assert got == pytest.approx(want)
    people = Counter()
    for (file, _), n in got.items():
        people[file] += n
    assert all(abs(n - round(n)) < 1e-6 for n in people.values())
