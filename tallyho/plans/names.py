"""Queries about given names: the generations they belong to, and the ages of people in texts.

Names and counts come from the ``count_lines`` table. Here a count is a cell of ASCII digits; other
cells add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions import cells as C
from tallyho.operators import text as ops
from tallyho.operators import wide
from tallyho.operators.clusters import k_means
from tallyho.plans.registry import folded
from tallyho.session import scratch_folder
from tallyho.sources import tables

GENERATIONS = 5
# Lines of a text file whose names are counted together.
BLOCK_LINES = 4096
DECADES = (C.LAST_YEAR - C.FIRST_YEAR) // 10 + 1


def _count(cell: Column) -> Column:
    return F.when(F.trim(cell).rlike(r"^[0-9]+\z"), F.trim(cell).try_cast("bigint"))


def births(lines: DataFrame) -> DataFrame:
    """``name, year, births`` summed over all data lines, where positive; names as stored."""
    fields = wide.with_fields(wide.data_lines(lines))
    cells = fields.select("name", F.posexplode(C.year_cells(F.col("fields"))).alias("at", "cell"))
    counted = cells.select("name", (F.col("at") + C.FIRST_YEAR).cast("int").alias("year"), _count(F.col("cell")).alias("births")).filter("births > 0")
    return counted.groupBy("name", "year").agg(F.sum("births").alias("births"))


# ------------------------------------------------------------------------- generations


def name_profiles(lines: DataFrame) -> DataFrame:
    """``name, total, profile``: the shares of a name's bearers born in each decade."""
    decade = F.floor((F.col("year") - C.FIRST_YEAR) / 10)
    share = lambda i: F.coalesce(F.sum(F.when(decade == i, F.col("births"))), F.lit(0)) / F.sum("births")
    return births(lines).groupBy("name").agg(F.sum("births").alias("total"), F.array(*map(share, range(DECADES))).alias("profile"))


def generations_of(lines: DataFrame, groups: int = GENERATIONS) -> DataFrame:
    """``name, total, generation``: names grouped by their profiles, each weighing the same.

    The groups keep the squared distances from profiles to group means small. Up to ``groups``
    distinct profiles each get a group of their own. Generations are numbered from 1, oldest
    bearers first.
    """
    names = _stored(name_profiles(lines), "name-profiles")
    points = _stored(names.groupBy(F.col("profile").alias("point")).agg(F.count("*").cast("double").alias("weight")), "profiles")
    centres = sorted(k_means(points, groups), key=lambda c: sum(i * share for i, share in enumerate(c)))
    if not centres:
        return names.select("name", "total", F.lit(None).cast("int").alias("generation"))
    apart = lambda c: F.aggregate(F.zip_with("profile", F.array(*map(F.lit, c)), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b)
    nearest = F.array_min(F.array(*(F.struct(apart(c).alias("apart"), F.lit(i).alias("generation")) for i, c in enumerate(centres, 1))))
    return names.select("name", "total", nearest["generation"].alias("generation"))


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def name_generations(spark: SparkSession, folder: str) -> DataFrame:
    """Given names in five generations by when their bearers were born."""
    return generations_of(tables.read_table(spark, folder, tables.COUNT_LINES))


# ------------------------------------------------------------------------- birth years


def _summed(df: DataFrame, key: str, values: str) -> DataFrame:
    """``key`` and its array ``values``: the sums, year by year, of the arrays in ``values``.

    One row for each key leaves a task, not one for each key and year.
    """
    return df.groupBy(key).agg(F.array(*(F.sum(F.get(values, F.lit(i))) for i in range(C.N_YEARS))).alias(values))


def yearly_births(lines: DataFrame) -> DataFrame:
    """``name, births`` (an array with one sum for each year) over all data lines; names as stored."""
    fields = wide.with_fields(wide.data_lines(lines))
    return _summed(fields.select("name", F.transform(C.year_cells(F.col("fields")), _count).alias("births")), "name", "births")


def birth_year_shares(lines: DataFrame) -> DataFrame:
    """``name, shares``: for each name with births, the share of its bearers born in each year.

    Names are trimmed, upper-cased and in Unicode NFC.
    """
    known = _summed(yearly_births(lines).select(folded(F.trim("name")).alias("name"), "births"), "name", "births")
    total = F.aggregate("births", F.lit(0).cast("long"), lambda total, n: total + F.coalesce(n, F.lit(0)))
    listed = known.select("name", "births", total.alias("total")).filter("total > 0")
    return listed.select("name", F.transform("births", lambda n: n / F.col("total")).alias("shares"))


def birth_years_of(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_name, year, people``: people expected to be born in each year, for each text file.

    Every token that is a known name is one person. Lines are folded before they are split, which
    changes no token's bounds, so that only names are counted. A file's lines stay together in
    blocks of :data:`BLOCK_LINES`, so that each block adds one row of sums by year.
    """
    shares = _stored(birth_year_shares(lines), "birth-years")
    # Folding comes first: Spark forgets how rows are partitioned where they pass through Python.
    blocks = texts.withColumns({"line": folded(F.col("line")), "block": F.floor(F.col("line_no") / BLOCK_LINES)})
    latest = ops.latest_delivery(blocks.repartition("file_name", "block"), keep=("block",))
    tokens = ops.tokenize(latest, keep=("file_name", "block")).withColumnRenamed("token", "name")
    counted = ops.count_by(tokens.join(F.broadcast(shares.select("name")), "name", "left_semi"), ["file_name", "block", "name"], "n")
    born = counted.join(shares, "name").select("file_name", F.transform("shares", lambda share: F.col("n") * share).alias("people"))
    years = _summed(born, "file_name", "people").select("file_name", F.posexplode("people").alias("at", "people"))
    return years.filter("people > 0").select("file_name", (F.col("at") + C.FIRST_YEAR).cast("int").alias("year"), "people")


def file_birth_years(spark: SparkSession, folder: str) -> DataFrame:
    """How many people named in each text file were born in each year, by their given names."""
    return birth_years_of(tables.read_table(spark, folder, tables.TEXT_LINES), tables.read_table(spark, folder, tables.COUNT_LINES))


# DuckDB statement for the expected birth years, over views named after the tables.
FILE_BIRTH_YEARS_SQL = r"""
WITH d AS (SELECT string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS f
           FROM count_lines WHERE NOT starts_with(line, 'JMÉNO,')),
c AS (SELECT nfc_normalize(upper(trim(f[1], ' '))) AS name, (1900 + k)::INTEGER AS year, trim(f[k + 2], ' ') AS cell FROM d, range(117) t(k)),
w AS (SELECT name, year, sum(cell::BIGINT) AS births FROM c WHERE regexp_full_match(cell, '[0-9]+') GROUP BY ALL HAVING sum(cell::BIGINT) > 0),
latest AS (SELECT file_name, line_no, arg_max(line, (arrived_at, line_id)) AS line FROM text_lines GROUP BY ALL),
tokens AS (SELECT file_name, nfc_normalize(upper(unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')))) AS name FROM latest),
total AS (SELECT name, sum(births) AS births FROM w GROUP BY name)
SELECT file_name, year, sum(w.births / total.births) AS people FROM tokens JOIN total USING (name) JOIN w USING (name) GROUP BY ALL
"""
