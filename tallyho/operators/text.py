"""Operators for lines of text files: tokenizing and counting tokens or their initials."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.functions import text as T


def tokenize(
    lines: DataFrame, column: str = "line", keep: Sequence[str] = (), positions: bool = False, partitions: int | None = None
) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, [``position`` (1-based)], ``token``.

    Lines are tokenized where they are read. ``partitions`` spreads them first, which pays for
    input in a few large files or row groups only.
    """
    selected = lines.select(*keep, column)
    spread = selected.repartition(partitions) if partitions else selected
    arr = T.tokens(F.col(column))
    if positions:
        return spread.select(*keep, F.posexplode(arr).alias("position", "token")).withColumn(
            "position", (F.col("position") + 1).cast("int")
        )
    return spread.select(*keep, F.explode(arr).alias("token"))


def with_initial(tokens: DataFrame, column: str = "token") -> DataFrame:
    """Replace each token by its first code point, in column ``initial``."""
    return tokens.withColumn("initial", T.first_char(F.col(column))).drop(column)


def first_char(df: DataFrame, column: str = "token") -> DataFrame:
    """Replace ``column`` by its first code point, keeping the column's name."""
    return df.withColumn(column, T.first_char(F.col(column)))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "total") -> DataFrame:
    """Row count per key; partial counts are combined map-side, so a hot key (one file
    holding a tenth of all rows, one initial holding a third) costs one row per task in
    the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def latest_delivery(lines: DataFrame, column: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Keep, per ``(file_name, line_no)``, only ``column`` and ``line_id`` of the latest delivery.

    Ties on ``arrived_at`` go to the largest ``line_id``. Done with ``max_by`` over a group
    rather than a window, so rows are combined map-side and a large file is not sorted in
    one task. ``keep`` names columns that follow from file and line number; lines already
    partitioned by them need no further exchange.
    """
    best = F.max_by(F.struct(column, "line_id"), F.struct("arrived_at", "line_id"))
    return lines.groupBy("file_name", "line_no", *keep).agg(best.alias("b")).select("file_name", "line_no", *keep, "b.*")
