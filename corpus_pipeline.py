"""From raw documents to token digests: filter, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, folder)``, works on all that the stage before it kept and
returns a DataFrame, which :func:`run` writes and reads again. All but the last return the
columns of table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm import byte_bpe, lines, mixing, quality, simhash
from tallyho.llm.common import documents, stored
from tallyho.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return quality.good_documents(docs, quality.trusted_sample(read_table(spark, folder, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that an earlier document has."""
    return lines.drop_repeated_lines(docs).drop("n_lines", "n_dropped").withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that domains reach their target shares of tokens."""
    return mixing.mixed(docs, mixing.quality_domains(read_table(spark, folder, "labels")))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text and decode it again; returns digests of both."""
    return byte_bpe.token_digests(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("mixing to target weights", mix_domains),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to table ``documents`` in ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
