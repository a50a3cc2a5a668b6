"""Mixing documents so that domains reach target shares of the tokens.

A classifier fitted on a labelled table gives each document a soft membership: the probability
of every domain. Each document then gets a rate, the number of times it should be used on
average. Rates are the nonnegative least-squares solution for which the expected tokens of
every domain meet its target, found by projected gradient steps from a rate of one.

Every step needs one sum for each domain over all documents. Rates follow from the steps'
few numbers, so documents carry no state between steps.
"""

from __future__ import annotations

import warnings

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import documents, stored, words
from tallyho.sources.tables import read_table

DOMAINS = ("low quality", "good", "toxic")
# Shares of all tokens, in the order of DOMAINS.
TARGET_SHARES = (0.01, 0.97, 0.02)
FEATURES = 1 << 13
# Most labelled documents the classifier is fitted on; they are picked by hash.
LABELLED_ROWS = 10_000
# Largest gap between a domain's expected and target tokens, as a part of its target.
TOLERANCE = 0.01
# Targets that no rates can meet are met as closely as possible: steps also end once the last
# SETTLED of them have moved no domain by more than MOVED of all tokens.
SETTLED = 5
MOVED = 1e-4
# A domain is only a trace where its tokens lie in documents that belong to it by less than this on
# average. Raising it would repeat a few of them without end and spoil the shares of the others.
TRACE = 0.02


def quality_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` (index in :data:`DOMAINS`) of a table of quality and toxic flags."""
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 1, 1).when(F.col("quality") == 0, 0)
    return labels.select("doc_id", domain.alias("domain")).filter("doc_id IS NOT NULL AND domain IS NOT NULL").dropDuplicates(["doc_id"])


def memberships(docs: DataFrame, labelled: DataFrame, domains: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``version`` (hash of the text), ``tokens`` (words) and ``shares`` of every row.

    ``shares`` holds the probability of each domain. ``labelled`` has ``id_col`` and ``domain``.
    Without labelled documents of two domains nothing can be learned: all rows then belong to
    the one domain seen, or equally to all.
    """
    picked = labelled.orderBy(F.xxhash64(id_col), id_col).limit(LABELLED_ROWS).select(F.col(id_col).alias("id"), "domain")
    counts = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = texts.join(F.broadcast(picked), "id").select("domain", words(F.col("text")).alias("words"))
    train = stored(counts.transform(known).select(F.col("domain").cast("double").alias("label"), "features"), "labelled")
    seen = sorted(int(r.label) for r in train.select("label").distinct().collect())
    rows = texts.select("id", F.xxhash64("text").alias("version"), words(F.col("text")).alias("words")).withColumn("tokens", F.size("words").cast("long"))
    if len(seen) < 2:
        fixed = [1.0 if [i] == seen else 0.0 if seen else 1 / domains for i in range(domains)]
        out = rows.withColumn("shares", F.array(*map(F.lit, fixed)))
    else:
        model = LogisticRegression(family="multinomial", regParam=0.01, maxIter=20).fit(train)
        found = vector_to_array("probability")
        shares = F.array(*(F.get(found, F.lit(i)) if i <= seen[-1] else F.lit(0.0) for i in range(domains)))
        out = model.transform(counts.transform(rows)).withColumn("shares", shares)
    return out.select(F.col("id").alias(id_col), "version", "tokens", "shares")


def _rate(shares: Column, steps: list[list[float]], ahead: bool = False) -> Column:
    """The rate after gradient ``steps``, each projected onto zero and above.

    With ``ahead``, the point at which the next step takes its gradient: past the latest rate
    by the momentum of the last change.
    """

    @F.arrow_udf("double")
    def follow(lists: pa.Array) -> pa.Array:
        x = lists.flatten().to_numpy().reshape(len(lists), -1)
        now = before = np.ones(len(x))
        point = now
        for i, move in enumerate(steps, 1):
            now, before = np.maximum(0.0, point - x @ np.array(move)), now
            point = now + (now - before) * (i / (i + 3))
        return pa.array(point if ahead else now)

    return follow(shares)


def fit_rates(members: DataFrame, targets: tuple[float, ...]) -> DataFrame:
    """Add ``rate`` to ``members (tokens, shares)``.

    Minimises the squared gaps between expected and target tokens of the domains by accelerated
    projected gradient steps. The gaps are weighted by the inverse of the domains' overlap, so
    that a step reaches the targets at once unless rates are cut off at zero. ``targets`` are
    shares of the present number of tokens. Steps end when all targets are met, or with a warning
    when no step comes nearer. The target of a domain found only as a trace (:data:`TRACE`) is left
    out, also with a warning. Each step reads ``members`` once; without any tokens all rates are 1.
    """
    k = len(targets)
    part = lambda i: F.get("shares", F.lit(i))
    products = [F.sum(F.col("tokens") * part(i) * part(j)) for i in range(k) for j in range(i + 1)]
    total, *found = members.agg(F.sum("tokens"), *products).first()
    if not total:
        return members.withColumn("rate", F.lit(1.0))
    goal = np.array(targets) / sum(targets) * total
    scale = np.maximum(goal, 1e-3 * total)
    gram = np.zeros((k, k))
    gram[np.tril_indices(k)] = found
    gram = gram + np.tril(gram, -1).T
    aimed = np.flatnonzero(gram.diagonal() >= TRACE * gram.sum(1))
    weights = np.zeros((k, k))
    weights[np.ix_(aimed, aimed)] = np.linalg.pinv(gram[np.ix_(aimed, aimed)], rcond=1e-9, hermitian=True)
    steps: list[list[float]] = []
    gaps: list[np.ndarray] = []
    while True:
        point = members.withColumn("point", _rate(F.col("shares"), steps, ahead=True))
        now = point.agg(*(F.sum(F.col("tokens") * F.col("point") * part(i)) for i in range(k))).first()
        gaps.append((np.array(now, float) - goal) / scale)
        met = np.abs(gaps[-1]) <= TOLERANCE
        settled = len(gaps) > SETTLED and (np.ptp(gaps[-SETTLED - 1 :], axis=0) * scale).max() <= MOVED * total
        if met[aimed].all() or settled:
            break
        steps.append((weights @ (gaps[-1] * scale)).tolist())
    if not met.all():
        warnings.warn(f"targets can't be met; expected tokens differ by these parts of them: {gaps[-1].round(3).tolist()}")
    return members.withColumn("rate", _rate(F.col("shares"), steps))


def mix(docs: DataFrame, labelled: DataFrame, targets: tuple[float, ...] = TARGET_SHARES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, version, tokens, shares, rate, copies`` for every row of ``docs``.

    ``copies`` (int) is the rate rounded up or down, decided by a hash of id and text so that
    its expectation is the rate and repeated runs agree.
    """
    members = stored(memberships(docs, labelled, len(targets), id_col, text_col), "memberships")
    chance = F.pmod(F.xxhash64(id_col, "version", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return fit_rates(members, targets).withColumn("copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))


def mixed(docs: DataFrame, labelled: DataFrame, targets: tuple[float, ...] = TARGET_SHARES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each row repeated as often as its copies say; rows with none are left out."""
    plan = mix(docs, labelled, targets, id_col, text_col).filter("copies <> 1")
    plan = plan.select(F.col(id_col).alias("_id"), F.col("version").alias("_version"), F.col("copies").alias("_copies")).distinct()
    same = docs[id_col].eqNullSafe(plan["_id"]) & (F.xxhash64(docs[text_col]) == plan["_version"])
    times = F.array_repeat(F.lit(1), F.coalesce("_copies", F.lit(1)))
    return docs.join(plan, same, "left").withColumn("_copy", F.explode(times)).drop("_id", "_version", "_copies", "_copy")


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens, domain shares, rate and copies of every document of table ``documents``."""
    out = mix(documents(spark, folder), quality_domains(read_table(spark, folder, "labels")))
    return out.drop("version")
