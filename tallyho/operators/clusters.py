"""K-means from many starting points at once.

A single run of k-means can end in a poor grouping. Here many runs share their passes over the
data: a pass serves every run, so their number costs arithmetic but no reading.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = 48
ROUNDS = 25
# Least part of the error that a further round must save.
GAIN = 1e-3


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, by point, run and centre, of ``centres[run, centre]``; rounding noise is 0."""
    flat = centres.reshape(-1, centres.shape[-1])
    found = (x * x).sum(1)[:, None] - 2 * x @ flat.T + (flat * flat).sum(1)
    return np.where(found < 1e-12, 0.0, found).reshape(len(x), *centres.shape[:2])


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        if len(batch):
            point, weight = batch.column("point"), batch.column("weight")
            yield point.flatten().to_numpy().reshape(len(batch), -1), weight.to_numpy()


def _pick(points: DataFrame, weigh: Callable[[np.ndarray], np.ndarray], turn: int, runs: int) -> dict[int, list[float]]:
    """For each run, one random point; its chance is proportional to its weight times ``weigh``.

    Every point draws a waiting time that is shorter the likelier it is, and the first one wins.
    """

    def race(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([turn, TaskContext.get().partitionId()])
        for x, weight in _batches(batches):
            with np.errstate(divide="ignore"):
                waits = rng.exponential(size=(len(x), runs)) / (weigh(x) * weight[:, None])
            first = waits.argmin(0)
            yield pa.RecordBatch.from_pydict({"run": np.arange(runs, dtype=np.int32), "wait": waits.min(0), "point": list(x[first])})

    best = points.mapInArrow(race, "run int, wait double, point array<double>").filter(F.col("wait") < float("inf"))
    return {r.run: r.point for r in best.groupBy("run").agg(F.min_by("point", "wait").alias("point")).collect()}


def _step(points: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean of the points nearest to each centre, and every run's error before the move."""
    runs, k, d = centres.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, errors = np.zeros((runs, k, d + 1)), np.zeros(runs)
        for x, weight in _batches(batches):
            apart = _squares(x, centres)
            own = np.arange(k) == apart.argmin(2)[:, :, None]
            errors += weight @ apart.min(2)
            sums += np.einsum("nrk,nd->rkd", own, np.column_stack([x, np.ones(len(x))]) * weight[:, None], optimize=True)
        values = np.concatenate([sums.ravel(), errors])
        yield pa.RecordBatch.from_pydict({"at": np.arange(len(values), dtype=np.int32), "value": values})

    rows = points.mapInArrow(add, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(runs * k * (d + 1) + runs)
    for r in rows:
        total[r.at] = r.value
    sums = total[:-runs].reshape(runs, k, d + 1)
    held = sums[:, :, d:]
    return np.where(held > 0, sums[:, :, :d] / np.where(held > 0, held, 1), centres), total[-runs:]


def k_means(points: DataFrame, k: int, runs: int = RUNS) -> list[list[float]]:
    """Up to ``k`` distinct centres with a small sum of weighted squared distances to the nearest.

    ``points (point, weight)`` has arrays of one length without nulls and positive weights. It is
    read once for each centre and once for each round, so it should be a stored table. Each
    run starts from points drawn far from those it has; the best run's centres are returned. With
    no more than ``k`` distinct points these are the centres.
    """
    first = _pick(points, lambda x: np.ones((len(x), runs)), 0, runs)
    if not first:
        return []
    centres = np.array([[first[run]] for run in range(runs)])
    for turn in range(1, k):
        far = _pick(points, lambda x, c=centres: _squares(x, c).min(2), turn, runs)
        # A run without a point apart from its centres keeps them.
        centres = np.concatenate([centres, [[far.get(run, centres[run, 0].tolist())] for run in range(runs)]], 1)
    least = np.inf
    for _ in range(ROUNDS):
        moved, errors = _step(points, centres)
        best = centres[errors.argmin()]
        if errors.min() >= least * (1 - GAIN):
            break
        least, centres = errors.min(), moved
    return np.unique(best, axis=0).tolist()
