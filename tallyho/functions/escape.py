"""Escape-time iteration counts, vectorized over Arrow batches.

For each point c = (cx, cy): from z = 0 and n = 0, while |z|^2 < 4 and n < cap, step
z <- z^2 + c as ``t = zx*zx - zy*zy + cx; zy = 2.0*zx*zy + cy; zx = t`` and add 1 to n.
NumPy evaluates each operation separately in IEEE doubles, in the order written, so no
fused multiply-add changes a result.

SQL cannot leave a loop early, which makes a pure SQL version of this cost ``cap`` steps
per pixel. Here all points of a batch step together; points that stop are frozen with a
mask and dropped from the arrays every few steps, so the work is the sum of the counts.

Points inside the main cardioid or the period-2 bulb never escape (their orbits are
attracted to a fixed point or a 2-cycle), so they reach the cap whatever it is; they are
recognised by the classic closed-form tests, shrunk by a safety margin so that points near
the boundary, where convergence is slow, still run the loop. In typical views such points
carry most of the iterations.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS_BETWEEN_COMPACTION = 8
INTERIOR_MARGIN = 0.999  # shrink factor of the cardioid and bulb tests


def in_main_bulbs(cx: np.ndarray, cy: np.ndarray) -> np.ndarray:
    """True for points well inside the main cardioid or the period-2 bulb."""
    with np.errstate(over="ignore", invalid="ignore"):
        xs = cx - 0.25
        y2 = cy * cy
        q = xs * xs + y2
        cardioid = q * (q + xs) < 0.25 * y2 * INTERIOR_MARGIN
        bulb = (cx + 1.0) * (cx + 1.0) + y2 < 0.0625 * INTERIOR_MARGIN
    return cardioid | bulb


WORKING_SET = 65_536  # points stepped together; refilled from the queue as points stop


def escape_counts(cx: np.ndarray, cy: np.ndarray, cap: np.ndarray, working_set: int = WORKING_SET) -> np.ndarray:
    """Iteration count of every point, as int32.

    Points are stepped together in a working set of about ``working_set`` points; whenever
    half of it has stopped, it is refilled from the points still waiting, so the slow tail
    of long orbits is stepped alongside new points instead of alone. Each step runs in place
    in the order ``zy = (2.0*zx)*zy + cy`` then ``zx = (zx*zx - zy*zy) + cx`` with the
    squares of the old values, which is the scalar loop's arithmetic exactly.
    """
    cx = np.asarray(cx, dtype=np.float64)
    cy = np.asarray(cy, dtype=np.float64)
    cap = np.asarray(cap, dtype=np.int32)
    out = np.zeros(len(cx), dtype=np.int32)
    inside = in_main_bulbs(cx, cy) & (cap >= 1)
    out[inside] = cap[inside]
    queue = np.flatnonzero(~inside)
    taken = 0
    pos = np.empty(0, dtype=np.int64)
    acx, acy, zx, zy = (np.empty(0) for _ in range(4))
    acap = np.empty(0, dtype=np.int32)
    n = np.empty(0, dtype=np.int32)
    with np.errstate(over="ignore", invalid="ignore"):
        while True:
            if pos.size <= working_set // 2 and taken < queue.size:
                new = queue[taken : taken + working_set - pos.size]
                taken += new.size
                zeros = np.zeros(new.size)
                pos = np.concatenate([pos, new])
                acx, acy = np.concatenate([acx, cx[new]]), np.concatenate([acy, cy[new]])
                acap = np.concatenate([acap, cap[new]])
                zx, zy = np.concatenate([zx, zeros]), np.concatenate([zy, zeros])
                n = np.concatenate([n, np.zeros(new.size, dtype=np.int32)])
            if pos.size == 0:
                return out
            size = pos.size
            live = np.ones(size, dtype=bool)
            zx2, zy2, tmp = np.empty(size), np.empty(size), np.empty(size)
            ok = np.empty(size, dtype=bool)
            for _ in range(STEPS_BETWEEN_COMPACTION):
                np.multiply(zx, zx, out=zx2)
                np.multiply(zy, zy, out=zy2)
                np.add(zx2, zy2, out=tmp)
                np.less(tmp, 4.0, out=ok)
                live &= ok
                np.less(n, acap, out=ok)
                live &= ok
                n += live
                np.multiply(zx, 2.0, out=tmp)
                np.multiply(tmp, zy, out=zy)
                np.add(zy, acy, out=zy)
                np.subtract(zx2, zy2, out=zx)
                np.add(zx, acx, out=zx)
            if not live.all():
                dead = ~live
                out[pos[dead]] = n[dead]
                pos, acx, acy, acap, zx, zy, n = pos[live], acx[live], acy[live], acap[live], zx[live], zy[live], n[live]


def plane_axis(index: np.ndarray, size: np.ndarray, zoom: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """``(index - size/2.0) * 4.0 / (size * zoom) + offset`` in IEEE doubles, in this order
    (the same operations as the Spark column expression, hence the same points)."""
    size = size.astype(np.float64)
    return (index.astype(np.float64) - size / 2.0) * 4.0 / (size * zoom) + offset


PIXELS_PER_CHUNK = 1_000_000  # pixels whose coordinates are built at once


def scanline_chunks(rows: pd.DataFrame):
    """Iteration counts of whole image rows, chunk by chunk: yields ``(start, stop, counts)``
    where ``counts`` holds one int32 array of length ``width`` for each of rows
    ``start … stop-1``.

    ``rows`` has ``y, width, height, max_iterations, zoom, offset_x, offset_y``. A chunk
    covers about ``PIXELS_PER_CHUNK`` pixels (at least one row), which bounds memory however
    wide the images are.
    """
    widths = rows["width"].to_numpy(dtype=np.int64)
    start = 0
    while start < len(rows):
        stop = start + 1
        budget = widths[start]
        while stop < len(rows) and budget + widths[stop] <= PIXELS_PER_CHUNK:
            budget += widths[stop]
            stop += 1
        part = rows.iloc[start:stop]
        w = widths[start:stop]

        def reps(col):
            return np.repeat(part[col].to_numpy(), w)

        x = np.concatenate([np.arange(n) for n in w]) if len(w) > 1 else np.arange(w[0])
        cx = plane_axis(x, reps("width"), reps("zoom"), reps("offset_x"))
        cy = plane_axis(reps("y"), reps("height"), reps("zoom"), reps("offset_y"))
        counts = escape_counts(cx, cy, reps("max_iterations"))
        yield start, stop, np.split(counts, np.cumsum(w)[:-1])
        start = stop


def scanline_counts(rows: pd.DataFrame) -> list[np.ndarray]:
    """Iteration counts of whole image rows: one int32 array of length ``width`` per row."""
    return [counts for _, _, chunk in scanline_chunks(rows) for counts in chunk]


VIEW_PARAMETERS = ["zoom", "offset_x", "offset_y"]


def grey_levels(counts: np.ndarray, cap: int) -> np.ndarray:
    """0 where the count reached the cap, else ``255 - floor(n * 255 / cap)``; exact for
    the non-negative counts the escape loop produces."""
    n = counts.astype(np.int64)
    return np.where(n == cap, 0, 255 - (n * 255) // cap).astype(np.int32)


def render_rows(batches, grey: bool = False):
    """``mapInPandas`` body: image rows in; the same rows, without the view parameters
    (zoom and offsets), with their ``pixels`` out (iteration counts, or grey levels when
    ``grey``). Other columns pass through. One output batch per chunk of pixels, so output
    batches stay small for wide images."""
    for pdf in batches:
        if len(pdf) == 0:
            continue
        kept = pdf.drop(columns=VIEW_PARAMETERS)
        caps = pdf["max_iterations"].to_numpy()
        for start, stop, counts in scanline_chunks(pdf):
            out = kept.iloc[start:stop].copy()
            out["pixels"] = [grey_levels(c, int(k)) for c, k in zip(counts, caps[start:stop])] if grey else counts
            yield out


def render_grey_rows(batches):
    """``render_rows`` emitting grey levels."""
    return render_rows(batches, grey=True)


def tally_rows(batches):
    """``mapInPandas`` body: image rows in; per image row and iteration count that occurs in
    it, the number of pixels: ``work_id, max_iterations, iterations, pixels``."""
    for pdf in batches:
        if len(pdf) == 0:
            continue
        for start, stop, counts in scanline_chunks(pdf):
            found = [np.unique(c, return_counts=True) for c in counts]
            out = pdf.iloc[start:stop][["work_id", "max_iterations"]]
            out = out.loc[out.index.repeat([len(n) for n, _ in found])]
            yield out.assign(iterations=np.concatenate([n for n, _ in found]), pixels=np.concatenate([times for _, times in found]))


def count_wrong_pixels(batches):
    """``mapInPandas`` body: image rows with ``pixels`` from elsewhere in; ``work_id, y, worker,
    received_at`` and the number of values that differ from the right ones, or are null, out."""
    for pdf in batches:
        if len(pdf) == 0:
            continue
        for start, stop, counts in scanline_chunks(pdf):
            part = pdf.iloc[start:stop]
            wrong = [int((np.asarray(p, dtype=np.float64) != c).sum()) for p, c in zip(part["pixels"], counts)]
            yield part[["work_id", "y", "worker", "received_at"]].assign(wrong_pixels=wrong)


@F.pandas_udf(T.IntegerType())
def escape_time_udf(cx: pd.Series, cy: pd.Series, cap: pd.Series) -> pd.Series:
    """Pandas UDF over ``(cx, cy, cap)`` columns; the cap may differ from row to row."""
    return pd.Series(escape_counts(cx.to_numpy(), cy.to_numpy(), cap.to_numpy()))
