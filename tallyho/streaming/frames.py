"""Frames assembled from a stream of received image rows.

Rows are joined with the static table of requests (only valid requests, only usable rows)
and grouped by ``work_id`` into a stateful operator. Its state per request is the rows
received so far (within a micro-batch the earliest receipt of a row wins, across batches the
first one seen); when the last missing row arrives the frame is emitted once and the state
shrinks to a marker, so later copies of its rows emit nothing. State is kept in Spark's
state store and checkpointed with the stream, so a restart neither loses rows of incomplete
frames nor emits a frame twice. A request's state is at most one frame.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyho.operators import frames as fr

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("work_id", T.LongType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.IntegerType())),
    ]
)
STATE_SCHEMA = T.StructType(
    [
        T.StructField("ys", T.ArrayType(T.IntegerType())),
        T.StructField("rows", T.ArrayType(T.ArrayType(T.IntegerType()))),
        T.StructField("done", T.BooleanType()),
    ]
)


def _collect_rows(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    ys, rows, done = state.get if state.exists else ([], [], False)
    if done:
        for _ in batches:
            pass
        return
    have = {int(y): list(r) for y, r in zip(ys or [], rows or [])}
    width = height = None
    for pdf in batches:
        width, height = int(pdf["req_width"].iloc[0]), int(pdf["req_height"].iloc[0])
        pdf = pdf.sort_values("received_at", kind="stable")
        for y, px in zip(pdf["y"], pdf["pixels"]):
            have.setdefault(int(y), [int(v) for v in px])
    if height is not None and len(have) == height:
        state.update(([], [], True))
        pixels = [v for y in range(height) for v in have[y]]
        yield pd.DataFrame({"work_id": [key[0]], "width": [width], "height": [height], "pixels": [pixels]})
    else:
        order = sorted(have)
        state.update((order, [have[y] for y in order], False))


def frames_from_stream(scanlines: DataFrame, requests: DataFrame) -> DataFrame:
    """Streaming frames: each complete frame once, as soon as its last row has arrived."""
    rows = fr.usable_rows(scanlines, requests).filter(F.col("usable"))
    rows = rows.select("work_id", "y", "pixels", "received_at", "req_width", "req_height")
    return rows.groupBy("work_id").applyInPandasWithState(
        _collect_rows, FRAME_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
