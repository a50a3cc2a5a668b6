"""PNG encoding of 8-bit grey images (colour type 0), one image per row of a DataFrame.

The image rows are each prefixed with filter byte 0 and deflated with zlib; chunks carry
their CRC-32. This is the whole format a decoder needs for a grey image.
"""

from __future__ import annotations

import struct
import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)


def encode_grey_png(width: int, height: int, grey) -> bytes:
    """PNG bytes of a ``width x height`` grey image given row-major levels 0-255."""
    pixels = np.asarray(grey, dtype=np.uint8).reshape(height, width)
    raw = np.concatenate([np.zeros((height, 1), dtype=np.uint8), pixels], axis=1).tobytes()
    header = struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)
    return PNG_SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(raw, 6)) + _chunk(b"IEND", b"")


@F.pandas_udf(T.BinaryType())
def grey_png_udf(width: pd.Series, height: pd.Series, grey: pd.Series) -> pd.Series:
    return pd.Series([encode_grey_png(int(w), int(h), g) for w, h, g in zip(width, height, grey)])
