"""Low-level helpers shared by the hashing algorithms."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import shiftleft, shiftrightunsigned


def rotate_left(value: Column, bits: int) -> Column:
    """Rotate a 64-bit value left by ``bits``."""
    return shiftleft(value, bits % 64).bitwiseOR(shiftrightunsigned(value, -bits % 64))


def doubling_steps(window_size: int, target_size: int) -> Iterator[int]:
    """Yield shifts that grow a sliding window to ``target_size``, at most doubling it each step."""
    while window_size < target_size:
        step = min(window_size, target_size - window_size)
        yield step
        window_size += step
