"""Reproducible random draws from a hash of (seed, field, row key).

A draw depends only on its inputs, never on partitioning or row order, so
generated tables are identical at any cluster size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def _key_cols(key) -> list[Column]:
    if isinstance(key, (list, tuple)):
        return [F.col(k) if isinstance(k, str) else k for k in key]
    return [F.col(key) if isinstance(key, str) else key]


def _hash(seed: int, field: str, key) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(field), *_key_cols(key))


def draw_unit(seed: int, field: str, key) -> Column:
    """Uniform double in [0, 1)."""
    return _hash(seed, field, key).bitwiseAND(F.lit(_MASK53)).cast("double") / float(1 << 53)


def draw_int(seed: int, field: str, key, low: int, high: int) -> Column:
    """Uniform whole number in [low, high], both ends included."""
    span = high - low + 1
    return (F.pmod(_hash(seed, field, key), F.lit(span)) + F.lit(low)).cast("long")


def draw_uniform(seed: int, field: str, key, low: float, high: float) -> Column:
    """Uniform double in [low, high)."""
    return F.lit(low) + draw_unit(seed, field, key) * F.lit(high - low)


def draw_bool(seed: int, field: str, key, p: float) -> Column:
    """True with probability p."""
    return draw_unit(seed, field, key) < F.lit(p)


def draw_choice(seed: int, field: str, key, values: Sequence) -> Column:
    """One of ``values``, uniformly."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, draw_int(seed, field, key, 1, len(values)).cast("int"))
