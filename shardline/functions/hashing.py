"""Portable pseudo-random numbers from row ids.

``tagged_hash(tag, seed, id)`` is the first 8 hex digits of the MD5 of the text
``"<tag>:<seed>:<id>"`` read as an unsigned 32-bit integer. It depends only on the
row id, never on partitioning or row order, so splits and shuffles repeat on any
cluster and can be recomputed in any SQL engine that has MD5.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296


def md5_uint32(text: Column) -> Column:
    """First 8 hex digits of md5(text) as a non-negative bigint."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def tagged_hash(tag: str, seed, id_col: Column | str) -> Column:
    idc = F.col(id_col) if isinstance(id_col, str) else id_col
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    return md5_uint32(F.concat_ws(":", F.lit(tag), seed_col.cast("string"), idc.cast("string")))


def split_cuts(weights: Sequence[float]) -> list[float]:
    """Cumulative, normalised cut points of the split weights (last one is 1)."""
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("split weights must be non-negative with a positive sum")
    cuts, acc = [], 0.0
    for w in weights:
        acc += w
        cuts.append(round(acc / total, 12))
    return cuts


def split_of(hash_col: Column, names: Sequence[str], weights: Sequence[float]) -> Column:
    """The split whose cumulative interval holds u = hash / 2^32."""
    u = hash_col.cast("double") / F.lit(float(TWO_32))
    cuts = split_cuts(weights)
    expr = F.lit(names[-1])
    for name, cut in reversed(list(zip(names[:-1], cuts[:-1]))):
        expr = F.when(u < F.lit(cut), F.lit(name)).otherwise(expr)
    return expr


def shuffle_key(epoch: Column | int, id_col: Column | str, key_range: int = 500000) -> Column:
    """floor(key_range * g / 2^32 + 1/2) with g = tagged_hash('shuffle', epoch, id), in integers."""
    g = tagged_hash("shuffle", epoch if isinstance(epoch, Column) else F.lit(epoch), id_col)
    return F.floor((g * F.lit(key_range) + F.lit(TWO_32 // 2)) / F.lit(TWO_32)).cast("bigint")
