"""Array column functions: padding, log-softmax and argmax, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_item_set(items: Column, unknown_id: int, truncate: int = 5, length: int = 10) -> Column:
    """First ``truncate`` ids (nulls become the unknown id), right-padded with it to ``length``.

    A null or empty set gives ``length`` unknown ids.
    """
    if truncate > length:
        raise ValueError("truncate must not exceed length")
    m = F.lit(unknown_id).cast("bigint")
    head = F.transform(F.slice(F.coalesce(items, F.array().cast("array<bigint>")), 1, truncate),
                       lambda x: F.coalesce(x.cast("bigint"), m))
    return F.slice(F.concat(head, F.array_repeat(m, length)), 1, length)


def log_softmax(z: Column) -> Column:
    """z - max(z) - ln(sum(exp(z - max(z)))), stable for large logits."""
    m = F.array_max(z)
    lse = F.log(F.aggregate(z, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x - m)))
    return F.transform(z, lambda x: x - m - lse)


def argmax(z: Column) -> Column:
    """0-based index of the largest value; the first wins a tie."""
    return (F.array_position(z, F.array_max(z)) - F.lit(1)).cast("bigint")
