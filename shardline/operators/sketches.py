"""Bounded-memory estimates: distinct counts and heavy hitters.

- Distinct counts use Spark's HyperLogLog sketch aggregate; sketches merge in
  the partial aggregation, so memory per task is the sketch size.
- Heavy hitters use Misra-Gries summaries of k counters built per partition
  and added together; a count is underestimated by at most N / (k + 1).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct(long: DataFrame, group: str, value: str, lg_config_k: int = 14) -> DataFrame:
    """group, estimate: HyperLogLog estimate of distinct non-null values per group."""
    return (long.where(F.col(value).isNotNull()).groupBy(group)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_config_k)).alias("estimate")))


def _misra_gries(batches, k: int, key: str):
    counts = pd.Series(dtype="int64")
    n = 0
    for rb in batches:
        col = rb.column(0).drop_null().to_numpy(zero_copy_only=False)
        n += len(col)
        if len(col) == 0:
            continue
        vc = pd.Series(col).value_counts()
        counts = vc if counts.empty else counts.add(vc, fill_value=0).astype("int64")
        if len(counts) > k:
            cut = np.partition(counts.to_numpy(), len(counts) - k - 1)[len(counts) - k - 1]
            counts = counts[counts > cut] - cut
    ids = counts.index.to_numpy(dtype=np.int64) if len(counts) else np.zeros(0, dtype=np.int64)
    vals = counts.to_numpy(dtype=np.int64) if len(counts) else np.zeros(0, dtype=np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(ids, 0), type=pa.int64()), pa.array(np.append(vals, 0), type=pa.int64()),
         pa.array(np.append(np.zeros(len(ids), dtype=np.int64), n), type=pa.int64()),
         pa.array(np.append(np.zeros(len(ids), dtype=bool), True))],
        [key, "count", "rows", "is_total"])


def heavy_hitters(values: DataFrame, key: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """key, estimate: every value with at least ``support`` of the rows; estimates within ``error``.

    k = ceil(2 / error) counters per partition bound the total undercount by
    N / (k + 1) <= error / 2 * N, so reporting estimates at or above
    (support - error / 2) * N keeps every true heavy hitter and nothing under
    support - error.
    """
    k = math.ceil(2.0 / error)
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField("count", T.LongType()),
                           T.StructField("rows", T.LongType()), T.StructField("is_total", T.BooleanType())])
    summ = values.select(F.col(key).cast("bigint")).mapInArrow(lambda it: _misra_gries(it, k, key), schema)
    total = summ.where("is_total").agg(F.sum("rows").alias("_N"))
    est = summ.where(~F.col("is_total")).groupBy(key).agg(F.sum("count").alias("estimate"))
    return (est.crossJoin(F.broadcast(total))
            .where(F.col("estimate") >= (F.lit(support) - F.lit(error / 2)) * F.col("_N"))
            .select(key, F.col("estimate").cast("bigint")))
