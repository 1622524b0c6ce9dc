"""Joins that stay balanced when one key holds a large share of the rows.

Hot keys are found with bounded heavy-hitter summaries (at most about
2 / share keys). Rows of the large side with
a hot key are spread over ``salts`` sub-keys by a hash of a row id; the small
side's rows for those keys are copied once per sub-key. Every large-side row
still meets exactly one copy, so inner, left, semi and anti joins keep their
meaning, and no task receives more than 1 / salts of a hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.operators.sketches import heavy_hitters


def hot_keys(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of the rows (a table of at most about 2 / share rows)."""
    return heavy_hitters(df.select(key), key, support=share, error=share / 2).select(key)


def salted_join(big: DataFrame, small: DataFrame, key: str, row_id: str, how: str = "inner",
                salts: int | None = None, share: float = 0.01) -> DataFrame:
    """``big.join(small, key, how)`` with the hot keys of ``big`` split across ``salts`` tasks.

    By default a hot key is spread over as many tasks as a shuffle has. The hot keys are
    looked up once and become literals, so both sides are sure to salt the same ones.
    """
    hot = [r[0] for r in hot_keys(big, key, share).distinct().collect() if r[0] is not None]
    if not hot:
        return big.join(small, key, how)
    salts = salts or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = F.col(key).isin(hot)
    spread = F.when(is_hot, F.pmod(F.xxhash64(row_id), F.lit(salts))).otherwise(F.lit(0)).cast("int")
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return big.withColumn("_salt", spread).join(small.withColumn("_salt", F.explode(copies)), [key, "_salt"], how).drop("_salt")
