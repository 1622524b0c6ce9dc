"""Repeatable train / validation / test assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.functions.hashing import split_of, tagged_hash
from shardline.schema import DEFAULT_SETTINGS, Settings


def with_split(df: DataFrame, id_col: str = "idx", settings: Settings = DEFAULT_SETTINGS,
               method: str = "hash", hash_col: str | None = None) -> DataFrame:
    """Add a ``split`` column (and the hash, if ``hash_col`` is named).

    ``method="hash"`` cuts u = tagged_hash('split', seed, id) / 2^32 at the
    cumulative weights, so the result depends on neither partitioning nor row
    order. ``method="random"`` keeps Spark's ``randomSplit`` behaviour, which is
    only repeatable for a fixed input partitioning.
    """
    if method == "hash":
        h = tagged_hash("split", settings.split_seed, id_col)
        out = df.withColumn("split", split_of(h, settings.split_names, settings.split_weights))
        if hash_col:
            out = out.withColumn(hash_col, h)
        return out
    if method == "random":
        parts = df.randomSplit(list(settings.split_weights), settings.split_seed)
        tagged = [p.withColumn("split", F.lit(n)) for p, n in zip(parts, settings.split_names)]
        out = tagged[0]
        for p in tagged[1:]:
            out = out.unionByName(p)
        return out
    raise ValueError(f"unknown split method: {method}")


def split_examples(valid: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """idx, hash, split for every valid example."""
    return with_split(valid.select("idx"), "idx", settings, hash_col="hash").select("idx", "hash", "split")
