"""Embedding lookups as joins against the checkpoint table.

These serve tables too large to broadcast as a whole model: the lookup side is
the parameter table (bounded by the vocabularies), and adaptive execution
broadcasts it when its measured size allows, or sort-merge joins it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.functions.arrays import pad_item_set
from shardline.operators.model import bag_name, emb_name
from shardline.operators.stats import categorical_values
from shardline.schema import DEFAULT_ROLES, DEFAULT_SETTINGS, Roles, Settings


def _last_rows(checkpoint: DataFrame) -> DataFrame:
    return checkpoint.groupBy("tensor").agg(F.max("row").alias("last_row"),
                                             F.max_by("values", "row").alias("last_values"))


def embed_categoricals(df: DataFrame, checkpoint: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """idx, feature, vector: each categorical index replaced by its row; null or missing ids use the last row."""
    long = categorical_values(df, roles, keep=(roles.index,)).withColumn("tensor", F.concat(F.lit("embedding."), "feature"))
    ck = checkpoint.select("tensor", F.col("row").cast("bigint").alias("value"), "values")
    last = _last_rows(checkpoint.where(F.col("tensor").startswith("embedding.")))
    return (long.join(ck, ["tensor", "value"], "left").join(F.broadcast(last), "tensor", "left")
            .select(roles.index, "feature", "position", F.coalesce("values", "last_values").alias("vector")))


def item_set_rows(df: DataFrame, checkpoint: DataFrame, m: int, roles: Roles = DEFAULT_ROLES,
                  settings: Settings = DEFAULT_SETTINGS, mask_padding: bool = False) -> DataFrame:
    """idx, pos, vector: the set-table row of every padded id; ids outside 0..M use row M.

    Half of all padded ids or more are M, so these get its row from a one-row
    broadcast; only real ids are joined by key.
    """
    padded = df.select(roles.index, F.posexplode(pad_item_set(F.col(roles.item_set), m, settings.set_truncate,
                                                             settings.set_length)).alias("pos", "item"))
    real = F.col("item").between(0, m - 1)
    table = checkpoint.where(F.col("tensor") == bag_name(roles.item_set)).select(
        F.col("row").cast("bigint").alias("item"), F.col("values").cast("array<double>").alias("vector"))
    found = padded.where(real).join(table, "item", "left").select(roles.index, "pos", "vector")
    if mask_padding:
        return found
    padding = table.where(F.col("item") == m).select("vector")
    return found.unionByName(padded.where(~real).select(roles.index, "pos").crossJoin(F.broadcast(padding)))


def embed_item_set(df: DataFrame, checkpoint: DataFrame, m: int, roles: Roles = DEFAULT_ROLES,
                   settings: Settings = DEFAULT_SETTINGS, mask_padding: bool = False) -> DataFrame:
    """idx, vector: the sum of the set-table rows of the padded ids, padding rows included.

    Each example contributes exactly ``set_length`` looked-up rows, so the
    per-example group that folds them is bounded.
    """
    width = roles.item_set_widths[0]
    zero = F.array_repeat(F.lit(0.0).cast("double"), width)
    vec = (item_set_rows(df, checkpoint, m, roles, settings, mask_padding)
           .groupBy(roles.index).agg(F.collect_list("vector").alias("vs"))
           .select(roles.index, F.aggregate("vs", zero, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b)).alias("vector")))
    if mask_padding:
        vec = df.select(roles.index).join(vec, roles.index, "left").select(
            roles.index, F.coalesce("vector", zero).alias("vector"))
    return vec


def concat_features(df: DataFrame, checkpoint: DataFrame, m: int, roles: Roles = DEFAULT_ROLES,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """idx, features: categorical vectors in declared order, the pooled set vector, then the numerics."""
    cats = (embed_categoricals(df, checkpoint, roles)
            .groupBy(roles.index).agg(F.sort_array(F.collect_list(F.struct("position", "vector"))).alias("cv"))
            .select(roles.index, F.flatten(F.col("cv.vector")).cast("array<double>").alias("cat_vec")))
    sets = embed_item_set(df, checkpoint, m, roles, settings)
    nums = df.select(roles.index, F.array(*[F.col(c).cast("double") for c in roles.numerics]).alias("num"))
    return (nums.join(cats, roles.index).join(sets, roles.index)
            .select(roles.index, F.concat("cat_vec", "vector", "num").alias("features")))
