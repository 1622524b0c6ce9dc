"""Refresh the item dictionary without renumbering, and fit a saved network to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardline.operators.model import bag_name
from shardline.schema import DEFAULT_ROLES, Roles


def refresh_dictionary(old: DataFrame, top: DataFrame, m: int) -> DataFrame:
    """merchant_idx, merchant_id, is_new, frequent: the old items with their ids, then the new ones from ``m`` on.

    ``old`` has merchant_idx and merchant_id, ``top`` the most frequent merchants by rank
    (merchant_idx). Those that ``old`` lacks are new, in that order. Doing it again with the
    same ``top`` adds nothing.
    """
    top = top.select("merchant_id", F.col("merchant_idx").alias("rank"))
    kept = (old.select("merchant_idx", "merchant_id").join(top, "merchant_id", "left")
            .select("merchant_idx", "merchant_id", F.lit(False).alias("is_new"), F.col("rank").isNotNull().alias("frequent")))
    place = F.row_number().over(Window.orderBy("rank"))  # at most as many rows as the dictionary may gain
    new = (top.join(old.select("merchant_id"), "merchant_id", "left_anti")
           .select((F.lit(m - 1) + place).cast("bigint").alias("merchant_idx"), "merchant_id", F.lit(True).alias("is_new"), F.lit(True).alias("frequent")))
    return kept.unionByName(new)


def grow_network(checkpoint: DataFrame, m: int, n: int, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """The saved weights for ``n`` instead of ``m`` items; all values of the old items and of other tensors stay.

    The padding row of each item set moves from row m to row n. New items start as the average
    old item, in the item sets and in the last layer, so they get ordinary scores until trained.
    """
    bags = [bag_name(s) for s in roles.item_sets]
    is_padding = F.col("tensor").isin(bags) & (F.col("row") == m)
    moved = checkpoint.withColumn("row", F.when(is_padding, F.lit(n)).otherwise(F.col("row")).cast("int"))
    if n == m:
        return moved
    items = checkpoint.where((F.col("tensor").isin(bags) & (F.col("row") < m)) | (F.col("tensor") == "fc1.weight"))
    average = (items.select("tensor", F.posexplode("values").alias("at", "value")).groupBy("tensor", "at").agg(F.avg("value").alias("value"))
               .groupBy("tensor").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("mean")))  # one value per component
    facts = checkpoint.agg(F.count("row").alias("_rows"), *[F.max(c).alias(c) for c in checkpoint.columns if c not in ("tensor", "row", "values")])
    new = (average.crossJoin(F.broadcast(facts))  # one row
           .withColumn("values", F.col("mean.value").cast("array<float>"))
           .withColumn("row", F.explode(F.sequence(F.lit(m), F.lit(n - 1)))).select(*checkpoint.columns))
    mean_bias = F.aggregate("values", F.lit(0.0), lambda s, x: s + x) / F.size("values")
    longer = F.concat("values", F.array_repeat(mean_bias.cast("float"), n - m))
    return moved.withColumn("values", F.when(F.col("tensor") == "fc1.bias", longer).otherwise(F.col("values"))).unionByName(new)
