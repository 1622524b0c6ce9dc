"""Approximate statistics for tables too large to count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.operators import sketches, stats
from shardline.plans import common
from shardline.schema import DEFAULT_ROLES as R
from shardline.sources.examples import numerics_present, select_roles
from shardline.operators.splitting import with_split
from shardline.sources.tables import read_table


def approx_feature_spec(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog vocabulary size per categorical on the train split.

    Repeated rows cannot change a distinct count, so the exact de-duplication
    of the example table is skipped: the job is one scan with mergeable sketches.
    """
    ex = select_roles(common.examples(spark, folder), R).where(numerics_present(R))
    train = with_split(ex, R.index).where(F.col("split") == "train")
    est = sketches.approx_distinct(stats.categorical_values(train, R), "feature", "value")
    spec = spark.createDataFrame([(c, i) for i, c in enumerate(R.categoricals)], "feature string, position int")
    return (F.broadcast(spec).join(est, "feature", "left")
            .select("feature", "position", (F.coalesce("estimate", F.lit(0)) + 1).cast("double").alias("vocabulary_size_estimate")))


def approx_item_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each train item. Listing the items takes the same shuffle as counting them, so nothing is estimated."""
    counted = stats.item_frequency(common.train(spark, folder, columns=(R.item_set,)), R)
    return counted.select("item", F.col("n").alias("n_estimate"))


def approx_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants with at least 1% of distinct applications, counted with Misra-Gries summaries."""
    apps = read_table(spark, folder, "applications").select("application_id", "merchant_id").distinct()
    return sketches.heavy_hitters(apps.select("merchant_id"), "merchant_id", 0.01, 0.001).withColumnRenamed(
        "estimate", "applications_estimate")
