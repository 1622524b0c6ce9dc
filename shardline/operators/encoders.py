"""Category indexes and scaling ranges as saved tables, so that later data is encoded as the training data was."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.operators.features import LAST_FEATURES, RAW_FEATURES, feature_ranges, index_categories, scaled_value
from shardline.schema import DEFAULT_SETTINGS, Settings


def save_encoders(raw: DataFrame, values: DataFrame, path: str, settings: Settings = DEFAULT_SETTINGS) -> None:
    """Fit indexes on the categorical values and ranges on the raw features of the train users; write both under ``path``.

    ``raw`` and ``values`` have a row per user_id, with RAW_FEATURES and LAST_FEATURES. The
    tables are written to a new folder, one for each feature's categories.
    """
    index_categories(values, settings).write.partitionBy("feature").parquet(f"{path}/categories")
    feature_ranges(raw, settings).write.parquet(f"{path}/ranges")


def encode(spark: SparkSession, examples: DataFrame, path: str) -> DataFrame:
    """``examples`` with ``numerics`` and ``categoricals`` in place of their raw features and values.

    Numerics are scaled by the saved ranges and may leave [0, 1]; they are null where the value or
    its range is. Null values and values unknown to the saved indexes get the unknown index (0
    for a feature without any category). Every row is encoded by itself.
    """
    bounds = {r.feature: (r.lo, r.hi) for r in spark.read.parquet(f"{path}/ranges").collect()}  # one row per feature
    categories = spark.read.schema("value string, index bigint, unknown_index bigint, feature string").parquet(f"{path}/categories")
    unknown = {r.feature: r.unknown for r in categories.groupBy("feature").agg(F.max("unknown_index").alias("unknown")).collect()}

    def scaled(feature: str) -> Column:
        lo, hi = bounds.get(feature, (None, None))
        return scaled_value(F.col(feature).cast("double"), F.lit(lo).cast("double"), F.lit(hi).cast("double"))
    rest = [c for c in examples.columns if c not in (*RAW_FEATURES, *LAST_FEATURES)]
    coded = examples.select(*rest, *LAST_FEATURES, F.array(*[scaled(f) for f in RAW_FEATURES]).alias("numerics"))
    for f in LAST_FEATURES:
        known = categories.where(F.col("feature") == f).select(F.col("value").alias(f), F.col("index").alias(f"_{f}"))
        coded = coded.join(known, f, "left")  # the tables' sizes are known, so small ones are broadcast and large ones are not
    indexes = [F.coalesce(F.col(f"_{f}"), F.lit(unknown.get(f, 0))).cast("bigint") for f in LAST_FEATURES]
    return coded.select(*rest, "numerics", F.array(*indexes).alias("categoricals"))
