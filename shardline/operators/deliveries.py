"""Statistics kept per delivery and merged, so that a new delivery is counted without reading earlier ones again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardline.session import path_exists

COUNTS = "feature string, value string, rows bigint, month date"


def value_counts(rows: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """month, feature, value, rows: how often every value of each column occurs. An array counts each of its elements.

    Nulls and empty arrays add a row with a null value and 0 rows, so every feature has a row in every month.
    """
    def pairs(f: str):
        pair = lambda x: F.struct(F.lit(f).alias("feature"), x.cast("string").alias("value"))
        if rows.schema[f].dataType.typeName() != "array":
            return F.array(pair(F.col(f)))
        return F.when(F.size(f) > 0, F.transform(f, pair)).otherwise(F.array(pair(F.lit(None))))
    return (rows.select("month", F.inline(F.concat(*[pairs(f) for f in features]))).groupBy("month", "feature", "value")
            .agg(F.count("value").alias("rows")))


def save_deliveries(counts: DataFrame, path: str) -> None:
    """Add the value counts of new months under ``path``, each in its own folder; earlier months aren't touched.

    A month that was saved before is an error, as its rows would count twice.
    """
    spark = counts.sparkSession
    months = [r.month for r in counts.select("month").distinct().collect()]  # one row per month
    known = [str(m) for m in months if path_exists(spark, f"{path}/month={m}")]
    if known:
        raise ValueError(f"these months were saved before: {sorted(known)}")
    counts.write.mode("append").partitionBy("month").parquet(path)


def saved_counts(spark: SparkSession, path: str) -> DataFrame:
    """The value counts of all saved deliveries, each with its month."""
    return spark.read.schema(COUNTS).parquet(path)


def merged_counts(saved: DataFrame) -> DataFrame:
    """feature, value, rows over all deliveries: what one pass over all their rows would count."""
    return saved.where("value is not null").groupBy("feature", "value").agg(F.sum("rows").alias("rows"))


def vocabulary_growth(saved: DataFrame) -> DataFrame:
    """feature, month, applications, new_values and vocabulary_size, which includes one unknown bucket.

    applications are the rows with a value; a value is new in the first month that has it.
    """
    first = saved.where("value is not null").groupBy("feature", "value").agg(F.min("month").alias("month"))
    new = first.groupBy("feature", "month").agg(F.count(F.lit(1)).alias("new_values"))
    months = saved.groupBy("feature", "month").agg(F.sum("rows").alias("applications"))
    so_far = Window.partitionBy("feature").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row per month
    return (months.join(new, ["feature", "month"], "left").withColumn("new_values", F.coalesce("new_values", F.lit(0)))
            .withColumn("vocabulary_size", F.sum("new_values").over(so_far) + 1)
            .select("feature", "month", "applications", "new_values", "vocabulary_size"))
