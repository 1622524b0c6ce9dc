"""Jobs that look closer at a saved model: more metrics, calibration, input importance and recommendations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.operators import evaluation, rankings, scoring
from shardline.operators.model import bag_name
from shardline.plans import common
from shardline.plans.scoring_jobs import network, require_sound_checkpoint, scored_splits
from shardline.schema import DEFAULT_ROLES as R
from shardline.schema import DEFAULT_SETTINGS as S
from shardline.session import work_folder
from shardline.sources.tables import read_table


def written(rows: DataFrame, name: str, out: str | None) -> DataFrame:
    """Write a result to a new folder and read it back."""
    path = out or work_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def evaluate_with_metrics(spark: SparkSession, folder: str, out: str | None = None,
                          registered: Mapping[str, evaluation.Metric] = evaluation.RANKING_METRICS) -> DataFrame:
    """Validation and test by metrics that the caller registers; by default two that judge the whole ranking too."""
    ranked = scored_splits(spark, folder, names=S.split_names[1:], output="ranks")
    return written(evaluation.evaluate_metrics(ranked, common.items(spark, folder), registered, S), "registered-metrics", out)


def calibration_by_split(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Expected calibration error per split; the bins behind it are written as a table."""
    bins = evaluation.calibration_bins(scored_splits(spark, folder), common.items(spark, folder))
    return evaluation.calibration(written(bins, "calibration-bins", out), S)


def input_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Loss and accuracy on the test split with each of the 20 inputs blanked in turn."""
    means = common.train(spark, folder, columns=()).agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in R.numerics]).first()
    test = common.valid_split(spark, folder).where(F.col("split") == S.split_names[2])
    scored = scoring.score(evaluation.blank_each_input(test, means.asDict(), R), network(spark, folder), "scores", R, S)
    return evaluation.input_importance(scored, common.items(spark, folder), R)


def recommend_merchants(spark: SparkSession, folder: str, k: int = 5, out: str | None = None) -> DataFrame:
    """The ``k`` active merchants that the saved network rates highest for every valid example, written as a table."""
    items = read_table(spark, folder, "merchant_index")
    require_sound_checkpoint(spark, folder, items.count())
    active = read_table(spark, folder, "merchants").where(F.col("status") == "active")
    candidates = items.join(active, "merchant_id", "left_semi").select(F.col("merchant_idx").alias("item"), "merchant_id").distinct()
    allowed = [r.item for r in candidates.select("item").collect()]  # at most one per output of the network, which is broadcast too
    best = scoring.recommend(common.valid(spark, folder), network(spark, folder), allowed, k, R, S)
    return written(best.join(candidates, "item").select("idx", "rank", "item", "merchant_id", "probability"), "recommendations", out)


def compare_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the saved network is worth running: its accuracy on the test split beside that of three simple rules."""
    rows = common.valid_split(spark, folder)
    test = rows.where(F.col("split") == S.split_names[2])
    return rankings.compare_rankings(rows.where(F.col("split") == S.split_names[0]), test, scored_splits(spark, folder, names=S.split_names[2:], output="ranks"),
                                     common.items(spark, folder), R.categoricals[0], R.item_set)


def similar_merchants(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every merchant in the dictionary, the ``k`` that the saved network treats as most alike."""
    items = read_table(spark, folder, "merchant_index").select("merchant_idx", "merchant_id")
    best = rankings.most_similar(read_table(spark, folder, "checkpoint"), bag_name(R.item_set), common.items(spark, folder), k)
    other = items.select(F.col("merchant_idx").alias("similar_item"), F.col("merchant_id").alias("similar_merchant_id"))
    return (best.join(items.withColumnRenamed("merchant_idx", "item"), "item").join(other, "similar_item")
            .select("item", "rank", "similar_item", "merchant_id", "similar_merchant_id", "similarity"))
