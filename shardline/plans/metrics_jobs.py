"""Jobs over a training step log: running loss, sampled summaries, best epochs, metric records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardline.operators import metrics
from shardline.session import work_folder
from shardline.sources.tables import read_table


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.latest_log(read_table(spark, folder, "step_log").distinct())


def running_loss(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.running_loss(_log(spark, folder))


def sampled_summary(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.sampled_summary(_log(spark, folder), 100)


def best_epoch(spark: SparkSession, folder: str) -> DataFrame:
    b = metrics.best_epoch(metrics.epoch_metrics(_log(spark, folder), "validation"))
    return b.select("run_id", "best_epoch", "best_accuracy", "last_epoch", "last_accuracy", "epochs")


def write_metrics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Best and last validation records per run, written as JSON records and read back."""
    recs = metrics.metric_records(metrics.best_epoch(metrics.epoch_metrics(_log(spark, folder), "validation")))
    target = out or work_folder(spark, "metric-records")
    recs.write.partitionBy("record").json(target)
    return spark.read.schema("run_id string, epoch int, loss double, accuracy double, record string").json(target).select(
        "run_id", "record", "epoch", "loss", "accuracy")
