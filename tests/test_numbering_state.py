from pyspark.sql import functions as F

import pytest

from shardline.operators.metrics import ordinal_within, sampled_summary
from shardline.operators.model import CheckpointError
from shardline.plans import application_jobs
from shardline.session import read_text
from shardline.sources.tables import read_table
from shardline.streaming.runner import read_batches, write_batch


def test_a_million_rows_get_consecutive_numbers(spark):
    rows = spark.range(1_000_000, numPartitions=12).select((F.col("id") * 7919 % 1_000_003).alias("idx"), F.lit("a").alias("split"), F.lit("x" * 20).alias("more"))
    got = ordinal_within(rows, "split", "idx").agg(F.count_distinct("ordinal"), F.min("ordinal"), F.max("ordinal")).first()
    assert tuple(got) == (1_000_000, 0, 999_999)


def test_a_batch_that_runs_again_counts_once(spark, tmp_path):
    for rows in (3, 5):
        write_batch(spark.range(rows), f"{tmp_path}/t", 0)
    write_batch(spark.range(10, 12), f"{tmp_path}/t", 1)
    assert sorted(r.id for r in read_batches(spark, f"{tmp_path}/t").collect()) == [0, 1, 2, 3, 4, 10, 11]


def test_later_deliveries_are_merged_into_the_state(spark, sf001, tmp_path):
    events = read_table(spark, sf001, "loan_events")
    whole = {tuple(r) for r in application_jobs.merge_loan_events(spark, sf001).collect()}
    for part in (1, 0, 2):  # in any order, with repeats across deliveries
        events.where((F.col("event_id") % 3 == part) | (F.col("event_id") % 7 == 0)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/loan_events.parquet")
        merged = application_jobs.merge_loan_events(spark, f"{tmp_path}/in", root=f"{tmp_path}/state")
    assert {tuple(r) for r in merged.collect()} == whole and merged.count() == len(whole)


def test_epochs_without_a_sampled_step_stay(spark):
    log = spark.createDataFrame([("r", 0, 0, "train", 1.0, 0.5), ("r", 1, 7, "train", 2.0, 0.0)], "run_id string, epoch int, step int, split string, loss double, accuracy double")
    assert {(r.epoch, r.sampled_steps, r.loss) for r in sampled_summary(log).collect()} == {(0, 1, 1.0), (1, 0, None)}
