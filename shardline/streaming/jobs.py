"""Streaming ingestion, loan state, profiles, capture counts, step metrics and scoring.

Each ``start_*`` function processes the deliveries available in its source
folder(s) and returns; calling it again with the same checkpoint and state
folders resumes where it stopped. Each ``*_table`` function reads the current
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardline.operators import ingest, metrics, model, scoring
from shardline.operators.features import captured_ids
from shardline.operators.validation import application_reasons
from shardline.schema import DEFAULT_ROLES, DEFAULT_SETTINGS, Roles, Settings
from shardline.sources.examples import numerics_present, select_roles
from shardline.sources.tables import APPLICATIONS_SCHEMA, BORROWERS_SCHEMA, LOAN_EVENTS_SCHEMA, STEP_LOG_SCHEMA
from shardline.streaming.runner import read_batches, read_deliveries, run_available, write_batch


# ---- applications ---------------------------------------------------------

def start_ingest_applications(spark: SparkSession, source: str, merchants: DataFrame, borrowers: DataFrame,
                              out: str, checkpoint: str, late_after: str = "30 days") -> None:
    """Clean application deliveries into ``out/clean`` and ``out/quarantine``, one folder per batch.

    Repeats are dropped by application_id within a watermark on started_at.
    """
    stream = (read_deliveries(spark, source, APPLICATIONS_SCHEMA)
              .withWatermark("started_at", late_after)
              .dropDuplicatesWithinWatermark(["application_id"]))
    mkeys = merchants.select("merchant_id").distinct()
    ukeys = borrowers.select("user_id").distinct()

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read for its largest users first, so that the stream's state isn't gone through twice
        checked = application_reasons(batch, mkeys, ukeys).persist()  # written in two parts, but looked up once
        clean, bad = ingest.split_checked(checked)
        write_batch(clean, f"{out}/clean", batch_id)
        write_batch(bad, f"{out}/quarantine", batch_id)
        checked.unpersist()
        batch.unpersist()

    run_available(stream, apply, checkpoint)


def ingested_applications(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/clean").select(*ingest.CLEAN_APPLICATION_COLUMNS)


# ---- loan events and profiles ---------------------------------------------

def start_loan_state(spark: SparkSession, source: str, state: str, checkpoint: str) -> None:
    """Fold loan-event deliveries into partial states per application, one folder per batch.

    The stream drops repeats by event_id, however late they come; partial states add up.
    """
    stream = read_deliveries(spark, source, LOAN_EVENTS_SCHEMA).dropDuplicates(["event_id"])
    run_available(stream, lambda b, i: write_batch(ingest.fold_loan_events(b), state, i), checkpoint)


def loan_state_table(spark: SparkSession, state: str) -> DataFrame:
    return ingest.loan_state_view(ingest.merged_loan_state(read_batches(spark, state)))


def start_profiles(spark: SparkSession, source: str, state: str, checkpoint: str) -> None:
    """Fold deliveries of profile versions into the newest version per borrower and batch; repeats count once."""
    stream = (read_deliveries(spark, source, BORROWERS_SCHEMA).select("user_id", *ingest.PROFILE_COLUMNS)
              .dropDuplicates(["user_id", "updated_at"]))
    run_available(stream, lambda b, i: write_batch(ingest.fold_profiles(b), state, i), checkpoint)


def profile_table(spark: SparkSession, state: str) -> DataFrame:
    return ingest.profile_view(ingest.merged_profiles(read_batches(spark, state)))


# ---- capture counts -------------------------------------------------------

def start_capture_counts(spark: SparkSession, apps_source: str, events_source: str, state: str,
                         checkpoint: str) -> None:
    """Keep per application who started it and whether it was captured, from both delivery streams.

    The stream's state holds one row per application, whichever delivery comes first, so
    repeats change nothing; every batch writes the applications that changed.
    """
    apps = read_deliveries(spark, apps_source, APPLICATIONS_SCHEMA).select(
        "application_id", "user_id", F.lit(False).alias("captured"))
    events = captured_ids(read_deliveries(spark, events_source, LOAN_EVENTS_SCHEMA)).select(
        "application_id", F.lit(None).cast("bigint").alias("user_id"), F.lit(True).alias("captured"))
    known = apps.unionByName(events).groupBy("application_id").agg(F.max("user_id").alias("user_id"), F.max("captured").alias("captured"))
    run_available(known, lambda b, i: write_batch(b, state, i), checkpoint, "update")


def capture_counts_table(spark: SparkSession, state: str) -> DataFrame:
    """user_id, start_count, capture_count and capture_rate; captures of applications that haven't arrived wait."""
    known = read_batches(spark, state).groupBy("application_id").agg(F.max("user_id").alias("user_id"), F.max("captured").alias("captured"))
    return (known.where("user_id is not null").groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("start_count"), F.count_if("captured").alias("capture_count"))
            .withColumn("capture_rate", F.col("capture_count") / F.col("start_count")))


# ---- step metrics ---------------------------------------------------------

def start_step_metrics(spark: SparkSession, source: str, state: str, checkpoint: str) -> None:
    """Keep the latest row of every logged step; every batch writes the steps that changed."""
    latest = metrics.latest_log(read_deliveries(spark, source, STEP_LOG_SCHEMA))
    run_available(latest, lambda b, i: write_batch(b, state, i), checkpoint, "update")


def step_metrics_table(spark: SparkSession, state: str) -> DataFrame:
    """Per run, split and epoch: steps, mean loss and accuracy, and when the last one was logged."""
    return (metrics.latest_log(read_batches(spark, state).drop("batch")).groupBy("run_id", "split", "epoch")
            .agg(F.count(F.lit(1)).alias("steps"), F.avg("loss").alias("loss"), F.avg("accuracy").alias("accuracy"),
                 F.max("logged_at").alias("last_logged_at")))


# ---- scoring --------------------------------------------------------------

def start_score_examples(spark: SparkSession, source: str, schema: T.StructType, net: model.Network, out: str,
                         checkpoint: str, roles: Roles = DEFAULT_ROLES, settings: Settings = DEFAULT_SETTINGS) -> None:
    """Score example deliveries once per idx; rows with a missing numeric go to quarantine.

    Repeated deliveries are dropped by the stream's own de-duplication state on
    idx (kept in the checkpoint); each batch's scores land in their own folder.
    """
    stream = read_deliveries(spark, source, schema).dropDuplicates([roles.index])

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = select_roles(batch, roles).persist()
        write_batch(rows.where(~numerics_present(roles)), f"{out}/quarantine", batch_id)
        scores = scoring.score(rows.where(numerics_present(roles)), net, "scores", roles, settings)
        write_batch(scores.select("idx", "label", "prediction", "label_logp"), f"{out}/scores", batch_id)
        rows.unpersist()

    run_available(stream, apply, checkpoint)


def scored_examples(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/scores").select("idx", "label", "prediction", "label_logp")
