"""Streams over many small delivery files."""

import os

from pyspark.sql import functions as F

from shardline.sources.tables import APPLICATIONS_SCHEMA, BORROWERS_SCHEMA, LOAN_EVENTS_SCHEMA
from shardline.streaming import jobs


def deliver(spark, rows, schema, folder):
    """Each row in a file of its own."""
    for row in rows:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)


def batches(path):
    return [name for name in os.listdir(path) if name.startswith("batch=")]


def test_small_event_files_share_a_batch(spark, tmp_path):
    events = spark.range(4).select(  # made up for the test: one application is approved, captured twice and refunded
        F.col("id").alias("event_id"), F.lit(7).cast("bigint").alias("application_id"),
        F.element_at(F.array(*map(F.lit, ("approved", "captured", "captured", "refunded"))), F.col("id").cast("int") + 1).alias("event_type"),
        F.timestamp_seconds(F.col("id") + 1_700_000_000).alias("event_at"), F.timestamp_seconds(F.lit(1_700_000_100)).alias("ingested_at"),
        F.lit(5).cast("decimal(12,2)").alias("amount"), F.lit("USD").alias("currency")).collect()
    deliver(spark, events, LOAN_EVENTS_SCHEMA, f"{tmp_path}/source")
    jobs.start_loan_state(spark, f"{tmp_path}/source", f"{tmp_path}/state", f"{tmp_path}/checkpoint")
    assert len(batches(tmp_path / "state")) == 1
    found = jobs.loan_state_table(spark, f"{tmp_path}/state").collect()
    assert [(r.application_id, r.state, r.capture_count, int(r.captured_amount), int(r.refunded_amount), r.events) for r in found] == [
        (7, "refunded", 2, 10, 5, 4)]


def test_small_profile_files_share_a_batch(spark, tmp_path):
    versions = spark.range(3).select(  # made up for the test
        F.lit(7).cast("bigint").alias("user_id"), F.concat(F.lit(" V"), F.col("id"), F.lit("@Example.org")).alias("email"),
        F.lit("1990-01-01").cast("date").alias("date_of_birth"), F.timestamp_seconds(F.lit(1_600_000_000)).alias("account_created_at"),
        F.lit("Oslo").alias("billing_city"), F.lit("Oslo").alias("billing_region"), F.lit("0150").alias("billing_postal_code"),
        F.timestamp_seconds(F.col("id") + 1_700_000_000).alias("updated_at")).collect()
    deliver(spark, reversed(versions), BORROWERS_SCHEMA, f"{tmp_path}/source")
    jobs.start_profiles(spark, f"{tmp_path}/source", f"{tmp_path}/state", f"{tmp_path}/checkpoint")
    assert len(batches(tmp_path / "state")) == 1
    assert [(r.email, r.versions) for r in jobs.profile_table(spark, f"{tmp_path}/state").collect()] == [("v2@example.org", 3)]


def test_streamed_applications_are_checked_once(spark, tmp_path, monkeypatch):
    own = {"application_id": F.col("id"), "user_id": F.col("id") % 3, "merchant_id": F.lit(1), "status": F.lit("approved"),
           "started_at": F.timestamp_seconds(F.col("id") + 1_700_000_000), "ingested_at": F.timestamp_seconds(F.lit(1_700_000_100)),
           "amount_requested": F.when(F.col("id") > 1, 5)}  # made up for the test: two of six have no amount
    apps = spark.range(6).select(*[own.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in APPLICATIONS_SCHEMA])
    apps.union(apps).write.parquet(f"{tmp_path}/source")
    seen, check = spark.sparkContext.accumulator(0), jobs.application_reasons

    def counted(*tables):
        note = F.udf(lambda reasons: seen.add(1) or reasons, "array<string>").asNondeterministic()
        return check(*tables).withColumn("reasons", note("reasons"))
    monkeypatch.setattr(jobs, "application_reasons", counted)
    jobs.start_ingest_applications(spark, f"{tmp_path}/source", apps.select("merchant_id"), apps.select("user_id"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert seen.value == 6
    assert sorted(r.application_id for r in jobs.ingested_applications(spark, f"{tmp_path}/out").collect()) == [2, 3, 4, 5]
    assert sorted(r.application_id for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()) == [0, 1]
