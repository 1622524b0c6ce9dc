"""Jobs over raw applications, loan events, borrower profiles and merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.functions.time import utc_month
from shardline.operators import (application_examples, deliveries, dictionary, encoders, features, ingest, model, quality,
                                 validation)
from shardline.schema import DEFAULT_ROLES as R
from shardline.session import work_folder
from shardline.sources.tables import read_table, table_pattern
from shardline.streaming import jobs


# Columns each kind of job reads from applications. Rows sharing an
# application_id (or event_id) are copies, so de-duplicating only these columns
# gives the same applications while wide text columns never enter the shuffle.
TARGET_COLUMNS = ("application_id", "user_id", "merchant_id", "started_at")
HISTORY_COLUMNS = TARGET_COLUMNS + ("amount_requested", "downpayment_amount", "loan_amount", "term_months",
                                    "stated_annual_income", "fico_score")
LAST_COLUMNS = TARGET_COLUMNS + ("product_type", "email", "billing_city", "billing_region")
ALL_COLUMNS = tuple(dict.fromkeys(HISTORY_COLUMNS + LAST_COLUMNS))
EVENT_COLUMNS = ("event_id", "application_id", "event_type")


def _apps(spark, folder, columns: tuple[str, ...] | None = None) -> DataFrame:
    df = read_table(spark, folder, "applications")
    return (df if columns is None else df.select(*columns)).distinct()


def _events(spark, folder, columns: tuple[str, ...] | None = EVENT_COLUMNS) -> DataFrame:
    df = read_table(spark, folder, "loan_events")
    return (df if columns is None else df.select(*columns)).distinct()


def _t(spark, folder, name) -> DataFrame:
    return read_table(spark, folder, name)


def _m(spark, folder) -> int:
    return int(_t(spark, folder, "merchant_index").count())


def validate_applications(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Applications breaking a rule, with their codes; rejected rows are written to quarantine."""
    checked = validation.application_reasons(_apps(spark, folder), _t(spark, folder, "merchants"),
                                             _t(spark, folder, "borrowers"))
    target = quarantine or work_folder(spark, "application-quarantine")
    checked.where(F.col("rejected")).write.parquet(target)
    return checked.where(F.size("reasons") > 0).select("application_id", "reasons", "rejected")


def ingest_applications(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Read deliveries with the declared schema, drop repeats, quarantine invalid rows, write the clean table."""
    raw = read_table(spark, folder, "applications", declared=True)
    clean, bad = ingest.split_applications(raw, _t(spark, folder, "merchants"), _t(spark, folder, "borrowers"))
    target = out or work_folder(spark, "applications")
    bad.write.parquet(f"{target}/quarantine")
    clean.write.parquet(f"{target}/clean")
    return spark.read.parquet(f"{target}/clean")


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(_apps(spark, folder, ("application_id", "started_at", "ingested_at")))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_references(_apps(spark, folder, ("application_id", "user_id", "merchant_id")),
                                     _events(spark, folder, ("event_id", "application_id")),
                                     _t(spark, folder, "borrowers"), _t(spark, folder, "merchants"))


def email_domain_parts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.email_domain_parts(_apps(spark, folder, ("application_id", "email")))


def dictionary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dictionary_coverage(_apps(spark, folder, ("application_id", "merchant_id", "started_at")),
                                       _t(spark, folder, "merchant_index"))


def merchant_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Applications, approvals, captures and refunds per merchant, with the capture rate of approvals."""
    return quality.merchant_funnel(_apps(spark, folder, ("application_id", "merchant_id", "status")),
                                   _events(spark, folder))


def capture_counts(spark: SparkSession, folder: str) -> DataFrame:
    return features.capture_counts(_apps(spark, folder, ("application_id", "user_id")), _events(spark, folder))


def history_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.history_features(_apps(spark, folder, HISTORY_COLUMNS), _events(spark, folder),
                                     _t(spark, folder, "borrowers"))


def last_values(spark: SparkSession, folder: str) -> DataFrame:
    return features.last_values(_apps(spark, folder, LAST_COLUMNS), _t(spark, folder, "merchants"))


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    return features.index_categories(last_values(spark, folder))


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    return features.minmax_scale(history_features(spark, folder))


def top_items(spark: SparkSession, folder: str) -> DataFrame:
    return features.top_items(_apps(spark, folder, ("application_id", "merchant_id")), _t(spark, folder, "merchants"), 10000)


def item_sets(spark: SparkSession, folder: str) -> DataFrame:
    return features.item_sets(_apps(spark, folder, TARGET_COLUMNS), _t(spark, folder, "merchant_index"))


def label_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of every item among the target labels; a growing share of M shows a stale dictionary."""
    return features.label_drift(target_labels(spark, folder))


def target_labels(spark: SparkSession, folder: str) -> DataFrame:
    return features.target_labels(_apps(spark, folder, TARGET_COLUMNS), _t(spark, folder, "merchant_index"), _m(spark, folder))


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 22-column example table built from raw tables: one row per borrower with history.

    Numerics are the raw history features scaled by the train range; categoricals
    are indexed by train frequency (unknown last); the set and label use the item
    dictionary; idx is the user id. Histories are written once, and every part is derived from them.
    """
    apps, path = _apps(spark, folder, ALL_COLUMNS), work_folder(spark, "histories")
    features.history(apps).write.parquet(path)
    past = spark.read.parquet(path)
    raw = features.history_features(None, _events(spark, folder), _t(spark, folder, "borrowers"), past)
    scaled = (features.minmax_scale(raw).groupBy("user_id")
              .agg(*[F.max(F.when(F.col("feature") == f, F.col("scaled"))).alias(f + "_vector_minmax")
                     for f in features.RAW_FEATURES]))
    lv = features.last_values(None, _t(spark, folder, "merchants"), past)
    idx = features.apply_index(lv, features.index_categories(lv))
    names = dict(zip(features.LAST_FEATURES, R.categoricals))
    idx = idx.select("user_id", *[F.col(f + "_last_idx").alias(names[f]) for f in features.LAST_FEATURES])
    sets = features.item_sets(None, _t(spark, folder, "merchant_index"), past)
    labels = features.target_labels(apps, _t(spark, folder, "merchant_index"), _m(spark, folder)).select("user_id", "label")
    return (scaled.join(idx, "user_id").join(sets, "user_id").join(labels, "user_id")
            .withColumnRenamed("user_id", "idx").select(*R.columns))


def _examples(spark: SparkSession, folder: str) -> DataFrame:
    return application_examples.application_examples(
        _apps(spark, folder, ALL_COLUMNS), _events(spark, folder, (*EVENT_COLUMNS, "event_at")),
        _t(spark, folder, "borrowers"), _t(spark, folder, "merchants"), _t(spark, folder, "merchant_index"), _m(spark, folder))


def examples_per_application(spark: SparkSession, folder: str) -> DataFrame:
    """One training example per application, from what had happened before it started."""
    return _examples(spark, folder).drop("started_at")


def encode_later_applications(spark: SparkSession, folder: str, cutoff: str = "2025-07-01T00:00:00Z", path: str | None = None) -> DataFrame:
    """Model inputs of the applications from ``cutoff`` on, by indexes and ranges fitted on the time before and saved under ``path``."""
    start, path = F.lit(cutoff).cast("timestamp"), path or work_folder(spark, "encoders")
    past = _apps(spark, folder, ALL_COLUMNS).where(F.col("started_at") < start)
    events = _events(spark, folder, (*EVENT_COLUMNS, "event_at")).where(F.col("event_at") < start)
    profiles = _t(spark, folder, "borrowers").where(F.col("updated_at") < start)
    encoders.save_encoders(features.history_features(past, events, profiles), features.last_values(past, _t(spark, folder, "merchants")), path)
    return encoders.encode(spark, _examples(spark, folder).where(F.col("started_at") >= start).drop("started_at"), path).select(
        "application_id", "user_id", "numerics", "categoricals", "merchant_set", "label")


def vocabulary_growth(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """How each categorical's vocabulary grew with every month's deliveries.

    The months up to the one before last are counted in one pass, the last as it would arrive: on its own.
    """
    path = path or work_folder(spark, "delivery-counts")
    apps = _apps(spark, folder, (*LAST_COLUMNS, "ingested_at")).withColumn("month", utc_month(F.col("ingested_at")))
    last = apps.agg(F.max("month")).first()[0]
    for rows in (apps.where(F.col("month") < F.lit(last)), apps.where(F.col("month") == F.lit(last))):
        values = application_examples.application_values(rows, _t(spark, folder, "merchants"))
        deliveries.save_deliveries(deliveries.value_counts(values, features.LAST_FEATURES), path)
    return deliveries.vocabulary_growth(deliveries.saved_counts(spark, path))


def refresh_item_dictionary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Add newly popular merchants to the dictionary; write it and the network that fits it under ``out``."""
    out, old, m = out or work_folder(spark, "refreshed"), _t(spark, folder, "merchant_index"), _m(spark, folder)
    dictionary.refresh_dictionary(old, top_items(spark, folder), m).write.parquet(f"{out}/merchant_index")
    refreshed = spark.read.parquet(f"{out}/merchant_index")
    n = refreshed.count()
    dictionary.grow_network(_t(spark, folder, "checkpoint"), m, n).write.parquet(f"{out}/checkpoint")
    bad = [r.tensor for r in model.check_checkpoint(spark.read.parquet(f"{out}/checkpoint"), n).where(~F.col("ok")).collect()]
    if bad:
        raise model.CheckpointError(f"tensors of the refreshed network fail their shape checks: {bad}")
    return refreshed


def profiles_at_application(spark: SparkSession, folder: str) -> DataFrame:
    """Each application with the borrower profile that was valid when it started."""
    return application_examples.profiles_at_application(
        _apps(spark, folder, ("application_id", "user_id", "started_at")), _t(spark, folder, "borrowers"))


def merge_loan_events(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the loan events that ``root`` hasn't seen yet into the loan state kept there, and read it."""
    root = root or work_folder(spark, "loan-state")
    jobs.start_loan_state(spark, table_pattern(folder, "loan_events"), f"{root}/state", f"{root}/checkpoint")
    return jobs.loan_state_table(spark, f"{root}/state")


def upsert_borrower_profiles(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the profile versions that ``root`` hasn't seen yet into the current profiles kept there, and read them."""
    root = root or work_folder(spark, "profiles")
    jobs.start_profiles(spark, table_pattern(folder, "borrowers"), f"{root}/state", f"{root}/checkpoint")
    return jobs.profile_table(spark, f"{root}/state")
