"""Ingestion and merges of raw deliveries: applications, loan events, borrower profiles.

Every merge is a fold with an associative combine (counts and sums add, the
latest row wins by a total order), so the result depends neither on delivery
order nor on how deliveries are batched. Repeats must be dropped before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.functions import text
from shardline.operators.validation import application_reasons

CLEAN_APPLICATION_COLUMNS = (
    "application_id", "user_id", "merchant_id", "started_at", "ingested_at", "status", "product_type",
    "amount_requested", "downpayment_amount", "loan_amount", "term_months", "fico_score", "stated_annual_income",
)


def clean_applications(apps: DataFrame) -> DataFrame:
    fico = F.col("fico_score")
    return (apps.withColumn("status", text.clean_status(F.col("status")))
            .withColumn("product_type", text.clean_product_type(F.col("product_type")))
            .withColumn("fico_score", F.when(fico.between(300, 850), fico)))


def split_applications(apps: DataFrame, merchants: DataFrame, borrowers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reasons) of distinct application deliveries."""
    return split_checked(application_reasons(apps.distinct(), merchants, borrowers))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reasons) of applications whose reasons are known."""
    clean = clean_applications(checked.where(~F.col("rejected"))).select(*CLEAN_APPLICATION_COLUMNS)
    bad = checked.where(F.col("rejected"))
    return clean, bad


# ---- loan events ----------------------------------------------------------

def event_type(c=None):
    return F.lower(text.trim_ws(F.col("event_type") if c is None else c))


def fold_loan_events(events: DataFrame) -> DataFrame:
    """Per application: the latest event (event_at, event_id), capture count, amounts and event count."""
    t = event_type()
    amt = F.coalesce(F.col("amount"), F.lit(0).cast("decimal(12,2)"))
    return (events.withColumn("_t", t).groupBy("application_id").agg(
        F.max(F.struct("event_at", "event_id", F.col("_t").alias("state"))).alias("latest"),
        F.count_if(F.col("_t") == "captured").cast("bigint").alias("capture_count"),
        F.sum(F.when(F.col("_t") == "captured", amt).otherwise(F.lit(0).cast("decimal(12,2)"))).cast("decimal(22,2)").alias("captured_amount"),
        F.sum(F.when(F.col("_t") == "refunded", amt).otherwise(F.lit(0).cast("decimal(12,2)"))).cast("decimal(22,2)").alias("refunded_amount"),
        F.count(F.lit(1)).alias("events")))


def merged_loan_state(parts: DataFrame) -> DataFrame:
    """One state per application from partial states over different events."""
    return (parts.groupBy("application_id").agg(
        F.max("latest").alias("latest"), F.sum("capture_count").cast("bigint").alias("capture_count"),
        F.sum("captured_amount").cast("decimal(22,2)").alias("captured_amount"),
        F.sum("refunded_amount").cast("decimal(22,2)").alias("refunded_amount"),
        F.sum("events").cast("bigint").alias("events")))


def loan_state_view(state: DataFrame) -> DataFrame:
    return state.select("application_id", F.col("latest.state").alias("state"),
                        F.col("latest.event_at").alias("last_event_at"),
                        "capture_count", "captured_amount", "refunded_amount", "events")


# ---- borrower profiles ----------------------------------------------------

PROFILE_COLUMNS = ("email", "date_of_birth", "account_created_at", "billing_city", "billing_region",
                   "billing_postal_code", "updated_at")


def fold_profiles(versions: DataFrame) -> DataFrame:
    """Per user: the newest version (by updated_at) and the number of versions."""
    latest = F.max_by(F.struct(*[F.col(c) for c in PROFILE_COLUMNS]), F.col("updated_at"))
    return versions.groupBy("user_id").agg(latest.alias("latest"), F.count(F.lit(1)).alias("versions"))


def merged_profiles(parts: DataFrame) -> DataFrame:
    """The newest version per user, and the number of versions, from partial states over different versions."""
    return (parts.groupBy("user_id")
            .agg(F.max_by("latest", F.col("latest.updated_at")).alias("latest"),
                 F.sum("versions").cast("bigint").alias("versions")))


def profile_view(state: DataFrame) -> DataFrame:
    email = text.clean_email(F.col("latest.email"))
    return state.select(
        "user_id", email.alias("email"), text.after_last(email, "@").alias("email_domain"),
        F.col("latest.date_of_birth").alias("date_of_birth"),
        F.col("latest.account_created_at").alias("account_created_at"),
        text.trim_ws(F.col("latest.billing_city")).alias("billing_city"),
        text.trim_ws(F.col("latest.billing_region")).alias("billing_region"),
        F.col("latest.billing_postal_code").alias("billing_postal_code"),
        F.col("latest.updated_at").alias("updated_at"), F.col("versions").cast("bigint"))
