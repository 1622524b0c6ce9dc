"""One training example per application, from what had happened before it started.

``features`` builds one example per borrower, for their latest application. Here every
application is a target in turn, so the same tables give many times as many examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardline.functions import text
from shardline.functions.time import utc_date
from shardline.operators.features import LAST_FEATURES, RAW_FEATURES, YEAR_MICROS
from shardline.operators.timeline import recent_items, running, time_ranges

BEFORE_ALL = -(1 << 62)
"""A time before every other."""


def application_values(apps: DataFrame, merchants: DataFrame) -> DataFrame:
    """``apps`` with the six categorical values of every application (LAST_FEATURES), cleaned."""
    industries = merchants.select("merchant_id", F.col("industry").alias("_industry")).dropDuplicates(["merchant_id"])
    domain = text.clean_category(text.after_last(F.lower(text.trim_ws(F.col("email"))), "@"))
    values = {"merchant_industry": text.clean_category(F.col("_industry")), "product_type": text.clean_category(F.col("product_type")),
              "email_domain": domain, "email_domain_suffix": text.clean_category(text.after_last(domain, ".")),
              "billing_city": text.clean_category(F.col("billing_city")), "billing_region": text.clean_category(F.col("billing_region"))}
    rest = [c for c in apps.columns if c not in values]
    return apps.join(industries, "merchant_id", "left").select(*rest, *[values[f].alias(f) for f in LAST_FEATURES])


def captures(apps: DataFrame, events: DataFrame) -> DataFrame:
    """user_id, at: when each captured application had both started and been captured for the first time."""
    captured = (events.where(F.lower(text.trim_ws(F.col("event_type"))) == "captured")
                .groupBy("application_id").agg(F.min(F.unix_micros("event_at")).alias("captured_at")))
    return (apps.select("application_id", "user_id", "started_at").join(captured, "application_id")
            .select("user_id", F.greatest(F.unix_micros("started_at"), F.col("captured_at")).alias("at"), F.lit(1).alias("captured")))


def application_examples(apps: DataFrame, events: DataFrame, borrowers: DataFrame, merchants: DataFrame,
                         dictionary: DataFrame, m: int) -> DataFrame:
    """application_id, user_id, started_at, the 13 raw history features, the six last values, merchant_set and label.

    Only applications and captures before a target's start count, so nothing later changes its
    row; of the borrower's profile versions the latest counts. Applications without an earlier
    one have no row. All inputs are distinct rows. ``label`` is the merchant's item id, or ``m``.
    """
    ids = dictionary.select("merchant_id", F.col("merchant_idx").cast("bigint").alias("item")).dropDuplicates(["merchant_id"])
    starts = (application_values(apps, merchants).join(ids, "merchant_id", "left")
              .withColumn("at", F.unix_micros("started_at")).drop("merchant_id", "started_at"))
    profiles = borrowers.select("user_id", F.lit(BEFORE_ALL).alias("at"), F.struct(
        F.unix_micros("updated_at").alias("updated"), "date_of_birth", utc_date(F.col("account_created_at")).alias("created")).alias("profile"))
    line = time_ranges(starts.unionByName(captures(apps, events), allowMissingColumns=True)
                       .unionByName(profiles, allowMissingColumns=True), "user_id", "at")

    amount, fico = F.col("amount_requested").cast("double"), F.col("fico_score")
    means = {"mean_amount_requested": F.when(amount > 0, amount), "mean_downpayment_amount": F.col("downpayment_amount"),
             "mean_loan_amount": F.col("loan_amount"), "mean_term": F.col("term_months"),
             "mean_annual_income": F.col("stated_annual_income"), "mean_fico": F.when(fico.between(300, 850), fico)}
    values = {"start_count": ("sum", F.when(F.col("application_id").isNotNull(), 1)), "capture_count": ("sum", F.col("captured")),
              "max_amount_requested": ("max", F.when(amount > 0, amount)), "profile_then": ("max", F.col("profile")),
              "last": ("max", F.when(F.col("application_id").isNotNull(), F.struct("at", "application_id", *LAST_FEATURES)))}
    for name, value in means.items():
        values |= {f"sum_{name}": ("sum", value.cast("double")), f"n_{name}": ("sum", F.when(value.isNotNull(), 1))}
    known = (running(line, "user_id", "at", values).where("application_id is not null")
             .select("range", "application_id", "user_id", "at", "item", *values))
    known = recent_items(known, line, "user_id", "at", "item", YEAR_MICROS, "merchant_set").where("start_count > 0")

    day = lambda micros: utc_date(F.timestamp_micros(micros))
    raw: dict[str, Column] = {name: F.try_divide(F.col(f"sum_{name}"), F.col(f"n_{name}")) for name in means}
    raw |= {"capture_count": F.coalesce("capture_count", F.lit(0)), "user_age_days": F.datediff(day(F.col("at")), F.col("profile_then.date_of_birth")),
            "capture_rate": F.coalesce("capture_count", F.lit(0)) / F.col("start_count"),
            "account_age_days": F.datediff(day(F.col("at")), F.col("profile_then.created")),
            "time_since_last_app_days": F.datediff(day(F.col("at")), day(F.col("last.at")))}
    return known.select("application_id", "user_id", F.timestamp_micros("at").alias("started_at"), *[raw.get(f, F.col(f)).alias(f) for f in RAW_FEATURES],
                        *[F.col(f"last.{f}").alias(f) for f in LAST_FEATURES], "merchant_set",
                        F.coalesce("item", F.lit(m)).cast("bigint").alias("label"))


def profiles_at_application(apps: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Every application with the profile version that was valid when it started.

    application_id, user_id, profile_updated_at, ages in days at the start (negative ones as they
    are), billing_city and billing_region, cleaned. Without a version by then, all but the first
    two are null.
    """
    versions = borrowers.select("user_id", F.unix_micros("updated_at").alias("at"), F.struct(
        "updated_at", "date_of_birth", utc_date(F.col("account_created_at")).alias("created"), "billing_city", "billing_region").alias("version"))
    line = time_ranges(apps.select("application_id", "user_id", F.unix_micros("started_at").alias("at"))
                       .unionByName(versions, allowMissingColumns=True), "user_id", "at")
    then = running(line, "user_id", "at", {"then": ("max", F.col("version"))}, include_now=True).where("application_id is not null")
    day = utc_date(F.timestamp_micros(F.col("at")))
    return then.select("application_id", "user_id", F.col("then.updated_at").alias("profile_updated_at"),
                       F.datediff(day, F.col("then.date_of_birth")).alias("user_age_days"),
                       F.datediff(day, F.col("then.created")).alias("account_age_days"),
                       text.clean_category(F.col("then.billing_city")).alias("billing_city"),
                       text.clean_category(F.col("then.billing_region")).alias("billing_region"))
