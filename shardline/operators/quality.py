"""Data-quality reports over raw applications and loan events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.functions import text
from shardline.functions.time import utc_date, utc_month, whole_seconds_between
from shardline.operators.skew import salted_join

DAY_MICROS = 86400 * 1000000


def orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str, name: str,
            row_id: str | None = None) -> DataFrame:
    """reference, orphan_rows, orphan_keys: child rows whose key has no parent row.

    With ``row_id`` the anti-join is salted for keys holding a large share of the child rows.
    """
    keys = parent.select(F.col(parent_key).alias(key)).distinct()
    if row_id:
        o = salted_join(child.select(key, row_id), keys, key, row_id, "left_anti").select(key)
    else:
        o = child.select(key).join(keys, key, "left_anti")
    return o.agg(F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct(key).alias("orphan_keys")).select(
        F.lit(name).alias("reference"), "orphan_rows", "orphan_keys")


def orphan_references(apps: DataFrame, events: DataFrame, borrowers: DataFrame, merchants: DataFrame) -> DataFrame:
    return (orphans(apps, "user_id", borrowers, "user_id", "applications.user_id", row_id="application_id")
            .unionByName(orphans(apps, "merchant_id", merchants, "merchant_id", "applications.merchant_id"))
            .unionByName(orphans(events, "application_id", apps, "application_id", "loan_events.application_id")))


def late_arrivals(apps: DataFrame) -> DataFrame:
    """Per UTC start date: rows, rows ingested over a day late, and the largest delay in whole seconds."""
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("started_at")
    return (apps.groupBy(utc_date(F.col("started_at")).alias("start_date"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(delay_us > DAY_MICROS).cast("bigint").alias("late_rows"),
                 F.max(whole_seconds_between(F.col("started_at"), F.col("ingested_at"))).alias("max_delay_seconds")))


def dictionary_coverage(apps: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per UTC month: applications, those whose merchant is in the item dictionary, and their share."""
    d = dictionary.select("merchant_id").distinct().withColumn("_in", F.lit(1))
    return (apps.join(d, "merchant_id", "left").groupBy(utc_month(F.col("started_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("applications"), F.count("_in").alias("in_dictionary"))
            .withColumn("share", F.col("in_dictionary") / F.col("applications")))


def email_domain_parts(apps: DataFrame) -> DataFrame:
    dom = text.email_domain(F.col("email"))
    return apps.select("application_id", dom.alias("email_domain"),
                       text.domain_suffix(dom).alias("email_domain_suffix"))


def merchant_funnel(apps: DataFrame, events: DataFrame) -> DataFrame:
    """Per merchant: applications, approved ones, and those captured and refunded at least once.

    Event flags are folded to one row per application first, so the join is
    one-to-one and a hot merchant only affects the partially aggregated count.
    """
    t = F.lower(text.trim_ws(F.col("event_type")))
    flags = events.groupBy("application_id").agg(
        F.max(F.when(t == "captured", 1).otherwise(0)).alias("_cap"),
        F.max(F.when(t == "refunded", 1).otherwise(0)).alias("_ref"))
    approved = F.lower(text.trim_ws(F.col("status"))) == "approved"
    return (apps.join(flags, "application_id", "left").groupBy("merchant_id")
            .agg(F.count(F.lit(1)).alias("applications"), F.count_if(approved).cast("bigint").alias("approved"),
                 F.count_if(F.col("_cap") == 1).cast("bigint").alias("captured"),
                 F.count_if(F.col("_ref") == 1).cast("bigint").alias("refunded"))
            .withColumn("capture_rate", F.try_divide(F.col("captured").cast("double"), F.col("approved"))))
