"""Per-borrower features from raw applications, loan events and profiles.

A borrower's *target* is their latest application (started_at, then the largest
application_id); their *history* is every other application started strictly
before it. Targets are found by aggregation, never by a per-user window, so a
borrower with a third of all rows still only feeds partial aggregates; the
history join relies on adaptive skew-join splitting for such a borrower.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardline.functions import text
from shardline.functions.hashing import split_of, tagged_hash
from shardline.functions.time import utc_date, utc_month
from shardline.operators.skew import salted_join
from shardline.schema import DEFAULT_SETTINGS, Settings

YEAR_MICROS = 365 * 86400 * 1000000

# Raw history features in model order, and the categorical features taken from
# the last history application.
RAW_FEATURES = (
    "start_count", "capture_count", "capture_rate", "mean_amount_requested", "max_amount_requested",
    "mean_downpayment_amount", "mean_loan_amount", "mean_term", "mean_annual_income", "mean_fico",
    "user_age_days", "account_age_days", "time_since_last_app_days",
)
LAST_FEATURES = ("merchant_industry", "product_type", "email_domain", "email_domain_suffix",
                 "billing_city", "billing_region")


def targets(apps: DataFrame) -> DataFrame:
    """user_id, target_id, target_at, target_merchant and has_history: each user's latest application.

    A user has history exactly when their earliest start precedes the target's
    start, so one aggregation answers both questions.
    """
    t = F.max(F.struct(F.col("started_at").alias("at"), F.col("application_id").alias("id"),
                       F.col("merchant_id").alias("merchant")))
    return apps.groupBy("user_id").agg(t.alias("_t"), F.min("started_at").alias("_first")).select(
        "user_id", F.col("_t.id").alias("target_id"), F.col("_t.at").alias("target_at"),
        F.col("_t.merchant").alias("target_merchant"), (F.col("_first") < F.col("_t.at")).alias("has_history"))


def history(apps: DataFrame, tgt: DataFrame | None = None) -> DataFrame:
    """Applications started strictly before their user's target, with target_id and target_at.

    The join to the targets is salted for borrowers holding a large share of
    the applications, so no single task receives a hot borrower's history.
    """
    tgt = tgt if tgt is not None else targets(apps)
    t = tgt.where("has_history").select("user_id", "target_id", "target_at")
    return salted_join(apps, t, "user_id", "application_id").where(F.col("started_at") < F.col("target_at"))


def label_drift(targets: DataFrame) -> DataFrame:
    """month, label, targets, share: each label's part of the targets that started in a UTC month.

    The window runs over the counts, at most one row per item and month.
    """
    counts = targets.groupBy(utc_month(F.col("started_at")).alias("month"), "label").agg(F.count(F.lit(1)).alias("targets"))
    return counts.withColumn("share", F.col("targets") / F.sum("targets").over(Window.partitionBy("month")))


def target_labels(apps: DataFrame, dictionary: DataFrame, m: int) -> DataFrame:
    """user_id, application_id, started_at, merchant_id and label = the merchant's item id, or M."""
    d = dictionary.select(F.col("merchant_id").alias("target_merchant"), F.col("merchant_idx").alias("_idx")).dropDuplicates(["target_merchant"])
    return (targets(apps).where("has_history").join(d, "target_merchant", "left")
            .select("user_id", F.col("target_id").alias("application_id"), F.col("target_at").alias("started_at"),
                    F.col("target_merchant").alias("merchant_id"),
                    F.coalesce(F.col("_idx"), F.lit(m)).cast("bigint").alias("label")))


def captured_ids(events: DataFrame) -> DataFrame:
    """The application id of every captured event."""
    return events.where(F.lower(text.trim_ws(F.col("event_type"))) == "captured").select("application_id")


def with_captured(apps: DataFrame, events: DataFrame) -> DataFrame:
    captured = captured_ids(events).distinct().withColumn("_captured", F.lit(1))
    return apps.join(captured, "application_id", "left").withColumn(
        "captured", F.col("_captured").isNotNull()).drop("_captured")


def capture_counts(apps: DataFrame, events: DataFrame) -> DataFrame:
    """user_id, start_count, capture_count, capture_rate over all of a user's applications."""
    return (with_captured(apps, events).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("start_count"), F.count_if("captured").cast("bigint").alias("capture_count"))
            .withColumn("capture_rate", F.col("capture_count") / F.col("start_count")))


def latest_profiles(borrowers: DataFrame) -> DataFrame:
    """One row per user: the profile version with the latest updated_at."""
    rest = [c for c in borrowers.columns if c != "user_id"]
    p = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col("updated_at"))
    return borrowers.groupBy("user_id").agg(p.alias("_p")).select("user_id", *[F.col("_p." + c).alias(c) for c in rest])


def history_features(apps: DataFrame | None, events: DataFrame, borrowers: DataFrame, past: DataFrame | None = None) -> DataFrame:
    """The 13 raw history features per user with history (nulls ignored; empty means are null).

    ``past`` is ``history(apps)`` where a caller has it already; so it is for the functions below.
    """
    h = with_captured(history(apps) if past is None else past, events)
    amount = F.col("amount_requested").cast("double")
    fico = F.col("fico_score")
    agg = h.groupBy("user_id", "target_at").agg(
        F.count(F.lit(1)).alias("start_count"),
        F.count_if("captured").cast("bigint").alias("capture_count"),
        F.avg(F.when(amount > 0, amount)).alias("mean_amount_requested"),
        F.max(F.when(amount > 0, amount)).alias("max_amount_requested"),
        F.avg(F.col("downpayment_amount").cast("double")).alias("mean_downpayment_amount"),
        F.avg(F.col("loan_amount").cast("double")).alias("mean_loan_amount"),
        F.avg(F.col("term_months").cast("double")).alias("mean_term"),
        F.avg(F.col("stated_annual_income").cast("double")).alias("mean_annual_income"),
        F.avg(F.when(fico.between(300, 850), fico.cast("double"))).alias("mean_fico"),
        F.max("started_at").alias("_last_at"))
    prof = latest_profiles(borrowers).select("user_id", "date_of_birth", "account_created_at")
    tdate = utc_date(F.col("target_at"))
    return (agg.join(prof, "user_id", "left")
            .select("user_id", "start_count", "capture_count",
                    (F.col("capture_count") / F.col("start_count")).alias("capture_rate"),
                    "mean_amount_requested", "max_amount_requested", "mean_downpayment_amount", "mean_loan_amount",
                    "mean_term", "mean_annual_income", "mean_fico",
                    F.datediff(tdate, F.col("date_of_birth")).cast("int").alias("user_age_days"),
                    F.datediff(tdate, utc_date(F.col("account_created_at"))).cast("int").alias("account_age_days"),
                    F.datediff(tdate, utc_date(F.col("_last_at"))).cast("int").alias("time_since_last_app_days")))


def last_values(apps: DataFrame | None, merchants: DataFrame, past: DataFrame | None = None) -> DataFrame:
    """The six cleaned categorical values of each user's last history application."""
    h = history(apps) if past is None else past
    cols = ["merchant_id", "product_type", "email", "billing_city", "billing_region"]
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("started_at", "application_id"))
    lv = h.groupBy("user_id").agg(last.alias("_l")).select("user_id", *[F.col("_l." + c).alias(c) for c in cols])
    ind = merchants.select("merchant_id", F.col("industry").alias("_industry")).dropDuplicates(["merchant_id"])
    domain = text.clean_category(text.after_last(F.lower(text.trim_ws(F.col("email"))), "@"))
    return (lv.join(ind, "merchant_id", "left")
            .withColumn("email_domain", domain)
            .select("user_id",
                    text.clean_category(F.col("_industry")).alias("merchant_industry"),
                    text.clean_category(F.col("product_type")).alias("product_type"),
                    "email_domain",
                    text.clean_category(text.after_last(F.col("email_domain"), ".")).alias("email_domain_suffix"),
                    text.clean_category(F.col("billing_city")).alias("billing_city"),
                    text.clean_category(F.col("billing_region")).alias("billing_region")))


def user_split(user_col: str = "user_id", settings: Settings = DEFAULT_SETTINGS) -> Column:
    return split_of(tagged_hash("split", settings.split_seed, user_col), settings.split_names, settings.split_weights)


def long_values(df: DataFrame, features: tuple[str, ...], key: str = "user_id", cast: str = "string") -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast(cast).alias("value")) for f in features])
    return df.select(key, F.inline(pairs))


def index_categories(values: DataFrame, settings: Settings = DEFAULT_SETTINGS,
                     features: tuple[str, ...] = LAST_FEATURES) -> DataFrame:
    """feature, value, index, train_users, unknown_index: dense ids by falling train frequency.

    Ranking runs over one row per (feature, value), bounded by the vocabularies.
    """
    train = values.where(user_split("user_id", settings) == settings.split_names[0])
    counts = (long_values(train, features).where(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("train_users")))
    w = Window.partitionBy("feature").orderBy(F.desc("train_users"), F.asc("value"))
    k = counts.groupBy("feature").agg(F.count(F.lit(1)).alias("unknown_index"))
    return (counts.withColumn("index", (F.row_number().over(w) - 1).cast("bigint"))
            .join(F.broadcast(k), "feature")
            .select("feature", "value", "index", "train_users", F.col("unknown_index").cast("bigint")))


def apply_index(values: DataFrame, index: DataFrame, features: tuple[str, ...] = LAST_FEATURES,
                suffix: str = "_last_idx") -> DataFrame:
    """Replace each categorical value by its index; null or unseen values get the unknown index.

    One long-form lookup against the (bounded) index table, then one fold back
    to a row per user.
    """
    unk = index.groupBy("feature").agg(F.max("unknown_index").alias("_unk"))
    long = (long_values(values, features)
            .join(index.select("feature", "value", "index"), ["feature", "value"], "left")
            .join(F.broadcast(unk), "feature", "left")
            .withColumn("_ix", F.coalesce("index", "_unk", F.lit(0)).cast("bigint")))
    return long.groupBy("user_id").agg(
        *[F.max(F.when(F.col("feature") == f, F.col("_ix"))).alias(f + suffix) for f in features])


def feature_ranges(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS, features: tuple[str, ...] = RAW_FEATURES) -> DataFrame:
    """feature, lo, hi: the range of each feature's non-null values over the train users."""
    long = long_values(raw, features, cast="double")
    is_train = user_split("user_id", settings) == settings.split_names[0]
    return (long.where(is_train & F.col("value").isNotNull()).groupBy("feature")
            .agg(F.min("value").alias("lo"), F.max("value").alias("hi")))


def scaled_value(value: Column, lo: Column, hi: Column) -> Column:
    """``value`` scaled to its range; 0.5 where the range is a single value, null where one of the three is null."""
    return F.when(value.isNotNull() & (hi == lo), F.lit(0.5)).otherwise((value - lo) / F.nullif(hi - lo, F.lit(0.0)))


def minmax_scale(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS,
                 features: tuple[str, ...] = RAW_FEATURES) -> DataFrame:
    """user_id, feature, value, scaled by the train range; a constant feature scales to 0.5."""
    long = long_values(raw, features, cast="double")
    scaled = scaled_value(F.col("value"), F.col("lo"), F.col("hi"))
    return (long.join(F.broadcast(feature_ranges(raw, settings, features)), "feature", "left")
            .select("user_id", "feature", "value", scaled.alias("scaled")))


def item_sets(apps: DataFrame | None, dictionary: DataFrame, past: DataFrame | None = None) -> DataFrame:
    """user_id, merchant_set: distinct known items of the year before the target, most recent first."""
    if past is None:
        tgt = targets(apps)
        h, users = history(apps, tgt), tgt.where("has_history").select("user_id")
    else:
        h, users = past, past.select("user_id").distinct()
    d = dictionary.select("merchant_id", "merchant_idx").dropDuplicates(["merchant_id"])
    recent = (h.where(F.unix_micros("target_at") - F.unix_micros("started_at") <= F.lit(YEAR_MICROS))
              .join(d, "merchant_id")
              .groupBy("user_id", "merchant_idx").agg(F.max("started_at").alias("latest")))
    sets = (recent.groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct(F.unix_micros("latest").__neg__().alias("k"),
                                                      F.col("merchant_idx").alias("i")))).alias("_s"))
            .select("user_id", F.col("_s.i").alias("merchant_set")))
    return users.join(sets, "user_id", "left").select(
        "user_id", F.coalesce("merchant_set", F.array().cast("array<bigint>")).alias("merchant_set"))


def top_items(apps: DataFrame, merchants: DataFrame, k: int = 10000) -> DataFrame:
    """merchant_id, merchant_idx, applications: the k merchants with the most applications.

    Merchants are counted and cut to ``k`` before they are numbered, so only ``k`` rows meet in one task.
    """
    known = merchants.select("merchant_id").distinct()
    counts = (apps.select("merchant_id", "application_id").distinct().join(known, "merchant_id")
              .groupBy("merchant_id").agg(F.count(F.lit(1)).alias("applications")))
    order = [F.desc("applications"), F.asc("merchant_id")]
    return (counts.orderBy(*order).limit(k).withColumn("merchant_idx", (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))
            .select("merchant_id", "merchant_idx", "applications"))
