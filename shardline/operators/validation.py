"""Row rules with reason codes, for examples and for raw applications."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardline.operators.skew import salted_join
from shardline.schema import DEFAULT_ROLES, Roles
from shardline.sources.examples import distinct_examples, select_roles


def reason_array(rules: list[tuple[str, Column]]) -> Column:
    """Sorted distinct codes of the rules that hold (an empty array if none)."""
    codes = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in rules])
    return F.array_sort(F.array_distinct(F.filter(codes, lambda x: x.isNotNull())))


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def validate_examples(examples: DataFrame, m: int, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """idx, valid, reasons for every distinct example.

    Only a missing numeric makes a row invalid; the other codes are warnings.
    """
    df = distinct_examples(select_roles(examples, roles))
    s = F.col(roles.item_set)
    lab = F.col(roles.label)
    rules = [
        ("null_numeric", _any([F.col(c).isNull() for c in roles.numerics])),
        ("numeric_out_of_range", _any([(F.col(c) < 0) | (F.col(c) > 1) for c in roles.numerics])),
        ("null_categorical", _any([F.col(c).isNull() for c in roles.categoricals])),
        ("null_set", s.isNull()),
        ("item_out_of_range", F.exists(s, lambda x: x.isNull() | (x < 0) | (x > m))),
        ("unknown_label", lab.isNull() | (lab < 0) | (lab > m - 1)),
    ]
    reasons = reason_array(rules)
    return df.select(roles.index, (~F.array_contains(reasons, "null_numeric")).alias("valid"),
                     reasons.alias("reasons"))


APPLICATION_REJECTS = ("bad_amount", "unknown_merchant", "unknown_user")


def application_reasons(apps: DataFrame, merchants: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Applications with ``reasons`` (sorted codes) and ``rejected`` (a rejecting code holds).

    Merchant and user existence are left lookups against the distinct parent
    keys. Merchant keys are bounded by the merchant table and broadcast once
    measured; the user lookup is salted for borrowers with a large share of
    the applications.
    """
    mkeys = merchants.select(F.col("merchant_id").alias("_m")).distinct().withColumn("_m_ok", F.lit(True))
    ukeys = borrowers.select(F.col("user_id").alias("_u")).distinct().withColumn("_u_ok", F.lit(True))
    df = apps.join(mkeys, apps["merchant_id"] == F.col("_m"), "left")
    df = salted_join(df, ukeys.withColumnRenamed("_u", "user_id"), "user_id", "application_id", "left")
    amount = F.col("amount_requested")
    fico = F.col("fico_score")
    rules = [
        ("bad_amount", amount.isNull() | (amount <= 0)),
        ("unknown_merchant", F.col("_m_ok").isNull()),
        ("unknown_user", F.col("_u_ok").isNull()),
        ("bad_fico", fico.isNotNull() & ((fico < 300) | (fico > 850))),
        ("ingested_before_start", F.col("ingested_at") < F.col("started_at")),
    ]
    reasons = reason_array(rules)
    rejected = F.arrays_overlap(reasons, F.array(*[F.lit(c) for c in APPLICATION_REJECTS]))
    return (df.withColumn("reasons", reasons).withColumn("rejected", rejected)
            .drop("_m", "_m_ok", "_u_ok"))


def validate_applications(apps: DataFrame, merchants: DataFrame, borrowers: DataFrame) -> DataFrame:
    """application_id, reasons, rejected for every distinct application breaking a rule."""
    return (application_reasons(apps.distinct(), merchants, borrowers)
            .where(F.size("reasons") > 0)
            .select("application_id", "reasons", "rejected"))
