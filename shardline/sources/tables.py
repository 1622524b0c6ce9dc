"""Tables stored as Parquet datasets named ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of raw application deliveries.
APPLICATIONS_SCHEMA = T.StructType([
    T.StructField("application_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("amount_requested", T.DecimalType(12, 2)),
    T.StructField("downpayment_amount", T.DecimalType(12, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("decided_at", T.TimestampType()),
    T.StructField("loan_amount", T.DecimalType(12, 2)),
    T.StructField("term_months", T.IntegerType()),
    T.StructField("apr", T.DoubleType()),
    T.StructField("decline_reasons", T.ArrayType(T.StringType())),
    T.StructField("stated_annual_income", T.DecimalType(14, 2)),
    T.StructField("fico_score", T.IntegerType()),
    T.StructField("email", T.StringType()),
    T.StructField("billing_city", T.StringType()),
    T.StructField("billing_region", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])

LOAN_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("application_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("currency", T.StringType()),
])

BORROWERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("account_created_at", T.TimestampType()),
    T.StructField("billing_city", T.StringType()),
    T.StructField("billing_region", T.StringType()),
    T.StructField("billing_postal_code", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

STEP_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("batch_rows", T.IntegerType()),
    T.StructField("known_rows", T.IntegerType()),
    T.StructField("logged_at", T.TimestampType()),
])

DECLARED = {
    "applications": APPLICATIONS_SCHEMA,
    "loan_events": LOAN_EVENTS_SCHEMA,
    "step_log": STEP_LOG_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_pattern(folder: str, name: str) -> str:
    """A pattern that only this table matches: a stream can't read a single file by its path."""
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, declared: bool = False) -> DataFrame:
    """Read one table; ``declared=True`` applies the declared schema instead of the file's."""
    reader = spark.read
    if declared:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(folder, name))
