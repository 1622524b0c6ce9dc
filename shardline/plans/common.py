"""Inputs shared by the jobs: valid examples, the item count and the split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardline.operators.splitting import with_split
from shardline.operators.stats import item_count
from shardline.schema import DEFAULT_ROLES, DEFAULT_SETTINGS, Roles, Settings
from shardline.sources.examples import quarantined_examples, valid_examples
from shardline.sources.tables import read_table


def examples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "examples")


def valid(spark: SparkSession, folder: str, roles: Roles = DEFAULT_ROLES,
          columns: tuple[str, ...] | None = None) -> DataFrame:
    return valid_examples(examples(spark, folder), roles, columns)


def quarantine(spark: SparkSession, folder: str, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    return quarantined_examples(examples(spark, folder), roles)


def valid_split(spark: SparkSession, folder: str, roles: Roles = DEFAULT_ROLES,
                settings: Settings = DEFAULT_SETTINGS, columns: tuple[str, ...] | None = None) -> DataFrame:
    return with_split(valid(spark, folder, roles, columns), roles.index, settings)


def train(spark: SparkSession, folder: str, roles: Roles = DEFAULT_ROLES,
          settings: Settings = DEFAULT_SETTINGS, columns: tuple[str, ...] | None = None) -> DataFrame:
    from pyspark.sql import functions as F
    return valid_split(spark, folder, roles, settings, columns).where(F.col("split") == settings.split_names[0])


def items(spark: SparkSession, folder: str) -> int:
    """M, the number of rows of the item dictionary."""
    return item_count(read_table(spark, folder, "merchant_index"))
