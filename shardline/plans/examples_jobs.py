"""Jobs over the example table: validation, splits, statistics and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.functions import arrays as _arrays
from shardline.operators import stats, validation
from shardline.operators.splitting import split_examples as split_rows
from shardline.plans import common
from shardline.schema import DEFAULT_ROLES as R
from shardline.schema import DEFAULT_SETTINGS as S
from shardline.session import work_folder
from shardline.sources.examples import select_roles
from shardline.sources.tables import read_table


def read_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored example row with exactly the 22 role columns, in role order."""
    return select_roles(common.examples(spark, folder), R)


def write_quarantine(spark: SparkSession, folder: str, out: str | None) -> None:
    """Write the examples held back for a missing numeric to a new folder."""
    common.quarantine(spark, folder).write.parquet(out or work_folder(spark, "quarantine"))


def validate_examples(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Role rules per distinct example; rows with a missing numeric are invalid and go to a quarantine table."""
    write_quarantine(spark, folder, quarantine)
    return validation.validate_examples(common.examples(spark, folder), common.items(spark, folder), R)


def assemble_numeric(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """idx and the 13 numerics as one array, for every valid example; the others go to a quarantine table."""
    write_quarantine(spark, folder, quarantine)
    v = common.valid(spark, folder, columns=())
    return v.select("idx", stats.assemble_numeric(v, R))


def assemble_vectors(df: DataFrame, columns: list[str], quarantine: str | None = None) -> DataFrame:
    """idx and all entries of the columns (numbers or feature vectors) as one array; rows with a null go to a quarantine table."""
    rows = stats.assemble_columns(df, columns)
    complete = F.col("numeric_features").isNotNull()
    rows.where(~complete).drop("numeric_features").write.parquet(quarantine or work_folder(df.sparkSession, "quarantine"))
    return rows.where(complete).select("idx", "numeric_features")


def split_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable hash split of the valid examples."""
    return split_rows(common.valid(spark, folder, columns=()))


def prepared_examples(spark: SparkSession, folder: str) -> DataFrame:
    return stats.prepared(common.valid_split(spark, folder), R)


def known_label(spark: SparkSession, folder: str) -> DataFrame:
    return stats.known_label(common.valid(spark, folder, columns=(R.label,)), common.items(spark, folder), R)


def pad_item_set(spark: SparkSession, folder: str) -> DataFrame:
    m = common.items(spark, folder)
    v = common.valid(spark, folder, columns=(R.item_set,))
    return v.select("idx", _arrays.pad_item_set(F.col(R.item_set), m, S.set_truncate, S.set_length).alias("item_set"))


def model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return stats.model_inputs(common.valid(spark, folder), common.items(spark, folder), R)


def item_count(spark: SparkSession, folder: str) -> DataFrame:
    return stats.item_count_frame(read_table(spark, folder, "merchant_index"))


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return stats.split_sizes(common.valid_split(spark, folder, columns=(R.label,)), common.items(spark, folder), R)


def example_stats(spark: SparkSession, folder: str) -> DataFrame:
    v = common.valid_split(spark, folder, columns=(R.label, R.item_set))
    return stats.example_stats(v, common.items(spark, folder), R)


def category_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return stats.category_coverage(common.valid_split(spark, folder, columns=R.categoricals), R)


def feature_spec(spark: SparkSession, folder: str) -> DataFrame:
    return stats.feature_spec(common.train(spark, folder, columns=R.categoricals), common.items(spark, folder), R)


def item_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return stats.item_frequency(common.train(spark, folder, columns=(R.item_set,)), R)


def item_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """How many train item sets hold both of two items, to seed the item-set embeddings."""
    return stats.item_cooccurrence(common.train(spark, folder, columns=(R.item_set,)), R)


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    return stats.balanced_weights(stats.item_frequency(common.train(spark, folder, columns=(R.item_set,)), R))


def normalized_weights(spark: SparkSession, folder: str) -> DataFrame:
    return stats.item_weights(common.train(spark, folder, columns=(R.item_set,)), R)


def attach_weights(spark: SparkSession, folder: str) -> DataFrame:
    m = common.items(spark, folder)
    v = common.valid_split(spark, folder, columns=(R.label, R.item_set))
    w = stats.item_weights(v.where(F.col("split") == "train"), R)
    return stats.attach_weights(v, w, m, R).select("idx", "label", "weight")


def label_share(spark: SparkSession, folder: str) -> DataFrame:
    """Label distribution per split, to compare splits and spot label drift."""
    return stats.label_share(common.valid_split(spark, folder, columns=(R.label,)), common.items(spark, folder), R)
