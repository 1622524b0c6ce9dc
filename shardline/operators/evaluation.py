"""Further judgements of a model: metrics that callers register, calibration, and the worth of each input."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardline.operators.metrics import nll, ordinal_within
from shardline.operators.stats import known, with_all_splits
from shardline.schema import DEFAULT_ROLES, DEFAULT_SETTINGS, Roles, Settings
from shardline.session import work_folder


def loss() -> Column:
    return F.avg(nll())


def accuracy() -> Column:
    return F.avg((F.col("prediction") == F.col("label")).cast("double"))


def top_k_accuracy(k: int = 5) -> Column:
    """Share of rows whose label is among the k likeliest items."""
    return F.avg((F.col("label_rank") <= k).cast("double"))


def reciprocal_rank() -> Column:
    return F.avg(1 / F.col("label_rank"))


Metric = tuple[Callable[..., Column], dict]
"""A function that aggregates the known rows of a batch, and its named parameters."""

RANKING_METRICS: dict[str, Metric] = {
    "loss": (loss, {}),
    "accuracy": (accuracy, {}),
    "top_k_accuracy": (top_k_accuracy, {"k": 5}),
    "reciprocal_rank": (reciprocal_rank, {}),
}


def evaluate_metrics(ranked: DataFrame, m: int, registered: Mapping[str, Metric] = RANKING_METRICS,
                     settings: Settings = DEFAULT_SETTINGS, splits: tuple[str, ...] | None = None) -> DataFrame:
    """split, metric, value: the mean of each metric's batch values over the full batches of a split.

    ``ranked`` has split, idx, label, prediction, label_logp and label_rank, the columns that
    metrics may use. Batches without a known label don't count; a value without batches is null.
    """
    spark, path = ranked.sparkSession, work_folder(ranked.sparkSession, "ranked-scores")
    ranked.write.parquet(path)
    rows = spark.read.schema(ranked.schema).parquet(path)
    full = rows.groupBy("split").agg(F.floor(F.count(F.lit(1)) / settings.batch_size).alias("full"))
    batches = (ordinal_within(rows, "split", "idx").join(F.broadcast(full), "split")
               .withColumn("batch", F.floor(F.col("ordinal") / settings.batch_size))
               .where((F.col("batch") < F.col("full")) & known(F.col("label"), m))
               .groupBy("split", "batch").agg(*[f(**named).alias(f"m{i}") for i, (f, named) in enumerate(registered.values())]))
    means = batches.groupBy("split").agg(*[F.avg(f"m{i}").alias(f"m{i}") for i in range(len(registered))])
    names = spark.createDataFrame([(s,) for s in splits or settings.split_names[1:]], "split string")
    values = [F.struct(F.lit(name).alias("metric"), F.col(f"m{i}").alias("value")) for i, name in enumerate(registered)]
    return F.broadcast(names).join(means, "split", "left").select("split", F.inline(F.array(*values)))


def calibration_bins(scored: DataFrame, m: int, bins: int = 10) -> DataFrame:
    """split, binning, bin, rows, mean_probability, hit_rate of the predictions with a known label.

    Rows are binned twice: by equal widths of the predicted item's probability, and into
    equally many rows in order of probability, then idx.
    """
    spark, path = scored.sparkSession, work_folder(scored.sparkSession, "probabilities")
    hits = scored.where(known(F.col("label"), m)).select(
        "split", "idx", F.exp("prediction_logp").alias("p"), (F.col("prediction") == F.col("label")).cast("double").alias("hit"))
    hits.write.parquet(path)
    rows = spark.read.schema(hits.schema).parquet(path)
    sizes = rows.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    by_width = sum(((F.col("p") >= b / bins).cast("int") for b in range(1, bins)), F.lit(0))
    by_count = F.floor(F.col("ordinal") * bins / F.col("n")).cast("int")
    binned = F.array(F.struct(F.lit("width").alias("binning"), by_width.alias("bin")),
                     F.struct(F.lit("count").alias("binning"), by_count.alias("bin")))
    return (ordinal_within(rows, "split", "p", ties=("idx",)).join(F.broadcast(sizes), "split")
            .select("split", "p", "hit", F.inline(binned)).groupBy("split", "binning", "bin")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("p").alias("mean_probability"), F.avg("hit").alias("hit_rate")))


def calibration(bins: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per split: known rows, mean probability, accuracy, and the expected calibration error over either binning."""
    def mean(value: Column, binning: str) -> Column:
        chosen = F.when(F.col("binning") == binning, F.col("rows"))
        return F.sum(chosen * value) / F.sum(chosen)

    gap = F.abs(F.col("hit_rate") - F.col("mean_probability"))
    per_split = bins.groupBy("split").agg(
        F.sum(F.when(F.col("binning") == "width", F.col("rows"))).alias("known_rows"),
        mean(F.col("mean_probability"), "width").alias("mean_probability"), mean(F.col("hit_rate"), "width").alias("accuracy"),
        mean(gap, "width").alias("calibration_error"), mean(gap, "count").alias("equal_count_error"))
    return with_all_splits(per_split, settings, ("known_rows",)).drop("split_order")


def network_inputs(roles: Roles = DEFAULT_ROLES) -> list[str]:
    return [*roles.numerics, *roles.categoricals, *roles.item_sets]


def blank_each_input(rows: DataFrame, means: Mapping[str, float], roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Every row unchanged, and once per input without it; the index column says which input (from 1), 0 for none.

    A categorical is blanked by null, an item set by an empty one, a numeric by its mean.
    """
    blank = ({c: F.lit(float(means[c])) for c in roles.numerics} | {c: F.lit(None).cast("bigint") for c in roles.categoricals}
             | {c: F.array().cast("array<bigint>") for c in roles.item_sets})
    inputs = network_inputs(roles)
    return (rows.drop(roles.index).withColumn(roles.index, F.explode(F.sequence(F.lit(0), F.lit(len(inputs)))))
            .select(roles.index, *[F.when(F.col(roles.index) == i, blank[c]).otherwise(F.col(c)).alias(c) for i, c in enumerate(inputs, 1)],
                    roles.label))


def input_importance(scored: DataFrame, m: int, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """input, and loss and accuracy with and without it, from the scores of ``blank_each_input``."""
    per = scored.where(known(F.col("label"), m)).groupBy("idx").agg(loss().alias("loss"), accuracy().alias("accuracy"))
    inputs = scored.sparkSession.createDataFrame(list(enumerate(network_inputs(roles), 1)), "idx int, input string")
    values = per.agg(F.map_from_entries(F.collect_list(F.struct("idx", F.struct("loss", "accuracy")))).alias("of"))  # one entry per input
    base, own = F.try_element_at("of", F.lit(0).cast("bigint")), F.try_element_at("of", F.col("idx").cast("bigint"))
    return inputs.crossJoin(F.broadcast(values)).select("input", base.loss.alias("base_loss"), own.loss.alias("blanked_loss"),
                                                   base.accuracy.alias("base_accuracy"), own.accuracy.alias("blanked_accuracy"))
