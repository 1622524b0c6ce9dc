"""Jobs that score examples with saved weights and measure loss and accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.operators import embedding, layers, metrics, model, scoring, stats
from shardline.operators.splitting import with_split
from shardline.plans import common
from shardline.schema import DEFAULT_ROLES as R
from shardline.schema import DEFAULT_SETTINGS as S
from shardline.session import work_folder
from shardline.sources.tables import read_table


def checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "checkpoint")


def network(spark: SparkSession, folder: str) -> model.Network:
    return model.load_network(checkpoint(spark, folder), R)


def require_sound_checkpoint(spark: SparkSession, folder: str, m: int) -> None:
    """Raise CheckpointError if a saved tensor's shape doesn't fit the network or the M items."""
    checks = model.check_checkpoint(checkpoint(spark, folder), m, R)
    bad = [r["tensor"] for r in checks.where(~F.col("ok")).collect()]
    if bad:
        raise model.CheckpointError(f"checkpoint tensors fail their shape checks: {bad}")


def load_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Shape and consistency checks of every saved tensor against the item count."""
    return model.check_checkpoint(checkpoint(spark, folder), common.items(spark, folder), R)


def embed_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    v = common.valid(spark, folder, columns=R.categoricals)
    return embedding.embed_categoricals(v, checkpoint(spark, folder), R).select("idx", "feature", "vector")


def embed_item_set(spark: SparkSession, folder: str) -> DataFrame:
    v = common.valid(spark, folder, columns=(R.item_set,))
    return embedding.embed_item_set(v, checkpoint(spark, folder), common.items(spark, folder), R, S)


def concat_features(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.score(common.valid(spark, folder), network(spark, folder), "features", R, S)


def dense_layers(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.score(common.valid(spark, folder), network(spark, folder), "logits", R, S)


def log_softmax(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.score(common.valid(spark, folder), network(spark, folder), "logp", R, S)


def predict_label(spark: SparkSession, folder: str) -> DataFrame:
    scored = scoring.score(common.valid(spark, folder), network(spark, folder), "scores", R, S)
    return scored.select("idx", "prediction", F.col("prediction_logp").alias("max_logp"))


def score_examples(spark: SparkSession, folder: str, limit_bytes: int = model.DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Prediction and label log-probability of every valid example; a model above the limit is looked up by joins."""
    if model.model_bytes(checkpoint(spark, folder)) > limit_bytes:
        return score_examples_by_joins(spark, folder)
    s = scoring.score(common.valid(spark, folder), network(spark, folder), "scores", R, S)
    return s.select("idx", "label", "prediction", "label_logp")


def scored_splits(spark: SparkSession, folder: str, weights: bool = False,
                  names: tuple[str, ...] = S.split_names, output: str = "scores") -> DataFrame:
    """Scores of the valid examples of the named splits with their split (and loss weight).

    The split is a function of idx, so it is recomputed on the scores instead
    of joined back.
    """
    rows = common.valid_split(spark, folder).where(F.col("split").isin(*names)).drop("split")
    s = with_split(scoring.score(rows, network(spark, folder), output, R, S), "idx", S)
    if weights:
        m = common.items(spark, folder)
        w = stats.item_weights(common.train(spark, folder, columns=(R.item_set,)), R)
        s = stats.attach_weights(s, w, m, R)
    return s


def masked_loss(spark: SparkSession, folder: str) -> DataFrame:
    m = common.items(spark, folder)
    return metrics.split_metrics(scored_splits(spark, folder), m, S).select("split", "known_rows", "loss")


def weighted_loss(spark: SparkSession, folder: str) -> DataFrame:
    m = common.items(spark, folder)
    out = metrics.split_metrics(scored_splits(spark, folder, weights=True), m, S, weight="weight")
    return out.select("split", "known_rows", F.col("weighted_loss").alias("loss"))


def masked_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    m = common.items(spark, folder)
    return metrics.split_metrics(scored_splits(spark, folder), m, S).select("split", "known_rows", "correct", "accuracy")


def evaluate_all_splits(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole-split loss, weighted loss and accuracy, written as a metrics table and read back."""
    m = common.items(spark, folder)
    res = metrics.split_metrics(scored_splits(spark, folder, weights=True), m, S, weight="weight").select(
        "split", "rows", "known_rows", "loss", "weighted_loss", "accuracy")
    target = out or work_folder(spark, "split-metrics")
    res.write.parquet(target)
    return spark.read.parquet(target)


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    m = common.items(spark, folder)
    return metrics.batch_metrics(scored_splits(spark, folder, names=S.split_names[1:]), m, S)


def evaluate_split(spark: SparkSession, folder: str) -> DataFrame:
    """Validation and test as the training loop reports them: mean of full-batch metrics."""
    m = common.items(spark, folder)
    scored = scored_splits(spark, folder, names=S.split_names[1:])
    sizes = stats.split_sizes(common.valid_split(spark, folder, columns=(R.label,)), m, R, S).where(F.col("split") != "train")
    return metrics.evaluate_batches(metrics.batch_metrics(scored, m, S), sizes, S)


def evaluate_test_split(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Score the test split with the checked checkpoint; write and return the test metrics record."""
    m = common.items(spark, folder)
    require_sound_checkpoint(spark, folder, m)
    scored = scored_splits(spark, folder, names=("test",))
    sizes = stats.split_sizes(common.valid_split(spark, folder, columns=(R.label,)), m, R, S).where(F.col("split") == "test")
    res = (metrics.evaluate_batches(metrics.batch_metrics(scored, m, S, ("test",)), sizes, S)
           .join(sizes.select("split", "rows"), "split")
           .select("split", F.col("loss").cast("double"), F.col("accuracy").cast("double"), "batches", "rows"))
    target = out or work_folder(spark, "test-metrics")
    res.coalesce(1).write.json(target)
    return spark.read.schema("split string, loss double, accuracy double, batches bigint, rows bigint").json(target)


def export_predictions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write predictions partitioned by split to a new folder and read them back."""
    target = out or work_folder(spark, "predictions")
    (scored_splits(spark, folder).select("idx", "split", "prediction", "prediction_logp", "label", "label_logp")
     .write.partitionBy("split").parquet(target))
    return spark.read.parquet(target).select("idx", "split", "prediction", "prediction_logp", "label", "label_logp")


def score_examples_by_joins(spark: SparkSession, folder: str, limit_bytes: int = model.DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Scores for models too large to broadcast: tables are looked up by joins, and the item layer is applied in ranges."""
    scored = layers.score(common.valid(spark, folder), checkpoint(spark, folder), layers.default_architecture(R), common.items(spark, folder),
                          settings=S, limit_bytes=limit_bytes, joined=True)
    return scored.select("idx", "label", "prediction", "label_logp")
