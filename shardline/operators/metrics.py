"""Loss and accuracy over scored tables, and summaries of a training step log.

Whole-table metrics are single aggregations. Batch metrics number rows within a
split by a range-partitioned ordinal (no single-task window). Running means use
a blocked prefix sum, so no task ever holds a whole run's steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardline.operators.stats import known, with_all_splits
from shardline.schema import DEFAULT_SETTINGS, Settings
from shardline.session import work_folder


def ordinal_within(df: DataFrame, group: str, order: str, partitions: int | None = None,
                   ties: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``ordinal``: the 0-based place of a row in its group when ordered by ``order``, then ``ties`` (unique together).

    Rows fall into ranges of ``order`` (a number) whose bounds are computed once and
    used as constants; the ranges' counts give offsets, and each row adds its rank
    inside its range. ``df`` is read more than once and must give the same rows.
    """
    n = min(partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 256)
    bounds = sorted(set(df.approxQuantile(order, [i / n for i in range(1, n)], 0.01))) if n > 1 else []
    ranged = df.withColumn("_range", sum(((F.col(order) >= b).cast("int") for b in bounds), F.lit(0)))
    counts = ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).select(group, "_range", "_off")
    rank = F.row_number().over(Window.partitionBy(group, "_range").orderBy(order, *ties)) - 1
    return (ranged.withColumn("_r", rank).join(F.broadcast(offs), [group, "_range"])
            .withColumn("ordinal", (F.col("_off") + F.col("_r")).cast("bigint")).drop("_range", "_r", "_off"))


def nll(label_logp: Column | None = None) -> Column:
    return -(F.col("label_logp") if label_logp is None else label_logp)


def split_metrics(scored: DataFrame, m: int, settings: Settings = DEFAULT_SETTINGS,
                  weight: str | None = None) -> DataFrame:
    """split, rows, known_rows, correct, loss, weighted_loss, accuracy for every split.

    Unknown labels never count; the weighted loss still divides by the known-row
    count. Values are null where a split has no known row.
    """
    k = known(F.col("label"), m)
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.count_if(k).cast("bigint").alias("known_rows"),
            F.count_if(k & (F.col("prediction") == F.col("label"))).cast("bigint").alias("correct"),
            F.sum(F.when(k, nll())).alias("_nll")]
    if weight:
        aggs.append(F.sum(F.when(k, F.col(weight) * nll())).alias("_wnll"))
    agg = scored.groupBy("split").agg(*aggs)
    out = with_all_splits(agg, settings, ("rows", "known_rows", "correct"))
    loss = F.try_divide(F.col("_nll"), F.col("known_rows"))
    acc = F.try_divide(F.col("correct").cast("double"), F.col("known_rows"))
    cols = [F.col("split"), "rows", "known_rows", "correct", loss.alias("loss"), acc.alias("accuracy")]
    if weight:
        cols.append(F.try_divide(F.col("_wnll"), F.col("known_rows")).alias("weighted_loss"))
    return out.select(*cols)


def batch_metrics(scored: DataFrame, m: int, settings: Settings = DEFAULT_SETTINGS,
                  splits: tuple[str, ...] | None = None) -> DataFrame:
    """split, batch, rows, known_rows, loss, accuracy of consecutive batches in idx order.

    The scores are written once, in their narrow form: numbering reads them several times.
    """
    names = splits or settings.split_names[1:]
    path = work_folder(scored.sparkSession, "batch-scores")
    scored.where(F.col("split").isin(*names)).select("split", "idx", "label", "prediction", "label_logp").write.parquet(path)
    s = ordinal_within(scored.sparkSession.read.parquet(path), "split", "idx")
    k = known(F.col("label"), m)
    return (s.withColumn("batch", F.floor(F.col("ordinal") / F.lit(settings.batch_size)).cast("bigint"))
            .groupBy("split", "batch")
            .agg(F.count(F.lit(1)).cast("int").alias("rows"), F.count_if(k).cast("int").alias("known_rows"),
                 F.sum(F.when(k, nll())).alias("_nll"),
                 F.count_if(k & (F.col("prediction") == F.col("label"))).alias("_c"))
            .select("split", "batch", "rows", "known_rows",
                    F.try_divide(F.col("_nll"), F.col("known_rows")).alias("loss"),
                    F.try_divide(F.col("_c").cast("double"), F.col("known_rows")).alias("accuracy")))


def evaluate_batches(batches: DataFrame, sizes: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Mean of per-batch loss and accuracy over the first floor(N / B) batches of each split."""
    full = sizes.select("split", F.floor(F.col("rows") / F.lit(settings.batch_size)).cast("bigint").alias("batches"))
    kept = batches.join(F.broadcast(full), "split").where(F.col("batch") < F.col("batches"))
    agg = kept.groupBy("split").agg(F.avg("loss").alias("loss"), F.avg("accuracy").alias("accuracy"))
    return F.broadcast(full).join(agg, "split", "left").select("split", "batches", "loss", "accuracy")


# ---- step log -------------------------------------------------------------

LOG_KEY = ("run_id", "split", "epoch", "step")


def latest_log(step_log: DataFrame) -> DataFrame:
    """Repeats once; for each (run, split, epoch, step) only the row with the latest logged_at.

    An aggregation, not a window, so a run with many re-logged steps adds no
    per-key sort and partial aggregation shrinks the data before the shuffle.
    """
    rest = [c for c in step_log.columns if c not in LOG_KEY]
    latest = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col("logged_at"))
    return step_log.groupBy(*LOG_KEY).agg(latest.alias("_r")).select(*LOG_KEY, *[F.col("_r." + c).alias(c) for c in rest])


def prefix_sums(df: DataFrame, part: list[str], order: str, values: dict[str, Column], block: int = 4096) -> DataFrame:
    """Adds inclusive running sums ``<name>`` of each value over ``order`` within ``part``.

    Two levels: block totals (one row per ``block`` steps) are summed by a
    window over blocks, and rows add their in-block running sum; every window
    partition holds at most one block or one run's block totals.
    """
    b = F.floor(F.col(order) / F.lit(block))
    x = df.withColumn("_blk", b)
    for name, v in values.items():
        x = x.withColumn("_v_" + name, v)
    tot = x.groupBy(*part, "_blk").agg(*[F.sum("_v_" + n).alias("_t_" + n) for n in values])
    wb = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    for n in values:
        tot = tot.withColumn("_o_" + n, F.coalesce(F.sum("_t_" + n).over(wb), F.lit(0)))
    tot = tot.select(*part, "_blk", *["_o_" + n for n in values])
    wr = Window.partitionBy(*part, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    x = x.join(tot, [*part, "_blk"])
    for n in values:
        x = x.withColumn(n, F.col("_o_" + n) + F.sum("_v_" + n).over(wr))
    return x.drop("_blk", *["_v_" + n for n in values], *["_o_" + n for n in values])


def running_loss(log: DataFrame, train_split: str = "train") -> DataFrame:
    """run_id, epoch, step, loss, running_loss: the mean of non-null losses so far in the epoch."""
    t = log.where(F.col("split") == train_split).select("run_id", "epoch", "step", "loss")
    x = prefix_sums(t, ["run_id", "epoch"], "step",
                    {"_s": F.coalesce(F.col("loss"), F.lit(0.0)), "_k": F.when(F.col("loss").isNotNull(), 1).otherwise(0)})
    return x.select("run_id", "epoch", "step", "loss", F.try_divide(F.col("_s"), F.col("_k")).alias("running_loss"))


def sampled_summary(log: DataFrame, every: int = 100, train_split: str = "train") -> DataFrame:
    """Per (run, epoch) with train steps: those that are multiples of ``every``, and their mean loss and accuracy."""
    sampled = F.pmod(F.col("step"), F.lit(every)) == 0
    return (log.where(F.col("split") == train_split).groupBy("run_id", "epoch")
            .agg(F.count_if(sampled).alias("sampled_steps"), F.avg(F.when(sampled, F.col("loss"))).alias("loss"),
                 F.avg(F.when(sampled, F.col("accuracy"))).alias("accuracy")))


def epoch_metrics(log: DataFrame, split: str = "validation") -> DataFrame:
    """Per (run, epoch) of one split: mean non-null loss and accuracy."""
    return (log.where(F.col("split") == split).groupBy("run_id", "epoch")
            .agg(F.avg("loss").alias("loss"), F.avg("accuracy").alias("accuracy")))


def best_epoch(per_epoch: DataFrame) -> DataFrame:
    """Per run: the best epoch (accuracy >= the best so far from 0; later wins a tie) and the last one."""
    best = F.max_by(F.struct("epoch", "accuracy", "loss"),
                    F.when(F.col("accuracy").isNotNull(), F.struct("accuracy", "epoch")))
    last = F.max_by(F.struct("epoch", "accuracy", "loss"), F.col("epoch"))
    return (per_epoch.groupBy("run_id")
            .agg(best.alias("b"), last.alias("l"), F.count(F.lit(1)).alias("epochs"))
            .select("run_id", F.col("b.epoch").alias("best_epoch"), F.col("b.accuracy").alias("best_accuracy"),
                    F.col("b.loss").alias("best_loss"),
                    F.col("l.epoch").alias("last_epoch"), F.col("l.accuracy").alias("last_accuracy"),
                    F.col("l.loss").alias("last_loss"), "epochs"))


def metric_records(best: DataFrame) -> DataFrame:
    """Two records per run, ``val_best`` and ``val_last``, with epoch, loss and accuracy as doubles."""
    recs = F.array(
        F.struct(F.lit("val_best").alias("record"), F.col("best_epoch").alias("epoch"),
                 F.col("best_loss").cast("double").alias("loss"), F.col("best_accuracy").cast("double").alias("accuracy")),
        F.struct(F.lit("val_last").alias("record"), F.col("last_epoch").alias("epoch"),
                 F.col("last_loss").cast("double").alias("loss"), F.col("last_accuracy").cast("double").alias("accuracy")))
    return best.select("run_id", F.inline(recs))
