"""Rankings to hold the network against, and what it makes of the items themselves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardline.operators.layers import staged, tensor
from shardline.operators.model import DEFAULT_BROADCAST_LIMIT
from shardline.operators.stats import known

METHODS = ("network", "popular", "industry", "recent")


def label_places(train: DataFrame, m: int, group: str | None = None) -> DataFrame:
    """label, place (from 1) and ``group``: known labels by their number of rows, in each group; the lower id wins a tie."""
    keys = [group] if group else []
    counts = train.where(known(F.col("label"), m)).groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy(*keys or [F.lit(0)]).orderBy(F.desc("n"), "label"))  # one row per item
    return counts.select(*keys, "label", place.alias("place"))


def recent_place(items: Column, label: Column, m: int) -> Column:
    """The label's place among a set's different known items in stored order; null if it isn't there."""
    found = F.array_position(F.array_distinct(F.filter(items, lambda i: i.between(0, m - 1))), label)
    return F.when(found > 0, found)


def compare_rankings(train: DataFrame, test: DataFrame, ranked: DataFrame, m: int, industry: str, items: str) -> DataFrame:
    """method, rows, accuracy and top_5_accuracy of the network and of three simple rules, over rows with a known label.

    ``ranked`` has the network's label_rank by idx. 'popular' ranks items by their train labels,
    'industry' by those of train rows with the same industry, 'recent' by the row's own item
    set. A label that a rule doesn't rank counts as missed; without rows both shares are null.
    """
    of_industry = label_places(train, m, industry).select(F.col(industry).alias("_industry"), F.col("label").alias("_label"), F.col("place").alias("industry"))
    rows = (test.where(known(F.col("label"), m)).select("idx", "label", F.col(industry).alias("_own"), recent_place(F.col(items), F.col("label"), m).alias("recent"))
            .join(label_places(train, m).withColumnRenamed("place", "popular"), "label", "left")
            .join(of_industry, F.col("_own").eqNullSafe(F.col("_industry")) & (F.col("label") == F.col("_label")), "left")
            .join(ranked.select("idx", F.col("label_rank").alias("network")), "idx", "left"))
    long = rows.select(F.inline(F.array(*[F.struct(F.lit(name).alias("method"), F.col(name).cast("bigint").alias("place")) for name in METHODS])))
    share = lambda k: F.avg(F.coalesce((F.col("place") <= k).cast("double"), F.lit(0.0)))
    judged = long.groupBy("method").agg(F.count(F.lit(1)).alias("rows"), share(1).alias("accuracy"), share(5).alias("top_5_accuracy"))
    methods = test.sparkSession.createDataFrame([(name,) for name in METHODS], "method string")
    return F.broadcast(methods).join(judged, "method", "left").select("method", F.coalesce("rows", F.lit(0)).alias("rows"), "accuracy", "top_5_accuracy")


def most_similar(checkpoint: DataFrame, name: str, m: int, k: int = 10, limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """item, rank, similar_item, similarity: for each of the first ``m`` rows of a tensor the ``k`` others at the smallest angle.

    Similarities are cosines, rounded to 9 decimals; the lower id wins a tie. All-zero rows take
    no part. Items are compared with one range of rows at a time, at most ``limit_bytes`` large.
    """
    vectors = checkpoint.where((F.col("tensor") == name) & (F.col("row") < m)).select(F.col("row").cast("bigint").alias("item"), F.col("values").cast("array<double>").alias("vector"))
    vectors = staged(vectors.where(F.exists("vector", lambda x: x != 0)).repartition("item"), "item-vectors")
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    step, found = max(1, limit_bytes // (8 * (width or 1))), []

    def unit(values: np.ndarray) -> np.ndarray:
        return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), np.finfo(float).tiny)

    def compare(others: np.ndarray, first: int):
        zero, others = ~others.any(axis=1), unit(others)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):
                items = batch.column(0).to_numpy()
                same = np.round(unit(batch.column(1).flatten().to_numpy().reshape(len(items), -1)) @ others.T, 9)
                same[:, zero] = -np.inf
                own = items - first
                inside = (own >= 0) & (own < len(others))
                same[inside, own[inside]] = -np.inf
                best = np.argsort(-same, axis=1, kind="stable")[:, :k]  # equal values stay in order of their ids
                value = np.take_along_axis(same, best, 1)
                real = np.isfinite(value)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(items, real.sum(1))), pa.array(first + best[real]), pa.array(value[real] + 0.0)],
                                                 ["item", "similar_item", "similarity"])
        return run
    for first in range(0, m if width else 0, step):
        block = tensor(checkpoint, name, first, min(first + step, m))
        found.append(staged(vectors.mapInArrow(compare(block, first), "item bigint, similar_item bigint, similarity double"), "similar-items"))
    best = found[0] if found else checkpoint.sparkSession.createDataFrame([], "item bigint, similar_item bigint, similarity double")
    for more in found[1:]:
        best = best.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("similarity"), "similar_item"))  # k rows per range
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("item", "rank", "similar_item", "similarity")
