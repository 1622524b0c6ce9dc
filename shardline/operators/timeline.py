"""What had happened before each row: running values per key in time order.

Rows are written in ranges of (key, time). A key with very many rows spans several ranges, and
what it had gathered in earlier ones is carried into the next. So no task holds more than one
range, and a key that holds a third of all rows is spread like any other data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardline.session import work_folder

FOLDS = {"sum": F.sum, "max": F.max}

RANGE_ROWS = 1 << 16
"""Rows of a range, about. Tasks hold a range at a time, so larger tables get more ranges, not larger ones."""

CHUNK_VALUES = 1 << 20
"""Items put out at once; a task's memory doesn't grow with the length of its lists."""


def time_ranges(rows: DataFrame, key: str, at: str) -> DataFrame:
    """The rows, written in ranges of (key, at), with the number of their ``range``. Equal times of a key share a range."""
    path = work_folder(rows.sparkSession, "time-ranges")
    ranges = max(rows.sparkSession.sparkContext.defaultParallelism, rows.select(key).count() // RANGE_ROWS)
    rows.repartitionByRange(ranges, key, at).withColumn("range", F.spark_partition_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def spread_keys(ranged: DataFrame, key: str) -> DataFrame:
    """The keys that continue from one range into the next: fewer than there are ranges."""
    ends = ranged.groupBy("range").agg(F.min(key).alias("first"), F.max(key).alias("last"))
    following = F.lead("first").over(Window.orderBy("range"))  # one row per range
    return ends.withColumn("following", following).where("last = following").select(F.col("last").alias(key)).distinct()


def running(ranged: DataFrame, key: str, at: str, values: dict[str, tuple[str, Column]], include_now: bool = False) -> DataFrame:
    """Adds a column per value: its sum or max over the key's rows with an earlier ``at`` (or the same, with include_now).

    ``at`` is a whole number; ``values`` gives ("sum" or "max", column) by name. Nulls are
    ignored, and a value is null where nothing came before. Rows of the same time never see
    each other unless include_now is set.
    """
    here = Window.partitionBy("range", key).orderBy(at).rangeBetween(Window.unboundedPreceding, 0 if include_now else -1)
    earlier = Window.partitionBy(key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (ranged.join(F.broadcast(spread_keys(ranged, key)), key, "left_semi").groupBy(key, "range")
              .agg(*[FOLDS[how](column).alias(name) for name, (how, column) in values.items()]))
    carried = totals.select(key, "range", *[FOLDS[how](name).over(earlier).alias(f"_carried_{name}") for name, (how, _) in values.items()])
    both = (ranged.select("*", *[FOLDS[how](column).over(here).alias(f"_here_{name}") for name, (how, column) in values.items()])
            .join(F.broadcast(carried), [key, "range"], "left"))  # at most two rows per range

    def merged(name: str, how: str) -> Column:
        a, b = F.col(f"_here_{name}"), F.col(f"_carried_{name}")
        return (F.greatest(a, b) if how == "max" else F.coalesce(a + b, a, b)).alias(name)
    return both.select(*ranged.columns, *[merged(name, how) for name, (how, _) in values.items()])


def carried_items(ranged: DataFrame, key: str, at: str, item: str) -> DataFrame:
    """For keys that span ranges, every item's latest row before each later range, as a row of that range."""
    rows = ranged.join(F.broadcast(spread_keys(ranged, key)), key, "left_semi")
    last = rows.groupBy(key).agg(F.max("range").alias("_last"))
    latest = rows.where(F.col(item).isNotNull()).groupBy(key, item, "range").agg(F.max(at).alias(at))
    again = F.lead("range").over(Window.partitionBy(key, item).orderBy("range"))
    return (latest.withColumn("_until", again).join(F.broadcast(last), key)
            .withColumn("_until", F.coalesce("_until", "_last")).where(F.col("_until") > F.col("range"))
            .select(key, item, at, F.explode(F.sequence(F.col("range") + 1, F.col("_until"))).alias("range")))


def recent_items(rows: DataFrame, ranged: DataFrame, key: str, at: str, item: str, span: int, name: str) -> DataFrame:
    """Adds ``name``: the different items of the key's earlier rows at most ``span`` ago, latest first, then lowest.

    ``rows`` are those of ``ranged`` that have items or need them, with any columns. ``item`` is
    a bigint; null stands for no item. An item counts from its latest row.
    """
    columns = rows.columns

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        keys, times = (table[c].to_numpy() for c in (key, at))
        items = table[item].fill_null(-1).to_numpy()
        order = np.lexsort((-items, times, keys))
        given = table["_carried"].is_null().to_numpy()[order]
        flat: list[int] = []
        ends, taken, owner, now, seen, waiting = [0], [], None, None, {}, []

        def chunk() -> pa.RecordBatch:
            own = table.select(columns).take(pa.array(taken, pa.int64())).combine_chunks()
            found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int64()))
            arrays = [own[c].chunk(0) if own[c].num_chunks else pa.array([], own[c].type) for c in columns]
            return pa.RecordBatch.from_arrays([*arrays, found], [*columns, name])

        for row, k, t, i, wanted in zip(order.tolist(), keys[order].tolist(), times[order].tolist(), items[order].tolist(), given.tolist()):
            if k != owner:
                owner, now, seen, waiting = k, None, {}, []
            if t != now:
                for w in waiting:  # kept in order of their latest time, so the oldest come first
                    seen.pop(w, None)
                    seen[w] = now
                now, waiting = t, []
                while seen and seen[oldest := next(iter(seen))] < t - span:
                    del seen[oldest]
            if wanted:
                taken.append(row)
                flat.extend(reversed(seen))
                ends.append(len(flat))
                if len(flat) + len(taken) >= CHUNK_VALUES:
                    yield chunk()
                    flat, ends, taken = [], [0], []
            if i >= 0:
                waiting.append(i)
        yield chunk()

    carried = carried_items(ranged, key, at, item).withColumn("_carried", F.lit(True))
    both = rows.withColumn("_carried", F.lit(None).cast("boolean")).unionByName(carried, allowMissingColumns=True)
    schema = rows.select("*", F.lit(None).cast("array<bigint>").alias(name)).schema
    return both.groupBy("range").applyInArrow(lists, schema)
