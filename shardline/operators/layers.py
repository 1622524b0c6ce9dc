"""Score examples with a network that the caller configures, of any size.

An architecture names the columns that are looked up in embedding tables (one id, or a set of
items pooled to one vector), the numeric columns, and the layers in order. Nothing but the
hidden layers has to fit into a task: embedding tables above the limit are looked up by joins,
and an item layer above it is applied range by range, whose partial results are then merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardline.functions.arrays import pad_item_set
from shardline.operators.model import DEFAULT_BROADCAST_LIMIT, CheckpointError, bag_name, emb_name, tensor_summary
from shardline.operators.scoring import CHUNK_VALUES
from shardline.schema import DEFAULT_SETTINGS, Roles, Settings
from shardline.session import work_folder

POOLS = {"sum": np.sum, "mean": np.mean, "max": np.max}

BLOCK_EXAMPLES = 1 << 14
"""Examples whose table rows are looked up together, about. A task holds a block at a time."""

LAYERS = "position int, kind string, weight string, bias string"
"""A table of layers: 'linear' ones name their tensors, 'relu' ones don't."""


@dataclass(frozen=True)
class Lookup:
    """A column of ids and its embedding table; ``pooling`` (sum, mean or max) makes it a column of item sets."""

    column: str
    tensor: str
    pooling: str | None = None


@dataclass(frozen=True)
class Layer:
    kind: str
    weight: str | None = None
    bias: str | None = None


@dataclass(frozen=True)
class Architecture:
    """Inputs in order (looked-up vectors, then numerics), and the layers. The last layer has one output per item."""

    lookups: tuple[Lookup, ...]
    numerics: tuple[str, ...]
    layers: tuple[Layer, ...]


def default_architecture(roles: Roles, pooling: str = "sum") -> Architecture:
    """The recommender's network: two linear layers over all role columns."""
    lookups = [Lookup(c, emb_name(c)) for c in roles.categoricals] + [Lookup(s, bag_name(s), pooling) for s in roles.item_sets]
    layers = (Layer("linear", "fc0.weight", "fc0.bias"), Layer("relu"), Layer("linear", "fc1.weight", "fc1.bias"))
    return Architecture(tuple(lookups), roles.numerics, layers)


def read_layers(table: DataFrame) -> tuple[Layer, ...]:
    """The layers of a table (see LAYERS) by position."""
    rows = table.orderBy("position").collect()  # one row per layer
    if [r.position for r in rows] != list(range(len(rows))):
        raise CheckpointError("layer positions must run from 0 without gaps or repeats")
    return tuple(Layer(r.kind, r.weight, r.bias) for r in rows)


def check_architecture(net: Architecture, checkpoint: DataFrame, m: int) -> dict[str, tuple[int, int]]:
    """Rows and width of every tensor the network uses; a CheckpointError names the first that doesn't fit."""
    shapes = {}
    for r in tensor_summary(checkpoint).collect():  # one row per tensor
        if r.min_row == 0 and r.max_row == r.rows - 1 and r.n == r.rows and r.min_w == r.max_w:
            shapes[r.tensor] = (r.rows, r.max_w)

    def shape(tensor: str | None) -> tuple[int, int]:
        if tensor not in shapes:
            raise CheckpointError(f"tensor {tensor} is missing, or its rows are incomplete or differ in width")
        return shapes[tensor]

    for lookup in net.lookups:
        if lookup.pooling not in (None, *POOLS):
            raise ValueError(f"unknown pooling mode: {lookup.pooling}")
    width = sum(shape(lookup.tensor)[1] for lookup in net.lookups) + len(net.numerics)
    for layer in net.layers:
        if layer.kind == "linear":
            (outputs, inputs), bias = shape(layer.weight), shape(layer.bias)
            if inputs != width or bias != (1, outputs):
                raise CheckpointError(f"{layer.weight} takes {inputs} values and {layer.bias} has {bias[1]}, but {width} and {outputs} are needed")
            width = outputs
        elif layer.kind != "relu":
            raise ValueError(f"unknown kind of layer: {layer.kind}")
    if not net.layers or net.layers[-1].kind != "linear" or width != m:
        raise CheckpointError(f"the last layer must be linear with one output for each of the {m} items")
    return shapes


def staged(rows: DataFrame, name: str) -> DataFrame:
    path = work_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def tensor(checkpoint: DataFrame, name: str, first: int = 0, last: int | None = None) -> np.ndarray:
    """Rows ``first`` to ``last`` (all by default) of a tensor that is known to fit into memory."""
    rows = checkpoint.where((F.col("tensor") == name) & (F.col("row") >= first))
    rows = rows if last is None else rows.where(F.col("row") < last)
    found = {r.row: r["values"] for r in rows.select("row", "values").toLocalIterator()}
    return np.array([found[i] for i in sorted(found)], float)


def numbers(column: pa.Array, *shape: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, *shape)


def chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Slices of so few rows that rows x width stays bounded."""
    rows = max(1, CHUNK_VALUES // width)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def network_ids(df: DataFrame, net: Architecture, shapes: dict[str, tuple[int, int]], m: int, index: str, label: str, settings: Settings) -> DataFrame:
    """idx, label, ids (one per categorical, set_length per item set) and the numerics; unknown ids become the table's last row."""
    def rows_of(lookup: Lookup) -> Column:
        last = F.lit(shapes[lookup.tensor][0] - 1).cast("bigint")
        own = (pad_item_set(F.col(lookup.column), m, settings.set_truncate, settings.set_length) if lookup.pooling
               else F.array(F.col(lookup.column).cast("bigint")))
        return F.transform(own, lambda i: F.when(i.between(0, last), i).otherwise(last))
    ids = [rows_of(lookup) for lookup in net.lookups]
    return df.select(F.col(index).cast("bigint").alias("idx"), F.col(label).cast("bigint").alias("label"), F.concat(*ids).alias("ids"),
                     F.array(*[F.col(c).cast("double") for c in net.numerics]).alias("numerics"))


def used_rows(inputs: DataFrame, checkpoint: DataFrame, tensors: list[str]) -> DataFrame:
    """needed_by, tensor, row, vector: the table rows that each block of examples looks up, found by a join.

    A row is sent once to a block, however many of its examples share it, and in the precision it was saved in.
    """
    names = F.array(*[F.lit(t) for t in tensors])
    slots = inputs.select(F.col("block").alias("needed_by"), F.posexplode("ids").alias("slot", "row"))
    used = slots.select("needed_by", F.get(names, F.col("slot")).alias("tensor"), "row").distinct()
    tables = checkpoint.where(F.col("tensor").isin(*set(tensors))).select("tensor", F.col("row").cast("bigint").alias("row"), F.col("values").alias("vector"))
    return used.join(tables, ["tensor", "row"]).select("needed_by", "tensor", "row", "vector")


def in_blocks(inputs: DataFrame) -> DataFrame:
    """The examples, written once, with the number of their ``block``: larger tables get more blocks, not larger ones."""
    inputs = staged(inputs, "network-inputs")
    blocks = max(inputs.sparkSession.sparkContext.defaultParallelism, inputs.count() // BLOCK_EXAMPLES)
    return inputs.withColumn("block", F.pmod(F.xxhash64("idx"), F.lit(blocks)))


def hidden_values(df: DataFrame, checkpoint: DataFrame, net: Architecture, shapes: dict[str, tuple[int, int]], m: int, index: str, label: str,
                  settings: Settings, limit_bytes: int, joined: bool) -> DataFrame:
    """idx, label and ``hidden``: what reaches the last layer. Only the hidden layers must fit the limit."""
    size = lambda names: 8 * sum(rows * width for rows, width in (shapes[n] for n in names))
    hidden = [n for layer in net.layers[:-1] for n in (layer.weight, layer.bias) if n]
    if size(hidden) > limit_bytes:
        raise CheckpointError(f"the hidden layers hold {size(hidden)} bytes, above the limit of {limit_bytes}")
    inputs = network_ids(df, net, shapes, m, index, label, settings)
    slots = [settings.set_length if lookup.pooling else 1 for lookup in net.lookups]
    tables = sorted({lookup.tensor for lookup in net.lookups})
    joined = joined or size(tables) + size(hidden) > limit_bytes
    values = df.sparkSession.sparkContext.broadcast({n: tensor(checkpoint, n) for n in hidden + ([] if joined else tables)})
    widest = max(sum(n * shapes[lookup.tensor][1] for n, lookup in zip(slots, net.lookups)), *(max(shapes[n]) for n in hidden or tables))

    def run(batches: Iterator[pa.RecordBatch], vectors: Callable[[str, np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, widest):
            ids, x, at = numbers(batch.column("ids"), sum(slots)), [], 0
            for lookup, n in zip(net.lookups, slots):
                x.append(POOLS[lookup.pooling or "sum"](vectors(lookup.tensor, ids[:, at:at + n]), axis=1))
                at += n
            h = np.hstack([*x, numbers(batch.column("numerics"), len(net.numerics))])
            for layer in net.layers[:-1]:
                h = np.maximum(h, 0) if layer.kind == "relu" else h @ values.value[layer.weight].T + values.value[layer.bias]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(h) + 1) * h.shape[1], pa.int32()), pa.array(h.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("idx"), batch.column("label"), lists], ["idx", "label", "hidden"])

    def run_block(examples: pa.Table, found: pa.Table) -> pa.Table:
        own = {}
        for name in tables:
            part = found.filter(pc.equal(found["tensor"], name)).sort_by("row").combine_chunks()
            own[name] = part["row"].to_numpy(), numbers(part["vector"].combine_chunks(), shapes[name][1])

        def vectors(name: str, ids: np.ndarray) -> np.ndarray:
            rows, table = own[name]
            return table[np.searchsorted(rows, ids)].astype(float)
        return pa.Table.from_batches(run(examples.to_batches(), vectors))

    schema = "idx bigint, label bigint, hidden array<double>"
    if not joined:
        return inputs.mapInArrow(lambda batches: run(batches, lambda name, ids: values.value[name][ids]), schema)
    inputs = in_blocks(inputs)
    found = used_rows(inputs, checkpoint, [lookup.tensor for lookup, n in zip(net.lookups, slots) for _ in range(n)])
    return inputs.groupBy("block").cogroup(found.groupBy("needed_by")).applyInArrow(run_block, schema)


def range_scores(weight: np.ndarray, bias: np.ndarray, first: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per example, over the items from ``first`` on: the best and its value, the log of the summed exponentials, and the label's value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, max(weight.shape)):
            z = numbers(batch.column(2), weight.shape[1]) @ weight.T + bias
            top, label = z.max(axis=1), batch.column(1).fill_null(-1).to_numpy() - first
            own = np.take_along_axis(z, label.clip(0, z.shape[1] - 1)[:, None], 1)[:, 0]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(top), pa.array(first + z.argmax(axis=1)),
                 pa.array(top + np.log(np.exp(z - top[:, None]).sum(axis=1))), pa.array(own, mask=(label < 0) | (label >= z.shape[1]))],
                ["idx", "label", "top", "item", "log_sum", "own"])
    return run


def score_items(hidden: DataFrame, checkpoint: DataFrame, layer: Layer, shape: tuple[int, int], limit_bytes: int) -> DataFrame:
    """idx, label, prediction, prediction_logp and label_logp from the last layer, of which only ``limit_bytes`` are in memory at once."""
    items, width = shape
    step = max(1, limit_bytes // (8 * (width + 1)))
    if step < items:
        hidden = staged(hidden, "hidden-values")
    parts = []
    for first in range(0, items, step):
        biases = checkpoint.where(F.col("tensor") == layer.bias).select(F.slice("values", first + 1, step)).first()[0]
        part = hidden.mapInArrow(range_scores(tensor(checkpoint, layer.weight, first, first + step), np.array(biases, float), first),
                                 "idx bigint, label bigint, top double, item bigint, log_sum double, own double")
        parts.append(part if step >= items else staged(part, "item-range-scores"))
    merged = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            merged = merged.unionByName(part)
        best = F.max(F.struct("top", (-F.col("item")).alias("lower")))
        merged = merged.groupBy("idx", "label").agg(best.alias("best"), F.max("own").alias("own"), F.collect_list("log_sum").alias("sums"))  # one per range
        highest = F.array_max("sums")
        total = highest + F.log(F.aggregate("sums", F.lit(0.0), lambda s, x: s + F.exp(x - highest)))
        merged = merged.select("idx", "label", F.col("best.top").alias("top"), (-F.col("best.lower")).alias("item"), "own", total.alias("log_sum"))
    return merged.select("idx", "label", F.col("item").alias("prediction"), (F.col("top") - F.col("log_sum")).alias("prediction_logp"),
                         (F.col("own") - F.col("log_sum")).alias("label_logp"))


def score(df: DataFrame, checkpoint: DataFrame, net: Architecture, m: int, index: str = "idx", label: str = "label",
          settings: Settings = DEFAULT_SETTINGS, limit_bytes: int = DEFAULT_BROADCAST_LIMIT, joined: bool = False) -> DataFrame:
    """Prediction (the lowest best item) and log-probabilities of every example.

    ``df`` has one row per index. With ``joined``, tables are looked up by joins whatever their
    size. Item sets are cut and padded by ``settings``, padding included
    in the pooling; null ids and those outside a table use its last row. Labels outside the
    items have no label_logp. A CheckpointError tells which tensors don't fit together.
    """
    shapes = check_architecture(net, checkpoint, m)
    hidden = hidden_values(df, checkpoint, net, shapes, m, index, label, settings, limit_bytes, joined)
    return score_items(hidden, checkpoint, net.layers[-1], shapes[net.layers[-1].weight], limit_bytes)
