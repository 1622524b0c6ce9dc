"""Saved network weights: the parameter table, its checks and its in-memory form.

A checkpoint is a table ``(tensor, row, values array<float>)`` with one row per
tensor row. Tensors: ``embedding.<categorical column>`` (last row is the unknown
row), ``embedding_bag.<item-set column>`` (M + 1 rows), ``fc0.weight`` (hidden x
input), ``fc0.bias``, ``fc1.weight`` (M x hidden) and ``fc1.bias``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.schema import DEFAULT_ROLES, Roles

# Largest model, in bytes of float64 values, that is collected and broadcast to
# executors; above it examples are scored with embedding lookups as joins.
DEFAULT_BROADCAST_LIMIT = 1 << 30

DENSE = ("fc0.weight", "fc0.bias", "fc1.weight", "fc1.bias")


class CheckpointError(ValueError):
    """A checkpoint is missing, unreadable or does not fit the network."""


def emb_name(column: str) -> str:
    return f"embedding.{column}"


def bag_name(column: str) -> str:
    return f"embedding_bag.{column}"


def tensor_summary(checkpoint: DataFrame) -> DataFrame:
    """Per tensor: rows, numbering facts, widths and whether the last row is all zeros."""
    c = checkpoint.select("tensor", "row", "values").distinct()
    return (c.groupBy("tensor").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("row").alias("rows"),
        F.min("row").alias("min_row"), F.max("row").alias("max_row"),
        F.min(F.size("values")).alias("min_w"), F.max(F.size("values")).alias("max_w"),
        F.max_by("values", "row").alias("_last"))
        .withColumn("zero_last_row", F.forall("_last", lambda x: x == 0)).drop("_last"))


def check_checkpoint(checkpoint: DataFrame, m: int, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """tensor, rows, width, zero_last_row, ok: the shape checks of every tensor.

    The summary has one row per tensor, so it is collected to apply the
    cross-tensor rules (input width, hidden size, item count).
    """
    spark = checkpoint.sparkSession
    facts = {r["tensor"]: r.asDict() for r in tensor_summary(checkpoint).collect()}

    def width(t):
        f = facts.get(t)
        return None if f is None else f["max_w"]

    def rows(t):
        f = facts.get(t)
        return None if f is None else f["rows"]

    emb_widths = [width(emb_name(c)) for c in roles.categoricals]
    bag_widths = [width(bag_name(s)) for s in roles.item_sets]
    out = []
    for t, f in sorted(facts.items()):
        ok = (f["min_row"] == 0 and f["max_row"] == f["rows"] - 1 and f["n"] == f["rows"]
              and f["min_w"] == f["max_w"])
        if t in [bag_name(s) for s in roles.item_sets]:
            ok = ok and f["rows"] == m + 1 and f["max_w"] == roles.item_set_widths[roles.item_sets.index(t.split(".", 1)[1])]
        elif t.startswith("embedding."):
            ok = ok and bool(f["zero_last_row"])
        elif t == "fc0.weight":
            expect = len(roles.numerics) + sum(w or 0 for w in bag_widths) + sum(w or 0 for w in emb_widths)
            ok = ok and f["max_w"] == expect and None not in emb_widths and None not in bag_widths
        elif t == "fc0.bias":
            ok = ok and f["max_w"] == rows("fc0.weight") == width("fc1.weight")
        elif t == "fc1.weight":
            ok = ok and f["rows"] == m and f["max_w"] == rows("fc0.weight")
        elif t == "fc1.bias":
            ok = ok and f["max_w"] == m
        out.append((t, int(f["rows"]), int(f["max_w"]), bool(f["zero_last_row"]), bool(ok)))
    return spark.createDataFrame(out, "tensor string, rows bigint, width int, zero_last_row boolean, ok boolean")


@dataclass
class Network:
    """The scoring network in float64 arrays (row j of a weight matrix is output j)."""

    categorical: list[np.ndarray]
    item_sets: list[np.ndarray]
    w0: np.ndarray
    b0: np.ndarray
    w1: np.ndarray
    b1: np.ndarray

    @property
    def items(self) -> int:
        return self.w1.shape[0]

    def nbytes(self) -> int:
        return sum(a.nbytes for a in [*self.categorical, *self.item_sets, self.w0, self.b0, self.w1, self.b1])

    def tensors(self, roles: Roles = DEFAULT_ROLES) -> dict[str, np.ndarray]:
        d = {emb_name(c): a for c, a in zip(roles.categoricals, self.categorical)}
        d.update({bag_name(s): a for s, a in zip(roles.item_sets, self.item_sets)})
        d.update({"fc0.weight": self.w0, "fc0.bias": self.b0.reshape(1, -1),
                  "fc1.weight": self.w1, "fc1.bias": self.b1.reshape(1, -1)})
        return d

    @classmethod
    def from_tensors(cls, t: dict[str, np.ndarray], roles: Roles = DEFAULT_ROLES) -> "Network":
        return cls([t[emb_name(c)] for c in roles.categoricals], [t[bag_name(s)] for s in roles.item_sets],
                   t["fc0.weight"], t["fc0.bias"].reshape(-1), t["fc1.weight"], t["fc1.bias"].reshape(-1))


def model_bytes(checkpoint: DataFrame) -> int:
    """float64 bytes of all tensor values, measured before anything is collected."""
    v = checkpoint.agg(F.sum(F.size("values"))).first()[0]
    return int(v or 0) * 8


def load_tensors(checkpoint: DataFrame, needed: list[str], limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> dict[str, np.ndarray]:
    """Collect the named tensors into arrays, after checking that their size is bounded."""
    chosen = checkpoint.where(F.col("tensor").isin(needed))
    size = model_bytes(chosen)
    if size > limit_bytes:
        raise CheckpointError(f"tensors hold {size} bytes, above the broadcast limit {limit_bytes}")
    groups: dict[str, dict[int, list]] = {}
    for r in chosen.select("tensor", "row", "values").toLocalIterator():
        groups.setdefault(r["tensor"], {})[int(r["row"])] = r["values"]
    missing = [t for t in needed if t not in groups]
    if missing:
        raise CheckpointError(f"checkpoint lacks tensors: {missing}")
    tensors = {}
    for t, rows in groups.items():
        n = max(rows) + 1
        if sorted(rows) != list(range(n)):
            raise CheckpointError(f"tensor {t} rows are not numbered 0..{n - 1}")
        tensors[t] = np.asarray([rows[i] for i in range(n)], dtype=np.float64)
    return tensors


def load_network(checkpoint: DataFrame, roles: Roles = DEFAULT_ROLES,
                 limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> Network:
    """The whole network of a checkpoint, which must fit the limit."""
    lookups = [emb_name(c) for c in roles.categoricals] + [bag_name(s) for s in roles.item_sets]
    net = Network.from_tensors(load_tensors(checkpoint, [*lookups, *DENSE], limit_bytes), roles)
    width = sum(a.shape[1] for a in net.categorical) + sum(a.shape[1] for a in net.item_sets) + len(roles.numerics)
    if net.w0.shape[1] != width or net.b0.shape[0] != net.w0.shape[0] or net.w1.shape[1] != net.w0.shape[0] \
            or net.b1.shape[0] != net.w1.shape[0]:
        raise CheckpointError("checkpoint tensor shapes do not chain into one network")
    return net


def network_rows(net: Network, roles: Roles = DEFAULT_ROLES) -> list[tuple[str, int, list[float]]]:
    return [(t, i, [float(x) for x in a[i]]) for t, a in net.tensors(roles).items() for i in range(a.shape[0])]
