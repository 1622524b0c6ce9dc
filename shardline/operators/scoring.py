"""Batch scoring: the network's forward pass over a table, in one map stage.

The network is collected once (its size is checked first) and broadcast; each
task runs the forward pass over Arrow batches with NumPy, in bounded chunks so
that rows x items never exceeds a fixed number of values. No shuffle is added:
scoring is a pure map over the input partitions.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardline.functions.arrays import pad_item_set
from shardline.operators.model import Network
from shardline.schema import DEFAULT_ROLES, DEFAULT_SETTINGS, Roles, Settings

# Upper bound on float64 values held per chunk for one matrix (rows x width).
CHUNK_VALUES = 1 << 21


def lookup_rows(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Rows of ``table``; an id that is missing (negative) or past the end selects the last row."""
    last = table.shape[0] - 1
    safe = np.where((ids < 0) | (ids > last), last, ids)
    return table[safe].astype(np.float64, copy=False)


def pooled(table: np.ndarray, ids: np.ndarray, mode: str = "sum", mask_padding: bool = False) -> np.ndarray:
    """Pool the rows of a padded id matrix (n x length); ids outside the table use its last row."""
    last = table.shape[0] - 1
    safe = np.where((ids < 0) | (ids > last), last, ids)
    vecs = table[safe].astype(np.float64, copy=False)
    if mask_padding:
        keep = (safe != last)[..., None]
        vecs = vecs * keep
        if mode == "mean":
            return vecs.sum(axis=1) / np.maximum(keep.sum(axis=1), 1)
        if mode == "max":
            return np.where(keep.any(axis=1), np.where(keep, vecs, -np.inf).max(axis=1, initial=-np.inf), 0.0)  # an empty set gives zeros
    if mode == "sum":
        return vecs.sum(axis=1)
    if mode == "mean":
        return vecs.mean(axis=1)
    if mode == "max":
        return vecs.max(axis=1)
    raise ValueError(f"unknown pooling mode: {mode}")


def compact(net: Network) -> Network:
    """The same network with lookup tables in single precision where that loses nothing, as with saved weights.

    Every Python worker holds a copy, most of which is the item-set table.
    """
    def narrow(table: np.ndarray) -> np.ndarray:
        single = table.astype(np.float32)
        return single if np.array_equal(single, table) else table

    return replace(net, categorical=[narrow(t) for t in net.categorical], item_sets=[narrow(t) for t in net.item_sets])


def features(net: Network, cats: list[np.ndarray], sets: list[np.ndarray], numeric: np.ndarray,
             mode: str = "sum", mask_padding: bool = False) -> np.ndarray:
    parts = [lookup_rows(t, v) for t, v in zip(net.categorical, cats)]
    parts += [pooled(t, s, mode, mask_padding) for t, s in zip(net.item_sets, sets)]
    parts.append(numeric)
    return np.hstack(parts)


def dense(net: Network, x: np.ndarray, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hidden activations and logits; ``keep`` is an optional dropout mask already scaled."""
    h = np.maximum(x @ net.w0.T + net.b0, 0.0)
    if keep is not None:
        h = h * keep
    return h, h @ net.w1.T + net.b1


def log_softmax(z: np.ndarray) -> np.ndarray:
    m = z.max(axis=1, keepdims=True)
    return (z - m) - np.log(np.exp(z - m).sum(axis=1, keepdims=True))


def rank_of(logp: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Place (from 1) of one item per row among all items; the lower id goes first in a tie."""
    own = np.take_along_axis(logp, items[:, None], 1)
    ahead = (logp > own) | ((logp == own) & (np.arange(logp.shape[1]) < items[:, None]))
    return 1 + ahead.sum(axis=1)


def best_items(logp: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """The k candidates (sorted ids) with the highest values per row, best first; the lower id wins a tie."""
    left = logp[:, candidates]
    places = np.empty((len(left), min(k, len(candidates))), dtype=np.int64)
    for i in range(places.shape[1]):  # k passes cost less than sorting all items
        places[:, i] = left.argmax(axis=1)
        np.put_along_axis(left, places[:, i:i + 1], -np.inf, 1)
    return candidates[places]


OUTPUTS = {
    "scores": T.StructType([
        T.StructField("idx", T.LongType()), T.StructField("label", T.LongType()),
        T.StructField("prediction", T.LongType()), T.StructField("prediction_logp", T.DoubleType()),
        T.StructField("label_logp", T.DoubleType())]),
    "ranks": T.StructType([
        T.StructField("idx", T.LongType()), T.StructField("label", T.LongType()),
        T.StructField("prediction", T.LongType()), T.StructField("label_logp", T.DoubleType()),
        T.StructField("label_rank", T.LongType())]),
    "features": T.StructType([T.StructField("idx", T.LongType()), T.StructField("features", T.ArrayType(T.DoubleType()))]),
    "logits": T.StructType([T.StructField("idx", T.LongType()), T.StructField("logits", T.ArrayType(T.DoubleType()))]),
    "logp": T.StructType([T.StructField("idx", T.LongType()), T.StructField("logp", T.ArrayType(T.DoubleType()))]),
}


def _list_array(mat: np.ndarray) -> pa.Array:
    n, w = mat.shape
    offsets = pa.array(np.arange(0, (n + 1) * w, w, dtype=np.int64), type=pa.int64())
    return pa.LargeListArray.from_arrays(offsets, pa.array(mat.ravel(), type=pa.float64())).cast(pa.list_(pa.float64()))


def _ids(col: pa.Array) -> np.ndarray:
    return np.asarray(col.fill_null(-1).to_numpy(zero_copy_only=False), dtype=np.int64)


def _fixed(col: pa.Array, width: int) -> np.ndarray:
    vals = col.flatten().fill_null(-1) if pa.types.is_integer(col.type.value_type) else col.flatten()
    return np.asarray(vals.to_numpy(zero_copy_only=False)).reshape(-1, width)


def score_batches(batches, net_bc, output: str, n_cats: int, n_sets: int, set_length: int, n_num: int,
                  mode: str, mask_padding: bool):
    net: Network = net_bc.value
    m = net.items
    width = max(m, net.w0.shape[1], net.w0.shape[0])
    chunk = max(1, CHUNK_VALUES // width)
    for rb in batches:
        for start in range(0, rb.num_rows, chunk):
            b = rb.slice(start, chunk)
            idx = b.column(0)
            cats = [_ids(b.column(2 + i)) for i in range(n_cats)]
            sets = [_fixed(b.column(2 + n_cats + j), set_length) for j in range(n_sets)]
            num = _fixed(b.column(2 + n_cats + n_sets), n_num).astype(np.float64)
            x = features(net, cats, sets, num, mode, mask_padding)
            if output == "features":
                yield pa.RecordBatch.from_arrays([idx, _list_array(x)], ["idx", "features"])
                continue
            _, z = dense(net, x)
            if output == "logits":
                yield pa.RecordBatch.from_arrays([idx, _list_array(z)], ["idx", "logits"])
                continue
            logp = log_softmax(z)
            if output == "logp":
                yield pa.RecordBatch.from_arrays([idx, _list_array(logp)], ["idx", "logp"])
                continue
            label_col = b.column(1)
            label = _ids(label_col)
            pred = np.argmax(z, axis=1)
            rows = np.arange(len(pred))
            known = (label >= 0) & (label < m)
            own = np.where(known, label, 0)
            llp = np.where(known, logp[rows, own], np.nan)
            if output == "ranks":
                yield pa.RecordBatch.from_arrays(
                    [idx, label_col, pa.array(pred.astype(np.int64)), pa.array(llp, mask=~known),
                     pa.array(rank_of(logp, own), mask=~known)],
                    ["idx", "label", "prediction", "label_logp", "label_rank"])
                continue
            yield pa.RecordBatch.from_arrays(
                [idx, label_col, pa.array(pred.astype(np.int64)), pa.array(logp[rows, pred]),
                 pa.array(llp, mask=~known)],
                ["idx", "label", "prediction", "prediction_logp", "label_logp"])


def network_input(df: DataFrame, m: int, roles: Roles = DEFAULT_ROLES, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The columns the forward pass reads, in its order; padding runs in the JVM."""
    num = (F.col("numeric_features").cast("array<double>") if "numeric_features" in df.columns
           else F.array(*[F.col(c).cast("double") for c in roles.numerics]))
    return df.select(
        F.col(roles.index).cast("bigint"), F.col(roles.label).cast("bigint"),
        *[F.col(c).cast("bigint") for c in roles.categoricals],
        *[pad_item_set(F.col(s), m, settings.set_truncate, settings.set_length).alias(s) for s in roles.item_sets],
        num.alias("numeric_features"))


def score(df: DataFrame, net: Network, output: str = "scores", roles: Roles = DEFAULT_ROLES,
          settings: Settings = DEFAULT_SETTINGS, mode: str = "sum", mask_padding: bool = False) -> DataFrame:
    """Run the forward pass over every row of ``df`` (role columns) and emit ``output``.

    ``scores`` gives idx, label, prediction, prediction_logp and label_logp;
    ``ranks`` gives the label's place among all items instead of prediction_logp;
    ``features``, ``logits`` and ``logp`` give the named per-row array.
    """
    if output not in OUTPUTS:
        raise ValueError(f"unknown output: {output}")
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(compact(net))
    m = net.items
    inp = network_input(df, m, roles, settings)
    args = (output, len(roles.categoricals), len(roles.item_sets), settings.set_length, len(roles.numerics),
            mode, mask_padding)
    return inp.mapInArrow(lambda it: score_batches(it, bc, *args), OUTPUTS[output])


def recommend(df: DataFrame, net: Network, candidates: list[int], k: int, roles: Roles = DEFAULT_ROLES,
              settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """idx, rank, item, probability: the ``k`` likeliest candidate items of every row, or all if there are fewer.

    Probabilities are over all items. Only the chosen items leave the map stage.
    """
    bc = df.sparkSession.sparkContext.broadcast(net)
    allowed = np.array(sorted({c for c in candidates if 0 <= c < net.items}), dtype=np.int64)
    args = ("logp", len(roles.categoricals), len(roles.item_sets), settings.set_length, len(roles.numerics), "sum", False)

    def run(batches):
        for rb in score_batches(batches, bc, *args):
            logp = _fixed(rb.column(1), bc.value.items)
            items = best_items(logp, allowed, k)
            ranks = np.broadcast_to(np.arange(1, items.shape[1] + 1, dtype=np.int32), items.shape)
            yield pa.RecordBatch.from_arrays(
                [rb.column(0).take(pa.array(np.repeat(np.arange(len(items)), items.shape[1]))), pa.array(ranks.ravel()),
                 pa.array(items.ravel()), pa.array(np.exp(np.take_along_axis(logp, items, 1)).ravel())],
                ["idx", "rank", "item", "probability"])

    return network_input(df, net.items, roles, settings).mapInArrow(run, "idx bigint, rank int, item bigint, probability double")


def _dense_vectors(batches, layers_bc, width: int, n_out: int):
    layers = layers_bc.value
    chunk = max(1, CHUNK_VALUES // max(width, n_out, max(w.shape[0] for w, _ in layers)))
    for rb in batches:
        for start in range(0, rb.num_rows, chunk):
            b = rb.slice(start, chunk)
            x = np.asarray(b.column(1).flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(-1, width)
            for i, (w, bias) in enumerate(layers):
                x = x @ w.T + (0.0 if bias is None else bias)
                if i < len(layers) - 1:
                    x = np.maximum(x, 0.0)
            logp = log_softmax(x)
            label = _ids(b.column(2))
            pred = np.argmax(x, axis=1)
            ok = (label >= 0) & (label < n_out)
            rows = np.arange(len(pred))
            llp = np.where(ok, logp[rows, np.where(ok, label, 0)], np.nan)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(pred.astype(np.int32)), b.column(2), pa.array(llp, mask=~ok)],
                ["id", "prediction", "label", "label_logp"])


def score_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str,
                  layers: list[tuple[np.ndarray, np.ndarray | None]]) -> DataFrame:
    """Score fixed-width vectors with a dense ReLU network (layers of weight, bias; no bias if None).

    Rows whose vector is null, of the wrong width or holding a null are skipped.
    Emits id, prediction (first index of the largest logit), label and the
    label's log-probability (null for labels outside the classes).
    """
    width = layers[0][0].shape[1]
    n_out = layers[-1][0].shape[0]
    v = F.col(vector_col)
    ok = v.isNotNull() & (F.size(v) == width) & ~F.exists(v, lambda x: x.isNull())
    inp = df.where(ok).select(F.col(id_col).cast("bigint"), v.cast("array<double>"), F.col(label_col).cast("int"))
    bc = df.sparkSession.sparkContext.broadcast(layers)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("prediction", T.IntegerType()),
                           T.StructField("label", T.IntegerType()), T.StructField("label_logp", T.DoubleType())])
    return inp.mapInArrow(lambda it: _dense_vectors(it, bc, width, n_out), schema).withColumnRenamed("id", id_col)
