"""Configured networks against a plain NumPy pass, with tables and item layers below and above the limit."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardline.operators import layers
from shardline.operators.model import CheckpointError
from shardline.schema import Settings

M = 50
SHAPES = {"colour": (5, 3), "bag": (M + 1, 4), "a.w": (8, 13), "a.b": (1, 8), "b.w": (6, 8), "b.b": (1, 6), "c.w": (M, 6), "c.b": (1, M)}
LAYERS = [(0, "linear", "a.w", "a.b"), (1, "relu", None, None), (2, "linear", "b.w", "b.b"), (3, "relu", None, None), (4, "linear", "c.w", "c.b")]
SETTINGS = Settings(set_truncate=2, set_length=3)


@pytest.fixture(scope="module")
def tensors():
    rng = np.random.default_rng(1)
    made = {name: rng.integers(-16, 17, shape) / 16 for name, shape in SHAPES.items()}
    made["c.w"][7] = made["c.w"][3]
    made["c.b"][0, 7] = made["c.b"][0, 3] = 4  # two items that always tie, often for the first place
    return made


@pytest.fixture(scope="module")
def checkpoint(spark, tensors):
    return spark.createDataFrame([(n, i, [float(x) for x in row]) for n, t in tensors.items() for i, row in enumerate(t)],
                                 "tensor string, row int, values array<float>").cache()


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(3)
    ids = lambda: rng.choice([None, [], [rng.choice([None, -1, M + 9, *range(M)]) for _ in range(rng.randrange(5))]])
    return [(i, rng.choice([None, M, *range(M)]), rng.choice([None, 99, 0, 1, 2, 3]), ids(), ids(), rng.random(), rng.random()) for i in range(200)]


def plain(row, tensors, pooling):
    _, label, colour, *sets, u, v = row
    table = tensors["colour"]
    x = [table[colour if colour is not None and colour < len(table) else -1]]
    for items in sets:
        padded = [i if i is not None and 0 <= i < M else M for i in (items or [])[:2]]
        vectors = tensors["bag"][padded + [M] * (3 - len(padded))]
        x.append({"sum": vectors.sum(0), "mean": vectors.mean(0), "max": vectors.max(0)}[pooling])
    h = np.concatenate([*x, [u, v]])
    for name in "ab":
        h = np.maximum(tensors[f"{name}.w"] @ h + tensors[f"{name}.b"][0], 0)
    z = tensors["c.w"] @ h + tensors["c.b"][0]
    logp = z - z.max() - np.log(np.exp(z - z.max()).sum())
    return int(z.argmax()), logp[label] if label is not None and label < M else None


def network(spark, pooling="sum", rows=LAYERS):
    lookups = (layers.Lookup("colour", "colour"), layers.Lookup("first", "bag", pooling), layers.Lookup("second", "bag", pooling))
    return layers.Architecture(lookups, ("u", "v"), layers.read_layers(spark.createDataFrame(rows, layers.LAYERS)))


@pytest.mark.parametrize("pooling, limit", [("sum", 1 << 30), ("mean", 3000), ("max", 1400)])
def test_scores_match_a_plain_pass(spark, checkpoint, tensors, examples, pooling, limit):
    df = spark.createDataFrame(examples, "idx long, label long, colour int, first array<long>, second array<long>, u double, v double")
    got = {r.idx: r for r in layers.score(df, checkpoint, network(spark, pooling), M, settings=SETTINGS, limit_bytes=limit).collect()}
    assert len(got) == len(examples)
    for row in examples:
        prediction, label_logp = plain(row, tensors, pooling)
        r = got[row[0]]
        assert (r.prediction, r.label, r.label_logp is None) == (prediction, row[1], label_logp is None)
        assert label_logp is None or r.label_logp == pytest.approx(label_logp, abs=1e-9)


def test_networks_that_do_not_fit_together(spark, checkpoint):
    check = lambda net, m=M: layers.check_architecture(net, checkpoint, m)
    assert check(network(spark))["c.w"] == (M, 6)
    for rows in (LAYERS[:1] + [(1, "linear", "c.w", "c.b")], LAYERS[:4], [(0, "linear", "gone", "a.b")], [(0, "linear", "a.w", "b.b")]):
        with pytest.raises(CheckpointError):
            check(network(spark, rows=rows))
    with pytest.raises(CheckpointError):
        check(network(spark), M + 1)
    with pytest.raises(CheckpointError):
        network(spark, rows=[LAYERS[0], LAYERS[0]])
    with pytest.raises(ValueError):
        check(network(spark, pooling="median"))


def test_a_shared_table_row_is_sent_once_to_a_block(spark, checkpoint, monkeypatch):
    monkeypatch.setattr(layers, "BLOCK_EXAMPLES", 20)
    inputs = layers.in_blocks(spark.range(1000).selectExpr("id AS idx", "array(id % 2, 3L, 3L) AS ids"))
    found = layers.used_rows(inputs, checkpoint, ["colour", "bag", "bag"])
    assert found.schema["vector"].dataType.simpleString() == "array<float>"  # as saved
    sent = found.groupBy("needed_by").agg(F.count("*").alias("n"), F.count_distinct("tensor", "row").alias("different")).collect()
    assert len(sent) == 50 and all(r.n == r.different <= 3 for r in sent)
