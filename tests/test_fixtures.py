"""Hand-computed cases for the operators, on small tables built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardline.functions.arrays import log_softmax, pad_item_set
from shardline.functions.hashing import tagged_hash
from shardline.operators import embedding, metrics, scoring, stats
from shardline.schema import Roles, Settings


def test_pad_item_set(spark):
    df = spark.createDataFrame([(0, [1, 2, 3, 4, 5, 6, 7]), (1, [3]), (2, []), (3, None), (4, [None, 2])],
                               "idx bigint, s array<bigint>")
    got = {r["idx"]: r["p"] for r in df.select("idx", pad_item_set(F.col("s"), 9, 5, 10).alias("p")).collect()}
    assert got[0] == [1, 2, 3, 4, 5, 9, 9, 9, 9, 9]
    assert got[1] == [3] + [9] * 9
    assert got[2] == [9] * 10 and got[3] == [9] * 10
    assert got[4] == [9, 2] + [9] * 8


def test_class_weights(spark):
    df = spark.createDataFrame([([0, 1, 2],), ([0, 1],), ([0],), ([0],), ([],)], "merchant_set array<bigint>")
    freq = stats.item_frequency(df)
    bal = {r["item"]: (r["n"], r["weight"]) for r in stats.balanced_weights(freq).collect()}
    assert bal == {0: (4, pytest.approx(7 / 12)), 1: (2, pytest.approx(7 / 6)), 2: (1, pytest.approx(7 / 3))}
    norm = {r["item"]: r["weight"] for r in stats.item_weights(df).collect()}
    assert norm[0] == pytest.approx(0.0) and norm[1] == pytest.approx(1 / 3) and norm[2] == pytest.approx(1.0)
    eq = spark.createDataFrame([([0],), ([1],)], "merchant_set array<bigint>")
    assert sorted(r["weight"] for r in stats.item_weights(eq).collect()) == [1.0, 1.0]


PROBS = [(0, [0.7, 0.2, 0.1], 0), (1, [0.1, 0.6, 0.3], 2), (2, [0.4, 0.4, 0.2], 0),
         (3, [0.2, 0.3, 0.5], 3), (4, [0.25, 0.25, 0.5], 2), (5, [0.1, 0.1, 0.8], 1)]


@pytest.fixture
def scored(spark):
    rows = []
    for idx, p, label in PROBS:
        logp = [math.log(x) for x in p]
        pred = int(np.argmax(p))
        rows.append((idx, label, pred, logp[label] if label < 3 else None, "validation"))
    return spark.createDataFrame(rows, "idx bigint, label bigint, prediction bigint, label_logp double, split string")


def test_whole_table_metrics(spark, scored):
    w = spark.createDataFrame([(0, 0, 0.0), (1, 0, 1 / 3), (2, 0, 1.0)], "item bigint, n bigint, weight double")
    s = stats.attach_weights(scored, w, 3)
    r = {x["split"]: x for x in metrics.split_metrics(s, 3, Settings(), weight="weight").collect()}["validation"]
    assert r["loss"] == pytest.approx(1.094534, abs=1e-6)
    assert r["accuracy"] == pytest.approx(0.6)
    assert r["weighted_loss"] == pytest.approx(0.532930, abs=1e-6)


def test_batch_metrics_and_means(spark, scored):
    b2 = Settings(batch_size=2)
    batches = metrics.batch_metrics(scored, 3, b2, ("validation",)).orderBy("batch").collect()
    assert [round(x["loss"], 6) for x in batches] == [0.780324, 0.916291, 1.497866]
    assert [x["accuracy"] for x in batches] == [0.5, 1.0, 0.5]
    sizes = spark.createDataFrame([("validation", 6)], "split string, rows bigint")
    ev = metrics.evaluate_batches(metrics.batch_metrics(scored, 3, b2, ("validation",)), sizes, b2).first()
    assert ev["loss"] == pytest.approx(1.064827, abs=1e-6) and ev["accuracy"] == pytest.approx(2 / 3)
    b4 = Settings(batch_size=4)
    ev4 = metrics.evaluate_batches(metrics.batch_metrics(scored, 3, b4, ("validation",)), sizes, b4).first()
    assert ev4["loss"] == pytest.approx(0.825646, abs=1e-6) and ev4["accuracy"] == pytest.approx(2 / 3)
    log = spark.createDataFrame([("r", "train", 0, i, x["loss"]) for i, x in enumerate(batches)],
                                "run_id string, split string, epoch int, step int, loss double")
    run = [round(x["running_loss"], 6) for x in metrics.running_loss(log).orderBy("step").collect()]
    assert run == [0.780324, 0.848307, 1.064827]


def test_running_loss_spans_blocks(spark):
    losses = [float(i % 7) if i % 5 else None for i in range(50)]
    log = spark.createDataFrame([("r", "train", 0, i, x) for i, x in enumerate(losses)],
                                "run_id string, split string, epoch int, step int, loss double")
    got = [x["running_loss"] for x in metrics.prefix_sums(
        log, ["run_id", "epoch"], "step",
        {"s": F.coalesce("loss", F.lit(0.0)), "k": F.when(F.col("loss").isNotNull(), 1).otherwise(0)}, block=8)
        .withColumn("running_loss", F.try_divide(F.col("s"), F.col("k"))).orderBy("step").collect()]
    want, acc = [], []
    for x in losses:
        if x is not None:
            acc.append(x)
        want.append(sum(acc) / len(acc) if acc else None)
    assert got[1:] == pytest.approx(want[1:])


def test_split_hash_values(spark):
    df = spark.range(10000).select(F.col("id").alias("idx"))
    h = {r["idx"]: r["h"] for r in df.where("idx < 3").select("idx", tagged_hash("split", 23, "idx").alias("h")).collect()}
    assert h == {0: 2900617790, 1: 12845345, 2: 2508431422}
    u = tagged_hash("split", 23, "idx").cast("double") / 4294967296.0
    assert df.where(u < 0.70).count() == 6981


def test_vocabulary_of_a_column_with_nulls(spark):
    roles = Roles(numerics=("a",), categoricals=("c",), categorical_widths=(4,), item_sets=("s",), item_set_widths=(2,))
    df = spark.createDataFrame([(1,), (None,), (1,)], "c bigint")
    spec = {r["feature"]: r for r in stats.feature_spec(df, 5, roles).collect()}
    assert spec["c"]["vocabulary_size"] == 2 and spec["c"]["max_index"] == 1


def test_item_set_pooling(spark):
    roles = Roles(numerics=("a",), categoricals=(), categorical_widths=(), item_sets=("s",), item_set_widths=(2,))
    table = np.array([[1, 0], [0, 1], [2, 2], [0.5, -0.5]])
    ids = np.array([[0, 2] + [3] * 8])
    assert scoring.pooled(table, ids).tolist() == [[7.0, -2.0]]
    assert scoring.pooled(table, ids, mask_padding=True).tolist() == [[3.0, 2.0]]
    ck = spark.createDataFrame([("embedding_bag.s", i, [float(x) for x in row]) for i, row in enumerate(table)],
                               "tensor string, row int, values array<float>")
    df = spark.createDataFrame([(0, [0, 2])], "idx bigint, s array<bigint>")
    assert embedding.embed_item_set(df, ck, 3, roles).first()["vector"] == [7.0, -2.0]
    assert embedding.embed_item_set(df, ck, 3, roles, mask_padding=True).first()["vector"] == [3.0, 2.0]


def test_log_softmax_is_stable(spark):
    df = spark.createDataFrame([([1000.0, 1001.0, 1002.0],)], "z array<double>")
    got = df.select(log_softmax(F.col("z")).alias("l")).first()["l"]
    assert [round(x, 6) for x in got] == [-2.407606, -1.407606, -0.407606]
    assert [round(x, 6) for x in scoring.log_softmax(np.array([[1000.0, 1001.0, 1002.0]]))[0]] == [
        -2.407606, -1.407606, -0.407606]


def test_best_epoch_later_wins_tie(spark):
    ep = spark.createDataFrame([("r", e, a, 1.0) for e, a in enumerate([0.2, 0.5, 0.5, 0.4])],
                               "run_id string, epoch int, accuracy double, loss double")
    r = metrics.best_epoch(ep).first()
    assert (r["best_epoch"], r["last_epoch"], r["epochs"]) == (2, 3, 4)


def test_salted_join_keeps_join_meaning(spark):
    from shardline.operators.skew import salted_join
    big = spark.createDataFrame([(i, 0 if i % 3 else i % 7, ) for i in range(600)], "rid bigint, k bigint")
    small = spark.createDataFrame([(0, "zero"), (3, "three"), (99, "none")], "k bigint, v string")
    for how in ("inner", "left", "left_anti", "left_semi"):
        want = sorted(tuple(r) for r in big.join(small, "k", how).collect())
        got = sorted(tuple(r) for r in salted_join(big, small, "k", "rid", how, salts=8).select(*big.join(small, "k", how).columns).collect())
        assert got == want, how
