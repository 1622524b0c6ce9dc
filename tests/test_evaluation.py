"""Rankings, registered metrics, calibration, input importance, item pairs and label shares, by hand or brute force."""

import datetime
import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from shardline.operators import evaluation, features, scoring, stats
from shardline.plans import evaluation_jobs, examples_jobs, scoring_jobs
from shardline.schema import Settings
from shardline.sources.examples import RoleError
from shardline.sources.tables import read_table


def test_ranks_and_best_items_break_ties_by_id():
    logp = np.log([[0.2, 0.4, 0.2, 0.2], [0.1, 0.1, 0.1, 0.7]])
    assert scoring.rank_of(logp, np.array([2, 3])).tolist() == [3, 1]
    assert scoring.best_items(logp, np.array([0, 2, 3]), 2).tolist() == [[0, 2], [3, 0]]
    assert scoring.best_items(logp, np.array([1]), 5).tolist() == [[1], [1]]
    assert scoring.best_items(logp, np.array([], dtype=np.int64), 5).shape == (2, 0)


def test_registered_metrics(spark):
    rows = [("test", i, label, 0, -1.0 * rank if rank else None, rank)
            for i, (label, rank) in enumerate([(0, 1), (1, 2), (2, 4), (9, None), (9, None), (9, None), (0, 1)])]
    ranked = spark.createDataFrame(rows, "split string, idx bigint, label bigint, prediction bigint, label_logp double, label_rank bigint")
    registered = {"accuracy": (evaluation.accuracy, {}), "top 2": (evaluation.top_k_accuracy, {"k": 2}),
                  "reciprocal_rank": (evaluation.reciprocal_rank, {})}
    got = {(r.split, r.metric): r.value for r in evaluation.evaluate_metrics(ranked, 9, registered, Settings(batch_size=2)).collect()}
    # full batches: ranks 1 and 2, rank 4 alone, none known; the seventh row is the tail
    assert got == {("test", "accuracy"): pytest.approx(0.25), ("test", "top 2"): pytest.approx(0.5),
                   ("test", "reciprocal_rank"): pytest.approx((0.75 + 0.25) / 2),
                   ("validation", "accuracy"): None, ("validation", "top 2"): None, ("validation", "reciprocal_rank"): None}


def test_calibration(spark):
    rows = [("test", 0, 1, 1, math.log(0.95)), ("test", 1, 2, 1, math.log(0.85)), ("test", 2, 2, 1, math.log(0.15)),
            ("test", 3, 9, 1, math.log(0.5)), ("train", 4, None, 1, -1.0)]
    scored = spark.createDataFrame(rows, "split string, idx bigint, label bigint, prediction bigint, prediction_logp double")
    got = {r.split: r for r in evaluation.calibration(evaluation.calibration_bins(scored, 9)).collect()}
    assert got["test"].known_rows == 3 and got["test"].accuracy == pytest.approx(1 / 3)
    assert got["test"].calibration_error == pytest.approx(0.35) and got["test"].equal_count_error == pytest.approx(0.35)
    assert got["train"].known_rows == 0 and got["train"].accuracy is None and got["validation"].calibration_error is None


def test_default_metrics_agree_with_evaluation(spark, sf01):
    got = {(r.split, r.metric): r.value for r in evaluation_jobs.evaluate_with_metrics(spark, sf01).collect()}
    assert len(got) == 8
    for r in scoring_jobs.evaluate_split(spark, sf01).collect():
        assert got[r.split, "loss"] == pytest.approx(r.loss) and got[r.split, "accuracy"] == pytest.approx(r.accuracy)
        assert r.accuracy <= got[r.split, "reciprocal_rank"] <= 1 and r.accuracy <= got[r.split, "top_k_accuracy"]


def test_input_importance_keeps_the_base(spark, sf01):
    rows = evaluation_jobs.input_importance(spark, sf01).collect()
    test = next(r for r in scoring_jobs.evaluate_all_splits(spark, sf01).collect() if r.split == "test")
    assert len({r.input for r in rows}) == len(rows) == 20
    assert all(r.base_loss == pytest.approx(test.loss) and r.base_accuracy == pytest.approx(test.accuracy) for r in rows)
    assert any(r.blanked_loss != pytest.approx(r.base_loss) for r in rows)


def test_recommendations_match_sorted_scores(spark, sf001):
    got = {}
    for r in evaluation_jobs.recommend_merchants(spark, sf001, k=3).orderBy("idx", "rank").collect():
        got.setdefault(r.idx, []).append((r["rank"], r.item, r.merchant_id, round(r.probability, 9)))
    merchant = {r.merchant_idx: r.merchant_id for r in read_table(spark, sf001, "merchant_index").collect()}
    active = {r.merchant_id for r in read_table(spark, sf001, "merchants").where("status = 'active'").collect()}
    for r in scoring_jobs.log_softmax(spark, sf001).collect():
        best = sorted((i for i in merchant if merchant[i] in active), key=lambda i: (-r.logp[i], i))[:3]
        assert got.pop(r.idx) == [(n, i, merchant[i], round(math.exp(r.logp[i]), 9)) for n, i in enumerate(best, 1)]
    assert not got


def test_item_pairs(spark):
    sets = spark.createDataFrame([([0, 1, 2],), ([1, 0, 0],), ([2, None],), ([],), (None,)], "merchant_set array<bigint>")
    assert {tuple(r) for r in stats.item_cooccurrence(sets).collect()} == {(0, 1, 2), (0, 2, 1), (1, 2, 1)}


def test_label_drift(spark):
    day = lambda month, d: datetime.datetime(2024, month, d, 12, tzinfo=datetime.timezone.utc)
    targets = spark.createDataFrame([(day(1, 1), 3), (day(1, 31), 3), (day(1, 9), 7), (day(2, 1), 7)], "started_at timestamp, label bigint")
    jan, feb = datetime.date(2024, 1, 1), datetime.date(2024, 2, 1)
    assert {(r.month, r.label, r.targets, round(r.share, 6)) for r in features.label_drift(targets).collect()} == {
        (jan, 3, 2, 0.666667), (jan, 7, 1, 0.333333), (feb, 7, 1, 1.0)}


def test_vectors_beside_numbers(spark, tmp_path):
    rows = spark.createDataFrame([(0, 1.5, Vectors.dense([0.0, 2.0])), (1, 2.5, Vectors.sparse(2, {0: 3.0})), (2, 1.0, None), (3, None, Vectors.dense([1.0, 1.0]))],
                                 ["idx", "a", "b"])
    held = str(tmp_path / "held")
    got = {r.idx: r.numeric_features for r in examples_jobs.assemble_vectors(rows, ["a", "b"], held).collect()}
    assert got == {0: [1.5, 0.0, 2.0], 1: [2.5, 3.0, 0.0]}
    assert {r.idx for r in spark.read.parquet(held).collect()} == {2, 3}
    with pytest.raises(RoleError, match="name"):
        examples_jobs.assemble_vectors(rows.selectExpr("idx", "'x' as name"), ["name"])
