"""Simple rankings and similar items, worked out by hand or by comparing all pairs."""

import numpy as np
import pytest

from shardline.operators import rankings
from shardline.plans import evaluation_jobs
from shardline.sources.tables import read_table


def test_rules_by_hand(spark):
    schema = "idx long, label long, industry long, items array<long>"
    train = spark.createDataFrame([(1, 0, 5, []), (2, 0, 5, []), (3, 1, 6, []), (4, 1, None, []), (5, 2, 6, []), (6, 9, 6, []), (7, None, 6, [])], schema)
    test = spark.createDataFrame([(10, 0, 5, [3, None, 9, 3, 0]), (11, 1, 6, [1]), (12, 2, None, None), (13, 3, 5, [3]), (14, 9, 5, [9])], schema)
    ranked = spark.createDataFrame([(10, 1), (11, 5), (12, 6), (13, 2), (14, None)], "idx long, label_rank long")
    got = {r.method: tuple(r)[1:] for r in rankings.compare_rankings(train, test, ranked, 4, "industry", "items").collect()}
    # 'popular' puts 0 before 1, as they tie; nothing ranks item 3 but the sets
    assert got == {"network": (4, 0.25, 0.75), "popular": (4, 0.25, 0.75), "industry": (4, 0.5, 0.5), "recent": (4, 0.5, 0.75)}
    none = rankings.compare_rankings(train, test.where("label = 9"), ranked, 4, "industry", "items").collect()
    assert {tuple(r)[1:] for r in none} == {(0, None, None)} and len(none) == 4


@pytest.mark.parametrize("limit", [1 << 30, 700])
def test_similar_items_by_all_pairs(spark, limit):
    rng = np.random.default_rng(4)
    rows = rng.integers(-3, 4, (40, 8)).astype(float)
    rows[5], rows[6], rows[7] = 0, rows[8], 2 * rows[8]
    saved = spark.createDataFrame([("t", i, row.tolist()) for i, row in enumerate(rows)], "tensor string, row int, values array<float>")
    got = {}
    for r in rankings.most_similar(saved, "t", 39, 10, limit).collect():
        got.setdefault(r.item, {})[r["rank"]] = (r.similar_item, r.similarity)
    assert got.keys() == set(range(39)) - {5}
    for i, best in got.items():
        cosine = lambda j: round(float(rows[i] @ rows[j] / np.linalg.norm(rows[i]) / np.linalg.norm(rows[j])), 9)
        want = sorted(((-cosine(j), j) for j in range(39) if j not in (i, 5)))[:10]
        assert [best[k] for k in range(1, 11)] == [(j, pytest.approx(-c, abs=2e-9)) for c, j in want]


def test_jobs_over_the_given_tables(spark, sf001):
    assert {r.method for r in evaluation_jobs.compare_baselines(spark, sf001).collect()} == set(rankings.METHODS)
    m = read_table(spark, sf001, "merchant_index").count()
    assert evaluation_jobs.similar_merchants(spark, sf001).count() == m * min(10, m - 1)
