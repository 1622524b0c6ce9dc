import pytest

from shardline.llm import mixing

SCHEMA = "doc_id long, source string, text string, target string"


def water_fill(sizes, weights, budget, epochs):
    """Targets by halving the level until the clamped shares meet the budget."""
    low, high = 0.0, 1e9
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (mid, high) if sum(min(epochs * s, mid * w) for s, w in zip(sizes, weights)) < budget else (low, mid)
    return [min(epochs * s, low * w) for s, w in zip(sizes, weights)]


def test_targets_and_taken_words(spark, prose):
    counts = {"a": 3, "b": 120, "c": 200, "d": 40, None: 30}
    rows = [(1000 * k + i, s, prose(5 + i % 17, i), "clash") for k, (s, n) in enumerate(counts.items()) for i in range(n)]
    rows += [(None, "b", None, None), (7, "b", "", None), (8, "e", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs, max_epochs=3.0).collect()
    again = mixing.mix_sources(docs.repartition(5), max_epochs=3.0).collect()
    key = lambda r: (str(r.doc_id), str(r.source), r.repeats)
    assert sorted(map(key, mixed)) == sorted(map(key, again)) and len(mixed) == len(rows)
    sources = ["a", "b", "c", "d", "e", None]
    sizes = [sum(r.size for r in mixed if r.source == s) for s in sources]
    expected = water_fill(sizes, [5, 2, 1, 5, 2, 1], sum(sizes), 3.0)
    for s, size, target in zip(sources, sizes, expected):
        own = [r for r in mixed if r.source == s]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(target, abs=1e-6)
        assert abs(sum(r.size * r.repeats for r in own) - target) <= 11
        assert all(r.repeats <= 3 for r in own)


def test_given_weights_budget_and_copies(spark, prose):
    docs = spark.createDataFrame([(i, "ab"[i % 2], prose(10, i), None) for i in range(100)], SCHEMA)
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    mixed = mixing.mixed_documents(docs, weights=weights, budget=1200.0)
    assert mixed.columns == docs.columns
    got = mixed.groupBy("source").count().collect()
    assert [(r.source, r["count"]) for r in got] == [("a", 120)]


def test_long_documents_do_not_end_a_sample(spark):
    sizes = [400] * 1000 + [200_000, 80_000, 60_000]
    docs = spark.createDataFrame([(i, "a", "w " * n, None) for i, n in enumerate(sizes)], SCHEMA).cache()
    for seed in range(12):
        mixed = mixing.mix_sources(docs, budget=90_000.0, seed=seed)
        taken = mixed.selectExpr("sum(size * repeats)").first()[0]
        assert abs(taken - 90_000) <= 400, seed


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
