"""Raw-data features per borrower against values worked out by hand, with ties, nulls and repeats."""

import pytest
from pyspark.sql import functions as F

from shardline.operators import deliveries, dictionary, encoders, features, stats
from shardline.schema import Roles, Settings
from shardline.session import work_folder
from tests.applications import APPS, app, loan_tables

EVERYONE = Settings(split_weights=(1.0, 0.0, 0.0))


@pytest.fixture(scope="module")
def tables(spark):
    return loan_tables(spark)


def test_history_before_the_latest_application(tables):
    apps, events, borrowers, merchants, items = tables
    h, = features.history_features(apps, events, borrowers).collect()  # the other borrower has a single application
    assert (h.user_id, h.start_count, h.capture_count, h.capture_rate) == (7, 4, 3, 0.75)
    assert (h.mean_amount_requested, h.max_amount_requested, h.mean_fico, h.mean_loan_amount) == (20, 30, 750, None)
    assert (h.account_age_days, h.time_since_last_app_days) == (410, 380)
    assert features.item_sets(apps, items).first().merchant_set == []  # all more than a year before
    label = features.target_labels(apps, items, 3).first()
    assert (label.application_id, label.label) == (5, 3)


def test_ties_at_the_end(spark, tables):
    apps, _, _, merchants, items = tables
    tied = spark.createDataFrame([app(1, 1, 101, 0), app(2, 1, 100, 0, product=" "), app(3, 1, 102, 9), app(4, 1, 100, 9)], APPS)
    target, = features.targets(tied).collect()
    assert (target.target_id, target.has_history) == (4, True)
    last = features.last_values(tied, merchants).first()
    assert (last.merchant_industry, last.product_type) == ("home_goods", None)
    assert features.item_sets(tied, items).first().merchant_set == [0, 1]
    assert features.targets(tied.where("application_id > 2")).first().has_history is False
    past = features.history(tied)
    assert features.item_sets(None, items, past).collect() == features.item_sets(tied, items).collect()


def test_top_items(spark, tables):
    apps, merchants = tables[0].union(tables[0]), tables[3]
    more = apps.union(spark.createDataFrame([app(9, 1, 101, 0), app(10, 1, 101, 0)], APPS))
    rows = lambda df: [(r.merchant_id, r.merchant_idx, r.applications) for r in df.orderBy("merchant_idx").collect()]
    assert rows(features.top_items(more, merchants)) == [(100, 0, 3), (101, 1, 3)]
    assert rows(features.top_items(more, merchants, 1)) == [(100, 0, 3)]


def values(spark, rows):
    schema = "user_id long, " + ", ".join(f"{f} string" for f in features.LAST_FEATURES)
    return spark.createDataFrame([(i, v, None, "x", "x", "x", "x") for i, v in rows], schema)


def raw(spark, rows):
    schema = "user_id long, " + ", ".join(f"{f} double" for f in features.RAW_FEATURES)
    return spark.createDataFrame([(i, v, 5.0, *[None] * 11) for i, v in rows], schema)


def test_saved_encoders_know_nothing_later(spark):
    known = values(spark, [(1, "b"), (2, "b"), (3, "c"), (4, "a"), (5, None)])
    index = {(r.feature, r.value): (r["index"], r.train_users) for r in features.index_categories(known, EVERYONE).collect()}
    assert [index["merchant_industry", v] for v in "bac"] == [(0, 2), (1, 1), (2, 1)]
    path = work_folder(spark, "encoders-test")
    encoders.save_encoders(raw(spark, [(1, 2.0), (2, 4.0), (3, None)]), known, path, EVERYONE)
    later = values(spark, [(8, "c"), (9, "new"), (10, None)]).join(raw(spark, [(8, 3.0), (9, 8.0), (10, None)]), "user_id")
    got = {r.user_id: r for r in encoders.encode(spark, later, path).collect()}
    assert {i: r.numerics[:3] for i, r in got.items()} == {8: [0.5, 0.5, None], 9: [3.0, 0.5, None], 10: [None, 0.5, None]}
    assert {i: r.categoricals for i, r in got.items()} == {8: [2, 0, 0, 0, 0, 0], 9: [3, 0, 0, 0, 0, 0], 10: [3, 0, 0, 0, 0, 0]}


def test_refreshed_dictionaries_keep_old_ids(spark):
    old = spark.createDataFrame([(0, 50), (1, 60)], "merchant_idx long, merchant_id long")
    top = spark.createDataFrame([(70, 0), (60, 1), (40, 2)], "merchant_id long, merchant_idx long")
    new = dictionary.refresh_dictionary(old, top, 2)
    assert sorted(map(tuple, new.collect())) == [(0, 50, False, False), (1, 60, False, True), (2, 70, True, True), (3, 40, True, True)]
    again = dictionary.refresh_dictionary(new, top, 4)
    assert again.count() == 4 and again.where("is_new").count() == 0
    saved = [("embedding_bag.merchant_set", i, [float(i), 1.0]) for i in range(3)]
    saved += [("fc1.weight", 0, [1.0]), ("fc1.weight", 1, [3.0]), ("fc1.bias", 0, [2.0, 4.0]), ("fc0.bias", 0, [9.0])]
    grown = dictionary.grow_network(spark.createDataFrame(saved, "tensor string, row int, values array<float>"), 2, 4).collect()
    got = {(r.tensor, r.row): r["values"] for r in grown}
    assert got["embedding_bag.merchant_set", 4] == [2.0, 1.0] and got["embedding_bag.merchant_set", 3] == [0.5, 1.0]
    assert got["fc1.weight", 1] == [3.0] and got["fc1.weight", 2] == [2.0] and got["fc1.bias", 0] == [2.0, 4.0, 3.0, 3.0]
    assert len(got) == len(grown) == 5 + 4 + 2


def test_merged_deliveries_equal_one_pass(spark):
    rows = spark.createDataFrame([("2024-01-01", "a", [1, 1, 2]), ("2024-01-01", None, []), ("2024-02-01", "a", None), ("2024-03-01", "b", [2, None])],
                                 "month string, c string, items array<long>").withColumn("month", F.col("month").cast("date"))
    path = work_folder(spark, "deliveries-test")
    for month in ("2024-01-01", "2024-02-01", "2024-03-01"):
        deliveries.save_deliveries(deliveries.value_counts(rows.where(F.col("month") == month), ("c", "items")), path)
    with pytest.raises(ValueError):
        deliveries.save_deliveries(deliveries.value_counts(rows.where("c = 'b'"), ("c",)), path)
    saved = deliveries.saved_counts(spark, path)
    assert {tuple(r) for r in deliveries.merged_counts(saved).collect()} == {("c", "a", 2), ("c", "b", 1), ("items", "1", 2), ("items", "2", 2)}
    growth = [(r.feature, r.month.month, r.applications, r.new_values, r.vocabulary_size) for r in deliveries.vocabulary_growth(saved).collect()]
    assert sorted(growth) == [("c", 1, 1, 1, 2), ("c", 2, 1, 0, 2), ("c", 3, 1, 1, 3), ("items", 1, 3, 2, 3), ("items", 2, 0, 0, 3), ("items", 3, 1, 0, 3)]


def test_several_item_set_columns(spark):
    roles = Roles(numerics=("x",), categoricals=(), categorical_widths=(), item_sets=("a", "b"), item_set_widths=(2, 2))
    rows = spark.createDataFrame([(1, 0.5, [1, 1], None, 2), (2, 0.5, None, [3, None], None)], "idx long, x double, a array<long>, b array<long>, label long")
    got = {r.idx: (r.a, r.b) for r in stats.model_inputs(rows, 9, roles, Settings(set_truncate=1, set_length=2)).collect()}
    assert got == {1: ([1, 9], [9, 9]), 2: ([9, 9], [3, 9])}
    assert {tuple(r) for r in stats.item_frequency(rows, roles).collect()} == {(1, 2), (3, 1)}
