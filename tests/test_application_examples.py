"""Examples per application against a plain loop, over hand-made histories with ties, nulls and a very active borrower."""

import random

import pytest
from pyspark.sql import functions as F

from shardline.operators import application_examples, timeline
from tests.applications import APPS, app, at, loan_tables


@pytest.fixture(scope="module")
def tables(spark):
    return loan_tables(spark)


def test_hand_made_history(tables):
    got = {r.application_id: r for r in application_examples.application_examples(*tables, 3).collect()}
    assert sorted(got) == [2, 3, 4, 5]
    assert (got[2].start_count, got[2].capture_count, got[2].merchant_set, got[2].label) == (1, 0, [0], 1)
    assert (got[3].start_count, got[3].merchant_set, got[3].mean_fico) == (1, [0], 700)
    four = got[4]  # application 2 is captured only at this very moment, 3 before it even started
    assert (four.start_count, four.capture_count, four.merchant_set, four.label) == (3, 2, [0, 1], 2)
    assert (four.mean_amount_requested, four.max_amount_requested, four.mean_fico, four.mean_term) == (20, 30, 750, None)
    assert (four.product_type, four.merchant_industry, four.email_domain, four.time_since_last_app_days) == ("zero_apr", "home_goods", None, 10)
    assert (got[2].product_type, got[2].email_domain, got[2].email_domain_suffix) == ("pay_in_4", "x.example", "example")
    assert (got[5].merchant_set, got[5].label, got[5].account_age_days) == ([], 3, 410)


def test_later_rows_change_nothing_earlier(spark, tables):
    apps, events, *rest = tables
    later = spark.createDataFrame([app(90, 7, 101, 20, "999", 850), app(91, 7, 102, 21)], APPS)
    more = spark.createDataFrame([(9, 4, "captured", at(20)), (10, 1, "captured", at(500))], events.schema)
    before = {r.application_id: r for r in application_examples.application_examples(*tables, 3).collect()}
    after = {r.application_id: r for r in application_examples.application_examples(apps.union(later), events.union(more), *rest, 3).collect()}
    assert all(after[i] == before[i] for i in (2, 3, 4))


def test_a_borrower_with_most_rows_spans_ranges(spark):
    rng = random.Random(2)
    rows = [(i, 5 if rng.random() < 0.8 else rng.randrange(12), rng.randrange(900), rng.choice([None, *range(30)]), rng.random()) for i in range(4000)]
    table = spark.createDataFrame(rows, "id long, user long, at long, item long, x double")
    path = timeline.work_folder(spark, "ranges-test")
    table.repartitionByRange(9, "user", "at").withColumn("range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    assert [r.user for r in timeline.spread_keys(ranged, "user").collect()].count(5) == 1
    known = timeline.running(ranged, "user", "at", {"n": ("sum", F.lit(1)), "top": ("max", F.struct("x", "id"))})
    got = timeline.recent_items(known, ranged, "user", "at", "item", 100, "recent").collect()
    assert len(got) == len(rows)
    for r in rng.sample(got, 400):
        earlier = [o for o in rows if o[1] == r.user and o[2] < r.at]
        latest = {}
        for _, _, t, item, _ in earlier:
            if item is not None and t >= r.at - 100:
                latest[item] = max(t, latest.get(item, t))
        assert r.n == (len(earlier) or None) and r.recent == sorted(latest, key=lambda i: (-latest[i], i))
        assert (r.top and r.top.id) == (max(earlier, key=lambda o: o[4])[0] if earlier else None)
