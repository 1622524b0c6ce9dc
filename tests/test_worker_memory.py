"""What a Python worker holds doesn't grow with the whole table."""

import numpy as np
from pyspark.sql import functions as F

from shardline.operators import scoring, timeline
from shardline.operators.model import Network


def test_larger_tables_get_more_ranges(spark, monkeypatch):
    monkeypatch.setattr(timeline, "RANGE_ROWS", 100)
    rows = spark.range(4000).select((F.col("id") % 5).alias("key"), F.col("id").alias("at"))
    sizes = [r["count"] for r in timeline.time_ranges(rows, "key", "at").groupBy("range").count().collect()]
    assert sum(sizes) == 4000 and len(sizes) > 30 and max(sizes) < 300


def test_saved_lookup_tables_are_held_in_single_precision():
    rng = np.random.default_rng(4)
    saved = [rng.random(shape).astype(np.float32).astype(np.float64) for shape in ((5, 3), (9, 4), (6, 8), (6,), (8, 6), (8,))]
    net = Network(saved[:1], saved[1:2], *saved[2:])
    small = scoring.compact(net)
    assert small.categorical[0].dtype == small.item_sets[0].dtype == np.float32
    inputs = [np.array([0, -1, 4])], [rng.integers(0, 9, (3, 10))], rng.random((3, 1))
    assert np.array_equal(scoring.features(small, *inputs), scoring.features(net, *inputs))
    trained = Network([saved[0] / 3], saved[1:2], *saved[2:])
    assert scoring.compact(trained).categorical[0] is trained.categorical[0]  # would lose digits
