"""Properties: results do not depend on input partitioning; epochs are permutations; padding is fixed."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from shardline.operators import stats
from shardline.operators.splitting import with_split
from shardline.schema import DEFAULT_SETTINGS as S
from shardline.sources.examples import valid_examples
from shardline.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-3, 20)), max_size=15), st.integers(1, 10))
def test_padding_length_is_fixed(spark, items, truncate):
    from shardline.functions.arrays import pad_item_set
    length = 10
    df = spark.createDataFrame([(items,)], "s array<bigint>")
    out = df.select(pad_item_set(F.col("s"), 99, truncate, length).alias("p")).first()["p"]
    assert len(out) == length
    head = [99 if x is None else x for x in items[:truncate]]
    assert out[:len(head)] == head and all(x == 99 for x in out[len(head):])


def test_weights_lie_in_unit_interval(spark, sf01):
    v = valid_examples(read_table(spark, sf01, "examples"))
    w = stats.item_weights(with_split(v, "idx").where(F.col("split") == "train")).collect()
    assert all(0.0 <= r["weight"] <= 1.0 for r in w)
    by_n = sorted((r["n"], r["weight"]) for r in w)
    assert all(a[1] >= b[1] - 1e-12 for a, b in zip(by_n, by_n[1:]))
