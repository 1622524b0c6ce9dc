"""Models above the broadcast limit, vector columns, empty splits, stored settings and quarantines."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from shardline.operators import scoring
from shardline.operators.model import DENSE, CheckpointError, model_bytes
from shardline.plans import common, examples_jobs, scoring_jobs
from shardline.schema import DEFAULT_ROLES, Roles
from shardline.session import work_folder
from shardline.sources.examples import select_roles
from shardline.sources.tables import read_table


def test_large_model_scores_alike_by_joins(spark, sf001):
    saved = scoring_jobs.checkpoint(spark, sf001)
    dense = model_bytes(saved.where(F.col("tensor").isin(*DENSE)))
    assert dense < model_bytes(saved)
    with pytest.raises(CheckpointError):
        scoring_jobs.model.load_network(saved, limit_bytes=dense)
    whole = {r.idx: r for r in scoring_jobs.score_examples(spark, sf001).collect()}
    joined = {r.idx: r for r in scoring_jobs.score_examples_by_joins(spark, sf001, limit_bytes=dense).collect()}
    switched = {r.idx: r for r in scoring_jobs.score_examples(spark, sf001, limit_bytes=dense).collect()}
    assert whole.keys() == joined.keys() == switched.keys()
    for idx, r in whole.items():
        for other in (joined[idx], switched[idx]):
            assert (r.label, r.prediction) == (other.label, other.prediction)
            assert r.label_logp == pytest.approx(other.label_logp, abs=1e-6)


def test_vectors_of_one_number_are_numerics(spark):
    roles = Roles(numerics=("a",), categoricals=(), categorical_widths=(), item_sets=("s",))
    plain = spark.createDataFrame([(1, 0.5, [1], 2), (2, None, [], None)], "idx bigint, a double, s array<bigint>, label bigint")
    vectors = plain.withColumn("a", F.when(F.col("a").isNotNull(), array_to_vector(F.array("a"))))
    assert select_roles(vectors, roles).collect() == select_roles(plain, roles).collect()
    with pytest.raises(Exception, match="several numbers"):
        select_roles(plain.withColumn("a", array_to_vector(F.array(F.lit(1.0), F.lit(2.0)))), roles).collect()


def test_examples_without_a_numeric_are_kept_aside(spark, odd):
    out = work_folder(spark, "held-back")
    valid = examples_jobs.assemble_numeric(spark, odd, quarantine=out).count()
    held = spark.read.parquet(out)
    assert held.count() > 0
    assert valid + held.count() == select_roles(common.examples(spark, odd), DEFAULT_ROLES).distinct().count()


def test_largest_of_an_empty_set_is_zero():
    table = np.array([[-1.0, 2.0], [0.0, 0.0]])
    assert scoring.pooled(table, np.array([[1, 1], [0, 1]]), "max", mask_padding=True).tolist() == [[0.0, 0.0], [-1.0, 2.0]]
