"""Trees read from saved models score like Spark ML, and contributions add up."""

import os

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from carepipe.operators.trees import TreeEnsemble, explain_scores, read_ensemble, score_replaced, score_rows

NAMES = ["a", "b", "unused", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    made = spark.range(400).select("id", *[(F.pmod(F.xxhash64("id", F.lit(n)), F.lit(1000)) / 1000).alias(n) for n in NAMES]).withColumn("unused", F.lit(1.0))
    return made.withColumn("label", (F.col("a") + F.col("b") * F.col("c") > 0.8).cast("double")).withColumn(
        "a", F.when(F.col("id") % 11 > 0, F.col("a"))).cache()


@pytest.mark.parametrize("boosted", [True, False])
def test_scores_equal_the_model(spark, rows, boosted, tmp_path):
    estimator = GBTClassifier(maxIter=8, maxDepth=4, seed=1) if boosted else RandomForestClassifier(numTrees=8, maxDepth=5, seed=1)
    model = Pipeline(stages=[VectorAssembler(inputCols=NAMES, outputCol="features", handleInvalid="keep"), estimator]).fit(rows.where("a is not null"))
    model.save(os.path.join(tmp_path, "model"))
    trees = read_ensemble(spark, os.path.join(tmp_path, "model", "stages", "1_*"), boosted)
    found = explain_scores(rows, {"m": trees}, NAMES).orderBy("id").collect()
    expected = [r[0] for r in model.transform(rows).orderBy("id").select(vector_to_array("probability")[1]).collect()]
    assert np.allclose([r.m for r in found], expected, atol=1e-9) and len({r.base_score for r in found}) == 1
    assert np.allclose([r.base_score + sum(r.added) for r in found], expected, atol=1e-9)
    assert all(r.added[2] == 0 for r in found) and np.abs([r.added[0] for r in found]).max() > 0.1


@pytest.fixture(scope="module")
def small_trees():
    """Two made-up trees over NAMES: splits on a, then b, and on c."""
    nodes = dict(roots=np.array([0, 5]), feature=np.array([0, 1, -1, -1, -1, 3, -1, -1]), threshold=np.array([.5, .3, -1, -1, -1, .7, -1, -1]),
                 left=np.array([1, 2, -1, -1, -1, 6, -1, -1]), right=np.array([4, 3, -1, -1, -1, 7, -1, -1]),
                 value=np.array([.2, .1, .05, .15, .3, .2, .1, .4]))
    return {"forest": TreeEnsemble(**nodes, boosted=False), "boosted": TreeEnsemble(**nodes, boosted=True)}


def test_scores_alone_equal_explained_scores(rows, small_trees):
    names = [*small_trees, "soft_vote"]
    plain, explained = (found(rows, small_trees, NAMES).orderBy("id").select(names).toPandas() for found in (score_rows, explain_scores))
    assert np.allclose(plain, explained, atol=1e-12) and plain.forest.nunique() == 6


def test_replaced_values_score_like_changed_rows(rows, small_trees):
    made = [[F.lit(None).cast("double"), F.lit(0.2)], [F.col("a"), F.lit(0.9)], [F.lit(5.0), F.lit(6.0)], [F.lit(0.7), F.lit(0.71)]]
    given = rows.withColumn("values", F.array(*[v for pair in made for v in pair]))
    found = np.array([r.scores for r in score_replaced(given, small_trees, NAMES, "values", "id").orderBy("id").collect()])
    changed = [rows] + [rows.withColumn(f, v) for f, pair in zip(NAMES, made) for v in pair]
    expected = [[r[0] for r in score_rows(c, small_trees, NAMES).orderBy("id").select("soft_vote").collect()] for c in changed]
    assert np.allclose(found, np.transpose(expected), atol=1e-12)
