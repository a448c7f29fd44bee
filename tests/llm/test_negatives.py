"""Hard negatives against brute force, on invented vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepipe.llm import negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, score double, place int, size string"


def made_up_rows():
    """Groups of near vectors with ties, copies, a zero vector and rows that take no part."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 20))
    rows = [(i, int(rng.integers(0, 4)), (centres[i % 6] + rng.normal(scale=0.4, size=20)).tolist()) for i in range(600)]
    rows += [(i, i % 3, rows[0][2]) for i in range(600, 660)]
    rows += [(660, 1, [0.0] * 20), (661, 1, [0.5] * 7), (662, 1, []), (663, 2, [-x for x in rows[0][2]]),
             (664, None, [1.0] * 20), (665, 1, None), (666, 1, [None] + [1.0] * 19), (667, 1, [math.nan] * 20),
             (668, 1, [math.inf] * 20), (669, 1, [3e38] * 20), (None, 1, [1.0] * 20)]
    return rows


def brute_force(rows, k):
    vectors = {i: (label, np.clip(np.floor(np.clip(np.pad(np.array(v, np.float32).astype(float), (0, 20 - len(v))) * 256, -2.0**20, 2.0**20)),
                                  -2**20, 2**20)) for i, label, v in rows
               if None not in (i, label, v) and None not in v and np.isfinite(np.array(v, float)).all()}
    found = []
    for anchor, (label, vector) in vectors.items():
        if anchor % 20 == 0:
            best = sorted((-int(vector @ v), i, other) for i, (other, v) in vectors.items() if i != anchor)
            for score, positive, _ in [b for b in best if b[2] == label][:k]:
                fits = [b for b in best if b[2] != label and 80 * -score <= 100 * -b[0] <= 100 * -score][:k]
                found += [(anchor, positive, rank + 1, b[1], -score, -b[0]) for rank, b in enumerate(fits)]
    return found


@pytest.mark.parametrize("small", [False, True])
def test_negatives_against_brute_force(spark, small, monkeypatch):
    if small:  # several shards, rounds and blocks
        for name, value in {"SHARD_VECTORS": 90, "FIRST_VECTORS": 100, "BLOCK_ANCHORS": 7, "CELLS": 500}.items():
            monkeypatch.setattr(negatives, name, value)
    rows = made_up_rows()
    frame = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)
    found = negatives.mine_hard_negatives(frame, F.col("vec_id") % 20 == 0)
    expected = brute_force(rows, 5)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 300


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert negatives.mine_hard_negatives(none, F.lit(True)).count() == 0


def test_repeated_rows_each_take_a_place(spark):
    rows = [(1, 0, [1.0]), (1, 0, [1.0]), (2, 0, [1.0]), (2, 0, [1.0]), (3, 1, [0.9]), (3, 1, [0.9])]
    found = negatives.mine_hard_negatives(spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA), F.col("vec_id") == 1)
    assert sorted((r.positive_id, r.rank, r.negative_id) for r in found.collect()) == [(2, 1, 3), (2, 1, 3), (2, 2, 3), (2, 2, 3)]
