"""Model jobs meet their stated bounds on the sf0.01 tables."""

import math
import os
import threading

import pytest
from pyspark.sql import functions as F

from carepipe.plans import text


def test_term_weights_of_three_descriptions(spark):
    # made-up incidents for the test
    texts = ["Fall, kitchen!", "fall; fall", "the"]
    incidents = spark.createDataFrame([*enumerate(texts)], "incident_id bigint, description string").withColumn(
        "reported_at", F.current_timestamp())
    rows = {r.incident_id: r for r in text.tfidf_text_features(incidents).collect()}
    # weights: count * (ln((1 + 3 texts) / (1 + texts with the term)) + 1), scaled to unit length
    fall, rare = math.log(4 / 3) + 1, math.log(4 / 2) + 1
    assert sorted(w for w in rows[0].tfidf.toArray() if w) == pytest.approx(sorted(
        w / math.hypot(fall, rare, rare) for w in (fall, rare, rare)))
    assert sorted(w for w in rows[1].tfidf.toArray() if w) == pytest.approx(sorted(
        w / math.hypot(2 * fall, rare) for w in (2 * fall, rare)))
    assert rows[0].terms_used == 3 and rows[1].top_terms == ["fall", "fall fall"] and rows[2].terms_used == 0
