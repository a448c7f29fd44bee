"""The draw against a version in plain Python, on invented texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from carepipe.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, rank string, weight string, key string"


def made_up_texts():
    rng = np.random.default_rng(8)
    texts = [" ".join(f"W{x}" for x in rng.integers(0, 60 if i % 3 else 400, int(rng.integers(5, 90)))) for i in range(300)]
    return texts + [texts[3]] * 20 + [None, "", " .,\n", "Ünïcode-straße 你好 " * 30, "y" * 3000, "long " * 20000]


def features(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 500 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_against_plain_version(spark, longest, monkeypatch):
    monkeypatch.setattr(resampling, "PIVOTS", 3)
    monkeypatch.setattr(resampling, "RANGES", 5)
    texts, target = made_up_texts(), ["w1 w2 w3 w4", None, "w5 w6 w5"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=500)

    lists = [features(t, longest) for t in texts]
    source, wanted = Counter(b for f in lists for b in f), Counter(b for t in target for b in features(t, longest))
    n_source, n_wanted = sum(source.values()) + 500, sum(wanted.values()) + 500
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * n_source / ((source[b] + 1) * n_wanted))) for b in range(500)]
    expected = []
    for i, f in enumerate(lists):
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        draw = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log(draw))), None])
    able = sorted((r for r in expected if len(features(texts[r[0]], 1)) >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:len(able) // 10]):
        row[4] = rank + 1
    assert sorted(map(list, found.collect())) == expected and sum(r[4] is not None for r in expected) > 20


def test_repeated_and_missing_ids(spark):
    text = "word " * 20
    docs = spark.createDataFrame([(i, text, None, None, None) for i in [None] * 5 + [1] * 15], SCHEMA)
    found = resampling.resample(docs, docs.select("text"), percent=50, carry=["text"])
    assert sorted(r.rank for r in found.collect() if r.rank) == list(range(1, 11)) and found.count() == 20


def test_nothing_to_draw(spark):
    none = spark.createDataFrame([], SCHEMA)
    few = spark.createDataFrame([(1, "word " * 30, None, None, None)], SCHEMA)
    assert resampling.resample(none, none).count() == 0
    assert [tuple(r) for r in resampling.resample(few, none).select("doc_id", "n_features", "rank").collect()] == [(1, 30, None)]
