"""Stratified split: a reproducible disjoint cover with per-label test counts near 20 %."""

from pyspark.sql import functions as F

from carepipe.plans import ml_prep
from carepipe.operators.splits import stratified_folds
from carepipe.sources.tables import Tables


def test_stratified_split_bounds_and_reproducibility(spark, sf001):
    snaps = Tables(spark, sf001).location_snapshots
    a = ml_prep.stratified_split(snaps)
    rows = a.collect()
    ids = [r["location_id"] for r in rows]
    assert len(ids) == len(set(ids))
    per = {}
    for r in rows:
        c, t = per.get(r["label"], (0, 0))
        per[r["label"]] = (c + 1, t + (r["split"] == "test"))
    for c, t in per.values():
        assert abs(t - 0.2 * c) <= 1
    b = ml_prep.stratified_split(snaps)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b.collect()))


def test_stratified_folds_balance(spark, odd):
    snaps = Tables(spark, odd).location_snapshots
    rows = ml_prep.stratified_split(snaps).select("location_id", "label")
    folds = stratified_folds(rows, "label", "location_id", 5).groupBy("label", "fold").count().collect()
    totals = {}
    for r in folds:
        totals.setdefault(r["label"], []).append(r["count"])
    for counts in totals.values():
        assert max(counts) - min(counts) <= 1


def test_ordered_position_matches_sorting(spark):
    import random

    from carepipe.operators.splits import ordered_position
    rnd = random.Random(11)
    # made-up keys: a heavy bucket, ties on the first order column, two groups
    rows = [(g, rnd.choice([1, 1, 1, 2, 5, 9]), rnd.random(), i) for i, g in
            enumerate(rnd.choice("ab") for _ in range(500))]
    df = spark.createDataFrame(rows, "g string, b int, v double, k int")
    out = ordered_position(df, F.col("b"), [F.col("b"), F.col("v"), F.col("k")], ["g"]).collect()
    got = {r["k"]: r["position"] for r in out}
    for g in "ab":
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2], r[3]))
        for i, r in enumerate(ordered):
            assert got[r[3]] == i


def test_shuffled_split_has_exact_shares_on_any_partitioning(spark):
    from carepipe.operators.splits import shuffled_split
    rows = spark.range(1003).withColumnRenamed("id", "key")
    shares = {"train": 0.7, "validation": 0.1, "test": 0.2}
    first = {r.key: r.split for r in shuffled_split(rows, "key", shares).collect()}
    assert [sum(s == name for s in first.values()) for name in shares] == [702, 100, 201]
    assert {r.key: r.split for r in shuffled_split(rows.repartition(7), "key", shares).collect()} == first
    assert {r.key: r.split for r in shuffled_split(rows, "key", shares, seed=1).collect()} != first
    assert shuffled_split(rows.where("key < 0"), "key", shares).count() == 0
