"""Run detection against a brute-force scan, on made-up predictions that cross midnight."""

import datetime as dt
import random

from carepipe.plans.predictions import prediction_runs


def _brute(rows):
    out = {}
    by_loc = {}
    for pid, loc, ts in rows:
        by_loc.setdefault(loc, []).append((ts, pid))
    for loc, items in by_loc.items():
        items.sort()
        start, prev = None, None
        for ts, pid in items:
            if prev is None or (ts - prev) > dt.timedelta(seconds=1):
                start = ts
            out[pid] = start
            prev = ts
    return out


def test_runs_match_brute_force(spark):
    # made-up prediction times for the test: bursts near midnight, exact 1 s gaps, long gaps
    base = dt.datetime(2026, 12, 30, 23, 59, 58)
    rnd = random.Random(7)
    rows, pid = [], 0
    for loc in ["A", "B", "C"]:
        t = base
        for _ in range(40):
            step = rnd.choice([dt.timedelta(milliseconds=3), dt.timedelta(seconds=1),
                               dt.timedelta(seconds=1, microseconds=1), dt.timedelta(hours=7)])
            t = t + step
            rows.append((pid, loc, t))
            pid += 1
    rows.append((pid, "D", base))
    df = spark.createDataFrame(rows, "prediction_id long, location_id string, predicted_at timestamp")
    got = {r["prediction_id"]: r["run_start"] for r in prediction_runs(df).collect()}
    assert got == _brute(rows)
