"""Cases that real tables have rarely; the rows are made up."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from carepipe.functions.dates import iso_timestamp
from carepipe.operators.splits import range_bucket, split_places, temporal_split
from carepipe.plans import  event_families, location_views


@pytest.mark.parametrize("n, train, validation", [(10, 7, 8), (90, 63, 72), (170, 119, 136), (1, 0, 0)])
def test_split_places(n, train, validation):
    assert split_places(n, 0.7, 0.1) == [train, validation]


def test_temporal_split_of_ten_rows(spark):
    rows = spark.range(10).selectExpr("id", "timestamp_seconds(id) as at")
    counts = {r.split: r["count"] for r in temporal_split(rows, "at", "id").groupBy("split").count().collect()}
    assert counts == {"train": 7, "validation": 1, "test": 2}


def test_temporal_split_of_one_instant_spreads_by_key(spark):
    rows = spark.range(5000).selectExpr("format_string('%05d', id) as id", "timestamp '2026-07-01' as at")
    assert rows.select(range_bucket(rows, "at", "id")).distinct().count() > 100
    split = temporal_split(rows, "at", "id").groupBy("split").agg(F.min("id"), F.max("id")).collect()
    assert {tuple(r) for r in split} == {
        ("train", "00000", "03499"), ("validation", "03500", "03999"), ("test", "04000", "04999")}


def test_change_history_over_months(spark):
    made = [("2026-01-05", "p", 10), ("2026-01-05", "p", 10), ("2026-03-01", "p", 10), ("2026-03-09", "q", 12),
            ("2026-04-01", "p", 12)]
    snapshots = spark.createDataFrame(
        [("1-1", dt.datetime.fromisoformat(day), provider, "Registered", ((None,),), beds) for day, provider, beds in made],
        "locationId string, ingestion_timestamp timestamp, providerId string, registrationStatus string, "
        "currentRatings struct<overall struct<rating string>>, numberOfBeds bigint")
    rows = location_views.location_change_history(snapshots).orderBy("valid_from").collect()
    assert [(str(r.valid_from)[:10], r.valid_to and str(r.valid_to)[:10], r.snapshots, r.changed) for r in rows] == [
        ("2026-01-05", "2026-03-09", 2, []), ("2026-03-09", "2026-04-01", 1, ["provider_id", "number_of_beds"]),
        ("2026-04-01", None, 1, ["provider_id"])]


def test_family_fields_keep_json_types(spark):
    payloads = [message(severity=3, repeat_violation="true", escalation_level=2, affected_areas=["a", "b"]),
                message(severity=None, action_required=False), message()]
    messages = spark.createDataFrame([(str(i), dt.datetime(2026, 7, 1), p) for i, p in enumerate(payloads)],
                                     "message_id string, publish_time timestamp, payload string")
    rows = event_families.event_family_fields(messages).orderBy("message_id").select(
        "severity", "repeat_violation", "escalation_level", "affected_areas", "action_required", "page_views").collect()
    assert [tuple(r) for r in rows] == [(None, None, 2, ["a", "b"], True, None), (None, False, 0, [], False, None),
                                        ("medium", False, 0, [], True, None)]


def message(**metrics):
    return json.dumps({"location_id": "1-1", "event_type": "compliance_alert", "timestamp": "2026-07-01T10:00:00Z",
                       "metrics": metrics})


@pytest.mark.parametrize("text, expected", [
    ("2026-07-01", "2026-07-01 00:00:00"), ("2026-07-01T10:30", "2026-07-01 10:30:00"),
    ("2026-07-01 10:30:05", "2026-07-01 10:30:05"), ("2026-07-01T10:30:05.123456789Z", "2026-07-01 10:30:05.123456"),
    ("2026-07-01T10:30:05+0100", "2026-07-01 09:30:05"), ("2026-07-01T10:30:05+01:00", "2026-07-01 09:30:05"),
    ("2026-13-01", None), ("2026", None), ("soon", None)])
def test_times(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(iso_timestamp("t").cast("string")).first()
    assert row[0] == expected
