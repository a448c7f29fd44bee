"""Jobs that keep state between runs: the saved feature transform, the daily job and the online feature table."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from carepipe.plans import daily, feature_transform as transform, locations
from carepipe.sources.tables import Tables
from carepipe.streaming import events, landing, online


def _rows(frame):
    return sorted(map(str, frame.collect()))


def test_a_location_alone_gets_the_same_features(spark, sf001, scratch_dir):
    snapshots = Tables(spark, sf001).location_snapshots
    path = os.path.join(scratch_dir, "transform")
    every = transform.saved_feature_transform(snapshots, path).persist()
    fitted = transform.load_transform(spark, path)
    for row in every.select("location_id").distinct().orderBy(F.xxhash64("location_id")).limit(3).collect():
        alone = locations.latest_locations(snapshots.where(F.col("locationId") == row.location_id))
        assert _rows(transform.apply_transform(alone, fitted)) == _rows(every.where(F.col("location_id") == row.location_id))


def test_activity_terms_have_unit_length_and_rare_ones_weigh_more(spark, odd, scratch_dir):
    snapshots = Tables(spark, odd).location_snapshots
    path = os.path.join(scratch_dir, "transform")
    transform.saved_feature_transform(snapshots, path)
    fitted = transform.load_transform(spark, path)
    terms = fitted.where("part = 'term'").orderBy("center").collect()
    assert 1 <= terms[0].center < terms[-1].center
    found = transform.apply_transform(locations.latest_locations(snapshots), fitted, terms=True).where("feature like 'activity=%'")
    lengths = found.groupBy("location_id").agg(F.sum(F.col("value") ** 2).alias("n")).collect()
    assert lengths and all(abs(r.n - 1) < 1e-9 for r in lengths)


def _staged(spark, day_rows, schema):
    return spark.createDataFrame([(*r[:-1], dt.datetime.fromisoformat(r[-1])) for r in day_rows], schema)


def test_daily_job_day_by_day_equals_all_at_once(spark, odd, scratch_dir):
    # invented days: the 2nd lacks providers and the 3rd has one without id, so both wait for the 4th
    t = Tables(spark, odd)
    ids = [r[0] for r in t.location_snapshots.select("locationId").distinct().orderBy("locationId").limit(6).collect()]
    snapshots = (t.location_snapshots.where(F.col("locationId").isin(ids)).withColumn("n", F.pmod(F.xxhash64("ingestion_timestamp", "locationId"), F.lit(5)))
                 .withColumn("ingestion_timestamp", F.timestamp_add("HOUR", F.col("n") * 24 + F.pmod(F.hash("ingestion_timestamp"), F.lit(23)),
                                                                   F.lit("2026-10-02").cast("timestamp"))).drop("n")).persist()
    provider = snapshots.groupBy().agg(F.array_sort(F.collect_set("providerId"))).first()[0]
    registry = t.provider_registry.limit(1).select(*[c for c in t.provider_registry.columns if c not in ("providerId", "ingestion_timestamp")])
    staged = [(p, f"2026-10-0{d} 08:00:00") for d, ps in ((2, provider[:2]), (4, [None, provider[-1]]), (5, provider[1:3]), (6, provider[:1])) for p in ps]
    registry = registry.crossJoin(spark.createDataFrame(staged, "providerId string, at string").withColumn(
        "ingestion_timestamp", F.col("at").cast("timestamp"))).select(*t.provider_registry.columns)
    runs = [(i, ids[i % 6], "m", "1", dt.datetime(2026, 10, 2 + i % 5, 12, i), [0.5, 0.3, 0.1, 0.1] if i % 3 else [0.1, 0.1, 0.4, 0.4], None)
            for i in range(40)]
    predictions = spark.createDataFrame(runs, "prediction_id bigint, location_id string, model_name string, model_version string, "
                                              "predicted_at timestamp, class_probabilities array<double>, actual_rating string")
    at_once, by_day = os.path.join(scratch_dir, "all"), os.path.join(scratch_dir, "days")
    expected = daily.refresh_all(registry, snapshots, predictions, at_once).orderBy("day").collect()
    for day in range(2, 7):
        for _ in range(1 + (day in (4, 5))):  # some days twice
            daily.refresh_day(registry, snapshots, predictions, f"2026-10-0{day}", by_day)
    assert daily.read_report(spark, by_day).orderBy("day").collect() == expected
    assert [r.accepted for r in expected] == [True, False, False, True, True] and sum(r.alerts for r in expected) > 0
    assert expected[1].locations_staged > 0 == expected[1].locations_inserted and expected[2].providers_staged == 2
    for table in ("providers", "locations", "features"):
        assert _rows(daily.current_version(spark, by_day, table)) == _rows(daily.current_version(spark, at_once, table))
    alerts = [spark.read.parquet(os.path.join(f, "alerts")).select("day", "location_id", "run_start", "provider_id") for f in (at_once, by_day)]
    assert _rows(alerts[0]) == _rows(alerts[1])


def test_online_table_with_shuffled_arrival_and_restart(spark, sf001, scratch_dir):
    messages = Tables(spark, sf001).dashboard_messages.limit(3000).persist()
    source, table, state = (os.path.join(scratch_dir, name) for name in ("source", "table", "state"))
    for part in range(3):  # each start goes on where the one before stopped
        messages.where(F.pmod(F.xxhash64("message_id"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(source)
        online.start_online_features(events.read_messages(spark, source), table, state, available_now=True).awaitTermination()
    found = {r.location_id: r for r in online.read_online_features(spark, table).collect()}
    windows = online.window_values(messages).collect()
    newest = {i: max(w.window_start for w in windows if w.location_id == i) for i in {w.location_id for w in windows}}
    complete = {(w.location_id, w.window_start, w.window_event_count) for w in windows}
    # late windows may lack events, but none is older than one that came before it
    assert found and all(r.window_start <= newest[i] for i, r in found.items())
    assert sum((i, r.window_start, r.window_event_count) in complete for i, r in found.items()) > 0.5 * len(found)


def test_older_window_never_replaces_a_newer_one(spark):
    def table(*rows):
        return spark.createDataFrame([("a", dt.datetime(2026, 12, 1, hour), n, 1.0, 1.0, 0.0, 0.0, "x", "y") for hour, n in rows],
                                     "location_id string, window_start timestamp, window_event_count double, event_type_count double, "
                                     "feature_category_count double, average_risk_score double, average_complexity_score double, "
                                     "unique_event_types string, unique_feature_categories string")
    known = online.merge_newest(None, table((9, 1.0), (10, 2.0), (8, 7.0)))
    assert known.first().window_event_count == 2
    assert online.merge_newest(known, table((9, 5.0))).first().window_event_count == 2
    assert online.merge_newest(known, table((10, 3.0), (9, 9.0))).first().window_event_count == 3


def test_messages_land_once_in_any_order_and_over_restarts(spark, sf001, scratch_dir):
    messages = Tables(spark, sf001).dashboard_messages.limit(2000)
    twice = messages.union(messages.where("hash(message_id) % 3 = 0").withColumn("publish_time", F.timestamp_add("DAY", F.lit(40), "publish_time")))
    found = []
    for order, name in ((F.xxhash64("payload"), "one"), (F.col("publish_time").desc(), "other")):
        source, parts, state, table = (os.path.join(scratch_dir, name, x) for x in ("source", "parts", "state", "table"))
        pieces = twice.withColumn("piece", F.ntile(3).over(Window.orderBy(order))).persist()
        for piece in (1, 2, 3):
            pieces.where(F.col("piece") == piece).drop("piece").coalesce(1).write.mode("append").parquet(source)
            landing.start_message_landing(events.read_messages(spark, source), parts, state, available_now=True).awaitTermination()
        found.append(landing.compact_parts(spark, parts, table).persist())
    assert _rows(found[0]) == _rows(found[1])
    assert found[0].agg(F.sum("deliveries")).first()[0] == twice.count()
