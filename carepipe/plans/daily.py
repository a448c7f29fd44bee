"""The daily job: check the staged data, merge it into production, rebuild features, raise alerts, report.

A day is accepted if both staging tables have rows of that day and none lacks its id.  A refused day
merges nothing; its rows wait for the next accepted day.

``refresh_day`` runs one day on the tables in a folder, ``refresh_all`` all days so far at once.  Merging
day by day gives the same tables as merging in one go, so the second needs one pass instead of hundreds
of merges; both leave the same tables and the same report:

* ``days``: one report row per day, partitioned by day;
* ``alerts``: high-risk prediction runs, partitioned by day;
* ``providers``, ``locations``, ``features``: one version per accepted day, in ``version=<day>``.  The
  current version is that of the last accepted day in ``days``, which is written last: a run that
  breaks off changes nothing, and running it again replaces what it left.  Older versions may be deleted.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepipe.functions import sqltext as S
from carepipe.functions.dates import as_date, lit_date
from carepipe.operators.asof import asof_join
from carepipe.plans import upserts as ups
from carepipe.plans.predictions import RUNS_SQL, logged_around, rating_vote_predictions
from carepipe.session import checkpoint_dir
from carepipe.sources.files import read_or_none
from carepipe.sources.tables import Tables

ALERT_PROBABILITY = 0.6
SOURCES = (("providers", "providerId"), ("locations", "locationId"))
REPORT = ["day", "providers_staged", "locations_staged", "accepted", "providers_inserted", "providers_updated", "providers_total",
          "locations_inserted", "locations_updated", "locations_total", "alerts", "retrain"]


def ingestion_day() -> Column:
    return F.to_date("ingestion_timestamp")


def staged_days(registry: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per day with staged rows: their number by table and whether the day is accepted."""
    def counts(rows: DataFrame, name: str, key: str) -> DataFrame:
        return rows.groupBy(ingestion_day().alias("day")).agg(
            F.count("*").alias(f"{name}_staged"), F.count_if(F.col(key).isNull()).alias(f"{name}_without_id"))

    days = counts(registry, *SOURCES[0]).join(counts(snapshots, *SOURCES[1]), "day", "full").where("day is not null").fillna(0)
    accepted = reduce(Column.__and__, [(F.col(f"{n}_staged") > 0) & (F.col(f"{n}_without_id") == 0) for n, _ in SOURCES])
    return days.select("day", "providers_staged", "locations_staged", accepted.alias("accepted"))


def retrain_day() -> Column:
    return F.col("accepted") & (F.dayofweek("day") == 1)


def high_risk_runs(predictions: DataFrame) -> DataFrame:
    return (rating_vote_predictions(predictions).where(F.col("at_risk_probability") >= ALERT_PROBABILITY)
            .select("location_id", "run_start", "at_risk_probability", "predicted_rating", F.to_date("run_start").alias("day")))


def save_version(rows: DataFrame, folder: str, table: str, day) -> DataFrame:
    path = os.path.join(folder, table, f"version={as_date(day)}")
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def save_days(rows: DataFrame, folder: str, table: str) -> None:
    """Replace the days that ``rows`` holds."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(os.path.join(folder, table))


def current_version(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """The production table after the last accepted day, or None before the first."""
    day = last_accepted_day(spark, folder)
    return None if day is None else spark.read.parquet(os.path.join(folder, table, f"version={day}"))


def last_accepted_day(spark: SparkSession, folder: str) -> dt.date | None:
    days = read_or_none(spark, os.path.join(folder, "days"))
    return None if days is None else days.where("accepted").agg(F.max(F.col("day").cast("date"))).first()[0]


def refresh_day(registry: DataFrame, snapshots: DataFrame, predictions: DataFrame, day, folder: str) -> None:
    """Run one day; days must come in order.  An accepted day that is run again changes nothing."""
    spark, day = registry.sparkSession, as_date(day)
    last = last_accepted_day(spark, folder)
    if last is not None and day <= last:
        return
    waiting = ingestion_day() <= lit_date(day)
    if last is not None:
        waiting &= ingestion_day() > lit_date(last)
    check = staged_days(registry.where(ingestion_day() == lit_date(day)), snapshots.where(ingestion_day() == lit_date(day))).first()
    if check is None:
        return
    report = check.asDict() | {"alerts": 0}
    production = {}
    for (name, key), rows, stage in zip(SOURCES, (registry, snapshots), (ups.staged_providers, ups.staged_locations)):
        old, target_key = current_version(spark, folder, name), f"{name[:-1]}_id"
        staged = stage(rows.where(waiting & F.col(key).isNotNull()))
        before = 0 if old is None else old.count()
        report |= {f"{name}_inserted": 0, f"{name}_updated": 0, f"{name}_total": before}
        if check.accepted:
            production[name] = save_version(ups.merge_upsert(old, staged, target_key), folder, name, day)
            total = production[name].count()
            report |= {f"{name}_inserted": total - before, f"{name}_updated": staged.count() - (total - before), f"{name}_total": total}
    if check.accepted:
        known = snapshots.where(ingestion_day() <= lit_date(day))
        save_version(ups.ml_features_daily(known, registry, day, production["locations"], production["providers"]), folder, "features", day)
        alerts = (high_risk_runs(logged_around(predictions, day, day)).where(F.col("day") == lit_date(day))
                  .join(production["locations"].select("location_id", "provider_id"), "location_id")
                  .join(production["providers"].select("provider_id"), "provider_id", "left_semi"))
        save_days(alerts, folder, "alerts")
        report["alerts"] = spark.read.schema(alerts.schema).parquet(os.path.join(folder, "alerts")).where(F.col("day") == lit_date(day)).count()
    save_days(spark.createDataFrame([report], "day date, accepted boolean, alerts bigint, " + ", ".join(
        f"{name}_{what} bigint" for name, _ in SOURCES for what in ("staged", "inserted", "updated", "total")))
        .withColumn("retrain", retrain_day()).select(*REPORT), folder, "days")


def merge_days(days: DataFrame) -> DataFrame:
    """(day, merge_day): the accepted day on which a day's rows are merged; days that still wait are left out."""
    # one row per day
    later = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return days.select("day", F.min(F.when(F.col("accepted"), F.col("day"))).over(later).alias("merge_day")).where("merge_day is not null")


def refresh_all(registry: DataFrame, snapshots: DataFrame, predictions: DataFrame, folder: str) -> DataFrame:
    """Run all days with staged rows, from empty tables in a new folder; returns the report."""
    spark = registry.sparkSession
    days = staged_days(registry, snapshots).persist()
    merging = F.broadcast(merge_days(days))  # one row per day
    order = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    report, merged = days, {}
    for (name, key), rows in zip(SOURCES, (registry, snapshots)):
        merged[name] = rows.where(F.col(key).isNotNull()).withColumn("day", ingestion_day()).join(merging, "day").drop("day")
        touched = merged[name].select(key, "merge_day").distinct()
        new = touched.groupBy(key).agg(F.min("merge_day").alias("day")).groupBy("day").agg(F.count("*").alias(f"{name}_inserted"))
        every = touched.groupBy(F.col("merge_day").alias("day")).agg(F.count("*").alias("touched"))
        report = (report.join(new, "day", "left").join(every, "day", "left").fillna(0)
                  .withColumn(f"{name}_updated", F.col("touched") - F.col(f"{name}_inserted")).drop("touched")
                  .withColumn(f"{name}_total", F.sum(f"{name}_inserted").over(order)))
    # what production held of a location after each of its merges
    versions = (merged["locations"].groupBy(F.col("locationId").alias("location_id"), "merge_day")
                .agg(F.max_by("providerId", "ingestion_timestamp").alias("provider_id")).withColumn("merged", F.col("merge_day").cast("timestamp")))
    runs = high_risk_runs(predictions).join(F.broadcast(days.where("accepted").select("day")), "day")
    first = merged["providers"].groupBy(F.col("providerId").alias("provider_id")).agg(F.min("merge_day").alias("since"))
    alerts = (asof_join(runs, versions, "location_id", "run_start", "merged", ["provider_id"]).drop("merged")
              .join(first, "provider_id").where("since <= day").drop("since"))
    save_days(alerts, folder, "alerts")
    raised = spark.read.schema(alerts.schema).parquet(os.path.join(folder, "alerts")).groupBy("day").agg(F.count("*").alias("alerts"))
    last = days.where("accepted").agg(F.max("day")).first()[0]
    if last is not None:
        locations = save_version(ups.location_upsert(merged["locations"]), folder, "locations", last)
        providers = save_version(ups.provider_upsert(merged["providers"]), folder, "providers", last)
        save_version(ups.ml_features_daily(merged["locations"], registry, last, locations, providers), folder, "features", last)
    save_days(report.join(raised, "day", "left").fillna(0).withColumn("retrain", retrain_day()).select(*REPORT).coalesce(1), folder, "days")
    days.unpersist()
    return read_report(spark, folder)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "days")).withColumn("day", F.col("day").cast("date")).select(*REPORT)


DAILY_REFRESH_SQL = f"""
WITH {RUNS_SQL},
p AS (SELECT providerId AS id, {S.utc_date('ingestion_timestamp')} AS day FROM provider_registry),
l AS (SELECT locationId AS id, providerId AS provider_id, ingestion_timestamp, {S.utc_date('ingestion_timestamp')} AS day FROM location_snapshots),
pc AS (SELECT day, count(*) AS n, count(id) AS ids FROM p GROUP BY day), lc AS (SELECT day, count(*) AS n, count(id) AS ids FROM l GROUP BY day),
days AS (SELECT day, coalesce(pc.n, 0) AS providers_staged, coalesce(lc.n, 0) AS locations_staged,
                coalesce(pc.n = pc.ids AND lc.n = lc.ids, false) AS accepted FROM pc FULL JOIN lc USING (day)),
due AS (SELECT d.day, min(a.day) AS merge_day FROM days d JOIN days a ON a.accepted AND a.day >= d.day GROUP BY d.day),
pm AS (SELECT DISTINCT id, merge_day FROM p JOIN due USING (day) WHERE id IS NOT NULL),
lm AS (SELECT id, provider_id, ingestion_timestamp, merge_day FROM l JOIN due USING (day) WHERE id IS NOT NULL),
ld AS (SELECT DISTINCT id, merge_day FROM lm),
pf AS (SELECT id, min(merge_day) AS since FROM pm GROUP BY id),
lf AS (SELECT id, min(merge_day) AS since FROM ld GROUP BY id),
risky AS (SELECT location_id, {S.utc_date('run_start')} AS day FROM voted WHERE at_risk_probability >= {ALERT_PROBABILITY}),
alerts AS (SELECT r.day, (SELECT arg_max(provider_id, ingestion_timestamp) FROM lm WHERE lm.id = r.location_id AND merge_day <= r.day) AS provider_id
           FROM risky r),
pn AS (SELECT since AS day, count(*) AS n FROM pf GROUP BY since), ln AS (SELECT since AS day, count(*) AS n FROM lf GROUP BY since),
pt AS (SELECT merge_day AS day, count(*) AS n FROM pm GROUP BY merge_day), lt AS (SELECT merge_day AS day, count(*) AS n FROM ld GROUP BY merge_day),
al AS (SELECT alerts.day, count(*) AS n FROM alerts JOIN pf ON pf.id = provider_id AND since <= alerts.day GROUP BY alerts.day)
SELECT day, providers_staged, locations_staged, accepted,
       coalesce(pn.n, 0) AS providers_inserted, coalesce(pt.n, 0) - coalesce(pn.n, 0) AS providers_updated,
       coalesce(sum(pn.n) OVER (ORDER BY day), 0)::BIGINT AS providers_total,
       coalesce(ln.n, 0) AS locations_inserted, coalesce(lt.n, 0) - coalesce(ln.n, 0) AS locations_updated,
       coalesce(sum(ln.n) OVER (ORDER BY day), 0)::BIGINT AS locations_total,
       CASE WHEN accepted THEN coalesce(al.n, 0) ELSE 0 END AS alerts, accepted AND dayofweek(day) = 0 AS retrain
FROM days LEFT JOIN pn USING (day) LEFT JOIN ln USING (day) LEFT JOIN pt USING (day) LEFT JOIN lt USING (day) LEFT JOIN al USING (day)
"""


def run_daily_refresh(spark, tables_dir):
    t = Tables(spark, tables_dir)
    folder = os.path.join(checkpoint_dir(spark), f"daily-{uuid.uuid4().hex}")
    return refresh_all(t.provider_registry, t.location_snapshots, t.rating_predictions, folder)
