"""Monthly operations summary per care home."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepipe.functions import sqltext as S
from carepipe.operators.dedupe import latest_per_key
from carepipe.plans.dashboard import latest_incidents
from carepipe.sources.tables import Tables

KEYS = ["location_id", "month"]
COUNTS = ("incidents", "high_incidents", "report_days", "complaints", "activities", "attendances")


def _month(day: str):
    return F.trunc(F.to_date(day), "month").alias("month")


def monthly_home_summary(incidents: DataFrame, reports: DataFrame, participation: DataFrame) -> DataFrame:
    """Incidents, daily reports and activities per home and UTC month, with the change to the month before.

    Counts without data are 0 and means null; a change is null if the home has no row for the month before.
    """
    by_incident = latest_incidents(incidents).groupBy("location_id", _month("created_date")).agg(
        F.count("*").alias("incidents"),
        F.count_if(F.lower(F.trim("severity")) == "high").alias("high_incidents"),
        F.avg("resolution_time_hours").alias("avg_resolution_hours"))
    latest = latest_per_key(reports, ["location_id", "report_date"], ["submitted_at", "report_id"],
                            ["total_staff_count", "resident_satisfaction_score", "complaint_count"])
    by_report = latest.groupBy("location_id", _month("report_date")).agg(
        F.count("*").alias("report_days"), F.avg("total_staff_count").alias("avg_staff"),
        F.avg("resident_satisfaction_score").alias("avg_resident_satisfaction"),
        F.sum("complaint_count").alias("complaints"))
    # distinct residents first, then activities, so that a busy home is counted in many tasks
    attended = participation.select("location_id", _month("activity_date"), "activity_id", "resident_id").distinct()
    by_activity = (attended.groupBy(*KEYS, "activity_id").agg(F.count("resident_id").alias("residents"))
                   .groupBy(*KEYS).agg(F.count("*").alias("activities"), F.sum("residents").alias("attendances")))
    rows = by_incident.join(by_report, KEYS, "full").join(by_activity, KEYS, "full").fillna(0, list(COUNTS))
    months = Window.partitionBy("location_id").orderBy("month")
    follows = F.lag("month").over(months) == F.add_months("month", -1)
    return rows.select(
        *KEYS, "incidents", "high_incidents", "avg_resolution_hours", "report_days", "avg_staff",
        "avg_resident_satisfaction", "complaints", "activities", "attendances",
        *[F.when(follows, F.col(c) - F.lag(c).over(months)).alias(f"{c}_change") for c in ("incidents", "complaints")])


MONTHLY_HOME_SUMMARY_SQL = f"""
WITH {S.LATEST_INCIDENTS},
i AS (SELECT location_id, date_trunc('month', {S.utc_date('created_date')})::DATE AS month, count(*) AS incidents,
             count(*) FILTER (WHERE lower(trim(severity)) = 'high') AS high_incidents,
             avg(resolution_time_hours) AS avg_resolution_hours
      FROM incidents GROUP BY ALL),
d AS (SELECT * FROM home_daily_reports QUALIFY row_number() OVER (
        PARTITION BY location_id, report_date ORDER BY submitted_at DESC, report_id DESC) = 1),
r AS (SELECT location_id, date_trunc('month', report_date)::DATE AS month, count(*) AS report_days,
             avg(total_staff_count) AS avg_staff, avg(resident_satisfaction_score) AS avg_resident_satisfaction,
             sum(complaint_count)::BIGINT AS complaints
      FROM d GROUP BY ALL),
a AS (SELECT location_id, date_trunc('month', activity_date)::DATE AS month, count(DISTINCT activity_id) AS activities,
             count(DISTINCT (activity_id, resident_id)) FILTER (WHERE resident_id IS NOT NULL) AS attendances
      FROM activity_participation GROUP BY ALL),
k AS (SELECT location_id, month FROM i UNION SELECT location_id, month FROM r UNION SELECT location_id, month FROM a),
m AS (SELECT location_id, month, coalesce(incidents, 0) AS incidents, coalesce(high_incidents, 0) AS high_incidents,
             avg_resolution_hours, coalesce(report_days, 0) AS report_days, avg_staff, avg_resident_satisfaction,
             coalesce(complaints, 0) AS complaints, coalesce(activities, 0) AS activities,
             coalesce(attendances, 0) AS attendances
      FROM k LEFT JOIN i USING (location_id, month) LEFT JOIN r USING (location_id, month)
      LEFT JOIN a USING (location_id, month))
SELECT m.*, m.incidents - b.incidents AS incidents_change, m.complaints - b.complaints AS complaints_change
FROM m LEFT JOIN m b ON b.location_id = m.location_id AND b.month = m.month - INTERVAL 1 MONTH
"""


def run_monthly_home_summary(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return monthly_home_summary(t.incident_log, t.home_daily_reports, t.activity_participation)
