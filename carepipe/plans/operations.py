"""Training rows for predicting inspection results from a home's operations, as known at prediction time.

A row that arrives late must not leak into earlier predictions, and a later version of a row counts only
from its arrival on.  Each source is therefore told as changes: what a row adds to the sums of a day's
events from the moment it is known, and what its next version takes away again.

No prediction is paired with single rows.  Changes known before a prediction's day are summed up by event
day and arrival day first; only those that arrive on the day itself are put in order with its predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepipe.functions import sqltext as S
from carepipe.plans.predictions import prediction_runs
from carepipe.plans.residents import said
from carepipe.sources.tables import Tables


def with_versions(rows: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Changes of rows (location_id, event_day, known_at, values...) of which the last known one per key counts."""
    after = F.lead("known_at").over(Window.partitionBy("location_id", *key).orderBy(*order))
    rows = rows.withColumn("replaced_at", after)
    taken = rows.where("replaced_at is not null").withColumn("known_at", F.col("replaced_at"))
    return rows.select("location_id", "event_day", "known_at", *values).union(
        taken.select("location_id", "event_day", "known_at", *[(-F.col(v)).alias(v) for v in values]))


def by_prediction_day(changes: DataFrame, days: int, values: Sequence[str]) -> DataFrame:
    """Changes for each day that looks back on their events, up to ``days`` later."""
    known_day = F.to_date("known_at")
    last = F.date_add("event_day", days)
    summed = (changes.groupBy("location_id", "event_day", known_day.alias("known_day")).agg(*[F.sum(v).alias(v) for v in values])
              .withColumn("from", F.date_add(F.greatest("event_day", "known_day"), 1)).where(F.col("from") <= last)
              .select("location_id", F.explode(F.sequence("from", last)).alias("day"), F.col("known_day").cast("timestamp").alias("known_at"), *values))
    same_day = changes.where((known_day > F.col("event_day")) & (known_day <= last)).select(
        "location_id", known_day.alias("day"), "known_at", *values)
    return summed.union(same_day)


def distinct_by_prediction_day(rows: DataFrame, key: str, days: int, name: str) -> DataFrame:
    """One change for each day that looks back on a key: when its first row was known."""
    first = rows.where(F.col(key).isNotNull()).groupBy("location_id", "event_day", key).agg(F.min("known_at").alias("known_at"))
    seen = first.withColumn("day", F.explode(F.sequence(F.date_add("event_day", 1), F.date_add("event_day", days))))
    return seen.groupBy("location_id", "day", key).agg(F.min("known_at").alias("known_at")).select(
        "location_id", "day", "known_at", F.lit(1).alias(name))


def sums_as_known(runs: DataFrame, changes: DataFrame, values: Sequence[str]) -> DataFrame:
    """(location_id, run_start, values...): sums of the changes of the run's day that were known by its start."""
    wanted = changes.join(runs.select("location_id", "day").distinct(), ["location_id", "day"], "left_semi")
    known_day = F.to_date("known_at")
    early = wanted.where(known_day < F.col("day")).groupBy("location_id", "day").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    order = (Window.partitionBy("location_id", "day").orderBy("known_at", "is_run").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    late = wanted.where(known_day == F.col("day")).select("location_id", "day", "known_at", *values, F.lit(False).alias("is_run"))
    both = late.union(runs.select("location_id", "day", F.col("run_start").alias("known_at"), *[F.lit(0).alias(v) for v in values], F.lit(True)))
    running = both.select("location_id", "day", "known_at", "is_run", *[F.sum(v).over(order).alias(v) for v in values]).where("is_run")
    return running.join(early, ["location_id", "day"], "left").select(
        "location_id", F.col("known_at").alias("run_start"), *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values])


def incident_changes(incidents: DataFrame) -> tuple[DataFrame, list[str]]:
    severity, kind = said("severity"), said("incident_type")
    weight = F.when(severity == "critical", 4).when(severity == "high", 3).when(severity == "low", 1).otherwise(2)

    def is_kind(name: str) -> Column:
        return F.coalesce((kind == name).cast("int"), F.lit(0)).alias(name)

    values = ["total_incidents", "severity_sum", "fall", "medication_error", "safeguarding"]
    rows = incidents.select("location_id", "incident_id", F.to_date("created_date").alias("event_day"), F.col("reported_at").alias("known_at"),
                            F.lit(1).alias("total_incidents"), weight.alias("severity_sum"), *map(is_kind, values[2:]))
    return with_versions(rows, ["incident_id"], ["known_at"], values), values


def known_and_count(column: str, name: str) -> list[Column]:
    """A number for sums, and whether it is known, for means."""
    return [F.coalesce(F.col(column).cast("double"), F.lit(0.0)).alias(f"{name}_sum"), F.col(column).isNotNull().cast("int").alias(f"{name}_n")]


def report_changes(reports: DataFrame) -> tuple[DataFrame, list[str]]:
    rows = reports.select("location_id", "report_id", F.col("report_date").alias("event_day"), F.col("submitted_at").alias("known_at"),
                          *known_and_count("total_staff_count", "staff"), *known_and_count("resident_satisfaction_score", "satisfaction"),
                          F.coalesce("complaint_count", F.lit(0)).alias("complaints"))
    values = rows.columns[4:]
    return with_versions(rows.where("event_day is not null"), ["event_day"], ["known_at", "report_id"], values), values


def operations_training_set(predictions: DataFrame, incidents: DataFrame, reports: DataFrame, activities: DataFrame,
                            audits: DataFrame) -> DataFrame:
    """One row per prediction run with a later inspection result: that rating, and the home's operations before."""
    runs = (prediction_runs(predictions).groupBy("location_id", "run_start").agg(F.min("actual_rating").alias("label"))
            .where("label is not null").withColumn("day", F.to_date("run_start")))
    took_part = activities.select("location_id", F.col("activity_date").alias("event_day"), F.col("created_date").alias("known_at"),
                                  "activity_id", "resident_id")
    audited = audits.select("location_id", F.col("audit_date").alias("event_day"), F.col("created_date").alias("known_at"),
                            F.lit(1).alias("audits"), *known_and_count("compliance_score", "audit"))
    out = runs
    for (changes, values), days in ((incident_changes(incidents), 90), (report_changes(reports), 30), ((audited, audited.columns[3:]), 90)):
        out = out.join(sums_as_known(runs, by_prediction_day(changes, days, values), values), ["location_id", "run_start"])
    for key, name in (("activity_id", "activities"), ("resident_id", "participants")):
        out = out.join(sums_as_known(runs, distinct_by_prediction_day(took_part, key, 30, name), [name]), ["location_id", "run_start"])

    def mean(total: str, n: str) -> Column:
        return F.try_divide(F.col(total).cast("double"), F.col(n).cast("double"))

    def count(name: str, alias: str | None = None) -> Column:
        return F.col(name).cast("bigint").alias(alias or name)

    return out.select(
        "location_id", "run_start", "label", count("total_incidents"), mean("severity_sum", "total_incidents").alias("avg_severity"),
        count("fall", "falls"), count("medication_error", "medication_errors"), count("safeguarding"), mean("staff_sum", "staff_n").alias("avg_staff"),
        mean("satisfaction_sum", "satisfaction_n").alias("avg_satisfaction"), count("complaints"), count("activities"), count("participants"),
        count("audits"), mean("audit_sum", "audit_n").alias("avg_audit_score"))


OPERATIONS_TRAINING_SET_SQL = f"""
WITH tagged AS (SELECT *, CASE WHEN lag(predicted_at) OVER w IS NULL OR epoch_us(predicted_at) - epoch_us(lag(predicted_at) OVER w) > 1000000
                               THEN predicted_at END AS s
                FROM rating_predictions WINDOW w AS (PARTITION BY location_id ORDER BY predicted_at, prediction_id)),
r AS (SELECT location_id, run_start, min(actual_rating) AS label, {S.utc_date('run_start')} AS d
      FROM (SELECT *, last_value(s IGNORE NULLS) OVER (PARTITION BY location_id ORDER BY predicted_at, prediction_id
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start FROM tagged)
      GROUP BY location_id, run_start HAVING min(actual_rating) IS NOT NULL),
i AS (SELECT r.location_id, run_start, d, {S.utc_date('created_date')} AS day, lower(trim(incident_type)) AS type, lower(trim(severity)) AS severity
      FROM r JOIN incident_log x ON x.location_id = r.location_id AND reported_at <= run_start
      QUALIFY row_number() OVER (PARTITION BY r.location_id, run_start, incident_id ORDER BY reported_at DESC) = 1),
ia AS (SELECT location_id, run_start, count(*) AS n, avg(CASE severity WHEN 'critical' THEN 4 WHEN 'high' THEN 3 WHEN 'low' THEN 1 ELSE 2 END) AS severity,
              count(*) FILTER (WHERE type = 'fall') AS falls, count(*) FILTER (WHERE type = 'medication_error') AS errors,
              count(*) FILTER (WHERE type = 'safeguarding') AS safeguarding
       FROM i WHERE day >= d - 90 AND day < d GROUP BY ALL),
h AS (SELECT r.location_id, run_start, x.* EXCLUDE (location_id)
      FROM r JOIN home_daily_reports x ON x.location_id = r.location_id AND submitted_at <= run_start AND report_date >= d - 30 AND report_date < d
      QUALIFY row_number() OVER (PARTITION BY r.location_id, run_start, report_date ORDER BY submitted_at DESC, report_id DESC) = 1),
ha AS (SELECT location_id, run_start, avg(total_staff_count) AS staff, avg(resident_satisfaction_score) AS satisfaction, sum(complaint_count) AS complaints
       FROM h GROUP BY ALL),
aa AS (SELECT r.location_id, run_start, count(DISTINCT activity_id) AS activities, count(DISTINCT resident_id) AS participants
       FROM r JOIN activity_participation x ON x.location_id = r.location_id AND created_date <= run_start AND activity_date >= d - 30 AND activity_date < d
       GROUP BY ALL),
ca AS (SELECT r.location_id, run_start, count(*) AS audits, avg(compliance_score) AS score
       FROM r JOIN compliance_audits x ON x.location_id = r.location_id AND created_date <= run_start AND audit_date >= d - 90 AND audit_date < d
       GROUP BY ALL)
SELECT location_id, run_start, label, coalesce(ia.n, 0) AS total_incidents, severity AS avg_severity, coalesce(falls, 0) AS falls,
       coalesce(errors, 0) AS medication_errors, coalesce(safeguarding, 0) AS safeguarding, staff AS avg_staff, satisfaction AS avg_satisfaction,
       coalesce(complaints, 0)::BIGINT AS complaints, coalesce(activities, 0) AS activities, coalesce(participants, 0) AS participants,
       coalesce(audits, 0) AS audits, score AS avg_audit_score
FROM r LEFT JOIN ia USING (location_id, run_start) LEFT JOIN ha USING (location_id, run_start) LEFT JOIN aa USING (location_id, run_start)
LEFT JOIN ca USING (location_id, run_start)
"""


def run_operations_training_set(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return operations_training_set(t.rating_predictions, t.incident_log, t.home_daily_reports, t.activity_participation, t.compliance_audits)
