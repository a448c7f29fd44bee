"""Drift of every monitored feature: the last seven days against the thirty days before.

Each day's values are counted once and stored; all comparisons read these counts, which grow with the
number of different values and not with the rows.  A day's counts then go to each day that looks back on
them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from carepipe.functions import sqltext as S
from carepipe.functions.ratings import ALL_RATING_FIELDS, current_rating
from carepipe.session import checkpoint_dir
from carepipe.sources.tables import Tables

CURRENT_DAYS, BASELINE_DAYS = 7, 30
BINS = 10
ALERT_DRIFT = 0.3
LOCATION_TEXTS = ("type", "organisationType", "registrationStatus", "region")


def count_values(rows: DataFrame, table_name: str, day, texts: dict, numbers: dict) -> DataFrame:
    """(table_name, day, feature, numeric, text, number, n): how often each value occurs on each day."""
    values = [F.struct(F.lit(name).alias("feature"), F.lit(False).alias("numeric"), c.cast("string").alias("text"),
                       F.lit(None).cast("double").alias("number")) for name, c in texts.items()]
    values += [F.struct(F.lit(name).alias("feature"), F.lit(True).alias("numeric"), F.lit(None).cast("string").alias("text"),
                        c.cast("double").alias("number")) for name, c in numbers.items()]
    long = rows.select(F.lit(table_name).alias("table_name"), day.alias("day"), F.explode(F.array(*values)).alias("v")).where("day is not null")
    return long.groupBy("table_name", "day", "v.feature", "v.numeric", "v.text", "v.number").agg(F.count("*").alias("n"))


def daily_value_counts(snapshots: DataFrame, reports: DataFrame) -> DataFrame:
    """Value counts of the locations' facts by ingestion day, and of the care homes' returns by report day."""
    measured = {f.name: F.col(f.name) for f in reports.schema if isinstance(f.dataType, (IntegerType, DoubleType))}
    facts = snapshots.dropDuplicates(["locationId", "ingestion_timestamp"])
    return count_values(facts, "location_snapshots", F.to_date("ingestion_timestamp"),
                        {c: F.col(c) for c in LOCATION_TEXTS} | {d: current_rating(d) for d in ALL_RATING_FIELDS},
                        {"numberOfBeds": F.col("numberOfBeds")}).union(
        count_values(reports, "home_daily_reports", F.col("report_date"), {}, measured))


def save_daily_counts(counts: DataFrame, path: str) -> None:
    """Store each day's counts, in place of an earlier run's for the day."""
    counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def feature_drift(counts: DataFrame) -> DataFrame:
    """Drift score and alert of each feature on each day with rows and a baseline.

    Texts: the largest difference between a value's shares.  Numbers: the Jensen-Shannon divergence,
    in bits, between shares by tenths of the baseline.  Null is a value of its own.
    """
    days = counts.select("table_name", F.col("day").alias("seen_on")).distinct()
    age = F.date_diff("seen_on", "day")
    current = F.sum(F.when(age < CURRENT_DAYS, F.col("n")).otherwise(0))
    baseline = F.sum(F.when(age >= CURRENT_DAYS, F.col("n")).otherwise(0))
    window = ["table_name", "feature", "seen_on"]
    seen = (counts.withColumn("seen_on", F.explode(F.sequence("day", F.date_add("day", CURRENT_DAYS + BASELINE_DAYS - 1))))
            .join(F.broadcast(days), ["table_name", "seen_on"])  # one row per table and day
            .groupBy(*window, "numeric", "text", "number").agg(current.alias("current"), baseline.alias("baseline")))

    # a number's bin: how many tenths of the baseline lie below it
    lower = Window.partitionBy(*window).orderBy("number").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col("number").isNotNull(), F.col("baseline")).otherwise(0)
    below = F.sum(known).over(lower) - known
    numbers = seen.where("numeric").withColumn("below", below).withColumn("all_known", F.sum(known).over(Window.partitionBy(*window)))
    tenth = F.coalesce(F.least(F.expr(f"try_divide({BINS} * below, all_known)").cast("int"), F.lit(BINS - 1)), F.lit(0))
    binned = numbers.withColumn("text", F.when(F.col("number").isNotNull(), tenth).cast("string"))
    shares = (seen.where("not numeric").drop("number").unionByName(binned.select(*window, "numeric", "text", "current", "baseline"))
              .groupBy(*window, "numeric", "text").agg(F.sum("current").alias("current"), F.sum("baseline").alias("baseline")))

    rows = shares.groupBy(*window).agg(F.sum("current").alias("current_rows"), F.sum("baseline").alias("baseline_rows"))
    both = shares.join(rows.where("baseline_rows > 0"), window)
    p, q = F.col("current") / F.col("current_rows"), F.col("baseline") / F.col("baseline_rows")

    def bits(share):
        return F.when(share > 0, share * F.log2(2 * share / (p + q))).otherwise(0.0) / 2

    return (both.groupBy(*window, "numeric", "current_rows", "baseline_rows")
            .agg(F.max(F.abs(p - q)).alias("difference"), F.sum(bits(p) + bits(q)).alias("divergence"))
            .withColumn("drift_score", F.when(F.col("numeric"), F.greatest("divergence", F.lit(0.0))).otherwise(F.col("difference")))
            .select(F.col("seen_on").alias("day"), "table_name", "feature", "current_rows", "baseline_rows", "drift_score",
                    (F.col("drift_score") > ALERT_DRIFT).alias("alert")))


def _feature_drift_sql() -> str:
    ratings = [f"currentRatings.{d}.rating AS {d}" for d in ALL_RATING_FIELDS]
    texts = ", ".join([*LOCATION_TEXTS, *ALL_RATING_FIELDS])
    ints = ("total_staff_count", "registered_nurses_count", "care_assistants_count", "vacancy_count", "turnover_rate_percent",
            "absence_rate_percent", "overtime_hours_total", "medication_errors_count", "falls_count", "pressure_ulcers_count",
            "resident_satisfaction_score", "family_satisfaction_score", "complaint_count", "compliment_count", "care_plan_compliance_percent")
    return f"""
WITH s AS (SELECT DISTINCT ON (locationId, ingestion_timestamp) {S.utc_date('ingestion_timestamp')} AS day, numberOfBeds::DOUBLE AS numberOfBeds,
                  {', '.join(LOCATION_TEXTS)}, {', '.join(ratings)} FROM location_snapshots),
v AS (SELECT 'location_snapshots' AS t, day, feature, coalesce(value, '~') AS v, NULL::DOUBLE AS x, false AS numeric
      FROM (SELECT day, {texts} FROM s) UNPIVOT INCLUDE NULLS (value FOR feature IN ({texts}))
      UNION ALL SELECT 'location_snapshots', day, 'numberOfBeds', NULL, numberOfBeds, true FROM s
      UNION ALL SELECT 'home_daily_reports', report_date, feature, NULL, value, true
      FROM (SELECT report_date, {', '.join(f'{c}::DOUBLE AS {c}' for c in ints)} FROM home_daily_reports)
           UNPIVOT INCLUDE NULLS (value FOR feature IN ({', '.join(ints)}))),
d AS (SELECT DISTINCT t, day FROM v),
w AS (SELECT d.day, v.t, v.feature, v.v, v.x, v.numeric, d.day - v.day < {CURRENT_DAYS} AS cur
      FROM d JOIN v ON v.t = d.t AND v.day BETWEEN d.day - {CURRENT_DAYS + BASELINE_DAYS - 1} AND d.day),
e AS (SELECT day, t, feature, quantile_disc(x, [{', '.join(f'{k / 10}' for k in range(1, BINS))}]) AS edges FROM w WHERE numeric AND NOT cur AND x IS NOT NULL GROUP BY ALL),
b AS (SELECT w.day, w.t, w.feature, w.numeric, cur, CASE WHEN NOT w.numeric THEN v WHEN x IS NULL THEN 'null'
                  ELSE coalesce(len(list_filter(edges, lambda k: k < x)), 0)::VARCHAR END AS bin
      FROM w LEFT JOIN e USING (day, t, feature)),
n AS (SELECT day, t, feature, count(*) FILTER (WHERE cur) AS c, count(*) FILTER (WHERE NOT cur) AS b FROM b GROUP BY ALL),
p AS (SELECT b.day, b.t, b.feature, b.numeric, bin, n.c, n.b, count(*) FILTER (WHERE cur) / n.c AS p, count(*) FILTER (WHERE NOT cur) / n.b AS q
      FROM b JOIN n USING (day, t, feature) WHERE n.b > 0 GROUP BY b.day, b.t, b.feature, b.numeric, bin, n.c, n.b),
r AS (SELECT day, t AS table_name, feature, c AS current_rows, b AS baseline_rows, CASE WHEN numeric THEN greatest(0, sum(
          CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END / 2 + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END / 2))
          ELSE max(abs(p - q)) END AS drift_score FROM p GROUP BY day, t, feature, c, b, numeric)
SELECT *, drift_score > {ALERT_DRIFT} AS alert FROM r
"""


FEATURE_DRIFT_SQL = _feature_drift_sql()


def run_feature_drift(spark, tables_dir):
    t = Tables(spark, tables_dir)
    path = os.path.join(checkpoint_dir(spark), f"value-counts-{uuid.uuid4().hex}")
    save_daily_counts(daily_value_counts(t.location_snapshots, t.home_daily_reports), path)
    return feature_drift(spark.read.parquet(path))
