"""Residents who need extra attention: repeated falls, open serious incidents, overdue care plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepipe.functions import sqltext as S
from carepipe.functions.dates import as_date, lit_date
from carepipe.operators.dedupe import latest_per_key
from carepipe.plans.dashboard import latest_incidents
from carepipe.plans.locations import AS_OF
from carepipe.sources.tables import Tables

RECENT_DAYS = 30
MANY_FALLS = 2


def said(column: str) -> Column:
    """Text as people meant it: trimmed and in lower case."""
    return F.lower(F.trim(column))


def resident_watchlist(attributes: DataFrame, incidents: DataFrame, plans: DataFrame, activities: DataFrame, as_of=AS_OF) -> DataFrame:
    """Active residents with at least one reason for attention, and how often they took part in activities.

    Each source is reduced to one row per resident before it is joined.
    """
    end = as_date(as_of)

    def recent(day: Column) -> Column:
        return (day >= lit_date(end - dt.timedelta(days=RECENT_DAYS))) & (day < lit_date(end))

    # a resident's newest attribute row; of equally new ones, that of the first attribute by name
    rows = attributes.where("entity_type = 'resident'")
    newest = rows.groupBy("entity_id").agg(F.max("updated_at").alias("updated_at"))
    residents = (rows.join(newest, ["entity_id", "updated_at"]).groupBy(F.col("entity_id").alias("resident_id"))
                 .agg(F.min(F.struct("attribute_name", "location_id", "status")).alias("row"))
                 .where("row.status = 'active'").select("resident_id", "row.location_id"))

    created = F.to_date("created_date")
    is_open = ~F.coalesce(said("status").isin("resolved", "closed"), F.lit(False))
    found = (latest_incidents(incidents).where(created < lit_date(end)).groupBy("resident_id").agg(
        F.count_if((said("incident_type") == "fall") & recent(created)).alias("falls"),
        F.count_if((said("severity") == "high") & is_open).alias("open_high_incidents")))
    overdue = (plans.where((said("status") == "active") & (F.col("next_review_date") < lit_date(end)))
               .groupBy("resident_id").agg(F.count("*").alias("overdue_plans")))
    joined_in = (activities.where(recent(F.col("activity_date"))).groupBy("resident_id")
                 .agg(F.countDistinct("activity_id").alias("participations")))
    reasons = F.array_compact(F.array(F.when(F.col("falls") >= MANY_FALLS, "falls"), F.when(F.col("open_high_incidents") > 0, "open_incident"),
                                      F.when(F.col("overdue_plans") > 0, "overdue_plan")))
    counts = ["falls", "open_high_incidents", "overdue_plans", "participations"]
    return (residents.join(found, "resident_id", "left").join(overdue, "resident_id", "left").join(joined_in, "resident_id", "left")
            .fillna(0, counts).select("resident_id", "location_id", *counts, reasons.alias("reasons")).where(F.size("reasons") > 0))


RESIDENT_WATCHLIST_SQL = f"""
WITH {S.LATEST_INCIDENTS},
r AS (SELECT entity_id AS resident_id, location_id, status FROM home_attributes WHERE entity_type = 'resident'
      QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY updated_at DESC, attribute_name) = 1),
i AS (SELECT resident_id, lower(trim(incident_type)) AS type, lower(trim(severity)) AS severity, lower(trim(status)) AS status,
             {S.utc_date('created_date')} AS day FROM incidents),
x AS (SELECT resident_id, location_id,
             (SELECT count(*) FROM i WHERE i.resident_id = r.resident_id AND type = 'fall'
                AND day >= DATE '{AS_OF}' - INTERVAL 30 DAY AND day < DATE '{AS_OF}') AS falls,
             (SELECT count(*) FROM i WHERE i.resident_id = r.resident_id AND severity = 'high' AND day < DATE '{AS_OF}'
                AND (i.status IS NULL OR i.status NOT IN ('resolved', 'closed'))) AS open_high_incidents,
             (SELECT count(*) FROM care_plans p WHERE p.resident_id = r.resident_id AND lower(trim(p.status)) = 'active'
                AND next_review_date < DATE '{AS_OF}') AS overdue_plans,
             (SELECT count(DISTINCT activity_id) FROM activity_participation a WHERE a.resident_id = r.resident_id
                AND activity_date >= DATE '{AS_OF}' - INTERVAL 30 DAY AND activity_date < DATE '{AS_OF}') AS participations
      FROM r WHERE status = 'active')
SELECT *, list_filter([CASE WHEN falls >= 2 THEN 'falls' END, CASE WHEN open_high_incidents > 0 THEN 'open_incident' END,
                       CASE WHEN overdue_plans > 0 THEN 'overdue_plan' END], lambda reason: reason IS NOT NULL) AS reasons
FROM x WHERE falls >= 2 OR open_high_incidents > 0 OR overdue_plans > 0
"""


def run_resident_watchlist(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return resident_watchlist(t.home_attributes, t.incident_log, t.care_plans, t.activity_participation)
