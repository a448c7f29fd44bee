"""Data-quality monitoring: freshness, volumes, completeness, duplicates, checks.

Each report is a handful of global or per-day aggregates.  Global
aggregates are computed as one-row ``agg`` (partial aggregation on every
partition, one tiny final merge); several tables are combined with
``unionByName`` so metrics always line up by name, never by position.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepipe.functions import sqltext as S
from carepipe.functions.dates import as_date, hours_between, lit_timestamp, utc_date
from carepipe.functions.ratings import current_rating
from carepipe.plans.locations import (
    AS_OF, care_home_columns, latest_locations, location_quality_validation, quality_issues,
    quality_score,
)
from carepipe.sources.tables import Tables

DAY = "2026-12-31"
FRESHNESS_LIMIT_HOURS = 26
FRESHNESS_ZERO_HOURS = 48
DAILY_MINIMUM = 100


def _day_range(ts_col: str, start, end):
    """Rows whose timestamp lies in [start, end) days; a range on the raw column pushes down to the scan."""
    return (F.col(ts_col) >= lit_timestamp(as_date(start))) & (F.col(ts_col) < lit_timestamp(as_date(end)))


def _minus_days(day, n):
    return as_date(day) - dt.timedelta(days=n)


# ---------------------------------------------------------------- freshness and volume

FRESHNESS_SOURCES = (
    ("location_snapshots", "ingestion_timestamp"),
    ("provider_registry", "ingestion_timestamp"),
    ("dashboard_messages", "publish_time"),
    ("incident_log", "reported_at"),
    ("home_daily_reports", "submitted_at"),
)


def table_freshness(tables: Tables, as_of=AS_OF) -> DataFrame:
    now = lit_timestamp(as_of)
    parts = [getattr(tables, name).agg(F.max(col).alias("last_update"))
             .select(F.lit(name).alias("table_name"), "last_update")
             for name, col in FRESHNESS_SOURCES]
    rows = reduce(DataFrame.unionByName, parts)
    hours = hours_between(F.col("last_update"), now)
    return rows.select("table_name", "last_update", hours.alias("hours_since_update"),
                       (hours <= FRESHNESS_LIMIT_HOURS).alias("fresh"),
                       F.greatest(F.lit(0.0), 1 - hours / FRESHNESS_ZERO_HOURS).alias("freshness_score"))


TABLE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, max({col}) AS last_update,
       (epoch_us(TIMESTAMPTZ '{AS_OF} 00:00:00+00') - epoch_us(max({col}))) / 3600000000.0 AS hours_since_update,
       (epoch_us(TIMESTAMPTZ '{AS_OF} 00:00:00+00') - epoch_us(max({col}))) / 3600000000.0 <= 26 AS fresh,
       greatest(0.0, 1 - (epoch_us(TIMESTAMPTZ '{AS_OF} 00:00:00+00') - epoch_us(max({col}))) / 3600000000.0 / 48) AS freshness_score
FROM {name}""" for name, col in FRESHNESS_SOURCES)


def daily_record_minimum(snapshots: DataFrame, as_of=AS_OF) -> DataFrame:
    recent = snapshots.where(_day_range("ingestion_timestamp", _minus_days(as_of, 7), as_of))
    return (recent.groupBy(utc_date("ingestion_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"))
            .withColumn("meets_minimum", F.col("records") >= DAILY_MINIMUM))


DAILY_RECORD_MINIMUM_SQL = f"""
SELECT {S.utc_date('ingestion_timestamp')} AS day, count(*) AS records, count(*) >= 100 AS meets_minimum
FROM location_snapshots
WHERE {S.utc_date('ingestion_timestamp')} >= DATE '{AS_OF}' - INTERVAL 7 DAY
  AND {S.utc_date('ingestion_timestamp')} < DATE '{AS_OF}'
GROUP BY 1
"""


def update_counts(snapshots: DataFrame, as_of=AS_OF) -> DataFrame:
    recent = snapshots.where(_day_range("ingestion_timestamp", _minus_days(as_of, 7), as_of))
    return (recent.groupBy(utc_date("ingestion_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("locationId").alias("distinct_locations"),
                 F.countDistinct("providerId").alias("distinct_providers")))


UPDATE_COUNTS_SQL = f"""
SELECT {S.utc_date('ingestion_timestamp')} AS day, count(*) AS rows, count(DISTINCT locationId) AS distinct_locations,
       count(DISTINCT providerId) AS distinct_providers
FROM location_snapshots
WHERE {S.utc_date('ingestion_timestamp')} >= DATE '{AS_OF}' - INTERVAL 7 DAY
  AND {S.utc_date('ingestion_timestamp')} < DATE '{AS_OF}'
GROUP BY 1
"""


# ---------------------------------------------------------------- table quality

def _pct(count_col, total_col):
    return F.round(F.try_divide(F.col(count_col) * 100.0, F.col(total_col).cast("double")), 2)


def quality_metrics(tables: Tables) -> DataFrame:
    def metrics(df, name, id_col, rating, address):
        return df.agg(
            F.count(F.lit(1)).alias("total_records"),
            F.countDistinct(id_col).alias("unique_records"),
            F.count_if(F.col(id_col).isNull()).alias("null_ids"),
            F.count_if(F.col("name").isNull() | (F.col("name") == "")).alias("missing_names"),
            (F.count_if(rating.isNull()) if rating is not None else F.lit(None).cast("long")).alias("missing_ratings"),
            F.count_if(F.col(address).isNull()).alias("missing_addresses"),
        ).withColumn("table_name", F.lit(name))

    rows = metrics(tables.provider_registry, "providers", "providerId", None, "postalCode").unionByName(
        metrics(tables.location_snapshots, "locations", "locationId", current_rating("overall"), "postalCode"))
    return rows.select("table_name", "total_records", "unique_records", "null_ids", "missing_names",
                       "missing_ratings", "missing_addresses",
                       _pct("null_ids", "total_records").alias("null_id_rate"),
                       _pct("missing_names", "total_records").alias("missing_name_rate"))


QUALITY_METRICS_SQL = """
WITH m AS (
  SELECT 'providers' AS table_name, count(*) AS total_records, count(DISTINCT providerId) AS unique_records,
         count(*) FILTER (WHERE providerId IS NULL) AS null_ids,
         count(*) FILTER (WHERE name IS NULL OR name = '') AS missing_names,
         NULL::BIGINT AS missing_ratings, count(*) FILTER (WHERE postalCode IS NULL) AS missing_addresses
  FROM provider_registry
  UNION ALL BY NAME
  SELECT 'locations' AS table_name, count(*) AS total_records, count(DISTINCT locationId) AS unique_records,
         count(*) FILTER (WHERE locationId IS NULL) AS null_ids,
         count(*) FILTER (WHERE name IS NULL OR name = '') AS missing_names,
         count(*) FILTER (WHERE currentRatings.overall.rating IS NULL) AS missing_ratings,
         count(*) FILTER (WHERE postalCode IS NULL) AS missing_addresses
  FROM location_snapshots)
SELECT *, round(null_ids * 100.0 / nullif(total_records, 0), 2) AS null_id_rate,
       round(missing_names * 100.0 / nullif(total_records, 0), 2) AS missing_name_rate
FROM m
"""

DUPLICATE_SOURCES = (
    ("provider_registry", "providerId"),
    ("location_snapshots", "locationId"),
    ("dashboard_messages", "message_id"),
    ("incident_log", "incident_id"),
)


def distinct_row_count(df: DataFrame) -> DataFrame:
    """One row: the number of distinct whole rows (nulls equal).

    Rows are compared through a SHA-256 digest of their JSON with
    microsecond timestamps (all rows share one schema, so the JSON is
    canonical): only 64-character digests are shuffled, not payloads.
    """
    row_json = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                         {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return df.select(F.sha2(row_json, 256).alias("_row")).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))


def duplicate_counts(tables: Tables) -> DataFrame:
    parts = []
    for name, id_col in DUPLICATE_SOURCES:
        df = getattr(tables, name)
        ids = df.agg(F.count(F.lit(1)).alias("total_rows"), F.countDistinct(id_col).alias("distinct_ids"))
        whole = distinct_row_count(df)
        parts.append(ids.crossJoin(whole).select(
            F.lit(name).alias("table_name"), "total_rows", "distinct_ids",
            (F.col("total_rows") - F.col("distinct_ids")).alias("duplicate_ids"),
            (F.col("total_rows") - F.col("distinct_rows")).alias("exact_duplicates"),
            (F.col("total_rows") == F.col("distinct_ids")).alias("passed")))
    return reduce(DataFrame.unionByName, parts)


DUPLICATE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) AS total_rows, count(DISTINCT {id_col}) AS distinct_ids,
       count(*) - count(DISTINCT {id_col}) AS duplicate_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS exact_duplicates,
       count(*) = count(DISTINCT {id_col}) AS passed
FROM {name}""" for name, id_col in DUPLICATE_SOURCES)


def staging_check(tables: Tables, day=DAY) -> DataFrame:
    nxt = as_date(day) + dt.timedelta(days=1)

    def check(df, name, id_col):
        return (df.where(_day_range("ingestion_timestamp", day, nxt))
                .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col(id_col).isNull()).alias("null_ids"))
                .select(F.lit(name).alias("table_name"), "records", "null_ids",
                        (F.col("records") > 0).alias("has_records"),
                        ((F.col("records") > 0) & (F.col("null_ids") == 0)).alias("passed")))

    return check(tables.provider_registry, "providers", "providerId").unionByName(
        check(tables.location_snapshots, "locations", "locationId"))


STAGING_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{label}' AS table_name, count(*) AS records, count(*) FILTER (WHERE {id_col} IS NULL) AS null_ids,
       count(*) > 0 AS has_records, count(*) > 0 AND count(*) FILTER (WHERE {id_col} IS NULL) = 0 AS passed
FROM {name} WHERE {S.utc_date('ingestion_timestamp')} = DATE '{DAY}'"""
    for label, name, id_col in (("providers", "provider_registry", "providerId"),
                                ("locations", "location_snapshots", "locationId")))


def coverage_status(snapshots: DataFrame, as_of=AS_OF) -> DataFrame:
    recent = snapshots.where(F.col("ingestion_timestamp") >= lit_timestamp(_minus_days(as_of, 7)))
    agg = recent.agg(F.max(utc_date("ingestion_timestamp")).alias("last_update"),
                     F.count(F.lit(1)).alias("total_records"),
                     F.count(current_rating("overall")).alias("rated_locations"),
                     F.count_if(F.col("numberOfBeds") > 0).alias("valid_capacity"))
    out = agg.select("last_update", "total_records", "rated_locations", "valid_capacity",
                     _pct("rated_locations", "total_records").alias("rating_coverage_pct"),
                     _pct("valid_capacity", "total_records").alias("capacity_coverage_pct"))
    status = (F.when(F.col("total_records") < 10000, "INSUFFICIENT_DATA")
              .when(F.col("rating_coverage_pct") < 50, "POOR_QUALITY")
              .when(F.col("rating_coverage_pct") >= 80, "HIGH_QUALITY")
              .otherwise("MODERATE_QUALITY"))
    return out.withColumn("status", status)


COVERAGE_STATUS_SQL = f"""
WITH a AS (
  SELECT max({S.utc_date('ingestion_timestamp')}) AS last_update, count(*) AS total_records,
         count(currentRatings.overall.rating) AS rated_locations,
         count(*) FILTER (WHERE numberOfBeds > 0) AS valid_capacity
  FROM location_snapshots WHERE {S.utc_date('ingestion_timestamp')} >= DATE '{AS_OF}' - INTERVAL 7 DAY),
b AS (SELECT *, round(rated_locations * 100.0 / nullif(total_records, 0), 2) AS rating_coverage_pct,
             round(valid_capacity * 100.0 / nullif(total_records, 0), 2) AS capacity_coverage_pct FROM a)
SELECT *, CASE WHEN total_records < 10000 THEN 'INSUFFICIENT_DATA' WHEN rating_coverage_pct < 50 THEN 'POOR_QUALITY'
               WHEN rating_coverage_pct >= 80 THEN 'HIGH_QUALITY' ELSE 'MODERATE_QUALITY' END AS status
FROM b
"""

COMPLETENESS_FIELDS = (("location_id", "locationId"), ("provider_id", "providerId"),
                       ("overall_rating", None), ("registration_status", "registrationStatus"))


def field_completeness(snapshots: DataFrame) -> DataFrame:
    latest = latest_locations(snapshots, ["providerId", "currentRatings", "registrationStatus"])

    def present(src):
        c = current_rating("overall") if src is None else F.col(src)
        return F.avg((c.isNotNull() & (c != "")).cast("double"))

    shares = latest.agg(*[present(src).alias(name) for name, src in COMPLETENESS_FIELDS])
    names = [name for name, _ in COMPLETENESS_FIELDS]
    shares = shares.withColumn("all", sum(F.col(n) for n in names) / len(names))
    stack = ", ".join(f"'{n}', `{n}`" for n in names + ["all"])
    return shares.selectExpr(f"stack({len(names) + 1}, {stack}) AS (field, present_share)")


FIELD_COMPLETENESS_SQL = f"""
WITH {S.LATEST_LOCATIONS},
s AS (SELECT avg(CASE WHEN locationId IS NOT NULL AND locationId <> '' THEN 1.0 ELSE 0.0 END)::DOUBLE AS location_id,
             avg(CASE WHEN providerId IS NOT NULL AND providerId <> '' THEN 1.0 ELSE 0.0 END)::DOUBLE AS provider_id,
             avg(CASE WHEN currentRatings.overall.rating IS NOT NULL AND currentRatings.overall.rating <> ''
                      THEN 1.0 ELSE 0.0 END)::DOUBLE AS overall_rating,
             avg(CASE WHEN registrationStatus IS NOT NULL AND registrationStatus <> '' THEN 1.0 ELSE 0.0 END)::DOUBLE
               AS registration_status
      FROM latest)
SELECT 'location_id' AS field, location_id AS present_share FROM s
UNION ALL SELECT 'provider_id', provider_id FROM s
UNION ALL SELECT 'overall_rating', overall_rating FROM s
UNION ALL SELECT 'registration_status', registration_status FROM s
UNION ALL SELECT 'all', (location_id + provider_id + overall_rating + registration_status) / 4 FROM s
"""


def issue_frequency(snapshots: DataFrame, as_of=AS_OF) -> DataFrame:
    issues = location_quality_validation(snapshots, as_of)
    return (issues.select(F.explode("issues").alias("issue"))
            .groupBy("issue").agg(F.count(F.lit(1)).alias("records"))
            .orderBy(F.desc("records"), "issue"))


def _issue_frequency_sql():
    from carepipe.plans.locations import _sql_quality_issues
    return f"""
WITH {S.LATEST_LOCATIONS},
q AS (SELECT unnest({_sql_quality_issues()}) AS issue FROM latest)
SELECT issue, count(*) AS records FROM q GROUP BY issue ORDER BY records DESC
"""


ISSUE_FREQUENCY_SQL = _issue_frequency_sql()


def etl_statistics(snapshots: DataFrame, as_of=AS_OF) -> DataFrame:
    recent = snapshots.where(_day_range("ingestion_timestamp", _minus_days(as_of, 7), as_of))
    scored = recent.select(utc_date("ingestion_timestamp").alias("day"), "locationId",
                           quality_issues(as_of).alias("issues"),
                           care_home_columns()[0])
    return (scored.groupBy("day")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.countDistinct("locationId").alias("distinct_locations"),
                 F.avg(quality_score(F.col("issues"))).alias("avg_quality_score"),
                 F.count_if("is_care_home").alias("care_homes"),
                 F.count_if(F.size("issues") == 0).alias("zero_issue_records")))


def _etl_statistics_sql():
    from carepipe.plans.locations import _sql_care_home_select, _sql_quality_issues
    return f"""
WITH r AS (SELECT * FROM location_snapshots
           WHERE {S.utc_date('ingestion_timestamp')} >= DATE '{AS_OF}' - INTERVAL 7 DAY
             AND {S.utc_date('ingestion_timestamp')} < DATE '{AS_OF}'),
s AS (SELECT {S.utc_date('ingestion_timestamp')} AS day, locationId, {_sql_quality_issues()} AS issues,
             {_sql_care_home_select()} FROM r)
SELECT day, count(*) AS records, count(DISTINCT locationId) AS distinct_locations,
       avg(greatest(0, 100 - 10 * len(issues))) AS avg_quality_score,
       count(*) FILTER (WHERE is_care_home) AS care_homes,
       count(*) FILTER (WHERE len(issues) = 0) AS zero_issue_records
FROM s GROUP BY day
"""


ETL_STATISTICS_SQL = _etl_statistics_sql()

# Identifier and format checks: (check name, value expression, pattern or None for the rating list).
ID_PATTERN = r"^[A-Z0-9\-]{1,20}$"  # of providers and locations, such as 1-100000123
CHECK_POSTCODE_PATTERN = r"^[A-Z]{1,2}\d[A-Z\d]?\s?\d[A-Z]{2}$"
CHECKED_RATINGS = ("Outstanding", "Good", "Requires improvement", "Inadequate", "Not yet rated")


def identifier_validation(snapshots: DataFrame) -> DataFrame:
    latest = latest_locations(snapshots, ["providerId", "postalCode", "currentRatings"])
    rating = current_rating("overall")
    checks = [
        ("provider_id", F.col("providerId"), F.upper("providerId").rlike(ID_PATTERN)),
        ("location_id", F.col("locationId"), F.upper("locationId").rlike(ID_PATTERN)),
        ("postcode", F.col("postalCode"), F.upper(F.trim("postalCode")).rlike(CHECK_POSTCODE_PATTERN)),
        ("rating", rating, rating.isin(*CHECKED_RATINGS)),
    ]
    aggs = []
    for name, value, ok in checks:
        aggs += [F.count(value).alias(f"{name}__checked"),
                 F.count_if(value.isNotNull() & ok).alias(f"{name}__passed")]
    wide = latest.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__checked`, `{n}__passed`" for n, _, _ in checks)
    return (wide.selectExpr(f"stack({len(checks)}, {stack}) AS (check_name, checked, passed)")
            .withColumn("failed", F.col("checked") - F.col("passed")))


IDENTIFIER_VALIDATION_SQL = f"""
WITH {S.LATEST_LOCATIONS},
c AS (
  SELECT 'provider_id' AS check_name, count(providerId) AS checked,
         count(*) FILTER (WHERE regexp_matches(upper(providerId), '{ID_PATTERN}')) AS passed FROM latest
  UNION ALL
  SELECT 'location_id', count(locationId),
         count(*) FILTER (WHERE regexp_matches(upper(locationId), '{ID_PATTERN}')) FROM latest
  UNION ALL
  SELECT 'postcode', count(postalCode),
         count(*) FILTER (WHERE regexp_matches(upper(trim(postalCode)), '{CHECK_POSTCODE_PATTERN}')) FROM latest
  UNION ALL
  SELECT 'rating', count(currentRatings.overall.rating),
         count(*) FILTER (WHERE currentRatings.overall.rating IN
           ('Outstanding', 'Good', 'Requires improvement', 'Inadequate', 'Not yet rated')) FROM latest)
SELECT check_name, checked, passed, checked - passed AS failed FROM c
"""


def ingestion_report(snapshots: DataFrame) -> DataFrame:
    totals = snapshots.agg(F.count(F.lit(1)).alias("total_records"),
                           F.countDistinct("locationId").alias("unique_locations"),
                           F.countDistinct("providerId").alias("unique_providers"))
    latest = latest_locations(snapshots, ["type", "gacServiceTypes"])
    homes = latest.agg(F.count_if(care_home_columns()[0]).alias("care_homes"))
    return (totals.crossJoin(homes)
            .withColumn("care_home_share",
                        F.try_divide(F.col("care_homes").cast("double"), F.col("unique_locations").cast("double"))))


def _ingestion_report_sql():
    home = ("(coalesce(type IN ('Care home service with nursing', 'Care home service without nursing'), false) "
            "OR coalesce(list_bool_or(list_transform(gacServiceTypes, lambda g: coalesce(g.name IN "
            "('Care home service with nursing', 'Care home service without nursing'), false))), false))")
    return f"""
WITH {S.LATEST_LOCATIONS},
t AS (SELECT count(*) AS total_records, count(DISTINCT locationId) AS unique_locations,
             count(DISTINCT providerId) AS unique_providers FROM location_snapshots),
h AS (SELECT count(*) FILTER (WHERE {home}) AS care_homes FROM latest)
SELECT total_records, unique_locations, unique_providers, care_homes,
       care_homes::DOUBLE / nullif(unique_locations, 0) AS care_home_share
FROM t, h
"""


INGESTION_REPORT_SQL = _ingestion_report_sql()


# ---------------------------------------------------------------- runners

def run_table_freshness(spark, tables_dir):
    return table_freshness(Tables(spark, tables_dir))


def run_daily_record_minimum(spark, tables_dir):
    return daily_record_minimum(Tables(spark, tables_dir).location_snapshots)


def run_update_counts(spark, tables_dir):
    return update_counts(Tables(spark, tables_dir).location_snapshots)


def run_quality_metrics(spark, tables_dir):
    return quality_metrics(Tables(spark, tables_dir))


def run_duplicate_counts(spark, tables_dir):
    return duplicate_counts(Tables(spark, tables_dir))


def run_staging_check(spark, tables_dir):
    return staging_check(Tables(spark, tables_dir))


def run_coverage_status(spark, tables_dir):
    return coverage_status(Tables(spark, tables_dir).location_snapshots)


def run_field_completeness(spark, tables_dir):
    return field_completeness(Tables(spark, tables_dir).location_snapshots)


def run_issue_frequency(spark, tables_dir):
    return issue_frequency(Tables(spark, tables_dir).location_snapshots)


def run_etl_statistics(spark, tables_dir):
    return etl_statistics(Tables(spark, tables_dir).location_snapshots)


def run_identifier_validation(spark, tables_dir):
    return identifier_validation(Tables(spark, tables_dir).location_snapshots)


def run_ingestion_report(spark, tables_dir):
    return ingestion_report(Tables(spark, tables_dir).location_snapshots)
