"""Flagship feature table for the rating models.

Facts of the current location table, past inspections and service complexity
included, left-joined with the context of the provider and the region.
Missing context takes fixed defaults; a few interactions, a completeness score
and the numeric target are added.

Plan shape: the current table is one aggregate over the snapshots; what
concerns one location is computed within its row, and providers and regions
are small dimension tables that AQE broadcasts once their size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepipe.functions.dates import date10, days_between, lit_date
from carepipe.functions.ratings import current_rating, rating_score
from carepipe.plans.locations import (
    AS_OF, complexity_columns, history_columns, latest_locations, provider_context, regional_context,
)
from carepipe.sources.tables import Tables

# Defaults for locations without context (history, provider, region, complexity).
DEFAULTS = {
    "inspection_history_count": 1,
    "historical_performance": 3.0,
    "performance_consistency": 0.5,
    "inspection_frequency": 1,
    "service_complexity_score": 3,
    "weighted_service_complexity": 3.0,
    "regulated_activities_count": 1,
    "provider_scale": 1,
    "provider_reputation": 3.0,
    "provider_diversity": 1,
    "provider_rating_consistency": 0.5,
    "regional_avg_rating": 3.0,
    "regional_risk_rate": 0.3,
    "regional_avg_beds": 30.0,
    "regional_avg_service_complexity": 3.0,
    "days_since_inspection": 9999,
    "days_since_registration": 0,
}


# Snapshot columns the feature table reads (the current table carries only these).
FEATURE_SOURCE_COLUMNS = [
    "providerId", "name", "numberOfBeds", "registrationDate", "lastInspection", "currentRatings", "region",
    "localAuthority", "organisationType", "type", "regulatedActivities", "gacServiceTypes", "specialisms",
    "serviceUserBands", "inspectionHistory",
]


def training_features(snapshots: DataFrame, as_of=AS_OF) -> DataFrame:
    latest = latest_locations(snapshots, FEATURE_SOURCE_COLUMNS)
    provider = provider_context(snapshots, latest=latest)
    region = regional_context(snapshots, latest=latest)

    overall = current_rating("overall")
    beds = F.col("numberOfBeds")
    last_inspection = date10(F.col("lastInspection.date"))
    days_insp = days_between(last_inspection, lit_date(as_of))
    days_reg = days_between(date10(F.col("registrationDate")), lit_date(as_of))
    base = (latest
            .where(overall.isNotNull() & F.col("region").isNotNull() & (beds.isNull() | (beds >= 0)))
            .select(F.col("locationId").alias("location_id"), "name", F.col("providerId").alias("provider_id"),
                    beds.alias("beds"), days_insp.alias("_days_insp"), days_reg.alias("_days_reg"),
                    last_inspection.alias("_last_inspection"),
                    F.size("regulatedActivities").alias("_acts"), F.size("specialisms").alias("_specs"),
                    "region", F.col("localAuthority").alias("local_authority"),
                    F.col("organisationType").alias("organisation_type"), F.col("type").alias("location_type"),
                    *[current_rating(src).alias(f"{name}_rating") for name, src in
                      (("safe", "safe"), ("effective", "effective"), ("caring", "caring"),
                       ("responsive", "responsive"), ("well_led", "wellLed"))],
                    overall.alias("overall_rating_text"), *history_columns(), *complexity_columns()))

    j = (base
         .join(provider.withColumnRenamed("avg_rating", "p_avg_rating")
               .withColumnRenamed("location_count", "p_location_count")
               .withColumnRenamed("avg_beds", "p_avg_beds"), "provider_id", "left")
         .join(region.withColumnRenamed("avg_rating", "r_avg_rating")
               .withColumnRenamed("avg_beds", "r_avg_beds")
               .withColumnRenamed("location_count", "r_location_count"), "region", "left"))

    d = DEFAULTS
    overdue = F.when(F.col("_days_insp") > 730, 1).otherwise(0)
    complexity_score = F.coalesce("total_service_complexity", F.lit(d["service_complexity_score"]))
    provider_scale = F.coalesce("p_location_count", F.lit(d["provider_scale"]))
    risk_rate = F.coalesce("risk_rate", F.lit(d["regional_risk_rate"]))
    has_rating = F.when(F.col("overall_rating_text").isNotNull(), 1).otherwise(0)
    has_capacity = F.when(F.col("beds") > 0, 1).otherwise(0)
    has_inspection = F.when(F.col("_last_inspection").isNotNull(), 1).otherwise(0)
    completeness = (has_rating + has_capacity + has_inspection
                    + F.when(F.col("region").isNotNull(), 1).otherwise(0)
                    + F.when(F.col("local_authority").isNotNull(), 1).otherwise(0)) / 5.0
    return j.select(
        "location_id", "name", "provider_id",
        F.coalesce("beds", F.lit(0)).alias("bed_capacity"),
        F.when(F.col("beds") >= 60, 4).when(F.col("beds") >= 40, 3).when(F.col("beds") >= 20, 2)
         .when(F.col("beds") > 0, 1).otherwise(0).alias("facility_size_numeric"),
        F.coalesce("_days_insp", F.lit(d["days_since_inspection"])).alias("days_since_inspection"),
        F.coalesce("_days_reg", F.lit(d["days_since_registration"])).alias("days_since_registration"),
        overdue.alias("inspection_overdue"),
        F.coalesce("inspection_count", F.lit(d["inspection_history_count"])).alias("inspection_history_count"),
        F.coalesce("avg_rating_score", F.lit(d["historical_performance"])).alias("historical_performance"),
        F.coalesce("rating_volatility", F.lit(d["performance_consistency"])).alias("performance_consistency"),
        F.coalesce("unique_inspection_dates", F.lit(d["inspection_frequency"])).alias("inspection_frequency"),
        F.when(F.col("rating_volatility") > 1.0, 1).otherwise(0).alias("performance_unstable"),
        complexity_score.alias("service_complexity_score"),
        F.coalesce("weighted_service_complexity", F.lit(d["weighted_service_complexity"]))
         .alias("weighted_service_complexity"),
        F.coalesce("_acts", F.lit(d["regulated_activities_count"])).alias("regulated_activities_count"),
        F.coalesce("_specs", F.lit(0)).alias("specialisms_count"),
        provider_scale.alias("provider_scale"),
        F.coalesce("p_avg_rating", F.lit(d["provider_reputation"])).alias("provider_reputation"),
        F.coalesce("region_count", F.lit(d["provider_diversity"])).alias("provider_diversity"),
        F.coalesce("total_beds", "beds").alias("provider_total_capacity"),
        F.coalesce("rating_consistency", F.lit(d["provider_rating_consistency"])).alias("provider_rating_consistency"),
        F.coalesce("r_avg_rating", F.lit(d["regional_avg_rating"])).alias("regional_avg_rating"),
        risk_rate.alias("regional_risk_rate"),
        F.coalesce("r_avg_beds", F.lit(d["regional_avg_beds"])).alias("regional_avg_beds"),
        F.coalesce("avg_activities", F.lit(d["regional_avg_service_complexity"])).alias("regional_avg_service_complexity"),
        "region", "local_authority", "organisation_type", "location_type",
        (complexity_score * provider_scale).alias("complexity_scale_interaction"),
        (overdue * risk_rate).alias("inspection_regional_risk"),
        F.when(F.col("_days_insp") > 1095, 0.9).when(F.col("_days_insp") > 730, 0.6)
         .when(F.col("_days_insp") > 365, 0.3).otherwise(0.1).alias("inspection_overdue_risk_score"),
        "safe_rating", "effective_rating", "caring_rating", "responsive_rating", "well_led_rating",
        rating_score(F.col("overall_rating_text")).alias("overall_rating_numeric"),
        "overall_rating_text",
        has_rating.alias("has_rating"), has_capacity.alias("has_capacity"),
        has_inspection.alias("has_inspection_date"),
        completeness.alias("feature_completeness_score"))


def training_ready(features: DataFrame) -> DataFrame:
    """Rows fit for training: rated, at least 60 % complete, with capacity."""
    return features.where(F.col("overall_rating_numeric").isNotNull()
                          & (F.col("feature_completeness_score") >= 0.6) & (F.col("bed_capacity") > 0))


def feature_summary(features: DataFrame) -> DataFrame:
    """One-row monitoring summary of a feature table."""
    return features.agg(
        F.count(F.lit(1)).alias("total_locations"),
        F.count("overall_rating_numeric").alias("locations_with_rating"),
        F.count_if(F.col("feature_completeness_score") >= 0.8).alias("high_quality_locations"),
        F.avg("feature_completeness_score").alias("avg_completeness_score"),
        F.countDistinct("region").alias("regions_covered"),
        F.countDistinct("provider_id").alias("providers_covered"))


def run_training_features(spark, tables_dir):
    return training_features(Tables(spark, tables_dir).location_snapshots)


def _training_features_sql():
    from carepipe.functions import sqltext as S
    from carepipe.plans.locations import (
        INSPECTION_HISTORY_STATS_SQL, PROVIDER_CONTEXT_SQL, REGIONAL_CONTEXT_SQL, SERVICE_COMPLEXITY_SQL,
    )
    di = f"date_diff('day', {S.date10('l.lastInspection.date')}, DATE '{AS_OF}')"
    dr = f"date_diff('day', {S.date10('l.registrationDate')}, DATE '{AS_OF}')"
    overdue = f"(CASE WHEN {di} > 730 THEN 1 ELSE 0 END)"
    has_rating = "(CASE WHEN l.currentRatings.overall.rating IS NOT NULL THEN 1 ELSE 0 END)"
    has_capacity = "(CASE WHEN l.numberOfBeds > 0 THEN 1 ELSE 0 END)"
    has_inspection = f"(CASE WHEN {S.date10('l.lastInspection.date')} IS NOT NULL THEN 1 ELSE 0 END)"
    return f"""
WITH {S.LATEST_LOCATIONS},
h AS ({INSPECTION_HISTORY_STATS_SQL}),
p AS ({PROVIDER_CONTEXT_SQL}),
r AS ({REGIONAL_CONTEXT_SQL}),
c AS ({SERVICE_COMPLEXITY_SQL})
SELECT l.locationId AS location_id, l.name, l.providerId AS provider_id,
       coalesce(l.numberOfBeds, 0) AS bed_capacity,
       CASE WHEN l.numberOfBeds >= 60 THEN 4 WHEN l.numberOfBeds >= 40 THEN 3 WHEN l.numberOfBeds >= 20 THEN 2
            WHEN l.numberOfBeds > 0 THEN 1 ELSE 0 END AS facility_size_numeric,
       coalesce({di}, 9999) AS days_since_inspection, coalesce({dr}, 0) AS days_since_registration,
       {overdue} AS inspection_overdue,
       coalesce(h.inspection_count, 1) AS inspection_history_count,
       coalesce(h.avg_rating_score, 3.0) AS historical_performance,
       coalesce(h.rating_volatility, 0.5) AS performance_consistency,
       coalesce(h.unique_inspection_dates, 1) AS inspection_frequency,
       CASE WHEN h.rating_volatility > 1.0 THEN 1 ELSE 0 END AS performance_unstable,
       coalesce(c.total_service_complexity, 3) AS service_complexity_score,
       coalesce(c.weighted_service_complexity, 3.0) AS weighted_service_complexity,
       coalesce(len(l.regulatedActivities), 1) AS regulated_activities_count,
       coalesce(len(l.specialisms), 0) AS specialisms_count,
       coalesce(p.location_count, 1) AS provider_scale, coalesce(p.avg_rating, 3.0) AS provider_reputation,
       coalesce(p.region_count, 1) AS provider_diversity, coalesce(p.total_beds, l.numberOfBeds) AS provider_total_capacity,
       coalesce(p.rating_consistency, 0.5) AS provider_rating_consistency,
       coalesce(r.avg_rating, 3.0) AS regional_avg_rating, coalesce(r.risk_rate, 0.3) AS regional_risk_rate,
       coalesce(r.avg_beds, 30.0) AS regional_avg_beds, coalesce(r.avg_activities, 3.0) AS regional_avg_service_complexity,
       l.region, l.localAuthority AS local_authority, l.organisationType AS organisation_type, l.type AS location_type,
       coalesce(c.total_service_complexity, 3) * coalesce(p.location_count, 1) AS complexity_scale_interaction,
       {overdue} * coalesce(r.risk_rate, 0.3) AS inspection_regional_risk,
       CASE WHEN {di} > 1095 THEN 0.9 WHEN {di} > 730 THEN 0.6 WHEN {di} > 365 THEN 0.3 ELSE 0.1 END
         AS inspection_overdue_risk_score,
       l.currentRatings.safe.rating AS safe_rating, l.currentRatings.effective.rating AS effective_rating,
       l.currentRatings.caring.rating AS caring_rating, l.currentRatings.responsive.rating AS responsive_rating,
       l.currentRatings.wellLed.rating AS well_led_rating,
       {S.score('l.currentRatings.overall.rating')} AS overall_rating_numeric,
       l.currentRatings.overall.rating AS overall_rating_text,
       {has_rating} AS has_rating, {has_capacity} AS has_capacity, {has_inspection} AS has_inspection_date,
       ({has_rating} + {has_capacity} + {has_inspection} + (CASE WHEN l.region IS NOT NULL THEN 1 ELSE 0 END)
        + (CASE WHEN l.localAuthority IS NOT NULL THEN 1 ELSE 0 END)) / 5.0 AS feature_completeness_score
FROM latest l
LEFT JOIN h ON h.location_id = l.locationId
LEFT JOIN p ON p.provider_id = l.providerId
LEFT JOIN r ON r.region = l.region
LEFT JOIN c ON c.location_id = l.locationId
WHERE l.currentRatings.overall.rating IS NOT NULL AND l.region IS NOT NULL
  AND (l.numberOfBeds IS NULL OR l.numberOfBeds >= 0)
"""


TRAINING_FEATURES_SQL = _training_features_sql()

TRAINING_READY_SQL = f"""
WITH f AS ({TRAINING_FEATURES_SQL})
SELECT * FROM f
WHERE overall_rating_numeric IS NOT NULL AND feature_completeness_score >= 0.6 AND bed_capacity > 0
"""


def run_training_ready(spark, tables_dir):
    return training_ready(training_features(Tables(spark, tables_dir).location_snapshots))
