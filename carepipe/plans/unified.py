"""Features that regulator data and care-home operations share, for training and scoring alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepipe.functions import sqltext as S
from carepipe.functions.dates import date10, days_between, lit_date
from carepipe.functions.ratings import DOMAINS, GOOD, OUTSTANDING, current_rating, rating_score
from carepipe.plans.dashboard import (
    INCIDENT_RISK_FEATURES_SQL, OPERATIONAL_METRICS_SQL, incident_risk_features, operational_metrics,
)
from carepipe.plans.engineering import feature_range_report
from carepipe.plans.locations import (
    AS_OF, INSPECTION_HISTORY_STATS_SQL, PROVIDER_CONTEXT_SQL, history_columns, latest_locations, provider_context,
)
from carepipe.sources.tables import Tables

# The features in output order, with the range that their values are expected in.
UNIFIED_RANGES = {
    "bed_capacity": (0, 500), "facility_size_numeric": (1, 4), "occupancy_rate": (0, 1),
    "inspection_overdue_risk": (0, 1), "incident_frequency_risk": (0, 1), "medication_risk": (0, 1),
    "safeguarding_risk": (0, 1), "service_complexity_score": (0, 20), "care_quality_indicator": (1, 4),
    "days_since_inspection": (0, 3650), "operational_stability": (0, 1), "days_since_registration": (0, 15000),
    "registration_age_years": (0, 41), "provider_location_count": (1, 10000), "provider_avg_rating": (1, 4),
    "provider_rating_consistency": (-2, 1), "provider_scale_category": (1, 4), "regional_risk_rate": (0, 1),
    "regional_avg_beds": (0, 500), "regional_good_rating_rate": (0, 1), "num_regulated_activities": (0, 20),
    "service_diversity_score": (0, 30), "assessment_complexity": (1, 10), "specialisms_count": (0, 30),
    "historical_avg_rating": (1, 4), "rating_volatility": (0, 3), "inspection_frequency": (0, 100),
    "compliance_trend": (0, 1), "complexity_scale_interaction": (0, 200000), "inspection_regional_risk": (0, 1),
    "provider_regional_performance": (0, 4), "risk_capacity_ratio": (0, 90),
}
OPEN = ("registration_age_years", "risk_capacity_ratio")  # features that may still lack a value


def _or(column, default: float):
    return F.coalesce(column, F.lit(float(default)))


def unified_features(snapshots: DataFrame, incidents: DataFrame, attributes: DataFrame, as_of=AS_OF) -> DataFrame:
    """One row of doubles per rated location; gaps take a typical value, else the median, else 0."""
    latest = latest_locations(snapshots, [
        "providerId", "region", "numberOfBeds", "lastInspection", "registrationDate", "currentRatings",
        "regulatedActivities", "gacServiceTypes", "specialisms", "inspectionHistory"])
    overall = current_rating("overall")
    registered = days_between(date10("registrationDate"), lit_date(as_of))
    scores = [_or(rating_score(current_rating(d)), 3) for d in DOMAINS]
    base = latest.where(overall.isNotNull()).select(
        F.col("locationId").alias("location_id"), F.col("providerId").alias("provider_id"), "region",
        _or("numberOfBeds", 30).alias("bed_capacity"),
        _or(days_between(date10("lastInspection.date"), lit_date(as_of)), 365).alias("days_since_inspection"),
        _or(registered, 1825).alias("days_since_registration"), (registered / 365.0).alias("registration_age_years"),
        _or(F.size("regulatedActivities"), 3).alias("num_regulated_activities"),
        _or(F.size("gacServiceTypes"), 3).alias("service_diversity_score"), F.lit(5.0).alias("assessment_complexity"),
        _or(F.size("specialisms"), 0).alias("specialisms_count"),
        (sum(scores[1:], scores[0]) / 5.0).alias("care_quality_indicator"),
        F.when(overall.isin(OUTSTANDING, GOOD), 1.0).otherwise(0.0).alias("good"), *history_columns(),
    ).withColumn("inspection_overdue_risk", F.when(F.col("days_since_inspection") > 730, 1.0).otherwise(0.0))

    occupancy = operational_metrics(attributes).groupBy("location_id").agg(F.avg("occupancy_rate").alias("occupancy"))
    risks = incident_risk_features(incidents, as_of).select(
        "location_id", *[F.col(c).alias(f"{c}_found") for c in RISKS])
    providers = provider_context(snapshots, latest=latest).where("provider_id is not null").select(
        "provider_id", "location_count", "avg_rating", "rating_consistency")
    regions = base.where("region is not null").groupBy("region").agg(
        F.avg("inspection_overdue_risk").alias("overdue_share"), F.avg("bed_capacity").alias("mean_beds"),
        F.avg("good").alias("good_share"))
    rows = (base.join(occupancy, "location_id", "left").join(risks, "location_id", "left")
            .join(providers, "provider_id", "left").join(regions, "region", "left"))
    size, locations = F.col("bed_capacity"), _or("location_count", 1)
    rows = rows.withColumns({
        "facility_size_numeric": F.when(size <= 20, 1.0).when(size <= 40, 2.0).when(size <= 60, 3.0).otherwise(4.0),
        "occupancy_rate": _or("occupancy", 0.85), **{c: _or(f"{c}_found", 0) for c in RISKS},
        "service_complexity_score": (F.col("num_regulated_activities") + F.col("service_diversity_score")
                                     + F.col("assessment_complexity")) / 3.0,
        "provider_location_count": locations, "provider_avg_rating": _or("avg_rating", 3),
        "provider_rating_consistency": 1.0 - _or("rating_consistency", 0.3),
        "provider_scale_category": F.when(locations <= 1, 1.0).when(locations <= 5, 2.0)
        .when(locations <= 15, 3.0).otherwise(4.0),
        "regional_risk_rate": _or("overdue_share", 0.2), "regional_avg_beds": _or("mean_beds", 30),
        "regional_good_rating_rate": _or("good_share", 0.7), "historical_avg_rating": _or("avg_rating_score", 3),
        "rating_volatility": _or("rating_volatility", 0.5), "inspection_frequency": _or("inspection_count", 1),
        "compliance_trend": F.lit(1.0)})
    rows = rows.withColumns({
        "operational_stability": 1.0 / (1.0 + F.col("rating_volatility")),
        "complexity_scale_interaction": F.col("service_complexity_score") * F.col("provider_location_count"),
        "inspection_regional_risk": F.col("inspection_overdue_risk") * F.col("regional_risk_rate"),
        "provider_regional_performance": F.col("provider_avg_rating") * F.col("regional_good_rating_rate"),
        "risk_capacity_ratio": F.try_divide(F.col(RISKS[0]) + F.col(RISKS[1]) + F.col(RISKS[2]), size / 30.0),
    }).select("location_id", *[F.col(c).cast("double").alias(c) for c in UNIFIED_RANGES])
    medians = rows.agg(*[F.median(c).alias(f"{c}_median") for c in OPEN])
    return rows.crossJoin(F.broadcast(medians)).select("location_id", *[  # one row
        F.coalesce(c, f"{c}_median", F.lit(0.0)).alias(c) if c in OPEN else c for c in UNIFIED_RANGES])


RISKS = ("incident_frequency_risk", "medication_risk", "safeguarding_risk")


def share_in_range(features: DataFrame) -> DataFrame:
    """One row: the share of features whose values all lie in their expected range."""
    return feature_range_report(features, UNIFIED_RANGES).agg(F.avg(F.col("in_range").cast("int")).alias("share"))


_QUALITY = " + ".join(S.score(f"currentRatings.{d}.rating", "3") for d in DOMAINS)

UNIFIED_FEATURES_SQL = f"""
WITH {S.LATEST_LOCATIONS},
history AS ({INSPECTION_HISTORY_STATS_SQL}),
provider AS ({PROVIDER_CONTEXT_SQL}),
risk AS ({INCIDENT_RISK_FEATURES_SQL}),
occupancy AS (SELECT location_id, avg(occupancy_rate) AS occupancy FROM ({OPERATIONAL_METRICS_SQL}) GROUP BY location_id),
b AS (SELECT *, coalesce(numberOfBeds, 30) AS beds,
             coalesce(date_diff('day', {S.date10('lastInspection.date')}, DATE '{AS_OF}'), 365) AS inspected,
             date_diff('day', {S.date10('registrationDate')}, DATE '{AS_OF}') AS registered
      FROM latest WHERE currentRatings.overall.rating IS NOT NULL),
region AS (SELECT region, avg((inspected > 730)::INTEGER) AS overdue_share, avg(beds) AS mean_beds,
                  avg((currentRatings.overall.rating IN ('Outstanding', 'Good'))::INTEGER) AS good_share
           FROM b WHERE region IS NOT NULL GROUP BY region),
f AS (SELECT b.locationId AS location_id, beds AS bed_capacity,
             CASE WHEN beds <= 20 THEN 1 WHEN beds <= 40 THEN 2 WHEN beds <= 60 THEN 3 ELSE 4 END AS facility_size_numeric,
             coalesce(occupancy, 0.85) AS occupancy_rate, (inspected > 730)::INTEGER AS inspection_overdue_risk,
             coalesce(k.incident_frequency_risk, 0)::DOUBLE AS incident_frequency_risk,
             coalesce(k.medication_risk, 0)::DOUBLE AS medication_risk,
             coalesce(k.safeguarding_risk, 0)::DOUBLE AS safeguarding_risk,
             ({_QUALITY}) / 5.0::DOUBLE AS care_quality_indicator,
             inspected AS days_since_inspection, coalesce(registered, 1825) AS days_since_registration,
             registered / 365.0::DOUBLE AS registration_age_years,
             coalesce(p.location_count, 1) AS provider_location_count, coalesce(p.avg_rating, 3) AS provider_avg_rating,
             1 - coalesce(p.rating_consistency, 0.3) AS provider_rating_consistency,
             coalesce(overdue_share, 0.2) AS regional_risk_rate, coalesce(mean_beds, 30) AS regional_avg_beds,
             coalesce(good_share, 0.7) AS regional_good_rating_rate,
             coalesce(len(regulatedActivities), 3) AS num_regulated_activities,
             coalesce(len(gacServiceTypes), 3) AS service_diversity_score, 5 AS assessment_complexity,
             coalesce(len(specialisms), 0) AS specialisms_count, coalesce(h.avg_rating_score, 3) AS historical_avg_rating,
             coalesce(h.rating_volatility, 0.5) AS rating_volatility, coalesce(h.inspection_count, 1) AS inspection_frequency,
             1 AS compliance_trend
      FROM b LEFT JOIN history h ON h.location_id = b.locationId LEFT JOIN provider p ON p.provider_id = b.providerId
      LEFT JOIN risk k ON k.location_id = b.locationId LEFT JOIN occupancy o ON o.location_id = b.locationId
      LEFT JOIN region r ON r.region = b.region),
g AS (SELECT *, (num_regulated_activities + service_diversity_score + assessment_complexity) / 3.0::DOUBLE
                  AS service_complexity_score,
             1 / (1 + rating_volatility) AS operational_stability,
             CASE WHEN provider_location_count <= 1 THEN 1 WHEN provider_location_count <= 5 THEN 2
                  WHEN provider_location_count <= 15 THEN 3 ELSE 4 END AS provider_scale_category,
             inspection_overdue_risk * regional_risk_rate AS inspection_regional_risk,
             provider_avg_rating * regional_good_rating_rate AS provider_regional_performance,
             (incident_frequency_risk + medication_risk + safeguarding_risk) / nullif(bed_capacity / 30.0::DOUBLE, 0) AS ratio
      FROM f),
w AS (SELECT *, service_complexity_score * provider_location_count AS complexity_scale_interaction,
             coalesce(ratio, median(ratio) OVER (), 0) AS risk_capacity_ratio,
             coalesce(registration_age_years, median(registration_age_years) OVER (), 0) AS age FROM g)
SELECT location_id, {', '.join(f"{'age' if c == 'registration_age_years' else c}::DOUBLE AS {c}" for c in UNIFIED_RANGES)}
FROM w
"""


def run_unified_features(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return unified_features(t.location_snapshots, t.incident_log, t.home_attributes)
