"""Views over location snapshots for inspectors and model training.

* ``care_home_monitoring``: active care homes with their monitoring status;
* ``location_model_extract``: wide row per location, provider included;
* ``location_change_history``: periods of validity of the tracked values;
* ``provider_location_links``: what providers list against what locations name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepipe.functions import sqltext as S
from carepipe.functions.dates import date10, days_between, lit_date
from carepipe.functions.ratings import DOMAINS, GOOD, INADEQUATE, OUTSTANDING, current_rating, is_poor, rating_score
from carepipe.operators.dedupe import latest_per_key
from carepipe.plans.locations import (
    AS_OF, CARE_HOME_FLAGS_SQL, LOCATION_QUALITY_VALIDATION_SQL, LOCATION_RISK_SCORE_SQL, care_home_columns,
    latest_locations, quality_issues, quality_score, risk_columns,
)
from carepipe.plans.upserts import PROVIDER_UPSERT_SQL, provider_upsert
from carepipe.sources.tables import Tables

MIN_QUALITY = 70  # of the records that models train on


def care_home_monitoring(snapshots: DataFrame, as_of=AS_OF) -> DataFrame:
    """One row per registered care home: risk category, monitoring status and binary rating targets."""
    latest = latest_locations(snapshots, [
        "providerId", "region", "type", "gacServiceTypes", "regulatedActivities", "specialisms", "currentRatings",
        "registrationStatus", "registrationDate", "deregistrationDate", "postalCode", "lastInspection"])
    rating = current_rating("overall")
    homes = latest.select(
        F.col("locationId").alias("location_id"), "region", rating.alias("overall_rating"), *care_home_columns()[:2],
        risk_columns(as_of)[0], quality_score(quality_issues(as_of)).cast("int").alias("quality_score"),
        days_between(date10("lastInspection.date"), lit_date(as_of)).alias("days_since_inspection"),
        ((F.col("registrationStatus") == "Registered")
         & (F.coalesce("deregistrationDate", F.lit("")) == "")).alias("active")).where("is_care_home and active")
    rating, risk, days = (F.col(c) for c in ("overall_rating", "risk_score", "days_since_inspection"))
    return homes.select(
        "location_id", "region", "overall_rating", "care_home_type", "risk_score", "quality_score",
        "days_since_inspection",
        F.when(risk >= 70, "High Risk").when(risk >= 40, "Medium Risk").when(risk >= 20, "Low Risk")
        .otherwise("Very Low Risk").alias("risk_category"),
        F.when((days > 730) & is_poor(rating), "Urgent Review Required")
        .when((days > 365) & (rating == INADEQUATE), "Review Required")
        .when(rating == OUTSTANDING, "Exemplar").otherwise("Standard Monitoring").alias("monitoring_status"),
        F.when(rating.isin(OUTSTANDING, GOOD), 1).otherwise(0).alias("good_rating"),
        F.when(rating == INADEQUATE, 1).otherwise(0).alias("inadequate_rating"),
        ((F.col("quality_score") >= MIN_QUALITY) & rating.isNotNull()).alias("model_ready"))


CARE_HOME_MONITORING_SQL = f"""
WITH {S.LATEST_LOCATIONS},
flags AS ({CARE_HOME_FLAGS_SQL}),
risk AS ({LOCATION_RISK_SCORE_SQL}),
quality AS ({LOCATION_QUALITY_VALIDATION_SQL}),
b AS (SELECT l.locationId AS location_id, l.region, l.currentRatings.overall.rating AS overall_rating,
             f.care_home_type, r.risk_score, q.quality_score,
             date_diff('day', {S.date10('l.lastInspection.date')}, DATE '{AS_OF}')::INTEGER AS days_since_inspection
      FROM latest l JOIN flags f ON f.location_id = l.locationId JOIN risk r ON r.location_id = l.locationId
      JOIN quality q ON q.location_id = l.locationId
      WHERE f.is_care_home AND l.registrationStatus = 'Registered'
        AND (l.deregistrationDate IS NULL OR l.deregistrationDate = ''))
SELECT *,
       CASE WHEN risk_score >= 70 THEN 'High Risk' WHEN risk_score >= 40 THEN 'Medium Risk'
            WHEN risk_score >= 20 THEN 'Low Risk' ELSE 'Very Low Risk' END AS risk_category,
       CASE WHEN days_since_inspection > 730 AND overall_rating IN ('Inadequate', 'Requires improvement')
              THEN 'Urgent Review Required'
            WHEN days_since_inspection > 365 AND overall_rating = 'Inadequate' THEN 'Review Required'
            WHEN overall_rating = 'Outstanding' THEN 'Exemplar' ELSE 'Standard Monitoring' END AS monitoring_status,
       CASE WHEN overall_rating IN ('Outstanding', 'Good') THEN 1 ELSE 0 END AS good_rating,
       CASE WHEN overall_rating = 'Inadequate' THEN 1 ELSE 0 END AS inadequate_rating,
       quality_score >= {MIN_QUALITY} AND overall_rating IS NOT NULL AS model_ready
FROM b
"""


def _names(column: str):
    """Names of an array of named structs, in stored order; none for a null array."""
    return F.coalesce(F.array_compact(F.transform(column, lambda x: x.getField("name"))),
                      F.array().cast("array<string>"))


def location_model_extract(snapshots: DataFrame, registry: DataFrame, as_of=AS_OF) -> DataFrame:
    """One wide row per location: services, inspection areas and the provider's current record."""
    latest = latest_locations(snapshots, [
        "providerId", "specialisms", "gacServiceTypes", "regulatedActivities", "inspectionCategories",
        "registrationStatus", "dormancy", "numberOfBeds", "registrationDate", "currentRatings"])
    primary = F.filter("inspectionCategories", lambda c: c.getField("primary").isin("Y", "true"))
    scores = F.filter(F.array(*[rating_score(current_rating(d)) for d in DOMAINS]), lambda x: x.isNotNull())
    beds = F.col("numberOfBeds")
    rows = latest.select(
        F.col("locationId").alias("location_id"), F.col("providerId").alias("provider_id"),
        _names("specialisms").alias("specialisms"), _names("gacServiceTypes").alias("service_types"),
        _names("regulatedActivities").alias("activities"),
        F.try_element_at(primary, F.lit(-1)).getField("name").alias("primary_category"),
        F.coalesce((F.col("registrationStatus") == "Registered")
                   & (F.coalesce("dormancy", F.lit("")) != "Y"), F.lit(False)).alias("is_active"),
        F.when(beds.isNull() | (beds == 0), "unknown").when(beds <= 10, "very_small").when(beds <= 25, "small")
        .when(beds <= 50, "medium").when(beds <= 100, "large").otherwise("very_large").alias("size_category"),
        (days_between(date10("registrationDate"), lit_date(as_of)) / 365.25).alias("registration_years"),
        scores.alias("scores"), F.size(scores).alias("rated_areas"))
    total = F.aggregate("scores", F.lit(0), lambda acc, x: acc + x)
    squares = F.aggregate("scores", F.lit(0), lambda acc, x: acc + x * x)
    n = F.col("rated_areas")
    providers = provider_upsert(registry).select(
        "provider_id", F.col("name").alias("provider_name"), "provider_type", "ownership_type")
    return rows.join(providers, "provider_id", "left").select(
        "location_id", "specialisms", "service_types", "activities", "primary_category",
        F.array_contains("specialisms", "Dementia").alias("has_dementia"),
        F.array_contains("specialisms", "Mental health conditions").alias("has_mental_health"),
        F.array_contains("specialisms", "Learning disabilities").alias("has_learning_disabilities"),
        "is_active", "size_category", "registration_years", "rated_areas",
        F.when(n > 0, total / n).alias("area_mean"),
        F.when(n > 0, F.sqrt(n * squares - total * total) / n).alias("area_deviation"),
        F.array_min("scores").alias("area_min"), F.array_max("scores").alias("area_max"),
        F.coalesce(F.array_min("scores") >= 3, F.lit(True)).alias("all_good_or_better"),
        "provider_name", "provider_type", "ownership_type")


def _sql_names(column: str) -> str:
    return f"coalesce(list_filter(list_transform({column}, lambda x: x.name), lambda x: x IS NOT NULL), [])"


LOCATION_MODEL_EXTRACT_SQL = f"""
WITH {S.LATEST_LOCATIONS},
provider AS ({PROVIDER_UPSERT_SQL}),
areas AS (SELECT locationId, unnest([{', '.join(S.score(f'currentRatings.{d}.rating') for d in DOMAINS)}]) AS score
          FROM latest),
stats AS (SELECT locationId, count(score)::INTEGER AS rated_areas, avg(score) AS area_mean,
                 stddev_pop(score) AS area_deviation, min(score) AS area_min, max(score) AS area_max
          FROM areas GROUP BY locationId),
b AS (SELECT *, {_sql_names('specialisms')} AS specs FROM latest)
SELECT b.locationId AS location_id, specs AS specialisms, {_sql_names('gacServiceTypes')} AS service_types,
       {_sql_names('regulatedActivities')} AS activities,
       list_filter(inspectionCategories, lambda c: c.primary IN ('Y', 'true'))[-1].name AS primary_category,
       list_contains(specs, 'Dementia') AS has_dementia,
       list_contains(specs, 'Mental health conditions') AS has_mental_health,
       list_contains(specs, 'Learning disabilities') AS has_learning_disabilities,
       coalesce(registrationStatus = 'Registered', false) AND dormancy IS DISTINCT FROM 'Y' AS is_active,
       CASE WHEN coalesce(numberOfBeds, 0) = 0 THEN 'unknown' WHEN numberOfBeds <= 10 THEN 'very_small'
            WHEN numberOfBeds <= 25 THEN 'small' WHEN numberOfBeds <= 50 THEN 'medium'
            WHEN numberOfBeds <= 100 THEN 'large' ELSE 'very_large' END AS size_category,
       date_diff('day', {S.date10('registrationDate')}, DATE '{AS_OF}') / 365.25::DOUBLE AS registration_years,
       rated_areas, area_mean, area_deviation, area_min, area_max, coalesce(area_min >= 3, true) AS all_good_or_better,
       p.name AS provider_name, p.provider_type, p.ownership_type
FROM b JOIN stats USING (locationId) LEFT JOIN provider p ON p.provider_id = b.providerId
"""


# Output name and source of the values whose changes make a new period.
TRACKED = {"provider_id": "providerId", "registration_status": "registrationStatus",
           "overall_rating": "currentRatings.overall.rating", "number_of_beds": "numberOfBeds"}


def location_change_history(snapshots: DataFrame) -> DataFrame:
    """Periods in which a location's tracked values stay the same.

    Snapshots are compared within a location and month; the last snapshot and
    the count of the months before are carried in.  So a location with very
    many snapshots is spread over many tasks, and only its periods meet in one.
    """
    rows = (snapshots.select(F.col("locationId").alias("location_id"), F.col("ingestion_timestamp").alias("valid_from"),
                             F.struct(*[F.col(c).alias(name) for name, c in TRACKED.items()]).alias("now"))
            .dropDuplicates(["location_id", "valid_from"])
            .withColumn("month", F.date_trunc("month", "valid_from")))
    months = Window.partitionBy("location_id").orderBy("month")
    carried = (rows.groupBy("location_id", "month")
               .agg(F.max_by("now", "valid_from").alias("last"), F.count("*").alias("n"))
               .select("location_id", "month", F.lag("last").over(months).alias("carried"),
                       F.sum("n").over(months).alias("up_to"), F.col("n"),
                       F.sum("n").over(Window.partitionBy("location_id")).alias("all")))
    inside = Window.partitionBy("location_id", "month").orderBy("valid_from")
    placed = (rows.join(carried, ["location_id", "month"])
              .withColumn("before", F.coalesce(F.lag("now").over(inside), "carried"))
              .withColumn("place", F.col("up_to") - F.col("n") + F.row_number().over(inside)))
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*[
        F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in TRACKED])))
    starts = placed.withColumn("changed", changed).where("before is null or size(changed) > 0")
    periods = Window.partitionBy("location_id").orderBy("valid_from")
    return starts.select(
        "location_id", "valid_from", F.lead("valid_from").over(periods).alias("valid_to"), "now.*",
        (F.coalesce(F.lead("place").over(periods), F.col("all") + 1) - F.col("place")).alias("snapshots"), "changed")


LOCATION_CHANGE_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT ON (locationId, ingestion_timestamp) locationId AS location_id, ingestion_timestamp AS t,
                  providerId AS provider_id, registrationStatus AS registration_status,
                  currentRatings.overall.rating AS overall_rating, numberOfBeds AS number_of_beds
           FROM location_snapshots),
c AS (SELECT *, row_number() OVER w = 1 AS is_first, list_filter([
        CASE WHEN provider_id IS DISTINCT FROM lag(provider_id) OVER w THEN 'provider_id' END,
        CASE WHEN registration_status IS DISTINCT FROM lag(registration_status) OVER w THEN 'registration_status' END,
        CASE WHEN overall_rating IS DISTINCT FROM lag(overall_rating) OVER w THEN 'overall_rating' END,
        CASE WHEN number_of_beds IS DISTINCT FROM lag(number_of_beds) OVER w THEN 'number_of_beds' END],
        lambda x: x IS NOT NULL) AS changes
      FROM s WINDOW w AS (PARTITION BY location_id ORDER BY t)),
p AS (SELECT *, count(*) FILTER (WHERE is_first OR len(changes) > 0) OVER (PARTITION BY location_id ORDER BY t) AS period
      FROM c),
g AS (SELECT location_id, period, min(t) AS valid_from, arg_min(struct_pack(p := provider_id, s := registration_status,
             r := overall_rating, b := number_of_beds), t) AS v, count(*) AS snapshots,
             arg_min(CASE WHEN is_first THEN [] ELSE changes END, t) AS changed
      FROM p GROUP BY location_id, period)
SELECT location_id, valid_from, lead(valid_from) OVER (PARTITION BY location_id ORDER BY valid_from) AS valid_to,
       v.p AS provider_id, v.s AS registration_status, v.r AS overall_rating, v.b AS number_of_beds, snapshots, changed
FROM g
"""


def provider_location_links(registry: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per pair of provider and location that the registry lists or the location names."""
    providers = latest_per_key(registry, ["providerId"], ["ingestion_timestamp"], ["locationIds"])
    locations = latest_locations(snapshots, ["providerId"]).select(
        F.col("locationId").alias("location_id"), F.col("providerId").alias("named_provider_id"))
    listed = (providers.select(F.col("providerId").alias("provider_id"),
                               F.explode(F.array_distinct(F.array_compact("locationIds"))).alias("location_id"))
              .withColumn("listed", F.lit(True)))
    named = (locations.where("named_provider_id is not null")
             .select(F.col("named_provider_id").alias("provider_id"), "location_id").withColumn("named", F.lit(True)))
    known = providers.select(F.col("providerId").alias("provider_id"), F.lit(True).alias("in_registry"))
    return (listed.join(named, ["provider_id", "location_id"], "full")
            .join(known, "provider_id", "left")
            .join(locations.withColumn("in_snapshots", F.lit(True)), "location_id", "left")
            .select("provider_id", "location_id",
                    F.when(F.col("listed") & F.col("named"), "both").when(F.col("listed"), "listed_only")
                    .otherwise("named_only").alias("link"),
                    F.col("in_registry").isNotNull().alias("provider_known"),
                    F.col("in_snapshots").isNotNull().alias("location_known"), "named_provider_id"))


PROVIDER_LOCATION_LINKS_SQL = f"""
WITH {S.LATEST_LOCATIONS},
p AS (SELECT * FROM provider_registry
      QUALIFY row_number() OVER (PARTITION BY providerId ORDER BY ingestion_timestamp DESC) = 1),
listed AS (SELECT DISTINCT provider_id, location_id
           FROM (SELECT providerId AS provider_id, unnest(locationIds) AS location_id FROM p)
           WHERE location_id IS NOT NULL),
named AS (SELECT providerId AS provider_id, locationId AS location_id FROM latest WHERE providerId IS NOT NULL),
pairs AS (SELECT * FROM listed UNION SELECT * FROM named)
SELECT provider_id, location_id,
       CASE WHEN (provider_id, location_id) IN (SELECT (provider_id, location_id) FROM listed)
            THEN CASE WHEN l.providerId = provider_id THEN 'both' ELSE 'listed_only' END ELSE 'named_only' END AS link,
       provider_id IN (SELECT providerId FROM p) AS provider_known, l.locationId IS NOT NULL AS location_known,
       l.providerId AS named_provider_id
FROM pairs LEFT JOIN latest l ON l.locationId = location_id
"""


def run_care_home_monitoring(spark, tables_dir):
    return care_home_monitoring(Tables(spark, tables_dir).location_snapshots)


def run_location_model_extract(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return location_model_extract(t.location_snapshots, t.provider_registry)


def run_location_change_history(spark, tables_dir):
    return location_change_history(Tables(spark, tables_dir).location_snapshots)


def run_provider_location_links(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return provider_location_links(t.provider_registry, t.location_snapshots)
