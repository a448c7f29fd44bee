"""Jobs over location snapshots: current view, context aggregates and rules.

Most jobs start from the *current* location table: the latest snapshot per
``locationId`` (``latest_locations``).  Row rules are plain column
expressions (one narrow, code-generated stage); aggregates are hash
aggregates with map-side combine, so the hot location and the few large
providers/regions never land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepipe.functions import sqltext as S
from carepipe.functions.dates import date10, days_between, lit_date
from carepipe.functions.ratings import (
    INADEQUATE, RATINGS, REQUIRES_IMPROVEMENT, current_rating, inverse_rating_code,
    is_poor, rating_score,
)
from carepipe.operators.dedupe import first_non_null_latest, latest_per_key
from carepipe.sources.tables import Tables

AS_OF = "2027-01-01"


def latest_locations(snapshots: DataFrame, columns=None) -> DataFrame:
    """Latest snapshot per locationId (greatest ingestion_timestamp)."""
    return latest_per_key(snapshots, ["locationId"], ["ingestion_timestamp"], columns)


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _names(array_col: str) -> Column:
    """Lower-cased names of an array<struct<name>> joined with spaces ('' when null)."""
    return F.lower(F.concat_ws(" ", F.transform(F.coalesce(F.col(array_col), F.array()),
                                                lambda x: x.getField("name"))))


def _contains_any(text: Column, terms) -> Column:
    cond = None
    for t in terms:
        c = text.contains(t)
        cond = c if cond is None else (cond | c)
    return cond


def _size0(c: str) -> Column:
    return F.coalesce(F.size(F.col(c)), F.lit(0))


# ---------------------------------------------------------------- history

def history_columns() -> list[Column]:
    """Statistics over the rated past inspections of a snapshot row; null without any."""
    rated = F.filter("inspectionHistory", lambda h: h.getField("rating").isNotNull())
    scores = F.filter(F.transform(rated, lambda h: rating_score(h.getField("rating"))), lambda x: x.isNotNull())
    dates = F.array_distinct(F.filter(F.transform(rated, lambda h: date10(h.getField("inspectionDate"))),
                                      lambda d: d.isNotNull()))
    n = F.size(scores)
    total = F.aggregate(scores, F.lit(0), lambda acc, x: acc + x)
    squares = F.aggregate(scores, F.lit(0), lambda acc, x: acc + x * x)
    some = F.size(rated) > 0
    return [F.when(some, F.size(rated)).cast("bigint").alias("inspection_count"),
            F.when(n > 0, total / n).alias("avg_rating_score"),
            F.when(n > 1, F.sqrt((n * squares - total * total) / (n * (n - 1)))).alias("rating_volatility"),
            F.array_max(dates).alias("latest_inspection"),
            F.when(some, F.size(dates)).cast("bigint").alias("unique_inspection_dates")]


def inspection_history_stats(snapshots: DataFrame) -> DataFrame:
    """Per location: count, mean/sample-std of scores, latest and distinct dates of past inspections."""
    return (latest_locations(snapshots, ["inspectionHistory"])
            .select(F.col("locationId").alias("location_id"), *history_columns())
            .where("inspection_count is not null"))


INSPECTION_HISTORY_STATS_SQL = f"""
WITH {S.LATEST_LOCATIONS},
h AS (SELECT locationId AS location_id, unnest(inspectionHistory) AS h FROM latest),
k AS (SELECT location_id, {S.score('h.rating')} AS score, {S.date10('h.inspectionDate')} AS d
      FROM h WHERE h.rating IS NOT NULL)
SELECT location_id, count(*) AS inspection_count, avg(score) AS avg_rating_score,
       stddev_samp(score) AS rating_volatility, max(d) AS latest_inspection,
       count(DISTINCT d) AS unique_inspection_dates
FROM k GROUP BY location_id
"""


def report_intervals(snapshots: DataFrame) -> DataFrame:
    """Mean and population spread of day gaps between the last five distinct report dates."""
    latest = latest_locations(snapshots, ["inspectionHistory"])
    dates = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.coalesce(F.col("inspectionHistory"), F.array()),
                    lambda h: date10(h.getField("inspectionDate"))),
        lambda d: d.isNotNull())))
    dates = F.reverse(dates)
    top = F.slice(dates, 1, 5)
    with_top = latest.select(F.col("locationId").alias("location_id"), top.alias("d"))
    gaps = F.transform(F.sequence(F.lit(2), F.greatest(F.size("d"), F.lit(2))),
                       lambda i: F.datediff(F.element_at("d", i - 1), F.element_at("d", i)).cast("double"))
    with_gaps = (with_top.where(F.size("d") >= 1)
                 .withColumn("g", F.when(F.size("d") >= 2, gaps)))
    n = F.size("g")
    mean = F.aggregate("g", F.lit(0.0), lambda acc, x: acc + x) / n
    return (with_gaps
            .withColumn("mean_gap_days", F.when(F.col("g").isNotNull(), mean))
            .withColumn("gap_std_days", F.when(
                F.col("g").isNotNull(),
                F.sqrt(F.aggregate("g", F.lit(0.0),
                                   lambda acc, x: acc + (x - F.col("mean_gap_days")) * (x - F.col("mean_gap_days"))) / n)))
            .select("location_id", F.size("d").alias("reports_used"),
                    F.element_at("d", 1).alias("latest_report_date"),
                    "mean_gap_days", "gap_std_days"))


REPORT_INTERVALS_SQL = f"""
WITH {S.LATEST_LOCATIONS},
d AS (SELECT DISTINCT locationId AS location_id, {S.date10('h.inspectionDate')} AS d
      FROM (SELECT locationId, unnest(inspectionHistory) AS h FROM latest)),
r AS (SELECT location_id, d, row_number() OVER (PARTITION BY location_id ORDER BY d DESC) AS rn
      FROM d WHERE d IS NOT NULL),
t AS (SELECT location_id, d, rn,
             date_diff('day', d, lag(d) OVER (PARTITION BY location_id ORDER BY rn)) AS gap
      FROM r WHERE rn <= 5)
SELECT location_id, count(*)::INTEGER AS reports_used, max(d) AS latest_report_date,
       avg(gap::DOUBLE) AS mean_gap_days, stddev_pop(gap::DOUBLE) AS gap_std_days
FROM t GROUP BY location_id
"""


# ---------------------------------------------------------------- context aggregates

def provider_context(snapshots: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    latest = latest if latest is not None else latest_locations(
        snapshots, ["providerId", "currentRatings", "region", "numberOfBeds"])
    latest = (latest
              .where(current_rating("overall").isNotNull())
              .withColumn("score", rating_score(current_rating("overall"))))
    return (latest.groupBy(F.col("providerId").alias("provider_id"))
            .agg(F.countDistinct("locationId").alias("location_count"),
                 F.avg("score").alias("avg_rating"),
                 F.stddev_samp("score").alias("rating_consistency"),
                 F.countDistinct("region").alias("region_count"),
                 F.avg("numberOfBeds").alias("avg_beds"),
                 F.sum("numberOfBeds").alias("total_beds")))


PROVIDER_CONTEXT_SQL = f"""
WITH {S.LATEST_LOCATIONS},
r AS (SELECT *, {S.score('currentRatings.overall.rating')} AS score FROM latest
      WHERE currentRatings.overall.rating IS NOT NULL)
SELECT providerId AS provider_id, count(DISTINCT locationId) AS location_count,
       avg(score) AS avg_rating, stddev_samp(score) AS rating_consistency,
       count(DISTINCT region) AS region_count, avg(numberOfBeds) AS avg_beds,
       sum(numberOfBeds)::BIGINT AS total_beds
FROM r GROUP BY providerId
"""


def regional_context(snapshots: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    overall = current_rating("overall")
    latest = latest if latest is not None else latest_locations(
        snapshots, ["currentRatings", "region", "numberOfBeds", "regulatedActivities"])
    latest = latest.where(overall.isNotNull())
    return (latest.groupBy("region")
            .agg(F.count(F.lit(1)).alias("location_count"),
                 F.avg(rating_score(overall)).alias("avg_rating"),
                 F.try_divide(F.count_if(is_poor(overall)).cast("double"),
                              F.count(overall).cast("double")).alias("risk_rate"),
                 F.avg("numberOfBeds").alias("avg_beds"),
                 F.avg(F.size("regulatedActivities")).alias("avg_activities")))


REGIONAL_CONTEXT_SQL = f"""
WITH {S.LATEST_LOCATIONS}
SELECT region, count(*) AS location_count,
       avg({S.score('currentRatings.overall.rating')}) AS avg_rating,
       count(*) FILTER (WHERE currentRatings.overall.rating IN ('Inadequate', 'Requires improvement'))::DOUBLE
         / nullif(count(currentRatings.overall.rating), 0) AS risk_rate,
       avg(numberOfBeds) AS avg_beds,
       avg(len(regulatedActivities)) AS avg_activities
FROM latest WHERE currentRatings.overall.rating IS NOT NULL
GROUP BY region
"""


def complexity_columns() -> list[Column]:
    """Plain and weighted number of activities, service types, specialisms and user bands of a snapshot row."""
    a, g, s, b = (_size0(c) for c in ("regulatedActivities", "gacServiceTypes",
                                      "specialisms", "serviceUserBands"))
    return [(a + g + s + b).alias("total_service_complexity"),
            (1.0 * a + 0.8 * g + 1.2 * s + 0.6 * b).alias("weighted_service_complexity")]


def service_complexity(snapshots: DataFrame) -> DataFrame:
    latest = latest_locations(snapshots, ["regulatedActivities", "gacServiceTypes", "specialisms", "serviceUserBands"])
    return latest.select(F.col("locationId").alias("location_id"), *complexity_columns())


SERVICE_COMPLEXITY_SQL = f"""
WITH {S.LATEST_LOCATIONS},
c AS (SELECT locationId, coalesce(len(regulatedActivities), 0) AS a, coalesce(len(gacServiceTypes), 0) AS g,
             coalesce(len(specialisms), 0) AS s, coalesce(len(serviceUserBands), 0) AS b FROM latest)
SELECT locationId AS location_id, (a + g + s + b)::INTEGER AS total_service_complexity,
       1.0::DOUBLE * a + 0.8::DOUBLE * g + 1.2::DOUBLE * s + 0.6::DOUBLE * b AS weighted_service_complexity
FROM c
"""


def provider_network_stats(snapshots: DataFrame) -> DataFrame:
    overall = current_rating("overall")
    latest = (latest_locations(snapshots, ["providerId", "currentRatings"])
              .where(F.col("providerId").isNotNull())
              .withColumn("score", rating_score(overall)))
    return (latest.groupBy(F.col("providerId").alias("provider_id"))
            .agg(F.count("score").alias("rated_locations"),
                 F.avg("score").alias("network_avg_rating"),
                 F.stddev_pop("score").alias("network_rating_std"),
                 F.min("score").alias("network_min_rating"),
                 F.bool_or(F.coalesce(overall == INADEQUATE, F.lit(False))).alias("network_has_inadequate"))
            .where(F.col("rated_locations") > 0))


PROVIDER_NETWORK_STATS_SQL = f"""
WITH {S.LATEST_LOCATIONS},
r AS (SELECT providerId, {S.score('currentRatings.overall.rating')} AS score,
             coalesce(currentRatings.overall.rating = 'Inadequate', false) AS inad
      FROM latest WHERE providerId IS NOT NULL)
SELECT providerId AS provider_id, count(score) AS rated_locations, avg(score) AS network_avg_rating,
       stddev_pop(score) AS network_rating_std, min(score)::INTEGER AS network_min_rating,
       bool_or(inad) AS network_has_inadequate
FROM r GROUP BY providerId HAVING count(score) > 0
"""


def regional_statistics(snapshots: DataFrame, as_of=AS_OF) -> DataFrame:
    overall = current_rating("overall")
    latest = (latest_locations(snapshots, ["region", "currentRatings", "numberOfBeds", "lastInspection"])
              .where(F.col("region").isNotNull()))
    days = days_between(date10(F.col("lastInspection.date")), lit_date(as_of))
    return (latest.groupBy("region")
            .agg(F.count(F.lit(1)).alias("total_locations"),
                 F.count_if(overall == "Outstanding").alias("outstanding"),
                 F.count_if(overall == "Good").alias("good"),
                 F.count_if(overall == REQUIRES_IMPROVEMENT).alias("requires_improvement"),
                 F.count_if(overall == INADEQUATE).alias("inadequate"),
                 F.avg(rating_score(overall)).alias("avg_rating_score"),
                 F.avg("numberOfBeds").alias("avg_beds"),
                 F.avg(days).alias("avg_days_since_inspection")))


REGIONAL_STATISTICS_SQL = f"""
WITH {S.LATEST_LOCATIONS}
SELECT region, count(*) AS total_locations,
       count(*) FILTER (WHERE currentRatings.overall.rating = 'Outstanding') AS outstanding,
       count(*) FILTER (WHERE currentRatings.overall.rating = 'Good') AS good,
       count(*) FILTER (WHERE currentRatings.overall.rating = 'Requires improvement') AS requires_improvement,
       count(*) FILTER (WHERE currentRatings.overall.rating = 'Inadequate') AS inadequate,
       avg({S.score('currentRatings.overall.rating')}) AS avg_rating_score,
       avg(numberOfBeds) AS avg_beds,
       avg(date_diff('day', {S.date10('lastInspection.date')}, DATE '{AS_OF}')) AS avg_days_since_inspection
FROM latest WHERE region IS NOT NULL GROUP BY region
"""


def rating_distribution(snapshots: DataFrame) -> DataFrame:
    latest = latest_locations(snapshots, ["currentRatings"])
    counts = (latest.groupBy(current_rating("overall").alias("overall_rating"))
              .agg(F.count(F.lit(1)).alias("location_count")))
    # the window runs over one row per distinct rating value: tiny
    total = F.sum("location_count").over(_whole())
    return counts.withColumn("percentage", F.round(counts["location_count"] * 100.0 / total, 2))


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy()


RATING_DISTRIBUTION_SQL = f"""
WITH {S.LATEST_LOCATIONS},
c AS (SELECT currentRatings.overall.rating AS overall_rating, count(*) AS location_count
      FROM latest GROUP BY 1)
SELECT overall_rating, location_count,
       round(location_count * 100.0 / sum(location_count) OVER (), 2) AS percentage
FROM c
"""


# ---------------------------------------------------------------- row rules

def proactive_features(snapshots: DataFrame, as_of=AS_OF) -> DataFrame:
    """At-risk model inputs of rated locations (inverse rating code, domain flags, overdue)."""
    overall = current_rating("overall")
    latest = (latest_locations(snapshots, ["numberOfBeds", "lastInspection", "currentRatings"])
              .where(overall.isNotNull()))
    days = days_between(date10(F.col("lastInspection.date")), lit_date(as_of))
    flags = {d: is_poor(current_rating(src)).cast("int")
             for d, src in (("safe", "safe"), ("effective", "effective"), ("caring", "caring"),
                            ("responsive", "responsive"), ("well_led", "wellLed"))}
    risk = 100.0 * (0.25 * flags["safe"] + 0.20 * flags["effective"] + 0.15 * flags["caring"]
                    + 0.20 * flags["responsive"] + 0.20 * flags["well_led"])
    return latest.select(
        F.col("locationId").alias("location_id"),
        F.coalesce(F.col("numberOfBeds"), F.lit(0)).alias("number_of_beds"),
        days.alias("days_since_inspection"),
        F.coalesce((days > 730).cast("int"), F.lit(0)).alias("overdue_inspection"),
        inverse_rating_code(overall).cast("int").alias("overall_rating_code"),
        *[v.alias(f"{k}_at_risk") for k, v in flags.items()],
        risk.alias("domain_risk_score"),
        is_poor(overall).cast("int").alias("at_risk_label"))


def _sql_poor(expr):
    return f"(CASE WHEN {expr} IN ('Requires improvement', 'Inadequate') THEN 1 ELSE 0 END)"


PROACTIVE_FEATURES_SQL = f"""
WITH {S.LATEST_LOCATIONS},
b AS (SELECT *, date_diff('day', {S.date10('lastInspection.date')}, DATE '{AS_OF}') AS days FROM latest
      WHERE currentRatings.overall.rating IS NOT NULL)
SELECT locationId AS location_id, coalesce(numberOfBeds, 0) AS number_of_beds,
       days::INTEGER AS days_since_inspection,
       CASE WHEN days > 730 THEN 1 ELSE 0 END AS overdue_inspection,
       CASE currentRatings.overall.rating WHEN 'Outstanding' THEN 1 WHEN 'Good' THEN 2
            WHEN 'Requires improvement' THEN 3 WHEN 'Inadequate' THEN 4 ELSE 0 END AS overall_rating_code,
       {_sql_poor('currentRatings.safe.rating')} AS safe_at_risk,
       {_sql_poor('currentRatings.effective.rating')} AS effective_at_risk,
       {_sql_poor('currentRatings.caring.rating')} AS caring_at_risk,
       {_sql_poor('currentRatings.responsive.rating')} AS responsive_at_risk,
       {_sql_poor('currentRatings.wellLed.rating')} AS well_led_at_risk,
       100.0::DOUBLE * (0.25 * {_sql_poor('currentRatings.safe.rating')} + 0.20 * {_sql_poor('currentRatings.effective.rating')}
         + 0.15 * {_sql_poor('currentRatings.caring.rating')} + 0.20 * {_sql_poor('currentRatings.responsive.rating')}
         + 0.20 * {_sql_poor('currentRatings.wellLed.rating')}) AS domain_risk_score,
       {_sql_poor('currentRatings.overall.rating')} AS at_risk_label
FROM b
"""

# Allowed values and the postcode pattern of the record validator.
VALID_REGISTRATION_STATUSES = ("Registered", "Deregistered", "Application")
POSTCODE_PATTERN = r"^[A-Z]{1,2}[0-9][A-Z0-9]?\s?[0-9][ABD-HJLNP-UW-Z]{2}$"
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?$"
# Validated rating fields, in the order their issues are listed.
VALIDATED_RATINGS = (("overall", "overall"), ("safe", "safe"), ("effective", "effective"),
                     ("caring", "caring"), ("well_led", "wellLed"), ("responsive", "responsive"))


def quality_issues(as_of=AS_OF) -> Column:
    """Array of data-quality issue names of a raw location snapshot row, in fixed order."""
    def missing(c):
        return c.isNull() | (c == "")

    checks = [
        (missing(F.col("locationId")), "missing_location_id"),
        (missing(F.col("providerId")), "missing_provider_id"),
    ]
    for name, src in VALIDATED_RATINGS:
        r = current_rating(src)
        checks.append((_nonempty(r) & ~r.isin(*RATINGS), f"invalid_{name}_rating"))
    status = F.col("registrationStatus")
    checks.append((_nonempty(status) & ~status.isin(*VALID_REGISTRATION_STATUSES),
                   "invalid_registration_status"))
    pc = F.col("postalCode")
    checks.append((_nonempty(pc) & ~F.upper(pc).rlike(POSTCODE_PATTERN), "invalid_postal_code"))
    days = days_between(date10(F.col("lastInspection.date")), lit_date(as_of))
    checks.append((days > 3650, "inspection_too_old"))
    reg = F.col("registrationDate")
    reg_date = date10(reg)
    iso = reg.rlike(ISO_DATETIME_PATTERN) & reg_date.isNotNull()
    checks.append((iso & (F.year(reg_date) < 1990), "registration_too_old"))
    checks.append((_nonempty(reg) & ~F.coalesce(iso, F.lit(False)), "invalid_registration_date_format"))
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))


def quality_score(issues: Column) -> Column:
    return F.greatest(F.lit(0), F.lit(100) - F.lit(10) * F.size(issues))


def location_quality_validation(snapshots: DataFrame, as_of=AS_OF) -> DataFrame:
    latest = latest_locations(snapshots, ["providerId", "currentRatings", "registrationStatus",
                                          "postalCode", "lastInspection", "registrationDate"])
    return (latest.select(F.col("locationId").alias("location_id"), quality_issues(as_of).alias("issues"))
            .withColumn("quality_score", quality_score(F.col("issues")).cast("int")))


def _sql_quality_issues(as_of=AS_OF) -> str:
    def nonempty(e):
        return f"({e} IS NOT NULL AND {e} <> '')"
    parts = [
        "CASE WHEN locationId IS NULL OR locationId = '' THEN 'missing_location_id' END",
        "CASE WHEN providerId IS NULL OR providerId = '' THEN 'missing_provider_id' END",
    ]
    for name, src in VALIDATED_RATINGS:
        e = f"currentRatings.{src}.rating"
        parts.append(f"CASE WHEN {nonempty(e)} AND {e} NOT IN ('Outstanding', 'Good', 'Requires improvement', "
                     f"'Inadequate') THEN 'invalid_{name}_rating' END")
    parts.append(f"CASE WHEN {nonempty('registrationStatus')} AND registrationStatus NOT IN "
                 "('Registered', 'Deregistered', 'Application') THEN 'invalid_registration_status' END")
    parts.append(f"CASE WHEN {nonempty('postalCode')} AND NOT regexp_matches(upper(postalCode), "
                 f"'{POSTCODE_PATTERN}') THEN 'invalid_postal_code' END")
    parts.append(f"CASE WHEN date_diff('day', {S.date10('lastInspection.date')}, DATE '{as_of}') > 3650 "
                 "THEN 'inspection_too_old' END")
    iso = (f"(regexp_matches(registrationDate, '{ISO_DATETIME_PATTERN}') "
           f"AND {S.date10('registrationDate')} IS NOT NULL)")
    parts.append(f"CASE WHEN {iso} AND year({S.date10('registrationDate')}) < 1990 "
                 "THEN 'registration_too_old' END")
    parts.append(f"CASE WHEN {nonempty('registrationDate')} AND NOT coalesce({iso}, false) "
                 "THEN 'invalid_registration_date_format' END")
    return "list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL)"


LOCATION_QUALITY_VALIDATION_SQL = f"""
WITH {S.LATEST_LOCATIONS},
q AS (SELECT locationId AS location_id, {_sql_quality_issues()} AS issues FROM latest)
SELECT location_id, issues, greatest(0, 100 - 10 * len(issues))::INTEGER AS quality_score FROM q
"""


def risk_columns(as_of=AS_OF) -> list[Column]:
    """risk_score, compliance_trend and inspection_frequency of a snapshot row."""
    r = current_rating("overall")
    d = days_between(date10(F.col("lastInspection.date")), lit_date(as_of))
    inad = F.coalesce(F.exists(F.array(*[current_rating(x) for x in ("overall", "safe", "effective", "caring",
                                                                      "responsive", "wellLed")]),
                               lambda x: F.coalesce(x == INADEQUATE, F.lit(False))), F.lit(False))
    n = F.size(quality_issues(as_of))
    r_ok = _nonempty(r)
    denom = (F.when(r_ok, 1).otherwise(0) + 1 + F.when(d.isNotNull(), 1).otherwise(0) + 1).cast("double")
    risk = (F.when(r_ok & (r == INADEQUATE), 1.0).when(r_ok & (r == REQUIRES_IMPROVEMENT), 0.5).otherwise(0.0)
            + F.when(inad, 1.0).otherwise(0.0)
            + F.when(d > 730, 1.0).when(d > 365, 0.5).otherwise(0.0)
            + F.least(n / 10.0, F.lit(1.0)))
    trend = (F.when(inad, "declining").when(r == "Outstanding", "excellent").when(r == "Good", "stable")
             .when(r == REQUIRES_IMPROVEMENT, "concerning").otherwise("unknown"))
    expected = F.when(r.isin(INADEQUATE, REQUIRES_IMPROVEMENT), 365).otherwise(730)
    freq = (F.when(d.isNull() | ~F.coalesce(r_ok, F.lit(False)), "unknown")
            .when(d > 1.5 * expected, "overdue").when(d > expected, "due").otherwise("current"))
    return [(100.0 * risk / denom).alias("risk_score"), trend.alias("compliance_trend"),
            freq.alias("inspection_frequency")]


def location_risk_score(snapshots: DataFrame, as_of=AS_OF) -> DataFrame:
    """Rule-based risk score 0-100, compliance trend and inspection-frequency category."""
    latest = latest_locations(snapshots, ["providerId", "currentRatings", "registrationStatus",
                                          "postalCode", "lastInspection", "registrationDate"])
    return latest.select(F.col("locationId").alias("location_id"), *risk_columns(as_of))


LOCATION_RISK_SCORE_SQL = f"""
WITH {S.LATEST_LOCATIONS},
b AS (SELECT locationId AS location_id, currentRatings.overall.rating AS r,
             date_diff('day', {S.date10('lastInspection.date')}, DATE '{AS_OF}') AS d,
             coalesce(currentRatings.overall.rating = 'Inadequate', false)
               OR coalesce(currentRatings.safe.rating = 'Inadequate', false)
               OR coalesce(currentRatings.effective.rating = 'Inadequate', false)
               OR coalesce(currentRatings.caring.rating = 'Inadequate', false)
               OR coalesce(currentRatings.responsive.rating = 'Inadequate', false)
               OR coalesce(currentRatings.wellLed.rating = 'Inadequate', false) AS inad,
             len({_sql_quality_issues()}) AS n
      FROM latest),
c AS (SELECT *, (r IS NOT NULL AND r <> '') AS r_ok FROM b)
SELECT location_id,
       100.0 * ((CASE WHEN r_ok AND r = 'Inadequate' THEN 1.0 WHEN r_ok AND r = 'Requires improvement' THEN 0.5 ELSE 0.0 END)
                + (CASE WHEN inad THEN 1.0 ELSE 0.0 END)
                + (CASE WHEN d > 730 THEN 1.0 WHEN d > 365 THEN 0.5 ELSE 0.0 END)
                + least(n / 10.0, 1.0))
         / ((CASE WHEN r_ok THEN 1 ELSE 0 END) + 1 + (CASE WHEN d IS NOT NULL THEN 1 ELSE 0 END) + 1) AS risk_score,
       CASE WHEN inad THEN 'declining' WHEN r = 'Outstanding' THEN 'excellent' WHEN r = 'Good' THEN 'stable'
            WHEN r = 'Requires improvement' THEN 'concerning' ELSE 'unknown' END AS compliance_trend,
       CASE WHEN d IS NULL OR NOT r_ok THEN 'unknown'
            WHEN d > 1.5 * (CASE WHEN r IN ('Inadequate', 'Requires improvement') THEN 365 ELSE 730 END) THEN 'overdue'
            WHEN d > (CASE WHEN r IN ('Inadequate', 'Requires improvement') THEN 365 ELSE 730 END) THEN 'due'
            ELSE 'current' END AS inspection_frequency
FROM c
"""

REQUIRED_FIELDS = (("location_id", "locationId"), ("provider_id", "providerId"),
                   ("overall_rating", None), ("registration_status", "registrationStatus"))


def _required_value(src):
    return current_rating("overall") if src is None else F.col(src)


def missing_required_fields() -> Column:
    return F.array_compact(F.array(*[
        F.when(_required_value(src).isNull() | (_required_value(src) == ""), F.lit(name))
        for name, src in REQUIRED_FIELDS]))


def required_fields_split(snapshots: DataFrame) -> DataFrame:
    latest = latest_locations(snapshots, ["providerId", "currentRatings", "registrationStatus"])
    return (latest.select(F.col("locationId").alias("location_id"),
                          missing_required_fields().alias("missing_fields"))
            .select("location_id", (F.size("missing_fields") == 0).alias("is_valid"), "missing_fields"))


def split_valid_invalid(flagged: DataFrame):
    """(valid, invalid) halves of a frame carrying ``is_valid``; a disjoint cover."""
    return flagged.where(F.col("is_valid")), flagged.where(~F.col("is_valid"))


def write_required_fields_split(snapshots: DataFrame, valid_path: str, invalid_path: str) -> None:
    """Write valid rows and, to their own table, invalid rows naming their missing fields."""
    valid, invalid = split_valid_invalid(required_fields_split(snapshots))
    valid.write.mode("overwrite").parquet(valid_path)
    invalid.write.mode("overwrite").parquet(invalid_path)


REQUIRED_FIELDS_SPLIT_SQL = f"""
WITH {S.LATEST_LOCATIONS},
m AS (SELECT locationId AS location_id, list_filter([
        CASE WHEN locationId IS NULL OR locationId = '' THEN 'location_id' END,
        CASE WHEN providerId IS NULL OR providerId = '' THEN 'provider_id' END,
        CASE WHEN currentRatings.overall.rating IS NULL OR currentRatings.overall.rating = '' THEN 'overall_rating' END,
        CASE WHEN registrationStatus IS NULL OR registrationStatus = '' THEN 'registration_status' END],
        lambda x: x IS NOT NULL) AS missing_fields FROM latest)
SELECT location_id, len(missing_fields) = 0 AS is_valid, missing_fields FROM m
"""

# Service names that make a location a care home.
CARE_HOME_SERVICES = ("Care home service with nursing", "Care home service without nursing")
# Term lists of the care-home type and specialism classifiers (lower-case substrings).
NURSING_HOME_TERMS = ("nursing", "registered nurse", "clinical")
RESIDENTIAL_HOME_TERMS = ("residential", "personal care")
DEMENTIA_TERMS = ("dementia", "alzheimer", "memory")
NURSING_TERMS = ("nursing", "clinical", "medical")
RESIDENTIAL_TERMS = ("residential", "personal care", "accommodation")
END_OF_LIFE_TERMS = ("end of life", "palliative", "hospice", "terminal")
MENTAL_HEALTH_TERMS = ("mental health", "psychiatric", "psychological")
LEARNING_DISABILITY_TERMS = ("learning disabil", "intellectual disabil", "developmental")


def is_care_home() -> Column:
    return (F.coalesce(F.col("type").isin(*CARE_HOME_SERVICES), F.lit(False))
            | F.coalesce(F.exists(F.col("gacServiceTypes"),
                                  lambda g: F.coalesce(g.getField("name").isin(*CARE_HOME_SERVICES),
                                                       F.lit(False))), F.lit(False)))


def care_home_columns() -> list[Column]:
    """is_care_home, care_home_type and six specialism flags of a snapshot row."""
    acts, specs = _names("regulatedActivities"), _names("specialisms")
    acts_specs = F.concat_ws(" ", acts, specs)
    specs_acts = F.concat_ws(" ", specs, acts)
    home = is_care_home()
    kind = (F.when(~home, F.lit(None).cast("string"))
            .when(_contains_any(acts_specs, NURSING_HOME_TERMS), "nursing_home")
            .when(_contains_any(acts_specs, RESIDENTIAL_HOME_TERMS), "residential_home")
            .otherwise("mixed_care_home"))
    return [home.alias("is_care_home"), kind.alias("care_home_type"),
            _contains_any(specs, DEMENTIA_TERMS).alias("dementia"),
            _contains_any(acts, NURSING_TERMS).alias("nursing"),
            _contains_any(acts, RESIDENTIAL_TERMS).alias("residential"),
            _contains_any(specs_acts, END_OF_LIFE_TERMS).alias("end_of_life"),
            _contains_any(specs, MENTAL_HEALTH_TERMS).alias("mental_health"),
            _contains_any(specs, LEARNING_DISABILITY_TERMS).alias("learning_disability")]


def care_home_flags(snapshots: DataFrame) -> DataFrame:
    latest = latest_locations(snapshots, ["type", "gacServiceTypes", "regulatedActivities", "specialisms"])
    return latest.select(F.col("locationId").alias("location_id"), *care_home_columns())


def _sql_names(arr):
    return f"lower(coalesce(array_to_string(list_transform({arr}, lambda x: x.name), ' '), ''))"


def _sql_any(text, terms):
    return "(" + " OR ".join(f"contains({text}, '{t}')" for t in terms) + ")"


def _sql_care_home_select():
    a, s = _sql_names("regulatedActivities"), _sql_names("specialisms")
    as_ = f"({a} || ' ' || {s})"
    sa = f"({s} || ' ' || {a})"
    home = ("(coalesce(type IN ('Care home service with nursing', 'Care home service without nursing'), false) "
            "OR coalesce(list_bool_or(list_transform(gacServiceTypes, lambda g: coalesce(g.name IN "
            "('Care home service with nursing', 'Care home service without nursing'), false))), false))")
    return f"""{home} AS is_care_home,
       CASE WHEN NOT {home} THEN NULL WHEN {_sql_any(as_, NURSING_HOME_TERMS)} THEN 'nursing_home'
            WHEN {_sql_any(as_, RESIDENTIAL_HOME_TERMS)} THEN 'residential_home' ELSE 'mixed_care_home' END AS care_home_type,
       {_sql_any(s, DEMENTIA_TERMS)} AS dementia, {_sql_any(a, NURSING_TERMS)} AS nursing,
       {_sql_any(a, RESIDENTIAL_TERMS)} AS residential, {_sql_any(sa, END_OF_LIFE_TERMS)} AS end_of_life,
       {_sql_any(s, MENTAL_HEALTH_TERMS)} AS mental_health, {_sql_any(s, LEARNING_DISABILITY_TERMS)} AS learning_disability"""


CARE_HOME_FLAGS_SQL = f"""
WITH {S.LATEST_LOCATIONS}
SELECT locationId AS location_id, {_sql_care_home_select()}
FROM latest
"""


def check_training_data(snapshots: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Class counts/shares of the rating training set, with rare-class and size flags."""
    spark = spark or snapshots.sparkSession
    rows = training_rows(snapshots)
    counts = rows.groupBy(F.col("label").alias("rating")).agg(F.count(F.lit(1)).alias("count"))
    # the four class names form a fixed 4-row dimension
    classes = spark.createDataFrame([(r,) for r in RATINGS], "rating string")
    per_class = classes.join(counts, "rating", "left").select(
        "rating", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    total = per_class.agg(F.sum("count").alias("total_rows"))
    return (per_class.crossJoin(F.broadcast(total))
            .select("rating", "count",
                    F.try_divide(F.col("count").cast("double"), F.col("total_rows").cast("double")).alias("share"),
                    (F.try_divide(F.col("count").cast("double"), F.col("total_rows").cast("double")) < 0.1).alias("rare"),
                    "total_rows", (F.col("total_rows") >= 1000).alias("enough_rows")))


def training_rows(snapshots: DataFrame, columns=None) -> DataFrame:
    """Latest snapshot of locations whose overall rating is one of the four ratings; label = rating."""
    cols = None if columns is None else sorted(set(columns) | {"currentRatings", "ingestion_timestamp"})
    latest = latest_locations(snapshots, cols)
    return latest.where(current_rating("overall").isin(*RATINGS)).withColumn("label", current_rating("overall"))


CHECK_TRAINING_DATA_SQL = f"""
WITH {S.LATEST_LOCATIONS},
t AS (SELECT currentRatings.overall.rating AS rating FROM latest
      WHERE currentRatings.overall.rating IN ('Outstanding', 'Good', 'Requires improvement', 'Inadequate')),
c AS (SELECT v.rating, (SELECT count(*) FROM t WHERE t.rating = v.rating) AS count
      FROM (VALUES ('Outstanding'), ('Good'), ('Requires improvement'), ('Inadequate')) v(rating)),
n AS (SELECT count(*) AS total_rows FROM t)
SELECT rating, count, count::DOUBLE / nullif(total_rows, 0) AS share,
       count::DOUBLE / nullif(total_rows, 0) < 0.1 AS rare, total_rows, total_rows >= 1000 AS enough_rows
FROM c, n
"""


def location_normalise(snapshots: DataFrame) -> DataFrame:
    """Typed load schema of every snapshot, distinct rows."""
    reg = date10(F.col("registrationDate"))
    return snapshots.select(
        F.col("locationId").alias("location_id"), "name", F.col("providerId").alias("provider_id"),
        F.col("numberOfBeds").alias("number_of_beds"), reg.alias("registration_date"),
        F.coalesce(date10(F.col("lastInspection.date")), reg).alias("last_inspection_date"),
        F.col("postalCode").alias("postal_code"), "region", F.col("localAuthority").alias("local_authority"),
        F.col("type").alias("location_type"),
        *[current_rating(src).alias(f"{name}_rating") for name, src in
          (("overall", "overall"), ("safe", "safe"), ("effective", "effective"), ("caring", "caring"),
           ("responsive", "responsive"), ("well_led", "wellLed"))],
        _size0("regulatedActivities").alias("regulated_activities_count"),
        _size0("specialisms").alias("specialisms_count"),
        _size0("gacServiceTypes").alias("service_types_count"),
    ).distinct()


LOCATION_NORMALISE_SQL = f"""
SELECT DISTINCT locationId AS location_id, name, providerId AS provider_id, numberOfBeds AS number_of_beds,
       {S.date10('registrationDate')} AS registration_date,
       coalesce({S.date10('lastInspection.date')}, {S.date10('registrationDate')}) AS last_inspection_date,
       postalCode AS postal_code, region, localAuthority AS local_authority, type AS location_type,
       currentRatings.overall.rating AS overall_rating, currentRatings.safe.rating AS safe_rating,
       currentRatings.effective.rating AS effective_rating, currentRatings.caring.rating AS caring_rating,
       currentRatings.responsive.rating AS responsive_rating, currentRatings.wellLed.rating AS well_led_rating,
       coalesce(len(regulatedActivities), 0)::INTEGER AS regulated_activities_count,
       coalesce(len(specialisms), 0)::INTEGER AS specialisms_count,
       coalesce(len(gacServiceTypes), 0)::INTEGER AS service_types_count
FROM location_snapshots
"""


def geographic_features(snapshots: DataFrame) -> DataFrame:
    latest = (latest_locations(snapshots, ["region", "localAuthority", "currentRatings", "numberOfBeds"])
              .withColumn("score", rating_score(current_rating("overall"), 0)))
    region = (latest.where(F.col("region").isNotNull()).groupBy("region")
              .agg(F.avg("score").alias("region_avg_rating"), F.count(F.lit(1)).alias("region_count"),
                   F.avg("numberOfBeds").alias("region_avg_beds")))
    authority = (latest.where(F.col("localAuthority").isNotNull()).groupBy("localAuthority")
                 .agg(F.avg("score").alias("authority_avg_rating"),
                      F.count(F.lit(1)).alias("authority_count")))
    # one row per region / authority: small dimension sides, broadcast once AQE sees their size
    out = latest.join(region, "region", "left").join(authority, "localAuthority", "left")
    return out.select(
        F.col("locationId").alias("location_id"), "region_avg_rating", "region_count", "region_avg_beds",
        "authority_avg_rating", "authority_count",
        F.coalesce(F.col("score") > F.col("region_avg_rating"), F.lit(False)).alias("rating_above_region"),
        F.coalesce(F.col("numberOfBeds") > F.col("region_avg_beds"), F.lit(False)).alias("beds_above_region"))


GEOGRAPHIC_FEATURES_SQL = f"""
WITH {S.LATEST_LOCATIONS},
l AS (SELECT *, {S.score('currentRatings.overall.rating', '0')} AS score FROM latest),
r AS (SELECT region, avg(score) AS region_avg_rating, count(*) AS region_count, avg(numberOfBeds) AS region_avg_beds
      FROM l WHERE region IS NOT NULL GROUP BY region),
a AS (SELECT localAuthority, avg(score) AS authority_avg_rating, count(*) AS authority_count
      FROM l WHERE localAuthority IS NOT NULL GROUP BY localAuthority)
SELECT locationId AS location_id, region_avg_rating, region_count, region_avg_beds, authority_avg_rating,
       authority_count, coalesce(score > region_avg_rating, false) AS rating_above_region,
       coalesce(numberOfBeds > region_avg_beds, false) AS beds_above_region
FROM l LEFT JOIN r USING (region) LEFT JOIN a USING (localAuthority)
"""


def domain_rating_stats(snapshots: DataFrame) -> DataFrame:
    latest = latest_locations(snapshots, ["currentRatings"])
    scores = F.filter(F.array(*[rating_score(current_rating(d)) for d in
                                ("safe", "effective", "caring", "responsive", "wellLed")]),
                      lambda x: x.isNotNull())
    b = latest.select(F.col("locationId").alias("location_id"), scores.alias("s"))
    n = F.size("s")
    mean = F.aggregate("s", F.lit(0.0), lambda acc, x: acc + x) / n
    b = b.withColumn("domain_mean", F.when(n > 0, mean))
    var = F.aggregate("s", F.lit(0.0), lambda acc, x: acc + (x - F.col("domain_mean")) * (x - F.col("domain_mean"))) / (n - 1)
    std = F.when(n >= 2, F.sqrt(var))
    # std < 0.5  <=>  4 * (n * sum(x^2) - sum(x)^2) < n * (n - 1), in exact integers
    total = F.aggregate("s", F.lit(0), lambda acc, x: acc + x)
    total_sq = F.aggregate("s", F.lit(0), lambda acc, x: acc + x * x)
    consistent = (n >= 2) & (4 * (n * total_sq - total * total) < n * (n - 1))
    return b.select(
        "location_id", n.alias("rated_domains"), "domain_mean",
        F.array_min("s").alias("domain_min"), F.array_max("s").alias("domain_max"),
        (F.array_max("s") - F.array_min("s")).alias("domain_range"),
        std.alias("domain_std"),
        consistent.alias("consistent"),
        F.array_contains("s", 1).alias("any_inadequate"))


DOMAIN_RATING_STATS_SQL = f"""
WITH {S.LATEST_LOCATIONS},
u AS (SELECT locationId AS location_id, unnest([{S.score('currentRatings.safe.rating')},
        {S.score('currentRatings.effective.rating')}, {S.score('currentRatings.caring.rating')},
        {S.score('currentRatings.responsive.rating')}, {S.score('currentRatings.wellLed.rating')}]) AS s FROM latest),
g AS (SELECT location_id, count(s) AS n, avg(s) AS m, min(s) AS mn, max(s) AS mx, stddev_samp(s) AS sd,
             sum(s) AS t, sum(s * s) AS t2, bool_or(s = 1) AS inad FROM u GROUP BY location_id)
SELECT location_id, n::INTEGER AS rated_domains, m AS domain_mean, mn::INTEGER AS domain_min, mx::INTEGER AS domain_max,
       (mx - mn)::INTEGER AS domain_range, sd AS domain_std,
       coalesce(n >= 2 AND 4 * (n * t2 - t * t) < n * (n - 1), false) AS consistent,
       coalesce(inad, false) AS any_inadequate
FROM g
"""


def location_latest_known_values(snapshots: DataFrame) -> DataFrame:
    """Per location the most recent non-null name, provider, beds, region and overall rating."""
    base = snapshots.select("locationId", "ingestion_timestamp", "name", "providerId", "numberOfBeds",
                            "region", current_rating("overall").alias("overall_rating"))
    vals = first_non_null_latest(base, "locationId", "ingestion_timestamp",
                                 ["name", "providerId", "numberOfBeds", "region", "overall_rating"])
    return vals.select(F.col("locationId").alias("location_id"), "name",
                       F.col("providerId").alias("provider_id"), F.col("numberOfBeds").alias("number_of_beds"),
                       "region", "overall_rating", is_poor(F.col("overall_rating")).cast("int").alias("at_risk"))


LOCATION_LATEST_KNOWN_VALUES_SQL = """
WITH b AS (SELECT locationId, ingestion_timestamp, name, providerId, numberOfBeds, region,
                  currentRatings.overall.rating AS overall_rating FROM location_snapshots),
v AS (SELECT locationId AS location_id,
             arg_max(name, ingestion_timestamp) FILTER (WHERE name IS NOT NULL) AS name,
             arg_max(providerId, ingestion_timestamp) FILTER (WHERE providerId IS NOT NULL) AS provider_id,
             arg_max(numberOfBeds, ingestion_timestamp) FILTER (WHERE numberOfBeds IS NOT NULL) AS number_of_beds,
             arg_max(region, ingestion_timestamp) FILTER (WHERE region IS NOT NULL) AS region,
             arg_max(overall_rating, ingestion_timestamp) FILTER (WHERE overall_rating IS NOT NULL) AS overall_rating
      FROM b GROUP BY locationId)
SELECT *, CASE WHEN overall_rating IN ('Requires improvement', 'Inadequate') THEN 1 ELSE 0 END AS at_risk FROM v
"""


# ---------------------------------------------------------------- runners (spark, tables_dir)

def run_inspection_history_stats(spark, tables_dir):
    return inspection_history_stats(Tables(spark, tables_dir).location_snapshots)


def run_report_intervals(spark, tables_dir):
    return report_intervals(Tables(spark, tables_dir).location_snapshots)


def run_provider_context(spark, tables_dir):
    return provider_context(Tables(spark, tables_dir).location_snapshots)


def run_regional_context(spark, tables_dir):
    return regional_context(Tables(spark, tables_dir).location_snapshots)


def run_service_complexity(spark, tables_dir):
    return service_complexity(Tables(spark, tables_dir).location_snapshots)


def run_provider_network_stats(spark, tables_dir):
    return provider_network_stats(Tables(spark, tables_dir).location_snapshots)


def run_regional_statistics(spark, tables_dir):
    return regional_statistics(Tables(spark, tables_dir).location_snapshots)


def run_rating_distribution(spark, tables_dir):
    return rating_distribution(Tables(spark, tables_dir).location_snapshots)


def run_proactive_features(spark, tables_dir):
    return proactive_features(Tables(spark, tables_dir).location_snapshots)


def run_location_quality_validation(spark, tables_dir):
    return location_quality_validation(Tables(spark, tables_dir).location_snapshots)


def run_location_risk_score(spark, tables_dir):
    return location_risk_score(Tables(spark, tables_dir).location_snapshots)


def run_required_fields_split(spark, tables_dir):
    return required_fields_split(Tables(spark, tables_dir).location_snapshots)


def run_care_home_flags(spark, tables_dir):
    return care_home_flags(Tables(spark, tables_dir).location_snapshots)


def run_check_training_data(spark, tables_dir):
    return check_training_data(Tables(spark, tables_dir).location_snapshots, spark)


def run_location_normalise(spark, tables_dir):
    return location_normalise(Tables(spark, tables_dir).location_snapshots)


def run_geographic_features(spark, tables_dir):
    return geographic_features(Tables(spark, tables_dir).location_snapshots)


def run_domain_rating_stats(spark, tables_dir):
    return domain_rating_stats(Tables(spark, tables_dir).location_snapshots)


def run_location_latest_known_values(spark, tables_dir):
    return location_latest_known_values(Tables(spark, tables_dir).location_snapshots)
