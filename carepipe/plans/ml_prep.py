"""Training-data preparation: splits, scaling, imputation and label encoding.

Fitted statistics (means, deviations, medians, dictionaries) are one-row
or few-row aggregates broadcast into the transform; the transform itself
is a narrow projection over every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepipe.functions import sqltext as S
from carepipe.functions.dates import date10, days_between, lit_date
from carepipe.operators import splits
from carepipe.plans.locations import (
    AS_OF, latest_locations, proactive_features, service_complexity, training_rows,
)
from carepipe.sources.tables import Tables

SEED = 42


def temporal_split(snapshots: DataFrame) -> DataFrame:
    rows = training_rows(snapshots, ["ingestion_timestamp"]).select(
        F.col("locationId").alias("location_id"), "ingestion_timestamp")
    return splits.temporal_split(rows, "ingestion_timestamp", "location_id").select("location_id", "split")


TRAINING_ROWS_SQL = f"""{S.LATEST_LOCATIONS},
tr AS (SELECT * FROM latest WHERE currentRatings.overall.rating IN
       ('Outstanding', 'Good', 'Requires improvement', 'Inadequate'))"""

TEMPORAL_SPLIT_CTE = f"""{TRAINING_ROWS_SQL},
ts AS (SELECT locationId AS location_id,
              row_number() OVER (ORDER BY ingestion_timestamp, locationId) - 1 AS i,
              count(*) OVER () AS n FROM tr),
tsplit AS (SELECT location_id, CASE WHEN i < floor(0.7 * n) THEN 'train' WHEN i < floor(0.8 * n) THEN 'validation'
                                    ELSE 'test' END AS split FROM ts)"""

TEMPORAL_SPLIT_SQL = f"WITH {TEMPORAL_SPLIT_CTE} SELECT location_id, split FROM tsplit"


def stratified_split(snapshots: DataFrame, seed: int = SEED) -> DataFrame:
    rows = training_rows(snapshots).select(F.col("locationId").alias("location_id"), "label")
    return splits.stratified_split(rows, "label", "location_id", 0.2, seed).select("location_id", "label", "split")


SCALED_COLUMNS = ["number_of_beds", "days_since_inspection", "domain_risk_score", "total_service_complexity"]


def scaling_inputs(snapshots: DataFrame) -> DataFrame:
    return proactive_features(snapshots).join(service_complexity(snapshots), "location_id")


def fit_standard_scaler(train: DataFrame, columns) -> DataFrame:
    """One row: mean and population deviation (0 or null -> 1) per column, over non-null values."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    stats = train.agg(*aggs)
    for c in columns:
        sd = F.col(f"{c}__sd")
        stats = stats.withColumn(f"{c}__sd", F.when(sd.isNull() | (sd == 0), 1.0).otherwise(sd))
    return stats


def apply_standard_scaler(df: DataFrame, stats: DataFrame, columns, keep) -> DataFrame:
    joined = df.crossJoin(F.broadcast(stats))
    return joined.select(*keep, *[((F.col(c) - F.col(f"{c}__mean")) / F.col(f"{c}__sd")).alias(c)
                                  for c in columns])


def standard_scale(snapshots: DataFrame) -> DataFrame:
    data = scaling_inputs(snapshots)
    split = temporal_split(snapshots)
    train = data.join(split.where(F.col("split") == "train"), "location_id", "left_semi")
    stats = fit_standard_scaler(train, SCALED_COLUMNS)
    return apply_standard_scaler(data, stats, SCALED_COLUMNS, ["location_id"])


def _standard_scale_sql():
    from carepipe.plans.locations import PROACTIVE_FEATURES_SQL, SERVICE_COMPLEXITY_SQL
    stats = ", ".join(f"avg({c}) AS {c}_m, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1 ELSE stddev_pop({c}) END AS {c}_s"
                      for c in SCALED_COLUMNS)
    cols = ", ".join(f"({c} - {c}_m) / {c}_s AS {c}" for c in SCALED_COLUMNS)
    return f"""
WITH {TEMPORAL_SPLIT_CTE},
pf AS ({PROACTIVE_FEATURES_SQL}),
sc AS ({SERVICE_COMPLEXITY_SQL}),
d AS (SELECT pf.location_id, number_of_beds::DOUBLE AS number_of_beds, days_since_inspection::DOUBLE AS days_since_inspection,
             domain_risk_score, total_service_complexity::DOUBLE AS total_service_complexity
      FROM pf JOIN sc USING (location_id)),
st AS (SELECT {stats} FROM d WHERE location_id IN (SELECT location_id FROM tsplit WHERE split = 'train'))
SELECT location_id, {cols} FROM d, st
"""


STANDARD_SCALE_SQL = _standard_scale_sql()

IMPUTED_COLUMNS = ["beds", "days_since_inspection", "history_count"]


def median_impute(snapshots: DataFrame, as_of=AS_OF) -> DataFrame:
    latest = latest_locations(snapshots, ["numberOfBeds", "lastInspection", "inspectionHistory"])
    data = latest.select(
        F.col("locationId").alias("location_id"), F.col("numberOfBeds").cast("double").alias("beds"),
        days_between(date10(F.col("lastInspection.date")), lit_date(as_of)).cast("double").alias(
            "days_since_inspection"),
        F.size("inspectionHistory").cast("double").alias("history_count"))
    # exact medians (mean of the two middle values for an even count); 0 when a column has no values
    medians = data.agg(*[F.coalesce(F.median(c), F.lit(0.0)).alias(f"{c}__med") for c in IMPUTED_COLUMNS])
    return data.crossJoin(F.broadcast(medians)).select(
        "location_id", *[F.coalesce(F.col(c), F.col(f"{c}__med")).alias(c) for c in IMPUTED_COLUMNS])


MEDIAN_IMPUTE_SQL = f"""
WITH {S.LATEST_LOCATIONS},
d AS (SELECT locationId AS location_id, numberOfBeds::DOUBLE AS beds,
             date_diff('day', {S.date10('lastInspection.date')}, DATE '{AS_OF}')::DOUBLE AS days_since_inspection,
             len(inspectionHistory)::DOUBLE AS history_count FROM latest),
m AS (SELECT coalesce(median(beds), 0) AS mb, coalesce(median(days_since_inspection), 0) AS md,
             coalesce(median(history_count), 0) AS mh FROM d)
SELECT location_id, coalesce(beds, mb) AS beds, coalesce(days_since_inspection, md) AS days_since_inspection,
       coalesce(history_count, mh) AS history_count
FROM d, m
"""


def fit_label_dictionary(train: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values sorted ascending, coded 0, 1, 2, ... (a table of the distinct values)."""
    values = train.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
    # one row per distinct value: the ordering window runs over a small table
    return values.withColumn("code", (F.row_number().over(Window.orderBy("value")) - 1).cast("int"))


def apply_label_dictionary(df: DataFrame, dictionary: DataFrame, column: str, out: str) -> DataFrame:
    return (df.join(dictionary.withColumnRenamed("value", column).withColumnRenamed("code", out), column, "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(-1))))


def label_encode(snapshots: DataFrame) -> DataFrame:
    rows = training_rows(snapshots, ["region", "type"]).select(
        F.col("locationId").alias("location_id"), "region", "type")
    train = rows.join(temporal_split(snapshots).where(F.col("split") == "train"), "location_id", "left_semi")
    out = apply_label_dictionary(rows, fit_label_dictionary(train, "region"), "region", "region_code")
    out = apply_label_dictionary(out, fit_label_dictionary(train, "type"), "type", "type_code")
    return out.select("location_id", "region_code", "type_code")


LABEL_ENCODE_SQL = f"""
WITH {TEMPORAL_SPLIT_CTE},
t AS (SELECT locationId AS location_id, region, type FROM tr),
trn AS (SELECT * FROM t WHERE location_id IN (SELECT location_id FROM tsplit WHERE split = 'train')),
rd AS (SELECT region, (row_number() OVER (ORDER BY region) - 1)::INTEGER AS code
       FROM (SELECT DISTINCT region FROM trn WHERE region IS NOT NULL)),
td AS (SELECT type, (row_number() OVER (ORDER BY type) - 1)::INTEGER AS code
       FROM (SELECT DISTINCT type FROM trn WHERE type IS NOT NULL))
SELECT t.location_id, coalesce(rd.code, -1) AS region_code, coalesce(td.code, -1) AS type_code
FROM t LEFT JOIN rd ON rd.region = t.region LEFT JOIN td ON td.type = t.type
"""


def run_temporal_split(spark, tables_dir):
    return temporal_split(Tables(spark, tables_dir).location_snapshots)


def run_stratified_split(spark, tables_dir):
    return stratified_split(Tables(spark, tables_dir).location_snapshots)


def run_standard_scale(spark, tables_dir):
    return standard_scale(Tables(spark, tables_dir).location_snapshots)


def run_median_impute(spark, tables_dir):
    return median_impute(Tables(spark, tables_dir).location_snapshots)


def run_label_encode(spark, tables_dir):
    return label_encode(Tables(spark, tables_dir).location_snapshots)
