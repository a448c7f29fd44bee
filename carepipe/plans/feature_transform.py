"""One feature transform for training and scoring: fitted once, saved, and loaded wherever a location is scored.

Everything that was learned from the training rows is one small table of entries
(part, name, center, spread):

* ``number``: mean and deviation of a numeric feature;
* ``value``: a value of a categorical column that occurs in training, as ``column=value``;
* ``good_rate``: the share of Good ratings among a region's training rows;
* ``term``: the rarity of a word of the names of regulated activities.

A location becomes the list of entries it asks for, and transforming is one join with that table.  So
a location on its own gets the same features as in a full run.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepipe.functions import sqltext as S
from carepipe.functions.dates import date10, days_between, lit_date
from carepipe.functions.ratings import GOOD
from carepipe.plans.locations import AS_OF, latest_locations, training_rows
from carepipe.plans.ml_prep import TEMPORAL_SPLIT_CTE, temporal_split
from carepipe.session import checkpoint_dir
from carepipe.sources.tables import Tables

NUMBERS = ("days_since_inspection", "days_since_registration", "activity_count")
CATEGORIES = ("region", "localAuthority", "constituency", "type")
SERVICE_WORDS = ("residential", "community", "hospital", "primary")
SOURCE_COLUMNS = ["lastInspection", "registrationDate", "regulatedActivities", "gacServiceTypes", *CATEGORIES]


def number_columns(as_of) -> dict[str, Column]:
    """Raw numeric features; null where the location does not tell."""
    def days(text: Column) -> Column:
        return days_between(date10(text), lit_date(as_of)).cast("double")

    return {"days_since_inspection": days(F.col("lastInspection.date")), "days_since_registration": days(F.col("registrationDate")),
            "activity_count": F.coalesce(F.size("regulatedActivities"), F.lit(0)).cast("double")}


def activity_terms() -> Column:
    """The words of the names of all regulated activities, each as often as it occurs."""
    names = F.concat_ws(" ", F.transform("regulatedActivities", lambda a: F.lower(a.getField("name"))))
    return F.filter(F.split(names, r"[^\p{L}\p{N}]+"), lambda word: F.length(word) > 1)


def entry(part: str, name: Column, center: Column | None = None, spread: Column | None = None) -> list[Column]:
    return [F.lit(part).alias("part"), name.alias("name"), (F.lit(None) if center is None else center).cast("double").alias("center"),
            (F.lit(None) if spread is None else spread).cast("double").alias("spread")]


def fit_transform(train: DataFrame, as_of=AS_OF) -> DataFrame:
    """Entries learned from rows of location snapshots with a ``label``, the overall rating."""
    numbers = number_columns(as_of)
    stats = train.select(*[c.alias(n) for n, c in numbers.items()]).agg(
        *[F.struct(F.avg(n).alias("mean"), F.stddev_pop(n).alias("deviation")).alias(n) for n in numbers])
    scales = stats.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("name"), F.col(n)["mean"].alias("mean"), F.col(n)["deviation"].alias("deviation")) for n in numbers])).alias("s"))
    deviation = F.when(F.col("s.deviation") > 0, F.col("s.deviation")).otherwise(1.0)
    values = train.select(F.explode(F.array(*[
        F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}="), c)) for c in CATEGORIES])).alias("name")).where("name is not null")
    rates = train.where("region is not null").groupBy("region").agg(F.avg((F.col("label") == GOOD).cast("double")).alias("rate"))
    words = train.select(F.explode(F.array_distinct(activity_terms())).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log((1 + F.col("all_rows")) / (1 + F.col("n"))) + 1
    return (scales.select(*entry("number", F.col("s.name"), F.col("s.mean"), deviation))
            .union(values.distinct().select(*entry("value", F.col("name"))))
            .union(rates.select(*entry("good_rate", F.col("region"), F.col("rate"))))
            .union(words.crossJoin(F.broadcast(train.agg(F.count("*").alias("all_rows"))))
                   .select(*entry("term", F.col("word"), rarity))))


def save_transform(fitted: DataFrame, path: str) -> None:
    """Write the fitted entries; fails where a transform is already saved, since scoring may be using it."""
    fitted.coalesce(1).write.parquet(path)


def load_transform(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def apply_transform(locations: DataFrame, fitted: DataFrame, terms: bool = False, as_of=AS_OF) -> DataFrame:
    """(location_id, feature, value) for rows of location snapshots, one per location.

    Numbers are centred and scaled, and missing ones are 0.  Categories and service words have rows only
    where they hold.  With ``terms``, words of activity names follow as ``activity=word``, weighted by
    their rarity and scaled to unit length per location.
    """
    def asked(part: str, name: Column, number: Column | None = None) -> Column:
        return F.struct(F.lit(part).alias("part"), name.alias("name"), (F.lit(None) if number is None else number).cast("double").alias("number"))

    entries = [F.array(*[asked("number", F.lit(n), c) for n, c in number_columns(as_of).items()],
                       asked("good_rate", F.coalesce("region", F.lit("")), F.when(F.col("region").isNotNull(), 1.0)),
                       *[asked("value", F.concat(F.lit(f"{c}="), c)) for c in CATEGORIES])]
    if terms:
        words = activity_terms()
        entries.append(F.transform(F.array_distinct(words), lambda w: asked("term", w, F.size(F.filter(words, lambda x: x == w)))))
    rows = locations.select(F.col("locationId").alias("location_id"), F.explode(F.concat(*entries)).alias("e")).select("location_id", "e.*")
    number, center = F.col("number"), F.col("center")
    value = (F.when(F.col("part") == "number", F.coalesce((number - center) / F.col("spread"), F.lit(0.0)))
             .when(F.col("part") == "good_rate", F.coalesce(number * center, F.lit(0.0)))
             .when(F.col("part") == "term", number * center).otherwise(1.0))
    feature = (F.when(F.col("part") == "good_rate", "regional_good_rate").when(F.col("part") == "term", F.concat(F.lit("activity="), "name"))
               .otherwise(F.col("name")))
    in_training = F.col("part").isin("number", "good_rate") | F.col("known")
    found = (rows.where("name is not null").join(fitted.withColumn("known", F.lit(True)), ["part", "name"], "left")
             .where(in_training).select("location_id", "part", feature.alias("feature"), value.alias("value")))
    if terms:
        length = found.where("part = 'term'").groupBy("location_id").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
        found = found.join(length, "location_id", "left").withColumn(
            "value", F.when(F.col("part") == "term", F.col("value") / F.col("length")).otherwise(F.col("value")))
    services = F.concat(F.array(F.col("type")), F.coalesce(F.transform("gacServiceTypes", lambda s: s.getField("name")), F.array().cast("array<string>")))
    words = F.filter(F.array(*map(F.lit, SERVICE_WORDS)), lambda w: F.exists(services, lambda s: F.coalesce(F.lower(s).contains(w), F.lit(False))))
    return found.select("location_id", "feature", "value").union(
        locations.select("locationId", F.explode(words), F.lit(1.0)))


def saved_feature_transform(snapshots: DataFrame, path: str, as_of=AS_OF) -> DataFrame:
    """Fit on the training part of the temporal split, save at ``path``, load, and transform every location."""
    train = training_rows(snapshots, SOURCE_COLUMNS).join(
        temporal_split(snapshots).where("split = 'train'").select(F.col("location_id").alias("locationId")), "locationId", "left_semi")
    save_transform(fit_transform(train, as_of), path)
    return apply_transform(latest_locations(snapshots, SOURCE_COLUMNS), load_transform(snapshots.sparkSession, path), as_of=as_of)


SAVED_FEATURE_TRANSFORM_SQL = f"""
WITH {TEMPORAL_SPLIT_CTE},
raw AS (SELECT locationId AS location_id, region, localAuthority, constituency, type, gacServiceTypes, currentRatings.overall.rating AS rating,
               date_diff('day', {S.date10('lastInspection.date')}, DATE '{AS_OF}')::DOUBLE AS days_since_inspection,
               date_diff('day', {S.date10('registrationDate')}, DATE '{AS_OF}')::DOUBLE AS days_since_registration,
               coalesce(len(regulatedActivities), 0)::DOUBLE AS activity_count FROM latest),
fit AS (SELECT * FROM raw WHERE location_id IN (SELECT location_id FROM tsplit WHERE split = 'train')),
numbers AS (UNPIVOT (SELECT location_id, coalesce(days_since_inspection, 'nan') AS days_since_inspection,
                            coalesce(days_since_registration, 'nan') AS days_since_registration, activity_count FROM raw)
            ON days_since_inspection, days_since_registration, activity_count INTO NAME feature VALUE value),
scales AS (SELECT feature, avg(value) AS mean, CASE WHEN stddev_pop(value) > 0 THEN stddev_pop(value) ELSE 1 END AS deviation
           FROM numbers WHERE NOT isnan(value) AND location_id IN (SELECT location_id FROM fit) GROUP BY feature),
pairs AS (UNPIVOT (SELECT location_id, region, localAuthority, constituency, type FROM raw)
          ON region, localAuthority, constituency, type INTO NAME name VALUE value)
SELECT location_id, feature, CASE WHEN isnan(value) THEN 0 ELSE coalesce((value - mean) / deviation, 0) END AS value
FROM numbers LEFT JOIN scales USING (feature)
UNION ALL
SELECT location_id, 'regional_good_rate', coalesce(
    (SELECT avg((fit.rating = 'Good')::INTEGER) FROM fit WHERE fit.region = raw.region), 0) FROM raw
UNION ALL
SELECT location_id, name || '=' || value, 1 FROM pairs
WHERE (name, value) IN (SELECT (name, value) FROM pairs WHERE location_id IN (SELECT location_id FROM fit))
UNION ALL
SELECT location_id, word, 1 FROM raw, (VALUES ('residential'), ('community'), ('hospital'), ('primary')) w(word)
WHERE coalesce(contains(lower(type), word), false)
   OR len(list_filter(gacServiceTypes, lambda s: coalesce(contains(lower(s.name), word), false))) > 0
"""


def run_saved_feature_transform(spark, tables_dir):
    path = os.path.join(checkpoint_dir(spark), f"feature-transform-{uuid.uuid4().hex}")
    return saved_feature_transform(Tables(spark, tables_dir).location_snapshots, path)
