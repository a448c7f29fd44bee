"""Typed fields of each event message, by the family of its type.

Metrics are read as variants, which keep the JSON type of each value: text
that looks like a number or a boolean is not taken for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepipe.functions.ratings import encode
from carepipe.plans.events import CATEGORY_BY_TYPE, FEATURES_SQL, parse_messages
from carepipe.sources.tables import Tables

# Fields of each family in output order: name, type, value for an absent key.
FAMILIES = {
    "inspection": [
        ("inspection_type", "string", None), ("inspector_count", "bigint", None), ("duration_days", "bigint", None),
        ("areas_assessed", "array<string>", []), ("preliminary_findings", "string", None),
        ("follow_up_required", "boolean", False), ("priority", "string", "standard"),
        ("risk_indicators", "array<string>", [])],
    "rating": [
        ("previous_rating", "string", None), ("new_rating", "string", None),
        ("specific_ratings_changed", "array<string>", []), ("enforcement_action", "boolean", False),
        ("public_notification", "boolean", True), ("effective_date", "string", None)],
    "capacity": [
        ("previous_beds", "bigint", None), ("new_beds", "bigint", None), ("capacity_change", None, None),
        ("affected_services", "array<string>", []), ("approval_required", "boolean", True),
        ("planned_occupancy", "double", None), ("staff_adjustment", "boolean", False)],
    "compliance": [
        ("severity", "string", "medium"), ("category", "string", None), ("affected_areas", "array<string>", []),
        ("action_required", "boolean", True), ("response_deadline", "string", None), ("escalation_level", "bigint", 0),
        ("repeat_violation", "boolean", False), ("potential_enforcement", "boolean", False),
        ("safeguarding_concern", "boolean", False)],
    "interaction": [
        ("user_type", "string", "public"), ("page_views", "bigint", 1), ("time_on_page", "double", None),
        ("interaction_type", "string", None), ("search_queries", "array<string>", []),
        ("filters_applied", "array<string>", []), ("data_downloaded", "boolean", False),
        ("feedback_provided", "boolean", False), ("session_duration", "double", None)],
    "generic": [("value_1", "double", None), ("value_2", "double", None), ("value_3", "double", None)],
}
# Variant types that a column takes, as the pattern of their names.
ACCEPTED = {"string": "STRING", "boolean": "BOOLEAN", "bigint": "BIGINT", "double": r"BIGINT|DOUBLE|DECIMAL.*",
            "array<string>": r"ARRAY<(STRING|VOID)>"}


def _typed(name: str, kind: str, default) -> Column:
    """A metric's value if its type fits the column; ``default`` if the key is absent."""
    value = F.col("metrics")[name]
    absent = F.array().cast(kind) if default == [] else F.lit(default).cast(kind)
    fits = F.schema_of_variant(value).rlike(f"^({ACCEPTED[kind]})$")
    return F.when(~F.map_contains_key("metrics", name), absent).when(fits, F.try_variant_get(value, "$", kind))


def event_family_fields(messages: DataFrame) -> DataFrame:
    """One row per valid message with the fields of its family; those of other families are null.

    A JSON null and a value of another type give null.  Metrics that are no object have no keys.
    """
    metrics = F.try_variant_get(F.try_parse_json("payload"), "$.metrics", "map<string,variant>")
    rows = (parse_messages(messages).where("is_valid")
            .withColumn("feature_category", encode(F.col("_top")["event_type"], CATEGORY_BY_TYPE, "generic"))
            .withColumn("metrics", F.coalesce(metrics, F.create_map().cast("map<string,variant>"))))
    family = F.col("feature_category")
    fields = [F.when(family.isin("rating", "capacity"), _typed("change_reason", "string", None)).alias("change_reason")]
    for name, columns in FAMILIES.items():
        for column, kind, default in columns:
            value = (_typed("new_beds", "bigint", 0) - _typed("previous_beds", "bigint", 0)
                     if column == "capacity_change" else _typed(column, kind, default))
            fields.append(F.when(family == name, value).alias(column))
    keys = F.map_keys("metrics")
    generic = {"metric_count": F.size(keys).cast("bigint"), "has_location": F.array_contains(keys, "location"),
               "has_temporal_data": F.exists(keys, lambda k: F.lower(k).rlike("time|date"))}
    return rows.select("message_id", "publish_time", F.col("_top")["location_id"].alias("location_id"), family, *fields,
                       *[F.when(family == "generic", value).alias(name) for name, value in generic.items()])


# JSON types of the reference SQL for each column type.
SQL_ACCEPTED = {"string": "'VARCHAR'", "boolean": "'BOOLEAN'", "bigint": "'BIGINT', 'UBIGINT'",
                "double": "'BIGINT', 'UBIGINT', 'DOUBLE'", "array<string>": "'ARRAY'"}


def _sql_typed(name: str, kind: str, default) -> str:
    path = f"m, '$.{name}'"
    absent = "NULL" if default is None else repr(default)
    value = {"string": f"json_extract_string({path})", "array<string>": f"json_extract({path})::VARCHAR[]"}.get(
        kind, f"json_extract({path})::{kind}")
    return (f"CASE WHEN NOT json_exists({path}) THEN {absent} "
            f"WHEN json_type({path}) IN ({SQL_ACCEPTED[kind]}) THEN {value} END")


def _sql_fields() -> str:
    parts = [f"CASE WHEN f IN ('rating', 'capacity') THEN {_sql_typed('change_reason', 'string', None)} END AS change_reason"]
    for name, columns in FAMILIES.items():
        for column, kind, default in columns:
            value = (f"({_sql_typed('new_beds', 'bigint', 0)}) - ({_sql_typed('previous_beds', 'bigint', 0)})"
                     if column == "capacity_change" else _sql_typed(column, kind, default))
            parts.append(f"CASE WHEN f = '{name}' THEN {value} END AS {column}")
    return ",\n       ".join(parts)


EVENT_FAMILY_FIELDS_SQL = f"""
WITH {FEATURES_SQL},
o AS (SELECT message_id, publish_time, json_extract_string(payload, '$.location_id') AS location_id,
             CASE json_extract_string(payload, '$.event_type')
                  WHEN 'inspection_update' THEN 'inspection' WHEN 'rating_change' THEN 'rating'
                  WHEN 'capacity_update' THEN 'capacity' WHEN 'compliance_alert' THEN 'compliance'
                  WHEN 'dashboard_interaction' THEN 'interaction' ELSE 'generic' END AS f,
             CASE WHEN json_type(payload, '$.metrics') = 'OBJECT' THEN json_extract(payload, '$.metrics')
                  ELSE '{{}}'::JSON END AS m
      FROM valid)
SELECT message_id, publish_time, location_id, f AS feature_category,
       {_sql_fields()},
       CASE WHEN f = 'generic' THEN len(json_keys(m)) END AS metric_count,
       CASE WHEN f = 'generic' THEN list_contains(json_keys(m), 'location') END AS has_location,
       CASE WHEN f = 'generic' THEN len(list_filter(json_keys(m), lambda k: regexp_matches(lower(k), 'time|date'))) > 0
            END AS has_temporal_data
FROM o
"""


def run_event_family_fields(spark, tables_dir):
    return event_family_fields(Tables(spark, tables_dir).dashboard_messages)
