"""The online feature table: each location's newest five-minute event window, for scoring requests.

Messages arrive in any order.  A row of the table is replaced only by a newer window, or by the same
window with more events.  Every micro-batch writes the whole table (one row per location) into the next
of a few slots and reads the slot before, so that a batch that is run again after a failure gives the
same table, and readers never meet a half-written one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepipe.operators.dedupe import latest_per_key
from carepipe.plans.events import FEATURES_SQL, event_features
from carepipe.session import checkpoint_dir
from carepipe.sources.files import read_or_none
from carepipe.sources.tables import apply_required_conf, table_path
from carepipe.streaming.events import WATERMARK, WINDOW, read_messages

SLOTS = 3  # readers have two batches' time before their slot is written again
VALUES = ["location_id", "window_start", "window_event_count", "event_type_count", "feature_category_count", "average_risk_score",
          "average_complexity_score", "unique_event_types", "unique_feature_categories"]


def window_values(messages: DataFrame) -> DataFrame:
    """Typed values of each location's event windows; works on streams and tables."""
    events = event_features(messages).where("location_id != ''")
    if messages.isStreaming:
        events = events.withWatermark("event_time", WATERMARK)
    found = events.groupBy("location_id", F.window("event_time", WINDOW).alias("w")).agg(
        F.count("*").cast("double").alias("window_event_count"), F.sort_array(F.collect_set("event_type")).alias("types"),
        F.sort_array(F.collect_set("feature_category")).alias("categories"), F.sum("risk_score").alias("risk"),
        F.sum("complexity_score").alias("complexity"))

    def listed(values: str):
        return F.when(F.size(values) > 0, F.array_join(values, ","))

    return found.select(
        "location_id", F.col("w.start").alias("window_start"), "window_event_count",
        F.size("types").cast("double").alias("event_type_count"), F.size("categories").cast("double").alias("feature_category_count"),
        (F.col("risk") / F.col("window_event_count")).alias("average_risk_score"),
        (F.col("complexity") / F.col("window_event_count")).alias("average_complexity_score"),
        listed("types").alias("unique_event_types"), listed("categories").alias("unique_feature_categories"))


def merge_newest(table: DataFrame | None, windows: DataFrame) -> DataFrame:
    """The newest window of each location; of equal windows, the arriving one."""
    rows = windows.select(*VALUES).withColumn("arriving", F.lit(True))
    if table is not None:
        rows = rows.union(table.select(*VALUES).withColumn("arriving", F.lit(False)))
    return latest_per_key(rows, ["location_id"], ["window_start", "arriving"], VALUES[1:]).select(*VALUES)


def start_online_features(messages: DataFrame, table_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the table in ``table_dir`` up to date with a stream of messages."""
    def write_batch(windows: DataFrame, batch_id: int) -> None:
        known = read_or_none(windows.sparkSession, os.path.join(table_dir, f"slot={(batch_id - 1) % SLOTS}")) if batch_id else None
        (merge_newest(known, windows).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .parquet(os.path.join(table_dir, f"slot={batch_id % SLOTS}")))

    writer = window_values(messages).writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_online_features(spark: SparkSession, table_dir: str) -> DataFrame:
    slots = spark.read.parquet(table_dir)
    newest = slots.agg(F.max_by("slot", "batch_id")).first()[0]
    return slots.where(F.col("slot") == F.lit(newest)).select(*VALUES)


ONLINE_FEATURE_VALUES_SQL = f"""
WITH {FEATURES_SQL},
w AS (SELECT location_id, to_timestamp(floor(epoch_us(event_time) / 300000000) * 300) AS window_start, count(*)::DOUBLE AS window_event_count,
             count(DISTINCT event_type)::DOUBLE AS event_type_count, count(DISTINCT feature_category)::DOUBLE AS feature_category_count,
             avg(risk_score) AS average_risk_score, avg(complexity_score) AS average_complexity_score,
             string_agg(DISTINCT event_type, ',' ORDER BY event_type) AS unique_event_types,
             string_agg(DISTINCT feature_category, ',' ORDER BY feature_category) AS unique_feature_categories
      FROM feat WHERE location_id <> '' GROUP BY location_id, window_start)
SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY window_start DESC) = 1
"""


def run_online_feature_values(spark, tables_dir):
    """The table after all messages so far have streamed in."""
    apply_required_conf(spark)
    folder = os.path.join(checkpoint_dir(spark), f"online-{uuid.uuid4().hex}")
    # a pattern also matches a table that is a single file
    messages = read_messages(spark, table_path(tables_dir, "dashboard_message[s]"))
    start_online_features(messages, os.path.join(folder, "table"), os.path.join(folder, "state"), available_now=True).awaitTermination()
    return read_online_features(spark, os.path.join(folder, "table"))
