"""Structured Streaming jobs for dashboard event messages and the location export feed.

The per-message logic is the stateless projection of
``carepipe.plans.events`` / ``carepipe.plans.feed``; streaming adds sources,
checkpoints, watermarks and sinks:

* features and dead letters: two append queries over one source, each with
  its own checkpoint, so a restart neither loses nor repeats messages;
* 5-minute windows per location: event-time windows with a one-minute
  watermark, emitted in update mode; each micro-batch is written under its
  batch id, so a replayed batch overwrites itself (exactly once), and the
  table's current value of a window is its row from the greatest batch id;
* early firing: every 60 s of processing time, each micro-batch's own
  contribution per window is emitted (discarding panes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepipe.operators.dedupe import latest_per_key
from carepipe.plans import events as ev
from carepipe.plans import feed as fd
from carepipe.plans.event_families import event_family_fields

MESSAGE_SCHEMA = "message_id STRING, publish_time TIMESTAMP, payload STRING"
FEED_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
WATERMARK = "1 minute"
WINDOW = "5 minutes"


def read_messages(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_event_features(spark: SparkSession, source_dir: str, features_path: str, dead_letters_path: str,
                         checkpoint_root: str, available_now: bool = False):
    """Start the feature and dead-letter append queries; returns both StreamingQuery handles."""
    messages = read_messages(spark, source_dir)
    features = ev.event_features(messages).select(*ev.FEATURE_COLUMNS)
    q1 = _trigger(features.writeStream.format("parquet").option("path", features_path)
                  .option("checkpointLocation", f"{checkpoint_root}/features").outputMode("append"),
                  available_now, "60 seconds").start()
    dead = ev.dead_letters(messages)
    q2 = _trigger(dead.writeStream.format("parquet").option("path", dead_letters_path)
                  .option("checkpointLocation", f"{checkpoint_root}/dead_letters").outputMode("append"),
                  available_now, "60 seconds").start()
    return q1, q2


def start_event_family_fields(spark: SparkSession, source_dir: str, output_path: str, checkpoint_dir: str,
                              available_now: bool = False):
    """Append the typed fields of each arriving message; a restart neither loses nor repeats messages."""
    fields = event_family_fields(read_messages(spark, source_dir))
    return _trigger(fields.writeStream.format("parquet").option("path", output_path)
                    .option("checkpointLocation", checkpoint_dir).outputMode("append"),
                    available_now, "60 seconds").start()


def _window_aggregate(features: DataFrame) -> DataFrame:
    """Window statistics usable on a stream (set sizes instead of distinct counts)."""
    return (features.groupBy("location_id", F.window("event_time", WINDOW).alias("w"))
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.size(F.collect_set("event_type")).cast("long").alias("event_types"),
                 F.size(F.collect_set("feature_category")).cast("long").alias("categories"),
                 F.sum("risk_score").alias("_risk_sum"), F.sum("complexity_score").alias("_complexity_sum"),
                 F.max("event_time").alias("latest_event_time"),
                 F.count_if(F.col("rating_direction") == "declined").alias("declines"),
                 F.count_if((F.col("event_type") == "rating_change") & F.col("enforcement")).alias("enforcement_actions"),
                 F.count_if((F.col("event_type") == "compliance_alert") & F.col("severity_high")).alias("high_alerts"),
                 F.count_if("safeguarding").alias("safeguarding"))
            .select("location_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "event_count", "event_types", "categories",
                    (F.col("_risk_sum") / F.col("event_count")).alias("avg_risk_score"),
                    (F.col("_complexity_sum") / F.col("event_count")).alias("avg_complexity_score"),
                    "latest_event_time", "declines", "enforcement_actions", "high_alerts", "safeguarding"))


def start_event_windows(spark: SparkSession, source_dir: str, output_path: str, checkpoint_dir: str,
                        available_now: bool = False):
    """Watermarked 5-minute windows per location, upserted by (location, window) through batch ids."""
    features = ev.event_features(read_messages(spark, source_dir), extra=True).withWatermark("event_time", WATERMARK)
    windows = _window_aggregate(features)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .parquet(f"{output_path}/batch_id={batch_id}"))

    writer = (windows.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now, "60 seconds").start()


def current_windows(spark: SparkSession, output_path: str) -> DataFrame:
    """The window table: for each (location, window) its row from the latest micro-batch."""
    rows = spark.read.parquet(output_path)
    cols = [c for c in rows.columns if c not in ("location_id", "window_start", "batch_id")]
    return latest_per_key(rows, ["location_id", "window_start"], ["batch_id"], cols)


def start_early_firing_windows(spark: SparkSession, source_dir: str, output_path: str, checkpoint_dir: str,
                               available_now: bool = False):
    """Every 60 s of processing time, emit each window's contribution from that micro-batch only."""
    features = ev.event_features(read_messages(spark, source_dir), extra=True)

    def write_pane(batch: DataFrame, batch_id: int) -> None:
        pane = ev.event_windows(batch).withColumn("pane", F.lit(batch_id))
        pane.write.mode("overwrite").parquet(f"{output_path}/pane={batch_id}")

    writer = features.writeStream.foreachBatch(write_pane).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, "60 seconds").start()


def early_firing_panes(messages: DataFrame, pane_seconds: int = 60) -> DataFrame:
    """Batch rendition of the early-firing stream: messages are grouped into 60-second processing-time
    panes by publish time, and every (location, window, pane) emits that pane's partial aggregate.
    Summing event_count over panes gives the window's full count."""
    f = ev.event_features(messages, extra=True).withColumn(
        "pane_end", F.timestamp_seconds((F.floor(F.unix_seconds("publish_time") / pane_seconds) + 1) * pane_seconds))
    w = F.window("event_time", WINDOW)
    return (f.groupBy("location_id", w.alias("w"), "pane_end")
            .agg(F.count(F.lit(1)).alias("event_count"), F.avg("risk_score").alias("avg_risk_score"),
                 F.avg("complexity_score").alias("avg_complexity_score"),
                 F.max("event_time").alias("latest_event_time"))
            .select("location_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "pane_end", "event_count", "avg_risk_score", "avg_complexity_score", "latest_event_time"))


def start_location_etl(spark: SparkSession, source_dir: str, locations_path: str, dead_letters_path: str,
                       checkpoint_root: str, available_now: bool = False, interval: str = "5 minutes"):
    """The batch location ETL on arriving export lines, firing every five minutes."""
    lines = spark.readStream.schema(FEED_SCHEMA).parquet(source_dir)
    parsed = fd.parse_feed(lines, keep_document=True).withColumn(
        "day", F.try_to_date(F.regexp_extract("file_name", fd.DAY_IN_PATH, 1)))
    docs = parsed.where(F.col("error").isNull()).select("day", "doc.*")
    enriched = fd.enrich_documents(docs, keep=("day",)).withColumn("processed_at", F.current_timestamp())
    q1 = _trigger(enriched.writeStream.format("parquet").option("path", locations_path).partitionBy("day")
                  .option("checkpointLocation", f"{checkpoint_root}/locations").outputMode("append"),
                  available_now, interval).start()
    dead = parsed.where(F.col("error").isNotNull()).select("day", "file_name", "line_no", "item_no", "error", "raw")
    q2 = _trigger(dead.writeStream.format("parquet").option("path", dead_letters_path).partitionBy("day")
                  .option("checkpointLocation", f"{checkpoint_root}/dead_letters").outputMode("append"),
                  available_now, interval).start()
    return q1, q2


def run_event_windows_early_firing(spark, tables_dir):
    from carepipe.sources.tables import Tables
    return early_firing_panes(Tables(spark, tables_dir).dashboard_messages)


def run_stream_location_etl(spark, tables_dir):
    """The streaming ETL's location table for the feed (same projection as the stream's micro-batches)."""
    from carepipe.sources.tables import Tables
    lines = Tables(spark, tables_dir).location_feed
    parsed = fd.parse_feed(lines, keep_document=True).withColumn(
        "day", F.try_to_date(F.regexp_extract("file_name", fd.DAY_IN_PATH, 1)))
    docs = parsed.where(F.col("error").isNull()).select("day", "doc.*")
    return fd.enrich_documents(docs, keep=("day",))


def _early_firing_panes_sql():
    return f"""
WITH {ev.FEATURES_SQL},
p AS (SELECT *, to_timestamp(floor(epoch_us(event_time) / 300000000) * 300) AS window_start,
             to_timestamp((floor(epoch_us(publish_time) / 60000000) + 1) * 60) AS pane_end FROM feat)
SELECT location_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, pane_end, count(*) AS event_count,
       avg(risk_score) AS avg_risk_score, avg(complexity_score) AS avg_complexity_score,
       max(event_time) AS latest_event_time
FROM p GROUP BY location_id, window_start, pane_end
"""


EARLY_FIRING_PANES_SQL = _early_firing_panes_sql()
