"""Land every event message once, however often and however far apart it is delivered.

Keeping all ids in the state of a stream would grow without end.  So each micro-batch only writes what it
knows of its messages: first and last publication, deliveries, and the first payload.  These parts can be
merged in any order, and the message table is their merger.  A batch that is run again replaces its own
part.  ``compact_parts`` merges the parts so far into one table by day.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepipe.functions import sqltext as S
from carepipe.session import checkpoint_dir
from carepipe.sources.tables import apply_required_conf, table_path
from carepipe.streaming.events import read_messages


def merge_parts(parts: DataFrame) -> DataFrame:
    """One row per message of parts with ``first_published``, ``last_published``, ``deliveries`` and ``payload``."""
    return parts.groupBy("message_id").agg(
        F.min(F.struct("first_published", "payload")).alias("first"), F.max("last_published").alias("last_published"),
        F.sum("deliveries").alias("deliveries")).select(
        "message_id", F.to_date("first.first_published").alias("day"), "first.first_published", "last_published", "deliveries", "first.payload")


def start_message_landing(messages: DataFrame, parts_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    def write_part(batch: DataFrame, batch_id: int) -> None:
        single = batch.select("message_id", F.col("publish_time").alias("first_published"), F.col("publish_time").alias("last_published"),
                              F.lit(1).cast("bigint").alias("deliveries"), "payload")
        merge_parts(single).drop("day").write.mode("overwrite").parquet(os.path.join(parts_dir, f"part={batch_id}"))

    writer = messages.writeStream.foreachBatch(write_part).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")).start()


def compact_parts(spark: SparkSession, parts_dir: str, table_dir: str) -> DataFrame:
    """Write the message table, partitioned by day, in place of an earlier one."""
    table = merge_parts(spark.read.parquet(parts_dir))
    table.repartition("day", F.pmod(F.xxhash64("message_id"), F.lit(8))).write.mode("overwrite").partitionBy("day").parquet(table_dir)
    return spark.read.parquet(table_dir).select(*table.columns)


MESSAGE_INGEST_SQL = f"""
SELECT message_id, {S.utc_date('min(publish_time)')} AS day, min(publish_time) AS first_published, max(publish_time) AS last_published,
       count(*) AS deliveries, arg_min(payload, publish_time) AS payload
FROM dashboard_messages GROUP BY message_id
"""


def run_message_ingest(spark, tables_dir):
    """The message table after all deliveries so far have streamed in."""
    apply_required_conf(spark)
    folder = os.path.join(checkpoint_dir(spark), f"landing-{uuid.uuid4().hex}")
    # a pattern also matches a table that is a single file
    messages = read_messages(spark, table_path(tables_dir, "dashboard_message[s]"))
    start_message_landing(messages, os.path.join(folder, "parts"), os.path.join(folder, "state"), available_now=True).awaitTermination()
    return compact_parts(spark, os.path.join(folder, "parts"), os.path.join(folder, "table"))
