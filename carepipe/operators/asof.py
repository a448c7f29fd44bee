"""Point-in-time (as-of) join without emitting pairs and without one task per key.

For every left row, take the right row of the same key with the greatest
time not after the left time.  Pairing every left row with every right row
of its key is quadratic for a hot key; a window over the key alone puts the
hot key in one task.  Instead time is cut into buckets (days by default):

* inside a (key, bucket) the two sides are unioned, ordered by time (right
  before left on ties) and the last right value carried forward;
* a left row whose bucket has no earlier right row takes the carry-in: the
  last right row of an earlier bucket.  Carry-ins come from a table with one
  row per (key, bucket) that holds data -- far smaller than the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
              right_columns: Sequence[str], bucket_unit: str = "day") -> DataFrame:
    """``left`` with ``right_time`` and ``right_columns`` of the as-of right row (null when none)."""
    right_columns = list(right_columns)
    payload_fields = [right_time] + right_columns
    L = left.withColumn("_t", F.col(left_time)).withColumn("_side", F.lit(1))
    R = (right.select(F.col(key), F.col(right_time).alias("_t"),
                      F.struct(*[F.col(c) for c in payload_fields]).alias("_payload"))
         .withColumn("_side", F.lit(0)))
    L = L.withColumn("_bucket", F.date_trunc(bucket_unit, "_t"))
    R = R.withColumn("_bucket", F.date_trunc(bucket_unit, "_t"))

    # carry-in: last right row of an earlier bucket, for every (key, bucket) that holds left rows
    last_in_bucket = R.groupBy(key, "_bucket").agg(F.max_by("_payload", "_t").alias("_last"))
    left_buckets = L.select(key, "_bucket").distinct().withColumn("_last", F.lit(None).cast(
        last_in_bucket.schema["_last"].dataType))
    per_bucket = last_in_bucket.unionByName(left_buckets)
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (per_bucket.groupBy(key, "_bucket").agg(F.first("_last", ignorenulls=True).alias("_last"))
             .withColumn("_carry", F.last("_last", ignorenulls=True).over(before))
             .select(key, "_bucket", "_carry"))

    # inside a bucket: carry the last right payload forward to each left row
    left_cols = [c for c in L.columns]
    both = L.withColumn("_payload", F.lit(None).cast(R.schema["_payload"].dataType)).unionByName(
        R, allowMissingColumns=True)
    running = (Window.partitionBy(key, "_bucket").orderBy("_t", "_side")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = (both.withColumn("_seen", F.last("_payload", ignorenulls=True).over(running))
              .where(F.col("_side") == 1))
    joined = within.join(carry, [key, "_bucket"], "left")
    chosen = F.coalesce(F.col("_seen"), F.col("_carry"))
    out = joined.select(*[F.col(c) for c in left_cols if not c.startswith("_")],
                        *[chosen.getField(c).alias(c) for c in payload_fields])
    return out
