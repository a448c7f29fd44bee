"""Rank-based evaluation without a single-task global sort.

ROC AUC and the best-F1 threshold both need, for every distinct score,
the weight of rows with a *smaller* score.  A window ordered by score over
a whole model would pull that model's rows into one task.  Instead:

1. aggregate rows to distinct (group, score) with positive/negative counts;
2. cut the score range into fixed buckets and total each (group, bucket) --
   a table of at most groups x buckets rows;
3. a window over that small table gives each bucket's offset (weight of all
   lower buckets);
4. a window partitioned by (group, bucket) adds the weight of lower scores
   inside the bucket.

Every step is partitioned; no step holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096


def weight_below(df: DataFrame, groups: Sequence[str], score: str, weights: Sequence[str],
                 lo: float = 0.0, hi: float = 1.0, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``<w>_below`` = sum of ``w`` over rows of the same group with a smaller score.

    ``df`` must hold one row per (groups, score).  Scores outside [lo, hi]
    are clamped into the end buckets, which keeps the result exact.
    """
    groups = list(groups)
    width = (hi - lo) / buckets
    bucket = F.least(F.greatest(F.floor((F.col(score) - F.lit(lo)) / F.lit(width)), F.lit(0)),
                     F.lit(buckets - 1)).cast("int")
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*groups, "_bucket").agg(*[F.sum(w).alias(f"_t_{w}") for w in weights])
    lower = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_bucket",
                            *[F.coalesce(F.sum(f"_t_{w}").over(lower), F.lit(0)).alias(f"_o_{w}")
                              for w in weights])
    inside = Window.partitionBy(*groups, "_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    out = b.join(offsets, [*groups, "_bucket"], "inner")
    for w in weights:
        out = out.withColumn(f"{w}_below",
                             F.col(f"_o_{w}") + F.coalesce(F.sum(w).over(inside), F.lit(0)))
    return out.drop("_bucket", *[f"_o_{w}" for w in weights])
