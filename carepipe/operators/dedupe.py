"""Keep one row per key: the latest version.

Implemented as a hash aggregate with ``max_by`` rather than a
``row_number()`` window.  The aggregate is combined map-side (partial
aggregation), so a hot key with millions of versions collapses to one row
per input partition before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Per ``keys`` the row with the greatest ``order`` (compared left to right).

    Rows tied on every ``order`` value must be copies (the tables promise
    this for their version columns); any one of them is kept.  ``columns``
    limits the carried columns (default: all).
    """
    keys = list(keys)
    carried = [c for c in (columns or df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    order_key = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    if not carried:
        return df.select(*keys).distinct()
    payload = F.struct(*[F.col(c) for c in carried])
    return (df.groupBy(*keys)
              .agg(F.max_by(payload, order_key).alias("_latest"))
              .select(*keys, *[F.col("_latest").getField(c).alias(c) for c in carried]))


def first_non_null_latest(df: DataFrame, key: str, order: str,
                          columns: Sequence[str]) -> DataFrame:
    """Per ``key`` the most recent non-null value of each column, over all rows.

    ``max_by(col, order)`` ignores rows whose value is null, which is
    exactly "the first non-null when scanning newest to oldest".  Partial
    aggregation keeps hot keys cheap.
    """
    aggs = []
    for c in columns:
        value = F.col(c)
        aggs.append(F.max_by(value, F.when(value.isNotNull(), F.col(order))).alias(c))
    return df.groupBy(key).agg(*aggs)
