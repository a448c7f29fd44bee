"""Reproducible splits without pulling a whole table into one task.

Positions in a total order are computed without a global window:

1. each row gets a *bucket* that is monotone in the order (a range between
   sampled rows, or the top bits of a seeded hash);
2. rows are counted per (group, bucket) -- a table far smaller than the data;
3. a window over that small table gives each bucket's offset (rows in all
   lower buckets of the group);
4. a window partitioned by (group, bucket) numbers the rows inside it.

position = offset + row number - 1.  Everything stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLED_ROWS = 8192  # that set the limits of ranges
RANGES = 256
HASH_BUCKET_SHIFT = 53  # top 11 bits of a 64-bit hash: 2048 buckets, monotone in the signed hash


def ordered_position(df: DataFrame, bucket: Column, order: Sequence[Column], groups: Sequence[str] = (),
                     name: str = "position") -> DataFrame:
    """Add the 0-based position of each row within its group in the total order ``order``.

    ``bucket`` must be non-decreasing along ``order``; ``order`` must be a
    total order (end with a unique key).
    """
    groups = list(groups)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    lower = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    return (b.join(offsets, [*groups, "_bucket"])
            .withColumn(name, F.col("_offset") + F.row_number().over(inside) - 1)
            .drop("_bucket", "_offset"))


def _hash(key_col: str, seed: int) -> Column:
    return F.xxhash64(F.col(key_col), F.lit(seed))


def split_places(n: int, *shares: float) -> list[int]:
    """Where each part of ``n`` rows ends: the floor of the summed shares, exact to a thousandth."""
    return [n * total // 1000 for total in accumulate(round(1000 * share) for share in shares)]


def range_bucket(df: DataFrame, time_col: str, key_col: str) -> Column:
    """The range of (time, key) that a row lies in, of about equal numbers of rows.

    The limits come from a bounded sample that a hash of the key picks; a table
    whose rows all have the same time is cut by key.
    """
    place = F.struct(F.unix_micros(time_col).alias("time"), F.col(key_col).alias("key"))
    sample = (df.select(place.alias("place")).where("place.time is not null and place.key is not null")
              .orderBy(F.xxhash64("place")).limit(SAMPLED_ROWS).collect())
    places = sorted(tuple(row.place) for row in sample)
    limits = places[::max(1, len(places) // RANGES)]
    if not limits:
        return F.lit(0)
    found = F.array(*[F.struct(F.lit(t).cast("bigint").alias("time"), F.lit(k).cast(df.schema[key_col].dataType).alias("key"))
                      for t, k in limits])
    return F.size(F.filter(found, lambda limit: limit <= place))


def temporal_split(df: DataFrame, time_col: str, key_col: str, train: float = 0.7,
                   validation: float = 0.1) -> DataFrame:
    """'train' / 'validation' / 'test' by position in (time, key) order: earliest rows train."""
    cut_train, cut_val = split_places(df.count(), train, validation)
    pos = ordered_position(df, range_bucket(df, time_col, key_col), [F.col(time_col).asc(), F.col(key_col).asc()])
    return pos.withColumn("split", F.when(F.col("position") < cut_train, "train")
                          .when(F.col("position") < cut_val, "validation").otherwise("test")).drop("position")


def shuffled_split(df: DataFrame, key_col: str, shares: dict[str, float], seed: int = 42) -> DataFrame:
    """Name each row's part of a random split with exact shares; rows beyond their sum go to the last part.

    The order is that of a seeded hash of the key, so the split repeats on every run and partitioning.
    """
    chance = _hash(key_col, seed)
    places = split_places(df.count(), *list(shares.values())[:-1])
    rows = ordered_position(df, F.shiftright(chance, HASH_BUCKET_SHIFT), [chance.asc(), F.col(key_col).asc()])
    part = F.lit(list(shares)[-1])
    for name, end in reversed(list(zip(shares, places))):
        part = F.when(F.col("position") < end, name).otherwise(part)
    return rows.withColumn("split", part).drop("position")


def _label_positions(df: DataFrame, label_col: str, key_col: str, seed: int) -> DataFrame:
    h = _hash(key_col, seed)
    return ordered_position(df, F.shiftright(h, HASH_BUCKET_SHIFT), [h.asc(), F.col(key_col).asc()], [label_col])


def stratified_split(df: DataFrame, label_col: str, key_col: str, test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """'train' / 'test' per label: the first round(test_fraction * c) rows of each label in a seeded
    hash order go to test, so each label's test count is within one half of test_fraction * c."""
    pos = _label_positions(df, label_col, key_col, seed)
    sizes = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("_c"))
    # one row per label: broadcast
    out = pos.join(F.broadcast(sizes), label_col)
    in_test = F.col("position") < F.round(F.col("_c") * test_fraction)
    return out.withColumn("split", F.when(in_test, "test").otherwise("train")).drop("position", "_c")


def stratified_folds(df: DataFrame, label_col: str, key_col: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Assign each row a fold 0..folds-1: round-robin over each label's seeded hash order, so every
    fold holds within one row of 1/folds of each class."""
    pos = _label_positions(df, label_col, key_col, seed)
    return pos.withColumn("fold", (F.col("position") % folds).cast("int")).drop("position")
