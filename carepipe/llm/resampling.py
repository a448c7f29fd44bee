"""Importance resampling: draw the documents that look most like a target text collection.

Runs of words are hashed into buckets.  How much more frequent a bucket is in the target than in the
documents, as a logarithm, is its gain; the mean gain of a document's runs is its weight.  A fixed
random number is added to each weight (the Gumbel trick), so that taking the highest sums is a draw
without replacement in proportion to the exponential weights.

The draw is a distributed selection: random keys part the rows into smaller, equal and larger ones,
whose exact counts show between which keys the last drawn row lies, until it is found.  Only the drawn
rows are then sorted.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from carepipe.llm.blocks import settle
from carepipe.llm.texts import LONG_WORD, PLAIN, Words, find_words, map_texts
from carepipe.operators.splits import ordered_position
from carepipe.sources.tables import read_table

PIVOTS = 16          # random keys of a round
SAMPLED_ROWS = 8192  # of the drawn rows, to set the limits of ranges that are sorted apart
RANGES = 256

CRC_STEP = np.arange(256, dtype=np.uint32)  # what a byte does to a CRC-32 register
for _ in range(8):
    CRC_STEP = np.where(CRC_STEP & 1, CRC_STEP >> 1 ^ np.uint32(0xEDB88320), CRC_STEP >> 1)


def add_words(register: np.ndarray, words: Words, which: np.ndarray) -> np.ndarray:
    """CRC-32 registers after the bytes of one more word each."""
    first, size = words.first[which], (words.last - words.first)[which]
    todo, at = np.flatnonzero(size <= LONG_WORD), 0
    while todo.size:
        old = register[todo]
        register[todo] = CRC_STEP[(old ^ words.data[first[todo] + at]) & 255] ^ old >> 8
        at += 1
        todo = todo[size[todo] > at]
    for i in np.flatnonzero(size > LONG_WORD):
        register[i] = ~np.uint32(zlib.crc32(words.data[first[i]:first[i] + size[i]], int(~register[i])))
    return register


def run_buckets(words: Words, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and bucket of each run of one word, of two and so on: the CRC-32 of its words, joined by spaces."""
    start, rows = np.arange(len(words.first)), words.rows
    register = np.full(len(start), 2**32 - 1, np.uint32)
    for n in range(longest):
        if n:
            inside = start + n < words.bounds[rows + 1]
            start, rows, register = start[inside], rows[inside], register[inside]
            register = CRC_STEP[(register ^ np.uint32(32)) & 255] ^ register >> 8
        register = add_words(register, words, start + n)
        yield rows, (~register % np.uint32(buckets)).astype(np.int64)


def count_buckets(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts lie in each bucket."""
    def count(batch: pa.RecordBatch) -> dict:
        found = sum(np.bincount(b, minlength=buckets) for _, b in run_buckets(find_words(batch["text"], PLAIN), longest, buckets))
        return {"bucket": np.flatnonzero(found), "n": found[found > 0]}

    out = np.zeros(buckets, np.int64)
    for row in map_texts(docs.select("text"), count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of the target's share by the source's, with one more run in each bucket."""
    all_target, all_source = float(target.sum() + len(target)), float(source.sum() + len(source))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for t, s in zip(target.tolist(), source.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int, carry: Sequence[str]) -> DataFrame:
    """(n_words, n_features, weight): the number of runs and their mean gain, rounded down."""
    def weigh(batch: pa.RecordBatch) -> dict:
        words = find_words(batch["text"], PLAIN)
        n, total = np.zeros((2, batch.num_rows), np.int64)
        for rows, bucket in run_buckets(words, longest, len(gains)):
            n += np.bincount(rows, minlength=len(n))
            # sums of whole numbers below 2^53 are exact
            total += np.bincount(rows, gains[bucket], len(n)).astype(np.int64)
        return {"n_words": words.counts, "n_features": n, "weight": total // np.maximum(n, 1)}

    return map_texts(docs.select(*dict.fromkeys(["text", *carry])), weigh, "n_words bigint, n_features bigint, weight bigint", carry=carry)


def fixed_noise(seed: int, key: Column) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-1000 * F.log(-F.log(share)))


def literal(key: Row) -> Column:
    return F.struct(F.lit(key.falling).cast("bigint").alias("falling"), F.lit(key.doc_id).cast("bigint").alias("doc_id"))


def select_key(rows: DataFrame, k: int) -> Row:
    """The k-th smallest ``key`` of the rows, from 1 on; equal keys count as often as they occur."""
    low = high = None
    while True:
        left = rows
        if low is not None:
            left = left.where(F.col("key") > literal(low))
        if high is not None:
            left = left.where(F.col("key") < literal(high))
        drawn = left.select("key").orderBy(F.rand()).limit(PIVOTS).distinct().orderBy("key").collect()
        pivots = [row.key for row in drawn]
        counts = left.agg(*[F.count_if(F.col("key") < literal(p)) for p in pivots],
                          *[F.count_if(F.col("key") <= literal(p)) for p in pivots]).first()
        below, up_to = counts[:len(pivots)], counts[len(pivots):]
        place = bisect_left(up_to, k)  # the first pivot with k rows up to it
        if place < len(pivots) and below[place] < k:
            return pivots[place]
        if place < len(pivots):
            high = pivots[place]
        if place:
            low, k = pivots[place - 1], k - up_to[place - 1]


def rank_drawn(rows: DataFrame, k: int) -> DataFrame:
    """Add ``rank`` by key, from 1 to k; further rows, which equal the last one, have none."""
    sample = sorted((row.key.falling, row.key.doc_id is not None, row.key.doc_id or 0, row.key)
                    for row in rows.select("key").orderBy(F.rand(0)).limit(SAMPLED_ROWS).collect())
    limits = [literal(place[3]) for place in sample[::max(1, len(sample) // RANGES)]]
    part = F.size(F.filter(F.array(*limits), lambda limit: limit <= F.col("key")))
    return (ordered_position(rows, part, [F.col("key")])
            .withColumn("rank", F.when(F.col("position") < k, F.col("position") + 1).cast("bigint")).drop("position"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10000,
             least_words: int = 20, seed: int = 2024, carry: Sequence[str] = ()) -> DataFrame:
    """Draw ``percent`` of the documents, those most like the texts of ``target`` with higher chances.

    Takes (doc_id, text) and (text).  Words are runs of ASCII letters, digits and all characters beyond
    ASCII, in lower case as far as ASCII goes.  Features are all runs of one to ``longest`` words.

    Returns every document as (doc_id, n_features, weight, score, rank) with the columns to ``carry``;
    ``rank`` is null for those that are not drawn.  Equal scores are ordered by id, and a null id comes
    first.  Only documents with ``least_words`` can be drawn.  Null and empty texts have no feature and
    weight 0.  Rows that repeat an id have the same random number and are drawn each on its own.
    The driver holds two counts for each bucket.
    """
    gains = bucket_gains(count_buckets(target, longest, buckets), count_buckets(docs, longest, buckets))
    weighed = weigh_documents(docs, gains, longest, ["doc_id", *carry])
    score = F.col("weight") + fixed_noise(seed, F.col("doc_id"))
    rows = settle(weighed.withColumn("score", score).withColumn(
        "key", F.struct((-F.col("score")).alias("falling"), F.col("doc_id").cast("bigint").alias("doc_id"))))
    able = F.col("n_words") >= least_words
    k = rows.where(able).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score", "rank", *carry]
    if not k:
        return rows.withColumn("rank", F.lit(None).cast("bigint")).select(*columns)
    drawn = able & (F.col("key") <= literal(select_key(rows.where(able), k)))
    others = rows.where(~drawn).withColumn("rank", F.lit(None).cast("bigint"))
    return rank_drawn(rows.where(drawn), k).select(*columns).union(others.select(*columns))


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
