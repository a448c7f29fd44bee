"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Vectors lie in shards.  A block of anchors meets a shard as a whole and looks for scores from a
threshold on, as follows:

* The shard's inverted index holds, for each vector, only as many dimensions as the threshold
  needs: where the norm of the remaining ones is too small to reach it, they are left out.
* The indexed dimensions add up to partial scores.  A vector is dropped if its partial score and
  the product of the remaining norms stay below the threshold; the others are scored exactly.
* Anchors that have not yet found enough rows for all their windows of scores go on with a lower
  threshold, for which the index and the partial scores are extended.

Shards are searched in rounds, each with three times as many vectors as all rounds before it.  A
window takes its k-th best score so far into the next round, where only that score or more counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepipe.llm.blocks import pack, settle

SHARD_VECTORS = 8192
FIRST_VECTORS = 1 << 16  # of the first round
BLOCK_ANCHORS = 2048     # that meet a shard together
CELLS = 1 << 21          # partial scores that are held at once
STEP = 8                 # dimensions that are indexed together
LOWER = 0.85             # each threshold as a share of the one before
LARGEST = 2.0**20        # of a scaled component; sums of products are then exact

FOUND = "anchor_id bigint, place int, found_id bigint, score bigint"


def scaled_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) with whole components; rows with a missing or infinite part are left out."""
    vector = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(
        F.greatest(F.least(x * scale, F.lit(LARGEST)), F.lit(-LARGEST))).cast("double"))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("bigint"), F.xxhash64("label").alias("label"), whole.alias("vector")))


def matrix(lists: pa.Array) -> np.ndarray:
    """A line for each list, with zeros after the end of shorter ones."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    width = -(-int(sizes.max(initial=1)) // STEP) * STEP
    out = np.zeros((len(lists), max(width, STEP)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def build_shards(vectors: DataFrame, n_vectors: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lines = matrix(batch["vector"])
                whole = {"id": batch["vec_id"].to_numpy(), "label": batch["label"].to_numpy(), "vectors": lines.ravel()}
                yield pa.RecordBatch.from_pydict(
                    {"size": [len(lines)]} | {k: pack(v, np.array([0, len(v)])) for k, v in whole.items()})

    parts = max(1, -(-n_vectors // SHARD_VECTORS))
    return vectors.repartition(parts, "vec_id").mapInArrow(build, "size bigint, id binary, label binary, vectors binary")


def remaining_norms(lines: np.ndarray) -> np.ndarray:
    """Line i holds each vector's norm without its first i steps of dimensions."""
    energy = (lines**2).reshape(len(lines), -1, STEP).sum(2)
    after = np.cumsum(energy[:, ::-1], 1)[:, ::-1]
    return np.sqrt(np.append(after, np.zeros((len(lines), 1)), 1)).T


class Shard:
    """Vectors of a shard, indexed by dimension as far as the threshold of the moment needs."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, lines: np.ndarray):
        self.ids, self.labels = ids, labels
        self.order = np.argsort(-(lines**2).sum(0), kind="stable")  # dimensions that decide most come first
        self.lines = lines[:, self.order]
        self.rest = remaining_norms(self.lines)

    def extend(self, sums: np.ndarray, depth: np.ndarray, anchors: np.ndarray, level: float) -> None:
        """Index each vector until the norm of its remaining dimensions is below ``level``."""
        for step in range(len(self.rest) - 1):
            more = np.flatnonzero((depth == step) & (self.rest[step] >= level))
            if len(more):
                part = slice(step * STEP, (step + 1) * STEP)
                sums[:, more] += anchors[:, part] @ self.lines[more, part].T
                depth[more] += 1

    def score(self, anchors: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Exact scores of pairs of an anchor and a vector."""
        size = max(1, (1 << 22) // anchors.shape[1])
        return np.concatenate([np.zeros(0)] + [
            np.einsum("ij,ij->i", anchors[one[i:i + size]], self.lines[other[i:i + size]]) for i in range(0, len(one), size)])

    def fill(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, windows: list[list[dict]], same: bool,
             k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(anchor, place, found ids, scores): the k best rows of each window, by score and then id.

        A window takes scores from ``least`` to ``most``, of rows with the anchor's label or of all others.
        """
        anchors = anchors[:, self.order]
        norms = remaining_norms(anchors)
        sums, depth = np.zeros((len(anchors), len(self.ids))), np.zeros(len(self.ids), int)
        still = np.arange(len(anchors))
        longest = self.rest[0].max(initial=0)
        level = longest
        while len(still):
            level = level * LOWER if level > longest / 16 else -np.inf
            self.extend(sums, depth, anchors[still], level)
            lowest = np.array([min(w["least"] for w in windows[a]) for a in still], float)
            # vectors of norm 0 leave no level, and so everything counts at once
            least = np.maximum(level * norms[0, still] if level > 0 else -np.inf, lowest)
            reach = norms[depth][:, still].T
            reach *= self.rest[depth, np.arange(len(depth))]
            reach += sums
            line, row = np.nonzero(reach >= (least - 1e-9 * (1 + longest * norms[0, still]))[:, None])
            fits = ((self.labels[row] == labels[still[line]]) == same) & (self.ids[row] != ids[still[line]])
            line, row = line[fits], row[fits]
            scores = self.score(anchors, still[line], row)
            fits = scores >= least[line]
            line, row, scores = line[fits], row[fits], scores[fits]
            best = np.lexsort((self.ids[row], -scores, line))
            row, falling = row[best], -scores[best]
            edges = np.searchsorted(line[best], np.arange(len(still) + 1))
            for i, a in enumerate(still):
                mine, left = slice(edges[i], edges[i + 1]), []
                for window in windows[a]:
                    first = edges[i] + np.searchsorted(falling[mine], -window["most"], "left")
                    last = edges[i] + np.searchsorted(falling[mine], -window["least"], "right")
                    if last - first >= k or least[i] <= window["least"]:
                        found = slice(first, min(last, first + k))
                        yield ids[a], window["place"], self.ids[row[found]], -falling[found]
                    else:
                        left.append(window)
                windows[a] = left
            open_ = np.array([bool(windows[a]) for a in still])
            still, sums = still[open_], sums[open_]


def search_shards(shards: DataFrame, asked: DataFrame, blocks: int, same: bool, k: int) -> DataFrame:
    """The k best of each shard for (anchor_id, label, vector, windows)."""
    # every block of anchors meets every shard; both are few, and neither is one row for each vector
    meeting = shards.crossJoin(
        asked.groupBy(F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("anchor_id", "label", "vector", "windows")).alias("anchors")).drop("block"))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels = (np.frombuffer(batch[c][i].as_buffer(), np.int64) for c in ("id", "label"))
                lines = np.frombuffer(batch["vectors"][i].as_buffer()).reshape(len(ids), -1)
                anchors = batch["anchors"].slice(i, 1).flatten()
                mine = matrix(anchors.field("vector"))
                width = max(lines.shape[1], mine.shape[1])
                lines, mine = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (lines, mine))
                shard, step = Shard(ids, labels, lines), max(1, CELLS // len(ids))
                for at in range(0, len(mine), step):
                    some = anchors.slice(at, step)
                    found = list(shard.fill(some.field("anchor_id").to_numpy(), some.field("label").to_numpy(),
                                            mine[at:at + step], some.field("windows").to_pylist(), same, k))
                    sizes = [len(f[2]) for f in found]
                    yield pa.RecordBatch.from_pydict({
                        "anchor_id": np.repeat(np.array([f[0] for f in found], np.int64), sizes),
                        "place": np.repeat(np.array([f[1] for f in found], np.int32), sizes),
                        "found_id": np.concatenate([np.zeros(0, np.int64)] + [f[2] for f in found]),
                        "score": np.concatenate([np.zeros(0)] + [f[3] for f in found]).astype(np.int64)})

    return meeting.drop("size", "draw").mapInArrow(answer, FOUND)


def fill_windows(shards: DataFrame, anchors: DataFrame, windows: DataFrame, same: bool, k: int) -> DataFrame:
    """(anchor_id, place, found_id, score, rank): the k best rows of each window (anchor_id, place, least, most)."""
    n_vectors = shards.agg(F.sum("size")).first()[0] or 0
    blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1
    order = Window.partitionBy("anchor_id", "place").orderBy(F.col("score").desc(), "found_id")
    best = shards.sparkSession.createDataFrame([], FOUND + ", rank int")
    done = 0.0
    while done < 1:
        until = min(1.0, max(4 * done, FIRST_VECTORS / max(n_vectors, 1)))
        reached = best.where(F.col("rank") == k).select("anchor_id", "place", F.col("score").alias("reached"))
        asked = (windows.join(reached, ["anchor_id", "place"], "left")
                 .withColumn("least", F.greatest("least", F.col("reached").cast("double")))
                 .groupBy("anchor_id").agg(F.collect_list(F.struct("place", "least", "most")).alias("windows"))
                 .join(anchors, "anchor_id"))
        found = search_shards(shards.where((F.col("draw") >= done) & (F.col("draw") < until)), asked, blocks, same, k)
        best = settle(best.drop("rank").union(found).withColumn("rank", F.row_number().over(order))
                      .where(F.col("rank") <= k))
        done = until
    return best


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, most_percent: int = 100, scale: int = 256) -> DataFrame:
    """The best rows of another label that score between two shares of a positive's score.

    Takes (vec_id, label, embedding); other columns are ignored.  ``is_anchor`` picks the anchors by
    these columns.  Components are multiplied by ``scale`` and rounded down, so that scores (inner
    products) are whole and do not depend on the order of addition; those beyond 2^20 count as 2^20.
    Shorter vectors go on with zeros.  An anchor's positives are its best other rows of the same label.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).  Higher scores
    come first, then smaller ids.  Rows with a null id, label or vector, or with a component that is
    null or not finite, take no part.  Repeated rows each take a place, but rows with an anchor's own
    id are never found for it, and of several anchors with one id one counts.  Anchors without a
    positive or without a fitting negative have no row.
    """
    vectors = scaled_vectors(rows, scale)
    shards = settle(build_shards(vectors, rows.count()).withColumn("draw", F.rand(0)))
    anchors = settle(scaled_vectors(rows.where(is_anchor), scale).groupBy(F.col("vec_id").alias("anchor_id"))
                     .agg(F.min(F.struct("label", "vector")).alias("row")).select("anchor_id", "row.*"))
    whole = anchors.select("anchor_id", F.lit(0).alias("place"), F.lit(float("-inf")).alias("least"),
                           F.lit(float("inf")).alias("most"))
    near = fill_windows(shards, anchors, whole, True, positives).select(
        "anchor_id", F.col("rank").alias("place"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # whole scores n with least * p <= 100 * n <= most * p
    windows = near.select("anchor_id", "place", F.ceil(F.col("positive_score") * least_percent / 100).cast("double").alias("least"),
                          F.floor(F.col("positive_score") * most_percent / 100).cast("double").alias("most"))
    found = fill_windows(shards, anchors, windows.where("least <= most"), False, negatives)
    return found.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
