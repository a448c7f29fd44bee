"""Score rows with saved binary tree ensembles, and tell what each feature adds to a score.

A row's path through a tree changes the expected value at every split, from that of the root to that of
the leaf.  Each change belongs to the feature of its split, so a row's changes and the roots' values add
up to its score exactly.  Models are read from the folder that Spark ML saves; their size is set by the
number and depth of their trees, not by the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass
class TreeEnsemble:
    """Nodes of all trees; ``left`` is -1 at leaves.  Values add up to a probability or to a boosted margin."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    boosted: bool

    def steps(self, x: np.ndarray) -> np.ndarray:
        """What each feature adds to the sum of values of each row of ``x``; missing values go right."""
        out, rows = np.zeros(x.shape), np.arange(len(x))
        for root in self.roots:
            at, node = rows, np.full(len(x), root)
            while len(at):
                inner = self.left[node] >= 0
                at, node = at[inner], node[inner]
                feature = self.feature[node]
                child = np.where(x[at, feature] <= self.threshold[node], self.left[node], self.right[node])
                out[at, feature] += self.value[child] - self.value[node]
                node = child
        return out

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of each row of ``x``; missing values go right."""
        total, cells, start = np.zeros(len(x)), np.ascontiguousarray(x).ravel(), np.arange(len(x)) * x.shape[1]
        for root in self.roots:
            at, node = np.arange(len(x)), np.full(len(x), root)
            while len(at):
                child = np.where(cells[start[at] + self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
                inner = self.left[node] >= 0
                if not inner.all():
                    total[at[~inner]] += self.value[node[~inner]]
                    at, child = at[inner], child[inner]
                node = child
        return probability(total) if self.boosted else total

    def explain(self, x: np.ndarray) -> tuple[float, np.ndarray]:
        """The probability without any feature, and what each feature adds to each row's probability."""
        steps, start = self.steps(x), self.value[self.roots].sum()
        if not self.boosted:
            return start, steps
        # the change of the probability is shared out like that of the margin
        change = steps.sum(1)
        base, known = probability(start), probability(start + change)
        flat = np.abs(change) < 1e-9
        slope = np.where(flat, 2 * base * (1 - base), (known - base) / np.where(flat, 1.0, change))
        return base, steps * slope[:, None]


def probability(margin):
    """Of the positive class, as boosted trees of Spark ML define it."""
    return 1 / (1 + np.exp(-2 * margin))


def read_ensemble(spark: SparkSession, path: str, boosted: bool) -> TreeEnsemble:
    """The trees of a saved classifier with numeric features and two classes."""
    stats = F.col("nodeData.impurityStats")
    value = F.col("nodeData.prediction") if boosted else F.try_divide(stats[1], stats[0] + stats[1])
    weights = {r[0]: r[-1] for r in spark.read.parquet(f"{path}/treesMetadata").collect()}
    nodes = (spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"), value.alias("value"))
        .orderBy("treeID", "id").toPandas())
    tree = nodes.treeID.to_numpy()
    roots = np.flatnonzero(np.append(True, tree[1:] != tree[:-1]))
    start = np.repeat(roots, np.diff(np.append(roots, len(nodes))))
    weight = np.array([weights[t] if boosted else 1 / len(weights) for t in tree])
    left, right = nodes.leftChild.to_numpy(), nodes.rightChild.to_numpy()
    return TreeEnsemble(roots, nodes.featureIndex.to_numpy(), nodes.threshold.to_numpy(float), np.where(left < 0, -1, left + start),
                        right + start, nodes.value.to_numpy() * weight, boosted)


def matrix(batch: pa.RecordBatch, features: Sequence[str]) -> np.ndarray:
    """One row of numbers for each row of the batch, with NaN where a value is missing."""
    return np.column_stack([batch[f].cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False) for f in features])


def score_rows(rows: DataFrame, ensembles: dict[str, TreeEnsemble], features: Sequence[str]) -> DataFrame:
    """Add the probability of each ensemble under its name, and their mean as ``soft_vote``."""
    schema = StructType(rows.schema.fields + StructType.fromDDL(", ".join(f"`{name}` double" for name in (*ensembles, "soft_vote"))).fields)
    arrow, features = to_arrow_schema(schema), list(features)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [e.score(matrix(batch, features)) for e in ensembles.values()]
            columns = [*batch.columns, *map(pa.array, found), pa.array(sum(found) / len(found))]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return rows.mapInArrow(score, schema)


def replaced_scores(ensembles: Sequence[TreeEnsemble], x: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mean probability of each row of ``x`` with one feature replaced, for each of ``values`` (row, feature, repeat).

    Values between the same two thresholds of a feature give the same score, which is computed once.
    """
    out, repeats = np.empty(values.shape), values.shape[2]
    for f in range(x.shape[1]):
        limits = np.unique(np.concatenate([e.threshold[(e.left >= 0) & (e.feature == f)] for e in ensembles]))
        given = values[:, f].ravel()
        place = np.arange(len(given)) // repeats * (len(limits) + 1) + np.searchsorted(limits, given)
        _, first, back = np.unique(place, return_index=True, return_inverse=True)
        copies = x[first // repeats]
        copies[:, f] = given[first]
        out[:, f] = (sum(e.score(copies) for e in ensembles) / len(ensembles))[back].reshape(-1, repeats)
    return out


def score_replaced(rows: DataFrame, ensembles: dict[str, TreeEnsemble], features: Sequence[str], values: str, keep: str) -> DataFrame:
    """(``keep``, scores): the mean probability of each row as it is, then with one feature replaced at a time.

    The array ``values`` has the same number of replacements for each feature, in the order of ``features``.
    """
    schema = StructType([rows.schema[keep], *StructType.fromDDL("scores array<double>").fields])
    arrow, features, models = to_arrow_schema(schema), list(features), list(ensembles.values())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch, features)
            given = batch[values].flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
            replaced = replaced_scores(models, x, given.reshape(len(x), len(features), -1)).reshape(len(x), -1)
            found = np.column_stack([sum(m.score(x) for m in models) / len(models), replaced])
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1])
            columns = [batch[keep], pa.ListArray.from_arrays(ends, pa.array(found.ravel()))]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return rows.mapInArrow(score, schema)


def explain_scores(rows: DataFrame, ensembles: dict[str, TreeEnsemble], features: Sequence[str]) -> DataFrame:
    """Add the probability of each ensemble under its name, their mean as ``soft_vote``, and its parts.

    ``base_score`` is the mean score when no feature is known; ``added`` has one number for each feature.
    """
    schema = StructType(rows.schema.fields + StructType.fromDDL(
        ", ".join(f"`{name}` double" for name in (*ensembles, "soft_vote", "base_score")) + ", added array<double>").fields)
    arrow, features = to_arrow_schema(schema), list(features)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch, features)
            found = [e.explain(x) for e in ensembles.values()]
            scores = [base + added.sum(1) for base, added in found]
            base, added = (sum(part) / len(found) for part in zip(*found))
            ends = np.arange(len(x) + 1, dtype=np.int32) * len(features)
            columns = [*batch.columns, *map(pa.array, scores), pa.array(base + added.sum(1)), pa.array(np.full(len(x), base)),
                       pa.ListArray.from_arrays(pa.array(ends), pa.array(added.ravel()))]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return rows.mapInArrow(score, schema)
