"""Language identification with a bidirectional gated recurrent network over bytes.

Two recurrent passes read a window of bytes from either end; together they give
every position a probability for each language, and a document takes the mean
over its positions.  The network is trained here, by backpropagation through
time, on a bounded sample of labelled windows; every byte of every text is read
when languages are predicted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepipe.llm.texts import find_words, map_texts
from carepipe.sources.tables import read_table

UNDETERMINED = "und"
WINDOW = 64    # bytes read together
HIDDEN = 12    # state size of each direction
BATCH = 2048   # windows that a task reads side by side

SCHEMA = "doc_id bigint, lang_pred string, score double, mixed_share double"


def sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


@dataclass
class Direction:
    """One recurrent pass; the first axis of table and state is the gate: keep, reset, candidate."""

    table: np.ndarray   # (gate, byte, unit): input of the gates
    state: np.ndarray   # (gate, unit, unit): weight of the previous state
    out: np.ndarray     # (language, unit): scores

    def run(self, steps: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Scores (language, step, window) for bytes (step, window)."""
        h = np.zeros((steps.shape[1], self.state.shape[1]), np.float32)
        scores = np.empty((len(self.out), *steps.shape), np.float32)
        for t, byte in enumerate(steps):
            x, s = np.take(self.table, byte, axis=1), h @ self.state
            keep, reset = sigmoid(x[:2] + s[:2])
            candidate = np.tanh(x[2] + reset * s[2])
            if tape is not None:
                tape.append((h, keep, reset, candidate, s[2]))
            h = candidate + keep * (h - candidate)
            scores[:, t] = self.out @ h.T
        return scores

    def gradients(self, steps: np.ndarray, tape: list, wrong: np.ndarray) -> list[np.ndarray]:
        """Of table, state and out, given the gradient of the scores."""
        d_state, d_out = np.zeros_like(self.state), np.zeros_like(self.out)
        inputs = np.empty((3, *steps.shape, self.state.shape[1]), np.float32)
        dh = np.zeros_like(tape[0][0])
        for t in range(len(steps) - 1, -1, -1):
            h, keep, reset, candidate, recalled = tape[t]
            d_out += wrong[:, t] @ (candidate + keep * (h - candidate))
            dh = dh + wrong[:, t].T @ self.out
            d_candidate = dh * (1 - keep) * (1 - candidate ** 2)
            slopes = np.stack([dh * (h - candidate) * keep * (1 - keep),
                               d_candidate * recalled * reset * (1 - reset), d_candidate])
            inputs[:, t] = slopes
            slopes[2] *= reset
            d_state += h.T @ slopes
            dh = dh * keep + (slopes @ self.state.transpose(0, 2, 1)).sum(0)
        hot = (np.arange(256)[:, None] == steps.reshape(-1)).astype(np.float32)
        return [hot @ inputs.reshape(3, -1, inputs.shape[-1]), d_state, d_out]


@dataclass
class LanguageNetwork:
    languages: list[str]
    forward: Direction | None = None
    backward: Direction | None = None
    bias: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))

    def probabilities(self, windows: np.ndarray, tapes: tuple = (None, None)) -> np.ndarray:
        """(language, position, window) for bytes (window, position)."""
        steps = np.ascontiguousarray(windows.T)
        scores = self.forward.run(steps, tapes[0])
        scores += self.backward.run(steps[::-1], tapes[1])[:, ::-1]
        scores += self.bias[:, None, None]
        scores -= scores.max(0)
        np.exp(scores, out=scores)
        scores /= scores.sum(0)
        return scores


def train_network(windows: np.ndarray, labels: list[str], steps: int = 350, batch: int = 128,
                  rate: float = 0.01, seed: int = 7) -> LanguageNetwork:
    """Fit by backpropagation through time with adaptive moments; classes weigh alike."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageNetwork([])
    rng = np.random.default_rng(seed)
    n = len(languages)

    def direction() -> Direction:
        return Direction(rng.normal(0, 0.3, (3, 256, HIDDEN)).astype(np.float32),
                         rng.normal(0, HIDDEN ** -0.5, (3, HIDDEN, HIDDEN)).astype(np.float32),
                         rng.normal(0, 0.1, (n, HIDDEN)).astype(np.float32))

    net = LanguageNetwork(languages, direction(), direction(), np.zeros(n, np.float32))
    target = np.searchsorted(languages, labels)
    weight = 1 / np.bincount(target)[target]
    weights = [net.forward.table, net.forward.state, net.forward.out,
               net.backward.table, net.backward.state, net.backward.out, net.bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        picked = rng.choice(len(target), batch, p=weight / weight.sum())
        tapes: tuple[list, list] = ([], [])
        wrong = net.probabilities(windows[picked], tapes)
        wrong[target[picked], :, np.arange(batch)] -= 1
        wrong /= WINDOW * batch
        bytes_read = np.ascontiguousarray(windows[picked].T)
        slopes = [*net.forward.gradients(bytes_read, tapes[0], wrong),
                  *net.backward.gradients(bytes_read[::-1], tapes[1], wrong[:, ::-1]), wrong.sum((1, 2))]
        for w, g, (mean, square) in zip(weights, slopes, moments):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step)) \
                / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return net


def learn_languages(labelled: DataFrame, texts_per_language: int = 400,
                    windows_per_text: int = 4) -> LanguageNetwork:
    """Train on (text, lang) rows that have both.

    Each language gives at most ``texts_per_language`` texts, chosen by hash, and
    each text windows at ``windows_per_text`` evenly spread places, so that the
    sample on the driver is bounded by the number of languages.
    """
    texts = (labelled.select("text", "lang").where("text is not null and lang is not null and length(text) > 0")
             .withColumn("chance", F.xxhash64("text")))
    # hashes are ranked first, since one language may hold most of the corpus
    order = Window.partitionBy("lang").orderBy("chance")
    chosen = (texts.select("lang", "chance").distinct().withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= texts_per_language).drop("place"))
    place = "cast(i * length(text) / {} as int) + 1".format(windows_per_text)
    rows = (texts.join(F.broadcast(chosen), ["lang", "chance"], "left_semi").dropDuplicates(["lang", "chance"])
            .select("lang", F.expr(f"transform(sequence(0, {windows_per_text - 1}), "
                                   f"i -> encode(substring(text, {place}, {WINDOW}), 'UTF-8'))").alias("parts"))
            .collect())
    sample = sorted((r.lang, bytes(part[:WINDOW]).ljust(WINDOW)) for r in rows for part in r.parts)
    windows = np.frombuffer(b"".join(x for _, x in sample), np.uint8).reshape(-1, WINDOW)
    return train_network(windows, [x for x, _ in sample])


def window_places(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte and already read positions of the windows that cover each row.

    The last window of a row ends with it and overlaps the one before.
    """
    size = np.diff(offsets)
    count = -(-size // WINDOW)
    row = np.repeat(np.arange(len(size)), count)
    at = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    start = np.maximum(np.minimum(at, size[row] - WINDOW), 0)
    return row, offsets[:-1][row] + start, at - start


def identify_languages(docs: DataFrame, net: LanguageNetwork, carry: Sequence[str] = ()) -> DataFrame:
    """Predict the language of every text of (doc_id, text); of other columns only those to ``carry`` stay.

    Returns one row per row of ``docs`` with the language, its mean probability over
    all bytes and the share of bytes that look like another language.  Texts that
    are null or without a letter, and all texts if the network knows no language,
    are undetermined with score 0.
    """
    def predict(batch: pa.RecordBatch) -> dict:
        words = find_words(batch["text"])
        data = np.concatenate([words.data, np.full(WINDOW, 32, np.uint8)])
        row, start, skip = window_places(words.offsets)
        stop = np.minimum(words.offsets[1:][row] - start, WINDOW)
        n, known = batch.num_rows, len(net.languages)
        total, votes = np.zeros((n, known)), np.zeros((n, known))
        position = np.arange(WINDOW)[:, None]
        for i in range(0, len(row) if known else 0, BATCH):
            part = slice(i, i + BATCH)
            seen = (position >= skip[part]) & (position < stop[part])
            read = np.where(position.T < stop[part, None], data[start[part, None] + position.T], 32)
            chance = net.probabilities(read)
            label = chance.argmax(0)
            for k in range(known):
                total[:, k] += np.bincount(row[part], (chance[k] * seen).sum(0), n)
                votes[:, k] += np.bincount(row[part], ((label == k) & seen).sum(0), n)
        size = np.maximum(np.diff(words.offsets), 1)
        has = batch["has_letter"].to_numpy(zero_copy_only=False) & (known > 0)
        best = total.argmax(1) if known else np.zeros(n, int)
        pick = (np.arange(n), best)
        names = np.array([*net.languages, UNDETERMINED], object)
        return {"doc_id": batch["doc_id"], "lang_pred": names[np.where(has, best, known)],
                "score": np.where(has, np.minimum(total[pick] / size, 1), 0.0) if known else np.zeros(n),
                "mixed_share": np.where(has, 1 - votes[pick] / size, 0.0) if known else np.zeros(n)}

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return map_texts(docs.select("*", letters).select("doc_id", "text", "has_letter", *set(carry) - {"text"}),
                     predict, SCHEMA, carry=carry)


def in_fold(fold: int = 0, folds: int = 5) -> Column:
    """Whether a document's id puts it into the fold; documents without id are in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def predict_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the folds that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    net = learn_languages(docs.where(~in_fold() & F.col("doc_id").isNotNull()))
    return identify_languages(docs, net).select(
        "doc_id", in_fold().alias("held_out"), "lang_pred", "score", "mixed_share")
