"""Whole texts as numpy arrays: the shared first step of the text operators.

A word is a maximal run of characters other than ASCII white space.  Words and
runs of words are compared by 64-bit hashes; equal hashes count as equal words.
Arrow batches are cut into slices of a few megabytes of text, so that a task's
memory follows the slice (or its one longest text), not the batch.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
BATCH_BYTES = 4 << 20  # of rows that Spark passes on together; a longer text is a batch of its own
LONG_WORD = 256  # bytes from which a word is hashed on its own

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
# letters in lower case and digits stay; other ASCII characters part words
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[[i for i in range(128) if not chr(i).isalnum()]] = 32

LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit integers over all output bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_hash(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little")


@dataclass
class Words:
    """Words of consecutive rows; row i has words bounds[i] to bounds[i + 1]."""

    data: np.ndarray     # UTF-8 bytes of all rows
    offsets: np.ndarray  # row i has bytes offsets[i] to offsets[i + 1]
    first: np.ndarray    # first byte of each word
    last: np.ndarray     # byte after each word
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        size = self.last - self.first
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        pieces = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        out = mix(size.astype(np.uint64))
        todo, at = np.flatnonzero(size <= LONG_WORD), 0
        while todo.size:
            left = size[todo] - at
            piece = pieces[self.first[todo] + at] & LOW_BYTES[np.minimum(left, 8)]
            out[todo] = mix(out[todo] ^ piece)
            todo, at = todo[left > 8], at + 8
        for i in np.flatnonzero(size > LONG_WORD):
            out[i] = text_hash(self.data[self.first[i]:self.last[i]].tobytes())
        return out


def find_words(texts: pa.Array, spelling: np.ndarray | None = None) -> Words:
    """Null texts have no words; ``spelling`` replaces each byte before words are told apart."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    data = data if spelling is None else spelling[data]
    inside = ~IS_SPACE[data]
    starts, ends = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    starts[:-1], ends[1:] = inside, inside
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = ends & ~cut  # a word's byte stands before, in the same row
    after = starts & ~cut
    first, last = np.flatnonzero(starts & ~before), np.flatnonzero(ends & ~after)
    return Words(data, offsets, first, last, np.searchsorted(first, offsets))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that start at each word; shorter by size - 1."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out += hashes[i:i + n]
        out *= np.uint64(0xD1342543DE82EF95)
        out ^= out >> np.uint64(31)
    return mix(out)


def run_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Words at which a run of ``size`` words of one row starts."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[:-1] - (ends - counts), counts)


def stretched(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, one stretch after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with at most ``limit`` bytes of text, or one longer text."""
    lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
    start, size = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if i > start and size + n > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < len(lengths):
        yield batch.slice(start)


def release_memory() -> None:
    """Give freed memory back to the system, since an executor's next task may need it elsewhere."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # other C libraries do it by themselves
        trim(0)


def map_texts(docs: DataFrame, make: Callable[[pa.RecordBatch], dict], schema: str,
              text: str = "text", carry: Sequence[str] = (), limit: int = SLICE_BYTES) -> DataFrame:
    """Rows that ``make`` returns, as columns by name, for each slice of ``docs``.

    Columns to ``carry`` are taken over as they are; then ``make`` must return as many
    rows as it gets.
    """
    schema = StructType(StructType.fromDDL(schema).fields + [docs.schema[c] for c in carry])
    arrow = to_arrow_schema(schema)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, text, limit):
                columns = make(piece) | {c: piece[c] for c in carry}
                yield pa.RecordBatch.from_arrays(
                    [columns[f.name].cast(f.type) if isinstance(columns[f.name], pa.Array)
                     else pa.array(columns[f.name], f.type) for f in arrow], schema=arrow)
            release_memory()

    # batches of many long texts would be held by Spark and by Python at once
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs.mapInArrow(mapped, schema)
