"""Count the tokens of documents in flat token files.

Such a file has nothing but token ids, with a separator after each document.  Files are read in blocks
by many tasks, and each searches its blocks for separators.  Where a document starts before its block,
running counts over the small table of blocks tell its place and its first token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepipe.llm.blocks import settle

BLOCK = 1 << 22  # tokens of a block

FOUND = "file string, block bigint, n_tokens bigint, n_ends bigint, last_end bigint, ends binary"
SCHEMA = "file string, place bigint, first_token bigint, n_tokens bigint"


def read_blocks(blocks: DataFrame, separator: int, kind: str, block: int) -> DataFrame:
    """The separators of each block (file, block, n_tokens), as places in the file."""
    size = np.dtype(kind).itemsize

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, number, count in zip(*(batch[c].to_pylist() for c in ("file", "block", "n_tokens"))):
                system, path = fs.FileSystem.from_uri(name)
                with system.open_input_file(path) as file:
                    tokens = np.frombuffer(file.read_at(count * size, number * block * size), kind)
                ends = np.flatnonzero(tokens == separator) + number * block
                yield pa.RecordBatch.from_pydict({
                    "file": [name], "block": [number], "n_tokens": [count], "n_ends": [len(ends)],
                    "last_end": pa.array([int(ends[-1]) if len(ends) else None], pa.int64()), "ends": [ends.tobytes()]})

    return blocks.mapInArrow(find, FOUND)


def list_documents(found: DataFrame, block: int) -> DataFrame:
    """A row for each document that ends in a block, given the separators before it."""
    def stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.frombuffer(row["ends"], np.int64)
                until = row["block"] * block + row["n_tokens"]
                last = ends[-1] if len(ends) else row["end_before"]
                if row["is_last"] and last != until - 1:
                    ends = np.append(ends, until)  # no separator after the last document
                first = np.append(row["end_before"], ends)[:-1] + 1
                yield pa.RecordBatch.from_pydict({
                    "file": pa.array([row["file"]] * len(ends), pa.string()), "place": np.arange(len(ends)) + row["ends_before"],
                    "first_token": first, "n_tokens": ends - first})

    return found.mapInArrow(stitch, SCHEMA)


def count_file_tokens(spark: SparkSession, folder: str, separator: int, kind: str = "<u2", block: int = BLOCK) -> DataFrame:
    """One row for each document in the token files of a folder, with its place in its file.

    ``kind`` is the numpy type of an id.  Tokens after the last separator are a document
    too; an empty file has none, and two separators in a row enclose an empty one.  Bytes
    that do not make up a whole id at the end of a file are ignored.  Files may have any
    size; each task holds one block of ``block`` tokens.
    """
    sizes = spark.read.format("binaryFile").load(folder).select(
        F.col("path").alias("file"), F.floor(F.col("length") / np.dtype(kind).itemsize).alias("tokens")).where("tokens > 0")
    blocks = (sizes.select("file", "tokens", F.explode(F.expr(f"sequence(0, (tokens - 1) div {block})")).alias("block"))
              .select("file", F.col("block").cast("bigint"), F.least(F.lit(block), F.expr(f"tokens - block * {block}")).cast("bigint").alias("n_tokens")))
    found = settle(read_blocks(blocks.repartition("file", "block"), separator, kind, block))
    # one row per block
    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    known = (found.drop("ends").withColumn("ends_before", F.coalesce(F.sum("n_ends").over(before), F.lit(0)))
             .withColumn("end_before", F.coalesce(F.max("last_end").over(before), F.lit(-1)))
             .withColumn("is_last", F.lead("block").over(order).isNull()).select("file", "block", "ends_before", "end_before", "is_last"))
    return list_documents(found.join(known, ["file", "block"]), block)
