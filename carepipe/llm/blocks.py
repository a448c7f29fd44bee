"""Shuffle numpy columns in blocks.

An operator that compares millions of short keys does not make a row of each.  A
task deals its entries into slots by key and writes one row for each slot, with the
entries' columns as packed bytes; one later task then has all entries of a slot.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carepipe.llm.texts import release_memory
from carepipe.session import checkpoint_dir

NO_ID = np.iinfo(np.int64).min  # stands for a null id, and so comes first


def slot_count(spark: SparkSession) -> int:
    """A few slots for each shuffle partition, which users set by the size of their data."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def settle(frame: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and go on from there."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Add ``own_id``, the row's ``doc_id`` if all are different, else a number of its own in the order of ids.

    A null id comes first, and rows with one id follow in random order.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("own_id", F.col("doc_id"))
    order = docs.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    return settle(order.withColumn("own_id", F.monotonically_increasing_id()))


def pack(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for each stretch between two ``ends``."""
    places = (ends * values.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1,
                                 [None, pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(values))])


def deal(slot: np.ndarray, **columns: np.ndarray) -> dict:
    """A row for each slot that occurs, with the packed columns of its entries."""
    order = np.argsort(slot, kind="stable")
    found, first = np.unique(slot[order], return_index=True)
    ends = np.append(first, len(order))
    return {"slot": pa.array(found.astype(np.int32))} | {k: pack(v[order], ends) for k, v in columns.items()}


def both(one: dict, other: dict) -> dict:
    """Rows of two dealings with different columns."""
    def column(rows: dict, name: str) -> pa.Array:
        return rows[name] if name in rows else pa.nulls(len(rows["slot"]), pa.binary())

    return {k: pa.concat_arrays([column(one, k), column(other, k)]) for k in {**one, **other}}


def unpack(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in table[column].to_pylist() if x), kind)


def per_slot(rows: DataFrame, make: Callable[[pa.Table], dict], schema: str) -> DataFrame:
    """Rows that ``make`` returns, as columns by name, for all entries of a slot."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def made(table: pa.Table) -> pa.Table:
        columns = make(table)
        release_memory()
        return pa.Table.from_arrays([pa.array(columns[f.name], f.type) if isinstance(columns[f.name], np.ndarray)
                                     else columns[f.name].cast(f.type) for f in arrow], schema=arrow)

    return rows.groupBy("slot").applyInArrow(made, schema)


def listed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The distinct keys and a list of values for each."""
    order = np.argsort(keys, kind="stable")
    found, first = np.unique(keys[order], return_index=True)
    ends = np.append(first, len(order)).astype(np.int32)
    return found, pa.ListArray.from_arrays(pa.array(ends), pa.array(values[order]))


def ids(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(int(NO_ID)).to_numpy(zero_copy_only=False)
