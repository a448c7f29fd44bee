"""File sources and sinks around the tables: JSON arrays, CSV datasets, batch files, evolving schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def json_array_to_lines(spark: SparkSession, source: str, target: str, schema: str | None = None) -> DataFrame:
    """Rewrite JSON files holding an array (or a single object) as line-delimited JSON.

    Files are parsed in parallel (one document per file, ``multiLine``); the
    target gets one record per line.  Returns the record count per source file.
    """
    reader = spark.read.option("multiLine", "true")
    if schema:
        reader = reader.schema(schema)
    records = reader.json(source).withColumn("_file", F.input_file_name())
    records.drop("_file").write.mode("overwrite").json(target)
    return records.groupBy(F.col("_file").alias("file")).agg(F.count(F.lit(1)).alias("records"))


def read_csv_dataset(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A directory of CSV files with a header row; an explicit schema avoids an inference pass."""
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_table_or_fallback(spark: SparkSession, name: str, fallback: str) -> DataFrame:
    """The catalog table ``name`` when it exists, else the ``fallback`` table."""
    return spark.table(name if spark.catalog.tableExists(name) else fallback)


def write_json_batches(df: DataFrame, path: str, records_per_file: int = 1000) -> None:
    """Line-delimited JSON files of at most ``records_per_file`` records each."""
    df.write.mode("append").option("maxRecordsPerFile", records_per_file).json(path)


def overwrite_evolving(df: DataFrame, path: str) -> None:
    """Replace a Parquet table whose columns may grow between runs."""
    df.write.mode("overwrite").parquet(path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table written with different column sets over time (union of the schemas)."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """Union by column name; a column missing from a source becomes NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_or_none(spark, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
