"""From raw documents to training tokens.

Each stage takes all documents that the one before kept.  Between stages the
documents are written as Parquet and read again, so that a lost executor costs no
more than the stage at hand.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepipe.llm import jaccard, language, mixing, pieces, substrings
from carepipe.llm.blocks import settle, with_own_ids
from carepipe.session import checkpoint_dir
from carepipe.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
LEAST_SCORE = 0.3  # of a language, as the mean over a document
MOST_COPIES = 20   # of a document on average, however small its source


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a recognisable language, which becomes their ``lang``."""
    found = language.identify_languages(docs, language.learn_languages(docs), carry=("text", "source", "n_chars"))
    return (found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
            .withColumnRenamed("lang_pred", "lang").select(*COLUMNS))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Ids may be null or stand for several texts, so rows are told apart by a hash of all
    their columns.  A row without id stays only if its group has none with one; of equal
    rows one stays.
    """
    rows = docs.withColumn("row", F.xxhash64(*COLUMNS))
    if not rows.groupBy("row").count().where("count > 1").isEmpty():
        rows = settle(rows.dropDuplicates(["row"]))
    groups = jaccard.join_similar(rows.select(F.col("row").alias("doc_id"), "text"))
    kept = (rows.select("row", "doc_id").join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
            .groupBy("component_id")
            .agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row")).alias("first"))
            .select("first.row"))
    return rows.join(kept, "row", "left_semi").select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier, if a word is left.

    Each row is a document of its own, also where ids repeat or are missing.
    """
    rows = with_own_ids(docs).select(F.col("own_id").alias("doc_id"), "text", F.col("doc_id").alias("id"), "lang", "source")
    return (substrings.remove_repeats(rows, carry=("id", "lang", "source")).where("n_removed < n_words")
            .select(F.col("id").alias("doc_id"), "text", "lang", "source", F.length("text").cast("long").alias("n_chars")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that large sources weigh less, in random order."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs), most=MOST_COPIES).select(*COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with the vocabulary in the folder that TOKENIZER_DIR names."""
    return pieces.encode_texts(docs, pieces.load_codec(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("mixture", mix_sources),
    ("tokens", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's rows stay in the shared checkpoint folder."""
    folder = os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
