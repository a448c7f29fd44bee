"""Term-weight vectors of incident descriptions (Spark ML feature pipeline).

Cleaned text -> tokens -> English stop words removed -> one- and two-word
terms -> top-vocabulary counts -> smoothed inverse document frequency
ln((1 + n) / (1 + df)) + 1 -> unit (L2) length.  Spark's IDF computes
ln((n + 1) / (df + 1)); the extra 1 is applied by an element-wise product.
Fitting (vocabulary, document frequencies) is distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    IDF, CountVectorizer, ElementwiseProduct, NGram, Normalizer, RegexTokenizer, SQLTransformer,
    StopWordsRemover,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepipe.plans.dashboard import latest_incidents
from carepipe.sources.tables import Tables

VOCABULARY_SIZE = 1000
TOP_TERMS = 5


def incident_texts(incidents: DataFrame) -> DataFrame:
    inc = latest_incidents(incidents).where(F.col("description").isNotNull())
    clean = F.trim(F.regexp_replace(F.lower("description"), r"[^a-z0-9]+", " "))
    return inc.select("incident_id", clean.alias("text")).where(F.col("text") != "")


def tfidf_text_features(incidents: DataFrame, vocabulary_size: int = VOCABULARY_SIZE) -> DataFrame:
    docs = incident_texts(incidents)
    counts = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\s+"),
        StopWordsRemover(inputCol="tokens", outputCol="words"),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__"),
        CountVectorizer(inputCol="terms", outputCol="tf", vocabSize=vocabulary_size),
    ]).fit(docs)
    tf = counts.transform(docs)
    idf = IDF(inputCol="tf", outputCol="_idf_weighted").fit(tf)
    smooth = Vectors.dense([w + 1.0 for w in idf.idf.toArray()])
    weighted = ElementwiseProduct(scalingVec=smooth, inputCol="tf", outputCol="_w").transform(tf)
    unit = Normalizer(inputCol="_w", outputCol="tfidf", p=2.0).transform(weighted)
    vocab = counts.stages[-1].vocabulary
    arr = vector_to_array("tfidf")
    pairs = F.arrays_zip(arr.alias("w"), F.array(*[F.lit(t) for t in vocab]).alias("t")) if vocab else F.array()
    top = F.transform(F.slice(F.array_sort(F.filter(pairs, lambda p: p.getField("w") > 0),
                                           lambda a, b: F.when(a.getField("w") > b.getField("w"), -1)
                                           .when(a.getField("w") < b.getField("w"), 1).otherwise(0)),
                              1, TOP_TERMS), lambda p: p.getField("t"))
    return unit.select("incident_id", F.size(F.filter(arr, lambda w: w > 0)).alias("terms_used"),
                       top.alias("top_terms"), "tfidf")


def run_tfidf_text_features(spark, tables_dir):
    return tfidf_text_features(Tables(spark, tables_dir).incident_log)
