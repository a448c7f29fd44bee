"""Personal identifiers in texts: formats first, then what stands in the same contexts.

E-mail and IP addresses, card numbers and phone numbers with a country code have formats that tell
them apart.  Others do not: "555-0199" may be a phone number or a part number.  These are found by
bootstrapping.  The identifiers found by format are seeds.  The two words before a seed are a cue of
its kind ("call me", "card number").  A cue is as sure as the share of its followers, in the whole
corpus, that are known identifiers of the kind; an unknown number or address is as sure as the cues
that it follows.  Sure ones become known and find further cues, until nothing is added.

Cues and identifiers form a graph in two tables that Spark joins and groups in each round.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepipe.llm.blocks import settle
from carepipe.llm.texts import PLAIN, find_words, map_texts, run_starts, runs
from carepipe.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*")
# a match of these ends with its last digit, so none starts within a row of digits
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9]){5,}")  # that may be an identifier
LONGEST_NUMBER = 40

FILTER_BITS = 1 << 20  # of the filter for cues that are counted
SALTS = 16             # tasks that share the rows of a frequent cue or identifier

FOUND = "found array<struct<kind string, start bigint, stop bigint, instance string, cue bigint, words string>>"


def find_addresses(text: str) -> Iterator[tuple[int, int, bool]]:
    """Start and end of each name@domain, and whether the domain has a dot; time grows with the length only."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end(), domain[1] is not None
        free = domain.end() if domain and domain[1] else at + 1
        at = text.find("@", free)


def is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in text.split("."))


def is_card(text: str) -> bool:
    """16 to 19 digits with a right Luhn check digit."""
    digits = [int(c) for c in text if c.isdigit()]
    twice = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(twice)) % 10 == 0


def is_phone(text: str) -> bool:
    return 8 <= sum(c.isdigit() for c in text) <= 15


def find_formats(text: str) -> list[tuple[str | None, int, int]]:
    """(kind, start, end) of all identifiers with a clear format, then others without a kind."""
    addresses = list(find_addresses(text))
    known = [("email", start, stop) for start, stop, full in addresses if full]
    for kind, pattern, check in (("ip", IP, is_ip), ("card", CARD, is_card), ("phone", PHONE, is_phone)):
        known += [(kind, *m.span()) for m in pattern.finditer(text) if check(m[0])]
    taken = sorted((start, stop) for _, start, stop in known)
    ends = np.maximum.accumulate([0] + [stop for _, stop in taken])

    def free(start: int, stop: int) -> bool:
        return ends[bisect_left(taken, (stop, 0))] <= start

    others = [(start, stop) for start, stop, full in addresses if not full]
    others += [m.span() for m in NUMBER.finditer(text) if len(m[0]) <= LONGEST_NUMBER]
    return known + [(None, start, stop) for start, stop in others if free(start, stop)]


def find_in_batch(batch: pa.RecordBatch) -> dict:
    """The identifiers of each text, with the two words before each as its cue."""
    texts = batch["text"].to_pylist()
    found = [find_formats(text) if text else [] for text in texts]
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    some = np.unique(rows)
    words = find_words(batch["text"].take(pa.array(some)), PLAIN)
    pairs = runs(words.hashes(), 2).view(np.int64)
    characters = np.flatnonzero((words.data & 0xC0) != 0x80)
    entries = [entry for f in found for entry in f]
    line = np.searchsorted(some, rows)
    place = np.searchsorted(characters, words.offsets[line]) + np.array([e[1] for e in entries], int)
    before = np.searchsorted(words.last, characters[place], "right") - 2  # the first of the two words
    inside = before >= words.bounds[line]
    columns = {
        "kind": [e[0] for e in entries], "start": [e[1] for e in entries], "stop": [e[2] for e in entries],
        "instance": [texts[row][e[1]:e[2]] for row, e in zip(rows, entries)],
        "cue": [int(pairs[w]) if ok else None for w, ok in zip(before, inside)],
        "words": [b" ".join(words.data[words.first[i]:words.last[i]].tobytes() for i in (w, w + 1)).decode() if ok else None
                  for w, ok in zip(before, inside)]}
    types = {"kind": pa.string(), "start": pa.int64(), "stop": pa.int64(), "instance": pa.string(), "cue": pa.int64(),
             "words": pa.string()}
    edges = np.append(0, np.cumsum([len(f) for f in found])).astype(np.int32)
    structs = pa.StructArray.from_arrays([pa.array(columns[c], t) for c, t in types.items()], list(types))
    return {"found": pa.ListArray.from_arrays(pa.array(edges), structs)}


def count_cues(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(cue, followers): how often each wanted pair of words occurs in all texts."""
    bits = np.zeros(FILTER_BITS, bool)
    bits[[row[0] for row in wanted.select(F.pmod("cue", F.lit(FILTER_BITS))).distinct().collect()]] = True

    def count(batch: pa.RecordBatch) -> dict:
        words = find_words(batch["text"], PLAIN)
        pairs = runs(words.hashes(), 2)[run_starts(words.bounds, 2)].view(np.int64)
        cue, n = np.unique(pairs[bits[pairs % FILTER_BITS]], return_counts=True)
        return {"cue": cue, "n": n}

    counted = map_texts(docs.select("text"), count, "cue bigint, n bigint").groupBy("cue").agg(F.sum("n").alias("followers"))
    return counted.join(wanted, "cue", "left_semi")


def look_up(rows: DataFrame, table: DataFrame, key: str, spread: str) -> DataFrame:
    """Join the rows to a table with few keys; the rows of a frequent key are spread by another column."""
    salted = table.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (rows.withColumn("salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
            .join(salted, [key, "salt"]).drop("salt"))


def learn_instances(docs: DataFrame, found: DataFrame, support: int, confidence: float, rounds: int) -> tuple[DataFrame, DataFrame]:
    """The learned (instance, kind, score) and the cues (cue, kind, words, score) that they were learned from."""
    edges = settle(found.select(F.explode("found").alias("e")).where("e.cue is not null").select("e.*")
                   .groupBy("cue", "instance").agg(F.min("kind").alias("kind"), F.min("words").alias("words"),
                                                   F.count("*").alias("times")))
    # a cue with fewer identifiers of any kind can never be sure
    cues = edges.groupBy("cue").agg(F.count("*").alias("instances"), F.sum("times").alias("times")).where(F.col("instances") >= support)
    spark = docs.sparkSession
    learned = spark.createDataFrame([], "instance string, kind string, score double")
    sure = spark.createDataFrame([], "cue bigint, kind string, words string, score double")
    if cues.isEmpty():
        return learned, sure
    # copies of a text repeat its identifiers, so these count once; other followers of a cue count as they occur
    totals = settle(cues.join(count_cues(docs, cues), "cue").select(
        "cue", (F.col("followers") - F.col("times") + F.col("instances")).alias("followers")))
    edges = settle(look_up(edges.drop("times"), totals, "cue", "instance"))
    seeds = edges.where("kind is not null").withColumn("score", F.lit(1.0))
    others = edges.where("kind is null").drop("kind")
    n_learned = 0
    for _ in range(rounds):
        known = seeds.unionByName(look_up(others, learned, "instance", "cue")) if n_learned else seeds
        sure = (known.groupBy("cue", "kind")
                .agg(F.min("words").alias("words"), F.count("*").alias("n"), (F.sum("score") / F.max("followers")).alias("score"))
                .where((F.col("n") >= support) & (F.col("score") >= confidence)).drop("n"))
        fits = F.col("instance").contains("@") == (F.col("kind") == "email")
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("score"), F.lit(1e-9)))))
        learned = settle(look_up(others.drop("words"), sure.drop("words"), "cue", "instance").where(fits)
                         .groupBy("instance", "kind").agg((1 - doubt).alias("score"))
                         .groupBy("instance").agg(F.max(F.struct("score", "kind")).alias("best"))
                         .select("instance", "best.kind", "best.score"))
        n_before, n_learned = n_learned, learned.count()
        if n_learned == n_before:
            break
    return learned, sure


def find_identifiers(docs: DataFrame, support: int = 3, confidence: float = 0.5, rounds: int = 5,
                     carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """(spans) with the columns to ``carry``, for each row of (text).

    ``spans`` lists (kind, start, stop, learned) by place in KINDS and start; places count characters,
    and ``stop`` is the one after the last.  ``learned`` tells identifiers found by their context from
    those found by their format, which are always in the list.

    A cue needs ``support`` different known identifiers of its kind, and these must make up the share
    ``confidence`` of all that follows it.  Null and empty texts have an empty list.  Each row is
    searched on its own, whatever its id, and rows that repeat have equal lists.
    """
    found = settle(map_texts(docs.select(*dict.fromkeys(["text", *carry])), find_in_batch, FOUND, carry=carry)
                   .withColumn("row", F.monotonically_increasing_id()))
    learned, _ = learn_instances(docs, found, support, confidence, rounds)
    by_format = F.transform(F.filter("found", lambda e: e.kind.isNotNull()), lambda e: span(e.kind, e.start, e.stop, False))
    if learned.isEmpty():
        return found.select(*carry, F.array_sort(by_format).alias("spans")).select(*carry, named(F.col("spans")))
    open_ = found.select("row", F.explode("found").alias("e")).where("e.kind is null").select("row", "e.instance", "e.start", "e.stop")
    more = (look_up(open_, learned, "instance", "row")
            .groupBy("row").agg(F.collect_list(span(F.col("kind"), F.col("start"), F.col("stop"), True)).alias("more")))
    every = F.array_sort(F.concat(by_format, F.coalesce("more", F.array().cast(more.schema["more"].dataType))))
    return found.join(more, "row", "left").select(*carry, every.alias("spans")).select(*carry, named(F.col("spans")))


def span(kind: Column, start: Column, stop: Column, learned: bool) -> Column:
    """A span that sorts by kind and start."""
    return F.struct(F.array_position(F.array(*map(F.lit, KINDS)), kind).alias("place"), start.alias("start"),
                    stop.alias("stop"), F.lit(learned).alias("learned"))


def named(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s.place.cast("int")).alias("kind"), s.start.alias("start"),
        s.stop.alias("stop"), s.learned.alias("learned"))).alias("spans")


def list_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers of every document: how many of each format, their digest, and all places."""
    found = find_identifiers(read_table(spark, tables_dir, "documents"))
    by_format = F.filter("spans", lambda s: ~s.learned)

    def number(kind: str) -> Column:
        return F.size(F.filter(by_format, lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.stop.cast("string"))))

    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(by_format), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
