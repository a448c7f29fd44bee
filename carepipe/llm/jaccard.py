"""Join documents whose sets of 5-word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from signatures of parts of the sets.  Sets are put into bands of
size; two similar sets lie in the same or in neighbouring bands and differ in at most
a ninth of their summed sizes.  A band cuts the domain of shingles into pairs of
parts, more pairs than half of the shingles that may differ.  So in one pair at least
a part is the same in both sets, and the hash of each part is a signature.  Sets that
leave too many parts empty for this argument give every shingle as a signature too.

Equal sets are one class from the start.  The classes with a common signature are
first compared with one of them; what stays unlinked is then compared in full, with
parity sketches that bound the difference from below, and checked on the texts.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepipe.llm.blocks import NO_ID, deal, per_slot, settle, unpack
from carepipe.llm.components import connected_components
from carepipe.llm.texts import find_words, map_texts, mix, run_starts, runs, text_hash
from carepipe.sources.tables import read_table

SHINGLE = 5
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BROADCAST_IDS = 500_000   # with more texts to compare, they are found by a shuffle
BLOCK = 2048              # classes compared side by side
SKETCH_BITS = 4           # for each shingle
FIRST_GROUPS = 8          # of a class, to tell which of its pairs another group has
NO_GROUP = np.iinfo(np.int64).max


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles, with A to Z in lower case.

    A text with fewer words than a shingle has all of them as its one shingle.
    """
    words = find_words(texts, LOWER)
    hashes = words.hashes()
    grams = runs(hashes, SHINGLE)
    sets = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= SHINGLE:
            s = np.sort(grams[a:b - SHINGLE + 1])
            sets.append(s[np.append(True, s[1:] != s[:-1])])
        else:
            sets.append(np.array([text_hash(hashes[a:b].tobytes())] if b > a else [], np.uint64))
    return sets


def alike(one: np.ndarray, other: np.ndarray) -> bool:
    both = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * both >= 80 * (len(one) + len(other) - both)


def set_kind(shingles: np.ndarray) -> int:
    """A signed fingerprint of the whole set."""
    return text_hash(shingles.tobytes()) - (1 << 63)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Bits that each shingle flips one of.

    The bits in which two sketches differ are at most as many as the shingles; with
    several bits for each shingle they are nearly as many.
    """
    size = max(256, SKETCH_BITS << (len(shingles) - 1).bit_length())
    return np.packbits(np.bincount(shingles & np.uint64(size - 1), minlength=size) & 1 > 0).tobytes()


@cache
def band_tops(most: int) -> np.ndarray:
    """The largest size of each band; sizes of a band are similar enough to link."""
    tops = [1]
    while tops[-1] < most:
        tops.append((tops[-1] + 1) * 5 // 4)
    return np.array(tops)


def signatures(shingles: np.ndarray) -> np.ndarray:
    n = len(shingles)
    tops = band_tops(2 << n.bit_length())
    own = int(np.searchsorted(tops, n))
    found = []
    for band in (own, own + 1):
        partner = min(n * 5 // 4, int(tops[band]))
        if band > own and partner <= tops[own]:
            continue
        pairs = int(tops[band] * 1.25 / 9) + 2
        part = (shingles >> np.uint64(32)) * np.uint64(2 * pairs) >> np.uint64(32)
        at = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        filled = part[at]
        salt = mix(np.array([band + 1], np.uint64))
        found.append(mix(np.add.reduceat(mix(shingles), at) ^ mix(filled + salt)))
        full = np.count_nonzero((filled[1:] == filled[:-1] + np.uint64(1)) & (filled[1:] & np.uint64(1) == 1))
        if 2 * full <= (n + partner) // 9:
            found.append(mix(shingles ^ salt))
    return np.concatenate(found)


def describe_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, kind, sketch) of every text; kind is null for an empty set."""
    def describe(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"])
        return {"doc_id": batch["doc_id"], "n_shingles": np.array([len(s) for s in sets]),
                "kind": pa.array([set_kind(s) if len(s) else None for s in sets], pa.int64()),
                "sketch": pa.array([parity_sketch(s) if len(s) else None for s in sets], pa.binary())}

    return map_texts(docs, describe, "doc_id bigint, n_shingles bigint, kind bigint, sketch binary")


def shared_signatures(docs: DataFrame, slots: int) -> DataFrame:
    """Classes with a common signature.

    Rows without group are pairs of the first class and another; rows with one are the
    members ``a`` of a group of three and more.
    """
    def sign(batch: pa.RecordBatch) -> dict:
        kinds = {set_kind(s): s for s in shingle_sets(batch["text"]) if len(s)}
        signed = [signatures(s) for s in kinds.values()]
        found = np.concatenate([np.zeros(0, np.uint64), *signed])
        owner = np.repeat(np.array(list(kinds), np.int64), [len(s) for s in signed])
        return deal(found % np.uint64(slots), signature=(found >> np.uint64(32)).astype(np.uint32), kind=owner)

    def match(table: pa.Table) -> dict:
        found, kind = unpack(table, "signature", np.uint32), unpack(table, "kind", np.int64)
        order = np.lexsort((kind, found))
        found, kind = found[order], kind[order]
        new = np.append(True, (found[1:] != found[:-1]) | (kind[1:] != kind[:-1]))[:len(found)]
        found, kind = found[new], kind[new]
        at = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
        size = np.diff(np.append(at, len(found)))
        first = np.repeat(kind[at], size)
        other = np.ones(len(kind), bool)
        other[at] = False
        pairs = np.unique(np.stack([first[other], kind[other]], 1), axis=0)
        content = np.add.reduceat(mix(kind.view(np.uint64)), at) if len(at) else found
        _, one = np.unique(content, return_index=True)
        chosen = np.zeros(len(at), bool)
        chosen[one] = True
        member = np.repeat(chosen & (size > 2), size)
        group = np.repeat(content, size)[member].view(np.int64)
        none = pa.nulls(len(pairs), pa.int64())
        return {"group": pa.concat_arrays([none, pa.array(group, pa.int64())]),
                "a": np.concatenate([pairs[:, 0], kind[member]]),
                "b": pa.concat_arrays([pa.array(pairs[:, 1], pa.int64()), pa.nulls(len(group), pa.int64())])}

    dealt = map_texts(docs, sign, "slot int, signature binary, kind binary")
    return per_slot(dealt, match, "group bigint, a bigint, b bigint")


def sketch_distance(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Bits in which a sketch differs from rows of sketches, at the smaller of both sizes."""
    size = min(len(one), others.shape[1])
    one = np.bitwise_xor.reduce(one.reshape(-1, size), axis=0)
    if others.shape[1] > size:
        others = np.bitwise_xor.reduce(others.reshape(len(others), -1, size), axis=1)
    return np.bitwise_count((others ^ one).view(np.uint64)).sum(1, dtype=np.int64)


def near_by_sketch(pairs: DataFrame) -> DataFrame:
    """Those of (a_size, a_sketch, b_size, b_sketch, ...) that may be similar, without the sketches."""
    kept = [c for c in pairs.columns if not c.endswith("_sketch")]

    def near(batches):
        for batch in batches:
            flags = []
            for n, x, m, y in zip(*(batch[c].to_pylist() for c in ("a_size", "a_sketch", "b_size", "b_sketch"))):
                distance = sketch_distance(np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)[None])
                flags.append(bool(distance[0] <= (n + m) // 9))
            yield batch.select(kept).filter(pa.array(flags, pa.bool_()))

    return pairs.where("5 * least(a_size, b_size) >= 4 * greatest(a_size, b_size)").mapInArrow(
        near, pairs.select(kept).schema)


def check_pairs(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose texts are similar."""
    for side in "ab":
        pairs = pairs.join(classes.select(
            F.col("kind").alias(side), F.col("first_doc").alias(f"{side}_doc"),
            F.col("n_shingles").alias(f"{side}_size"), F.col("sketch").alias(f"{side}_sketch")), side)
    near = settle(near_by_sketch(pairs).select("a", "b", "a_doc", "b_doc"))
    wanted = near.select(F.explode(F.array("a_doc", "b_doc")).alias("doc_id")).distinct()
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, "doc_id", "left_semi")
    for side in "ba":
        near = near.join(texts.select(F.col("doc_id").alias(f"{side}_doc"), F.col("text").alias(f"{side}_text")),
                         f"{side}_doc")

    def check(batch: pa.RecordBatch) -> dict:
        flags = [set_kind(x) == a and set_kind(y) == b and alike(x, y) for a, b, x, y in zip(
            batch["a"].to_pylist(), batch["b"].to_pylist(),
            shingle_sets(batch["a_text"]), shingle_sets(batch["b_text"]))]
        return {c: batch[c].filter(pa.array(flags, pa.bool_())) for c in "ab"}

    return map_texts(near.select("a", "b", "a_text", "b_text"), check, "a bigint, b bigint", "a_text")


def unlinked_pairs(members: DataFrame, linked: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes in a common group, not yet connected, that may be similar.

    A large group is compared block by block.  Classes may share many groups; their
    pair comes from the first of these, if it is among the first groups of both, and
    else from all.
    """
    placed = members.join(linked.select(F.col("node").alias("a"), "low"), "a", "left").select(
        "group", "a", F.coalesce("low", "a").alias("root"))
    open_groups = placed.groupBy("group").agg(F.min("root").alias("r"), F.max("root").alias("s"),
                                              F.count("*").alias("n")).where("r != s").select("group", "n")
    placed = settle(placed.join(open_groups, "group"))
    known = placed.groupBy("a").agg(
        F.slice(F.sort_array(F.collect_list("group")), 1, FIRST_GROUPS).alias("groups")).join(
        classes.select(F.col("kind").alias("a"), "n_shingles", "sketch"), "a")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rows = (placed.withColumn("blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int")).join(known, "a")
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .select("group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                    "block", "a", "root", "n_shingles", "sketch", "groups"))

    def compare(table: pa.Table) -> pa.Table:
        kind, root, size, block = (table[c].to_numpy() for c in ("a", "root", "n_shingles", "block"))
        here, one_block = table["group"][0].as_py(), table["i"][0] == table["j"][0]
        groups = np.full((len(kind), FIRST_GROUPS), NO_GROUP)
        for i, first in enumerate(table["groups"].to_pylist()):
            groups[i, :len(first)] = first
        sketches = [np.frombuffer(x, np.uint8) for x in table["sketch"].to_pylist()]
        width = np.array([len(x) for x in sketches])
        rows = {w: (at := np.flatnonzero(width == w), np.stack([sketches[i] for i in at]))
                for w in np.unique(width).tolist()}
        roots, count = np.unique(root, return_counts=True)
        pairs = set()
        for i in np.flatnonzero(root != roots[count.argmax()]).tolist():  # one of an unconnected pair at least
            for w in (width[i] // 2, width[i], 2 * width[i]):  # others have too few or too many shingles
                if w in rows:
                    at, others = rows[w]
                    near = (root[at] != root[i]) & (sketch_distance(sketches[i], others) <= (size[at] + size[i]) // 9)
                    if not one_block:
                        near &= block[at] != block[i]
                    at = at[near]
                    shared = (groups[at][:, :, None] == groups[i]).any(2)
                    first = np.where(shared, groups[at], NO_GROUP).min(1, initial=NO_GROUP)
                    pairs.update((min(kind[i], kind[k]), max(kind[i], kind[k]))
                                 for k in at[(first == here) | (first == NO_GROUP)].tolist())
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return rows.groupBy("group", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def join_similar(docs: DataFrame) -> DataFrame:
    """Group (doc_id, text) by similarity of 0.8 and more; other columns are ignored.

    Returns one row per row of ``docs`` with the size of its set and the smallest id
    that it can reach over links.  A text that is null or without a word links with
    nothing.  Rows without id can be linked; a null id counts as the smallest.
    """
    slots = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.coalesce("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "text")
    sets = settle(describe_sets(docs))
    classes = sets.where("kind is not null").groupBy("kind").agg(
        F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    shared = settle(shared_signatures(docs, slots))
    first = shared.where("group is null").select("a", "b").distinct()
    links = settle(check_pairs(first, classes, docs))
    linked = connected_components(links)
    members = shared.where("group is not null").select("group", "a").distinct()
    rest = unlinked_pairs(members, linked, classes).distinct().join(first, ["a", "b"], "left_anti")
    links = settle(check_pairs(rest, classes, docs))
    linked = connected_components(linked.union(links))

    rooted = classes.select("kind", "first_doc").join(linked.withColumnRenamed("node", "kind"), "kind", "left") \
        .withColumn("root", F.coalesce("low", "kind"))
    lowest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    component = rooted.join(lowest, "root").select("kind", "component_id")
    none = F.lit(int(NO_ID))
    return sets.join(component, "kind", "left").select(
        F.nullif("doc_id", none).alias("doc_id"), "n_shingles",
        F.nullif(F.coalesce("component_id", "doc_id"), none).alias("component_id"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return join_similar(read_table(spark, tables_dir, "documents"))
