"""Remove passages that occur earlier in the corpus.

Every run of 20 words is looked up among all others.  Runs are dealt into shards by
an anchor, the smallest hash among the 8-word runs inside, so that equal runs meet
in one shard wherever they come from.  Anchors that occur once cannot belong to a
repeated run, and only the stretches around other anchors are sent on.  Each shard
builds a compressed full-text index of its stretches and matches the documents'
stretches against it; a run with an earlier occurrence is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepipe.llm.blocks import NO_ID, both, deal, ids, listed, pack, per_slot, slot_count, unpack
from carepipe.llm.fm_index import FmIndex
from carepipe.llm.texts import Words, find_words, map_texts, mix, repeated, run_starts, runs, stretched
from carepipe.sources.tables import read_table

RUN = 20          # words of a run that counts as repeated
ANCHOR = 8        # words of an anchor
STRETCH = 64      # most runs of a stretch

ANCHORS = "slot int, anchor binary, doc binary, known_anchor binary, known_doc binary"
STRETCHES = ("slot int, doc binary, start binary, size binary, words binary, "
             "known_doc binary, known_start binary, known_size binary")


def window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbours."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        width += step
    return values


def anchored_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and of what may be an anchor, the words at which runs start, and each run's anchor."""
    hashes = words.hashes()
    starts = run_starts(words.bounds, RUN)
    grams = runs(hashes, ANCHOR)
    return hashes, grams, starts, window_minimum(grams, RUN - ANCHOR + 1)[starts]


def borders(*columns: np.ndarray) -> np.ndarray:
    """Places at which any column changes; always the first."""
    n = len(columns[0])
    new = np.ones(n, bool)
    if n:
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def deal_anchors(docs: DataFrame, slots: int) -> DataFrame:
    """Anchors by slot.  Those that occur twice in a slice are known to repeat; one of each still goes along."""
    def find(batch: pa.RecordBatch) -> dict:
        words, doc = find_words(batch["text"]), ids(batch["doc_id"])
        _, grams, starts, anchors = anchored_runs(words)
        rows = words.rows[starts]
        at = borders(rows, anchors)
        reach = np.diff(np.append(at, len(starts))) + RUN - ANCHOR
        anchors, owner = anchors[at], doc[rows[at]]
        here = grams[stretched(starts[at], reach)] == np.repeat(anchors, reach)
        looped = np.add.reduceat(here, np.cumsum(reach) - reach, dtype=np.int64) > 1 if len(at) else here
        twice = repeated(anchors) | looped
        _, one = np.unique(anchors, return_index=True)
        ask = ~twice
        ask[one] = True
        return both(deal(anchors[ask] % np.uint64(slots), anchor=anchors[ask], doc=owner[ask]),
                    deal(owner[twice] % slots, known_anchor=anchors[twice], known_doc=owner[twice]))

    return map_texts(docs, find, ANCHORS)


def repeated_anchors(docs: DataFrame, slots: int) -> DataFrame:
    """(doc_id, anchors) of the anchors that the corpus has more than once."""
    def find(table: pa.Table) -> dict:
        anchors, doc = unpack(table, "anchor", np.uint64), unpack(table, "doc", np.int64)
        twice = repeated(anchors)
        doc, lists = listed(np.concatenate([doc[twice], unpack(table, "known_doc", np.int64)]),
                            np.concatenate([anchors[twice], unpack(table, "known_anchor", np.uint64)]).view(np.int64))
        return {"doc_id": doc, "anchors": lists}

    found = per_slot(deal_anchors(docs, slots), find, "doc_id bigint, anchors array<bigint>")
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("anchors")).alias("anchors"))


def deal_stretches(docs: DataFrame, slots: int) -> DataFrame:
    """Stretches of runs with one repeated anchor, by slot.

    Of equal stretches in a slice only the first is looked up; the others repeat it.
    """
    def find(batch: pa.RecordBatch) -> dict:
        words, doc = find_words(batch["text"]), ids(batch["doc_id"])
        hashes, _, starts, anchors = anchored_runs(words)
        rows = words.rows[starts]
        lists = batch["anchors"]
        owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        own = mix(np.arange(1, len(lists) + 1, dtype=np.uint64))
        wanted = np.isin(anchors ^ own[rows], lists.flatten().to_numpy().view(np.uint64) ^ own[owner])
        starts, anchors, rows = starts[wanted], anchors[wanted], rows[wanted]
        place = starts - np.arange(len(starts))  # stays the same while runs follow each other
        at = borders(place, anchors)
        inside = np.arange(len(starts)) - np.repeat(at, np.diff(np.append(at, len(starts))))
        at = np.union1d(at, np.flatnonzero(inside % STRETCH == 0))
        size = np.diff(np.append(at, len(starts)))
        first, anchors, rows = starts[at], anchors[at], rows[at]
        order_in = np.arange(len(starts)) - np.repeat(at, size)
        content = mix(runs(hashes, RUN)[starts] + mix(order_in.astype(np.uint64) + np.uint64(1)))
        content = np.add.reduceat(content, at) if len(at) else content
        start, doc = first - words.bounds[rows], doc[rows]
        order = np.lexsort((start, doc, content))
        new = np.zeros(len(order), bool)
        new[order[borders(content[order])]] = True
        found = deal(anchors[new] % np.uint64(slots), doc=doc[new], start=start[new], size=size[new])
        by_slot = np.argsort(anchors[new] % np.uint64(slots), kind="stable")
        length = size[new][by_slot] + RUN - 1
        ends = np.concatenate([[0], np.cumsum(length)])
        picked = stretched(first[new][by_slot], length)
        of_slot = np.searchsorted((anchors[new] % np.uint64(slots))[by_slot], found["slot"].to_numpy())
        found["words"] = pack(hashes[picked], np.append(ends[of_slot], ends[-1]))
        return both(found, deal(doc[~new] % slots, known_doc=doc[~new], known_start=start[~new], known_size=size[~new]))

    return map_texts(docs, find, STRETCHES)


def earliest_runs(words: np.ndarray, size: np.ndarray, doc: np.ndarray, start: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Document and place of the earliest occurrence of each run of distinct stretches.

    ``words`` has the stretches in a row; stretch i has ``size[i]`` runs and occurs
    first in ``doc[i]`` at word ``start[i]``.
    """
    length = size + RUN - 1
    _, symbol = np.unique(words, return_inverse=True)
    stretch = np.repeat(np.arange(len(size)), length)
    text = np.ones(len(words) + len(size) + 1, np.int64)  # 1 between stretches, 0 at the end
    text[np.arange(len(words)) + stretch] = symbol + 2
    text[-1] = 0
    runs_of = np.repeat(np.arange(len(size)), size)
    offset = np.arange(len(runs_of)) - np.repeat(np.cumsum(size) - size, size)
    begins = np.cumsum(length + 1) - length - 1
    at = begins[runs_of] + offset
    run_doc, run_place = doc[runs_of], start[runs_of] + offset
    index = FmIndex(text, int(text.max()) + 1)
    hit, low, high = index.repeated(text, at, RUN)
    if len(hit):
        found, which = np.unique(low, return_inverse=True)
        count = np.zeros(len(found), np.int64)
        count[which] = high - low
        ends = np.cumsum(count)
        run_at = np.zeros(len(text), np.int64)
        run_at[at] = np.arange(len(at))
        same = run_at[index.suffixes[stretched(found, count)]]
        first_doc = np.minimum.reduceat(run_doc[same], ends - count)
        place = np.where(run_doc[same] == np.repeat(first_doc, count), run_place[same], np.iinfo(np.int64).max)
        first_place = np.minimum.reduceat(place, ends - count)
        run_doc[hit], run_place[hit] = first_doc[which], first_place[which]
    return run_doc, run_place


def repeated_spans(docs: DataFrame, slots: int) -> DataFrame:
    """(doc_id, spans) of the words to remove; a span is first word * 2**32 + number of words."""
    def find(table: pa.Table) -> dict:
        doc, start, size = (unpack(table, c, np.int64) for c in ("doc", "start", "size"))
        words = unpack(table, "words", np.uint64)
        spans = [(unpack(table, "known_doc", np.int64), unpack(table, "known_start", np.int64),
                  unpack(table, "known_size", np.int64) + RUN - 1)]
        if len(doc):
            length = size + RUN - 1
            ends = np.concatenate([[0], np.cumsum(length)])
            whole = words.tobytes()
            content = np.array([int.from_bytes(hashlib.blake2b(whole[8 * a:8 * b], digest_size=8).digest(), "little")
                                for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], np.uint64)
            order = np.lexsort((start, doc, content))
            lead = order[borders(content[order])]
            kind = np.searchsorted(content[lead], content)
            picked = stretched(ends[lead], length[lead])
            first_doc, first_place = earliest_runs(words[picked], size[lead], doc[lead], start[lead])
            runs_of = np.repeat(np.arange(len(doc)), size)
            offset = np.arange(len(runs_of)) - np.repeat(np.cumsum(size) - size, size)
            known = (np.cumsum(size[lead]) - size[lead])[kind[runs_of]] + offset
            own_doc, own_place = doc[runs_of], start[runs_of] + offset
            again = (first_doc[known] < own_doc) | (first_doc[known] == own_doc) & (first_place[known] < own_place)
            place, own_doc, runs_of = own_place[again], own_doc[again], runs_of[again]
            at = borders(runs_of, place - np.arange(len(place)))
            spans.append((own_doc[at], place[at], np.diff(np.append(at, len(place))) + RUN - 1))
        doc, first, count = map(np.concatenate, zip(*spans))
        doc, lists = listed(doc, first << 32 | count)
        return {"doc_id": doc, "spans": lists}

    found = per_slot(deal_stretches(docs, slots), find, "doc_id bigint, spans array<bigint>")
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def cut_spans(batch: pa.RecordBatch) -> dict:
    """Texts without the words of their spans and the white space after those."""
    words, lists = find_words(batch["text"]), batch["spans"]
    owner = np.repeat(np.arange(len(lists)),
                      pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False))
    spans = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    first = words.bounds[owner] + (spans >> 32)
    last = np.minimum(first + (spans & 0xFFFFFFFF), words.bounds[owner + 1])
    change = np.zeros(len(words.first) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last, -1)
    gone = np.cumsum(change)[:-1] > 0
    removed = np.concatenate([[0], np.cumsum(gone)])[words.bounds]
    next_word = np.append(words.first[1:], len(words.data))[:len(words.first)]
    until = np.minimum(next_word, words.offsets[1:][words.rows])
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[words.first[gone]] += 1
    np.add.at(edge, until[gone], -1)
    keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
    offsets = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    text = pa.Array.from_buffers(pa.large_string(), len(lists), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[keep])])
    return {"doc_id": batch["doc_id"], "n_words": words.counts, "n_removed": np.diff(removed),
            "text": pc.if_else(batch["text"].is_null(), pa.scalar(None, pa.large_string()), text)}


def remove_repeats(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Remove passages of 20 words and more that occur earlier in (doc_id, text).

    Of other columns only those to ``carry`` stay.

    Earlier means in a document with a smaller id, or before in the same document; a
    null id comes first.  Returns one row per row of ``docs``: the number of words and
    of removed words, and the text without these.  Rows with the same id are taken as
    one document, and each loses what any of them loses.  A null text stays null.
    """
    slots = slot_count(docs.sparkSession)
    docs = docs.select("doc_id", "text", *carry)
    dealt = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(int(NO_ID)))).repartition("doc_id")
    spans = repeated_spans(dealt.join(repeated_anchors(docs.select("doc_id", "text"), slots), "doc_id"), slots)
    cut = map_texts(dealt.join(spans, "doc_id", "left"), cut_spans,
                    "doc_id bigint, n_words bigint, n_removed bigint, text string", carry=carry)
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(int(NO_ID))))


def deduplicate_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removed words of every document, with a digest of the words that stay."""
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
