"""Line-first quality rules: clean a document line by line, then judge what is left.

Each line is tested on its own for closing punctuation, navigation, boilerplate,
shouting and symbols.  Failing lines are removed, and a document that loses more
than a share of its text is rejected as a whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carepipe.llm.texts import find_words, map_texts, mix, repeated, run_starts, runs
from carepipe.sources.tables import read_table

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
SYMBOL = re.compile(r"[#*$%&|<>]")
SENTENCE_END = re.compile(r"[.!?…:;。！？][\"'”’»)\]*]*\s*$")
SEPARATOR = re.compile(r"\s[|»›>•·/]\s")
BOILERPLATE = re.compile(
    r"lorem ipsum|enable javascript|javascript is disabled|\bcookies?\b|privacy policy|terms of (?:use|service)"
    r"|all rights reserved|click here|read more|sign up for|subscribe to|share this", re.IGNORECASE)

SCHEMA = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, base_failed boolean, kept boolean, lost_share double, cleaned string")


@dataclass(frozen=True)
class LineRules:
    """A line fails on any rule; a document on losing more than ``max_lost`` of its characters."""

    max_separators: int = 3        # a line with as many menu separators is navigation
    max_symbol_share: float = 0.1  # symbols per word character
    max_upper_share: float = 0.6   # upper-case letters among all characters
    boilerplate_words: int = 20    # longer lines may mention a cookie
    max_lost: float = 0.4


def failing_rule(line: str, rules: LineRules) -> str | None:
    """The first rule that a line with a word fails."""
    if len(SEPARATOR.findall(line)) >= rules.max_separators:
        return "navigation"
    if BOILERPLATE.search(line) and len(line.split()) <= rules.boilerplate_words:
        return "boilerplate"
    size = len(line)
    if len(SYMBOL.findall(line)) > rules.max_symbol_share * size:
        return "symbols"
    if size > 20 and line.upper() == line and line.lower() != line \
            and sum(map(str.isupper, line)) > rules.max_upper_share * size:
        return "shouting"
    return None if SENTENCE_END.search(line) else "punctuation"


def clean_lines(text: str, rules: LineRules) -> tuple[str, float, int]:
    """The text without failing lines, the share of characters lost, and repeated lines."""
    seen: set[str] = set()
    kept, lost, size, repeats = [], 0, 0, 0
    for line in text.split("\n"):
        if not line.strip(" \t\r\v\f"):
            kept.append(line)
            continue
        repeats += line in seen
        seen.add(line)
        size += len(line)
        if failing_rule(line, rules):
            lost += len(line)
        else:
            kept.append(line)
    return "\n".join(kept), lost / size if size else 0.0, repeats


def row_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def repeated_words(hashes: np.ndarray, rows: np.ndarray, bounds: np.ndarray, size: int = 3) -> np.ndarray:
    """Words inside a run of ``size`` words that its row holds more than once."""
    starts = run_starts(bounds, size)
    if not len(starts):
        return np.zeros(len(hashes), bool)
    own = mix(rows[starts].astype(np.uint64) + np.uint64(1))
    hit = starts[repeated(runs(hashes, size)[starts] ^ own)]
    inside = np.zeros(len(hashes), bool)
    for i in range(size):
        inside[hit + i] = True
    return inside


def quality_rules(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Judge every document of (doc_id, text); other columns are ignored.

    Returns one row per row of ``docs``: word and line counts, ``base_failed`` for
    documents that are too short (under 50 words) or mostly repeat themselves,
    ``kept``, the share of characters lost and the cleaned text.  A null or empty
    text has no words, fails and has an empty cleaned text.
    """
    def judge(batch: pa.RecordBatch) -> dict:
        words = find_words(batch["text"])
        n = words.counts
        inside = np.zeros(len(words.data) + 1, np.int64)
        np.add.at(inside, words.first, 1)
        np.add.at(inside, words.last, -1)
        letters = (np.cumsum(inside)[:-1] > 0) & ((words.data & 0xC0) != 0x80)
        repeats = row_sums(repeated_words(words.hashes(), words.rows, words.bounds), words.bounds)
        failed = (n < 50) | (100 * repeats > 50 * n)
        cleaned, lost, dup_lines = zip(*(clean_lines(x or "", rules) for x in batch["text"].to_pylist()))
        lost = np.array(lost)
        return {"doc_id": batch["doc_id"], "n_words": n, "word_chars": row_sums(letters, words.offsets),
                "n_symbols": row_sums(SYMBOLS[words.data], words.offsets), "n_dup_lines": np.array(dup_lines),
                "n_repeat_words": repeats, "base_failed": failed, "kept": ~failed & (lost <= rules.max_lost),
                "lost_share": lost, "cleaned": pa.array(cleaned)}

    return map_texts(docs.select("doc_id", "text"), judge, SCHEMA)


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict of every document, without the cleaned texts."""
    return quality_rules(read_table(spark, tables_dir, "documents")).drop("cleaned")
