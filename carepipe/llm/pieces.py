"""SentencePiece encoding and decoding with a forward pass shared between words.

Texts are cut into marked words, which no piece of the vocabulary crosses.  The
distinct words of a slice are sorted, so that they form a trie in depth-first order,
and a forward pass keeps its state for the prefix that a word shares with the one
before.  The state of a prefix is the last piece of its best path.

The pieces of a merge-based vocabulary have merge ranks, not probabilities, and the
path to find is the one that merging in rank order gives.  A path is that one exactly
if no merge would cross the border between any two neighbours, so the forward pass
scores a transition as allowed or not, and each prefix has one allowed last piece.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from carepipe.llm.texts import SLICE_BYTES, Words, find_words, map_texts, mix, stretched
from carepipe.sources.tables import read_table

MARK = "▁"
NEVER = 1 << 60
MODEL = "piece_bpe_32k.model"
CACHED_WORDS = 1_000_000  # of one process; beyond that it starts anew
CACHED_PAIRS = 200_000

SCHEMA = "doc_id bigint, tokens array<int>, n_tokens int, restored boolean"


@dataclass
class PieceCodec:
    """Pieces in id order; rank is None for pieces that no merge makes."""

    pieces: list[str]
    ranks: dict[str, float]
    byte_ids: list[int]
    sides: tuple[dict, dict] = field(default_factory=lambda: ({}, {}))
    allowed: dict[tuple[str, str], bool] = field(default_factory=dict)

    @cached_property
    def ids(self) -> dict[str, int]:
        return {p: i for i, p in enumerate(self.pieces) if p in self.ranks}

    @cached_property
    def lengths(self) -> dict[str, tuple[int, ...]]:
        """Lengths of the pieces, from 3 on and longest first, that end with three given characters."""
        found: dict[str, set[int]] = {}
        for piece in self.ranks:
            if len(piece) > 2:
                found.setdefault(piece[-3:], set()).add(len(piece))
        return {end: (*sorted(sizes, reverse=True), 2, 1) for end, sizes in found.items()}

    @cached_property
    def spelled(self) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all pieces in a row, with spaces for marks, and where each starts."""
        single = {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        parts = [single.get(i, p.replace(MARK, " ").encode() if p in self.ranks else b"")
                 for i, p in enumerate(self.pieces)]
        return (np.frombuffer(b"".join(parts), np.uint8),
                np.concatenate([[0], np.cumsum([len(p) for p in parts])]))

    def halve(self, piece: str) -> tuple[str, str]:
        """The two pieces that the last merge joins."""
        parts = list(piece)
        while len(parts) > 2:
            _, i = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def edges(self, piece: str, side: int) -> list[tuple[str, float]]:
        """Pieces that stand at a side while the piece is merged, and the rank of the merge that ends each."""
        found = self.sides[side].get(piece)
        if found is None:
            found = [(piece, NEVER)]
            if len(piece) > 1:
                part = self.halve(piece)[side]
                found += [(part, self.ranks[piece]), *self.edges(part, side)[1:]]
            self.sides[side][piece] = found
        return found

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging the joined text in rank order leaves the border between both.

        Merges run in the order of their ranks.  One across the border comes first if
        its rank is lower than those that end the pieces beside the border; of equal
        ranks the leftmost comes first.
        """
        found = self.allowed.get((left, right))
        if found is None:
            found = not any(
                (rank := self.ranks.get(a + b, NEVER)) != NEVER and rank < a_ends and rank <= b_ends
                for a, a_ends in self.edges(left, 1) for b, b_ends in self.edges(right, 0))
            self.allowed[left, right] = found
        return found

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of marked words, which must be sorted for prefixes to be shared."""
        ranks, ids, lengths, allowed = self.ranks, self.ids, self.lengths, self.allowed
        short, out = (2, 1), []
        last: list[str | None] = [None]  # by prefix length: the last piece, None for an unknown character
        start = [0]
        for word, shared in zip(words, shared_prefixes(words)):
            del last[shared + 1:], start[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for size in lengths.get(word[end - 3:end], short) if end > 2 else short:
                    at = end - size
                    if at >= 0 and (piece := word[at:end]) in ranks:
                        left = last[at]
                        if left is None or (ok := allowed.get((left, piece))) or \
                                ok is None and self.may_follow(left, piece):
                            last.append(piece)
                            start.append(at)
                            break
                else:
                    last.append(None)
                    start.append(end - 1)
            tokens, end = [], len(word)
            while end:
                piece = last[end]
                if piece is None:
                    tokens += [self.byte_ids[b] for b in reversed(word[end - 1].encode())]
                else:
                    tokens.append(ids[piece])
                end = start[end]
            out.append(tokens[::-1])
        return out


def shared_prefixes(words: list[str], most: int = 24) -> list[int]:
    """How many of its first ``most`` characters each word shares with the one before."""
    if not words:
        return []
    letters = np.array(words, f"U{most}").view(np.uint32).reshape(len(words), most)
    differ = np.ones((len(words), most + 1), bool)
    differ[1:, :most] = (letters[1:] != letters[:-1]) | (letters[1:] == 0)
    differ[0, 0] = True
    return differ.argmax(1).tolist()


def load_codec(model_file: str) -> PieceCodec:
    """Read a merge-based SentencePiece model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    n = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in n]
    ranks = {pieces[i]: -model.get_score(i) for i in n
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    if any("\n" in p or MARK in p.lstrip(MARK) for p in ranks):
        raise ValueError("the vocabulary has pieces that cross words")
    at = {p: i for i, p in enumerate(pieces)}
    return PieceCodec(pieces, ranks, [at[f"<0x{b:02X}>"] for b in range(256)])


class SliceEncoder:
    """Encodes slices of texts; words met before in the process are not encoded again."""

    def __init__(self, codec: PieceCodec):
        self.codec = codec
        self.known, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # sorted hashes of words
        self.flat, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words, whose hashes are sorted."""
        if len(self.codec.allowed) > CACHED_PAIRS:
            self.codec.allowed.clear()
        order = sorted(range(len(words)), key=words.__getitem__)
        tokens = self.codec.encode_words([words[i] for i in order])
        entry = np.empty(len(words), np.int32)
        entry[order] = np.arange(len(words)) + len(self.starts) - 1
        place = np.searchsorted(self.known, hashes)
        self.known, self.entry = np.insert(self.known, place, hashes), np.insert(self.entry, place, entry)
        self.flat = np.concatenate([self.flat, np.fromiter((t for x in tokens for t in x), np.int32)])
        ends = self.starts[-1] + np.cumsum([len(x) for x in tokens], dtype=np.int32)
        self.starts = np.concatenate([self.starts, ends.astype(np.int32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in a row, and where each text's start."""
        if len(self.known) > CACHED_WORDS:
            self.__init__(self.codec)
        text = find_words(texts)
        data, offsets = text.data, text.offsets
        space, line = data == 32, data == 10
        border = np.zeros(len(data) + 1, bool)
        border[:-1] = line | space
        border[1:-1] &= ~(space[1:] & space[:-1])
        border[1:] |= line
        border[offsets] = True
        first = np.flatnonzero(border[:-1])
        last = np.append(first[1:], len(data)) if len(first) else first
        bounds = np.searchsorted(first, offsets)
        hashes = Words(data, offsets, first, last, bounds).hashes()
        opens = np.zeros(len(first), bool)
        opens[bounds[:-1][np.diff(bounds) > 0]] = True
        hashes = np.where(opens, mix(hashes), hashes)  # the first word of a text gets one more mark
        distinct, place, index = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[at] != distinct
        new |= at == len(self.known)
        whole = data.tobytes()
        self.learn(distinct[new], [(MARK if opens[i] else "") + whole[first[i]:last[i]].decode().replace(" ", MARK)
                                   for i in place[new].tolist()])
        entry = self.entry[np.searchsorted(self.known, distinct)][index]
        counts = self.starts[entry + 1] - self.starts[entry]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return self.flat[stretched(self.starts[entry], counts)], ends[bounds]


def decode_tokens(codec: PieceCodec, tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts."""
    data, starts = codec.spelled
    sizes = starts[tokens + 1] - starts[tokens]
    ends = np.concatenate([[0], np.cumsum(sizes)])[offsets]
    text = data[stretched(starts[tokens], sizes)]
    full = np.diff(ends) > 0
    keep = np.ones(len(text), bool)
    keep[ends[:-1][full]] = False  # the mark before the text
    return text[keep], ends - np.concatenate([[0], np.cumsum(full)])


def encode_texts(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Token ids of every text of (doc_id, text); other columns are ignored.

    Returns one row per row of ``docs``: the ids, their number, and whether decoding
    them gives the text again.  A null text has null ids and an empty text none.
    """
    def encode(batch: pa.RecordBatch) -> dict:
        encoder = shared_encoder(codec)
        tokens, starts = encoder.encode(batch["text"])
        text, ends = decode_tokens(codec, tokens, starts)
        source = find_words(batch["text"])
        same = np.diff(ends) == np.diff(source.offsets)
        if len(text) == len(source.data):
            wrong = np.concatenate([[0], np.cumsum(text != source.data)])
            same &= wrong[ends[1:]] == wrong[ends[:-1]]
        else:
            same &= np.array([np.array_equal(text[a:b], source.data[c:d]) for a, b, c, d in
                              zip(ends[:-1], ends[1:], source.offsets[:-1], source.offsets[1:])], bool)
        null = batch["text"].is_null()
        lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(tokens, pa.int32()))
        missing = null.to_numpy(zero_copy_only=False)
        return {"doc_id": batch["doc_id"], "tokens": pc.if_else(null, pa.scalar(None, lists.type), lists),
                "n_tokens": pa.array(np.diff(starts), pa.int32(), mask=missing),
                "restored": pa.array(same, pa.bool_(), mask=missing)}

    return map_texts(docs.select("doc_id", "text"), encode, SCHEMA, limit=SLICE_BYTES // 2)


ENCODERS: list[SliceEncoder] = []  # the latest of this process, for the tasks that it runs in turn


def shared_encoder(codec: PieceCodec) -> SliceEncoder:
    if not ENCODERS or ENCODERS[0].codec is not codec and ENCODERS[0].codec.ranks != codec.ranks:
        ENCODERS[:] = [SliceEncoder(codec)]
    return ENCODERS[0]


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document; ``tokenizer_dir`` may come from TOKENIZER_DIR."""
    codec = load_codec(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL))
    return encode_texts(read_table(spark, tables_dir, "documents"), codec)
