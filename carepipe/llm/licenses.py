"""Find licence notices in texts.

Texts are read in overlapping windows.  A window and a notice whose sets of word
triples overlap share the smallest hash of many hash functions with a probability
equal to their Jaccard similarity.  Each notice is looked for in windows of at least
twice and at most four times its length, so that one window holds it whole and is
similar enough: with 48 bands of one hash, a similarity of 0.2 is missed in 2 of
100,000 cases.  A match is then verified by the share of the notice's triples that one
stretch of the window contains, little longer than the notice.

Notices of related licences differ in a few words.  A stretch must therefore have the
notice's marks, such as the version, and of several notices for the same place the one
with the most triples there is kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carepipe.llm.texts import PLAIN, find_words, map_texts, mix, runs
from carepipe.sources.tables import read_table

TRIPLE = 3
BANDS = 48
FACTORS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)

GNU = (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("AGPL-3.0", "Affero General", "3"),
       ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"))
CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                    ("BY-ND", "Attribution-NoDerivs"), ("BY-NC", "Attribution-NonCommercial"),
                    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"))
EDITIONS = (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"))
# the first words are the same in all BSD licences, and only the conditions tell them apart
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
       "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
       "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
       "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
       "materials provided with the distribution.")
ADVERTISING = (" All advertising materials mentioning features or use of this software must display the following "
               "acknowledgement: This product includes software developed by the copyright holder.")
ENDORSEMENT = (" Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
               "promote products derived from this software without specific prior written permission.")

# licence identifier, a notice that declares it, and the marks that tell it from related ones
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    *((name, f"licensed under the GNU {kind} Public License, version {version}",
       f"GNU {kind} Public License", f"version {version}") for name, kind, version in GNU),
    *((name, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             f"{kind} Public License as published by the Free Software Foundation, either version {version} of the "
             "License", f"GNU {kind} Public License", f"version {version}") for name, kind, version in GNU),
    *((f"CC-{kind}-{edition}", f"Licensed under CC {kind} {edition}", f"CC {kind} {edition}")
      for kind in dict(CREATIVE_COMMONS) for edition, _ in EDITIONS),
    *((f"CC-{kind}-{edition}", f"This work is licensed under a Creative Commons {name} {edition} {scope} License",
       f"Commons {name} {edition}") for kind, name in CREATIVE_COMMONS for edition, scope in EDITIONS),
    ("CC0-1.0", "Licensed under CC0 1.0", "CC0 1.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work"),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + ENDORSEMENT, "endorse or promote"),
    ("BSD-4-Clause", BSD + ADVERTISING + ENDORSEMENT, "advertising materials", "endorse or promote"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1", "Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "v. 2.0"),
)

SCHEMA = "doc_id bigint, license string, notice int, containment double, first_word int"


def window_size(words: int) -> int:
    """Words of the windows in which a notice is looked for: a power of 2."""
    return 1 << (2 * words - 1).bit_length()


def find_places(words: np.ndarray, triples: np.ndarray, wanted: np.ndarray, marks: list[bytes], longest: int,
                least: float) -> list[tuple[int, int, int]]:
    """(triples found, first word, word after the last) of stretches with a notice's marks and enough of its triples."""
    at = np.flatnonzero(np.isin(triples, wanted))
    if len(np.unique(triples[at])) < least * len(wanted):
        return []
    places = []
    for i, last in enumerate(np.searchsorted(at, at + longest - TRIPLE, "right")):
        found, new = np.unique(triples[at[i:last]], return_index=True)
        begin, end = int(at[i]), int(at[i + new.max()]) + TRIPLE
        if len(found) >= least * len(wanted) and all(m in words[begin:end].tobytes() for m in marks):
            places.append((len(found), begin, end))
    return places


def scan_licenses(docs: DataFrame, notices: tuple[tuple[str, ...], ...] = NOTICES,
                  least: float = 0.8) -> DataFrame:
    """Notices that (doc_id, text) contain to a share of ``least`` and more; other columns are ignored.

    ``notices`` are (licence, text, marks...) with three words of text at least; marks are
    words in a row that must be there.  Where notices overlap, only the one with the most
    triples found counts.  Returns one row for each row of ``docs`` and notice found: the
    licence, the notice's place in ``notices``, the largest share found and the first word
    of the first stretch with that share.  Texts that are null or without a notice give no
    row.
    """
    by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
    details = []  # triples, marks and longest stretch of each notice
    for place, (_, text, *marks) in enumerate(notices):
        words = find_words(pa.array([text]), PLAIN)
        triples = np.unique(runs(words.hashes(), TRIPLE))
        if not len(triples):
            raise ValueError(f"a notice needs {TRIPLE} words: {text!r}")
        by_size.setdefault(window_size(len(words.first)), []).append((place, triples))
        details.append((triples, [find_words(pa.array([m]), PLAIN).hashes().tobytes() for m in marks],
                        len(words.first) * 5 // 4))
    lowest = {size: np.array([[(t * f).min() for f in FACTORS] for _, t in found]) for size, found in by_size.items()}

    def scan(batch: pa.RecordBatch) -> dict:
        words = find_words(batch["text"], PLAIN)
        hashes = words.hashes()
        triples = runs(hashes, TRIPLE)
        counts = np.maximum(words.counts - TRIPLE + 1, 0)
        places: dict[int, set[tuple[int, int, int, int]]] = {}
        for size, found in by_size.items():
            half = size // 2
            blocks = -(-counts // half)
            row = np.repeat(np.arange(len(counts)), blocks)
            within = (np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * half
            first = words.bounds[row] + within
            if not len(first):
                continue
            last = np.minimum(first + half, words.bounds[row] + counts[row])
            edges = np.stack([first, last], 1).ravel()
            edges = edges[:-1] if edges[-1] == len(triples) else edges
            joined = np.append(row[1:] == row[:-1], False)
            hit = np.zeros((len(found), len(first)), bool)
            for band, factor in enumerate(FACTORS):
                low = np.minimum.reduceat(triples * factor, edges)[::2]
                low[:-1] = np.where(joined[:-1], np.minimum(low[:-1], low[1:]), low[:-1])
                hit |= low == lowest[size][:, band, None]
            for i, window in zip(*np.nonzero(hit)):
                place = found[i][0]
                wanted, marks, longest = details[place]
                begin = int(first[window])
                end = int(last[window + 1] if joined[window] else last[window])
                for n, start, stop in find_places(hashes[begin:end + TRIPLE - 1], triples[begin:end], wanted, marks,
                                                  longest, least):
                    places.setdefault(int(row[window]), set()).add((-n, begin + start, begin + stop, place))
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for i, rivals in places.items():
            taken: list[tuple[int, int]] = []
            for n, start, stop, place in sorted(rivals, key=lambda r: (r[0], r[2] - r[1], r)):
                if all(stop <= a or b <= start for a, b in taken):
                    taken.append((start, stop))
                    share = -n / len(details[place][0])
                    best[i, place] = max(best.get((i, place), (0.0, 0)), (share, int(words.bounds[i]) - start))
        rows = sorted(best)
        return {"doc_id": batch["doc_id"].take(pa.array([r for r, _ in rows], pa.int64())),
                "license": pa.array([notices[p][0] for _, p in rows], pa.string()),
                "notice": np.array([p for _, p in rows], np.int32),
                "containment": np.array([best[k][0] for k in rows]),
                "first_word": np.array([-best[k][1] for k in rows], np.int32)}

    return map_texts(docs.select("doc_id", "text"), scan, SCHEMA)


def scan_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
