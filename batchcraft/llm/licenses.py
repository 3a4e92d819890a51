"""License scans: passages of documents that hold a license notice or a part of a license.

License texts are cut into overlapping passages, so that any part of PASSAGE_WORDS +
PASSAGE_STEP words holds a whole one. Overlapping windows of a document and the templates,
notices and passages alike, are reduced to MinHash values over runs
of three words. Windows come in several widths, so that a template always fits into a
window of which it makes up three eighths at least. A window that holds the template then
shares one of BANDS values with it with a probability of 1 - (5/8) ** BANDS, over 0.9999.
A template so retrieved counts as found if the window holds enough of its runs, which
is checked exactly. Letter case and punctuation do not matter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from batchcraft.llm.corpus import read_corpus
from batchcraft.llm.shingles import PUNCTUATION, row_blocks, text_buffers, windows, word_hashes, word_spans

# Notices by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-2.0", "GNU General Public License as published by the Free Software Foundation; version 2 of the License"),
    ("GPL-3.0", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-2.1", "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)
RUN = 3
BANDS = 20
MIN_CONTAINMENT = 0.85
PASSAGE_WORDS = 34
PASSAGE_STEP = 17
# What follows in a license's file is advice on how to apply it, with notices of other licenses.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_SLOT_MASK = np.uint32((1 << 18) - 1)
_NO_RUN = np.uint64(0)

_SCHEMA = "doc_id bigint, license string, start bigint, end bigint, containment double"
_FACTORS = np.random.default_rng(7).integers(1, 2**63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _band_values(runs: np.ndarray, factor: np.uint64) -> np.ndarray:
    """Hashes of word runs for one band; padding gets the largest value."""
    values = ((runs * factor) >> np.uint64(32)).astype(np.uint32)
    return np.where(runs == _NO_RUN, np.uint32(2**32 - 1), values) if runs[-1] == _NO_RUN else values


def _runs(text: str) -> np.ndarray:
    content, bounds = text_buffers(pa.array([text]))
    starts, ends, _ = word_spans(content, bounds, PUNCTUATION)
    return np.unique(windows(word_hashes(content, starts, ends), RUN))


def license_texts() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of the licenses that come with the library."""
    files = sorted(resources.files("batchcraft.llm").joinpath("license_texts").iterdir(), key=lambda file: file.name)
    return [(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in files]


def passages(text: str) -> list[str]:
    """The overlapping passages of a license's terms."""
    words = text.split(END_OF_TERMS)[0].split()
    return [" ".join(words[at : at + PASSAGE_WORDS]) for at in range(0, max(1, len(words) - PASSAGE_STEP), PASSAGE_STEP)]


class NoticeIndex:
    """Notices, then passages of licenses, by window width, with their MinHash values in each band."""

    def __init__(self, notices: tuple[tuple[str, str], ...] = NOTICES, texts: list[tuple[str, str]] | None = None):
        parts = [(name, part) for name, text in (license_texts() if texts is None else texts) for part in passages(text)]
        templates = [*notices, *parts]
        self.notices = len(notices)
        self.names = [name for name, _ in templates]
        self.runs = [_runs(text) for _, text in templates]
        self.by_width: dict[int, list[int]] = {}
        for i, runs in enumerate(self.runs):
            width = 8
            while 3 * width // 4 < len(runs):
                width *= 2
            self.by_width.setdefault(width, []).append(i)
        self.values = np.array([[_band_values(p, f).min() for f in _FACTORS] for p in self.runs])
        self.holders: dict[tuple[int, int, int], list[int]] = defaultdict(list)  # templates by width, band and value
        self.slots = {w: np.zeros((BANDS, int(_SLOT_MASK) + 1), bool) for w in self.by_width}
        for width, own in self.by_width.items():
            for band in range(BANDS):
                self.slots[width][band][self.values[own, band] & _SLOT_MASK] = True
                for i in own:
                    self.holders[width, band, int(self.values[i, band])].append(i)

    def retrieve(self, runs: np.ndarray) -> set[tuple[int, int, int]]:
        """(first run, width, notice) of windows that share a MinHash value with a notice."""
        found = set()
        longest = max(self.by_width)
        padded = np.append(runs, np.full(longest + len(runs) % 2, _NO_RUN))
        for band, factor in enumerate(_FACTORS):
            hashed = _band_values(padded, factor)
            lowest, span = np.minimum(hashed[::2], hashed[1::2]), 2  # over `span` runs, from every second run on
            for width in sorted(self.by_width):
                while span < width:
                    lowest = np.minimum(lowest[: -span // 2], lowest[span // 2 :])
                    span *= 2
                step = width // 8
                own = lowest[::step]
                for at in np.flatnonzero(self.slots[width][band][own & _SLOT_MASK]).tolist():
                    found.update((2 * step * at, width, i) for i in self.holders.get((width, band, int(own[at])), ()))
        return found


def _license_parts(found: list[tuple[int, str, int, int, float]]) -> list[tuple[int, str, int, int, float]]:
    """Overlapping passages of one license joined, with their lowest containment. Licenses share
    passages, so of overlapping parts the longest counts."""
    joined: list[tuple[int, str, int, int, float]] = []
    for row, name, start, end, share in sorted(found):
        if joined and joined[-1][:2] == (row, name) and start <= joined[-1][3]:
            _, _, first, last, lowest = joined.pop()
            start, end, share = first, max(end, last), min(share, lowest)
        joined.append((row, name, start, end, share))
    kept: list[tuple[int, str, int, int, float]] = []
    for row, name, start, end, share in sorted(joined, key=lambda part: (part[2] - part[3], part)):
        if not any(row == r and start < e and s < end for r, _, s, e, _ in kept):
            kept.append((row, name, start, end, share))
    return kept


def find_notices(content: np.ndarray, bounds: np.ndarray, index: NoticeIndex) -> list[tuple[int, str, int, int, float]]:
    """(row, license, start byte in the row, end byte, containment) for a block of rows."""
    starts, ends, before = word_spans(content, bounds, PUNCTUATION)
    runs = windows(word_hashes(content, starts, ends), RUN)
    if not len(runs):
        return []
    row_of = np.searchsorted(before, np.arange(len(starts)), side="right") - 1
    found: dict[tuple[int, str, int], tuple[int, float]] = {}
    parts = []
    for first, width, notice in index.retrieve(runs):
        stop = min(first + width, len(runs))
        at = first + np.flatnonzero(np.isin(runs[first:stop], index.runs[notice]))
        at = at[row_of[at] == row_of[at + RUN - 1]]
        for row in np.unique(row_of[at]).tolist():
            own = at[row_of[at] == row]
            share = len(np.unique(runs[own])) / len(index.runs[notice])
            if share >= MIN_CONTAINMENT:
                key = (row, index.names[notice], int(starts[own[0]] - bounds[row]))
                end = int(ends[own[-1] + RUN - 1] - bounds[row])
                if notice < index.notices:
                    found[key] = max(found.get(key, (0, 0.0)), (end, share))
                else:
                    parts.append((*key, end, share))
    # Where notices overlap, the fullest match counts; those inside a part of a license belong to it.
    kept = _license_parts(parts)
    for (row, name, start), (end, share) in sorted(found.items(), key=lambda x: (-x[1][1], x[0][2] - x[1][0], x[0])):
        if not any(row == r and start < e and s < end for r, _, s, e, _ in kept):
            kept.append((row, name, start, end, share))
    return sorted(kept)


def license_notices(
    documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, texts: list[tuple[str, str]] | None = None
) -> DataFrame:
    """(doc_id, license, start, end, containment) of each notice or part of a license in a whole text.

    `texts` holds (name, license text), by default those of the library. Positions count code points. Texts without a notice, null and empty ones have no row;
    repeated rows give repeated results.
    """

    shared = documents.sparkSession.sparkContext.broadcast(NoticeIndex(notices, texts))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            content, bounds = text_buffers(batch["text"])
            rows = []
            for first, last in row_blocks(bounds):
                part, own = content[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
                for row, name, start, end, share in find_notices(part, own, index):
                    text = part[own[row] : own[row + 1]]
                    points = lambda stop, text=text: int(((text[:stop] & 0xC0) != 0x80).sum())
                    rows.append((ids[first + row], name, points(start), points(end), share))
            if rows:
                types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "license", "start", "end", "containment"])

    return documents.select("doc_id", "text").mapInArrow(scan, _SCHEMA)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return license_notices(read_corpus(spark, tables_dir, "documents"))
