"""Licence notices in documents, found by matching against licence templates.

All templates share one suffix automaton. Running a document's words through it
gives, at every word, the longest run that some template contains. Long runs are
then chained: runs that follow each other both in the document and in a template
cover a span of that template, and the covered share decides whether the document
carries the licence. Changed names, years and dropped words leave gaps that the
chain steps over.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crashlens.llm.suffix_automaton import SuffixAutomaton
from crashlens.llm.words import ALPHANUMERIC, shingles, split_words, text_slices

#: Short names that count wherever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices by which works name their licence, and openings of licence texts.
TEMPLATES = [
    ("mit", "released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("gpl-3", "either version 3 of the License, or (at your option) any later version"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-2", "either version 2 of the License, or (at your option) any later version"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl-3", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
]

#: Shortest run of words that counts as a match.
MIN_RUN = 3
#: Words that may lie between two chained runs.
MAX_GAP = 8
#: Share of a template that must be covered.
MIN_COVERED = 0.9


def word_hashes(text: str) -> list[int]:
    return split_words(pa.array([text]), ALPHANUMERIC).hashes.tolist()


class LicenseMatcher:
    """Phrases and templates, ready to be matched."""

    def __init__(self, phrases: dict[str, str], templates: Sequence[tuple[str, str]]):
        self.labels = [*phrases.values(), *(label for label, _ in templates)]
        self.words = [word_hashes(text) for text in [*phrases, *(text for _, text in templates)]]
        if min(map(len, self.words)) < MIN_RUN:
            raise ValueError(f"phrases and templates need {MIN_RUN} words or more")
        self.n_phrases = len(phrases)
        self.automaton = SuffixAutomaton.of(self.words)
        runs = [shingles(split_words(pa.array([t]), ALPHANUMERIC), MIN_RUN)[0] for t in [*phrases, *(t for _, t in templates)]]
        self.runs = np.unique(np.concatenate(runs))

    def stretches(self, hashes: np.ndarray, runs: np.ndarray) -> list[tuple[int, list[int]]]:
        """(start, words) of the stretches made of known runs of MIN_RUN words.

        All matches of that length or more lie within them, so the automaton
        can pass over the text between.
        """
        at = np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)
        known = np.flatnonzero(self.runs[at] == runs)
        if not len(known):
            return []
        parts = np.split(known, np.flatnonzero(np.diff(known) > 1) + 1)
        return [(int(p[0]), hashes[p[0] : p[-1] + MIN_RUN].tolist()) for p in parts]

    def scan(self, hashes: np.ndarray, runs: np.ndarray) -> tuple[list[tuple[int, int]], dict[int, float]]:
        """((start, phrase) of every phrase, covered share of every template met)."""
        automaton, places, pieces = self.automaton, [], defaultdict(list)
        for start, words in self.stretches(hashes, runs):
            for at, (state, length) in enumerate(automaton.matches(words), start + 1):
                met = set()
                while length >= MIN_RUN:
                    for template, end in automaton.places[state]:
                        if template < self.n_phrases and end == len(self.words[template]) == length:
                            places.append((at - length, template))
                        if template not in met:
                            pieces[template].append((at, end, length))
                    met.update(t for t, _ in automaton.places[state])
                    state = automaton.link[state]
                    length = automaton.length[state]
        covered = {t: chained(p) / len(self.words[t]) for t, p in pieces.items()}
        return sorted(places), covered


def chained(pieces: list[tuple[int, int, int]]) -> int:
    """Most template words covered by a chain of (end in text, end in template, length).

    Each next run must start after the last one in both, at most MAX_GAP words on.
    """
    best: list[tuple[int, int, int]] = []
    most = 0
    for end, template_end, length in sorted(pieces):
        total = length
        for before, template_before, covered in reversed(best):
            gap, template_gap = end - length - before, template_end - length - template_before
            if gap > MAX_GAP:
                break
            overlap = max(0, -gap, -template_gap)
            if overlap < length and max(gap, template_gap) <= MAX_GAP and template_before < template_end:
                total = max(total, covered + length - overlap)
        best.append((end, template_end, total))
        most = max(most, total)
    return most


@cache
def _matcher(phrases: tuple, templates: tuple) -> LicenseMatcher:
    return LicenseMatcher(dict(phrases), templates)


def scan_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_covered: float = MIN_COVERED,
) -> DataFrame:
    """Licence notices of every row of ``docs``.

    Returns the key, ``n_words``, ``n_base`` (places where a phrase stands),
    ``first_word`` and ``last_word`` (the first and last such place, counted in
    words from 0, else NULL), ``base_labels``, ``labels`` (those of the phrases and
    of templates covered by ``min_covered`` or more) and ``score``, the largest
    covered share. Labels are sorted and joined by commas. A NULL text counts as an
    empty one: no words, no labels, score 0. Repeated rows and NULL keys stay,
    further columns are ignored and an empty table gives no rows.
    """
    kind = docs.schema[key].dataType.simpleString()
    given = tuple(phrases.items()), tuple(templates)
    columns = (
        f"key {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double"
    )

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(*given)
        for part in text_slices(batches):
            words = split_words(part.column("text"), ALPHANUMERIC)
            runs, first = shingles(words, MIN_RUN)
            rows = []
            for i, n in enumerate(words.counts().tolist()):
                hashes = words.hashes[words.first[i] : words.first[i + 1]]
                places, covered = matcher.scan(hashes, runs[first[i] : first[i + 1]])
                base = {matcher.labels[t] for _, t in places}
                more = {matcher.labels[t] for t, share in covered.items() if share >= min_covered}
                ends = (places[0][0], places[-1][0]) if places else (None, None)
                rows.append((n, len(places), *ends, ",".join(sorted(base)), ",".join(sorted(base | more)), max(covered.values(), default=0.0)))
            made = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64()], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("key"), *made], [c.split()[0] for c in columns.split(", ")])

    found = docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(scan, columns)
    return found.withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
