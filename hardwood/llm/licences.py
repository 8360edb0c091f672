"""Licence scans with a suffix automaton over the words of licence texts.

Each document is streamed through one automaton built from whole licence texts
and the notices that stand in files. At every word it knows the longest run of
words ending there that occurs in one of them, and all places where it does.
Short runs that equal a licence's name are counted; long ones are chained into
the spans of a licence text that the document covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hardwood.llm.words import alphabet, as_batch, documents, hash_runs, hash_words, id_and_text, texts_of

#: Licence names that are counted wherever their words stand together, with their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: What the GNU licences have files say, with and without a version.
GNU_NOTICE = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} General Public License as published by the Free Software Foundation"
GNU_HEADER = GNU_NOTICE + ", either version {version} of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} General Public License for more details. You should have received a copy of the GNU {name} General Public License along with this program."

#: Licence notices as they stand in files, with their labels. Whole texts are in ``licence_texts``, named by label.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so."),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", GNU_NOTICE.format(name="")),
    ("gpl-2.0", GNU_HEADER.format(name="", version="2")),
    ("gpl-3.0", GNU_HEADER.format(name="", version="3")),
    ("lgpl", GNU_NOTICE.format(name="Lesser")),
    ("lgpl-2.1", GNU_HEADER.format(name="Lesser", version="2.1")),
    ("lgpl-3.0", GNU_HEADER.format(name="Lesser", version="3")),
    ("agpl", GNU_NOTICE.format(name="Affero")),
    ("agpl-3.0", GNU_HEADER.format(name="Affero", version="3")),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("epl-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    ("epl-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("bsl-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("cc-by-4.0", "Licensed under CC BY 4.0."),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0."),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]

LONG_MATCH = 3
MAX_GAP = 12
#: A span counts when it covers this share of a text or notice, or so many words more than it skips.
COVERED = 0.8
LONG_SPAN = 30
NAME_SCORE = 0.5
PLACES_PER_BLOCK = 1_000_000
LETTERS = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)


class Span(NamedTuple):
    """Words of a document, from ``start`` up to ``end``, that follow a licence text."""

    label: str
    start: int
    end: int
    n_words: int
    n_skipped: int
    share: float

    @property
    def counts(self) -> bool:
        return self.share >= COVERED or self.n_words - self.n_skipped >= LONG_SPAN

    def explains(self, other: Span) -> bool:
        """Whether this span accounts for the words of ``other`` better than ``other`` does."""
        shared = min(self.end, other.end) - max(self.start, other.start)
        better = self.n_words > other.n_words or self.label == other.label or COVERED <= self.share > other.share
        return better and 2 * shared >= other.end - other.start


class Automaton:
    """A generalised suffix automaton over word numbers."""

    def __init__(self, texts: list[np.ndarray], names: list[np.ndarray]):
        self.known = np.unique(np.concatenate([*texts, *names]))
        #: Only words in one of these runs can belong to a long match or a name.
        self.runs = {LONG_MATCH: np.unique(np.concatenate([hash_runs(words, LONG_MATCH) for words in [*texts, *names]]))}
        for size in {len(words) for words in names if len(words) < LONG_MATCH}:
            self.runs[size] = np.unique(np.concatenate([hash_runs(words, size) for words in names if len(words) == size]))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        numbered = [np.searchsorted(self.known, words).tolist() for words in [*texts, *names]]
        for words in numbered:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: Where each text starts when all are laid out in one line, too far apart to be chained.
        self.starts = np.cumsum([0, *(len(words) + MAX_GAP + 1 for words in texts)])
        self._place(numbered[:len(texts)])
        named = {list(self._walk(words))[-1]: (i, len(words)) for i, words in enumerate(numbered[len(texts):])}
        self.names: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for state in self._by_length()[1:]:
            self.names[state] = ([named[state]] if state in named else []) + self.names[self.link[state]]

    def _by_length(self) -> list[int]:
        return np.argsort(self.length, kind="stable").tolist()

    def _place(self, texts: list[list[int]]) -> None:
        """List the places of all states so that each state's places, with those of longer runs, are one slice."""
        own: list[list[int]] = [[] for _ in self.next]
        for start, words in zip(self.starts.tolist(), texts, strict=False):
            for place, state in enumerate(self._walk(words), start):
                own[state].append(place)
        order, count = self._by_length(), [len(places) for places in own]
        for state in reversed(order[1:]):
            count[self.link[state]] += count[state]
        first, free = [0] * len(own), [len(own[0])] * len(own)
        places = np.zeros(count[0], np.int64)
        #: The state of the last LONG_MATCH words alone.
        self.short = np.arange(len(own))
        for state in order[1:]:
            link = self.link[state]
            first[state] = free[link]
            free[link] += count[state]
            free[state] = first[state] + len(own[state])
            places[first[state]:free[state]] = own[state]
            if self.length[link] >= LONG_MATCH:
                self.short[state] = self.short[link]
        self.places, self.first, self.count = places, np.array(first), np.array(count)

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            known = self.next[last][word]
            return known if self.length[known] == self.length[last] + 1 else self._clone(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._clone(last, word, known)
        return new

    def _clone(self, last: int, word: int, known: int) -> int:
        clone = self._state(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = clone
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = clone
            last = self.link[last]
        return clone

    def _state(self, after: dict[int, int], length: int, link: int) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _walk(self, words: list[int]) -> Iterator[int]:
        state = 0
        for word in words:
            state = self.next[state][word]
            yield state

    def scan(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Matching statistics: for each word inside a match, its place, and the match's state and length."""
        inside = np.zeros(len(hashes), bool)
        for size, runs in self.runs.items():
            found = hash_runs(hashes, size)
            at = np.flatnonzero(runs[np.minimum(np.searchsorted(runs, found), len(runs) - 1)] == found)
            for offset in range(size):
                inside[at + offset] = True
        places = np.flatnonzero(inside)
        words = np.searchsorted(self.known, hashes[places])
        state = length = 0
        before = -1
        for place, word in zip(places.tolist(), words.tolist(), strict=True):
            if place != before + 1:
                state = length = 0
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state, length, before = self.next[state][word], length + 1, place
            yield place, state, length

    def matches(self, places: np.ndarray, states: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Runs of words that the document has in common with a text, by start: start, end, and how much further on the text has them.

        ``places`` are the words that end a run of LONG_MATCH known words.
        """
        states = self.short[states]
        blocks = np.cumsum(self.count[states]) // PLACES_PER_BLOCK
        for cut in np.split(np.arange(len(places)), np.flatnonzero(np.diff(blocks)) + 1):
            count = self.count[states[cut]]
            entries = np.repeat(self.first[states[cut]] - np.cumsum(count) + count, count) + np.arange(count.sum())
            at = np.repeat(places[cut], count)
            shift = self.places[entries] - at
            order = np.lexsort((at, shift))
            at, shift = at[order], shift[order]
            heads = np.flatnonzero(np.concatenate([[True], (np.diff(shift) != 0) | (np.diff(at) != 1)])[:len(at)])
            starts, ends = at[heads] - LONG_MATCH + 1, at[np.append(heads[1:], len(at)) - 1] + 1
            order = np.argsort(starts, kind="stable")
            yield from zip(starts[order].tolist(), ends[order].tolist(), shift[heads][order].tolist(), strict=True)


@lru_cache(maxsize=1)
def _texts() -> list[tuple[str, np.ndarray]]:
    """The words of all notices and whole licence texts, with their labels."""
    files = sorted(resources.files("hardwood.llm").joinpath("licence_texts").iterdir(), key=lambda file: file.name)
    whole = [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files]
    return [(label, hash_words(text.encode(), LETTERS).hashes) for label, text in [*NOTICES, *whole]]


@lru_cache(maxsize=1)
def _automaton() -> Automaton:
    return Automaton([words for _, words in _texts()], [hash_words(name.encode(), LETTERS).hashes for name in NAMES])


def chain(matches: Iterator[tuple[int, int, int]]) -> list[Span]:
    """Join matches that follow each other closely, in the document and in the same text, into spans."""
    texts, text_starts = _texts(), _automaton().starts
    width = MAX_GAP + 1
    open_chains: dict[int, list[tuple[int, int, int, int, int]]] = {}
    found: list[tuple[int, int]] = []
    best: list[Span] = []
    for start, end, shift in matches:
        band, longest = shift // width, None
        for near in (band - 1, band, band + 1):
            if near not in open_chains:
                continue
            open_chains[near] = [c for c in open_chains[near] if c[1] + MAX_GAP >= start]
            for other_shift, other_end, n_words, skipped, number in open_chains[near]:
                fresh = max(start, other_end)
                gap = fresh - other_end
                if fresh < end and 0 <= gap + shift - other_shift <= MAX_GAP:
                    longest = max(longest or (0, 0, 0), (n_words + end - fresh, -skipped - gap, number))
        if longest is None:
            longest = end - start, 0, len(found)
            found.append((int(np.searchsorted(text_starts, start + shift, "right")) - 1, start))
        n_words, kept, number = longest
        open_chains.setdefault(band, []).append((shift, end, n_words, -kept, number))
        text, first = found[number]
        span = Span(texts[text][0], first, end, n_words, -kept, n_words / len(texts[text][1]))
        if number == len(best):
            best.append(span)
        elif (span.share >= COVERED, n_words + kept) > (best[number].share >= COVERED, best[number].n_words - best[number].n_skipped):
            best[number] = span
    return best


def best_explained(spans: list[Span]) -> list[Span]:
    """The spans that count, without those whose words another one explains better, in reading order."""
    kept: list[Span] = []
    for span in sorted((s for s in spans if s.counts), key=lambda s: (-s.n_words, -s.share)):
        if not any(other.explains(span) for other in kept):
            kept.append(span)
    return sorted(kept, key=lambda s: (s.start, s.label))


SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("n_words", pa.int64()), ("share", pa.float64())]))),
])


def scan_text(text: bytes | None) -> tuple:
    """All columns of ``SCHEMA`` but the id, for one text."""
    automaton, hashes = _automaton(), hash_words(text, LETTERS).hashes
    names, places, base, ends = list(NAMES.values()), [], set(), []
    for place, state, length in automaton.scan(hashes):
        for name, size in automaton.names[state]:
            if size <= length:
                places.append(place - size + 1)
                base.add(names[name])
        if length >= LONG_MATCH:
            ends.append((place, state))
    spans = best_explained(chain(automaton.matches(*np.array(ends).T))) if ends else []
    labels = base | {span.label for span in spans}
    score = max([NAME_SCORE * bool(places), *(span.share for span in spans)])
    return (len(hashes), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score,
            [{"label": s.label, "start": s.start, "n_words": s.n_words, "share": s.share} for s in spans])


def scan(docs: DataFrame) -> DataFrame:
    """Licence names, notices and texts in every whole document, one row per input row.

    Words are runs of ASCII letters, digits and any characters beyond ASCII,
    in lower case. n_base counts the places where a licence's name stands,
    first_word and last_word are its first and last start (null without one).
    spans lists the stretches that follow a licence text or notice: its label,
    the first word in the document, the words in common and their share of the
    text or notice. Words that several licences have go to the one that has
    most of them; among equals, to one that stands there almost wholly, or else to all. labels are those of names
    and spans; score is the largest share among the spans, and at least
    0.5 with a name. A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield as_batch([(i.as_py(), *scan_text(t)) for i, t in zip(batch["doc_id"], texts_of(batch), strict=True)], SCHEMA)

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans array<struct<label: string, start: long, n_words: long, share: double>>")


def scan_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named or quoted in the corpus, without the single spans."""
    return scan(documents(spark, sf_dir)).drop("spans")
