"""Benchmark decontamination with spaced seeds.

A spaced seed hashes some words of a short window and ignores the others at
fixed places, so a passage is still found when single words were replaced.
Where a seed of a document meets one of a benchmark item, the two texts are
laid side by side at that offset and the agreeing stretch is measured.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hardwood.llm.licences import LETTERS
from hardwood.llm.words import as_batch, documents, hash_runs, hash_words, id_and_text, powers, texts_of

#: Which words of a window a seed looks at. Wherever the replaced words stand, one of
#: these fits in every stretch that agrees in MIN_SHARE of its words and MIN_SAME of them.
MASKS = ("110111", "1101000011", "1111001", "11001011", "10000101011", "101000111")
#: A leak has this many agreeing words, or all of a shorter item.
MIN_SAME = 9
MIN_SHARE = 0.7
WORDS_PER_BLOCK = 2_000_000
FILTER_BITS = 22
HIT = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()), ("n_words", pa.int64()), ("n_same", pa.int64())])


class Index(NamedTuple):
    """Seeds of some benchmark items, sorted, with the words of the items."""

    items: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    seen: np.ndarray
    #: Items too short for any mask: for each length, the hashes of whole items with their numbers.
    short: dict[int, dict[int, list[int]]]


def seeds(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """For each mask, the seed at every position where its window fits."""
    factors, _ = powers(max(map(len, MASKS)) + 1)
    for mask in MASKS:
        n = max(0, len(hashes) - len(mask) + 1)
        total = np.zeros(n, np.uint64)
        for j, used in enumerate(mask):
            if used == "1":
                total += hashes[j:j + n] * factors[j + 1]
        yield total


def build_index(items: list[tuple[int, str | None]]) -> Index:
    words = [hash_words((text or "").encode(), LETTERS).hashes for _, text in items]
    offsets = np.cumsum([0, *map(len, words)])
    keys, places = [], []
    for start, own in zip(offsets.tolist(), words, strict=False):
        for found in seeds(own):
            keys.append(found)
            places.append(np.arange(len(found)) + start)
    key, place = np.concatenate(keys), np.concatenate(places)
    order = np.argsort(key, kind="stable")
    seen = np.zeros(1 << FILTER_BITS, bool)
    seen[(key >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
    short: dict[int, dict[int, list[int]]] = {}
    for number, own in enumerate(words):
        if 0 < len(own) < min(map(len, MASKS)):
            short.setdefault(len(own), {}).setdefault(int(hash_runs(own, len(own))[0]), []).append(number)
    return Index(np.array([i for i, _ in items], np.int64), offsets, np.concatenate(words), key[order], place[order], seen, short)


def blocks(benchmark: DataFrame) -> Iterator[Index]:
    """Indexes over consecutive parts of the benchmark, each small enough to send to every task."""
    held: list[tuple[int, str | None]] = []
    size = 0
    for row in benchmark.filter("item_id is not null and text is not null").selectExpr("cast(item_id as long)", "cast(text as string)").toLocalIterator():
        held.append((row[0], row[1]))
        size += len(row[1]) // 4 + 1
        if size >= WORDS_PER_BLOCK:
            yield build_index(held)
            held, size = [], 0
    if held:
        yield build_index(held)


def best_stretch(same: np.ndarray) -> tuple[int, int, int]:
    """Start, length and agreeing words of the stretch that agrees most, at MIN_SHARE or more."""
    sums = np.concatenate([[0.0], np.cumsum(same - MIN_SHARE)])
    lows = np.minimum.accumulate(sums)
    end = int(np.argmax(sums - lows))
    start = int(np.argmin(sums[:end + 1]))
    return start, end - start, int(same[start:end].sum())


def hits(hashes: np.ndarray, index: Index) -> list[tuple[int, int, np.ndarray]]:
    """Where a seed of an item stands in a text: item, place in the item and places in the text.

    Places of a seed that repeats are listed once, not once for each place of the item.
    """
    found = []
    for keys in seeds(hashes):
        at = np.flatnonzero(index.seen[(keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        if not len(at):
            continue
        at = at[np.argsort(keys[at], kind="stable")]
        starts = np.flatnonzero(np.concatenate([[True], keys[at][1:] != keys[at][:-1]]))
        low, high = (np.searchsorted(index.seeds, keys[at[starts]], side).tolist() for side in ("left", "right"))
        for begin, end, first, last in zip(starts.tolist(), [*starts[1:].tolist(), len(at)], low, high, strict=True):
            for place in index.places[first:last].tolist():
                number = int(np.searchsorted(index.offsets, place, "right")) - 1
                found.append((number, place - int(index.offsets[number]), at[begin:end]))
    return sorted(found, key=lambda hit: hit[0])


def shifts(own: list[tuple[int, int, np.ndarray]], size: int, hashes: np.ndarray) -> list[int]:
    """How far into the text an item of ``size`` words may begin, in order; one for each different stretch of text."""
    marks = np.zeros(len(hashes) + size, bool)
    for _, place, at in own:
        marks[at + (size - place)] = True
    found = np.flatnonzero(marks) - size
    inside = (found >= 0) & (found <= len(hashes) - size)
    if inside.sum() > size:
        _, first = np.unique(hash_runs(hashes, size)[found[inside]], return_index=True)
        found = np.sort(np.concatenate([found[~inside], found[inside][first]]))
    return found.tolist()


def leaks(text: bytes | None, index: Index) -> Iterator[tuple[int, int, int, int]]:
    """Item, first word, length and agreeing words for each benchmark item found in a text.

    An item stands where it agrees most, and at the first of equal places.
    """
    hashes = hash_words(text, LETTERS).hashes
    for number, own in groupby(hits(hashes, index), key=lambda hit: hit[0]):
        words = index.words[index.offsets[number]:index.offsets[number + 1]]
        best = (0, 0, 0)
        for shift in shifts(list(own), len(words), hashes):
            low, high = max(0, -shift), min(len(words), len(hashes) - shift)
            start, size, same = best_stretch(words[low:high] == hashes[low + shift:high + shift])
            if same > best[2]:
                best = (start + low + shift, size, same)
        if best[2] >= min(MIN_SAME, len(words)):
            yield int(index.items[number]), *best
    for size, items in index.short.items():
        runs = hash_runs(hashes, size)
        known = np.array([*items], np.uint64)
        at = np.flatnonzero(np.isin(runs, known))
        for place in at[np.sort(np.unique(runs[at], return_index=True)[1])].tolist():
            yield from ((int(index.items[number]), place, size, size) for number in items[int(runs[place])])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items in the texts: doc_id, item_id, start, n_words, n_same.

    One row per document and item, at the place where they agree most; start
    counts words from 0. Case and punctuation do not matter. Items too short for
    the shortest mask must stand word for word. Clean, null and empty texts have
    no rows, nor have null and empty items.
    """
    def search(shared) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield as_batch([(i.as_py(), *hit) for i, t in zip(batch["doc_id"], texts_of(batch), strict=True) for hit in leaks(t, shared.value)], HIT)

        return id_and_text(docs).mapInArrow(run, "doc_id long, item_id long, start long, n_words long, n_same long")

    spark = docs.sparkSession
    found = spark.createDataFrame([], "doc_id long, item_id long, start long, n_words long, n_same long")
    for index in blocks(benchmark):
        found = found.unionByName(search(spark.sparkContext.broadcast(index)))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    def keep_clean(rows: DataFrame, shared) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([next(leaks(t, shared.value), None) is None for t in texts_of(batch)], pa.bool_()))

        return rows.mapInArrow(run, rows.schema)

    for index in blocks(benchmark):
        docs = keep_clean(docs, docs.sparkSession.sparkContext.broadcast(index))
    return docs


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that stand in the corpus."""
    return find_leaks(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
