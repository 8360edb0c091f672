"""Hashing the words of whole texts with numpy, for use inside Spark tasks.

Words and runs of words are named by 64-bit hashes. A text is read as UTF-8
bytes in pieces cut between words, so memory stays small for very long texts.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1


class Alphabet(NamedTuple):
    """One 64-bit value per byte; separators are zero."""

    values: np.ndarray
    separator: np.ndarray


class Words(NamedTuple):
    """The words of one text: a hash each, and where their bytes start and end."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def alphabet(separators: bytes, fold_case: bool = False) -> Alphabet:
    """Byte values for words split at ``separators``; ``fold_case`` reads A-Z as a-z."""
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[ord("A"):ord("Z") + 1] += np.uint64(32)
    values = mix((codes + np.uint64(1)) * np.uint64(BASE)) | np.uint64(1)
    separator = np.zeros(256, dtype=bool)
    separator[list(separators)] = True
    values[separator] = 0
    return Alphabet(values, separator)


BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
SPACED = alphabet(BLANKS)
SPACED_FOLDED = alphabet(BLANKS, fold_case=True)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and its inverse modulo 2 ** 64, for i below ``size``."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, base & _WORD, dtype=np.uint64)
        steps[:1] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Power tables with at least ``size`` entries, sized in powers of two so they are reused."""
    return _powers(max(1 << 12, 1 << (size - 1).bit_length()) if size else 1 << 12)


def _pieces(data: np.ndarray, letters: Alphabet) -> Iterator[tuple[int, np.ndarray]]:
    """Consecutive parts of a text, cut only right after a separator."""
    at = 0
    while len(data) - at > PIECE_BYTES:
        end = at + PIECE_BYTES
        while True:
            cuts = np.flatnonzero(letters.separator[data[at:end]])
            if len(cuts) or end >= len(data):
                break
            end = min(len(data), at + 2 * (end - at))
        end = at + int(cuts[-1]) + 1 if len(cuts) else len(data)
        yield at, data[at:end]
        at = end
    if at < len(data):
        yield at, data[at:]


def hash_words(text: bytes | None, letters: Alphabet = SPACED) -> Words:
    """Every word of ``text``; None and texts without words give no words."""
    found = []
    for at, data in _pieces(np.frombuffer(text or b"", dtype=np.uint8), letters):
        inside = np.zeros(len(data) + 2, dtype=np.int8)
        inside[1:-1] = ~letters.separator[data]
        turns = np.diff(inside)
        starts = np.flatnonzero(turns == 1)
        if not len(starts):
            continue
        ups, downs = powers(len(data))
        sums = np.add.reduceat(letters.values[data] * ups[:len(data)], starts)
        found.append((mix(sums * downs[starts]), starts + at, np.flatnonzero(turns == -1) + at))
    if not found:
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    if len(found) == 1:
        return Words(*found[0])
    return Words(*(np.concatenate(x) for x in zip(*found, strict=True)))


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words; none if the text is shorter."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    ups, downs = powers(len(hashes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * ups[:len(hashes)])])
    return mix((sums[size:] - sums[:n]) * downs[:n])


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct runs of ``size`` words, sorted; a shorter text is one run of all its words."""
    if not len(hashes):
        return hashes
    return np.unique(hash_runs(hashes, min(size, len(hashes))))


def minimisers(runs: np.ndarray, window: int) -> np.ndarray:
    """Positions holding the smallest hash of some ``window`` consecutive runs.

    The choice depends on content alone, so two texts that share
    ``window`` consecutive runs select the same position among them. A text
    with fewer runs selects the smallest of all.
    """
    if not len(runs):
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(runs, min(window, len(runs)))
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def release_batches() -> None:
    """Give the memory of past batches back to the system; a Python worker would keep it for later stages."""
    pa.default_memory_pool().release_unused()
    # glibc keeps what numpy has freed unless it is asked to trim; other C libraries have no such call.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def texts_of(batch: pa.RecordBatch, name: str = "text") -> Iterator[bytes | None]:
    """The texts of an Arrow batch as UTF-8 bytes, one at a time."""
    release_batches()
    column = batch.column(batch.schema.get_field_index(name))
    for value in column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()):
        yield value.as_py()


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus table of a data folder."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only the two columns that text operators read."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """An Arrow batch from row tuples."""
    columns = zip(*rows, strict=True) if rows else ((),) * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
