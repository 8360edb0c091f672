"""Phrases whose words belong together, counted through prefix-free parsing.

Texts are cut wherever their content says so: at every pair of words whose hash
is a multiple of ``CHUNK_WORDS``. Each chunk reaches ``LONGEST - 1`` words into
the next, so every run of words stands whole in the chunk it starts in, and is
counted there only. Copied passages are cut at the same places, so the corpus
shrinks to a dictionary of distinct chunks with their frequencies, and phrases
are counted inside the dictionary, weighted by these.

Counting goes from short runs to long ones. A run is looked at only if all its
parts were frequent. What is known to be frequent is a bitmap of fixed size; a
full one lets more runs through, and never changes a count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.llm.few import stored
from hardwood.llm.words import alphabet, documents, hash_runs, hash_words, mix, texts_of

LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes if a longer one that holds it has this share of its count, in hundredths.
MOSTLY_INSIDE = 80
REPORTED = 2000
NO_LANGUAGE = "und"
#: Words end at blanks and tabs, phrases also at these.
PHRASE_ENDS = b".,;:!?\n\x0b\x0c\r"
LETTERS = alphabet(b" \t" + PHRASE_ENDS, fold_case=True)
ENDS = np.isin(np.arange(256), list(PHRASE_ENDS))
LOWER = bytes(range(256)).lower()
#: Mean distance between two cuts.
CHUNK_WORDS = 64
#: 16 MB of marks.
MARKS = 1 << 27
RUNS_PER_COUNT = 1 << 22
#: Of a run's hash, so many bits are enough to tell most runs apart.
KEY_BITS = 48


def cut(text: bytes | None) -> tuple[list[bytes], list[int]]:
    """The chunks of a text in lower case, and how many words each has before the next begins."""
    text = (text or b"").translate(LOWER)
    words = hash_words(text, LETTERS)
    n = len(words.hashes)
    if not n:
        return [], []
    cuts = np.flatnonzero(hash_runs(words.hashes, 2) % np.uint64(CHUNK_WORDS) == 0)
    starts = np.concatenate([[0], cuts[cuts > 0]])
    after = np.append(starts[1:], n)
    last = np.minimum(after + LONGEST - 1, n) - 1
    chunks = [text[low:high] for low, high in zip(words.starts[starts].tolist(), words.ends[last].tolist(), strict=True)]
    return chunks, (after - starts).tolist()


def dictionary(docs: DataFrame) -> DataFrame:
    """Distinct chunks of each language: lang, chunk, own (words before the next chunk) and n, their frequency."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 500):
                part = batch.slice(lo, 500)
                found = [cut(text) for text in texts_of(part)]
                rows = np.repeat(np.arange(len(part)), [len(chunks) for chunks, _ in found])
                columns = [part["lang"].take(pa.array(rows)), pa.array([c for chunks, _ in found for c in chunks], pa.binary()), pa.array([n for _, own in found for n in own], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "chunk", "own"])

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "lang string, chunk binary, own long").groupBy("lang", "chunk", "own").agg(F.count("*").alias("n"))


def slot_of(keys: np.ndarray) -> np.ndarray:
    """The mark of a key of ``KEY_BITS``."""
    return (keys >> np.uint64(KEY_BITS - MARKS.bit_length() + 1)).astype(np.int64)


class Block:
    """The words of many chunks in a row, with what decides which runs count."""

    def __init__(self, batch: pa.RecordBatch):
        chunks = batch["chunk"].to_pylist()
        self.text = b"\n".join(chunks)
        self.hashes, self.starts, self.ends = hash_words(self.text, LETTERS)
        data = np.frombuffer(self.text, np.uint8)
        begins = np.cumsum([0, *(len(c) + 1 for c in chunks)])[:-1]
        first = np.searchsorted(self.starts, begins)
        chunk = np.repeat(np.arange(len(chunks)), np.diff(first, append=len(self.starts)))
        self.own = np.arange(len(self.starts)) - first[chunk] < batch["own"].to_numpy()[chunk]
        self.weights = batch["n"].to_numpy()[chunk]
        self.phrase = np.cumsum(ENDS[data])[self.starts] if len(data) else first
        names = batch["lang"].dictionary_encode()
        self.languages = names.dictionary.to_pylist()
        self.language = names.indices.to_numpy()[chunk]
        self.seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "big") for x in self.languages], np.uint64)

    def runs(self, size: int, known: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``size`` words start, and a hash for each, by language.

        Only runs whose parts of ``known`` words are all marked as frequent; 0 takes every run.
        """
        n = len(self.starts) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        at = np.flatnonzero(self.own[:n] & (self.phrase[:n] == self.phrase[size - 1:]))
        if known:
            part = self.marked(known, frequent)
            at = at[np.logical_and.reduce([part[at + i] for i in range(size - known + 1)])]
        return at, self.keys(size)[at]

    def keys(self, size: int) -> np.ndarray:
        return mix(hash_runs(self.hashes, size) ^ self.seeds[self.language[:len(self.hashes) - size + 1]] ^ np.uint64(size))

    def marked(self, size: int, frequent: np.ndarray) -> np.ndarray:
        """Whether each run of ``size`` words may be frequent."""
        slot = slot_of(self.keys(size) >> np.uint64(64 - KEY_BITS))
        return frequent[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1


def summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the first place of each and the sum of its weights."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(keys)])
    return ordered[first], order[first], np.add.reduceat(weights[order], first) if len(first) else weights[:0]


def packed(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of 64-bit values. Bytes of equal weight stand together, which compresses well."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8).T[8 - width:].tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    planes = np.zeros((8, len(data) // width), np.uint8)
    planes[8 - width:] = np.frombuffer(data, np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(">u8")[:, 0].astype(np.uint64)


def frequent_runs(chunks: DataFrame, sizes: tuple[int, ...], frequent: np.ndarray, least: int, words: int) -> np.ndarray:
    """``frequent`` with marks for the runs of these sizes that stand ``least`` times or more in the corpus.

    Sizes go up from 1 without a gap; all smaller ones have their marks already.
    Runs are counted by the first ``KEY_BITS`` of their hash, which also say in
    which bucket they are summed and which mark they get. There is a bucket for
    each ``RUNS_PER_COUNT`` of the corpus' ``words``.
    """
    shared = chunks.sparkSession.sparkContext.broadcast(frequent)
    bits = min((words // RUNS_PER_COUNT).bit_length(), MARKS.bit_length() - 4)
    below = np.uint64(KEY_BITS - bits)

    def count(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, _, n = summed(*(np.concatenate(c) for c in zip(*held, strict=True)))
        return keys, n

    def dealt(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, n = count(held)
        cuts = np.searchsorted(keys >> below, np.arange((1 << bits) + 1, dtype=np.uint64)).tolist()
        spans = [(i, low, high) for i, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)) if low < high]
        return pa.RecordBatch.from_arrays([
            pa.array([i for i, *_ in spans], pa.int64()), pa.array([packed(keys[low:high], KEY_BITS // 8) for _, low, high in spans], pa.binary()),
            pa.array([packed(n[low:high], 8) for _, low, high in spans], pa.binary()),
        ], ["bucket", "keys", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            block = Block(batch)
            for length in sizes:
                at, keys = block.runs(length, sizes[0] - 1, shared.value)
                held.append((keys >> np.uint64(64 - KEY_BITS), block.weights[at]))
                size += len(at)
            if size >= RUNS_PER_COUNT:
                yield dealt(held)
                held, size = [], 0
        if held:
            yield dealt(held)

    def marked(bucket: int, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, n = count(held)
        marks = np.zeros(MARKS >> bits, bool)
        marks[(slot_of(keys[n >= least]) - bucket * len(marks))] = True
        return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int64()), pa.array([np.packbits(marks, bitorder="little").tobytes()], pa.binary())], ["bucket", "marks"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held, size = None, [], 0
        for batch in batches:
            for number, keys, n in zip(batch["bucket"].to_pylist(), batch["keys"], batch["n"], strict=True):
                if held and number != bucket:
                    yield marked(bucket, held)
                    held, size = [], 0
                bucket = number
                held.append((unpacked(keys.as_buffer(), KEY_BITS // 8), unpacked(n.as_buffer(), 8).view(np.int64)))
                size += len(held[-1][0])
                if size >= 2 * RUNS_PER_COUNT:
                    held = [count(held)]
                    size = 0
        if held:
            yield marked(bucket, held)

    dealt_out = chunks.mapInArrow(run, "bucket long, keys binary, n binary").repartition("bucket").sortWithinPartitions("bucket")
    marks = frequent.copy()
    size = len(marks) >> bits
    # One row for each bucket, as large as the marks in all.
    for bucket, found in dealt_out.mapInArrow(merged, "bucket long, marks binary").toLocalIterator():
        marks[bucket * size:(bucket + 1) * size] |= np.frombuffer(found, np.uint8)
    return marks


def spelled(chunks: DataFrame, frequent: np.ndarray, least: int) -> DataFrame:
    """Exact counts of every frequent run of words: lang, phrase, size, n."""
    shared = chunks.sparkSession.sparkContext.broadcast(frequent)
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("size", pa.int32()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = Block(batch)
            for size in range(1, LONGEST + 1):
                at, keys = block.runs(size, size, shared.value)
                if not len(at):
                    continue
                _, first, n = summed(keys, block.weights[at])
                at = at[first]
                spans = zip(block.starts[at].tolist(), block.ends[at + size - 1].tolist(), strict=True)
                phrases = [b" ".join(block.text[low:high].split()) for low, high in spans]
                yield pa.RecordBatch.from_arrays([
                    pa.array(block.languages, pa.string()).take(pa.array(block.language[at])), pa.array(phrases, pa.binary()),
                    pa.array(np.full(len(at), size, np.int32)), pa.array(n.astype(np.int64)),
                ], schema=schema)

    rows = chunks.mapInArrow(run, "lang string, phrase binary, size int, n long")
    counts = rows.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    return counts.withColumn("phrase", F.col("phrase").cast("string"))


def total_words(chunks: DataFrame) -> DataFrame:
    """How many words each language has: lang, words."""
    return chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("words"))


def mine(docs: DataFrame, least: int = LEAST_COUNT, reported: int = REPORTED) -> DataFrame:
    """The phrases of 2 to 4 words that hold together best, for each language.

    A phrase stands ``least`` times or more. Cut after its first words, it is
    scored by how often it stands (a) against both parts (l and r); the weakest
    cut counts. Phrases found mostly inside one longer phrase are left out.
    Columns: lang, rank from 1, phrase, a, l, r, n (all words of the language)
    and score, in millionths of a perfect match. Texts without a language form
    one of their own; null and blank texts have no words.
    """
    chunks = stored(dictionary(docs))
    totals = stored(total_words(chunks))
    words = totals.agg(F.sum("words")).first()[0] or 0
    marks = np.zeros(MARKS // 8, np.uint8)
    for sizes in ((1,), (2,), (3, 4)):
        marks = frequent_runs(chunks, sizes, marks, least, words)
    counts = stored(spelled(chunks, marks, least))

    phrases = counts.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    # Every shorter phrase inside a phrase, with the count of the longer one.
    inner = phrases.filter("size > 2").select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> array_join(slice(words, i, m), ' '))))"
    )).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(around, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (100 * wide("longer") < MOSTLY_INSIDE * wide("a")))

    parts = kept.select("lang", "phrase", "a", F.explode(F.expr(
        "transform(sequence(1, size - 1), k -> struct(k, array_join(slice(words, 1, k), ' ') as first, array_join(slice(words, k + 1, size), ' ') as rest))"
    )).alias("cut")).select("lang", "phrase", "a", "cut.*")
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    scored = parts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
    scored = scored.withColumn("score", F.expr("(cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    place = F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)")
    ranked = weakest.withColumn("rank", place.cast("long")).filter(F.col("rank") <= reported)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def mine_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best phrases of every language of the corpus."""
    return mine(documents(spark, sf_dir))
