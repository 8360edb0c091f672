"""BPE encoding and decoding as a streaming transducer.

A merge list has a *sufficient lookahead*: how far before the end of the text
read so far a later character can still change a token. The encoder computes
it once, keeps at most that many symbols of an unfinished run waiting, and
emits every token before them. Decoding feeds token bytes to an incremental
UTF-8 state machine. Memory does not depend on the length of a run.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.llm.words import documents, id_and_text, release_batches

WORD_END = "</w>"
#: How the vocabulary splits normalised text; white space is dropped.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SLICE_CHARS = 1 << 16
CACHED_WORDS = 1 << 19
NEVER = 1 << 60


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def lookahead(merges: list[tuple[int, int]], lengths: dict[int, int], parts: dict[int, tuple[int, int]]) -> int:
    """Symbols before the end of a prefix that later text can still regroup.

    A change can pass to the token ``w`` on its left only through a merge
    ``(w, x)`` where ``x`` starts where the change begins, and each such merge
    comes later in the list than the one before it. The bound is the longest
    chain of that kind, found by one pass over the list from its end.
    """
    reach: dict[int, int] = {}
    longest = 0
    for left, right in reversed(merges):
        far = lengths[left] + reach.get(left, 0)
        longest = max(longest, far)
        while True:
            reach[right] = max(reach.get(right, 0), far)
            if right not in parts:
                break
            right = parts[right][0]
    return longest + max(lengths.values())


class Bpe:
    """A byte-level merge list with word-end symbols, as read from a tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocab.items(), *self.specials.items()]}
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.final = [vocab[s + WORD_END] for s in symbols]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        pairs = [(vocab[a], vocab[b]) for a, b in merges]
        made = [vocab[a + b] for a, b in merges]
        self.shift = max(self.tokens).bit_length()
        self.ranks = {a << self.shift | b: rank << self.shift | new for rank, ((a, b), new) in reversed(list(enumerate(zip(pairs, made, strict=True))))}
        self.sorted_pairs = np.array(sorted(self.ranks), dtype=np.int64)
        self.sorted_ranks = np.array([self.ranks[p] for p in sorted(self.ranks)], dtype=np.int64)
        self.lengths = {i: len(t.removesuffix(WORD_END)) for t, i in vocab.items()}
        self.lookahead = lookahead(pairs, self.lengths, dict(zip(made, pairs, strict=True)))
        self.pieces = regex.compile(PIECES)
        self.blank = regex.compile(r"\s")
        self.blanks = regex.compile(r"\s+")
        self.special = regex.compile("|".join(map(regex.escape, self.specials))) if self.specials else None
        self.cache: dict[str, bytes] = {"": b""}

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the earliest merge of the list again and again until none fits."""
        ranks, shift, mask = self.ranks, self.shift, (1 << self.shift) - 1
        while len(ids) > 1:
            found = [ranks.get(a << shift | b, NEVER) for a, b in zip(ids, ids[1:], strict=False)]
            best = min(found)
            if best == NEVER:
                break
            at = found.index(best)
            if found.count(best) == 1:
                ids[at:at + 2] = [best & mask]
                continue
            out, i = ids[:at], at
            while i < len(ids):
                hit = i < len(found) and found[i] == best
                out.append(best & mask if hit else ids[i])
                i += 2 if hit else 1
            ids = out
        return ids

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge that fits each pair of neighbours, with its place in the list."""
        pairs = left << self.shift | right
        at = np.minimum(np.searchsorted(self.sorted_pairs, pairs), len(self.sorted_pairs) - 1)
        return np.where(self.sorted_pairs[at] == pairs, self.sorted_ranks[at], NEVER)

    def learn(self, words: list[str]) -> None:
        """Encode words without blanks side by side: each step applies the next merge of every piece."""
        if len(self.cache) + len(words) > CACHED_WORDS:
            self.cache.clear()
            self.cache[""] = b""
        split = [self.pieces.findall(word) for word in words]
        pieces = [p for found in split for p in found]
        data = [p.encode() for p in pieces]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        letters = np.frombuffer(b"".join(data), np.uint8)
        ids, owner = np.array(self.inner, np.int64)[letters], np.repeat(np.arange(len(data)), sizes)
        last = np.cumsum(sizes) - 1
        ids[last] = np.array(self.final, np.int64)[letters[last]]
        ranks = np.full(len(ids), NEVER)
        ranks[:-1] = self.pair_ranks(ids[:-1], ids[1:])
        ranks[last] = NEVER
        done = []
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids)))
            ended = best == NEVER
            if ended.any():
                done.append((owner[ended], ids[ended]))
                ids, owner, ranks, best = (x[~ended] for x in (ids, owner, ranks, best))
            at = np.flatnonzero(ranks == best)
            at = at[np.diff(owner[at], prepend=-1) != 0]
            if not len(at):
                break
            ids[at] = best[at] & ((1 << self.shift) - 1)
            ranks[at] = ranks[at + 1]
            kept = np.ones(len(ids), dtype=bool)
            kept[at + 1] = False
            ids, owner, ranks = ids[kept], owner[kept], ranks[kept]
            at = at - np.arange(len(at))
            for i in (at[at > 0] - 1, at[at < len(ids) - 1]):
                i = i[owner[i] == owner[i + 1]]
                ranks[i] = self.pair_ranks(ids[i], ids[i + 1])
        owner, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        ends = np.cumsum(np.bincount(owner, minlength=len(data)))
        tokens, cuts = ids[order].astype("<u4").tobytes(), np.concatenate([[0], 4 * ends])
        cuts = cuts[np.cumsum([0, *map(len, split)])].tolist()
        self.cache.update(zip(words, map(tokens.__getitem__, map(slice, cuts, cuts[1:])), strict=True))

    def words(self, text: str) -> list[str]:
        """Blank-separated words in lower case, which goes by character: a final sigma has no form of its own."""
        text = text.replace("Σ", "σ").lower()
        # str.split() also splits at the four separator controls, which are no blanks here.
        return self.blanks.split(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def read_ahead(self, texts: list[str | None]) -> None:
        """Learn the new words of several texts at once, which costs far less than text by text."""
        new = {w for t in texts if t and unicodedata.is_normalized("NFC", t) for w in self.words(t[:SLICE_CHARS]) if w not in self.cache}
        if new := [w for w in new if len(w) <= self.lookahead]:
            self.learn(new)

    def long_run(self, run: str) -> Iterator[list[int]]:
        """Tokens of one piece read part by part; each leaves once no later symbol can change it."""
        waiting: list[int] = []
        data = run.encode()
        for at in range(0, len(data), 4 * self.lookahead):
            waiting += data[at:at + 4 * self.lookahead]
            tokens = self.merge([self.inner[b] for b in waiting])
            stable, used = 0, 0
            for token in tokens:
                if used + self.lengths[token] > len(waiting) - 1 - self.lookahead:
                    break
                used += self.lengths[token]
                stable += 1
            yield tokens[:stable]
            waiting = waiting[used:]
        if waiting:
            yield self.merge([*[self.inner[b] for b in waiting[:-1]], self.final[waiting[-1]]])

    def plain(self, text: str) -> Iterator[np.ndarray]:
        """Tokens of text without special tokens, slice by slice."""
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        at, cache = 0, self.cache
        while at < len(text):
            end = at + SLICE_CHARS
            if end < len(text):
                blank = self.blank.search(text, end - 256, end) or self.blank.search(text, end)
                end = blank.start() if blank else len(text)
            part = text[at:end]
            at = end
            words = self.words(part)
            if new := [w for w in {*words} if w not in cache and len(w) <= self.lookahead]:
                self.learn(new)
            try:
                yield np.frombuffer(b"".join(map(cache.__getitem__, words)), "<u4")
            except KeyError:
                yield from self.with_long_words(words)

    def with_long_words(self, words: list[str]) -> Iterator[np.ndarray]:
        """As a block of words is encoded, with runs beyond the lookahead passing through the transducer."""
        for word in words:
            if word in self.cache:
                yield np.frombuffer(self.cache[word], "<u4")
            else:
                for piece in self.pieces.finditer(word):
                    for ids in self.long_run(piece[0]):
                        yield np.array(ids, "<u4")

    def encode(self, text: str | None) -> Iterator[np.ndarray]:
        """Token ids of a whole text, in blocks. None is read as an empty text."""
        text, at = text or "", 0
        for found in self.special.finditer(text) if self.special else ():
            yield from self.plain(text[at:found.start()])
            yield np.array([self.specials[found[0]]], "<u4")
            at = found.end()
        yield from self.plain(text[at:])


class Decoder:
    """Turns token ids back into text, block by block.

    ``readable`` joins the bytes behind the tokens and puts a blank at word
    ends. Otherwise the vocabulary's own spellings are joined by blanks, which
    is what a tokenizer file that declares no decoder prescribes.
    """

    def __init__(self, bpe: Bpe, readable: bool = False):
        self.bytes = decoded_bytes(bpe, readable)
        self.between = b"" if readable else b" "
        self.state = codecs.getincrementaldecoder("utf-8")(errors="replace")
        self.begun = False

    def feed(self, ids: np.ndarray) -> str:
        if not len(ids):
            return ""
        data = self.between.join(map(self.bytes.__getitem__, ids.tolist()))
        data = self.between + data if self.begun else data
        self.begun = True
        return self.state.decode(data)

    def finish(self) -> str:
        return self.state.decode(b"", final=True)


def decoded_bytes(bpe: Bpe, readable: bool) -> dict[int, bytes]:
    """What each token adds to the decoded bytes, worked out once per vocabulary."""
    known = bpe.__dict__.setdefault("decoded", {})
    if readable not in known:
        back = {s: b for b, s in enumerate(byte_symbols())}

        def plain(token: str) -> bytes:
            word = token.removesuffix(WORD_END)
            return bytes(back[c] for c in word) + b" " * (word != token)

        known[readable] = {i: t.encode() if not readable or t in bpe.specials else plain(t) for i, t in bpe.tokens.items()}
    return known[readable]


def decoded(bpe: Bpe, blocks: Iterable[np.ndarray], readable: bool = False) -> Iterator[str]:
    """The text behind blocks of token ids, in as many parts and a last one."""
    decoder = Decoder(bpe, readable)
    yield from map(decoder.feed, blocks)
    yield decoder.finish()


@lru_cache(maxsize=1)
def _compiled(definition: str) -> Bpe:
    return Bpe(definition)


def read_definition(tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's text; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every whole text: doc_id, ids, n_tokens.

    One row per input row; a null or empty text has no tokens. Other columns
    are ignored. Special tokens written out in a text become their ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_dir))

    def encoded(batches: Iterator[pa.RecordBatch], bpe: Bpe) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_batches()
            for lo in range(0, len(batch), 256):
                part = batch.slice(lo, 256)
                texts = part["text"].to_pylist()
                bpe.read_ahead(texts)
                ids = [np.concatenate([np.empty(0, "<u4"), *bpe.encode(text)]).astype(np.int32) for text in texts]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(ids) if ids else np.empty(0, np.int32))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(np.diff(ends).astype(np.int64))], ["doc_id", "ids", "n_tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The vocabulary and the words learned go with the task; a Python worker would hold them through later stages.
        yield from encoded(batches, Bpe(shared.value))
        release_batches()

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>, n_tokens long")


def decode(rows: DataFrame, tokenizer_dir: str | None = None, readable: bool = True) -> DataFrame:
    """The texts behind token ids, such as those of ``encode``: doc_id, text.

    One row per input row; null ids give a null text. ``readable`` is as in
    ``Decoder``. Case and blanks are those the vocabulary keeps, not those of
    the encoded text. Other columns are ignored.
    """
    shared = rows.sparkSession.sparkContext.broadcast(read_definition(tokenizer_dir))

    def one(bpe: Bpe, ids: pa.ListScalar) -> str | None:
        if not ids.is_valid:
            return None
        whole = ids.values.to_numpy(zero_copy_only=False)
        return "".join(decoded(bpe, (whole[at:at + SLICE_CHARS] for at in range(0, len(whole), SLICE_CHARS)), readable))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _compiled(shared.value)
        for batch in batches:
            for lo in range(0, len(batch), 256):
                part = batch.slice(lo, 256)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([one(bpe, ids) for ids in part["ids"]], pa.string())], ["doc_id", "text"])

    ids = rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("ids").cast("array<int>").alias("ids"))
    return ids.mapInArrow(run, "doc_id long, text string")


def digest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every whole text part by part, keeping only digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit
    integers) and decoded_sha256 (the decoded text in UTF-8).
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_dir))

    def one(bpe: Bpe, text: str | None) -> tuple[int, str, str]:
        ids_hash, text_hash, n = hashlib.sha256(), hashlib.sha256(), 0

        def encoded() -> Iterator[np.ndarray]:
            nonlocal n
            for ids in bpe.encode(text):
                n += len(ids)
                ids_hash.update(ids.tobytes())
                yield ids

        for part in decoded(bpe, encoded()):
            text_hash.update(part.encode())
        return n, ids_hash.hexdigest(), text_hash.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _compiled(shared.value)
        for batch in batches:
            found: list[tuple[int, str, str]] = []
            for lo in range(0, len(batch), 256):
                texts = batch["text"].slice(lo, 256).to_pylist()
                bpe.read_ahead(texts)
                found += [one(bpe, text) for text in texts]
            n, ids, texts = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and round-trip digests of the whole corpus."""
    return digest(documents(spark, sf_dir))
