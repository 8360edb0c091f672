"""Encoding and decoding with SentencePiece vocabularies of the merge type.

Such a vocabulary merges neighbours again and again, best score first. The
encoder finds the same tokens without merging whole texts:

* an Aho-Corasick automaton gives the longest piece at every position;
* a piece may follow another only if merging the two anew gives just these
  two, which is worked out once for each pair;
* where no piece fits, the encoder steps back, and a bit for each position
  that has failed keeps it from being tried again.

The only token sequence in which all neighbours fit is the one that merging
yields, so the work is linear in the text.
"""

from __future__ import annotations

import codecs
import hashlib
import math
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.llm.words import documents, id_and_text

#: Stands for a blank inside the vocabulary.
BLANK = "▁"
#: Kinds of pieces, as numbered in model files.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: What an unknown token decodes to.
UNKNOWN_TEXT = " ⁇ ".encode()
SLICE_CHARS = 1 << 16
CACHED_WORDS = 1 << 19
CACHED_PAIRS = 1 << 20
NONE = -1
NEVER = -math.inf
#: Characters searched at a time, several times as many as the longest piece has.
WINDOW = 64


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a serialised protocol buffer."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
            continue
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        yield number, message[at:at + size]
        at += size


class Words(dict):
    """The token ids of words met so far, as bytes; a missing word is encoded when asked for.

    When the table is full, words not asked for since it was last full are forgotten.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode = encode
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word) or self.encode(word)
        if len(self) >= CACHED_WORDS:
            self.earlier = dict(self)
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids


class Pieces:
    """A vocabulary, as read from a model file."""

    def __init__(self, model: bytes):
        entries, normalizer = [], {}
        for number, value in fields(model):
            if number == 1:
                entry = dict(fields(value))
                entries.append((entry[1].decode(), struct.unpack("<f", entry.get(2, bytes(4)))[0], entry.get(3, NORMAL)))
            elif number == 3:
                normalizer = dict(fields(value))
        # Field 2 maps characters, 3 puts a blank before the text, 4 merges blanks, 5 writes them as BLANK.
        if normalizer.get(2) or not normalizer.get(3, 1) or normalizer.get(4, 1) or not normalizer.get(5, 1) or {kind for *_, kind in entries} - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only models that keep texts as they are and hold no special kinds of pieces are supported")
        plain = {text: i for i, (text, _, kind) in enumerate(entries) if kind == NORMAL}
        self.scores = {text: entries[i][1] for text, i in plain.items()}
        self.begin, self.end = (next(i for i, (text, *_) in enumerate(entries) if text == name) for name in ("<s>", "</s>"))
        self.bytes = {int(text[1:-1], 16): i for i, (text, _, kind) in enumerate(entries) if kind == BYTE}
        self.decoded = [
            {NORMAL: text.replace(BLANK, " ").encode(), UNKNOWN: UNKNOWN_TEXT, CONTROL: b""}.get(kind) if kind != BYTE else bytes([int(text[1:-1], 16)])
            for text, _, kind in entries
        ]
        self.control = np.array([i for i, (*_, kind) in enumerate(entries) if kind == CONTROL])
        self.normal = frozenset(plain.values())

        joined = {c for text in plain if len(text) > 1 for c in text}
        self.texts = [*plain, *sorted(joined - plain.keys())]
        numbers = {text: i for i, text in enumerate(self.texts)}
        self.known = frozenset(text for text in self.texts if len(text) == 1)
        self.sizes = [len(text) for text in self.texts]
        self.longest = max(self.sizes)
        self.ids = [struct.pack("<I", plain[text]) if text in plain else self.spelled(text) for text in self.texts]
        #: For each piece, the next shorter one that it starts with.
        self.shorter = [next((numbers[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in numbers), NONE) for text in self.texts]
        self.automaton = ahocorasick.Automaton()
        for text, i in numbers.items():
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        if self.longest > WINDOW or any(BLANK in text.lstrip(BLANK) for text in plain):
            raise ValueError("very long pieces and pieces that go on after a blank are not supported")
        # No piece joins what these parts of a text separate.
        letters = "".join(map(re.escape, sorted(joined - {BLANK})))
        self.parts = re.compile(f"{BLANK}*[{letters}]+|{BLANK}+|.", re.DOTALL)
        self.edge = re.compile(f"[^{BLANK}](?={BLANK})")
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words = Words(self.encode_word)

    def spelled(self, text: str) -> bytes:
        """The ids of a text's bytes, for characters that the vocabulary lacks."""
        return b"".join(struct.pack("<I", self.bytes[b]) for b in text.encode())

    def merge(self, text: str) -> list[str]:
        """Join the pair of neighbours with the best score, the leftmost of equals, until none is a piece."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            found = [scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(found)
            if best == NEVER:
                break
            at = found.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fit(self, left: int, right: int) -> bool:
        """Whether merging leaves these two pieces as they are side by side."""
        if (left, right) in self.pairs:
            return self.pairs[left, right]
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        texts = [self.texts[i] for i in (left, right) if i != NONE]
        self.pairs[left, right] = fits = self.merge("".join(texts)) == texts
        return fits

    def encode_word(self, word: str) -> bytes:
        """The token ids of a part that no piece leaves, as little-endian 32-bit integers."""
        if word[0] not in self.known:
            return self.spelled(word)
        size, shorter, sizes, known = len(word), self.shorter, self.sizes, self.pairs.get
        tokens, at, last, failed = [], 0, NONE, None
        while at < size:
            # Take the longest piece again and again, as long as each fits.
            start = at
            for to, piece in self.automaton.iter_long(word[at:at + WINDOW]):
                if at - start > WINDOW - self.longest:
                    break  # What starts here may reach beyond the window.
                end = start + to + 1
                if failed and failed[end >> 3] >> (end & 7) & 1 or not (known((last, piece)) or self.fit(last, piece)):
                    # Take a shorter one instead, or step back until another way is open.
                    while True:
                        piece = shorter[piece]
                        if piece == NONE:
                            failed = failed or bytearray(size // 8 + 1)
                            failed[at >> 3] |= 1 << (at & 7)
                            piece = tokens.pop()
                            last = tokens[-1] if tokens else NONE
                            at -= sizes[piece]
                            continue
                        end = at + sizes[piece]
                        if not (failed and failed[end >> 3] >> (end & 7) & 1) and (known((last, piece)) or self.fit(last, piece)):
                            break
                    tokens.append(piece)
                    at, last = end, piece
                    break
                tokens.append(piece)
                at, last = end, piece
        return b"".join(map(self.ids.__getitem__, tokens))

    def encode(self, text: str | None) -> Iterator[np.ndarray]:
        """Token ids of a whole text, in blocks, with begin and end. None is read as an empty text."""
        text = BLANK + text.replace(" ", BLANK) if text else ""
        at, begin, end = 0, struct.pack("<I", self.begin), b""
        while not end:
            edge = self.edge.search(text, at + SLICE_CHARS) if len(text) - at > SLICE_CHARS else None
            to = edge.end() if edge else len(text)
            end = b"" if edge else struct.pack("<I", self.end)
            yield np.frombuffer(b"".join([begin, *map(self.words.__getitem__, self.parts.findall(text, at, to)), end]), "<u4")
            at, begin = to, b""


def _one_by_one(error: UnicodeError) -> tuple[str, int]:
    """A replacement character for each byte that is no part of a character."""
    return "�" * (error.end - error.start), error.end


codecs.register_error("hardwood.each_byte", _one_by_one)


class Decoder:
    """Turns token ids back into text, block by block. The blank that encoding puts before a text goes."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.state = codecs.getincrementaldecoder("utf-8")(errors="hardwood.each_byte")
        self.begun = False

    def feed(self, ids: np.ndarray) -> str:
        # Bytes on both sides of a control token form no character together.
        cuts = [-1, *np.flatnonzero(np.isin(ids, self.pieces.control)).tolist(), len(ids)]
        return "".join(self.between_controls(ids[low + 1:high].tolist(), high < len(ids)) for low, high in zip(cuts, cuts[1:], strict=False))

    def between_controls(self, ids: list[int], ended: bool) -> str:
        data = b"".join(map(self.pieces.decoded.__getitem__, ids))
        if ids and not self.begun:
            self.begun = True
            if ids[0] in self.pieces.normal:
                data = data.removeprefix(b" ")
        return self.state.decode(data, final=ended)

    def finish(self) -> str:
        return self.state.decode(b"", final=True)


def decoded(pieces: Pieces, blocks: Iterable[np.ndarray]) -> Iterator[str]:
    """The text behind blocks of token ids, part by part."""
    decoder = Decoder(pieces)
    yield from map(decoder.feed, blocks)
    yield decoder.finish()


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> Pieces:
    return Pieces(model)


def read_model(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The model file's content; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every whole text, with begin and end: doc_id, ids, n_tokens.

    One row per input row; a null or empty text has only the two. Other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_model(tokenizer_dir))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(shared.value)
        for batch in batches:
            for lo in range(0, len(batch), 256):
                part = batch.slice(lo, 256)
                ids = [np.concatenate([*pieces.encode(text.as_py())]).astype(np.int32) for text in part["text"]]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(np.diff(ends).astype(np.int64))], ["doc_id", "ids", "n_tokens"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>, n_tokens long")


def decode(rows: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The texts behind token ids, such as those of ``encode``: doc_id, text.

    One row per input row; null ids give a null text. Bytes that form no
    character become replacement characters. Other columns are ignored.
    """
    shared = rows.sparkSession.sparkContext.broadcast(read_model(tokenizer_dir))

    def one(pieces: Pieces, ids: pa.ListScalar) -> str | None:
        if not ids.is_valid:
            return None
        whole = ids.values.to_numpy(zero_copy_only=False)
        return "".join(decoded(pieces, (whole[at:at + SLICE_CHARS] for at in range(0, len(whole), SLICE_CHARS))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(shared.value)
        for batch in batches:
            for lo in range(0, len(batch), 256):
                part = batch.slice(lo, 256)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([one(pieces, ids) for ids in part["ids"]], pa.string())], ["doc_id", "text"])

    ids = rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("ids").cast("array<int>").alias("ids"))
    return ids.mapInArrow(run, "doc_id long, text string")


def digest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every whole text part by part, keeping only digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit
    integers) and decoded_sha256 (the decoded text in UTF-8).
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_model(tokenizer_dir))

    def one(pieces: Pieces, text: str | None) -> tuple[int, str, str]:
        ids_hash, text_hash, n = hashlib.sha256(), hashlib.sha256(), 0

        def encoded() -> Iterator[np.ndarray]:
            nonlocal n
            for ids in pieces.encode(text):
                n += len(ids)
                ids_hash.update(ids)
                yield ids

        for part in decoded(pieces, encoded()):
            text_hash.update(part.encode())
        return n, ids_hash.hexdigest(), text_hash.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(shared.value)
        for batch in batches:
            found = [one(pieces, text.as_py()) for text in batch["text"]]
            n, ids, texts = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def digest_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece counts and round-trip digests of the whole corpus."""
    return digest(documents(spark, sf_dir))
