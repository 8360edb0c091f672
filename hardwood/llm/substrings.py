"""Substring deduplication: texts without the runs of words that earlier documents have.

A run of 13 words that several documents share is joined with the first
document that has it. Runs that follow each other and have the same first
document are merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.llm.few import join_few
from hardwood.llm.repeats import covered, shared_spans
from hardwood.llm.words import as_batch, documents, id_and_text, texts_of

EDGE_WORDS = 13
ANCHOR_WORDS = 8


def repeated_paths(docs: DataFrame, size: int = EDGE_WORDS) -> DataFrame:
    """Spans of each document that repeat ``size`` words or more of an earlier one."""
    return shared_spans(id_and_text(docs), size, min(ANCHOR_WORDS, size))


def remove_repeated(docs: DataFrame, size: int = EDGE_WORDS) -> DataFrame:
    """What stays of every text when repeats of earlier documents are removed.

    A word goes if some run of ``size`` words around it also starts in a
    document with a smaller id. Columns: doc_id, n_words, n_removed and text,
    the remaining words joined by single blanks.
    Null, empty and short texts lose nothing, nor do rows without an id.
    Repeats inside one text stay.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.binary())])

    def one(text: bytes | None, spans: pa.Scalar) -> tuple[int, int, bytes]:
        words = (text or b"").split()
        gone = covered(spans, len(words))
        kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if gone.any() else words
        return len(words), len(words) - len(kept), b" ".join(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield as_batch([(i.as_py(), *one(t, s)) for i, t, s in zip(batch["doc_id"], texts_of(batch), batch["spans"], strict=True)], schema)

    rows = id_and_text(docs)
    kept = join_few(rows, repeated_paths(docs, size), "left").mapInArrow(run, "doc_id long, n_words long, n_removed long, text binary")
    return kept.withColumn("text", F.col("text").cast("string"))


def digest_unrepeated(docs: DataFrame, size: int = EDGE_WORDS) -> DataFrame:
    """As ``remove_repeated``, with the SHA-256 of each remaining text, kept_sha256, in its place."""
    return remove_repeated(docs, size).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def drop_repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus without its repeated runs of 13 words, as digests."""
    return digest_unrepeated(documents(spark, sf_dir))
