"""Passage deduplication with sparse suffixes.

Only suffixes at positions selected by their own content are kept, each named
by a hash of its first 20 words. Sorted by name over the cluster, equal ones
stand side by side. Where two documents agree, all longer runs of words around
the place are compared, which extends the match left and right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.llm.few import join_few
from hardwood.llm.repeats import covered, shared_spans
from hardwood.llm.words import documents, hash_words, id_and_text, texts_of, unused_name

PASSAGE_WORDS = 50
SUFFIX_WORDS = 20


def repeated_passages(docs: DataFrame, size: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of ``size`` words or more that also stand in a document with a smaller id.

    One row per passage and source: doc_id, start, n_words and source_doc, in
    words from 0. Documents without such passages or an id, with null or short
    texts, have no rows; repeats inside one document do not count.
    """
    return shared_spans(id_and_text(docs), size, min(SUFFIX_WORDS, size)).select("doc_id", F.inline("spans"))


def drop_passages(docs: DataFrame, size: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` without their repeated passages; the document with the smallest id keeps each.

    Documents that lose all their words are dropped. Other columns stay as
    they are; a column n_chars is set to the new length of changed texts.
    """
    def cut(text: bytes, spans: pa.Scalar) -> str | None:
        words = hash_words(text)
        gone = covered(spans, len(words.hashes))
        if gone.all():
            return None
        turns = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
        limits = np.append(words.starts, len(text))
        parts, at = [], 0
        for first, end in zip(turns[::2].tolist(), turns[1::2].tolist(), strict=True):
            parts.append(text[at:limits[first]])
            at = int(limits[end])
        return b"".join([*parts, text[at:]]).decode("utf-8", "replace")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if not s.is_valid else cut(t or b"", s) for t, s in zip(texts_of(batch, text), batch[spans], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, left])

    text = "text"
    spans, left = unused_name(docs, "passages"), unused_name(docs, "left")
    found = shared_spans(id_and_text(docs), size, min(SUFFIX_WORDS, size)).withColumnRenamed("spans", spans)
    joined = join_few(docs, found, "left")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema.fields)
    rows = joined.mapInArrow(run, f"{fields}, `{left}` string").filter(F.col(spans).isNull() | F.col(left).isNotNull())
    changed = {"text": F.coalesce(left, "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col(left).isNotNull(), F.char_length(left).cast("long")).otherwise(F.col("n_chars"))
    return rows.withColumns(changed).select(*docs.columns)


def find_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents of the corpus share."""
    return repeated_passages(documents(spark, sf_dir))
