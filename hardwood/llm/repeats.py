"""Finding long runs of words that several documents share.

The work has two steps. First, sparse anchors: short runs of words at
positions that their own content selects. Sorted by content, an anchor that
another document shares stands next to it. Only around shared anchors are all
long runs compared, so the bulk of the corpus takes part in the first, light
step alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hardwood.llm.few import join_few, stored
from hardwood.llm.words import hash_runs, hash_words, minimisers, texts_of

ROWS_PER_BATCH = 1 << 16
ANCHOR = pa.schema([("key", pa.int64()), ("doc_id", pa.int64())])
RUN = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int32()), ("again", pa.list_(pa.int32()))])


def gathered(parts: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Lists of consecutive parts (doc_id, keys, ...), cut once they have enough keys for a batch."""
    held: list[tuple] = []
    rows = 0
    for part in parts:
        held.append(part)
        rows += len(part[1])
        if rows >= ROWS_PER_BATCH:
            yield held
            held, rows = [], 0
    if rows:
        yield held


def anchors(docs: DataFrame, size: int, run: int) -> DataFrame:
    """Anchors of ``run`` words such that any ``size`` words in a row contain one: key, doc_id.

    An anchor that repeats inside a document has one row.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], texts_of(batch), strict=True):
                hashes = hash_words(text).hashes
                if len(hashes) >= size:
                    runs = hash_runs(hashes, run)
                    yield doc_id.as_py(), np.unique(runs[minimisers(runs, size - run + 1)])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in gathered(of(batches)):
            ids = np.repeat([d for d, _ in held], [len(k) for _, k in held])
            keys = np.concatenate([k for _, k in held]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids, pa.int64())], schema=ANCHOR)

    return docs.mapInArrow(rows, "key long, doc_id long")


def shared_with_neighbours(found: DataFrame) -> DataFrame:
    """Anchors that occur in two documents or more.

    Rows are sorted by key and document over the whole cluster, so a frequent
    anchor spreads over many tasks. Anchors at the edge of a batch, whose
    neighbour is out of sight, are kept as well: what follows is exact.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            keys, ids = batch["key"].to_numpy(), batch["doc_id"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            ends = np.append(starts[1:], len(keys))
            shared = ids[starts] != ids[ends - 1]
            shared[[0, -1]] = True
            yield batch.filter(pa.array(np.repeat(shared, ends - starts))).select(["doc_id", "key"])

    ordered = found.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    return ordered.mapInArrow(compare, "doc_id long, key long")


def runs_around(docs: DataFrame, shared: DataFrame, size: int, run: int) -> DataFrame:
    """Every run of ``size`` words that contains a shared anchor: key, doc_id, place, again.

    A run that repeats inside a document has one row with its first place;
    ``again`` lists the others and is null if there are none. So a document
    that says one thing a thousand times does not crowd the task of that run.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in batches:
            for doc_id, text, wanted in zip(batch["doc_id"], texts_of(batch), batch["anchors"], strict=True):
                hashes = hash_words(text).hashes
                keys = hash_runs(hashes, size)
                turns = np.zeros(len(keys) + 1, np.int64)
                at = np.flatnonzero(np.isin(hash_runs(hashes, run).view(np.int64), wanted.values.to_numpy()))
                np.add.at(turns, np.maximum(at + run - size, 0), 1)
                np.add.at(turns, np.minimum(at + 1, len(keys)), -1)
                chosen = np.flatnonzero(np.cumsum(turns[:-1]) > 0)
                yield doc_id.as_py(), keys[chosen], chosen

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in gathered(of(batches)):
            owners = np.repeat(np.arange(len(held)), [len(k) for _, k, _ in held])
            keys = np.concatenate([k for _, k, _ in held]).view(np.int64)
            order = np.lexsort((keys, owners))
            keys, owners = keys[order], owners[order]
            places = np.concatenate([p for _, _, p in held])[order].astype(np.int32)
            new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])])
            others = np.diff(np.flatnonzero(new), append=len(new)) - 1
            limits = np.concatenate([[0], np.cumsum(others)]).astype(np.int32)
            again = pa.ListArray.from_arrays(pa.array(limits), pa.array(places[~new]), mask=pa.array(others == 0))
            ids = np.array([d for d, _, _ in held], np.int64)[owners[new]]
            yield pa.RecordBatch.from_arrays([pa.array(keys[new]), pa.array(ids), pa.array(places[new]), again], schema=RUN)

    listed = stored(shared.groupBy("doc_id").agg(F.collect_list("key").alias("anchors")))
    return join_few(docs, listed, "inner").mapInArrow(rows, "key long, doc_id long, place int, again array<int>")


def shared_spans(docs: DataFrame, size: int, run: int) -> DataFrame:
    """Where documents repeat ``size`` words or more of a document with a smaller id.

    ``docs`` has doc_id and text. Returns one row per document with repeats:
    doc_id and spans, an array of (start, n_words, source_doc) in order of
    start. Words count from 0. source_doc is the first document with those
    words; spans may overlap where it changes. A row without an id takes no
    part, and a row that occurs twice counts once. The result is stored.
    """
    docs = docs.filter("doc_id is not null")
    found = runs_around(docs, shared_with_neighbours(anchors(docs, size, run)), size, run)
    sources = found.groupBy("key").agg(F.min("doc_id").alias("source_doc"), F.max("doc_id").alias("last"))
    sources = sources.filter("last > source_doc").select("key", "source_doc")
    repeated = found.join(sources, "key").filter("doc_id > source_doc")
    schema = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("n_words", pa.int32()), ("source_doc", pa.int64())])))])

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for hits in batch["hits"]:
                place, source = (hits.values.field(i).to_numpy() for i in range(2))
                again = hits.values.field(2)
                place = np.concatenate([place, again.flatten().to_numpy()])
                source = np.concatenate([source, np.repeat(source, again.value_lengths().fill_null(0).to_numpy())])
                place, order = np.unique(place, return_index=True)
                source = source[order]
                first = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 1) | (np.diff(source) != 0)]))
                lengths = np.diff(first, append=len(place)) + size - 1
                out.append([{"start": a, "n_words": n, "source_doc": d} for a, n, d in zip(place[first].tolist(), lengths.tolist(), source[first].tolist(), strict=True)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, schema.field("spans").type)], schema=schema)

    hits = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("place", "source_doc", "again")).alias("hits"))
    return stored(hits.mapInArrow(compact, "doc_id long, spans array<struct<start:int,n_words:int,source_doc:long>>"))


def covered(spans: pa.Scalar, n_words: int) -> np.ndarray:
    """Which words of a text lie in one of its spans."""
    turns = np.zeros(n_words + 1, np.int64)
    if spans.is_valid and len(spans.values):
        starts, sizes = (spans.values.field(i).to_numpy() for i in range(2))
        np.add.at(turns, starts, 1)
        np.add.at(turns, starts + sizes, -1)
    return np.cumsum(turns[:-1]) > 0
