"""Groups of near-duplicate documents: an exact Jaccard join over word shingles.

Every document is its set of distinct five-word shingles. Two sets link when
they share three quarters of their union. Lists of sets that share one of
their rarest shingles give the candidates, and most of a list is skipped:

* by position: where two sets meet tells how much they can still share;
* by relation: each set is compared with one leader of its list first. Sets
  that end in one group need no further comparison, and how far two sets are
  from their leader bounds how far they are from each other;
* by parity: a short bit string per set bounds from below how many shingles
  two sets do not share.

The rest is compared in full, so no link is lost. Of equal sets only the first
is listed; the others are linked with it directly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.llm.few import join_few, marked, stored
from hardwood.llm.words import SPACED_FOLDED, as_batch, documents, hash_runs, hash_words, id_and_text, release_batches, shingle_set, texts_of

SHINGLE_WORDS = 5
#: Sets link from this share of their union, in hundredths.
LINKED = 75
#: Shingles whose frequency is known to every task; the others count as rare. Bounds a broadcast, not the result.
FREQUENT = 200_000
FREQUENT_FROM = 4
SHINGLES_PER_COUNT = 1_000_000
#: What a list entry holds: shingle, doc_id, size of the set, place in its order.
ENTRY = [np.dtype(t) for t in ("<u8", "<i8", "<i4", "<i4")]
#: Columns of a list: each set beside the list's leader.
LISTED = ["key", "leader", "leader_n", "leader_place", "doc_id", "n", "place"]
#: Buckets grow in number with the input, not in size.
ENTRIES_PER_BUCKET = 1 << 18
BUCKETS_PER_TASK = 2
PAIRS_PER_BATCH = 1 << 18
PARTNERS_PER_TASK = 500
#: Bits of a set's sketch for each of its shingles, at least.
SKETCH_BITS = 4
#: 64-bit words in a set's parity string. More words rule out more pairs of large sets.
PARITY_WORDS = 8


def prefix_size(n: int) -> int:
    """How many of a set's first shingles must meet any linked set's first shingles."""
    return n - -(-LINKED * n // 100) + 1


def set_id(shingles: np.ndarray) -> int:
    return int(hash_runs(shingles, len(shingles)).view(np.int64)[0])


def shingles_of(text: bytes | None) -> np.ndarray:
    return shingle_set(hash_words(text, SPACED_FOLDED).hashes, SHINGLE_WORDS)


def parity(shingles: np.ndarray, size: int = 64 * PARITY_WORDS) -> bytes:
    """One bit for each of ``size`` slots: whether an odd number of shingles falls into it.

    Shingles that two sets share cancel out, so two strings differ in at most
    as many bits as there are shingles in just one of the sets.
    """
    slots = np.bincount((shingles >> np.uint64(24)).astype(np.int64) % size, minlength=size)
    return np.packbits(slots & 1).tobytes()


def sketch(shingles: np.ndarray) -> bytes:
    """A parity string that grows with the set, for pairs that a short one does not decide."""
    return parity(shingles, max(64 * PARITY_WORDS, 1 << (SKETCH_BITS * len(shingles)).bit_length()))


def bits_apart(left: np.ndarray, right: np.ndarray) -> int:
    """In how many bits two sketches differ. The longer one is folded: its slots are the other's, several times over."""
    if len(left) > len(right):
        left, right = right, left
    return int(np.bitwise_count(left ^ np.bitwise_xor.reduce(right.reshape(-1, len(left)))).sum())


def describe_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id, parity and sketch of every document; set_id is null for empty sets.

    The same pass counts shingles: some rows also carry, in keys and counts,
    those that several documents around them have among their first by hash.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("parity", pa.binary()),
        ("sketch", pa.binary()), ("keys", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held, total = [], [], 0
            for doc_id, text in zip(batch["doc_id"], texts_of(batch), strict=True):
                shingles = shingles_of(text)
                # Lists start from a set's first shingles by hash.
                held.append(shingles[:2 * len(shingles) // 5 + 1])
                total += len(held[-1])
                repeated = (None, None)
                if total >= SHINGLES_PER_COUNT or len(rows) == len(batch) - 1:
                    repeated = repeated_shingles(held)
                    held, total = [], 0
                rows.append((doc_id.as_py(), len(shingles), set_id(shingles) if len(shingles) else None, parity(shingles), sketch(shingles), *repeated))
            yield as_batch(rows, schema)

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_id long, parity binary, sketch binary, keys array<long>, counts array<long>")


def repeated_shingles(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that stand in several of these sets, and in how many."""
    keys, counts = np.unique(np.concatenate(sets), return_counts=True)
    return keys[counts > 1].view(np.int64), counts[counts > 1]


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Columns of ``ENTRY`` as one value. Bytes of equal weight stand together, which compresses well."""
    return b"".join(c.astype(t, copy=False).view(np.uint8).reshape(len(c), -1).T.tobytes() for c, t in zip(columns, ENTRY, strict=True))


def unpack(value: pa.Scalar) -> list[np.ndarray]:
    data, at, columns = np.frombuffer(value.as_buffer(), np.uint8), 0, []
    n = len(data) // sum(t.itemsize for t in ENTRY)
    for t in ENTRY:
        planes = data[at:at + n * t.itemsize].reshape(t.itemsize, n)
        columns.append(np.ascontiguousarray(planes.T).view(t)[:, 0])
        at += n * t.itemsize
    return columns


def prefixes(docs: DataFrame, frequent, buckets: int) -> DataFrame:
    """The rarest shingles of every set, many packed in a row: bucket and entries.

    An entry is a shingle, its doc_id, the set's size and the shingle's place in
    the set's order. All sets are ordered alike, by the known frequency of a
    shingle and then by its hash. A shingle's hash also decides its bucket. Of
    equal sets that meet in one batch, only the first is listed.
    """
    width = -(-(1 << 64) // buckets)
    limits = np.array([i * width for i in range(1, buckets) if i * width < 1 << 64], np.uint64)

    def packed(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(c) for c in zip(*held, strict=True)]
        order = np.argsort(columns[0])
        columns = [c[order] for c in columns]
        cuts = [0, *np.searchsorted(columns[0], limits).tolist(), len(order)]
        rows = [(i, pack([c[low:high] for c in columns])) for i, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)) if low < high]
        yield as_batch(rows, pa.schema([("bucket", pa.int64()), ("entries", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = frequent.value
        held: list[tuple[np.ndarray, ...]] = []
        rows = 0
        for batch in batches:
            seen: set[int] = set()
            for doc_id, text in zip(batch["doc_id"], texts_of(batch), strict=True):
                shingles = shingles_of(text)
                if not len(shingles) or (name := set_id(shingles)) in seen:
                    continue
                seen.add(name)
                n = len(shingles)
                if len(keys):
                    at = np.minimum(np.searchsorted(keys, shingles), len(keys) - 1)
                    shingles = shingles[np.argsort(np.where(keys[at] == shingles, counts[at], 0), kind="stable")]
                size = prefix_size(n)
                held.append((shingles[:size], np.full(size, doc_id.as_py(), np.int64), np.full(size, n, np.int32), np.arange(size, dtype=np.int32)))
                rows += size
                if rows >= ENTRIES_PER_BUCKET:
                    yield from packed(held)
                    held, rows = [], 0
        if held:
            yield from packed(held)

    return docs.mapInArrow(run, "bucket long, entries binary")


def frequent_shingles(described: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, with their counts.

    Counts leave out stretches of documents that have a shingle only once. They
    settle the order of shingles, and thereby the work, not the result.
    """
    counted = described.filter("keys is not null").select(F.inline(F.arrays_zip("keys", "counts"))).toDF("key", "n")
    counts = counted.groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= FREQUENT_FROM)
    table = counts.orderBy(F.desc("n"), "key").limit(FREQUENT).toPandas()
    keys = table["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["n"].to_numpy(np.int64)[order]


def may_link(n: Column, place: Column, other_n: Column, other_place: Column) -> Column:
    """Whether two sets whose first common shingle stands at these places can be alike enough."""
    most = F.least(n - place, other_n - other_place)
    return (100 + LINKED) * most >= LINKED * (n + other_n)


def settle(leaders: list[np.ndarray] | None, held: list[list[np.ndarray]]) -> tuple[list[np.ndarray], pa.RecordBatch]:
    """The leaders after these entries, and the entries that follow a leader."""
    columns = [np.concatenate(c) for c in zip(*([leaders] if leaders else []), *held, strict=True)]
    known = len(leaders[0]) if leaders else 0
    order = np.argsort(columns[0], kind="stable")
    key = columns[0][order]
    again = np.concatenate([[False], key[1:] == key[:-1]])
    listed = again | np.append(again[1:], False)
    single, order = order[~listed], order[listed]
    # Known leaders stay in front; otherwise the smallest id leads.
    order = order[np.lexsort((columns[1][order], order >= known, columns[0][order]))]
    key, doc_id, n, place = (c[order] for c in columns)
    begins = np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]
    first = np.maximum.accumulate(np.where(begins, np.arange(len(key)), 0))
    new = ~begins & (doc_id != doc_id[first])
    out = [key[new].view(np.int64), *(c[first[new]] for c in (doc_id, n, place)), *(c[new] for c in (doc_id, n, place))]
    kept = np.concatenate([single, order[begins]])
    return [c[kept] for c in columns], pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in out], LISTED)


def lists_with_leaders(found: DataFrame, buckets: int) -> DataFrame:
    """Each set of a shared list beside the list's leader, its first set.

    A task holds a bounded number of entries and then keeps leaders only, so a
    list may be of any length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, leaders, held, rows = None, None, [], 0
        for batch in batches:
            release_batches()
            for number, entries in zip(batch["bucket"].to_pylist(), batch["entries"], strict=True):
                if held and (number != bucket or rows >= 2 * ENTRIES_PER_BUCKET):
                    leaders, out = settle(leaders, held)
                    yield out
                    held, rows = [], 0
                if number != bucket:
                    bucket, leaders = number, None
                held.append(unpack(entries))
                rows += len(held[-1][0])
        if held:
            yield settle(leaders, held)[1]

    ordered = found.repartition(buckets // BUCKETS_PER_TASK + 1, "bucket").sortWithinPartitions("bucket")
    return ordered.mapInArrow(run, ", ".join(f"{c} long" for c in LISTED))


def load_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text as bytes: the high 48 bits of every hash, which tell two texts' shingles apart."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            sets = [shingles_of(t).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes() for t in texts_of(part)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def unpacked(value: pa.Scalar) -> np.ndarray:
    padded = np.zeros((len(value.as_buffer()) // 6, 8), np.uint8)
    padded[:, 2:] = np.frombuffer(value.as_buffer(), np.uint8).reshape(-1, 6)
    return padded.view(">u8")[:, 0].astype(np.uint64)


def compare(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """How many shingles each pair of documents (a, b) has in common, with the sizes of their sets.

    One set is held while all it is compared with pass by; a document with very
    many partners has a copy for every ``PARTNERS_PER_TASK`` of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.empty(0, np.uint64)
        for batch in batches:
            release_batches()
            found = []
            for a, b, shingles in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["shingles"], strict=True):
                other = unpacked(shingles)
                if b is None:
                    own = other
                    continue
                both = np.concatenate([own, other])
                both.sort(kind="stable")
                found.append((a, b, len(own), len(other), int((both[1:] == both[:-1]).sum())))
            columns = zip(*found, strict=True) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "a_n", "b_n", "common"])

    pairs = stored(pairs)
    parts = pairs.groupBy("a").agg(F.expr(f"count(*) div {PARTNERS_PER_TASK}").alias("last"))
    heads = parts.select("a", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("part"), F.lit(None).cast("long").alias("b"), F.col("a").alias("doc_id"))
    others = pairs.join(parts, "a").select("a", F.pmod(F.xxhash64("b"), F.col("last") + 1).alias("part"), "b", F.col("b").alias("doc_id"))
    wanted = heads.union(others)
    named = marked(docs, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")), "needed").filter("needed")
    sets = named.select("doc_id", "text").mapInArrow(load_sets, "doc_id long, shingles binary")
    rows = wanted.join(sets, "doc_id").select("a", "part", "b", "shingles").repartition("a", "part").sortWithinPartitions("a", "part", "b")
    return rows.select("a", "b", "shingles").mapInArrow(run, "a long, b long, a_n long, b_n long, common long")


def likely(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """``pairs`` (a, b) without those whose sketches differ too much for a link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(*(batch[c] for c in ("x", "y")), (batch["a_n"].to_numpy() + batch["b_n"].to_numpy()).tolist(), strict=True)
            near = [(100 + LINKED) * bits_apart(*(np.frombuffer(c.as_buffer(), np.uint64) for c in (x, y))) <= (100 - LINKED) * n for x, y, n in both]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    left = described.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("a_n"), F.col("sketch").alias("x"))
    right = described.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("b_n"), F.col("sketch").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "a_n", "b_n", "x", "y").mapInArrow(run, "a long, b long")


def linked(pairs: DataFrame) -> DataFrame:
    return pairs.filter(100 * F.col("common") >= LINKED * (F.col("a_n") + F.col("b_n") - F.col("common"))).select("a", "b")


def groups(links: DataFrame) -> DataFrame:
    """node and root, the smallest node it is connected with, for every end of a link.

    Each round takes the smallest root among neighbours and then that root's
    own root, so distances halve; rounds end when no root changes.
    """
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    ends = ends.union(ends.select("other", "node")).checkpoint()
    roots = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("root")).checkpoint()
    while True:
        near = ends.join(roots.select(F.col("node").alias("other"), "root"), "other").groupBy("node").agg(F.min("root").alias("near"))
        step = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = roots.select(F.col("node").alias("root"), F.col("root").alias("further"))
        step = step.join(jump, "root", "left").select("node", "old", F.least("root", "further").alias("root")).checkpoint()
        changed = step.filter(F.col("root") != F.col("old")).limit(1).count()
        roots = step.select("node", "root")
        if not changed:
            return roots


def second_leaders(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs (a, b) of each listed document with another leader of its list, if their groups differ.

    A list's second leader is chosen by hash, so a document that failed to
    link with its first leader meets many others over its lists, and most of a
    large group is settled without comparing all of it.
    """
    own = roots.select(F.col("node").alias("doc_id"), "root")
    rows = lists.select("key", "doc_id", "n", "place").join(own, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    leaders = rows.groupBy("key").agg(F.min_by(F.struct("doc_id", "n", "place", "root"), F.xxhash64("key", "doc_id")).alias("lead"))
    apart = (F.col("root") != F.col("lead.root")) & may_link(F.col("n"), F.col("place"), F.col("lead.n"), F.col("lead.place"))
    return rows.join(leaders, "key").filter(apart).select(F.least("doc_id", "lead.doc_id").alias("a"), F.greatest("doc_id", "lead.doc_id").alias("b")).distinct()


def unsettled_pairs(lists: DataFrame, compared: DataFrame, roots: DataFrame, described: DataFrame) -> DataFrame:
    """Pairs of one list that neither groups, sizes, places, leader nor parity decide: a, b."""
    far = compared.select(F.col("a").alias("leader"), F.col("b").alias("doc_id"), (F.col("a_n") + F.col("b_n") - 2 * F.col("common")).alias("far"))
    own = roots.select(F.col("node").alias("doc_id"), "root")
    rows = lists.select("key", "leader", "doc_id", "n", "place").join(far, ["leader", "doc_id"], "left").join(own, "doc_id", "left")
    rows = rows.select("key", "doc_id", "n", "place", F.coalesce("far", F.lit(-1)).alias("far"), F.coalesce("root", "doc_id").alias("root"))
    open_keys = rows.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").select("key")

    def pairs(columns: list[np.ndarray]) -> Iterator[np.ndarray]:
        name, n, place, far, root, bits = (c[np.argsort(columns[1], kind="stable")] for c in columns)
        # Sorted by size: no set links with one beyond 4/3 of its own.
        last = np.searchsorted(n * LINKED, n * 100, "right")
        step = max(1, PAIRS_PER_BATCH // len(n))
        for at in range(0, len(n), step):
            i, j = np.meshgrid(np.arange(at, min(at + step, len(n))), np.arange(at, last[min(at + step, len(n)) - 1]), indexing="ij")
            i, j = (x[j > i] for x in (i, j))
            both = LINKED * (n[i] + n[j])
            keep = (root[i] != root[j]) & ((100 + LINKED) * np.minimum(n[i] - place[i], n[j] - place[j]) >= both)
            keep &= (far[i] < 0) | (far[j] < 0) | ((100 + LINKED) * np.abs(far[i] - far[j]) <= (100 - LINKED) * (n[i] + n[j]))
            i, j = i[keep], j[keep]
            apart = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1, dtype=np.int64)
            near = (100 + LINKED) * apart <= (100 - LINKED) * (n[i] + n[j])
            a, b = name[i[near]], name[j[near]]
            yield np.stack([np.minimum(a, b), np.maximum(a, b)])

    def once(found: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Pairs meet in many lists, so a task drops what it has listed just before."""
        held, size = [], 0
        for pairs in found:
            held.append(pairs)
            size += pairs.shape[1]
            if size >= 2 * PAIRS_PER_BATCH:
                held = [np.unique(np.concatenate(held, axis=1), axis=1)]
                size = held[0].shape[1]
                if size >= PAIRS_PER_BATCH:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, held[0])], ["a", "b"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(np.concatenate(held, axis=1), axis=1))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            bits = np.frombuffer(b"".join(batch["parity"].to_pylist()), np.uint64).reshape(-1, PARITY_WORDS)
            columns = [*(c.to_numpy() for c in batch.columns[:-1]), bits]
            columns = columns if held is None else [np.concatenate(x) for x in zip(held, columns, strict=True)]
            cuts = [0, *(np.flatnonzero(np.diff(columns[0])) + 1).tolist()]
            for low, high in zip(cuts, cuts[1:], strict=False):
                yield from pairs([c[low:high] for c in columns[1:]])
            held = [c[cuts[-1]:] for c in columns]
        if held is not None:
            yield from pairs(held[1:])

    rows = rows.join(open_keys, "key").join(described.select("doc_id", "parity"), "doc_id")
    ordered = rows.select("key", "doc_id", "n", "place", "far", "root", "parity").repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(lambda batches: once(run(batches)), "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of every document: doc_id, n_shingles, component_id.

    component_id is the smallest doc_id that can be reached over links, the
    document itself included. Words are read in lower case; a text of fewer
    than five words is one shingle. Null and blank texts have no shingles and
    link with nothing, nor do rows without an id.
    """
    rows = id_and_text(docs)
    described = stored(describe_sets(rows))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(described))
    shingles = described.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = prefix_size(shingles) // ENTRIES_PER_BUCKET + 1
    equal = described.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("a"))
    equal = stored(described.select("set_id", "doc_id").join(equal, "set_id").filter("doc_id > a").select("a", F.col("doc_id").alias("b")))
    distinct = join_few(rows.filter("doc_id is not null"), equal.select(F.col("b").alias("doc_id")), "left_anti")
    lists = stored(lists_with_leaders(prefixes(distinct, frequent, buckets), buckets))

    first = lists.filter(may_link(F.col("n"), F.col("place"), F.col("leader_n"), F.col("leader_place")))
    compared = compare(first.select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct(), rows).checkpoint()
    links = linked(compared)
    links = stored(links.union(linked(compare(likely(second_leaders(lists, groups(links)), described), rows))))
    rest = linked(compare(likely(unsettled_pairs(lists, compared, groups(links), described), described), rows))
    roots = groups(links.union(rest).union(equal))
    placed = described.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return placed.select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document of each group of near-duplicates."""
    copies = near_duplicates(docs).filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return join_few(docs, stored(copies), "left_anti").select(*docs.columns)


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents in the corpus."""
    return near_duplicates(documents(spark, sf_dir))
