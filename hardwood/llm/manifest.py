"""Merkle manifest of a data set: digests that prove every row is unchanged.

Each row has a digest, its leaf. The leaves of a source stand in order, and
every ``FANOUT`` consecutive nodes are hashed into one of the next level,
until one node is left for the source. The nodes of all sources are hashed
into one root in the same way.

The proof of a leaf is the digests beside its way to the root. Proofs are found
by pointer jumping: every node knows some ancestor and the digests on the way
there. Joining that table with itself doubles the distance, so a few joins take
all nodes to the root. Rows of one run of leaves share the way of their parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hardwood.llm.few import stored

FANOUT = 16
#: Columns a leaf covers, in order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "struct<before: string, after: string>"
ROOT = "root"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value; a null is a dash."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, order: list[str], group: str | None = None) -> DataFrame:
    """``rows`` with ``place``, from 0 in the given order, counted within ``group`` if one is given.

    Rows are sorted over all partitions. How many stand in earlier partitions
    comes from one count for each partition and group, so no group needs to fit
    in one task.
    """
    keys = [*([group] if group else []), *order]
    # Spark samples its input to find the ranges, so it is worked out once before.
    dealt = stored(stored(rows).repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    own = F.col(group) if group else F.lit(0)
    parts = dealt.groupBy(own.alias("own"), part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = F.expr("coalesce(sum(n) over (partition by own order by part rows between unbounded preceding and 1 preceding), 0)")
    offsets = parts.select("own", "part", (earlier - F.col("first")).alias("offset"))
    found = dealt.join(offsets, own.eqNullSafe(F.col("own")) & (part == F.col("part")))
    return found.withColumn("place", F.col("at") + F.col("offset")).drop("at", "own", "part", "offset")


def hashed(digests: Column) -> Column:
    """The digest of several digests, joined as text."""
    return F.sha2(F.array_join(digests, ""), 256)


def node(tree: Column | None, level: int, place: Column, count: Column) -> Column:
    """The name of a node. The last node of a source is a leaf of the tree of sources, whose last is the root."""
    if tree is None:
        return F.when(count == 1, F.lit(ROOT)).otherwise(F.concat_ws("/", F.lit("sources"), F.lit(level), place))
    return F.when(count == 1, F.concat_ws("/", F.lit("sources"), F.lit(0), tree)).otherwise(F.concat_ws("/", tree, F.lit(level), place))


def climb(nodes: DataFrame, most: int, trees: bool) -> tuple[DataFrame, list[DataFrame]]:
    """Hash levels until every tree has one node.

    ``nodes`` has tree, place, digest and count, the nodes of that level in its
    tree, of which ``most`` is the largest. Returns the last nodes (tree,
    digest), and each other node's step to its parent: node, ancestor, path.
    """
    level, tops, steps = 0, [], []
    tree = F.col("tree") if trees else None
    while True:
        tops.append(nodes.filter("count = 1").select("tree", "digest"))
        if most <= 1:
            return reduce(DataFrame.union, tops), steps
        runs = runs_of(nodes.filter("count > 1"), [])
        up = F.ceil(F.col("count") / FANOUT)
        parent = node(tree, level + 1, F.col("run"), up)
        member = F.posexplode("members").alias("at", "member")
        below = runs.select("*", member).select(
            node(tree, level, F.col("member.place"), F.col("count")).alias("node"), parent.alias("ancestor"),
            F.array(beside(F.col("members"), F.col("at"))).alias("path"),
        )
        steps.append(below)
        nodes = stored(runs.select("tree", F.col("run").alias("place"), hashed(F.col("members.digest")).alias("digest"), up.alias("count")))
        most, level = -(-most // FANOUT), level + 1


def runs_of(nodes: DataFrame, carried: list[str]) -> DataFrame:
    """Consecutive nodes of a tree: tree, run, count and members in order, with their place, digest and ``carried`` columns."""
    run = F.expr(f"place div {FANOUT}")
    members = F.array_sort(F.collect_list(F.struct("place", "digest", *carried)))
    return nodes.groupBy("tree", run.alias("run"), "count").agg(members.alias("members"))


def beside(members: Column, at: Column) -> Column:
    """The digests of a run before and after one of its members, joined as text."""
    digests = members["digest"]
    return F.struct(
        F.array_join(F.slice(digests, F.lit(1), at), "").alias("before"),
        F.array_join(F.slice(digests, at + 2, F.lit(FANOUT)), "").alias("after"),
    )


def jump(steps: DataFrame, height: int) -> DataFrame:
    """Ways to the root from steps to parents; each join doubles how far a way reaches."""
    ways, reach = stored(steps), 1
    while reach < height:
        open_ways = ways.filter(F.col("ancestor") != ROOT)
        further = ways.select(F.col("node").alias("ancestor"), F.col("ancestor").alias("next"), F.col("path").alias("rest"))
        doubled = open_ways.join(further, "ancestor").select("node", F.col("next").alias("ancestor"), F.concat("path", "rest").alias("path"))
        ways, reach = stored(doubled.union(ways.filter(F.col("ancestor") == ROOT))), 2 * reach
    return ways


def prove(leaves: DataFrame) -> DataFrame:
    """The proof of every leaf: ``leaves`` with subroot, root and proof.

    ``leaves`` has source, doc_id and leaf, a digest in hex; other columns are
    kept, and none may be named like those added. Within a source, leaves stand
    by doc_id, nulls first and equal ids by digest; rows without a source form
    one. proof lists the steps from the leaf to the root, each with the digests
    that stand before and after the node, joined as text.
    """
    carried = [c for c in leaves.columns if c not in ("source", "leaf")]
    placed = numbered(leaves, ["doc_id", "leaf"], "source")
    sizes = stored(placed.groupBy("source").agg(F.count("*").alias("count")))
    sources = stored(numbered(sizes, ["source"]).withColumnRenamed("place", "tree"))
    n_sources, most = sources.agg(F.count("*"), F.max("count")).first()
    named = sources.select(F.col("source").alias("own"), "tree", "count")
    nodes = placed.withColumnRenamed("leaf", "digest").join(named, F.col("source").eqNullSafe(F.col("own"))).drop("own")
    runs = stored(runs_of(nodes, ["source", *carried]))

    # Above the leaves, every run of them is one node. A source of one leaf has none: its leaf is its subroot.
    up = F.ceil(F.col("count") / FANOUT)
    first = F.when(F.col("count") == 1, F.col("members")[0]["digest"]).otherwise(hashed(F.col("members.digest")))
    above = stored(runs.select("tree", F.col("run").alias("place"), first.alias("digest"), up.alias("count")))
    subroots, steps = climb(above, -(-(most or 0) // FANOUT), trees=True)
    subroots = stored(subroots)
    roots, more = climb(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), "digest", F.lit(n_sources).alias("count")), n_sources, trees=False)
    root = roots.select(F.col("digest").alias("root"))

    own = node(F.col("tree"), 0, F.col("run"), up)
    own = F.when(F.lit(n_sources == 1) & (up == 1), F.lit(ROOT)).otherwise(own)
    runs = runs.withColumn("node", own)
    if steps or more:
        named_root = F.when(F.lit(n_sources == 1) & (F.col("ancestor") == "sources/0/0"), F.lit(ROOT)).otherwise(F.col("ancestor"))
        ways = jump(reduce(DataFrame.union, [*steps, *more]).withColumn("ancestor", named_root), len(steps) + len(more))
        runs = runs.join(ways.select("node", "path"), "node", "left")
    else:
        runs = runs.withColumn("path", F.lit(None).cast(f"array<{STEP}>"))
    runs = runs.join(subroots.withColumnRenamed("digest", "subroot"), "tree").join(F.broadcast(root))
    rows = runs.select("count", "members", "path", "subroot", "root", F.posexplode("members").alias("at", "member"))
    nothing = F.array().cast(f"array<{STEP}>")
    beneath = F.when(F.col("count") > 1, F.array(beside(F.col("members"), F.col("at")))).otherwise(nothing)
    return rows.select(
        *(F.col("member")[c].alias(c) for c in carried), F.col("member.source").alias("source"), F.col("member.digest").alias("leaf"),
        "subroot", "root", F.concat(beneath, F.coalesce("path", nothing)).alias("proof"),
    )


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def verify(docs: DataFrame, received: Column) -> DataFrame:
    """Check texts as received against the manifest of ``docs``.

    ``received`` gives the text that arrived for each row. Columns: doc_id,
    leaf, subroot, root and proof_sha256 (a digest of the proof's digests) of the
    row as it was, folded_root, which the received text leads to, and verified.
    One row per input row; rows may repeat, and any column may be null.
    """
    own = [F.col(c) for c in COVERED]
    leaves = docs.select("doc_id", "source", row_digest(*own).alias("leaf"), row_digest(*own[:-1], received).alias("seen"))
    rows = prove(leaves)
    digests = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    folded = rows.select("doc_id", "leaf", "subroot", "root", F.sha2(digests, 256).alias("proof_sha256"), fold(F.col("seen"), F.col("proof")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
