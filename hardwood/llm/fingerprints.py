"""Document fingerprints: one-permutation MinHash in built-in Spark expressions.

Each distinct run of five words is hashed once; its low bits choose a bin and
the smallest rest stays there. Empty bins borrow from others in an order of
their own (optimal densification). Of each bin the low four bits are kept, as
one hexadecimal digit, and the likeness of two fingerprints is corrected for
digits that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hardwood.llm.words import documents

BINS = 256
DIGITS = 16
WORDS = 5
#: Borrowing tries this many random bins before it ranks all full ones.
PROBES = 24
ROWS_PER_RANGE = 2000
MAX_RANGES = 5000


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def shingles(text: Column) -> Column:
    """Hashes of all runs of five blank-separated words; a shorter text is one run."""
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")

    def runs(hashes: Column) -> Column:
        each = F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - (WORDS - 1), F.lit(0))),
            lambda h, i: F.xxhash64(h, *[F.get(hashes, i + j) for j in range(1, WORDS)]),
        )
        return F.when(F.size(hashes) >= WORDS, each).when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def bins(hashes: Column) -> Column:
    """The smallest hash of each bin, null where none fell.

    One marker per bin is sorted in with the hashes, so that the first entry of
    every bin stands at its place once repeats of a bin are dropped.
    """
    width = (1 << 63) // BINS
    keys = F.transform(hashes, lambda h: h.bitwiseAND(F.lit((1 << 63) - 1)))
    markers = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: i.cast("long") * F.lit(width) + F.lit(width - 1))
    bin_of = lambda x: F.shiftright(x, 63 - (BINS - 1).bit_length())
    firsts = let(F.sort_array(F.concat(keys, markers)), lambda s: F.filter(s, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(s, i - 1)))))
    return F.transform(firsts, lambda x: F.when(x % width != width - 1, x))


def densify(values: Column) -> Column:
    """Fill each empty bin from a full one, chosen by the empty bin's own random order."""
    def fill(v: Column) -> Column:
        full = F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda j: F.get(v, j).isNotNull())

        def borrow(full: Column) -> Column:
            def one(x: Column, i: Column) -> Column:
                probes = [F.get(v, F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(PROBES)]
                ranked = F.array_min(F.transform(full, lambda j: F.struct(F.xxhash64(i, j, F.lit(-1)), F.get(v, j).alias("value"))))
                return F.coalesce(x, *probes, ranked["value"])
            return F.transform(v, one)

        return let(full, borrow)

    return let(values, fill)


def fingerprint(text: Column) -> Column:
    """One hexadecimal digit per bin; a null or blank text gives an empty string."""
    digits = F.transform(densify(bins(shingles(text))), lambda x: F.substring(F.lit("0123456789abcdef"), F.xxhash64(x).bitwiseAND(F.lit(DIGITS - 1)).cast("int") + 1, F.lit(1)))
    return F.coalesce(F.array_join(digits, ""), F.lit(""))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of runs of words that two texts have in common, from 0 to 1.

    Unequal digits agree once in sixteen by chance, which is taken off. Two
    texts without words are alike; one with and one without are not.
    """
    same = F.aggregate(F.zip_with(F.split(left, ""), F.split(right, ""), lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    by_chance = 1 / DIGITS
    return (
        F.when(left == right, 1.0).when((left == "") | (right == ""), 0.0)
        .otherwise(F.greatest(F.lit(0.0), (same / BINS - by_chance) / (1 - by_chance)))
    )


def with_next(docs: DataFrame, column: str) -> DataFrame:
    """Each row with ``after``: the ``column`` of the next one in descending doc_id; the first follows the last.

    Ids are cut into ranges at ids that occur. The largest id of a range is
    also sent, as an extra last row, to the range above, which lacks only that
    one neighbour. So the order is global, but no task sorts more than a range.
    """
    count, top = docs.agg(F.count("doc_id"), F.max("doc_id")).first()
    ranges = min(MAX_RANGES, count // ROWS_PER_RANGE + 1)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [1.0])).first()[0]
    cuts = sorted({*(cuts or []), top or 0})
    ends = F.lit(cuts)
    # A binary search: how many cuts are smaller than the id.
    steps = F.lit([1 << b for b in range(len(cuts).bit_length() - 1, -1, -1)])
    home = F.aggregate(steps, F.lit(0), lambda at, s: F.when(F.get(ends, at + s - 1) < F.col("doc_id"), at + s).otherwise(at))
    own = F.struct(home.alias("range"), F.lit(False).alias("extra"))
    above = F.struct(((home + 1) % len(cuts)).alias("range"), F.lit(True).alias("extra"))
    spread = docs.select("*", F.inline(F.when(F.array_contains(ends, F.col("doc_id")), F.array(own, above)).otherwise(F.array(own))))
    order = Window.partitionBy("range").orderBy("extra", F.desc("doc_id"))
    return spread.withColumn("after", F.lead(column).over(order)).filter(~F.col("extra")).drop("range", "extra")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they look.

    The edited copy has its last third of characters replaced by the start of
    the next document's text. Null texts count as empty. Rows without an id are
    left out, since they have no place in the order.
    """
    rows = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = with_next(rows.select("doc_id", F.struct("text", fingerprint(F.col("text")).alias("fingerprint")).alias("own")), "own")
    size = F.char_length("own.text")
    cut = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("own.text", F.lit(1), size - cut), F.substring("after.text", F.lit(1), cut))
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "own.fingerprint", F.col("after.fingerprint").alias("next_fingerprint"))
    rows = rows.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def fingerprint_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of the whole corpus, with their likeness to edited and unrelated texts."""
    return compare_with_edits(documents(spark, sf_dir))
