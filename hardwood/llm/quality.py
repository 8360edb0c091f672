"""Quality and toxicity of documents, by hierarchical empirical Bayes.

A document's own evidence comes from two logistic models: one on the shape of
its text, one on words that labelled toxic documents use more than others. Its
site then shifts that evidence. A site's rate is estimated from all of its
documents and shrunk towards its host, and the host's towards the whole
corpus, the more so the fewer documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.llm.licences import LETTERS
from hardwood.llm.words import SPACED, alphabet, documents, hash_words, texts_of, unused_name

#: The models are fitted on this many labelled documents at most, chosen by a hash of the id.
FITTED_ON = 40_000
#: Words that tell toxic documents apart: seen in so many of them, and this far from chance.
MIN_DOCS = 5
MIN_SIGNIFICANCE = 5.0
MAX_WORDS = 5_000
RIDGE = 1.0
REJECT_FROM = 0.5
LINES = alphabet(b"\n")
SHAPES = 9


class Model(NamedTuple):
    """Both logistic models, with the words and weights of the second."""

    quality: np.ndarray
    toxicity: np.ndarray
    words: np.ndarray
    weights: np.ndarray


def shape(text: bytes, letters: np.ndarray) -> list[float]:
    """Measures of how a text is written, each about 0 to 1."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum() + counts[128:].sum(), counts[48:58].sum()
    blank = counts[[9, 10, 11, 12, 13, 32]].sum()
    symbols = counts[:128].sum() - upper - counts[97:123].sum() - digits - blank
    plain = counts[[33, 39, 44, 45, 46, 58, 59, 63]].sum()
    words, lines = hash_words(text, SPACED).hashes, hash_words(text, LINES).hashes
    size, n = max(1, len(text)), max(1, len(words))
    kinds, repeats = np.unique(words, return_counts=True)
    follow = float((words[1:] == words[:-1]).mean()) if len(words) > 1 else 0.0
    return [
        upper / max(1, upper + lower), (symbols - plain) / size * 5, plain / size * 5, digits / size * 5,
        len(kinds) / n, len(np.unique(lines)) / max(1, len(lines)), follow,
        float(repeats.max(initial=0)) / n, np.log1p(len(letters)) / 10,
    ]


def design(shapes: np.ndarray) -> np.ndarray:
    """Shapes with their squares and a constant."""
    return np.concatenate([np.ones((len(shapes), 1)), shapes, shapes ** 2], axis=1)


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton's method; starts from and shrinks to the overall rate."""
    rate = (y.sum() + 1) / (len(y) + 2)
    weights = np.zeros(x.shape[1])
    weights[0] = np.log(rate / (1 - rate))
    if not 0 < y.sum() < len(y):
        return weights
    penalty = np.full(x.shape[1], RIDGE)
    penalty[0] = 0
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty + 1e-9), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def telling_words(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words whose share of toxic documents is far from chance, sorted, with their log-odds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(texts_of(batch), batch["toxic"], strict=True):
                words = np.unique(hash_words(text, LETTERS).hashes).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.full(len(words), toxic.as_py(), np.int64))], ["word", "toxic"])

    total, toxic = labelled.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == total:
        return np.empty(0, np.uint64), np.empty(0)
    rate = toxic / total
    counts = labelled.select("text", "toxic").mapInArrow(run, "word long, toxic long").groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("k"))
    surprise = (F.col("k") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    found = counts.filter(F.col("k") >= MIN_DOCS).withColumn("surprise", surprise).filter(F.col("surprise") >= MIN_SIGNIFICANCE)
    table = found.orderBy(F.desc("surprise"), "word").limit(MAX_WORDS).toPandas()
    words = table["word"].to_numpy(np.int64).view(np.uint64)
    odds = np.log((table["k"] + rate) / (table["n"] - table["k"] + 1 - rate) * (1 - rate) / rate).to_numpy(float)
    order = np.argsort(words)
    return words[order], odds[order]


def evidence(text: bytes | None, words: np.ndarray, weights: np.ndarray) -> tuple[list[float], list[float]]:
    """The shape of a text, and the strongest and summed weight of its telling words."""
    own = hash_words(text, LETTERS).hashes
    told = [0.0, 0.0]
    if len(words) and len(own):
        at = np.unique(np.minimum(np.searchsorted(words, own), len(words) - 1)[np.isin(own, words)])
        if len(at):
            told = [float(weights[at].max()), float(np.log1p(weights[at].clip(0).sum()))]
    return shape(text or b"", own), told


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn both models from documents with labels quality and toxic (0 or 1); rows with a null label are left out."""
    chosen = labels.dropna(subset=["doc_id", "quality", "toxic"]).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FITTED_ON)
    labelled = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen.select("doc_id", "quality", "toxic")), "doc_id")
    words, weights = telling_words(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[*shapes, *told] for shapes, told in (evidence(t, words, weights) for t in texts_of(batch))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch["quality"], batch["toxic"]], ["x", "quality", "toxic"])

    labelled = labelled.select("text", F.col("quality").cast("int").alias("quality"), F.col("toxic").cast("int").alias("toxic"))
    table = labelled.mapInArrow(run, "x array<double>, quality int, toxic int").toPandas()
    x = np.array(table["x"].tolist(), float).reshape(-1, SHAPES + 2)
    told = np.concatenate([np.ones((len(x), 1)), x[:, SHAPES:]], axis=1)
    return Model(fit_logistic(design(x[:, :SHAPES]), table["quality"].to_numpy(float)), fit_logistic(told, table["toxic"].to_numpy(float)), words, weights)


def logit(p: Column) -> Column:
    bounded = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def shrunk_rates(sites: DataFrame, score: str) -> DataFrame:
    """Per host and path, the logit of its mean score over that of the corpus, after shrinking twice.

    How strongly to shrink follows from how much the groups differ beyond
    chance, so groups that do not differ take the rate of the level above.
    """
    paths = sites.select("host", "path", "n", F.col(score).alias("k"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("k").alias("host_k"))
    total, k = paths.agg(F.sum("n"), F.sum("k")).first()
    mean = (k or 0.0) / (total or 1)

    def strength(groups: DataFrame, n: str, k: str) -> float:
        chance = mean * (1 - mean)
        spread, size, count = groups.agg(F.sum(F.col(n) * (F.col(k) / F.col(n) - mean) ** 2), F.sum(n), F.count("*")).first()
        beyond = ((spread or 0.0) - (count or 0) * chance) / (size or 1)
        return min(1e6, chance / beyond) if beyond > 0 else 1e6

    host_strength, path_strength = strength(hosts, "host_n", "host_k"), strength(paths, "n", "k")
    hosts = hosts.select(F.col("host").alias("name"), ((F.col("host_k") + host_strength * mean) / (F.col("host_n") + host_strength)).alias("host_rate"))
    joined = paths.join(hosts, paths["host"].eqNullSafe(hosts["name"]))
    rate = (F.col("k") + path_strength * F.col("host_rate")) / (F.col("n") + path_strength)
    return joined.select("host", "path", (logit(rate) - logit(F.lit(mean))).alias("shift"))


def rate(docs: DataFrame, model: Model, host: str = "source", path: str = "lang") -> DataFrame:
    """``docs`` with good and toxic, both probabilities, and kept, the decision.

    ``host`` and ``path`` name the columns of a document's site; nulls form a
    site of their own. A null text is judged as an empty one. Input columns
    called good, toxic or kept are replaced.
    """
    docs = docs.drop("good", "toxic", "kept")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quality, toxicity, words, weights = shared.value
        for batch in batches:
            found = [evidence(t, words, weights) for t in texts_of(batch)]
            good = design(np.array([s for s, _ in found]).reshape(-1, SHAPES)) @ quality
            toxic = np.array([[1.0, *t] for _, t in found]).reshape(-1, 3) @ toxicity
            odds = [pa.array(1 / (1 + np.exp(-np.clip(v, -30, 30)))) for v in (good, toxic)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *odds], [*batch.schema.names, "good", "toxic"])

    def judged(rows: DataFrame) -> DataFrame:
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        return rows.mapInArrow(run, f"{fields}, good double, toxic double")

    sites = judged(docs.select(F.col(host).alias("host"), F.col(path).alias("path"), "text")).groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")).checkpoint()
    out = judged(docs)
    for score in ("good", "toxic"):
        shift, own_host, own_path = (unused_name(out, c) for c in ("site_shift", "site_host", "site_path"))
        table = shrunk_rates(sites, score).toDF(own_host, own_path, shift)
        out = out.join(table, out[host].eqNullSafe(table[own_host]) & out[path].eqNullSafe(table[own_path]), "left")
        out = out.withColumn(score, 1 / (1 + F.exp(-(logit(F.col(score)) + F.coalesce(shift, F.lit(0.0)))))).drop(shift, own_host, own_path)
    return out.withColumn("kept", (F.col("good") >= REJECT_FROM) & (F.col("toxic") < REJECT_FROM))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the low-quality and toxic ones."""
    return rate(docs, fit(docs, labels)).filter("kept").select(*docs.columns)


def rate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality and toxicity of every document of the corpus, and whether it is kept."""
    docs = documents(spark, sf_dir)
    model = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return rate(docs, model).select("doc_id", "good", "toxic", "kept")
