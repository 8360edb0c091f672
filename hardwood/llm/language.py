"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.llm.words import as_batch, documents

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
MAX_LANGUAGES = 512
UNKNOWN = "und"
#: Evidence of this many n-grams is taken as independent; longer texts get no surer than that.
SURE_AT = 60
SLICE_CHARS = 1 << 18
_LETTER = regex.compile(r"\p{L}")
_STEPS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def grams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the character n-grams of every order, slice by slice."""
    text = text.lower()
    for at in range(0, len(text), SLICE_CHARS):
        codes = np.frombuffer(text[at:at + SLICE_CHARS].encode("utf-32-le", "replace"), np.uint32)
        for order in ORDERS:
            n = len(codes) - order + 1
            if n <= 0:
                break
            mixed = codes[:n] * _STEPS[0] + np.uint32(order)
            for j in range(1, order):
                mixed = (mixed ^ (mixed >> np.uint32(15))) * _STEPS[1] + codes[j:j + n] * _STEPS[2]
            yield ((mixed ^ (mixed >> np.uint32(13))) * _STEPS[0]) >> np.uint32(16)


def count_grams(labelled: DataFrame) -> DataFrame:
    """How often each n-gram bucket occurs in each language: lang, bucket, n."""
    schema = pa.schema([("lang", pa.string()), ("bucket", pa.int32()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                total = totals[lang.as_py()]
                for found in grams(text.as_py()):
                    if len(found) > BUCKETS // 4:
                        total += np.bincount(found, minlength=BUCKETS)
                    else:
                        np.add.at(total, found, 1)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])], schema=schema)

    counted = labelled.select("lang", "text").mapInArrow(run, "lang string, bucket int, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities per bucket, learned from every row with a text and a lang.

    The matrix has MAX_LANGUAGES columns at most; more values in ``lang`` are an error.
    """
    labelled = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    table = count_grams(labelled).limit(MAX_LANGUAGES * BUCKETS).toPandas()
    langs = sorted(table["lang"].unique())
    if len(langs) >= MAX_LANGUAGES:
        raise ValueError(f"lang has {MAX_LANGUAGES} values or more")
    counts = np.full((BUCKETS, len(langs)), 0.5)
    counts[table["bucket"], np.searchsorted(langs, table["lang"]) if len(langs) else []] += table["n"]
    return langs, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The likeliest language of every whole text.

    Returns the ``keep`` columns, lang_pred and score, the probability of that
    language. Null texts, texts without a letter, and any text when no language
    was learned give ``und`` and 0. Equal scores go to the first name in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def one(text: str | None, langs: list[str], matrix: np.ndarray) -> tuple[str, float]:
        if not langs or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0
        total, n = np.zeros(len(langs)), 0
        for found in grams(text):
            total += matrix[found].sum(axis=0, dtype=np.float64)
            n += len(found)
        total *= min(1.0, SURE_AT / n)
        odds = np.exp(total - total.max())
        return langs[int(odds.argmax())], float(odds.max() / odds.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, matrix = shared.value
        schema = pa.schema([("lang_pred", pa.string()), ("score", pa.float64())])
        for batch in batches:
            found = as_batch([one(text.as_py(), langs, matrix) for text in batch["text"]], schema)
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in keep], *found.columns], [*keep, *schema.names])

    frame = docs.select(*keep, F.col("text").cast("string").alias("text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema.fields[:-1])
    return frame.mapInArrow(run, f"{kept}, lang_pred string, score double")


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a quarter of them.

    Documents whose crc32 of the id leaves 2 modulo 4 are held out from
    learning, so comparing lang_pred with lang on them gives the accuracy.
    """
    docs = documents(spark, sf_dir).select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    return predict(docs, fit(docs.filter(~F.col("held_out"))), keep=("doc_id", "held_out"))
