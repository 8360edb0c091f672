"""Phrases, piece vocabularies and the manifest against brute force and the library.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hardwood.llm import collocations, manifest, pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place int, leaf string, at int, phrase string, own int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Documents with nulls, repeated ids and rows, and columns named like those the operators use."""
    rng = random.Random(2)
    words = ["new", "York", "of", "the", "big", "apple", "café", "x", "中国", "12"]
    prose = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(n))
    texts = [None, "", " \n", "one", "New York. " * 400, *(prose(rng.randrange(1, 400)) for _ in range(60))]
    texts += [texts[-1] + "more", texts[-1], texts[-1]]
    out = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b", "é"][i % 4] if i < 50 else "a", len(t or "") if i % 5 else None) for i, t in enumerate(texts)]
    out += [(None, "no id", "en", "a", 5), out[7], out[7]]
    return [(*row, 1, "x", 2, "y", 3) for row in out]


def phrases(rows: list[tuple], least: int, reported: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for part in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", part)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, known in counts.items():
        found = {p: a for p, a in known.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + n] for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * known[p[i:i + n]]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, _, left, right = min((2_000_000 * a // (known[p[:k]] + known[p[k:]]), k, known[p[:k]], known[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        total = sum(a for p, a in known.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, total, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:reported], 1)]
    return sorted(out)


@pytest.mark.parametrize(("least", "reported"), [(3, 2000), (30, 5)])
def test_phrases_match_brute_force(spark, rows, least, reported):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in collocations.mine(docs, least, reported).collect())
    assert got and got == phrases(rows, least, reported)
    assert collocations.mine(docs.limit(0)).count() == 0


def test_chunks_hold_every_run_of_words_once():
    rng = random.Random(4)
    text = " ".join(rng.choice("abcdefgh") + rng.choice("ijk") for _ in range(3000)).encode()
    chunks, own = collocations.cut(text)
    runs = [tuple(c.split()[i:i + 4]) for c, n in zip(chunks, own, strict=True) for i in range(n)]
    words = text.split()
    assert len(chunks) > 10 and runs == [tuple(words[i:i + 4]) for i in range(len(words))]
    assert set(chunks[1:-1]) <= set(collocations.cut(b"other words before " + text)[0])


@pytest.fixture(scope="module")
def library():
    return pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Pieces(pieces.read_model())


def test_pieces_equal_the_library(vocabulary, library):
    rng = random.Random(1)
    letters = [" ", "  ", "    ", "▁", "a", "t", "h", "e", "in", "ing", "g", "\n", "\t", "é", "́", "中", "国", "0", "😀", "<s>", "\0", "�"]
    texts = ["", " ", "x" * 70_000, "a b" * 60_000, " " * 1000, *("".join(rng.choices(letters, k=rng.randrange(1, 40))) for _ in range(3000))]
    texts += ["".join(rng.choices(vocabulary.texts, k=9)) for _ in range(2000)]
    for text in texts:
        ids = np.concatenate([*vocabulary.encode(text)])
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert "".join(pieces.decoded(vocabulary, [ids])) == library.decode(ids.tolist())


def test_any_ids_decode_as_in_the_library(vocabulary, library):
    rng = random.Random(6)
    for _ in range(5000):
        ids = [rng.choice([rng.randrange(32_000), rng.randrange(3, 259), 0, 1, 2, 259]) for _ in range(rng.randrange(1, 9))]
        assert "".join(pieces.decoded(vocabulary, [np.array([i]) for i in ids])) == library.decode(ids)


def test_documents_go_through_pieces_and_back(spark, rows, library):
    docs = spark.createDataFrame(rows, SCHEMA)
    ids = pieces.encode(docs)
    known = {r[0]: r[1] or "" for r in rows}
    assert {r.doc_id: r.text for r in pieces.decode(ids).collect()} == known
    for r in pieces.digest(docs).collect():
        expected = library.encode(known[r.doc_id], add_bos=True, add_eos=True)
        assert (r.n_tokens, r.ids_sha256) == (len(expected), hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(known[r.doc_id].encode()).hexdigest()
    assert pieces.decode(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")).first().text is None
    assert pieces.digest(docs.limit(0)).count() == 0


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], text)))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The last digest over some nodes, and the digests beside each node's way there."""
    ways, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for start in below[i]:
                    ways[start].append(([nodes[j] for j in run if j < i], [nodes[j] for j in run if j > i]))
        nodes, below = [digest(*(nodes[i] for i in run)) for run in runs], [[s for i in run for s in below[i]] for run in runs]
    return nodes[0], ways


def manifest_of(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, s or ""))
    ordered = [sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1]))) for s in sources]
    trees = [tree([leaf(r, r[1]) for r in own]) for own in ordered]
    root, above = tree([top for top, _ in trees])
    out = []
    for own, (top, ways), rest in zip(ordered, trees, above, strict=True):
        for r, way in zip(own, ways, strict=True):
            seen = leaf(r, r[1] and r[1].replace("w", "W"))
            for before, after in way + rest:
                seen = digest(*before, seen, *after)
            out.append((r[0], leaf(r, r[1]), top, root, digest(*(d for b, a in way + rest for d in b + a)), seen, seen == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("kept", ["true", "source = 'a'", "source = 'a' and doc_id = 9", "doc_id in (1, 2, 3)"])
def test_manifest_finds_changed_texts(spark, rows, kept):
    docs = spark.createDataFrame(rows, SCHEMA).filter(kept)
    got = manifest.verify(docs, F.translate("text", "w", "W")).collect()
    rows = [tuple(r) for r in docs.collect()]
    assert got and sorted(map(tuple, got), key=str) == manifest_of(rows)


def test_manifest_of_many_rows_and_of_none(spark):
    docs = spark.range(9000).selectExpr("id as doc_id", "concat('text ', id) as text", "'en' as lang", "if(id % 3 = 0, concat('s', id % 60), 'hot') as source", "6L as n_chars")
    checked = manifest.verify(docs, F.when(F.col("doc_id") == 77, "forged").otherwise(F.col("text")))
    assert [r.doc_id for r in checked.filter("not verified").collect()] == [77] and checked.count() == 9000
    assert manifest.verify(docs.limit(0), F.col("text")).count() == 0
