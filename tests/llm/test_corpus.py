"""Corpus operators against brute force, exact round trips and held-out rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hardwood.llm import bpe, decontamination, fingerprints, language, licences, passages, quality, repeats, shards, similar, substrings

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ner", "sut") for b in ("ra", "ti", "von", "dex", "qu", "é")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, likely int, left string, good string, slot int"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(7)
    base, passage = prose(rng, 120), prose(rng, 70)
    edited = lambda share: " ".join(w if rng.random() > share else "changed" for w in base.split())
    found: list[str | None] = [None, "", " \n\t ", "one", "Two words", "same " * 300, "same " * 280]
    found += [base, base, base.upper(), edited(0.01), edited(0.03), edited(0.1), f"{passage}\n{prose(rng, 30)}", f"{prose(rng, 40)} {passage}", prose(rng, 9000)]
    found += [prose(rng, rng.randrange(5, 90)) for _ in range(20)]
    return dict(enumerate(found, 3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents beside columns named like those the operators add."""
    return spark.createDataFrame([(i, t, "xx", "host", len(t or ""), "a", 1, "b", "c", 2) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def repeated(texts: dict[int, str | None], size: int) -> dict[int, list[str]]:
    """The words each text keeps when runs of ``size`` words from earlier texts go."""
    first: dict[tuple[str, ...], int] = {}
    kept = {}
    for i in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")
        gone = set()
        for at in range(len(words) - size + 1):
            if first.setdefault(tuple(words[at:at + size]), i) < i:
                gone |= set(range(at, at + size))
        kept[i] = [w for at, w in enumerate(words) if at not in gone]
    return kept


def test_repeated_substrings_match_brute_force(docs, texts, empty):
    want = {i: hashlib.sha256(" ".join(words).encode()).hexdigest() for i, words in repeated(texts, 13).items()}
    assert {r.doc_id: r.kept_sha256 for r in substrings.digest_unrepeated(docs).collect()} == want
    assert substrings.digest_unrepeated(empty).count() == 0
    assert {r.doc_id: r.text for r in substrings.remove_repeated(docs).collect()} == {i: " ".join(words) for i, words in repeated(texts, 13).items()}


def test_repeated_passages_are_cut_once(docs, texts, empty):
    want = {i: words for i, words in repeated(texts, 50).items() if words or not (texts[i] or "").strip()}
    out = passages.drop_passages(docs)
    assert out.columns == docs.columns
    rows = out.collect()
    assert {r.doc_id: (r.text or "").split() for r in rows} == want
    assert all(r.n_chars == len(r.text or "") for r in rows)
    assert passages.repeated_passages(empty).count() == 0


def test_passages_of_repeated_rows_and_rows_without_an_id(spark):
    passage, other = prose(random.Random(1), 60), prose(random.Random(2), 30)
    rows = spark.createDataFrame([(1, passage), (2, f"{other} {passage}"), (2, f"{other} {passage}"), (None, passage)], "doc_id long, text string")
    assert {tuple(r) for r in passages.repeated_passages(rows).collect()} == {(2, 30, 60, 1)}
    assert sorted(r.text for r in passages.drop_passages(rows).collect()) == sorted([passage, passage, f"{other} ", f"{other} "])
    assert sorted((r.doc_id or 0, r.n_removed) for r in substrings.remove_repeated(rows).collect()) == [(0, 0), (1, 0), (2, 60), (2, 60)]


def test_a_phrase_repeated_inside_documents_is_compared_once_for_each(spark):
    rng = random.Random(3)
    texts = {i: f"{prose(rng, 20)} {'over again ' * (100 + i)}{prose(rng, 20)} {'over again ' * 60}" for i in range(1, 6)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    shared = repeats.shared_with_neighbours(repeats.anchors(docs, 50, 20))
    runs = repeats.runs_around(docs, shared, 50, 20)
    for rows in (runs, shared):
        assert rows.count() == rows.select("key", "doc_id").distinct().count() > 0
    assert {r.doc_id: r.text.split() for r in passages.drop_passages(docs).collect()} == repeated(texts, 50)
    want = {i: " ".join(words) for i, words in repeated(texts, 13).items()}
    assert {r.doc_id: r.text for r in substrings.remove_repeated(docs).collect()} == want


def test_near_duplicate_groups_match_brute_force(docs, texts, empty):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert {r.doc_id for r in similar.keep_one_of_each(docs).collect()} == {i for i in sets if root[i] == i}
    assert similar.near_duplicates(empty).count() == 0


def test_near_copies_that_all_differ_match_brute_force(spark):
    rng = random.Random(8)
    base = prose(rng, 200).split()
    texts = {i: " ".join(w if rng.random() > 0.03 else f"new{rng.randrange(9)}" for w in base) for i in range(250)}
    texts |= {i: texts[i % 250] for i in range(250, 300)}
    sets = {i: {tuple(t.split()[at:at + 5]) for at in range(196)} for i, t in texts.items()}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[b] < root[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a], changed = root[b], True
    assert len(set(root.values())) > 2
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar.near_duplicates(docs).collect()} == root


def test_lists_settled_in_parts_connect_the_same_sets():
    rng = np.random.default_rng(3)
    keys, ids = rng.integers(0, 40, 300).astype(np.uint64), rng.permutation(300)
    entries = [keys, ids, np.full(300, 9, np.int32), np.zeros(300, np.int32)]
    assert all((a == b).all() for a, b in zip(entries, similar.unpack(pa.scalar(similar.pack(entries))), strict=True))
    leaders, listed = None, []
    for at in range(0, 300, 70):
        leaders, out = similar.settle(leaders, [[c[at:at + 70] for c in entries]])
        listed += [(r["key"], r["leader"], r["doc_id"]) for r in out.to_pylist()]
    lead = dict(zip(leaders[0].tolist(), leaders[1].tolist(), strict=True))
    expected = [(k, lead[k], i) for k, i in zip(keys.tolist(), ids.tolist(), strict=True) if i != lead[k]]
    assert sorted(listed) == sorted(expected)


def test_lists_do_not_depend_on_the_number_of_buckets(spark, docs):
    frequent = spark.sparkContext.broadcast((np.empty(0, np.uint64), np.empty(0, np.int64)))
    one, many = (sorted(similar.lists_with_leaders(similar.prefixes(docs, frequent, n), n).collect()) for n in (1, 9))
    assert one and one == many


def test_near_duplicates_keep_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in similar.near_duplicates(docs).collect()) == [(0, None), (1, 1), (2, 1)]
    assert sorted(r.doc_id or 0 for r in similar.keep_one_of_each(docs).collect()) == [0, 1]


def test_parity_never_exceeds_what_two_sets_do_not_share():
    random = np.random.default_rng(5)
    pool = random.integers(0, 1 << 63, 4000).astype(np.uint64)
    for size in (0, 1, 40, 700, 3000):
        x, y = (np.unique(random.choice(pool, size)) for _ in range(2))
        apart = (int.from_bytes(similar.parity(x)) ^ int.from_bytes(similar.parity(y))).bit_count()
        assert apart <= len(np.setxor1d(x, y))
        apart = similar.bits_apart(*(np.frombuffer(similar.sketch(c), np.uint64) for c in (x[:size // 3], y)))
        assert apart <= len(np.setxor1d(x[:size // 3], y))
    assert similar.parity(x) == similar.parity(x[::-1])


def test_leaks_survive_replaced_words_and_spare_clean_texts(spark, docs):
    rng = random.Random(3)
    item = prose(rng, 30).split()
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "short")], "item_id long, text string")
    changed = [*item]
    changed[7] = changed[19] = "other"
    leaky = docs.limit(1).withColumns({"doc_id": F.lit(900).cast("long"), "text": F.lit(f"{prose(rng, 50)} {' '.join(changed).replace('ti', 'TI')}, end")})
    rows = decontamination.find_leaks(docs.union(leaky), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.start, r.n_words, r.n_same) for r in rows] == [(900, 1, 50, 30, 28)]
    assert decontamination.drop_leaks(docs.union(leaky), benchmark).count() == docs.count()


def test_no_choice_of_replaced_words_hides_a_leak():
    masks = [int(mask, 2) for mask in decontamination.MASKS]
    recent = (1 << max(map(len, decontamination.MASKS)) - 1) - 1
    # For each pattern of recent words, the most agreeing words so far without any mask fitting.
    # A longer stretch has a part of 30 to 60 words that agrees as much.
    most = {0: 0}
    for n in range(1, 61):
        after: dict[int, int] = {}
        for words, same in most.items():
            for agrees in (0, 1):
                window = words << 1 | agrees
                if not any(window & mask == mask for mask in masks):
                    after[window & recent] = max(after.get(window & recent, 0), same + agrees)
        most = after
        assert max(most.values()) < max(decontamination.MIN_SAME, decontamination.MIN_SHARE * n - 1e-9)


def test_leaks_match_brute_force_on_repeated_words_and_short_items():
    rng = random.Random(9)
    items = ["same " * 30, "a b " * 12, "a b c", "same same", prose(rng, 12), "x", "", "the end of it all"]
    index = decontamination.build_index([*enumerate(items)])
    texts = ["same " * 100, "b a " * 40 + "c", "a b c same", f"{prose(rng, 9)} {items[4]} the end of it all", prose(rng, 50), "", "same", "a b a b x b a b a b a b a b"]
    for text in texts:
        words, expected = text.split(), {}
        for number, item in enumerate(map(str.split, items)):
            if 0 < len(item) < 6:
                at = next((i for i in range(len(words)) if words[i:i + len(item)] == item), None)
                if at is not None:
                    expected[number] = (at, len(item), len(item))
                continue
            best = (0, 0, 0)
            for shift in range(-len(item), len(words)):
                pairs = [(i, item[i] == words[i + shift]) for i in range(len(item)) if 0 <= i + shift < len(words)]
                if sum(same for _, same in pairs) > best[2]:
                    start, size, same = decontamination.best_stretch(np.array([same for _, same in pairs]))
                    best = max(best, (start + pairs[0][0] + shift, size, same), key=lambda found: found[2])
            if item and best[2] >= min(9, len(item)):
                expected[number] = best
        assert {number: tuple(found) for number, *found in decontamination.leaks(text.encode(), index)} == expected
    began = time.process_time()
    long = decontamination.build_index([(1, "same " * 400)])
    assert [*decontamination.leaks(b"same " * 100_000, long)] == [(1, 0, 400, 400)]
    assert time.process_time() - began < 10


def test_leaks_with_every_fifth_word_replaced(spark):
    item = prose(random.Random(4), 40).split()
    changed = ["other" if at % 5 == 4 else word for at, word in enumerate(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item[:15]))], "item_id long, text string")
    rows = decontamination.find_leaks(spark.createDataFrame([(7, " ".join(changed))], "doc_id long, text string"), benchmark).collect()
    assert sorted((r.item_id, r.start, r.n_words, r.n_same) for r in rows) == [(1, 0, 39, 32), (2, 0, 14, 12)]


def test_licence_names_and_notices(spark):
    rows = spark.createDataFrame([
        (1, "Released under the MIT License. The mit-license; MIT LICENSE"), (2, None), (3, "permit license apache"),
        (4, "This work is licensed under the GNU General Public License, version 3."),
    ], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score) for r in licences.scan(rows).collect()}
    assert got == {1: (10, 3, 3, 8, "mit", "mit", 1.0), 2: (0, 0, None, None, "", "", 0.0), 3: (3, 0, None, None, "", "", 0.0), 4: (12, 1, 6, 6, "gpl", "gpl,gpl-3.0", 1.0)}


def test_parts_of_licence_texts_are_found_where_they_stand(spark):
    library = "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"
    warranty = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        # THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
        # COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY"""
    fee = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies."""
    size = lambda text: len(re.findall(r"\w+", text))
    rows = spark.createDataFrame([
        (1, f"This program is free software: you can redistribute it and/or modify {library}."), (2, f"two words {warranty}"),
        (3, f"{fee} {prose(random.Random(1), 40)} {warranty}"), (4, "subject to the terms of the contract, and in any case without warranty"),
    ], "doc_id long, text string")
    got = {r.doc_id: (r.labels, [(s.label, s.start, s.n_words) for s in r.spans]) for r in licences.scan(rows).collect()}
    assert got == {
        1: ("lgpl", [("lgpl", 0, 30)]), 2: ("mit", [("mit", 2, size(warranty))]),
        3: ("isc,mit", [("isc", 0, size(fee)), ("mit", size(fee) + 40, size(warranty))]), 4: ("", []),
    }


def test_every_licence_text_is_told_from_the_others():
    for label, words in licences._texts():
        ends = np.array([(place, state) for place, state, length in licences._automaton().scan(words) if length >= licences.LONG_MATCH])
        spans = licences.best_explained(licences.chain(licences._automaton().matches(*ends.T)))
        assert [(s.label, s.start, s.share) for s in spans] == [(label, 0, 1.0)]


def test_fingerprints_estimate_the_share_of_common_runs(docs, texts):
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    ids = sorted(texts)
    for at, i in enumerate(ids):
        text, after = texts[i] or "", texts[ids[at - 1]] or ""
        cut = len(text) // 3
        assert rows[i].edited_sha256 == hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()
    by_text: dict[str, set[str]] = {}
    for i, text in texts.items():
        by_text.setdefault(text or "", set()).add(rows[i].fingerprint)
    assert all(len(found) == 1 for found in by_text.values())
    long = max(texts, key=lambda i: len(texts[i] or ""))
    text, after = texts[long], texts[long - 1] or ""
    runs = lambda t: {tuple(t.split()[at:at + 5]) for at in range(len(t.split()) - 4)}
    own, edited = runs(text), runs(text[:len(text) - len(text) // 3] + after[:len(text) // 3])
    assert abs(rows[long].near_edited - len(own & edited) / len(own | edited)) < 0.12 and rows[long].near_next < 0.1


def test_tokens_equal_the_tokenizer_library(spark, docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = {900: "x" * 40_000, 901: "It's <|endoftext|> ΣΑΣ 12 é a\x1cb\x85c", 902: "!?" * 9000}
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(odd.items()), "doc_id long, text string"))
    digests = {r.doc_id: r for r in bpe.digest(rows).collect()}
    for i, text in (texts | odd).items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert digests[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    coder = bpe.Bpe(bpe.read_definition())
    decoder = bpe.Decoder(coder, readable=True)
    assert "".join(map(decoder.feed, coder.encode("Déjà vu, twice"))) == "déjà vu , twice "


def test_token_ids_become_texts_again(spark, docs, texts):
    ids = bpe.encode(docs)
    got = {r.doc_id: r.text for r in bpe.decode(ids).collect()}
    letters = lambda text: "".join((text or "").lower().split())
    assert {i: letters(text) for i, text in got.items()} == {i: letters(text) for i, text in texts.items()}
    spelled = {r.doc_id: hashlib.sha256(r.text.encode()).hexdigest() for r in bpe.decode(ids, readable=False).collect()}
    assert spelled == {r.doc_id: r.decoded_sha256 for r in bpe.digest(docs).collect()}
    assert bpe.decode(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")).first().text is None


def test_languages_of_unseen_texts(spark):
    rng = random.Random(5)
    speak = lambda sounds: " ".join("".join(rng.choices(sounds, k=4)) for _ in range(30))
    rows = [(i, speak(["ab", "ne", "ti"] if i % 2 else ["zor", "ku", "ß"]), "aa" if i % 2 else "zz") for i in range(80)]
    table = spark.createDataFrame([*rows, (80, None, "aa"), (81, "12 !", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.predict(table, language.fit(table.filter("doc_id < 40"))).collect()}
    assert all(got[i] == lang for i, _, lang in rows) and got[80] == got[81] == "und"
    assert {r.lang_pred for r in language.predict(table, language.fit(table.limit(0))).collect()} == {"und"}


def test_shards_share_slots_evenly_and_move_little(spark, docs):
    names = [f"s{i}" for i in range(12)]
    table = shards.claim_slots(names, 1009)
    assert max(map(table.count, range(12))) - min(map(table.count, range(12))) <= 1
    fewer = shards.claim_slots(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table, fewer, strict=True) if a != 11) < 0.15 * 1009
    placed = shards.place(docs, ["doc_id"], names)
    assert placed.count() == docs.count() and {r.shard for r in placed.collect()} <= {*names}


def test_quality_rejects_marked_texts(spark):
    rng = random.Random(11)
    rows, labels = [], []
    for i in range(400):
        good, toxic = i % 5 > 0, i % 7 == 0
        text = prose(rng, 60) if good else " | ".join(prose(rng, 60).split())
        rows.append((i, f"{text} vileword{i % 3}" if toxic else text, f"h{i % 4}", None))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    known = spark.createDataFrame(labels[:300], "doc_id long, quality long, toxic long")
    kept = {r.doc_id for r in quality.keep_good(docs, known).collect()}
    wrong = [i for i, good, toxic in labels[300:] if (i in kept) != (good and not toxic)]
    assert len(wrong) <= 2
    assert quality.keep_good(docs, known.limit(0)).count() in (0, 400)
