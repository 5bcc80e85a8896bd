"""Phrases, hard negatives and license terms against brute force. All rows are made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.llm import phrases
from ledgerlens.llm.hard_negatives import mine_hard_negatives, scan_windows, spanning_tree
from ledgerlens.llm.license_rules import SIGNATURES
from ledgerlens.llm.licenses import PHRASES, compiled, scan_licenses
from ledgerlens.llm.phrases import mine_phrases


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_phrases(rows, longest=4, min_count=30, top=2000):
    counts = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        total = sum(n for phrase, n in found.items() if len(phrase) == 1)
        frequent = {phrase: n for phrase, n in found.items() if len(phrase) > 1 and n >= min_count}
        covered = {phrase[i:i + n] for phrase, a in frequent.items() for n in range(2, len(phrase))
                   for i in range(len(phrase) - n + 1) if 100 * a >= 80 * found[phrase[i:i + n]]}
        ranked = []
        for phrase, a in frequent.items():
            if phrase not in covered:
                score, cut = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        out += [(lang, i + 1, phrase.decode(), -a, left, right, total, -score)
                for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def phrase_rows():
    rng = random.Random(3)
    common = ["New York", "new york City hall", "in der Tat", "a b a b a", "x\ty", "été à Paris", "\x1cq\xa0r s"]
    rows = [(rng.choice(["en", "de", None, "und"]), " ".join(
        rng.choice(common) if rng.random() < 0.3 else f"w{rng.randrange(40)}{rng.choice(['', '', '.', ',', '!', chr(10)])}"
        for _ in range(rng.randrange(1, 120)))) for _ in range(400)]
    return rows + [("en", None), (None, ""), ("en", " \t\n.,"), ("fr", "one word"), ("en", "same same " * 5000)] + rows[:20]


@pytest.mark.parametrize("bits", [1 << 27, 1 << 15])
def test_phrases_match_brute_force(spark, monkeypatch, bits):
    """Also with a bitmap so small that rare pairs share bits with frequent ones."""
    monkeypatch.setattr(phrases, "_BITS", bits)
    rows = phrase_rows()
    docs = spark.createDataFrame([(i, t, lang, 1, 2) for i, (lang, t) in enumerate(rows)],
                                 "doc_id long, text string, lang string, n long, w1 long").repartition(3)
    for top in (2000, 7):
        assert sorted(tuple(r) for r in mine_phrases(docs, top=top).collect()) == plain_phrases(rows, top=top)


def test_windows_with_the_same_first_words_stand_together(spark):
    """Half the exchange of a large corpus is such windows; in this order, they compress well."""
    docs = spark.createDataFrame([(lang or "und", (t or "").encode()) for lang, t in phrase_rows()], "lang string, text binary")
    found = [(r.lang, r.w1, r.w2) for r in phrases._count_windows(docs.coalesce(1), 4, 5).collect()]
    assert len(set(found)) > 100 and [key for key, _ in groupby(found)] == list(dict.fromkeys(found))


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "_BYTES_AT_ONCE", 50)
    text = b"\n".join(b"word%d next" % i for i in range(40))
    pieces = list(phrases._slices(text))
    assert len(pieces) > 5 and b"".join(pieces) == text and all(p.startswith(b"\n") for p in pieces[1:])


def test_few_texts_are_held_at_once():
    """All workers of an executor share its memory, so each may hold the words of a few texts only."""
    texts = pa.array([b"one or two words. " * 55_000] * 24, pa.binary())
    tracemalloc.start()
    try:
        n = sum(len(words.codes(2)[words.whole(2)])
                for words in phrases._read_words(iter([pa.record_batch([pa.array(["en"] * 24), texts], ["lang", "text"])])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n == 24 * 55_000 * 3 and peak < 80_000_000


def test_phrases_of_odd_tables(spark, odd_docs, no_docs):
    assert mine_phrases(no_docs).count() == 0
    rows = [(r.lang, r.text) for r in odd_docs.collect()]
    assert sorted(tuple(r) for r in mine_phrases(odd_docs, min_count=5).collect()) == plain_phrases(rows, min_count=5)


def plain_negatives(rows, asked):
    rows = {i: (label, np.array(v + [0] * (9 - len(v)), object)) for i, label, v in rows}
    out = []
    for a in asked:
        scores = {i: int(v @ rows[a][1]) for i, (_, v) in rows.items() if i != a}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if rows[i][0] == rows[a][0]][:5]:
            fits = [i for i in ranked if rows[i][0] != rows[a][0] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out += [(a, p, k + 1, i, scores[p], scores[i]) for k, i in enumerate(fits[:3])]
    return sorted(out)


@pytest.mark.parametrize("scale", [20, 3_000_000_000 // 4])
def test_hard_negatives_match_brute_force(spark, monkeypatch, scale):
    """With clustered vectors, so bounds exclude rows, and with scores beyond exact floating point."""
    rng = np.random.default_rng(scale)
    centers = rng.integers(-scale, scale, (12, 9))
    rows = [(i, int(rng.integers(0, 4)), (centers[i % 12] + rng.integers(-2, 3, 9)).tolist()) for i in range(900)]
    rows += [(900 + i, 1, centers[0].tolist()) for i in range(60)] + [(960, 2, [0] * 9), (961, 2, [5, 5])]
    odd = [(None, 1, [1] * 9), (970, None, [1] * 9), (971, 1, None), (972, 1, [1, None]), (973, 1, []), rows[0], rows[50]]
    items = spark.createDataFrame([(*r, 7, "x") for r in rows + odd],
                                  "id long, label int, vector array<long>, score long, rank string").repartition(5)
    got = mine_hard_negatives(items.filter("id % 50 = 0 or id > 959"), items)
    assert sorted(tuple(r) for r in got.collect()) == plain_negatives(rows, [*range(0, 951, 50), 960, 961])
    assert mine_hard_negatives(items.filter("id < 0"), items).count() == 0
    assert mine_hard_negatives(items, items.filter("id < 0")).count() == 0


def test_spanning_tree_spares_rows_outside_the_window():
    rng = np.random.default_rng(5)
    anchors = (rng.integers(-90, 90, (4, 16))[rng.integers(0, 4, 60)] + rng.integers(0, 2, (60, 16)))
    rows = rng.integers(-90, 90, (500, 16))
    order, parents = spanning_tree(anchors)
    assert sorted(order) == list(range(60)) and parents[0] == -1
    assert all(p in order[:i] for i, p in enumerate(parents) if i)
    scored = 0
    for i, found, scores in scan_windows(anchors, (order, parents), rows, lambda i: (20_000, 22_000)):
        exact = rows @ anchors[i]
        assert (exact[found] == scores).all()
        assert set(np.flatnonzero((exact >= 20_000) & (exact <= 22_000))) <= set(found)
        scored += len(found)
    assert scored < 0.3 * 60 * 500


def test_base_phrases_match_brute_force(spark, odd_texts, no_docs):
    rng = random.Random(9)
    parts = ["CC-BY", "cc", "by", "General Public\nLicense", "all rights, reserved", "All Rights", "é", "_x", "CC", "`", "public"]
    texts = dict(odd_texts) | {100 + i: rng.choice([" ", "/", "-"]).join(rng.choices(parts, k=rng.randrange(1, 60))) for i in range(200)}
    docs = spark.createDataFrame([(i, t, "a", 3) for i, t in texts.items()], "doc_id long, text string, labels string, n_words int")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert len(got) == len(texts) and scan_licenses(no_docs).count() == 0
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        base = sorted({label for _, label in places})
        row = got[i]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(base)), i
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert set(base) <= set(row.labels.split(",")) | {""} and (row.score > 0) == bool(row.labels)


@pytest.mark.parametrize("text,labels,score", [
    ("Licensed under the Apache License, Version 2.0 (the \"License\")", "apache-2.0", 1.0),
    ("GNU Lesser General Public License, version 2.1", "gpl,lgpl-2.1", 0.8),
    ("SPDX-License-Identifier: GPL-2.0-or-later", "gpl-2.0", 0.95),
    ("https://creativecommons.org/licenses/by-nc-sa/4.0/", "cc-by-nc-sa", 0.95),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3",
     "gpl,gpl-3.0", 1.0),
    ("Tous droits réservés.", "reserved", 0.5),
    ("MIT License. Copyright (c) 2020 Jo", "copyright,mit", 0.8),
    ("He drove a bus with a licence and a smile", "", 0.0)])
def test_stronger_signatures_suppress_what_they_enclose(text, labels, score):
    assert compiled(SIGNATURES, tuple(PHRASES.items())).scan(text.encode())[5:] == (labels, score)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.data())
def test_every_match_holds_a_keyword_of_its_rule(data):
    for line in filter(str.strip, SIGNATURES.splitlines()):
        _, _, keywords, expression = line.split(None, 3)
        match = data.draw(st.from_regex(expression.replace(".{", "[a-z ]{"), fullmatch=True))
        assert set(keywords.split(",")) & set(match.split(" ")), (line, match)
