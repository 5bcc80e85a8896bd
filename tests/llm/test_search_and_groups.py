"""Top-k search, near-duplicate groups, shared passages, main text and mixing against brute force."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.main_text import Page, extract_main_text
from ledgerlens.llm.mixing import find_exponent, mix_sources, temperature_weights
from ledgerlens.llm.passages import Words, _compare_neighbours, _read_words, shared_passages
from ledgerlens.llm.simhash import fingerprint, keep_first_of_each_group, link_fingerprints, near_duplicates
from ledgerlens.llm.topk import top_k

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-300, 300, 12).tolist() for i in range(5000)}
    vectors |= {i: [5] * 12 for i in range(5000, 5100)} | {5100: None, 5101: [], 5102: [1, None], 5103: [7, 7]}
    items = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], "id long, vector array<long>, score string")
    found = {}
    for r in top_k(items.filter("id % 500 = 0 or id > 5097"), items, k=10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.id, r.score)
    whole = {i: v + [0] * (12 - len(v)) for i, v in vectors.items() if v and None not in v}
    assert set(found) == {i for i in whole if i % 500 == 0 or i > 5097}
    for q, got in found.items():
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        assert [got[i + 1] for i in range(10)] == [(i, -s) for s, i in scores], q
    few = items.filter("id < 3")
    assert top_k(few, few).count() == 6 and top_k(few.filter("id < 0"), few).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    codes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def groups_of(prints: dict[int, int], bits: int) -> dict[int, int]:
    root = {i: i for i in prints}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= bits and top(a) != top(b):
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {i: top(i) for i in prints}


def test_groups_match_brute_force(odd_docs, odd_texts, no_docs):
    prints = {i: plain_fingerprint(t) for i, t in odd_texts.items()}
    assert prints == {i: fingerprint(t or "") for i, t in odd_texts.items()}
    want = groups_of(prints, 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(odd_docs).collect()}
    assert got == {i: (f"{p:016x}", want[i]) for i, p in prints.items()}
    kept = keep_first_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())
    assert near_duplicates(no_docs).count() == keep_first_of_each_group(no_docs).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_every_close_pair_meets_at_an_anchor(spark, bits):
    rng, prints = random.Random(bits), {0, (1 << 64) - 1}
    for _ in range(150):
        center = rng.getrandbits(64)
        prints |= {center ^ sum(1 << p for p in rng.sample(range(64), n)) for n in (0, 1, 2, 3, 2)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    rows = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    got = {(r.a, r.b) for r in link_fingerprints(rows, bits).collect()}
    want = {tuple(sorted((signed(a), signed(b)))) for a in prints for b in prints
            if a < b and (a ^ b).bit_count() <= bits}
    assert got == want


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    nodes = list(range(600))
    rng.shuffle(nodes)
    edges = [(nodes[i], nodes[i + 1]) for i in range(299)] + [(nodes[300], nodes[i]) for i in range(301, 500)] + [(1, 1)]
    want = {n: min(part) for part in (nodes[:300], nodes[300:500]) for n in part}
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: r for n, r in want.items() if n != r}


def covered(texts: dict[int, str | None], n: int) -> dict[int, set[int]]:
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    holders: dict[tuple, set[int]] = {}
    for i, w in words.items():
        for at in range(len(w) - n + 1):
            holders.setdefault(tuple(w[at:at + n]), set()).add(i)
    return {i: {at + j for at in range(len(w) - n + 1) if len(holders[tuple(w[at:at + n])]) > 1 for j in range(n)}
            for i, w in words.items()}


def test_passages_match_brute_force(spark, odd_docs, odd_texts, no_docs):
    rng = random.Random(9)
    texts = dict(odd_texts)
    passages = [" ".join(f"p{rng.randrange(900)}" for _ in range(n)) for n in (49, 50, 51, 60, 75, 140)]
    for i in range(100, 160):
        part = rng.choice(passages).split(" ")
        cut = " ".join(part[rng.randrange(3):len(part) - rng.randrange(3)])
        texts[i] = f"{' '.join(f'z{i}_{j}' for j in range(rng.randrange(60)))}\n{cut}\tend{i} of it"
    docs = spark.createDataFrame([(i, t, "x") for i, t in [*texts.items(), (None, passages[0])]],
                                 "doc_id long, text string, code string")
    want, got = covered(texts, 50), {i: set() for i in texts}
    for r in shared_passages(docs).collect():
        text = texts[r.doc_id]
        first = len(WORD.findall(text[:r.first_char]))
        assert len(WORD.findall(text[r.first_char:r.end_char])) == r.n_words and r.other_id != r.doc_id
        got[r.doc_id] |= set(range(first, first + r.n_words))
    assert got == want
    assert shared_passages(no_docs).count() == 0


def test_texts_are_read_together_as_if_alone():
    rng = random.Random(4)
    texts = ["", " \n", *(" ".join(rng.choice(["é", "ab", "𝒳y", "c"]) for _ in range(n)) + "\t" for n in (1, 31, 32, 33, 90, 400)), "", "a " * 99]
    rows = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    (part, words), = _read_words([rows])  # one group for many short texts
    assert part.num_rows == len(texts)
    kept = words.minimisers()
    for i, text in enumerate(texts):
        alone, first = Words([text.encode()]), words.firsts[i]
        places = np.arange(len(alone))
        assert len(alone) == len(WORD.findall(text)) == words.ends[i] - first
        assert (kept[words.text_of(kept) == i] - first == alone.minimisers()).all()
        assert (words.runs(places + first, 1) == alone.runs(places, 1)).all()
        spans = list(zip(*words.chars(places + first, 1)))
        assert spans == [m.span() for m in WORD.finditer(text)]
    (_, blank), = _read_words([rows.slice(0, 2)])
    assert len(blank) == len(blank.minimisers()) == 0 and not list(_read_words([rows.slice(0, 0)]))


def test_neighbours_in_sorted_rows():
    rng = np.random.default_rng(1)
    for _ in range(500):
        n = rng.integers(1, 14)
        rows = np.stack([rng.integers(-2, 3, n), rng.integers(0, 4, n), np.arange(n)], axis=1)
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]  # code, doc_id and the row's own number
        parts = [part for part in np.split(rows, np.sort(rng.integers(0, n + 1, 3))) if len(part)]
        found = {row[2]: rest for rs, *columns in _compare_neighbours(parts) for row, *rest in zip(rs, *columns)}
        for code, doc, i in rows:
            others = set(rows[(rows[:, 0] == code) & (rows[:, 1] != doc), 1])
            at_edge = any((row[:2] == (code, doc)).all() for row in (rows[0], rows[-1]))
            assert (i in found) == (bool(others) or at_edge)
            if i in found:
                matched, other, edge = found[i]
                assert matched == bool(others) and edge == at_edge and (not others or other in others)


# An invented page with every kind of part that is not main text.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href=/>Home</a></ul></nav><div class="x7">%s</div>
<div class='cookie-notice'>Cookies!</div><article><header><h1>A &amp; B</h1></header><p>One <b>bold</b><br>
  line&nbsp;here<p>Two &lt;tags&gt; &eacute;<!-- <p>no</p> --><ul><li>first<li>second</ul>%s
<form><input name=q><p>Send</p></form><aside>Also</aside></article><section id="comments"><article>Nice!</article></section>
<footer>&copy; x</footer>"""


def test_main_text_of_a_page():
    assert Page(PAGE % ("", "")).text() == "A & B\nOne bold line here\nTwo <tags> é\nfirst\nsecond"
    for broken in ("", "plain", "<", "<p", "a < b > c", "<p class='x", "<!-- open", "</div></p>", "<script>x", "<b><i></b>y"):
        assert isinstance(Page(broken).text(), str)
    assert Page("<p>a < b<p>c").text() == "a < b\nc"


def test_parts_that_a_site_repeats_go(spark):
    rows = [(i, f"http://a.example/{i}", PAGE % ("Buy our book", f"<p>Own words {i} and the same end</p><p>Kept</p>"), 1)
            for i in range(30)]
    rows += [(100 + i, f"http://b.example/{i}", PAGE % (f"Part {i}", "<p>x</p>"), 1) for i in range(3)]
    rows += [(200 + i, "http://c.example/", "<div>All pages are copies</div><div>of one</div>", 1) for i in range(30)]
    rows += [(300, None, None, 1), (301, "", "<p>x", 1), (301, "", "<p>x", 1)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host int"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[3] == "A & B\nOne bold line here\nTwo <tags> é\nfirst\nsecond\nOwn words 3 and the same end\nKept"
    assert texts[101].startswith("Part 1\nA & B") and texts[200] == "All pages are copies\nof one"
    assert texts[300] == "" and texts[301] == "x" and found.count() == len(rows)


def test_a_section_of_a_large_site_has_its_own_template(spark):
    page = "<div>%s</div><article><h1>Page %d</h1><p>Text of the page</p></article>"
    rows = [(i, f"http://a.example/{i}", page % ("Menu of the shop" if i < 12 else f"Only here: {i}", i)) for i in range(200)]
    rows += [(500 + i, f"http://b.example/{i}", page % ("Menu of the shop", i)) for i in range(3)]
    texts = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[5] == "Page 5\nText of the page" and texts[50] == "Only here: 50\nPage 50\nText of the page"
    assert texts[501] == "Menu of the shop\nPage 1\nText of the page"


def test_a_repeated_notice_longer_than_the_article_goes(spark):
    notice, same = "<div>%s</div>" % ("Our shop moves in May. " * 9), "<div>%s</div>" % ("The same long body. " * 9)
    rows = [(i, "http://a.example/", f"<article><h1>News {i}</h1><p>Short</p></article>{notice}") for i in range(12)]
    rows += [(100 + i, "http://b.example/", f"<h1>News {i}</h1><p>Short</p>{notice}") for i in range(12)]
    rows += [(200 + i, "http://c.example/", f"<article><h1>One</h1>{same}<i>Seen {i} times</i></article>") for i in range(12)]
    rows += [(300 + i, "http://d.example/", f"<header><h1>Site</h1></header>{same}<i>Seen {i} times</i>") for i in range(12)]
    texts = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[3] == "News 3\nShort" and texts[103].startswith("News 3") and "shop" not in texts[103]
    assert "The same long body." in texts[203] and "The same long body." in texts[303]


def test_sources_without_white_space_count_by_their_tokens(spark):
    rows = [(i, "spaced", "a b c d e f g h i j") for i in range(2000)] + [(5000 + i, "unbroken", "日本語テキスト" * 5) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mix_sources(docs, TOKENIZER, max_repeats=4)
    got = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert got["unbroken"] == 2000 and got["spaced"] > 2500  # the unbroken texts have more tokens, so the others repeat


def test_exponent_meets_its_target():
    tokens = np.array([1000.0, 100, 10])
    weights = temperature_weights(tokens, find_exponent(tokens, max_repeats=4))
    epochs = weights / tokens
    assert epochs.max() / epochs.min() == pytest.approx(4)
    weights = temperature_weights(tokens, find_exponent(tokens, entropy_bits=1.2))
    assert -(weights * np.log2(weights)).sum() == pytest.approx(1.2)
    assert find_exponent(tokens, max_repeats=1e9) == 0 and find_exponent(tokens, max_repeats=1) == pytest.approx(1)


def test_mixture_keeps_every_document_and_its_weights(spark, odd_docs, no_docs):
    sizes = {"big": 6000, "mid": 1500, "small": 600, None: 600}
    rows = [(f"{s}{i}", s, "a b c d e") for s, n in sizes.items() for i in range(n)] + [("e", "empty", ""), ("n", "big", None)]
    docs = spark.createDataFrame(rows, "doc_id string, source string, text string").withColumn("mix_place", F.lit("own"))
    mixed = mix_sources(docs, TOKENIZER, max_repeats=2.5)
    got = {r.source: r.n for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert mixed.select("doc_id").distinct().count() == len(rows)
    tokens = np.array(list(sizes.values()), float)
    weights = temperature_weights(tokens, find_exponent(tokens, max_repeats=2.5))
    for source, weight in zip(sizes, weights):
        assert got[source] == pytest.approx(6000 * weight / weights[0], rel=0.02)
    last = mixed.agg(F.min("mix_place"), F.max("mix_place")).first()
    assert last[0] >= 0 and last[1] <= 1.01
    half = mix_sources(docs, TOKENIZER, max_repeats=2.5, budget=15_000).filter("text > ''").count() * 5
    assert half == pytest.approx(15_000, rel=0.05)
    assert mix_sources(odd_docs, TOKENIZER, max_repeats=1.5).select("doc_id").distinct().count() == odd_docs.count()
    assert mix_sources(no_docs, TOKENIZER, max_repeats=1.5).count() == 0


def test_one_row_stays_of_groups_without_clear_ids(spark):
    """Null and repeated ids: exact copies, near copies, and texts of their own."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(None, a), (None, a), (None, b), (7, b), (8, c), (8, c), (9, c), (8, "a text of its own"), (10, "another one"), (None, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, root string").repartition(3)
    kept = sorted((str(r.doc_id), str(r.text)) for r in keep_first_of_each_group(docs).collect())
    assert kept == sorted([("None", a), ("7", b), ("8", c), ("8", "a text of its own"), ("10", "another one"), ("None", "None")])


def test_anchors_are_not_broadcast(spark):
    """Each fingerprint has dozens, so even a small table of fingerprints has too many for one process."""
    links = link_fingerprints(spark.range(1000).select(F.xxhash64("id").alias("fingerprint")))
    links.collect()
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_repeated_query_is_answered_once(spark):
    items = spark.createDataFrame([(i, [i, 1]) for i in range(20)] + [(3, [3, 1])], "id long, vector array<long>")
    found = top_k(items.filter("id = 3"), items, k=10).collect()
    assert [r.id for r in sorted(found, key=lambda r: r["rank"])] == list(range(19, 9, -1))


@pytest.mark.parametrize("page", [
    '<div class="overflow-hidden"><article>{}</article></div>', '<div class="content has-sidebar"><article>{}</article></div>',
    '<div class="no-menu"><article>{}</article></div>', '<div class="social-layout"><article>{}</article></div>',
    '<form id="aspnetForm"><main>{}</main></form>', '<div class="sidebar"><article>{}</article></div>'])
def test_wrappers_with_unlucky_names_keep_the_article(page):
    inside = '<p>One.</p><p class="share-price">Two.</p><section class="related-work"><p>Three.</p></section>'
    page = f"<body><nav>Home</nav>{page.format(inside)}<div class='site-footer'>Imprint</div></body>"
    assert Page(page).text() == "One.\nTwo.\nThree."


def test_teasers_beside_the_article_still_go():
    page = '<article><p>Text.</p></article><div class="related-posts"><article><p>A longer teaser of another text.</p></article></div>'
    assert Page(page).text() == "Text."
