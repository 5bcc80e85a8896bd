"""Quality measures, line dedup and URL rules against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.line_dedup import LineRuns, dedup_lines, drop_common_lines
from ledgerlens.llm.quality import judge_quality, keep_good_documents
from ledgerlens.llm.url_rules import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGES = "\t\n\x0b\x0c\r "


def test_measures_match_plain_python(odd_docs, odd_texts):
    for r in judge_quality(odd_docs).collect():
        text = odd_texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        twice = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if twice[w] > 1 for j in range(i, i + 8)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_filter_keeps_prose_and_columns(spark, no_docs):
    # Invented texts: two of prose, four of junk.
    prose = "The quick brown fox is on the way to a very old house and it was glad to be there for the night. "
    german = "Der alte Mann ist mit der Katze auf dem Weg zu einem Haus und er hat die Tür für sie nicht geöffnet, weil es kalt ist."
    rows = [(1, prose, "a"), (2, german, "a"), (3, "BUY!! NOW!! " * 3 + "".join(f"W{i}!! " for i in range(40)), "a"),
            (4, " ".join(f"item{i} |" for i in range(40)), "a"), (5, prose * 9, "a"), (6, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, m string")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in judge_quality(docs).filter("kept").collect()} == {1, 2}
    assert keep_good_documents(no_docs).count() == judge_quality(no_docs).count() == 0


def key_of(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(EDGES))


def test_lines_match_plain_python(odd_docs, odd_texts, no_docs):
    holders = defaultdict(set)
    for doc_id, text in odd_texts.items():
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(doc_id)
    for r in dedup_lines(odd_docs).collect():
        lines = (odd_texts[r.doc_id] or "").split("\n")
        kept = [x for x in lines if not (len(key_of(x)) >= 20 and len(holders[key_of(x)]) >= 3
                                         and max(holders[key_of(x)]) != r.doc_id)]
        assert (r.n_lines, r.n_dropped, r.text) == (len(lines), len(lines) - len(kept), "\n".join(kept)), r.doc_id
    assert dedup_lines(no_docs).count() == 0


def test_later_batches_lose_the_lines_of_earlier_ones(spark, scratch):
    runs, line = LineRuns(spark, f"{scratch}/runs", fanout=3), "a line of more than twenty characters"
    batch = lambda *rows: spark.createDataFrame(list(rows), "doc_id long, text string")
    got = lambda docs, name="": {r.doc_id: r.text for r in dedup_lines(docs, runs, name or str(docs.first()), min_docs=2).collect()}
    first = batch((1, line), (2, f"x\n{line}"), (None, line))
    assert got(first, "a") == got(first, "a") == {1: "", 2: f"x\n{line}", None: line}  # done again, it keeps its own lines
    assert got(batch((3, f"{line}\ny"))) == {3: "y"}
    assert sorted(runs.levels().values()) == [0, 0]
    assert got(batch((4, f"{line.upper()}\nz and more text in here"))) == {4: "z and more text in here"}
    assert sorted(runs.levels().values()) == [1]  # three runs became one
    assert got(batch((5, f"{line}\nz and more text in here"))) == {5: ""}
    assert runs.known().filter("n_docs = 5").count() == 1
    assert got(first, "a") == {1: "", 2: f"x\n{line}", None: line}  # also after its run was merged
    with pytest.raises(ValueError):
        dedup_lines(first, runs)


def test_columns_may_have_the_operators_own_names(spark):
    line = "a line of more than twenty characters"
    docs = spark.createDataFrame([(i, f"{line}\n{i}", "x", "y", "z") for i in range(4)],
                                 "doc_id long, text string, lost_by string, lost_keys string, own string")
    found = drop_common_lines(docs)
    assert found.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.lost_by, r.own) for r in found.collect()) == [
        (0, "0", "x", "z"), (1, "1", "x", "z"), (2, "2", "x", "z"), (3, f"{line}\n3", "x", "z")]


def test_languages_without_listed_stop_words_are_not_judged_by_them(spark):
    """Invented prose; a text in a listed language without any of its stop words still goes."""
    texts = {"ru": "Вчера вечером мы долго гуляли вдоль реки, потом зашли домой, выпили чаю, почитали книгу вслух, "
                   "обсудили планы, вспомнили старых друзей, наконец легли спать поздно ночью.",
             "pl": "Wczoraj wieczorem długo spacerowaliśmy wzdłuż rzeki, potem wróciliśmy domem, wypiliśmy herbatę, "
                   "czytaliśmy książkę, omawialiśmy plany, wspominaliśmy dawnych przyjaciół, wreszcie poszliśmy spać.",
             "fi": "Eilen illalla kävelimme pitkään joen varrella, sitten palasimme kotiin, joimme teetä, luimme kirjaa "
                   "ääneen, puhuimme suunnitelmista, muistelimme vanhoja ystäviä, lopulta menimme nukkumaan myöhään.",
             "en": "river house table window garden street market bridge forest mountain valley summer winter spring "
                   "autumn morning evening night stone paper glass"}
    docs = spark.createDataFrame([(lang, text) for lang, text in texts.items()], "doc_id string, text string") \
        .withColumn("lang", F.col("doc_id"))
    assert {r.doc_id for r in judge_quality(docs).filter("kept").collect()} == {"ru", "pl", "fi"}
    assert {r.doc_id for r in keep_good_documents(docs).collect()} == {"ru", "pl", "fi"}
    assert judge_quality(docs.drop("lang")).filter("kept").count() == 4  # an unknown language has no list


def test_urls_match_plain_python(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"), (None, "/x", "block")]
    urls = [None, "", "no scheme", "http://", "://x.com/de/", "http://EXAMPLE.org/en/12?q=/es/", "https://a.example.org/es/",
            "https://badexample.org/es/", "http://x.com/de/?a", "http://x.com/de", "http://x.com#/de/", "http://x.org",
            "http://a.b.c.com/fr/\nnew", "http://É.com/fr/É?x", "http://com/de/a", "ftp://x.net/a://b/c", "http://x.org/"]
    frame = spark.createDataFrame([(u, u) for u in urls + urls[:5]], "url string, host string")
    found = {r.url: r for r in judge_urls(frame, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert set(found) == set(urls)
    for url in urls:
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            host = re.split("[/?#]", rest)[0]
            path = re.split("[?#]", rest[len(host):])[0]
            host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(len(h + p), v == "block", h + p, v) for h, p, v in rules[:5]
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, _, rule, verdict = max(fits, default=(0, 0, None, "allow"))
        r = found[url]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict), url
    nothing = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in judge_urls(frame, nothing, default="block").collect()} == {"block"}
