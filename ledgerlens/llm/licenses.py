"""License and copyright terms of documents, by ordered signature rules.

Texts are reduced to words. A rule's expression runs only on texts that hold one of its
keywords, so most texts cost one look at their set of words. Where detections overlap,
one that lies within a stronger or equal one goes: a text under the "GNU Lesser General
Public License" is not under the "General Public License" as well.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.license_rules import SIGNATURES

# Kinds of signature, strongest first, and how sure each is that the text states its terms.
CONFIDENCE = {"grant": 1.0, "tag": 0.95, "name": 0.8, "hint": 0.5}
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_WORDS = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else 32
               for b in range(256))


class Rules:
    """Compiled signatures: ``label kind keywords expression`` on each line, keywords parted by commas."""

    def __init__(self, signatures: str, phrases: tuple[tuple[str, str], ...]):
        self._rules, self._by_keyword = [], {}
        lines = [line.split(None, 3) for line in signatures.splitlines() if line.strip()]
        kinds = list(CONFIDENCE)
        for label, kind, keywords, expression in sorted(lines, key=lambda line: kinds.index(line[1])):
            for keyword in keywords.encode().split(b","):
                self._by_keyword.setdefault(keyword, []).append(len(self._rules))
            self._rules.append((label, kinds.index(kind), re.compile(b"(?<= )(?:" + expression.strip().encode() + b")(?= )")))
        # Looked for from the space before, so that places may overlap.
        self._phrases = [(label, phrase.split()[0].encode(), re.compile(b" (?=" + re.escape(phrase.encode()) + b" )"))
                         for phrase, label in phrases]

    def scan(self, text: bytes) -> tuple:
        """n_words, n_base, first_word, last_word, base_labels, labels and score."""
        words = text.translate(_WORDS).split()
        known = set(words)
        tried = sorted({rule for keyword in self._by_keyword.keys() & known for rule in self._by_keyword[keyword]})
        phrases = [(label, places) for label, first, places in self._phrases if first in known]
        if not tried and not phrases:
            return len(words), 0, None, None, "", "", 0.0
        text = b" " + b" ".join(words) + b" "
        found = [(label, m.start()) for label, places in phrases for m in places.finditer(text)]
        base, starts = {label for label, _ in found}, [start for _, start in found]
        at = [text.count(b" ", 0, end(starts)) for end in (min, max)] if starts else [None, None]
        kept = _not_within([(m.start(), m.end(), kind, label) for label, kind, places in map(self._rules.__getitem__, tried)
                            for m in places.finditer(text)])
        sure = [list(CONFIDENCE.values())[kind] for kind, _ in kept] + [CONFIDENCE["hint"]] * bool(base)
        return (len(words), len(found), *at, ",".join(sorted(base)), ",".join(sorted(base | {label for _, label in kept})),
                max(sure, default=0.0))


def _not_within(found: list[tuple[int, int, int, str]]) -> set[tuple[int, str]]:
    """Kinds and labels of the detections that no stronger one, or equal one before it, encloses."""
    kept, taken = set(), []
    for kind in sorted({f[2] for f in found}):
        starts, ends = [t[0] for t in taken], list(accumulate((t[1] for t in taken), max))
        reach = -1
        # Stable: of equal intervals, the one of the earlier rule comes first.
        for start, end, _, label in sorted((f for f in found if f[2] == kind), key=lambda f: (f[0], -f[1])):
            before = bisect_right(starts, start)
            if end > reach and not (before and ends[before - 1] >= end):
                kept.add((kind, label))
            reach = max(reach, end)
        taken = sorted(taken + [f[:2] for f in found if f[2] == kind])
    return kept


@lru_cache(maxsize=4)
def compiled(signatures: str, phrases: tuple[tuple[str, str], ...]) -> Rules:
    """One set of rules for each worker process."""
    return Rules(signatures, phrases)


def scan_licenses(docs: DataFrame, signatures: str = SIGNATURES, phrases: dict[str, str] | None = None) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score, for each row.

    Words are runs of digits, letters (A-Z lower-cased) and all characters beyond ASCII.
    ``phrases`` (words and their label) count wherever their words stand one after the
    other: ``n_base`` places, the first and last starting at the words ``first_word`` and
    ``last_word``, from 0. ``labels`` has theirs and those of the signatures, both sorted
    and joined by commas. ``score`` is the confidence of the strongest detection, 0
    without any.

    A null text counts as empty and has no words; repeated rows are scanned alike; an
    empty table gives no rows; other columns are ignored.
    """
    phrases = tuple((PHRASES if phrases is None else phrases).items())
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = compiled(signatures, phrases)
        for part in parts:
            if part.num_rows:
                found = zip(*[rules.scan(text.as_py() or b"") for text in part.column(1)])
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, found, types)], ["doc_id", *names])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return docs.mapInArrow(scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                 "base_labels string, labels string, score double")
