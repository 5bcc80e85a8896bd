"""Made-up rows that every corpus operator has to take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, fingerprint long, mix_copy int"


def random_text(rng: random.Random, n: int, words: int = 300) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Invented for the tests: nulls, blanks, copies, near copies, long and broken texts."""
    rng = random.Random(7)
    base = random_text(rng, 120, 2000)
    line = "This line stands in Very many documents."
    texts: dict[int, str | None] = {
        1: None, 2: "", 3: " \t\n ", 4: "one", 5: "Two words", 6: base, 7: base, 8: base + " more",
        9: base.replace("w1", "W1", 1), 10: f"{line}\nown text of ten\n  {line.upper()}\t", 11: f"a\n{line}\n\n",
        12: f"{line}", 13: f"É {line}\r\n{line} \n", 14: "x" * 50_000, 15: random_text(rng, 30_000, 50),
        16: "a  b \n\n c\x0b\x0cd\u2028e\xa0f \x1c g", 17: "I'll don't <|endoftext|> 's 日本語 テキスト 123 4567 ́x",
        18: "!!! *** ### $$$ %%%", 19: "a b c d e f g h " * 10, 20: "\n\n\n", 21: f"é{line}\nÉ{line}\nÉ{line}"}
    for i in range(22, 60):
        texts[i] = random_text(rng, rng.randrange(1, 400), 5000)
    for i in range(60, 70):
        texts[i] = random_text(rng, 40) + "\n" + base[:400] + "\n" + random_text(rng, 40)
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as documents, with null and clashing columns."""
    rows = [(i, t, None, None if i % 7 == 0 else f"src{i % 3}", None, "yes", 5, 3) for i, t in odd_texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
