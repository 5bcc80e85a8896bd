"""Description cleaning and whole-word keyword matching, as native expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword sets that drive the spending and income features.
SALARY_KEYWORDS = ("payroll", "salary", "dividend", "dwp", "payout", "bonus")
RISKY_KEYWORDS = ("bet", "casino", "crypto", "gambling")
HOUSING_KEYWORDS = ("rent", "mortgage", "housing", "council")
SUBSCRIPTION_KEYWORDS = ("netflix", "amazon prime", "hulu")

KEYWORD_SETS = {
    "salary": SALARY_KEYWORDS,
    "risky": RISKY_KEYWORDS,
    "housing": HOUSING_KEYWORDS,
    "subscription": SUBSCRIPTION_KEYWORDS,
}

# Words a transaction type can be inferred from when the type is missing.
CREDIT_TYPE_WORDS = ("payroll", "payment", "deposit", "credit", "bonus")
DEBIT_TYPE_WORDS = ("rent", "purchase", "debit", "fee", "withdrawal")

# Words the scoring model reads as 0/1 inputs kw_<word>.
MODEL_KEYWORDS = ("rent", "netflix", "tesco", "payroll", "bonus")


def clean_text(col: Column | str) -> Column:
    """Lower-case, turn every run of characters outside a-z into one space, trim.

    A null becomes empty text. Digits, punctuation, accented and non-Latin
    letters all act as separators, so ``BET365`` becomes ``bet`` and
    ``AMAZON-PRIME*UK`` becomes ``amazon prime uk``. Cleaning is idempotent.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), "[^a-z]+", " "))


def _clean_keyword(word: str) -> str:
    return re.sub("[^a-z]+", " ", word.lower()).strip()


def keyword_pattern(keywords: Iterable[str]) -> str:
    """Regex that finds any keyword as whole words in cleaned text.

    Keywords are cleaned like the text, so they hold only a-z and single
    spaces and need no escaping; a phrase matches only with its words adjacent.
    """
    words = sorted({_clean_keyword(k) for k in keywords} - {""})
    if not words:
        raise ValueError("a keyword set needs at least one word")
    return "(^| )(" + "|".join(words) + ")( |$)"


def keyword_match(cleaned: Column | str, keywords: Iterable[str]) -> Column:
    """True when the cleaned text holds one of ``keywords`` as whole words."""
    c = F.col(cleaned) if isinstance(cleaned, str) else cleaned
    return c.rlike(keyword_pattern(keywords))
