"""Strict parsing of landed text values into typed columns.

Landed lines arrive as text. A value that is exactly a missing marker is
treated as null; anything that does not fit the expected format is null after
parsing, and the audit counts it before that happens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z: $ would also match before a final line feed.

# Texts that mean "no value" in landed files, case as written.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "NULL", "null", "None",
                   "<NA>", "#N/A")

TIMESTAMP_FORMAT_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A plain decimal amount: optional sign, digits, optional point with one or two digits.
AMOUNT_RE = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"
# Any number: optional sign, digits, optional fraction, optional exponent.
NUMBER_RE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing(col: Column | str) -> Column:
    """True for null or for text that is exactly a missing marker."""
    c = _c(col)
    return c.isNull() | c.isin(list(MISSING_MARKERS))


def null_if_missing(col: Column | str) -> Column:
    """The text, or null when it is null or a missing marker."""
    c = _c(col)
    return F.when(~c.isin(list(MISSING_MARKERS)), c)


def parse_timestamp(col: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` naming a real date and time, else null.

    The shape is checked by pattern and the calendar by building the value,
    so 2025-02-30, hour 24 and second 60 are all null.
    """
    c = _c(col)

    def field(start: int, length: int) -> Column:
        return F.substring(c, start, length).try_cast("int")

    built = F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2),
                                     field(12, 2), field(15, 2), field(18, 2))
    return F.when(c.rlike(TIMESTAMP_FORMAT_RE) & (field(18, 2) < 60), built)


def parse_amount(col: Column | str) -> Column:
    """A plain signed decimal with at most two decimals as decimal(18,2), else null.

    Spaces at both ends are ignored; exponents, separators, symbols and
    values too large for decimal(18,2) give null.
    """
    t = F.trim(_c(col))
    return F.when(t.rlike(AMOUNT_RE), t.try_cast("decimal(18,2)"))


def is_number_text(col: Column | str) -> Column:
    """True when the text, trimmed of spaces, is a number (an exponent allowed)."""
    return F.trim(_c(col)).rlike(NUMBER_RE)
