"""Text quality rules, evaluated in one Spark projection.

Every measure is a built-in expression over the text, so a whole table of rules
costs one pass and no exchange. Repeats inside a text are found by sorting the
text's own windows: time grows as n log n with its length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"
_WINDOW = 8
LISTED_LANGUAGES = ("en", "de", "fr", "es")

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with", "as", "are", "be", "at",
    "this", "from", "or", "by",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht",
    "ein", "eine", "als", "auch", "es", "an", "er",
    "de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par", "pas",
    "au", "sur", "avec",
    "el", "y", "los", "se", "del", "las", "por", "con", "no", "una", "su", "para", "al", "lo", "como",
)


@dataclass(frozen=True)
class Rule:
    """A text passes when ``part`` is between the given multiples of ``whole``."""

    name: str
    part: str
    whole: str
    least: float = 0.0
    most: float = float("inf")
    languages: tuple[str, ...] = ()  # all, unless some are named


# Measures are those of measure_text. All bounds are inclusive.
RULES = (
    Rule("mean word length", "word_chars", "n_words", least=2, most=15),
    Rule("symbols per word", "n_symbols", "n_words", most=0.1),
    Rule("exclamation marks per word", "n_exclamations", "n_words", most=0.5),
    Rule("stop words", "n_stop_words", "n_words", least=0.05, languages=LISTED_LANGUAGES),
    Rule("repeated lines", "n_dup_lines", "n_lines", most=0.6),
    Rule("bullet lines", "n_bullet_lines", "n_lines", most=0.9),
    Rule("cut-off lines", "n_cut_lines", "n_lines", most=0.3),
)


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also where use reads it for each element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in the text."""
    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda x, i: F.least(
            F.lit(_WINDOW), F.coalesce(F.get(places, i + 1) - x, F.lit(_WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def repeated(ordered: Column) -> Column:
        alike = F.filter(ordered, lambda x, i: F.coalesce(F.get(ordered, i - 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.get(ordered, i + 1)["h"] == x["h"], F.lit(False)))
        return _with(F.array_sort(F.transform(alike, lambda x: x["i"])), covered)

    def among(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _with(F.array_sort(pairs), repeated)) \
                .otherwise(F.lit(0).cast("long"))

    def windows(codes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(codes) - _WINDOW)
        return _with(F.transform(starts, lambda i: F.xxhash64(*[F.get(codes, i + j) for j in range(_WINDOW)])), among)

    return F.when(F.size(words) <= _WINDOW, F.lit(0).cast("long")) \
            .otherwise(_with(F.transform(words, lambda w: F.xxhash64(w)), windows))


def measure_text(text: Column) -> Column:
    """A struct of counts (all long) of a text; a null text has no words and no lines.

    n_words, word_chars (code points in words), n_symbols (characters of ``#*$%&|<>``),
    n_exclamations, n_stop_words, n_lines (lines with a word), n_dup_lines (those equal
    to an earlier one), n_bullet_lines, n_cut_lines (ending in an ellipsis) and
    n_repeat_words (words in 8-word windows that occur more than once).
    """
    text = F.coalesce(text, F.lit(""))
    stop = [F.lit(w) for w in sorted(set(STOP_WORDS))]

    def counts(both: Column) -> Column:
        words, lines = both["words"], both["lines"]
        long = {
            "n_words": F.size(words),
            "word_chars": F.char_length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(both["text"], F.lit(r"[#*$%&|<>]")),
            "n_exclamations": F.regexp_count(both["text"], F.lit("!")),
            "n_stop_words": F.size(F.filter(words, lambda w: w.isin(*stop))),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(F.filter(lines, lambda x: x.rlike(r"^[\x20\x09-\x0D]*[-*•‣]"))),
            "n_cut_lines": F.size(F.filter(lines, lambda x: x.rlike(r"(\.\.\.|…)[\x20\x09-\x0D]*\z"))),
            "n_repeat_words": _repeated_words(words),
        }
        return F.struct(*[value.cast("long").alias(name) for name, value in long.items()])

    return _with(F.struct(
        text.alias("text"),
        F.array_remove(F.split(text, _SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines")), counts)


def is_base_failed(measures: Column) -> Column:
    """Too short to judge, or over 30 % of its words repeated."""
    return (measures["n_words"] < 20) | (100 * measures["n_repeat_words"] > 30 * measures["n_words"])


def _language(docs: DataFrame) -> Column:
    """The language that docs state, without its region; null where they state none."""
    if "lang" not in docs.columns:
        return F.lit(None).cast("string")
    return F.lower(F.substring_index(F.translate(docs["lang"].cast("string"), "_", "-"), "-", 1))


def passes_rules(measures: Column, language: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The conjunction of a table of rules; ratios over zero pass, and so do languages that a rule does not name."""
    verdict = F.lit(True)
    for rule in rules:
        part, whole, passed = measures[rule.part].cast("double"), measures[rule.whole], F.lit(True)
        if rule.least > 0:
            passed = passed & (part >= rule.least * whole)
        if rule.most != float("inf"):
            passed = passed & (part <= rule.most * whole)
        if rule.languages:
            passed = passed | ~F.coalesce(language.isin(*rule.languages), F.lit(False))
        verdict = verdict & passed
    return verdict


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id, every measure, base_failed and kept, for each row of doc_id and text.

    Null and empty texts have no words, so they fail the base rule; repeated rows are
    judged alike; an empty table gives no rows. A ``lang`` column, if there is one, says
    which rules hold for a text; other columns are ignored.
    """
    measured = docs.select("doc_id", measure_text(F.col("text")).alias("m"), _language(docs).alias("language"))
    return measured.select("doc_id", "m.*", is_base_failed(F.col("m")).alias("base_failed"),
                           (~is_base_failed(F.col("m")) & passes_rules(F.col("m"), F.col("language"), rules)).alias("kept"))


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows whose text passes the base rule and the table of rules, with their own columns."""
    good = _with(measure_text(docs["text"]), lambda m: ~is_base_failed(m) & passes_rules(m, _language(docs), rules))
    return docs.filter(good)
