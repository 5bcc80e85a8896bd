"""Phrases in descriptions that no keyword set covers and that go together with default."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import KEYWORD_SETS, clean_text, keyword_match
from ledgerlens.sources.schemas import LABEL


def undisputed_labels(labels: DataFrame) -> DataFrame:
    """customer_id and label of the customers whose valid labels (0 or 1) exist and agree."""
    valid = labels.filter(F.col("customer_id").isNotNull() & F.col(LABEL).isin(0, 1))
    return (valid.groupBy("customer_id").agg(F.min(LABEL).alias(LABEL), F.max(LABEL).alias("_most"))
            .filter(F.col(LABEL) == F.col("_most")).drop("_most"))


def _phrases(words: Column, longest: int) -> Column:
    """All runs of one to ``longest`` neighbouring words, each once."""
    def runs(n: int) -> Column:
        return F.transform(words, lambda _, i: F.when(i + n <= F.size(words), F.array_join(F.slice(words, i + 1, n), " ")))

    return F.array_distinct(F.array_compact(F.concat(*map(runs, range(1, longest + 1)))))


def flag_phrases(tx: DataFrame, labels: DataFrame, min_share: str = "0.01", longest: int = 3) -> DataFrame:
    """Phrases of up to ``longest`` words held by at least ``min_share`` of the labelled customers.

    ``score`` is the log-likelihood ratio of holding the phrase and defaulting: high when
    the two are linked in either direction, comparable between rare and frequent phrases.
    Only descriptions without a keyword of the existing sets count, since flags for those
    exist. A customer counts once for each phrase, however many rows hold it.

    Descriptions are reduced to the distinct ones of each customer before phrases are
    formed, so a customer with very many like rows costs no more than one with a few.
    """
    known = [word for words in KEYWORD_SETS.values() for word in words]
    customers = undisputed_labels(labels).join(tx.select("customer_id").distinct(), "customer_id", "left_semi")
    texts = (tx.filter(F.col("customer_id").isNotNull()).select("customer_id", clean_text("description").alias("clean"))
             .filter(~keyword_match("clean", known) & (F.col("clean") != "")).distinct())
    held = (texts.join(customers, "customer_id")
            .select("customer_id", LABEL, F.explode(_phrases(F.split("clean", " "), longest)).alias("phrase")).distinct()
            .groupBy("phrase").agg(F.count("*").alias("n_customers"), F.sum(LABEL).alias("n_defaulted")))
    total = F.broadcast(customers.agg(F.count("*").alias("n"), F.coalesce(F.sum(LABEL), F.lit(0)).alias("bad")))  # one row
    rows = held.crossJoin(total).filter(F.col("n_customers") >= F.lit(Decimal(min_share)) * F.col("n"))

    n, bad, holders, both = (F.col(c).cast("double") for c in ("n", "bad", "n_customers", "n_defaulted"))
    cells = [(both, holders, bad), (holders - both, holders, n - bad),
             (bad - both, n - holders, bad), (n - holders - bad + both, n - holders, n - bad)]
    terms = [F.when(seen > 0, seen * F.ln(seen * n / (row * column))).otherwise(0.0) for seen, row, column in cells]
    return rows.select("phrase", "n_customers", "n_defaulted", (both / holders).alias("default_rate"),
                       F.try_divide(bad - both, n - holders).alias("other_rate"), (2 * sum(terms[1:], terms[0])).alias("score"))
