"""Allow and block rules on URLs, found by equi-joins instead of pattern scans.

A URL is expanded into every expression that a rule could be written as: each
suffix of its host joined to each prefix of its path. Expressions and rules meet
on a short hash prefix, then on the full digest; the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """url, host, path, rule and verdict, for each distinct url.

    ``rules`` has host, path and verdict (allow or block). A rule fits its host and all
    subdomains when the url's path starts with the rule's; the longest fitting rule (host
    and path together) wins, block before allow among equals. ``rule`` is its host and
    path, or null where none fits and ``default`` holds. A null url, or one without
    ``://``, has an empty host and path. Rules with a null count for nothing; other
    columns are ignored.
    """
    rules = rules.select("host", "path", "verdict").dropna().dropDuplicates()
    # Only path lengths that rules have can match: a few numbers, below the longest path.
    lengths = sorted(r[0] for r in rules.select(F.char_length("path")).distinct().collect())
    parts = urls.select("url").distinct().select("url", host_of(F.col("url")).alias("host"),
                                                 path_of(F.col("url")).alias("path"))
    if not lengths:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    heads = F.array(*[F.when(F.char_length("path") >= n, F.substring("path", 1, n)) for n in lengths])
    pairs = (parts.filter((F.col("host") != "") | (F.col("path") != ""))
             .select("url", F.explode(hosts).alias("h"), F.array_compact(heads).alias("heads"))
             .select("url", F.explode(F.transform("heads", lambda p: F.concat(F.col("h"), F.lit(" "), p))).alias("e")))
    asked = pairs.select("url", _digest(F.col("e")).alias("digest"))
    written = rules.select(_digest(F.concat("host", F.lit(" "), "path")).alias("full"),
                           F.concat("host", "path").alias("rule"), F.col("verdict").alias("ruling"))
    short = lambda digest: F.substring(digest, 1, 8)
    found = (asked.withColumn("short", short(F.col("digest")))
             .join(written.withColumn("short", short(F.col("full"))), "short")
             .filter(F.col("digest") == F.col("full"))
             .groupBy(F.col("url").alias("judged")).agg(F.max(F.struct(F.char_length("rule").alias("n"), (F.col("ruling") == BLOCK).alias("b"),
                                                "rule", "ruling")).alias("best")))
    return (parts.join(found, F.col("url") == F.col("judged"), "left")
            .select("url", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.ruling", F.lit(default)).alias("verdict")))
