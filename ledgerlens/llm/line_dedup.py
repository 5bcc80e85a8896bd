"""Removing lines that many documents share, with levelled runs of line hashes.

Each batch of documents leaves one sorted run: for every line key, in how many
documents it was found and the largest of their ids. When a level holds
``fanout`` runs, they are merged into one run of the next level, so a new batch
is compared with a few runs, however many batches came before.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.bitmaps import part_by_ids
from ledgerlens.session import work_path

_EDGES = " \t\n\u000b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LOG = "step long, level int, run string, merged array<string>, batch string"


class LineRuns:
    """The runs below a folder; its log says which of them count."""

    def __init__(self, spark: SparkSession, root: str, fanout: int = 4):
        self._spark, self._root, self._fanout = spark, root, fanout

    def _log(self) -> list[Row]:
        """A row for each run, in the order they were written."""
        try:
            return self._spark.read.schema(_LOG).parquet(f"{self._root}/log").orderBy("step").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def levels(self, before: str | None = None) -> dict[str, int]:
        """The runs that count, with their levels: now, or before a batch was first added."""
        log = self._log()
        log = log[:next((i for i, row in enumerate(log) if before and row.batch == before), len(log))]
        gone = {run for row in log for run in row.merged}
        return {row.run: row.level for row in log if row.run not in gone}

    def add(self, found: DataFrame, batch: str | None = None) -> None:
        """Adds a batch's run of key, n_docs and holder, if it is new, then merges the levels that are full."""
        if not batch or all(row.batch != batch for row in self._log()):
            self._write(found, 0, [], batch)
        while True:
            runs = self.levels()
            full = next((x for x in sorted(set(runs.values())) if list(runs.values()).count(x) >= self._fanout), None)
            if full is None:
                return
            old = [run for run, level in runs.items() if level == full]
            self._write(self._merged(old), full + 1, old, None)

    def known(self, before: str | None = None) -> DataFrame | None:
        """Every key in the runs with its n_docs and holder, as it was before a batch; None before the first."""
        runs = list(self.levels(before))
        return self._merged(runs) if runs else None

    def _merged(self, runs: list[str]) -> DataFrame:
        found = self._spark.read.parquet(*[f"{self._root}/runs/{run}" for run in runs])
        return found.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("holder").alias("holder"))

    def _write(self, found: DataFrame, level: int, merged: list[str], batch: str | None) -> None:
        run = uuid.uuid4().hex[:12]
        found.sortWithinPartitions("key").write.parquet(f"{self._root}/runs/{run}")
        step = self._spark.range(1).select(F.lit(len(self._log())).cast("long").alias("step"),
                                           F.lit(level).alias("level"), F.lit(run).alias("run"),
                                           F.array(*map(F.lit, merged)).cast("array<string>").alias("merged"),
                                           F.lit(batch).cast("string").alias("batch"))
        step.write.mode("append").parquet(f"{self._root}/log")


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A-Z lower-cased."""
    line = F.btrim(line, F.lit(_EDGES))
    plain = F.octet_length(line) == F.char_length(line)  # lower() is faster, and the same on ASCII
    return F.when(plain, F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))


def _hash(key: Column) -> Column:
    """128 bits: over all lines of a large corpus, 64 would meet by chance."""
    return F.unhex(F.md5(key))


def _is_long(line: Column, min_chars: int) -> Column:
    return F.char_length(F.btrim(line, F.lit(_EDGES))) >= min_chars


def _lines(text: str | Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def find_common_lines(docs: DataFrame, runs: LineRuns | None = None, batch: str | None = None, min_docs: int = 3,
                      min_chars: int = 20) -> DataFrame:
    """For each doc_id that loses lines, the hashes of their keys, as lost_by and lost_keys.

    A key of at least ``min_chars`` code points, found in at least ``min_docs`` documents,
    is lost by all of them but the one with the largest doc_id. Where earlier batches in
    ``runs`` hold it, they keep it and the whole new batch loses it. The batch is added
    to ``runs`` under the name ``batch``; without any runs, it is compared with itself
    alone. A batch that is done again, after its texts could not be written, is compared
    with the batches before its first time, and so gives the same result.
    """
    if runs and not batch:
        raise ValueError("a batch that is added to runs needs a name")
    spark = docs.sparkSession
    runs = runs or LineRuns(spark, work_path(spark, "line-runs", fresh=True))

    def stored(found: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name, fresh=True)
        found.write.parquet(path)
        return spark.read.parquet(path)

    keys = F.transform(F.filter(_lines("text"), lambda x: _is_long(x, min_chars)), lambda x: _hash(line_key(x)))
    held = stored(docs.dropna(subset=["doc_id"]).select("doc_id", F.explode(F.array_distinct(keys)).alias("key")), "lines")
    found = (held.groupBy("key", "doc_id").agg(F.lit(1).alias("one"))
             .groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("holder")))
    common, known = found, runs.known(batch)
    if known is not None:
        known = known.select("key", F.col("n_docs").alias("n_before"))
        common = (found.join(known, "key", "left")
                  .select("key", (F.col("n_docs") + F.coalesce("n_before", F.lit(0))).alias("n_docs"),
                          F.when(F.col("n_before").isNull(), F.col("holder")).alias("holder")))
    # Stored first: a join that reads both sides from exchanges can split a line that very many documents share.
    common = stored(common.filter(F.col("n_docs") >= min_docs), "common-lines")
    lost = stored(held.join(common, "key").filter(~F.col("doc_id").eqNullSafe(F.col("holder")))
                  .groupBy(F.col("doc_id").alias("lost_by"))
                  .agg(F.collect_set("key").alias("lost_keys")), "lost-lines")  # at most the document's own lines
    runs.add(found, batch)
    return lost


def _kept(lines: Column, min_chars: int) -> Column:
    stays = lambda line: ~(_is_long(line, min_chars) & F.array_contains("lost_keys", _hash(line_key(line))))
    return F.when(F.col("lost_keys").isNull(), lines).otherwise(F.filter(lines, stays))


def _own_lines(docs: DataFrame, runs: LineRuns | None, batch: str | None, min_docs: int, min_chars: int) -> DataFrame:
    """Each row of docs as a struct, with lost_keys where it loses lines.

    Only documents that may lose lines are joined; the texts of the others stay where they are.
    """
    lost = find_common_lines(docs, runs, batch, min_docs, min_chars)
    some, others = (rows.select(F.struct(*docs.columns).alias("own"))
                    for rows in part_by_ids(docs, lost.select(F.col("lost_by").alias("doc_id"))))
    return (others.withColumn("lost_keys", F.lit(None).cast("array<binary>"))
            .unionByName(some.join(lost, F.col("own.doc_id") == F.col("lost_by"), "left").select("own", "lost_keys")))


def dedup_lines(docs: DataFrame, runs: LineRuns | None = None, batch: str | None = None, min_docs: int = 3,
                min_chars: int = 20) -> DataFrame:
    """doc_id, n_lines, n_dropped and text (the kept lines), for each row of doc_id and text.

    Lines go as find_common_lines says. A null or empty text is one empty line; rows
    without a doc_id lose nothing and count for nothing; rows with the same doc_id are
    one document; other columns are ignored.
    """
    rows = _own_lines(docs.select("doc_id", "text"), runs, batch, min_docs, min_chars)
    lines = _lines("own.text")
    return (rows.select("own.doc_id", F.size(lines).cast("long").alias("n_lines"), _kept(lines, min_chars).alias("kept"))
            .select("doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
                    F.array_join("kept", "\n").alias("text")))


def drop_common_lines(docs: DataFrame, runs: LineRuns | None = None, batch: str | None = None, min_docs: int = 3,
                      min_chars: int = 20) -> DataFrame:
    """The rows of docs with their own columns, their texts without the lines that find_common_lines names."""
    rows = _own_lines(docs, runs, batch, min_docs, min_chars)
    left = F.array_join(_kept(_lines("own.text"), min_chars), "\n")
    text = F.when(F.col("lost_keys").isNull(), F.col("own.text")).otherwise(left)
    return rows.select(*[text.alias(c) if c == "text" else F.col("own")[c].alias(c) for c in docs.columns])
