"""Corpus jobs over a folder of tables: documents, pages and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (hard_negatives as negatives, licenses, line_dedup, main_text, mixing, packing, passages,
                            phrases, quality, simhash, token_shards, topk, url_rules)
from ledgerlens.session import work_path

MAX_REPEATS = 1.5

# (host, path, verdict)
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _crc32(ids: str) -> F.Column:
    return F.crc32(ids).alias("ids_crc32")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids as seekable shards and reads back where each lies."""
    root = work_path(spark, "token-shards", fresh=True)
    token_shards.write_token_shards(_table(spark, folder, "documents"), root, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_shards.read_token_shards(spark, root).select("doc_id", "start", "n_tokens", _crc32("ids"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    found = main_text.extract_main_text(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a mixture reads, how often and when, with small sources read up to 1.5 times."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), max_repeats=MAX_REPEATS)
    return mixed.select("doc_id", "source", "mix_copy", "mix_place")


def _whole_vectors(embeddings: DataFrame, scale: int, *columns: str) -> DataFrame:
    """id, vector and more columns: components times scale, rounded down, where all are finite."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return embeddings.filter(finite).select(F.col("vec_id").alias("id"), *columns, whole.alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 rows of highest integer inner product for every hundredth embedding."""
    vectors = _whole_vectors(_table(spark, folder, "embeddings"), 1024)
    found = topk.top_k(vectors.filter("id % 100 = 0"), vectors, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and near-duplicate group."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)


def find_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that are found in more than one document."""
    return passages.shared_passages(_table(spark, folder, "documents"), min_words=50)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and verdict."""
    return quality.judge_quality(_table(spark, folder, "documents"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The URL rule that holds for every page, and its verdict."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    found = url_rules.judge_urls(pages, spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))
    found = found.withColumnRenamed("url", "judged")
    return (pages.join(found, F.col("url").eqNullSafe(F.col("judged")), "left")
            .select("page_id", "host", "path", "rule", "verdict"))


def drop_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document before and after common lines go, and the rest's digest."""
    found = line_dedup.dedup_lines(_table(spark, folder, "documents"), min_docs=3, min_chars=20)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def pack_training_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    found = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1, size=2048)
    return found.select("doc_id", "start", "length", _crc32("ids"), "doc_tokens", "sequence_id", "offset")


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Three hard negatives for each of the five nearest positives of every fiftieth embedding."""
    vectors = _whole_vectors(embeddings, 256, "label")
    return negatives.mine_hard_negatives(vectors.filter("id % 50 = 0"), vectors)


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return phrases.mine_phrases(_table(spark, folder, "documents"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which license terms every document names, and how sure that is."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))
