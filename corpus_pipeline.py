"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and each result is
written as Parquet before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.jobs import MAX_REPEATS
from ledgerlens.llm.line_dedup import drop_common_lines
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality import keep_good_documents
from ledgerlens.llm.simhash import keep_first_of_each_group
from ledgerlens.session import work_path


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines of 20 characters or more that three or more of them share."""
    return drop_common_lines(docs, min_docs=3, min_chars=20).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return keep_first_of_each_group(docs, shingle=3, max_bits=2)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once; those of small sources again, up to 1.5 times on average.

    Rows lie in training order, so packing finds the sources mixed and repeats far apart.
    """
    mixed = mix_sources(docs, _tokenizer(), max_repeats=MAX_REPEATS)
    order = F.col("mix_place"), F.xxhash64("doc_id")  # a block's documents share a place; the hash divides them
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of training sequences of 2,048 tokens, with their token ids."""
    return pack_documents(docs, _tokenizer(), end_id=1, size=2048)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = work_path(spark, "corpus", fresh=True)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
