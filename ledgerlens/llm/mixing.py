"""Mixing sources by temperature: flatter weights, bounded repetition, whole blocks.

Each source's share of the tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they are). The exponent is bisected to meet a target; the weights
are then realised by reading each source's blocks in fresh random order, epoch
after epoch, until its token budget is used up.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import batches
from ledgerlens.llm.words import read_spec, word_tokenizer

BLOCKS = 256
_SMALL_PLAN = 1000  # sources: a few MB; with more of them, Spark chooses how to join


def temperature_weights(tokens: np.ndarray, exponent: float) -> np.ndarray:
    shares = (tokens / tokens.sum()) ** exponent
    return shares / shares.sum()


def _most_repeats(tokens: np.ndarray, exponent: float) -> float:
    """Epochs of the most repeated source when the least repeated is read once."""
    epochs = temperature_weights(tokens, exponent) / tokens
    return epochs.max() / epochs.min()


def find_exponent(tokens: np.ndarray, max_repeats: float | None = None, entropy_bits: float | None = None) -> float:
    """The exponent that meets the target entropy, or the smallest that keeps to max_repeats.

    Both measures fall as the exponent grows. A target out of reach gives the nearer end.
    """
    if (max_repeats is None) == (entropy_bits is None):
        raise ValueError("give either max_repeats or entropy_bits")

    def too_flat(exponent: float) -> bool:
        if max_repeats is not None:
            return _most_repeats(tokens, exponent) > max_repeats
        weights = temperature_weights(tokens, exponent)
        return -(weights * np.log2(weights)).sum() > entropy_bits

    low, high = 0.0, 1.0
    if not too_flat(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def plan_blocks(blocks: np.ndarray, epochs: float, seed: int) -> tuple[list[int], list[list[float]]]:
    """For each block of a source: how often it is read, and when, as parts of the run from 0 to 1."""
    times, places = [0] * len(blocks), [[] for _ in blocks]
    budget, epoch = epochs * blocks.sum(), 0
    while budget > 0.5 * blocks[blocks > 0].min():
        order = np.random.default_rng([seed, epoch]).permutation(np.flatnonzero(blocks > 0))
        used = np.cumsum(blocks[order])
        order = order[used - blocks[order] / 2 <= budget + 1e-6 * used]  # blocks are whole: stop at the nearest end
        if not len(order):
            break
        for rank, block in enumerate(order):
            times[block] += 1
            places[block].append((epoch + rank / len(blocks)) / max(epochs, 1e-9))
        budget, epoch = budget - blocks.sum(), epoch + 1
    return times, places


def count_tokens(texts: DataFrame, tokenizer: str) -> DataFrame:
    """source, block and n: the tokens of all rows of source, block and text."""
    spec = read_spec(tokenizer)
    schema = pa.schema([("source", pa.string()), ("block", pa.int32()), ("n", pa.int64())])

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(spec).encode

        def rows():
            for part in parts:
                found = Counter()
                for source, block, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2)):
                    found[source, block] += len(encode(text.as_py() or "")) // 4
                for (source, block), n in found.items():
                    yield source, block, n

        yield from batches(rows(), schema)

    return (texts.select(F.col("source").cast("string").alias("source"), "block", "text")
            .mapInArrow(count, "source string, block int, n long")
            .groupBy("source", "block").agg(F.sum("n").alias("n")))


def mix_sources(docs: DataFrame, tokenizer: str, max_repeats: float | None = None, entropy_bits: float | None = None,
                budget: int | None = None, seed: int = 0) -> DataFrame:
    """The rows of docs as often as the mixture reads them, with mix_copy and mix_place.

    ``mix_copy`` counts a row's readings from 1; ``mix_place`` (0 to 1) is when in the
    run each is due, so sorting by it gives the training order. Sources are measured in
    tokens of the tokenizers JSON file at ``tokenizer``. Without a ``budget`` (in
    tokens) the least repeated source is read exactly once and every document stays; a
    smaller budget leaves out whole blocks. A null source is a source of its own.
    Documents go to blocks by a hash of doc_id; empty texts are read once.
    Columns of docs that are named like the two new ones are replaced.

    The plan has 256 numbers for each source and is made on the driver; its size grows
    with the number of sources, not with the documents.
    """
    spark = docs.sparkSession
    block = F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int")
    sizes = count_tokens(docs.select("source", block.alias("block"), "text"), tokenizer).collect()
    sources: dict[str | None, np.ndarray] = {}
    for row in sizes:
        sources.setdefault(row.source, np.zeros(BLOCKS))[row.block] = row.n
    filled = sorted((s for s in sources if sources[s].sum() > 0), key=lambda s: (s is not None, s or ""))
    plan = []
    if filled:
        tokens = np.array([sources[s].sum() for s in filled])
        weights = temperature_weights(tokens, find_exponent(tokens, max_repeats, entropy_bits))
        total = budget if budget is not None else (tokens / weights).max()
        for i, source in enumerate(filled):
            epochs = float(total * weights[i] / tokens[i])
            epochs = round(epochs) if math.isclose(epochs, round(epochs), rel_tol=1e-9) else epochs
            places = plan_blocks(sources[source], epochs, seed * 1_000_003 + i)[1]
            plan.append((source, True, [p if n else [0.0] for p, n in zip(places, sources[source])]))
    plan = spark.createDataFrame(plan, "mix_source string, mix_known boolean, mix_places array<array<double>>")
    if len(filled) <= _SMALL_PLAN:
        plan = F.broadcast(plan)

    own = [c for c in docs.columns if c.lower() not in ("mix_copy", "mix_place")]
    once = F.array(F.lit(0.0))
    places = F.get("mix_places", block)
    due = F.when(F.col("mix_known").isNull() | (F.coalesce("text", F.lit("")) == ""), once).otherwise(places)
    joined = docs.select(*own).join(plan, docs["source"].cast("string").eqNullSafe(plan["mix_source"]), "left")
    return (joined.select(*own, F.posexplode(due).alias("mix_copy", "mix_place"))
            .withColumn("mix_copy", F.col("mix_copy") + 1))
