"""Token shards and packing against the tokenizers library and exact round trips."""

from __future__ import annotations

import os
import random
import struct
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
import zstandard

from ledgerlens.llm.packing import SumOfSquaresPacker, pack_documents
from ledgerlens.llm.token_shards import (ShardReader, ShardWriter, open_store, read_manifest, read_token_shards,
                                         store_name, write_token_shards)
from ledgerlens.llm.words import read_spec, word_tokenizer

FILES = {"byte_bpe_50k.json": 0, "word_bpe_49k.json": 1}


def path_of(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache
def plain(name: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path_of(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def plain_ids(name: str, text: str | None) -> list[int]:
    return plain(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_words_give_the_ids_of_the_whole_text(name, odd_texts):
    words = word_tokenizer(read_spec(path_of(name)))
    alphabet = ["a", "Bc", " ", "  ", "\n", "\t", "'", "'s", "'LL", ",", "-", "_", "12", "é", "ő", "\u0301", "\u0338",
                "=", "\xa0", "\u2003", "\x1c", "\x85", "漢", "😀", "Σ", "İ", "²", "<|endoftext|>"]
    rng = random.Random(3)
    texts = [t for t in odd_texts.values() if t] + ["".join(rng.choices(alphabet, k=12)) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == plain_ids(name, text), repr(text)[:200]


def test_shards_round_trip(spark, odd_docs, odd_texts, scratch):
    write_token_shards(odd_docs, f"{scratch}/shards", path_of("byte_bpe_50k.json"), 0)
    rows = {r.doc_id: r for r in read_token_shards(spark, f"{scratch}/shards").collect()}
    start = 0
    for doc_id in sorted(odd_texts):
        row, ids = rows.pop(doc_id), [*plain_ids("byte_bpe_50k.json", odd_texts[doc_id]), 0]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    assert not rows


def test_empty_null_and_repeated_rows(spark, no_docs, scratch):
    write_token_shards(no_docs, f"{scratch}/none", path_of("byte_bpe_50k.json"), 0)
    assert read_token_shards(spark, f"{scratch}/none").count() == 0
    docs = spark.createDataFrame([(None, "a"), (3, "b"), (3, "b")], "doc_id long, text string")
    write_token_shards(docs, f"{scratch}/some", path_of("byte_bpe_50k.json"), 0)
    got = sorted(tuple(r)[:3] for r in read_token_shards(spark, f"{scratch}/some").collect() if r.doc_id)
    assert got == [(3, 2, 2), (3, 4, 2)]


def test_a_reader_decompresses_only_what_is_asked_for(tmp_path):
    rng = np.random.default_rng(1)
    docs = {i: rng.integers(0, 50_000, n).astype("<u4").tobytes() for i, n in enumerate([5, 0, 200_000, 70_000, 3])}
    store, folder = open_store(str(tmp_path))
    writer = ShardWriter(store.open_output_stream(f"{folder}/x.zst", compression=None))
    for doc_id, ids in docs.items():
        writer.add(doc_id, ids)
    writer.close()
    reader = ShardReader(store.open_input_file(f"{folder}/x.zst"))
    assert reader.find([2, 4, 99]) == {2: docs[2], 4: docs[4]}
    asked = []
    plain, reader._frame = reader._frame, lambda i: asked.append(i) or plain(i)
    assert reader.ids(4) == docs[4] and asked == [4]

    data = (tmp_path / "x.zst").read_bytes()
    whole = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    assert whole.startswith(b"".join(docs.values()))
    # A flipped byte in the first frame's stored checksum is noticed.
    n = struct.unpack("<I", data[-9:-5])[0]
    place = len(data) - 9 - 12 * n + 8
    (tmp_path / "y.zst").write_bytes(data[:place] + bytes([data[place] ^ 1]) + data[place + 1:])
    with pytest.raises(ValueError, match="checksum"):
        ShardReader(store.open_input_file(f"{folder}/y.zst")).ids(0)


def check_packing(pieces, lengths, size):
    docs, windows = defaultdict(list), defaultdict(list)
    for doc_id, start, length, ids, total, window, offset in pieces:
        assert length == len(ids) // 4 > 0 and total == lengths[doc_id]
        docs[doc_id].append((start, length))
        windows[window].append((offset, length))
    for parts, ends in [(docs, lengths), (windows, None)]:
        for key, part in parts.items():
            at = 0
            for first, n in sorted(part):
                assert first == at
                at += n
            assert at == ends[key] if ends else at <= size and (at == size or at & (at - 1) == 0)
    assert docs.keys() == {d for d, n in lengths.items() if n}


@pytest.mark.parametrize("size", [16, 2048])
def test_packer_places_every_token_once_without_padding(size):
    rng = random.Random(size)
    lengths = {i: rng.choice([1, 2, rng.randrange(1, size), rng.randrange(1, 4 * size), size]) for i in range(3000)}
    packer, pieces = SumOfSquaresPacker(size), []
    for doc_id, n in lengths.items():
        pieces += packer.add(doc_id, np.arange(n, dtype="<u4").tobytes())
    pieces += packer.finish()
    check_packing(pieces, lengths, size)


def test_packer_keeps_the_sum_of_squares_smallest():
    rng, size = random.Random(5), 12
    packer = SumOfSquaresPacker(size)
    for _ in range(400):
        before, n = packer._count.copy(), rng.randrange(1, size)
        options = {}
        for fill in [0, *(h for h in range(1, size - n + 1) if before[h])]:
            after = before.copy()
            after[fill] -= fill > 0
            if fill + n < size:
                after[fill + n] += 1
            options[fill] = int((after**2).sum())
        list(packer.add(0, bytes(4 * n)))
        assert int((packer._count**2).sum()) == min(options.values())


def test_packed_documents_hold_their_tokens(odd_docs, odd_texts, no_docs):
    rows = pack_documents(odd_docs, path_of("word_bpe_49k.json"), 1, 2048).collect()
    ids = {i: [*plain_ids("word_bpe_49k.json", t), 1] for i, t in odd_texts.items()}
    check_packing([tuple(r) for r in rows], {i: len(x) for i, x in ids.items()}, 2048)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.doc_id][r.start:r.start + r.length]
    assert pack_documents(no_docs, path_of("word_bpe_49k.json"), 1).count() == 0


def test_manifest_lists_finished_files(spark, odd_docs, scratch):
    write_token_shards(odd_docs, f"{scratch}/m", path_of("byte_bpe_50k.json"), 0)
    listed = {r.file for r in read_manifest(spark, f"{scratch}/m").collect()}
    assert listed == set(os.listdir(f"{scratch}/m/shards"))


def test_names_of_shared_storage():
    names = {"file:/a/b": "file:///a/b", "s3a://bucket/a": "s3://bucket/a", "dbfs:/a": "/dbfs/a", "/a": "/a", "hdfs://n/a": "hdfs://n/a"}
    assert {name: store_name(name) for name in names} == names
