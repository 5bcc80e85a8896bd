"""Token ids of a corpus in seekable, checksummed zstandard files.

A shard holds whole documents in ascending id order:

- data frames: token ids, little-endian unsigned 32-bit, cut every ``FRAME_BYTES``;
- index frames: (document id, number of tokens) as signed 64-bit pairs;
- one frame with the number of documents and of data frames, unsigned 64-bit;
- the seek table of the public zstandard seekable format: a skippable frame with
  each frame's compressed size, size and checksum (low half of XXH64).

Each frame stands alone, so a reader decompresses only the frames that hold the
documents it wants, and any zstandard tool can decompress a whole shard.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import batches
from ledgerlens.llm.words import read_spec, word_tokenizer

FRAME_BYTES = 1 << 18
_TABLE_MAGIC, _SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
_NO_ID = -(1 << 63)
_MANIFEST = "shard int, file string, n_documents long, n_tokens long"
_READ = "doc_id long, start long, n_tokens long, ids binary"


def store_name(path: str) -> str:
    """A folder's name for pyarrow, from the name that Spark has for it."""
    for pattern, name in ((r"^file:/+", "file:///"), (r"^s3[an]://", "s3://"), (r"^dbfs:/+", "/dbfs/")):
        path = re.sub(pattern, name, path)
    return path


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named as Spark names it, and the folder's path there."""
    uri = store_name(path)
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


class ShardWriter:
    """Writes documents one by one; holds one frame of tokens and the shard's index."""

    def __init__(self, out):
        self._out, self._zstd = out, zstandard.ZstdCompressor(level=3)
        self._table, self._index, self._rest = [], [], bytearray()
        self.n_tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._index.append((_NO_ID if doc_id is None else doc_id, len(ids) // 4))
        self.n_tokens += len(ids) // 4
        self._rest += ids
        whole = len(self._rest) // FRAME_BYTES * FRAME_BYTES
        for at in range(0, whole, FRAME_BYTES):
            self._frame(bytes(self._rest[at:at + FRAME_BYTES]))
        del self._rest[:whole]

    def close(self) -> int:
        if self._rest:
            self._frame(bytes(self._rest))
        data, index = len(self._table), np.array(self._index, "<i8").reshape(-1, 2).tobytes()
        for at in range(0, len(index), FRAME_BYTES):
            self._frame(index[at:at + FRAME_BYTES])
        self._frame(struct.pack("<QQ", len(self._index), data))
        body = b"".join(struct.pack("<III", *entry) for entry in self._table)
        body += struct.pack("<IBI", len(self._table), 0x80, _SEEKABLE_MAGIC)
        self._out.write(struct.pack("<II", _TABLE_MAGIC, len(body)) + body)
        self._out.close()
        return len(self._index)

    def _frame(self, data: bytes) -> None:
        packed = self._zstd.compress(data)
        self._table.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self._out.write(packed)


class ShardReader:
    """Random access to a shard; reads and checks only the frames that are asked for."""

    def __init__(self, file):
        self._file, self._zstd, self._last = file, zstandard.ZstdDecompressor(), (-1, b"")
        size = file.size()
        n, _, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table")
        table = np.frombuffer(self._at(size - 9 - 12 * n, 12 * n), "<u4").reshape(n, 3).astype("i8")
        self._sizes, self._sums = table[:, 0], table[:, 2]
        self._places = np.concatenate([[0], np.cumsum(table[:, 0])])
        self._n_documents, data = struct.unpack("<QQ", self._frame(n - 1))
        index = np.frombuffer(b"".join(self._frame(i) for i in range(data, n - 1)), "<i8").reshape(-1, 2)
        self.doc_ids, self.lengths = index[:, 0], index[:, 1]
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])

    def documents(self) -> Iterator[tuple[int | None, int, int, bytes]]:
        """Every document: id, first token's place in the shard, number of tokens, ids."""
        for i, doc_id in enumerate(self.doc_ids.tolist()):
            yield None if doc_id == _NO_ID else doc_id, int(self.starts[i]), int(self.lengths[i]), self.ids(i)

    def ids(self, i: int) -> bytes:
        """The token ids of the shard's i-th document."""
        first, end = 4 * int(self.starts[i]), 4 * int(self.starts[i + 1])
        parts = []
        while first < end:
            frame, at = divmod(first, FRAME_BYTES)
            parts.append(self._frame(frame)[at:at + end - first])
            first += len(parts[-1])
        return b"".join(parts)

    def find(self, doc_ids: Iterable[int]) -> dict[int, bytes]:
        """The token ids of the wanted documents that the shard holds."""
        wanted = np.flatnonzero(np.isin(self.doc_ids, np.array(list(doc_ids), "i8")))
        return {int(self.doc_ids[i]): self.ids(i) for i in wanted}

    def _at(self, place: int, n: int) -> bytes:
        self._file.seek(place)
        return self._file.read(n)

    def _frame(self, i: int) -> bytes:
        if self._last[0] != i:
            data = self._zstd.decompress(self._at(int(self._places[i]), int(self._sizes[i])))
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self._sums[i]:
                raise ValueError(f"frame {i} does not match its checksum")
            self._last = i, data
        return self._last[1]


def write_token_shards(docs: DataFrame, root: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encodes doc_id and text into shards below root, in ascending doc_id order.

    ``tokenizer`` is the path of a tokenizers JSON file; each document ends with
    ``end_id``. Returns the manifest written beside the shards: shard, file,
    n_documents, n_tokens. A task that is run again writes a file of another name,
    and only files of finished tasks are in the manifest, so lost executors leave
    no trace in what is read. A null text counts as empty; a null doc_id comes
    first and is read back as null; repeated rows are repeated documents; an empty
    table gives an empty manifest. Other columns are ignored.
    """
    spec, end = read_spec(tokenizer), struct.pack("<I", end_id)

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, encode = None, word_tokenizer(spec).encode
        for part in parts:
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                if writer is None:
                    shard = TaskContext.get().partitionId()
                    store, folder = open_store(root)
                    store.create_dir(f"{folder}/shards", recursive=True)
                    name = f"{shard:06d}-{uuid.uuid4().hex[:12]}.zst"
                    writer = ShardWriter(store.open_output_stream(f"{folder}/shards/{name}", compression=None))
                writer.add(doc_id, encode(text.as_py() or "") + end)
        if writer is not None:
            n = writer.close()
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "file": [name],
                                              "n_documents": [n], "n_tokens": [writer.n_tokens]})

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{root}/manifest")
    return read_manifest(docs.sparkSession, root)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_MANIFEST).parquet(f"{root}/manifest")


def read_token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document of a written corpus: doc_id, start, n_tokens and ids.

    ``start`` counts the tokens of all documents before it, over all shards;
    ``ids`` are little-endian unsigned 32-bit.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    manifest = read_manifest(spark, root)  # one row for each shard, not for each document
    shards = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(root)

        def rows():
            for part in parts:
                for shard in part.to_pylist():
                    with store.open_input_file(f"{folder}/shards/{shard['file']}") as file:
                        for doc_id, start, n, ids in ShardReader(file).documents():
                            yield doc_id, shard["base"] + start, n, ids

        yield from batches(rows(), schema, lambda row: 32 + len(row[3]))

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
    return shards.repartition(max(1, manifest.count()), "file").mapInArrow(read, _READ)
