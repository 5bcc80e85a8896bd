"""Record batches of bounded size from rows that tasks make one by one."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def batches(rows: Iterable[tuple], schema: pa.Schema, weigh=lambda row: 64,
            most_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Groups rows into batches of about most_bytes by what weigh says of each row."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += weigh(row)
        if size >= most_bytes:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
