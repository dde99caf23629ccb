"""Small helpers for functions that run on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

CHARS_AT_ONCE = 1 << 20


def bounded(batches: Iterable[pa.RecordBatch], column: str, most: int = CHARS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the values of `column` in one piece take `most` bytes, or are a single value.

    Spark counts rows, not bytes, when it fills a batch; this keeps the working memory of a task
    apart from how long the texts are.
    """
    for batch in batches:
        at, size = 0, 0
        for row, length in enumerate(_lengths(batch.column(column))):
            if size and size + length > most:
                yield batch.slice(at, row - at)
                at, size = row, 0
            size += length
        if batch.num_rows > at:
            yield batch.slice(at)


def _lengths(column: pa.Array) -> list[int]:
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(column), 0).to_pylist()


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's values, null as the empty text."""
    return [x or "" for x in batch.column(column).to_pylist()]
