"""Remove byte strings that occur more than once in a corpus.

Prefix doubling sorts suffixes by ever longer prefixes and drops each as soon as its prefix is unique.
Here it runs on blocks of neighbouring suffixes around content-chosen anchors, and stops at the length
that counts as a repeat (see `repeats`): 64 bytes, then 185, then all 200.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staykit.llm.batches import bounded
from staykit.llm.repeats import covered, mixed, repeated_windows, with_spans

BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def byte_units(many: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed bytes of all texts in a row, and where each text ends."""
    return BYTES[np.frombuffer(b"".join(x or b"" for x in many), np.uint8)], np.cumsum([len(x or b"") for x in many])


def cut_bytes(text: Column, start: Column, length: Column) -> Column:
    return F.substring(text, (start + 1).cast("int"), length.cast("int"))


def remove_repeated_bytes(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove from each text (doc_id, text) every byte covered by a string of `window` bytes that starts anywhere else.

    Returns the other columns of `docs`, n_bytes, n_removed, n_spans (removed runs) and `kept`, the remaining bytes. All
    copies of a string go, wherever they are; matches never cross documents; a null text counts as
    empty. Rows are told apart by id and text, so rows without an id or with the same id are right
    too, and a repeated row repeats the whole of its text.
    """
    others = [c for c in docs.columns if c not in ("text", "n_bytes", "n_removed", "n_spans", "kept")]
    rows = docs.select(F.struct(*others).alias("row"), "text", F.xxhash64("doc_id", "text").alias("key"))
    spans = repeated_windows(rows.select("key", "text"), byte_units, lambda t: t.cast("binary"), cut_bytes, window, gram=max(1, window // 3), sizes=(16, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            out = []
            for raw, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist(), strict=True):
                raw, kept, at = raw or b"", [], 0
                gone = covered(found, window)
                for start, end in gone:
                    kept.append(raw[at:start])
                    at = end
                kept = b"".join([*kept, raw[at:]])
                out.append((len(raw), len(raw) - len(kept), len(gone), kept))
            sizes = [pa.array(c, pa.int64()) for c in list(zip(*out, strict=True))[:3]]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *sizes, pa.array([x[3] for x in out], pa.binary())], names=["row", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = T.StructType([rows.schema["row"], *T._parse_datatype_string("n_bytes long, n_removed long, n_spans long, kept binary").fields])
    return with_spans(rows, spans, run, schema).select("row.*", "n_bytes", "n_removed", "n_spans", "kept")
