"""Remove word sequences that occur more than once in a corpus."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staykit.llm.batches import bounded
from staykit.llm.repeats import Hashes, covered, repeated_windows, with_spans
from staykit.llm.suffix_dedup import byte_units

WORD = r"[^\x20\x09-\x0D]+"
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def word_units(many: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts in a row, and where each text ends."""
    row, ends = byte_units([(x or b"") + b" " for x in many])
    space = np.r_[True, SPACE[np.frombuffer(b" ".join([*(x or b"" for x in many), b""]), np.uint8)]]
    starts, stops = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
    return Hashes(row).of(starts, stops), np.searchsorted(starts, ends)


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def cut_words(words: Column, start: Column, length: Column) -> Column:
    return F.slice(words, (start + 1).cast("int"), length.cast("int"))


def remove_repeated_words(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from each text (doc_id, text) every word covered by `window` words in a row that start anywhere else.

    Returns the other columns of `docs`, n_words, n_removed and `kept`, the remaining words joined by one space. All copies
    of a passage go; windows never cross documents; a null text has no words. Rows without an id and
    repeated rows are handled as in `remove_repeated_bytes`.
    """
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed", "kept")]
    rows = docs.select(F.struct(*others).alias("row"), "text", F.xxhash64("doc_id", "text").alias("key"))
    spans = repeated_windows(rows.select("key", "text"), word_units, words_of, cut_words, window, gram=max(1, window // 3), sizes=(4, 1))
    word = re.compile(WORD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            out = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                words = word.findall(text or "")
                n = len(words)
                for start, end in reversed(covered(found, window)):
                    del words[start:end]
                out.append((n, n - len(words), " ".join(words)))
            n, removed, kept = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=["row", "n_words", "n_removed", "kept"])

    schema = T.StructType([rows.schema["row"], *T._parse_datatype_string("n_words long, n_removed long, kept string").fields])
    return with_spans(rows, spans, run, schema).select("row.*", "n_words", "n_removed", "kept")
