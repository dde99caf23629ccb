"""Byte-level BPE encoding over a trie of distinct words, and decoding.

A word's encoding ends in one token, and what comes before that token is the encoding of a shorter
prefix. So each node of a trie needs only the last token of its prefix: the one token that ends
there and that BPE would leave apart from the last token before it. Going depth first, the encoding
of a prefix that many words share is worked out once.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staykit.llm.batches import bounded, texts

#: How byte-level BPE splits a text into words that are encoded apart.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same for ASCII texts, in classes that the faster `re` module has.
ASCII_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encodes and decodes with the vocabulary and merges of a byte-level BPE tokenizer file."""

    #: Words and pairs of tokens that a task remembers; it works out others again.
    MOST_WORDS = 100_000
    MOST_PAIRS = 250_000

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        to_byte = byte_symbols()
        vocab = spec["model"]["vocab"]
        in_bytes = {name: bytes(to_byte[c] for c in name) for name in vocab if all(c in to_byte for c in name)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.id_of = {in_bytes[name]: i for name, i in vocab.items() if name in in_bytes and name not in self.special}
        self.bytes_of = {i: raw for raw, i in self.id_of.items()} | {i: name.encode() for name, i in self.special.items()}
        self.pieces = pa.array([self.bytes_of.get(i) for i in range(max(self.bytes_of) + 1)], pa.large_binary())
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.made_by: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, made = vocab[left], vocab[right], vocab[left + right]
            self.merge_rank[a, b] = rank
            self.made_by.setdefault(made, (rank, a, b))
        for token, (_, a, b) in self.made_by.items():  # parts come before what is made of them
            if not (self.bytes_of[a] in self.id_of and self.bytes_of[b] in self.id_of and self.survives(a, b)):
                self.id_of.pop(self.bytes_of[token], None)  # BPE never arrives at this token
        self.words, self.ascii_words = regex.compile(WORDS), re.compile(ASCII_WORDS)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def survives(self, left: int, right: int) -> bool:
        """Whether the boundary between two tokens outlives the merges that made them.

        Takes back the merges at the boundary, latest first. If the two tokens that then meet would
        have been merged before the merge just taken back, the boundary would not be there.
        """
        while True:
            a, b = self.made_by.get(left), self.made_by.get(right)
            if not a and not b:
                return True
            if not b or (a and a[0] > b[0]):
                before, left = a[0], a[2]
            else:  # of equal merges the left one comes first, so one across the boundary comes before b's
                before, right = b[0] + 1, b[1]
            if self.merge_rank.get((left, right), before) < before:
                return False

    def stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether BPE leaves two tokens side by side as they are."""
        answer = pair not in self.merge_rank and self.survives(*pair)
        if len(self.apart) > self.MOST_PAIRS:
            self.apart.clear()
        self.apart[pair] = answer
        return answer

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each word as unsigned 32-bit numbers, by one depth-first walk over a trie of all words.

        Sorted words are the trie in depth-first order: each one hangs where it leaves the word before it.
        Only the path to the current word is held, with the last token of each of its prefixes.
        """
        found: dict[str, bytes] = {}
        path = b""
        starts, last = [0], [-1]  # where the last token of each prefix of the path starts, and that token
        id_of, apart, stay_apart = self.id_of.get, self.apart.get, self.stay_apart
        for text in sorted(words):
            word, shared = text.encode(), 0
            for byte, other in zip(word, path):
                if byte != other:
                    break
                shared += 1
            del starts[shared + 1 :], last[shared + 1 :]
            start = starts[shared]
            for end in range(shared + 1, len(word) + 1):
                # Only one token fits, so the order only saves time: often the last token has grown by a byte.
                shorter = end
                while (token := id_of(word[start:end])) is None or (
                    start and not ((known := apart(pair := (last[start], token))) or (known is None and stay_apart(pair)))
                ):
                    shorter -= 1
                    start = shorter
                starts.append(start)
                last.append(token)
            ids, end = array("I"), len(word)
            while end:
                ids.append(last[end])
                end = starts[end]
            ids.reverse()
            found[text], path = ids.tobytes(), word
        return found

    def encode(self, many: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit numbers."""
        if len(self.known) > self.MOST_WORDS:  # words still in use come back from the older ones
            self.known, self.older = {}, self.known
        split = [self._split(text) for text in many]
        new = set().union(*split).difference(self.known)
        self.known.update((word, self.older[word]) for word in new if word in self.older)
        new.difference_update(self.known)
        self.known.update(self.encode_words(new.difference(self.special)))
        self.known.update((word, array("I", [self.special[word]]).tobytes()) for word in new.intersection(self.special))
        get = self.known.__getitem__
        return [np.frombuffer(b"".join(map(get, words)), "<u4") for words in split]

    def _split(self, text: str) -> list[str]:
        if not self.special or not any(s in text for s in self.special):
            return self._words(text)
        return [word for part in self.split_special.split(text) for word in ([part] if part in self.special else self._words(part))]

    def _words(self, text: str) -> list[str]:
        return (self.ascii_words if text.isascii() else self.words).findall(text)

    def decode(self, rows: pa.ListArray) -> list[str]:
        """The text of each row of ids; bytes that are no UTF-8 become replacement characters."""
        lengths = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
        tokens = self.pieces.take(rows.flatten())
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(tokens).to_numpy(zero_copy_only=False), dtype="i8")])
        joined = b"" if not len(tokens) else memoryview(tokens.buffers()[2])
        cuts = ends[np.concatenate([[0], np.cumsum(lengths, dtype="i8")])].tolist()
        return [str(joined[a:b], "utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def _codec(tokenizer_json: str) -> Codec:
    return Codec(tokenizer_json)


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the BPE ids of each row's text as an array column; a null text counts as empty.

    tokenizer: path of the tokenizer's JSON file. Special tokens written out in a text become their
    ids. A column already named as `ids` is replaced; no other column changes.
    """
    source = docs.drop(ids)
    schema = T.StructType([*source.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary.value)
        for batch in bounded(batches, text):
            rows = codec.encode(texts(batch, text))
            ends = np.cumsum([0, *map(len, rows)]).astype("i4")
            flat = pa.array(np.concatenate(rows).view("i4"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), flat)], names=[*batch.schema.names, ids])

    return source.mapInArrow(run, schema)


def decode(docs: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of each row's ids; null ids count as none. A column already named so is replaced."""
    source = docs.drop(text)
    schema = T.StructType([*source.schema.fields, T.StructField(text, T.StringType())])
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                back = codec.decode(part.column(ids))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(back, pa.string())], names=[*part.schema.names, text])

    return source.mapInArrow(run, schema)


def decimal_digest(ids: str) -> F.Column:
    """SHA-256 of the ids in decimal, joined by commas."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), ","), 256)
