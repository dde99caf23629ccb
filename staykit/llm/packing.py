"""Pack tokenized documents into training sequences of one length, balanced by attention cost.

Training time of a sequence has a part that grows with its tokens and a part that grows with the
square of each document's tokens, since tokens attend only within their document. Documents are
placed longest first, each into the sequence that is cheapest so far and still has room.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from staykit.llm.batches import bounded, texts
from staykit.llm.bpe import WORDS, Codec, byte_symbols

ID_BYTES = 4
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """Encodes a text with a byte-level BPE tokenizer file, into little-endian unsigned 32-bit ids.

    tiktoken runs the same vocabulary several times faster than the library that the file is for. It gives up on
    very long white space, which `bpe` encodes instead.
    """
    import tiktoken

    spec, to_byte = json.loads(tokenizer_json), byte_symbols()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(to_byte.__getitem__, name)): i for name, i in spec["model"]["vocab"].items() if name not in special}
    spare = cache(lambda: Codec(tokenizer_json))
    encoding = tiktoken.Encoding("own", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> bytes:
        try:
            return array("I", encoding.encode(text, allowed_special="all")).tobytes()
        except ValueError:
            return spare().encode([text])[0].astype("<u4").tobytes()

    return encode


def place(lengths: list[int], size: int, hidden: int, tries: int = 16) -> list[tuple[int, int, int, int]]:
    """Place pieces into as few sequences of `size` tokens as can hold them.

    Returns (piece, start in the piece, tokens, sequence) in the order of placing. A piece is cut
    only where none of the `tries` cheapest sequences has room for all of it.
    """
    total = sum(lengths)
    room = [size] * (total // size) + [total % size] * bool(total % size)
    heap = [(0.0, k) for k in range(len(room))]
    heapify(heap)
    placed = []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start, left = 0, lengths[piece]
        while left:
            aside = []
            while heap and len(aside) < tries:
                aside.append(heappop(heap))
                if room[aside[-1][1]] >= left:
                    break
            into = len(aside) - 1 if room[aside[-1][1]] >= left else 0
            cost, k = aside.pop(into)
            part = min(left, room[k])
            placed.append((piece, start, part, k))
            room[k] -= part
            start, left = start + part, left - part
            if room[k]:
                aside.append((cost + part + part * part / (6 * hidden), k))
            for x in aside:
                heappush(heap, x)
    return placed


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0, hidden: int = 1024, pool: int = 8192) -> DataFrame:
    """Pack the texts of `docs` (doc_id, text) into sequences of `size` tokens.

    tokenizer: path of the tokenizer's JSON file. end_id closes each document. hidden: the model's
    width, which weighs the quadratic cost of a document's attention against the linear rest.
    Returns one row per piece of a document: where it starts in its document, its ids as
    little-endian 32-bit numbers, its sequence and its place there. Whole sequences are cut from
    long documents; the rests are placed `pool` documents at a time within each task, so nothing is
    shuffled and at most one sequence per pool is padded. A null text counts as empty and gives
    `end_id` alone; repeated rows are packed each time; other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value)
        end = end_id.to_bytes(ID_BYTES, "little")
        sequence = TaskContext.get().partitionId() << 36
        rests: list[tuple[int, int, bytes, int]] = []
        rows: list[tuple] = []

        def place_rests() -> None:
            nonlocal sequence
            used: dict[int, int] = {}
            placed = place([len(r[2]) // ID_BYTES for r in rests], size, hidden)
            for piece, start, length, k in placed:
                doc, before, ids, total = rests[piece]
                rows.append((doc, before + start, length, ids[ID_BYTES * start : ID_BYTES * (start + length)], total, sequence + k, used.get(k, 0)))
                used[k] = used.get(k, 0) + length
            sequence += len(used)
            rests.clear()

        def out() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(columns)], names=[x.split()[0] for x in SCHEMA.split(", ")])

        for batch in bounded(batches, "text"):
            for doc, ids in zip(batch.column("doc_id").to_pylist(), map(encode, texts(batch, "text")), strict=True):
                ids += end
                total = len(ids) // ID_BYTES
                whole = total - total % size
                for start in range(0, whole, size):
                    rows.append((doc, start, size, ids[ID_BYTES * start : ID_BYTES * (start + size)], total, sequence, 0))
                    sequence += 1
                if whole < total:
                    rests.append((doc, whole, ids[ID_BYTES * whole :], total))
                if len(rests) == pool:
                    place_rests()
            if rows:
                yield out()
        place_rests()
        if rows:
            yield out()

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)
