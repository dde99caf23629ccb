"""Tell the language of texts with character language models.

Each language has a model of the next letter given the three before it, smoothed by interpolated
Kneser-Ney: what rare contexts cannot tell comes from shorter ones, weighted by how many different
letters they follow. The models share sorted arrays of hashed letter groups, one array for each
length. A text gets the language whose model needs the fewest bits a letter.

All groups of letters count, however rare. Whatever a model needs to know of a letter, but for the
letter's own frequency, depends on the symbol before it; so models too large for one task are split by
that symbol and by language, and the bits that each part gives to a text are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.llm.batches import bounded, texts

ORDER = 4
SYMBOL_BITS = 16
UNKNOWN = "und"
#: The symbols before the last letter of a group fall into so many ranges.
RANGES = 1024


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """For each code point: its lower-case letter, or 0 if it is no letter. Letters past 16 bits are folded."""
    points = np.zeros(0x110000, np.uint64)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            points[point] = 1 + ord(letter.lower()[0]) % ((1 << SYMBOL_BITS) - 1)
    return points


def letter_groups(many: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every letter, and the gap after every word: it and the three symbols before it, as one number.

    Returns the groups of all texts in a row, and how many groups each text has.
    """
    points = np.frombuffer("".join("\n" + text + "\n" for text in many).encode("utf-32-le", "surrogatepass"), "<u4")
    row = _symbols()[points]
    text = np.repeat(np.arange(len(many)), [len(t) + 2 for t in many])
    kept = np.r_[True, (row[1:] > 0) | (row[:-1] > 0)]  # gaps of any length are one symbol
    row, text = row[kept], text[kept]
    group = row.copy()
    for back in range(1, ORDER):
        group[back:] |= row[:-back] << np.uint64(SYMBOL_BITS * back)
    inside = np.r_[False, text[1:] == text[:-1]]
    return group[inside], np.bincount(text[inside], minlength=len(many))


def shorter(groups: np.ndarray, length: int) -> np.ndarray:
    """The last `length` symbols of each group."""
    return groups & np.uint64((1 << (SYMBOL_BITS * length)) - 1)


def count_groups(labelled: DataFrame) -> DataFrame:
    """How often each language (text, lang) has each group of letters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in bounded(batches, "text"):
            rows = pd.Series(texts(batch, "text")).groupby(np.array(batch.column("lang").to_pylist(), object))
            for lang, of_lang in rows:
                found, n = np.unique(letter_groups(of_lang.tolist())[0], return_counts=True)
                if lang in total:
                    found, at = np.unique(np.r_[total[lang][0], found], return_inverse=True)
                    n = np.bincount(at, np.r_[total[lang][1], n]).astype(np.int64)
                total[lang] = found, n
        for lang, (found, n) in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(found.view(np.int64)), pa.array(n, pa.int64())], names=["lang", "letters", "n"])

    return labelled.mapInArrow(run, "lang string, letters long, n long").groupBy("lang", "letters").agg(F.sum("n").alias("n"))


@dataclass
class Models:
    """Kneser-Ney models of neighbouring languages over the same sorted arrays, for letters after some symbols."""

    languages: range  # places among all languages
    symbols: range  # the ranges of the symbols before a letter
    groups: list[np.ndarray]  # for each length: hashed groups, sorted
    bits: list[np.ndarray]  # for each of them and each language: -log2 of its last letter's probability
    contexts: list[np.ndarray]  # for each length: the groups without their last letter, sorted
    back_off: list[np.ndarray]  # for each of them and each language: -log2 of the weight of shorter contexts
    unseen: float

    def cost(self, groups: np.ndarray) -> np.ndarray:
        """Bits that each language's model needs for the last letter of each group."""
        out = np.zeros((len(groups), len(self.languages)), np.float32)
        left = np.arange(len(groups))
        for length in range(ORDER, 0, -1):
            wanted = shorter(groups[left], length)
            at = np.minimum(np.searchsorted(self.groups[length - 1], wanted), len(self.groups[length - 1]) - 1)
            known = self.groups[length - 1][at] == wanted
            out[left[known]] += self.bits[length - 1][at[known]]
            left, wanted = left[~known], wanted[~known] >> np.uint64(SYMBOL_BITS)
            if not len(left):
                return out
            at = np.minimum(np.searchsorted(self.contexts[length - 1], wanted), len(self.contexts[length - 1]) - 1)
            known = self.contexts[length - 1][at] == wanted
            out[left[known]] += self.back_off[length - 1][at[known]]
        out[left] += self.unseen
        return out

    def text_bits(self, groups: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Bits that each text needs in each language, for the letters that these models cover; n: groups of each text."""
        own = np.isin(before_last(groups), self.symbols)
        text = np.repeat(np.arange(len(n)), n)[own]
        out = np.zeros((len(n), len(self.languages)))
        if len(text):
            first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
            out[text[first]] = np.add.reduceat(self.cost(groups[own]), first, axis=0, dtype=np.float64)
        return out


def before_last(groups: np.ndarray) -> np.ndarray:
    """The range of the symbol before the last letter of each group."""
    return ((groups >> np.uint64(SYMBOL_BITS)) % np.uint64(RANGES)).astype(np.int64)


def fit(counts: pd.DataFrame, endings: pd.DataFrame, languages: range, symbols: range, discount: float = 0.75) -> tuple[Models, np.ndarray]:
    """Interpolated Kneser-Ney models from counts of letter groups (lang, letters, n).

    endings: after how many different symbols each language has each letter (lang, letters, n), for all
    languages. Also returns, for each language: how many letters were counted, and the sums of their bits
    and squared bits.
    """

    def table(rows: pd.DataFrame, keys: np.ndarray) -> np.ndarray:
        out = np.zeros((len(keys), len(languages)))
        rows = rows[rows.lang.between(languages.start, languages.stop - 1)]
        out[np.searchsorted(keys, rows.letters.to_numpy(np.int64).view(np.uint64)), rows.lang - languages.start] = rows.n
        return out

    letters, full = (np.unique(rows.letters.to_numpy(np.int64).view(np.uint64)) for rows in (endings, counts))
    seen = table(counts, full)
    tables = {1: (letters, table(endings, letters)), ORDER: (full, seen)}
    for length in range(ORDER - 1, 1, -1):  # shorter groups count the different letters before them
        longer, n = tables[length + 1]
        groups, at = np.unique(shorter(longer, length), return_inverse=True)
        before = np.zeros((len(groups), len(languages)))
        np.add.at(before, at, n > 0)
        tables[length] = groups, before
    unseen = 1.0 / (len(letters) + 1)
    below = np.full((1, len(languages)), unseen)
    out = Models(languages, symbols, [], [], [], [], -np.log2(unseen))
    for length in range(1, ORDER + 1):
        groups, n = tables[length]
        contexts, at = np.unique(groups >> np.uint64(SYMBOL_BITS), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, at, n)
        np.add.at(kinds, at, n > 0)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        lower = below if length == 1 else below[np.searchsorted(tables[length - 1][0], shorter(groups, length - 1))]
        below = np.maximum(n - discount, 0) / np.maximum(total[at], 1) + weight[at] * lower
        out.groups.append(groups)
        out.bits.append(-np.log2(below).astype(np.float32))
        out.contexts.append(contexts)
        out.back_off.append(-np.log2(weight).astype(np.float32))
    bits = out.bits[-1].astype(np.float64)
    return out, np.stack([seen.sum(axis=0), (seen * bits).sum(axis=0), (seen * bits**2).sum(axis=0)])


def parts(sizes: np.ndarray, most_cells: int) -> list[tuple[range, range]]:
    """Languages and ranges of symbols for models of at most `most_cells` values each, where one range of one language allows it.

    sizes: how many groups each language has in each range.
    """
    blocks: list[range] = []
    for lang in range(len(sizes)):
        if blocks and sizes[blocks[-1].start : lang + 1].sum() * (len(blocks[-1]) + 1) <= most_cells:
            blocks[-1] = range(blocks[-1].start, lang + 1)
        else:
            blocks.append(range(lang, lang + 1))
    out = []
    for block in blocks:
        cells = sizes[block.start : block.stop].sum(axis=0) * len(block)
        start, held = 0, 0
        for at, more in enumerate(cells):
            if held and held + more > most_cells:
                out.append((block, range(start, at)))
                start, held = at, 0
            held += more
        out.append((block, range(start, RANGES)))
    return out


def learn(labelled: DataFrame, most_cells: int) -> tuple[list[str], np.ndarray, Iterator[Models]]:
    """The languages of `labelled` (text, lang), how many bits a letter their texts take (counts and sums as `fit` gives them), and their models.

    The sums are complete when all models have been taken. The counts stay in Spark; one model's share of them is fetched at a time.
    """
    counts = count_groups(labelled).checkpoint()
    symbols = F.shiftrightunsigned("letters", SYMBOL_BITS).bitwiseAND(F.lit(RANGES - 1))
    found = counts.groupBy("lang", symbols.alias("symbols")).count().collect()
    languages = sorted({r.lang for r in found})
    place = {lang: k for k, lang in enumerate(languages)}
    sizes = np.zeros((len(languages), RANGES), np.int64)
    for r in found:
        sizes[place[r.lang], r.symbols] = r["count"]
    sums = np.zeros((3, len(languages)))

    def models() -> Iterator[Models]:
        number = (F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1).cast("int").alias("lang")
        numbered = counts.select(number, "letters", "n")
        pairs = numbered.select("lang", F.col("letters").bitwiseAND(F.lit((1 << 2 * SYMBOL_BITS) - 1)).alias("letters")).distinct()
        endings = pairs.groupBy("lang", F.col("letters").bitwiseAND(F.lit((1 << SYMBOL_BITS) - 1)).alias("letters")).agg(F.count("*").alias("n")).toPandas()
        for block, ranges in parts(sizes, most_cells):
            own = numbered.where(F.col("lang").between(block.start, block.stop - 1) & symbols.between(ranges.start, ranges.stop - 1))
            model, more = fit(own.toPandas(), endings, block, ranges)
            sums[:, block.start : block.stop] += more
            yield model

    return languages, sums, models() if languages else iter(())


def identify(docs: DataFrame, labelled: DataFrame, most_cells: int = 4 << 20, strictness: float = 8.0) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected` to `docs`, from its column `text` alone.

    labelled: rows with text and lang to learn from; those without either are left out. The models
    count the letters of all these rows. Models of more than `most_cells` values (groups times languages)
    are split; each part then reads all texts, and what it gives is joined with them by the texts' digests.
    score is the probability of the language among those learned. A text is
    rejected if it takes clearly more bits a letter than texts of its language do: beyond the mean by
    half a bit and `strictness` standard errors, which leaves short texts more room. A null text, one
    without letters, or any text when nothing was learned is rejected as `und` with score 0. Columns
    of `docs` that have these names are replaced.
    """
    added = {"lang_pred": "string", "score": "double", "rejected": "boolean"}
    source = docs.drop(*added)
    context = docs.sparkSession.sparkContext
    languages, sums, models = learn(labelled.where("text is not null and lang is not null").select("text", "lang"), most_cells)
    sent = [context.broadcast(model) for model in models]
    mean = sums[1] / np.maximum(sums[0], 1)
    usual = np.stack([mean, np.sqrt(np.maximum(sums[2] / np.maximum(sums[0], 1) - mean**2, 0))], axis=1)

    def verdicts(bits: np.ndarray, n: np.ndarray) -> list[pa.Array]:
        best, score, rejected = np.full(len(n), -1), np.zeros(len(n)), np.ones(len(n), bool)
        some = np.flatnonzero(n)
        if len(some) and languages:
            bits = bits[some]
            best[some] = bits.argmin(axis=1)
            least = bits.min(axis=1)
            score[some] = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
            mean, spread = usual[best[some]].T
            rejected[some] = least / n[some] > mean + 0.5 + strictness * spread / np.sqrt(n[some])
        return [pa.array([languages[k] if k >= 0 else UNKNOWN for k in best], pa.string()), pa.array(score), pa.array(rejected)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 1 << 20):
            groups, n = letter_groups(texts(batch, "text"))
            bits = sent[0].value.text_bits(groups, n) if sent else np.zeros((len(n), 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, *verdicts(bits, n)], names=[*batch.schema.names, *added])

    schema = source.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in added.items())).schema
    if len(sent) < 2:
        return source.mapInArrow(run, schema)

    def part(number: int) -> DataFrame:
        model = sent[number]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in bounded(batches, "text", 1 << 20):
                groups, n = letter_groups(texts(batch, "text"))
                bits = np.zeros((len(n), len(languages)))
                bits[:, model.value.languages] = model.value.text_bits(groups, n)
                yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array([number] * len(n), pa.int32()), pa.array(n, pa.int64()), pa.array(list(bits), pa.list_(pa.float64()))], names=["digest", "part", "n", "bits"])

        return source.where("text is not null").select(F.sha2("text", 256).alias("digest"), "text").mapInArrow(run, "digest string, part int, n long, bits array<double>")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n").to_numpy()
            bits = np.array([np.sum(x, axis=0) for x in batch.column("bits").to_pylist()]).reshape(len(n), len(languages))
            yield pa.RecordBatch.from_arrays([batch.column("digest"), *verdicts(bits, n)], names=["digest", *added])

    all_parts = reduce(DataFrame.unionAll, map(part, range(len(sent))))
    once = all_parts.groupBy("digest", "part").agg(F.first("n").alias("n"), F.first("bits").alias("bits"))  # equal texts count once
    found = once.groupBy("digest").agg(F.first("n").alias("n"), F.collect_list("bits").alias("bits"))
    found = found.mapInArrow(add_up, "digest string, " + ", ".join(f"{name} {kind}" for name, kind in added.items()))
    joined = source.join(found.withColumnRenamed("digest", "text_digest"), F.sha2("text", 256) == F.col("text_digest"), "left")
    return joined.select(*source.columns, F.coalesce("lang_pred", F.lit(UNKNOWN)).alias("lang_pred"), F.coalesce("score", F.lit(0.0)).alias("score"), F.coalesce("rejected", F.lit(True)).alias("rejected"))
