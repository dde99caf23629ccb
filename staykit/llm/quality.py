"""Quality rules for documents: counts that show broken text, and how far it is from usual prose.

Everything here is a DataFrame expression. Each language's common words are learned from the corpus. A
text's characters fall into classes and its words into common and other ones; both histograms are
compared with those of each language by the Jensen-Shannon distance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

SYMBOL = "[#*$%&|<>]"
#: What is not an upper-case letter, and what is no mark of usual prose.
NOT_UPPER, NOT_MARK = r"[^\p{Lu}]+", r"[^.,;:'\"()?-]+"
#: Classes of characters: space, symbols, upper case, marks and the rest.
CLASSES = 5
#: How many words of each language count as common.
COMMON = 24


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then` of a value that is worked out once."""
    return F.transform(F.array(value), then)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of three words that the text has twice or more.

    Each run's hash is sorted with its place, so equal runs become neighbours. To sort plain numbers, the place takes the
    hash's last bits. If different runs agree in the bits left, as may happen in very long texts, hashes and places are
    sorted as pairs instead.
    """
    places = (1 << 26) - 1

    def of_hashes(words: Column) -> Column:
        runs = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
        return let(runs, of_runs)

    def of_runs(runs: Column) -> Column:
        order = F.sort_array(F.transform(runs, lambda r, i: r.bitwiseAND(F.lit(~places)).bitwiseOR(i.cast("long"))))
        return let(order, lambda order: let(F.transform(order, lambda x, j: twice(runs, x, F.get(order, j + 1))), lambda pairs: let(F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))), lambda at: F.when(F.get(at, F.lit(0)) == -1, of_pairs(runs)).otherwise(covered(at)))))

    def twice(runs: Column, x: Column, other: Column) -> Column:
        near = x.bitwiseXOR(other).between(0, places)
        at = [y.bitwiseAND(F.lit(places)).cast("int") for y in (x, other)]
        return F.when(near, F.when(F.get(runs, at[0]) == F.get(runs, at[1]), F.array(*at)).otherwise(F.array(F.lit(-1))))

    def of_pairs(runs: Column) -> Column:
        order = F.sort_array(F.transform(runs, lambda r, i: F.struct(r.alias("run"), i.alias("at"))))
        pairs = let(order, lambda order: F.transform(order, lambda x, j: F.when(F.get(order, j + 1)["run"] == x["run"], F.array(x["at"], F.get(order, j + 1)["at"]))))
        return let(F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))), covered)

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - p, F.lit(3)))), F.lit(0), lambda a, b: a + b)

    return let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def counts(text: Column, words: Column) -> dict[str, Column]:
    """What the base rules need to know of a text and its words."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    found = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(words),
    }
    return {name: count.cast("long") for name, count in found.items()}


def common_words(docs: DataFrame) -> dict[str, list[str]]:
    """For each language of `docs` (usual_for, text): the words that most of its texts have, most common first.

    Words are counted in lower case, once a text. Each task passes on only its own most common ones of those it has
    added up, so the largest language is not ranked in one task.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"))
    counted = docs.where("usual_for is not null").select("usual_for", F.explode(words).alias("word")).where("word <> ''").groupBy("usual_for", "word").agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("usual_for").orderBy(F.desc("n"), "word"))
    found: dict[str, list[str]] = {}
    for row in counted.withColumn("rank", rank).where(F.col("rank") <= COMMON).orderBy("usual_for", "rank").collect():
        found.setdefault(row.usual_for, []).append(row.word)
    return found


def character_shares(text: Column, word_chars: Column, n_symbols: Column) -> Column:
    """The shares of a text's characters in each class."""
    upper, marks = (F.length(F.regexp_replace(text, F.lit(other), F.lit(""))) for other in (NOT_UPPER, NOT_MARK))
    return shares(F.array(F.length(text) - word_chars, n_symbols, upper.cast("long"), marks.cast("long")), F.length(text))


def common_counts(words: Column, common: list[list[str]]) -> Column:
    """For each language's common words: how many of a text's words are among them."""
    among = lambda lower, own: F.size(F.filter(lower, lambda word: word.isin(own)))
    return let(F.transform(words, lambda word: F.lower(word)), lambda lower: F.array(*(among(lower, own) for own in common)))


def shares(counts: Column, total: Column) -> Column:
    """Each count's share of the total, and what is left over."""
    whole = F.greatest(total, F.lit(1)).cast("double")
    return let(F.transform(counts, lambda n: n / whole), lambda s: F.concat(s, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(s, F.lit(0.0), lambda a, b: a + b)))))


def jensen_shannon(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance of two histograms, from 0 to 1."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0), lambda a, b: a + b) / 2))


def medians(shares: DataFrame, cells: int = 10_000) -> DataFrame:
    """The exact `median` of `share` (0 to 1) for each `usual_for` and `bin`.

    Rows are counted in `cells` steps first, so that no task holds a language's documents; then only the
    shares in the step with the median are told apart.
    """
    key = ["usual_for", "bin", "cell"]
    own = Window.partitionBy("usual_for", "bin")
    middle = lambda before, n: (before <= F.floor(F.col("total") / 2)) & (before + n > F.floor((F.col("total") - 1) / 2))
    shares = shares.withColumn("cell", F.floor(F.col("share") * cells))
    steps = shares.groupBy(*key).agg(F.count("*").alias("n")).withColumns({"total": F.sum("n").over(own), "before": F.sum("n").over(own.orderBy("cell")) - F.col("n")})
    steps = steps.where(middle(F.col("before"), F.col("n"))).drop("n")  # at most two for each median
    near = shares.join(F.broadcast(steps), key).groupBy(*key, "total", "before", "share").agg(F.count("*").alias("n"))
    before = F.col("before") + F.sum("n").over(Window.partitionBy(*key).orderBy("share")) - F.col("n")
    return near.withColumn("before", before).where(middle(F.col("before"), F.col("n"))).groupBy("usual_for", "bin").agg(F.avg("share").alias("median"))


def usual_histograms(measured: DataFrame, languages: list[str]) -> dict[str, tuple[list[float], list[float]]]:
    """For each language: the median share of every class and of its own common words, over its texts that pass the base rules."""
    passed = measured.where("usual_for is not null and not base_failed")
    own = F.get("word_shares", F.array_position(F.array(*map(F.lit, languages)), F.col("usual_for")).cast("int") - 1)
    found: dict[str, list[float]] = {}
    for row in medians(passed.select("usual_for", F.posexplode(F.concat("character_shares", own)).alias("bin", "share"))).collect():
        found.setdefault(row.usual_for, [0.0] * (CLASSES + 2))[row.bin] = row.median
    whole = lambda part: [x / (sum(part) or 1) for x in part]
    return {lang: (whole(bins[:CLASSES]), whole(bins[CLASSES:])) for lang, bins in found.items()}


def judge(docs: DataFrame, keep: list[str], least_words: int = 50, most_repeated: int = 50, most_distance: float = 0.27) -> DataFrame:
    """The columns `keep` of `docs` (text, lang) with quality counts, `base_failed`, `distance` and `kept`.

    base_failed: fewer than `least_words` words, or more than `most_repeated` percent of them in runs
    of three words that the text repeats. distance: from the nearest language's usual text, as the
    larger Jensen-Shannon distance of its character classes and its common words. The usual text has
    the median share of each bin over all rows of a `lang` that pass the base rules. kept: neither
    base_failed nor farther than `most_distance`. Where no such row has a language, nothing is far. A
    null text has no words and so fails. Kept columns named like an added one are replaced. What is
    measured is written to the session's checkpoint folder once, with the kept columns.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept")
    keep = [c for c in keep if c not in added]
    text = F.coalesce("text", F.lit(""))
    common = common_words(docs.select(F.col("lang").alias("usual_for"), text.alias("text")))
    languages = list(common)
    split = docs.select(F.struct(*keep).alias("row"), F.col("lang").alias("usual_for"), text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    measured = split.select("row", "usual_for", "text", "words", *(c.alias(name) for name, c in counts(F.col("text"), F.col("words")).items()))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    characters = character_shares(*map(F.col, ("text", "word_chars", "n_symbols")))
    found = common_counts(F.col("words"), list(common.values())) if common else F.array().cast("array<int>")
    measured = measured.select("row", "usual_for", *added[:5], failed.alias("base_failed"), characters.alias("character_shares"), found.alias("common_counts")).checkpoint()
    measured = measured.withColumn("word_shares", F.transform("common_counts", lambda own: shares(F.array(own), F.col("n_words"))))
    usual = usual_histograms(measured, languages) if common else {}

    def distance(language: str) -> Column:
        both = zip((F.col("character_shares"), F.get("word_shares", F.lit(languages.index(language)))), usual[language], strict=True)
        return F.greatest(*(jensen_shannon(own, F.array(*map(F.lit, other))) for own, other in both))

    far = F.array_min(F.array(*map(distance, usual))) if usual else F.lit(0.0)
    return measured.select("row.*", *added[:6], far.alias("distance")).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= most_distance))
