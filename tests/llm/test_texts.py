"""Quality rules, language identification, page extraction and dialogues."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from staykit.llm import chat, language_id, quality, wrappers
from staykit.llm.queries import documents, held_out


def base_counts(text):
    words = re.findall(quality.WORD, text or "")
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    twice = {k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(quality.WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(quality.SYMBOL, text or "")), len(lines) - len(set(lines)), len(twice)


def test_quality_counts_and_verdict(spark, sf0001):
    prose = documents(spark, sf0001).select("doc_id", "text", "lang")
    # Made up for the test: prose with a sign after each word, as broken markup leaves it.
    broken = prose.limit(40).select(-F.col("doc_id") - 1, F.regexp_replace("text", " ", "### "), "lang")
    odd = spark.createDataFrame([(-900, None, None), (-901, "", "en"), (-902, "a b c a b c", None)], "doc_id long, text string, lang string")
    found = quality.judge(prose.unionAll(broken).unionAll(odd), keep=["doc_id", "text"]).collect()
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == base_counts(r.text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        if r.text and r.text.count("###") > 50:
            assert not r.kept


def test_every_language_has_its_own_usual_text(spark):
    # Made-up texts: a hundred languages in lower case and a rarer one in capitals.
    text = " ".join(f"{a}{b}on" for a in "bdfgklmn" for b in "aeiouyhr")
    rows = [(k, text, f"l{k % 100}") for k in range(200)] + [(200, text.upper(), "rare")]
    found = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), keep=["doc_id"])
    assert found.where("kept").count() == 201


def test_texts_in_no_language_are_rejected(spark, sf0001):
    # Made-up texts: rows of consonants, and a fifth language with common words of its own.
    pick = random.Random(3)
    noise = [(-k, " ".join("".join(pick.choices("bcdfghjklmnpqrstvwxz", k=pick.randint(2, 9))) for _ in range(120)), None) for k in range(1, 31)]
    fifth = [(-k, " ".join(pick.choice(["ja", "ni", "on", "ei", "se", "talo" + pick.choice("aeiouy") * 2, "vesi" + pick.choice("aeiouy")]) + pick.choice(["", "", "", ".", ","]) for _ in range(120)), "fi") for k in range(101, 141)]
    docs = documents(spark, sf0001).select("doc_id", "text", "lang").unionAll(spark.createDataFrame(noise + fifth, "doc_id long, text string, lang string"))
    found = {r.doc_id: r.kept for r in quality.judge(docs, keep=["doc_id"]).where("doc_id < 0 and not base_failed").collect()}
    assert {k for k, kept in found.items() if not kept} == set(range(-30, 0))
    assert len(found) > 60


def test_medians_are_exact(spark):
    draw = np.random.default_rng(2)
    shares = {("en", 0): draw.random(501), ("en", 1): draw.random(500) / 5000, ("de", 0): np.array([0.0, 1.0]), ("de", 1): np.repeat([0.25, 0.5], [3, 2])}
    rows = [(lang, k, float(x)) for (lang, k), own in shares.items() for x in own]
    found = quality.medians(spark.createDataFrame(rows, "usual_for string, bin int, share double")).collect()
    assert {(r.usual_for, r.bin): r["median"] for r in found} == {key: float(np.median(own)) for key, own in shares.items()}


def test_held_out_languages(spark, data_root):
    docs = documents(spark, f"{data_root}/sf0.01")
    found = language_id.identify(docs, docs.where(~held_out())).where(held_out() & F.col("lang").isNotNull())
    right, rejected, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("rejected").cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.98 and rejected < 0.01


def test_texts_without_letters_and_noise_are_rejected(spark, sf0001):
    odd = spark.createDataFrame([(None,), ("",), ("12 %",), ("xqzjv kwxq zzqj vvxk qqjz " * 9,)], "text string")
    found = language_id.identify(odd, documents(spark, sf0001)).collect()
    assert [r.lang_pred for r in found[:3]] == ["und"] * 3 and all(r.rejected for r in found)
    assert language_id.identify(odd, documents(spark, sf0001).limit(0)).where("lang_pred <> 'und'").count() == 0


def test_a_rare_language_keeps_its_letters_beside_a_large_one(spark):
    # Made-up texts: over a million groups of letters, each twice, beside one short text.
    signs = np.random.default_rng(1).integers(0x4E00, 0x9000, (60, 20_000))
    many = [("".join(map(chr, row)), "zh") for row in signs]
    rare = "the quick brown fox jumps over my lazy dog"
    known = spark.createDataFrame([*many, *many, (rare, "en")], "text string, lang string").repartition(8)
    found = language_id.identify(spark.createDataFrame([(rare,), (many[0][0][:500],)], "text string"), known).collect()
    assert [(r.lang_pred, r.rejected) for r in found] == [("en", False), ("zh", False)]


def test_split_models_give_the_same_languages(spark, sf0001):
    docs = documents(spark, sf0001).select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1, None, None), (-2, "12 %", None), (-3, "", "en")], "doc_id long, text string, lang string")
    docs = docs.unionAll(docs.limit(3)).unionAll(odd)
    whole, split = (sorted((r.doc_id, r.lang_pred, r.rejected, round(r.score, 6)) for r in language_id.identify(docs, docs, cells).collect()) for cells in (4 << 20, 3_000))
    assert whole == split


def page(main, i):
    return f'<html><head><title>t</title><script>"</p>"</script></head><body><div class="top-menu"><a href="/">Home {i}</a></div><div id="story">{main}</div><div class="comments"><p>me too {i}</p></div><footer>end</footer>'


def test_main_text_of_a_site_without_article_tags(spark):
    mains = [f"<h2>Head {i}</h2><p>Some &amp;\n long text {i} <b>here</b><br>and on<p>More {i} text that only this page has" for i in range(8)]
    rows = [(i, "https://Site.example/a", page(m, i)) for i, m in enumerate(mains)] + [(90, None, None), (91, "no url", "")]
    found = {r.page_id: r.text for r in wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Head {i}\nSome & long text {i} here and on\nMore {i} text that only this page has" for i in range(8)} | {90: "", 91: ""}


def main_texts(spark, htmls):
    rows = [(i, "https://site.example/a", html) for i, html in enumerate(htmls)]
    found = wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_headline_and_closing_list_beside_closed_paragraphs(spark):
    body = "".join(f"<p>Paragraph {k} of story %d, which is long enough to hold nearly all of the text</p>" for k in range(9))
    pages = [f"<body><div>Welcome</div><h1>Head {i}</h1><div class='text'><h2>Lead {i}</h2>{body.replace('%d', str(i))}<ul><li>Last {i}</li></ul></div></body>" for i in range(8)]
    lines = [[f"Head {i}", f"Lead {i}", *(f"Paragraph {k} of story {i}, which is long enough to hold nearly all of the text" for k in range(9)), f"Last {i}"] for i in range(8)]
    assert main_texts(spark, pages) == ["\n".join(x) for x in lines]


def test_each_layout_of_a_site_has_its_own_wrapper(spark):
    stories = [f"<body><div class='top'>Daily news</div><div class='story'><p>Story {i} is told here at some length</p></div></body>" for i in range(40)]
    cells = "<tr><td>Yes</td></tr>" * 6
    goods = [f"<body><div class='shop'>Our shop</div><div class='item'><h1>Item {i} of the shop, with all its details</h1><table>{cells}</table></div></body>" for i in range(4)]
    assert main_texts(spark, stories + goods) == [f"Story {i} is told here at some length" for i in range(40)] + ["\n".join([f"Item {i} of the shop, with all its details", *["Yes"] * 6]) for i in range(4)]


def test_each_speaker_is_the_assistant_once(spark):
    # A made-up dialogue.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, None, "?"), (None, 0, "ann", "alone"), (2, 0, "system", "nobody")]
    found = chat.rotate(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).orderBy("conv_id", "speaker", "turn").collect()
    assert [(r.conv_id, r.speaker, r.turn, r.role, r.name, r.trained) for r in found] == [
        (None, "ann", 0, "assistant", None, True),
        (1, "ann", 0, "system", None, False), (1, "ann", 1, "assistant", None, True), (1, "ann", 2, "user", "bob", False), (1, "ann", 3, "user", None, False),
        (1, "bob", 0, "system", None, False), (1, "bob", 1, "user", "ann", False), (1, "bob", 2, "assistant", None, True), (1, "bob", 3, "user", None, False),
    ]
    assert found[2].rendered[found[2].train_from :] == "Hi" + chat.CLOSE


def test_runs_whose_hashes_agree_in_their_first_bits(spark):
    # Made-up words: two different runs of three have hashes with the same first 38 bits.
    text = "w204464 m n p q w390773 m n r s w204464 m n"
    rows = spark.createDataFrame([(text,), (f"{text} p q w",)], "text string")
    found = rows.select(quality.repeated_words(F.split("text", " ")).alias("n")).collect()
    assert [r.n for r in found] == [6, base_counts(f"{text} p q w")[-1]]


def test_a_task_with_a_single_labelled_text(spark):
    rows = [("the cat sat on the mat " * 9, "en"), ("le chat est sur le tapis " * 9, "fr"), ("the dog ran " * 400_000, "en")]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    assert {(r.lang, r.lang_pred) for r in language_id.identify(docs, docs).collect()} == {("en", "en"), ("fr", "fr")}


def test_marks_that_do_not_name_the_element(spark):
    # Made-up pages of one site, with different texts in the same frame.
    def page(n):
        story = f"<h1>Title {n}</h1><p class='social-history'>She was {n} then.</p><p>It took {n} years.</p>"
        return f"<html><body><div class='site has-sidebar'><div class='sidebar'>Links</div><div class='body'>{story}</div></div></body></html>"

    pages = spark.createDataFrame([(n, f"https://a.example/{n}", page(n)) for n in range(12)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in wrappers.main_text(pages).collect()} == {n: f"Title {n}\nShe was {n} then.\nIt took {n} years." for n in range(12)}
