"""Extract the main text of web pages by wrappers learned from all pages of the same site.

A page's layout is its frame: the tags that hold blocks of text, with parts that follow themselves
folded into one, and a slot for the text between two of them. Menus, comments and the like are left
out. A wrapper is a regular expression without alternatives. It starts as one layout and is aligned
with each further one that is like it; what only some layouts have becomes optional. A layout unlike
all wrappers starts another one, so every page fits a wrapper of its site. A slot whose text is the
same on all pages of a wrapper is part of the template; the others hold the main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.llm.batches import bounded, texts
from staykit.llm.tables import small_enough

INSIDE = r"""[^<>"']*+(?:"[^"]*+"[^<>"']*+|'[^']*+'[^<>"']*+)*+"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg|select|object)\b{INSIDE}>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*+)({INSIDE}|[^>]*+)>|<[!?/][^>]*+>|<[a-z/!?][^<>]*+\Z",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements and words in class names, ids and roles that mark what is not part of an article.
OTHER_ELEMENTS = {"nav", "header", "footer", "aside", "form", "menu", "button", "dialog", "head", "fieldset"}
OTHER_NAMES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related reply replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
ARTICLES = ("article", "main")
COMMENTS = {"comment", "comments", "reply", "replies", "respond"}
#: Elements that structure a text; a slot holds them with their text.
PROSE = set("address blockquote caption center col colgroup dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre summary table tbody td tfoot th thead tr ul".split())


LINES = {"p", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6"}
STATE = re.compile(r"(has|with|without|no|is|show|hide)[^a-z]")


@dataclass
class Token:
    """An opening or closing tag, or a text (its name is then `#`)."""

    name: str
    closing: bool = False
    marks: str = ""
    text: str = ""

    @property
    def symbol(self) -> str:
        return f"/{self.name}" if self.closing else f"{self.name} {self.marks}".strip()


def tokens(html: str) -> list[Token]:
    """The tags and texts of a page; scripts, styles, comments and other hidden parts are left out."""
    found, at = [], 0
    for match in TOKEN.finditer(html):
        if match.start() > at:
            found.append(Token("#", text=html[at : match.start()]))
        at = match.end()
        if match[3]:
            marks = " ".join(sorted({w for m in NAMES.findall(match[4] or "") for w in "".join(m).lower().split()}))
            found.append(Token(match[3].lower(), bool(match[2]), marks))
    if at < len(html):
        found.append(Token("#", text=html[at:]))
    return found


def words(token: Token) -> set[str]:
    """The words in an element's class names, id and role.

    Names like `has-sidebar` tell what a page has, not what the element is. Paragraphs and headings count by whole names alone.
    """
    names = [name for name in token.marks.split() if not STATE.match(name)]
    return set(names if token.name in LINES else re.split(r"[^a-z]+", " ".join(names)))


def is_other(token: Token) -> bool:
    """Whether an element stands beside the article by its name or its marks."""
    if token.name in ("html", "body"):
        return False
    if token.name in ARTICLES:
        return not COMMENTS.isdisjoint(words(token))
    return token.name in OTHER_ELEMENTS or not OTHER_NAMES.isdisjoint(words(token))


def closes(page: list[Token]) -> dict[int, int]:
    """For each opening tag that is closed: where. Tags left open inside do not matter."""
    ends: dict[int, int] = {}
    open_tags: dict[str, list[int]] = {}
    for at, token in enumerate(page):
        if token.name == "#" or token.name in VOID:
            continue
        if not token.closing:
            open_tags.setdefault(token.name, []).append(at)
        elif open_tags.get(token.name):
            ends[open_tags[token.name].pop()] = at
    return ends


def squeeze(text: str) -> str:
    return " ".join(unescape(text).split())


def framed(html: str) -> tuple[list[str], list[tuple[int, str]]]:
    """The symbols of a page's frame, and its texts with the place of each one's slot among them.

    A text has its blocks one a line; white space in a block becomes one space. The symbol of a slot names
    the tag before it and starts with `##` inside of an article.
    """
    page = tokens(html)
    ends = closes(page)
    starts = {end: start for start, end in ends.items()}
    story = next((i for i, t in enumerate(page) if t.name in ARTICLES and not t.closing and not is_other(t)), -1)
    frame: list[str] = []
    slots: list[tuple[int, str]] = []
    lines: list[str] = []
    block: list[str] = []
    at, article_end = 0, -1

    def end_block() -> None:
        if text := squeeze("".join(block)):
            lines.append(text)
        block.clear()

    def end_slot() -> None:
        end_block()
        if lines:
            slots.append((len(frame), "\n".join(lines)))
            frame.append(("##" if at <= article_end else "#") + (frame[-1] if frame else ""))
            lines.clear()

    while at < len(page):
        token = page[at]
        if token.name == "#":
            block.append(token.text)
        elif not token.closing and is_other(token) and not at < story < ends.get(at, at):
            end_block()
            if at in ends:
                at = ends[at]
            elif token.name in ("footer", "aside") and at > story:  # never closed: hides what follows, if it ends a page
                at = (article_end if at < article_end else len(page)) - 1
        elif token.name in ("br", "wbr", "img"):
            block.append(" " * (token.name == "br"))
        elif token.name in PROSE:
            end_block()
        elif token.name not in INLINE and (not token.closing or at in starts):
            end_slot()
            opening = page[starts.get(at, at)]
            frame.append("/" * token.closing + re.sub(r"\d+", "0", opening.symbol))
            if token.name in ARTICLES and not token.closing:
                article_end = max(article_end, ends.get(at, len(page)))
        elif token.name not in INLINE:
            end_block()
        at += 1
    end_slot()
    return frame, slots


def folded(frame: list[str], longest: int = 12) -> tuple[list[str], list[int]]:
    """A frame with groups that follow themselves folded into one, and the place that each symbol has in it."""
    out: list[str] = []
    places: list[int] = []
    for symbol in frame:
        out.append(symbol)
        places.append(len(out) - 1)
        for size in range(1, min(longest, len(out) // 2) + 1):
            if out[-size - 1] == symbol and out[-size:] == out[-2 * size : -size]:
                del out[-size:]
                places = [p - size if p >= len(out) else p for p in places]
                break
    return out, places


def layout(html: str) -> tuple[str, list[tuple[int, str]]]:
    """A page's layout, and its texts with the place of each one's slot in the layout."""
    frame, slots = framed(html)
    symbols, places = folded(frame)
    return "\n".join(symbols), [(places[at], text) for at, text in slots]


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


@dataclass
class Part:
    """A tag or slot of a wrapper; of a slot also how many pages fill it, how much, and the range of their texts' digests."""

    symbol: str
    pages: int = 0
    chars: int = 0
    least: int = 1 << 63
    most: int = -1 << 63

    def fill(self, pages: int, chars: int, least: int, most: int) -> None:
        self.pages, self.chars = self.pages + pages, self.chars + chars
        self.least, self.most = min(self.least, least), max(self.most, most)


def aligned(wrapper: list[Part], symbols: list[str]) -> tuple[list[Part], list[Part]]:
    """The wrapper made to fit one more layout, and the part for each of the layout's symbols."""
    out: list[Part] = []
    own: list[Part] = []
    for kind, a, b, c, d in SequenceMatcher(None, [p.symbol for p in wrapper], symbols, autojunk=False).get_opcodes():
        new = wrapper[a:b] if kind == "equal" else [Part(symbol) for symbol in symbols[c:d]]
        out += new if kind == "equal" else [*wrapper[a:b], *new]
        own += new
    return out, own


def infer(layouts: list[tuple[str, dict[int, tuple[int, int, int, int]]]], alike: float = 0.5) -> list[list[int]]:
    """For each layout of a site: the places of the slots that hold the main text.

    layouts: each with what `Part.fill` takes for its slots, by place. What is the same on all of three or
    more pages is template, unless that is most of their text: then the pages are copies. Slots in an
    article go before all others.
    """
    wrappers: list[list[Part]] = []
    fits: list[tuple[int, list[Part]]] = []
    for text, slots in layouts:
        symbols = text.split("\n")
        match = SequenceMatcher(None, b=symbols, autojunk=False)
        best, number = alike, len(wrappers)
        for k, wrapper in enumerate(wrappers):
            match.set_seq1([p.symbol for p in wrapper])
            if match.real_quick_ratio() >= best and match.quick_ratio() >= best and (ratio := match.ratio()) >= best:
                best, number = ratio, k
        if number == len(wrappers):
            wrappers.append([])
        wrappers[number], own = aligned(wrappers[number], symbols)
        for place, filled in slots.items():
            own[place].fill(*filled)
        fits.append((number, own))
    pages = [0] * len(wrappers)
    for (number, _), (_, slots) in zip(fits, layouts, strict=True):
        pages[number] += max(n for n, *_ in slots.values())
    fixed: list[set[int]] = []
    for wrapper, n in zip(wrappers, pages, strict=True):
        same = [p for p in wrapper if p.pages == n >= 3 and p.least == p.most]
        few = 2 * sum(p.chars for p in same) < sum(p.chars for p in wrapper)
        fixed.append({id(p) for p in same} if few else set())
    out = []
    for (number, own), (_, slots) in zip(fits, layouts, strict=True):
        main = [place for place in slots if id(own[place]) not in fixed[number]]
        named = [place for place in slots if own[place].symbol.startswith("##")]
        out.append(named if set(named) & set(main) else main)
    return out


def site(url: str = "url") -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def learn(pages: DataFrame, most: int = 50_000) -> DataFrame:
    """Where every layout of `pages` (site, html) has its main text: `site`, `layout` (a digest) and `main`, the places of its slots.

    Tasks sum up the slots of their own pages first, for up to `most` slots at once, so little is moved.
    """
    names = ["site", "layout", "place", "symbols", "pages", "chars", "least", "most"]
    kinds = [pa.string(), pa.int64(), pa.int32(), pa.string(), *[pa.int64()] * 4]

    def rows(found: dict[tuple[str, str, int], Part]) -> pa.RecordBatch:
        sums = [(site, digest(symbols), place, symbols, p.pages, p.chars, p.least, p.most) for (site, symbols, place), p in found.items()]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*sums, strict=True), kinds, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str, int], Part] = {}
        for batch in bounded(batches, "html"):
            for site, html in zip(texts(batch, "site"), texts(batch, "html"), strict=True):
                symbols, slots = layout(html)
                filled: dict[int, list[str]] = {}
                for place, text in slots:
                    filled.setdefault(place, []).append(text)
                for place, own in filled.items():
                    value = digest("\n".join(own))
                    found.setdefault((site, symbols, place), Part("")).fill(1, sum(map(len, own)), value, value)
                if len(found) >= most:
                    yield rows(found)
                    found.clear()
        if found:
            yield rows(found)

    def wrapper(rows: pd.DataFrame) -> pd.DataFrame:
        layouts = [(part.symbols.iloc[0], {r.place: (r.pages, r.chars, r.least, r.most) for r in part.itertuples()}) for _, part in rows.sort_values(["layout", "place"]).groupby("layout")]
        order = sorted(layouts, key=lambda x: (-max(n for n, *_ in x[1].values()), x[0]))
        return pd.DataFrame({"site": rows.site.iloc[0], "layout": [digest(symbols) for symbols, _ in order], "main": infer(order)})

    slots = pages.select("site", "html").mapInArrow(run, "site string, layout long, place int, symbols string, pages long, chars long, least long, most long")
    sums = slots.groupBy("site", "layout", "place").agg(F.max("symbols").alias("symbols"), F.sum("pages").alias("pages"), F.sum("chars").alias("chars"), F.min("least").alias("least"), F.max("most").alias("most"))
    return sums.groupBy("site").applyInPandas(wrapper, "site string, layout long, main array<int>")


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main `text` of every row of `pages` (page_id, url, html).

    Character references are decoded. A null page, or one without text of its own, gives an empty text.
    What was learned is broadcast while it is small and joined by site and layout beyond that. Pages
    without a url share one; repeated rows are all kept; other columns are ignored.
    """
    source = pages.select("page_id", "url", "html", site().alias("site"))
    learned = small_enough(learn(source).checkpoint())
    slot = pa.struct([("place", pa.int32()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "html"):
            found = [layout(html) for html in texts(batch, "html")]
            slots = pa.array([[{"place": place, "text": text} for place, text in own] for _, own in found], pa.list_(slot))
            layouts = pa.array([digest(symbols) for symbols, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "url", "site")), layouts, slots], names=["page_id", "url", "site", "layout", "slots"])

    kind = pages.schema["page_id"].dataType.simpleString()
    read = source.mapInArrow(run, f"page_id {kind}, url string, site string, layout long, slots array<struct<place: int, text: string>>")
    main = F.filter("slots", lambda s: F.array_contains("main", s.place))
    return read.join(learned, ["site", "layout"], "left").select("page_id", "url", F.coalesce(F.array_join(F.transform(main, lambda s: s.text), "\n"), F.lit("")).alias("text"))
