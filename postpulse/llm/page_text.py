"""The main text of web pages, by deducing the template that pages of a host share.

Every element of a page is a token, told apart by its path of ancestors.  Tokens
that occur equally often in each page of a host form an equivalence class;
classes of several tokens found in most pages are the host's template.  What a
page puts into the template's slots is its own content, while text that most
pages hold in the same slot is boilerplate, also inside an article.  Of what
remains, the marked article is taken if it makes up most of it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.markup import End, Start, events
from postpulse.session import saved

INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that a new one of the same name closes.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
#: Elements between which a new one closes none.
HOLDERS = frozenset({"ul", "ol", "dl", "table", "div", "article", "section", "select"})
ARTICLE = {"article", "main"}
#: Elements whose text is never part of the main text.
UNREAD = {"head", "script", "style", "noscript", "template", "nav", "footer", "aside", "button", "select", "textarea",
          "iframe", "object", "svg", "dialog", "menu"}
#: Elements that are boilerplate unless they hold the page's title or main part.
FRAMES = {"header", "form"}
#: Elements that no class, id or role turns into boilerplate.
WHOLE = {"html", "body", "main", "article"}
#: Words of a class, id or role that mark boilerplate.
MARKS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "comment", "comments", "consent", "cookie",
         "cookies", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
         "related", "share", "sidebar", "social", "sponsored", "subscribe"}
WORD = re.compile("[a-z]+")


#: What is known of an element: it lies in an article, is a frame, has a mark, or holds the title or main part.
IN_ARTICLE, FRAME, MARKED, HOLDS_MAIN = 1, 2, 4, 8


def number_of(text: str, seed: int = 0) -> int:
    """A signed 64-bit hash."""
    return int.from_bytes(xxhash.xxh64_digest(text, seed % 2 ** 64), "big", signed=True)


class Page(NamedTuple):
    """The elements of a page by path, parents first, and its text blocks.

    ``above`` and ``at`` are positions in ``paths``: of an element's parent,
    and of the element that a text lies in.
    """

    paths: list[int]
    above: list[int]
    counts: list[int]
    kinds: list[int]
    at: list[int]
    texts: list[str]


PAGE = ("struct<paths: array<bigint>, above: array<int>, counts: array<int>, kinds: array<int>, at: array<int>, "
        "texts: array<string>>")
PAGE_ARROW = pa.struct([("paths", pa.list_(pa.int64())), *((k, pa.list_(pa.int32())) for k in
                                                           ("above", "counts", "kinds", "at")),
                        ("texts", pa.list_(pa.string()))])


class Reader:
    """Reads the HTML of one page into ``page``."""

    def __init__(self, html: str):
        self.page, self.text = Page([0], [0], [1], [0], [], []), []
        self.positions: dict[tuple[int, str], int] = {}
        #: Open elements: name, position, whether the text is left out.
        self.open = [("", 0, False)]
        #: For each name, where its open elements stand in ``open``.
        self.levels: defaultdict[str, list[int]] = defaultdict(list)
        for event in events(html):
            if isinstance(event, str):
                self.read_text(event)
            elif isinstance(event, End):
                self.end(event.name)
            else:
                self.start(event)
        self.end_block()

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.page.at.append(self.open[-1][1])
            self.page.texts.append(text)
        self.text = []

    def position(self, above: int, tag: str, attributes: dict[str, str]) -> int:
        """Where the path of a new element stands in the page."""
        marks = set() if tag in WHOLE else MARKS & {
            w for k in ("class", "id", "role") for w in WORD.findall(attributes.get(k, "").lower())}
        name = " ".join([tag, attributes.get("class", ""), *sorted(marks)])
        paths, parents, counts, kinds = self.page[:4]
        at = self.positions.setdefault((above, name), len(paths))
        if at == len(paths):
            paths.append(number_of(name, paths[above]))
            parents.append(above)
            counts.append(0)
            kinds.append(IN_ARTICLE * (tag in ARTICLE) | kinds[above] & IN_ARTICLE | FRAME * (tag in FRAMES)
                         | MARKED * bool(marks))
        counts[at] += 1
        return at

    def start(self, element: Start) -> None:
        tag = element.name
        if tag in INLINE:
            return
        if tag == "br":
            self.text.append(" ")
            return
        self.end_block()
        if tag in VOID:
            return
        if tag in SELF_CLOSING:
            self.leave(tag, HOLDERS)
        _, above, unread = self.open[-1]
        at = self.position(above, tag, element.attributes)
        self.levels[tag].append(len(self.open))
        self.open.append((tag, at, unread or tag in UNREAD))
        if tag in ("h1", "main"):
            kinds = self.page.kinds
            while at and not kinds[at] & HOLDS_MAIN:
                kinds[at] |= HOLDS_MAIN
                at = self.page.above[at]
        if element.closed:
            self.leave(tag)

    def leave(self, tag: str, stop: frozenset[str] = frozenset()) -> None:
        """Close the innermost ``tag`` and all within it, unless an element of ``stop`` lies between."""
        if not self.levels[tag]:
            return
        level = self.levels[tag][-1]
        if any(self.levels[name] and self.levels[name][-1] > level for name in stop):
            return
        for name, *_ in self.open[level:]:
            self.levels[name].pop()
        del self.open[level:]

    def end(self, tag: str) -> None:
        if tag not in INLINE and tag not in VOID:
            self.end_block()
            self.leave(tag)

    def read_text(self, text: str) -> None:
        if not self.open[-1][2]:
            self.text.append(text)


def slots_of(page: Page, template: set[int], common: set[int] | None) -> list[int | None]:
    """The template slot of each element of a page; None if the element is boilerplate.

    A mark counts for elements that are ``common`` to the pages of the host, or
    for all when the host has too few pages to tell.
    """
    slots: list[int | None] = [0]
    for path, above, kind in list(zip(page.paths, page.above, page.kinds))[1:]:
        marked = kind & FRAME or kind & MARKED and (common is None or path in common)
        if slots[above] is None or marked and not kind & HOLDS_MAIN:
            slots.append(None)
        else:
            slots.append(path if path in template else slots[above])
    return slots


def slot_texts(page: Page, slots: list[int | None]) -> list[tuple[int, str, int]]:
    """A number for slot and text, the text, and its element's kind, of all text outside boilerplate."""
    return [(number_of(text, slots[at]), text, page.kinds[at]) for at, text in zip(page.at, page.texts)
            if slots[at] is not None]


def text_of(page: Page, slots: list[int | None], repeated: set[int]) -> str:
    """The main text of a page, given the numbers of slot texts that most pages of its host repeat.

    When repeated text makes up most of an article, the page is a near copy of
    others rather than filled with boilerplate, and keeps it.
    """
    size = lambda found: sum(len(text) for _, text, _ in found)
    found = slot_texts(page, slots)
    own = [x for x in found if x[0] not in repeated]
    if size(x for x in found if x[0] in repeated and x[2] & IN_ARTICLE) > size(own):
        own = [x for x in found if x[0] not in repeated or x[2] & IN_ARTICLE]
    article = [x for x in own if x[2] & IN_ARTICLE]
    return " ".join(text for _, text, _ in (article if 2 * size(article) >= size(own) else own))


def main_texts(pages: list[str | None], least_pages: int = 3) -> list[str]:
    """Main text of each page of one host, all held in memory.

    With fewer than ``least_pages`` different pages there is no template to
    deduce, and pages are read by their markup alone.
    """
    read = {html: Reader(html).page for html in dict.fromkeys(pages) if html}
    template, common, repeated = set(), None, set()
    if len(read) >= least_pages:
        vectors = defaultdict(list)
        for k, page in enumerate(read.values()):
            for path, count in zip(page.paths, page.counts):
                vectors[path].append((k, count))
        classes = defaultdict(list)
        for path, vector in vectors.items():
            if 2 * len(vector) > len(read):
                classes[tuple(vector)].append(path)
        common = {path for members in classes.values() for path in members}
        template = {path for members in classes.values() if len(members) > 1 for path in members}
        seen = Counter(n for page in read.values()
                       for n in {n for n, *_ in slot_texts(page, slots_of(page, template, common))})
        repeated = {n for n, count in seen.items() if 2 * count > len(read)}
    texts = {html: text_of(page, slots_of(page, template, common), repeated) for html, page in read.items()}
    return [texts.get(html, "") for html in pages]


def with_main_text(pages: DataFrame, host: str, html: str, group_pages: int = 200, least_pages: int = 3) -> DataFrame:
    """Add ``main_text`` to every page, replacing a column of that name.

    The template and the repeated texts are counted over all different pages of
    a ``host``, as in ``main_texts``, and joined back to its pages.  No task
    holds a whole host; ``group_pages`` pages are parsed at a time.  Null and
    empty pages have an empty text.
    """

    @F.arrow_udf(PAGE)
    def read(texts: pa.Array) -> pa.Array:
        parts = [pa.array([Reader(t).page._asdict() if t else None for t in texts[at:at + group_pages].to_pylist()],
                          PAGE_ARROW) for at in range(0, len(texts), group_pages)]
        return pa.concat_arrays(parts) if parts else pa.array([], PAGE_ARROW)

    def slots(page: dict, template: list[int] | None, common: list[int] | None) -> tuple[Page, list[int | None]]:
        page = Page(**page)
        return page, slots_of(page, set(template or ()), None if common is None else set(common))

    @F.arrow_udf("array<bigint>")
    def numbers(page: pa.Array, template: pa.Array, common: pa.Array) -> pa.Array:
        return pa.array([list({n for n, *_ in slot_texts(*slots(*x))}) for x in zip(
            page.to_pylist(), template.to_pylist(), common.to_pylist())], pa.list_(pa.int64()))

    @F.arrow_udf("string")
    def chosen(page: pa.Array, template: pa.Array, common: pa.Array, repeated: pa.Array) -> pa.Array:
        return pa.array([text_of(*slots(p, t, c), set(r or ())) if p else "" for p, t, c, r in zip(
            page.to_pylist(), template.to_pylist(), common.to_pylist(), repeated.to_pylist())], pa.string())

    kept = [c for c in pages.columns if c not in (html, "main_text")]
    parsed = saved(pages.select(*kept, F.xxhash64(host).alias("_host"), F.xxhash64(html).alias("_page"),
                                read(F.col(html).cast("string")).alias("_read")), "parsed-pages")
    full = parsed.where("_read IS NOT NULL")
    sizes = saved(full.select("_host", "_page").distinct().groupBy("_host").agg(F.count("*").alias("pages"))
                  .where(F.col("pages") >= least_pages), "host-sizes")

    def in_most_pages(counted: DataFrame) -> DataFrame:
        return counted.where("n > 1").join(sizes, "_host").where("2 * n > pages")

    def each(values: Column) -> DataFrame:
        """The values of every different page, one a row."""
        return full.select("_host", "_page", F.explode(values).alias("x")).distinct()

    vectors = each(F.arrays_zip("_read.paths", "_read.counts")).groupBy("_host", F.col("x.paths").alias("path")).agg(
        F.count("*").alias("n"), F.expr("bit_xor(xxhash64(_page, x.counts))").alias("vector"))
    classes = in_most_pages(vectors).groupBy("_host", "n", "vector").agg(F.collect_list("path").alias("paths"))
    templates = saved(classes.groupBy("_host").agg(
        F.flatten(F.collect_list("paths")).alias("_common"),
        F.flatten(F.collect_list(F.when(F.size("paths") > 1, F.col("paths")))).alias("_template")), "templates")
    full = full.join(templates, "_host")
    seen = each(numbers("_read", "_template", "_common")).groupBy("_host", "x").agg(F.count("*").alias("n"))
    repeated = saved(in_most_pages(seen).groupBy("_host").agg(F.collect_list("x").alias("_repeated")), "repeated-texts")
    return parsed.join(templates, "_host", "left").join(repeated, "_host", "left").select(
        *kept, chosen("_read", "_template", "_common", "_repeated").alias("main_text"))
