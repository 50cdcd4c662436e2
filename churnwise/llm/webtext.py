"""Main text of web pages by tag-path ratios.

A page is read as a row of text blocks, each with the path of tags from the
root down to it.  Blocks that share a path share a purpose: the paragraphs of
an article, the entries of a menu.  For every path the mean text length and
the mean number of punctuation marks of its blocks are taken, smoothed along
the page, and fused into one ratio.  Paths above a threshold hold the content.
Short blocks join it if they lie in the element around most of its text, between
other content, or are headings right before it.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import read

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)"
    r"|</?\Z", re.S)
ATTRIBUTE = re.compile(r"""([^\s=>"'/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")
UNSHOWN = re.compile(r"display\s*:\s*none", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

#: Elements whose content is not markup; it ends at their end tag.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "object", "canvas"}
#: Elements that never have content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements of formulas; like svg, they may be closed in their own tag.
MATH = {"math", "annotation", "annotation-xml", "maction", "menclose", "merror", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded", "mphantom", "mroot",
        "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover",
        "semantics"}
#: Elements within a line; all others begin and end a block.
INLINE = MATH | {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr"}
#: A start tag in a group ends an open element of the same group; it does not reach beyond the groups' containers.
IMPLIED_END = ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"})
CONTAINERS = {"ul", "ol", "dl", "table", "select", "article", "section", "div", "body"}
#: Elements beside the article, and the words in class, id or role that name such elements.
BESIDE = {"nav", "aside", "footer", "button", "select", "dialog", "menu", "head", "annotation", "annotation-xml"}
BESIDE_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
                "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disclaimer", "discussion",
                "footer", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notification", "popup",
                "promo", "related", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe"}
#: Of these, the words that also name parts of an article; inside one they only make a part doubtful.
ARTICLE_WORDS = {"alert", "banner", "dialog", "disclaimer", "discussion", "menu", "navigation", "notice", "notification", "related",
                 "search", "social"}
#: Words that may stand beside them in a name, as in "site-footer".
PLACE_WORDS = {"area", "bar", "bottom", "box", "container", "global", "left", "links", "list", "main", "page", "primary", "right",
               "secondary", "section", "site", "top", "widget", "wrapper"}
#: These name a page's head unless they stand inside an article.
HEADER = {"header", "masthead"}
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: A form around one of these is the frame of a whole page, not a form to fill in.
PAGE_PARTS = ARTICLE | {"nav", "footer"}


class Block(NamedTuple):
    path: int
    text: str
    linked: int
    form: int


class Paths:
    """The tag paths of a page, as a tree: paths share their beginnings, however deep a page is nested.

    A path is a number; 0 is the empty path, and a path's number is above that
    of its parent.  `doubt` is the outermost part of the path that is named
    like an element beside the article, or 0.
    """

    def __init__(self) -> None:
        self.parent, self.tag, self.doubt = [0], [""], [0]
        self.known: dict[tuple[int, str, bool], int] = {}

    def below(self, parent: int, tag: str, name: str, doubtful: bool) -> int:
        new = len(self.parent)
        path = self.known.setdefault((parent, name, doubtful), new)
        if path == new:
            self.parent.append(parent)
            self.tag.append(tag)
            self.doubt.append(self.doubt[parent] or new * doubtful)
        return path

    def sums(self, values: dict[int, int]) -> list[int]:
        """Per path, the values of it and all paths below it."""
        out = [values.get(path, 0) for path in range(len(self.parent))]
        for path in range(len(out) - 1, 0, -1):
            out[self.parent[path]] += out[path]
        return out

    def within(self, top: int) -> list[bool]:
        """Per path, whether it is `top` or below it."""
        out = [top == 0]
        for path in range(1, len(self.parent)):
            out.append(path == top or out[self.parent[path]])
        return out


class Element(NamedTuple):
    """An open element, with what holds for all text in it."""

    tag: str
    path: int
    beside: bool = False
    in_article: bool = False
    form: int = 0
    container: int = -1  # place of the innermost open container


def named(tokens: list[str], words: set[str]) -> bool:
    """Whether a whole class, id or role is made of such words, and not just has one in it."""
    parts = [set(re.findall(r"[a-z]+", token)) for token in tokens]
    return any(x & words and x <= words | BESIDE_WORDS | PLACE_WORDS for x in parts)


def enter(tag: str, attributes: str, around: Element, paths: Paths) -> Element:
    """The element that a start tag opens inside `around`; its form and container are those around it."""
    values = [(name.lower(), "".join(v).lower()) for name, *v in ATTRIBUTE.findall(attributes)]
    names = [(name, x) for name, v in values if name in ("class", "id", "role") for x in v.split()]
    tokens = [x for _, x in names]
    beside = around.beside or tag in BESIDE
    beside |= any(name == "hidden" or name == "style" and bool(UNSHOWN.search(v)) for name, v in values)
    doubtful = tag not in ARTICLE | {"html", "body"} and named(tokens, BESIDE_WORDS)
    if not around.in_article:
        beside |= doubtful or tag not in {"html", "body"} and (tag in HEADER or named(tokens, HEADER))
    elif tag not in INLINE | HEADINGS:
        # sections often take their id from their heading, so there it says nothing of their purpose
        telling = [x for name, x in names if name != "id" or tag != "section"]
        beside |= named(telling, BESIDE_WORDS - ARTICLE_WORDS)
    path = around.path
    if tag not in INLINE:
        words = {w for x in tokens for w in re.findall(r"[a-z]+", x)}
        path = paths.below(path, tag, ".".join([tag, *sorted(words)]), doubtful)
    return around._replace(tag=tag, path=path, beside=beside, in_article=around.in_article or tag in ARTICLE)


def blocks(page: str) -> tuple[list[Block], Paths]:
    """The page's text blocks in order, without those in elements beside the article, and their paths."""
    out: list[Block] = []
    paths = Paths()
    stack = [Element("", 0)]
    places: dict[str, list[int]] = defaultdict(list)  # where in the stack elements of a tag are
    outer = [0]  # per form, the one around it
    frames = {0}  # forms around a whole page
    parts: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            out.append(Block(stack[-1].path, text, linked, stack[-1].form))
        parts.clear()
        linked = 0

    def close(place: int) -> None:
        if any(stack[k].tag not in INLINE for k in range(place, len(stack))):
            flush()
        while len(stack) > place:
            places[stack.pop().tag].pop()

    def say(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].beside:
            parts.append(text := html.unescape(text))
            linked += len(text.strip()) * bool(places["a"])

    while found := MARKUP.search(page, at):
        say(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            if places[tag]:
                close(places[tag][-1])
        elif found["rest"].endswith("/") and (tag == "svg" or tag in MATH):
            continue
        elif tag in RAW:
            end = re.compile(rf"</{tag}[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in VOID:
            if tag in ("br", "wbr"):
                parts.append(" " * (tag == "br"))
            elif tag == "hr":
                flush()
        else:
            group = next((g for g in IMPLIED_END if tag in g), {"p"} if tag not in INLINE else set())
            ended = max((places[t][-1] for t in group if places[t]), default=-1)
            if ended > stack[-1].container:
                close(ended)
            if tag not in INLINE:
                flush()
            new = enter(tag, found["rest"], stack[-1], paths)
            if tag == "form":
                outer.append(new.form)
                new = new._replace(form=len(outer) - 1)
            elif tag in PAGE_PARTS:
                frames.add(new.form)
            if tag in CONTAINERS:
                new = new._replace(container=len(stack))
            places[tag].append(len(stack))
            stack.append(new)
    say(page[at:])
    flush()
    prose: dict[int, int] = defaultdict(int)
    for b in out:
        prose[b.form] += len(b.text) * (len(PUNCTUATION.findall(b.text)) > 1)
    weight = sum(len(b.text) for b in out)
    frames |= {form for form, n in prose.items() if 2 * n > weight}
    shown = [True]
    for form in range(1, len(outer)):
        shown.append(form in frames and shown[outer[form]])
    return [b for b in out if shown[b.form]], paths


def content_paths(found: list[Block], paths: Paths, share: float = 0.25) -> set[int]:
    """Paths whose fused ratio is at least `share` of the text's mean ratio."""
    per: dict[int, list[float]] = defaultdict(lambda: [0, 0, 0])
    for b in found:
        for k, x in enumerate((max(0, len(b.text) - 2 * b.linked), len(PUNCTUATION.findall(b.text)), 1)):
            per[b.path][k] += x
    length = [per[b.path][0] / per[b.path][2] for b in found]
    marks = [per[b.path][1] / per[b.path][2] for b in found]
    smooth = lambda x: [(a + 2 * b + c) / 4 for a, b, c in zip([x[0], *x], x, [*x[1:], x[-1]])]
    fused: dict[int, float] = {}
    for b, chars, n in zip(found, smooth(length), smooth(marks)):
        fused[b.path] = max(fused.get(b.path, 0.0), chars * (1 + n) / (2 if paths.doubt[b.path] else 1))
    weight = sum(len(b.text) for b in found)
    mean = sum(fused[b.path] * len(b.text) for b in found) / weight
    return {path for path, x in fused.items() if x >= share * mean}


def main_text(page: str | None) -> str:
    """The article's blocks, one a line; empty if the page has no text."""
    found, paths = blocks(page or "")
    if not found:
        return ""
    chosen = content_paths(found, paths)
    own: dict[int, int] = defaultdict(int)
    for b in found:
        own[b.path] += len(b.text) * (b.path in chosen)
    mass = paths.sums(own)
    # the innermost element with over half of the text, not counting one that is a block itself
    around = max(p for p, n in enumerate(mass) if p == 0 or 2 * (n - own.get(p, 0)) > mass[0])
    marked = around
    while marked and paths.tag[marked] not in ARTICLE:
        marked = paths.parent[marked]
    in_around = paths.within(marked or around)
    parents: dict[int, int] = defaultdict(int)
    for p in chosen:
        parents[paths.parent[p]] += 1
    in_common = paths.within(max(p for p, n in enumerate(paths.sums(parents)) if n == len(chosen)))
    places = [k for k, b in enumerate(found) if b.path in chosen]
    sure = {0} | {paths.doubt[p] for p in chosen}
    kept: list[str] = []
    follows = False  # whether the next block is kept
    for k, b in reversed([*enumerate(found)]):
        between = places[0] < k < places[-1] and in_common[b.path] and 2 * b.linked <= len(b.text)
        heads = follows and paths.tag[b.path] in HEADINGS
        belongs = paths.doubt[b.path] in sure
        follows = b.path in chosen or belongs and (in_around[b.path] or between) or heads
        if follows:
            kept.append(b.text)
    return "\n".join(reversed(kept))


def article(page: Column) -> Column:
    """Column expression with the main text of a page's HTML."""

    @F.pandas_udf("string")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(x) for x in pages], dtype="object")

    return column(page)


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page, added as `text`, and its length in code points as `n_chars`.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line break.  NULL, empty and textless
    pages give an empty text, cut-off pages the text they still have.  Rows
    are independent, so repeated ones give equal results; existing columns
    named text or n_chars are replaced; an empty table gives an empty result.
    """
    return pages.withColumn("text", article(F.col("html"))).withColumn("n_chars", F.char_length("text").cast("bigint"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract(read(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
