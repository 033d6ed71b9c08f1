"""Extracting the main text of web pages.

A page becomes a flat list of text blocks. Each block is described by its number of words,
its share of words in links, the same of its neighbours, and the kind of its closest
telling container. A decision tree, trained on the blocks of a few labelled pages, decides
which blocks are main text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.labelledpages import LABELLED_PAGES
from tripflow.sources.tables import read_table

# Elements whose content isn't text to read.
HIDDEN = frozenset("script style noscript template head title svg math iframe object select textarea button".split())
# Elements within a line of text; any other one starts a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset("article main".split())
FURNITURE = frozenset("nav header footer aside form menu dialog".split())
# Words for containers beside the article, as their class, id or role names them.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disclaimer disqus footer form gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice notices pagination popup promo promoted reactions related replies reply "
    "responses search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
COMMENT_WORDS = frozenset("comment comments related replies reply teaser".split())
ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
# Words that say which part of the page a container is, or what shape it has: "site-footer", "comment-list".
PLAIN_WORDS = ARTICLE_WORDS | frozenset(
    "area articles bar block body bottom bottombar box card container form global group inner item items left links list "
    "outer page panel posts primary right secondary section site text thread top topbar web wp wrap wrapper".split())
# Before the word for a part of the page, these say that it is missing or what state it is in.
STATES = frozenset("disable disabled has have hide is no non not show single the toggle with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements without an end tag end where one of their kind begins, unless that is within another such list or table.
ENDED_BY = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "td": ("td th", "table"), "th": ("td th", "table"),
    "tr": ("tr td th", "table"), "tbody": ("thead tbody tfoot tr td th", "table"), "tfoot": ("thead tbody tfoot tr td th", "table"),
}
# A form that holds more of a page's words than this is there for technical reasons.
WHOLE_PAGE = 0.5
# Elements whose content isn't markup.
RAW = frozenset("script style title textarea iframe noscript".split())
# Elements within which /> ends an element.
FOREIGN = frozenset("svg math".split())
TAG = re.compile(r"<!--|<(/?)([a-zA-Z][^\s/>]*)|<[!?/]")
ATTRIBUTES = re.compile(r"""(?:[^"'>]++|"[^"]*+"|'[^']*+')*+>""")
ABOUT = re.compile(r"""(?i)\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
FEATURES = ("words", "link share", "words before", "link share before", "words after", "link share after",
            "in article", "in furniture")
MAX_DEPTH = 6


def markup(html: str) -> Iterator[tuple[str, str, str]]:
    """Text, start tags and end tags of a page: ("text" | "start" | "end", text or name, attributes).

    Reads on from where it is and never looks back, so broken markup takes no longer than
    other text. A comment, tag or script that never ends takes the rest of the page with it.
    An element that ends with /> has an end tag of its own within svg and math, and nowhere else.
    """
    at, quoted, foreign = 0, True, ""
    while at < len(html):
        tag = TAG.search(html, at)
        if not tag:
            break
        if tag.start() > at:
            yield "text", unescape(html[at:tag.start()]), ""
        if tag[0] == "<!--":
            end = html.find("-->", tag.end())
            at = end + 3 if end >= 0 else len(html)
            continue
        close = ATTRIBUTES.match(html, tag.end()) if quoted else None
        if quoted and not close:
            quoted = False  # a quote is never closed; from here on, any > ends a tag
        end = close.end() if close else html.find(">", tag.end()) + 1
        if not end:
            return
        name, attributes, at = (tag[2] or "").lower(), html[tag.end():end - 1], end
        if not name:
            continue
        yield "end" if tag[1] else "start", name, attributes
        if not tag[1] and attributes.endswith("/") and (foreign or name in FOREIGN):
            yield "end", name, ""
            continue
        if name in FOREIGN and foreign in ("", name):
            foreign = "" if tag[1] else name
        if name in RAW and not tag[1]:
            over = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(html, at)
            at = over.start() if over else len(html)
    if at < len(html):
        yield "text", unescape(html[at:]), ""


def tells(names: list[str], words: frozenset[str]) -> bool:
    """Whether a class, id or role as a whole names one of ``words``.

    "site-sidebar" is a sidebar, and so is a theme's own "td-sidebar"; "has-sidebar" and
    "header-fixed" only say what a page looks like, and an "entry-header" holds an article's headline.
    """
    for name in names:
        parts = [p for p in re.split(r"[\W_]+", name) if len(p) > 1 and p.isalpha()]
        headline = parts[-1:] == ["header"] and set(parts[:-1]) & (ARTICLE_WORDS - {"main"})
        known = set(parts) & words and set(parts) <= words | FURNITURE_WORDS | PLAIN_WORDS
        prefixed = set(parts[-1:]) & words and not set(parts) & STATES
        if not headline and (known or prefixed):
            return True
    return False


class Blocks:
    """Text blocks of a page in order: text, number of words, words in links, kind of container."""

    def __init__(self, html: str) -> None:
        self.found: list[tuple[str, int, int, str]] = []
        # Open elements and their kinds: "article", "furniture", "hidden" or that of what is around.
        self.open: list[tuple[str, str]] = []
        # For each name, the places of its open elements.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        # For each form, the kind of what is around it and its number of words.
        self.forms: dict[str, list] = {}
        self.parts: list[str] = []
        self.linked, self.in_link, self.own_kind, self.heading = 0, False, None, False
        for what, value, attributes in markup(html):
            if what == "text":
                self.text(value)
            elif value == "a":
                self.in_link = what == "start"
            elif value == "br":
                self.parts.append(" ")
            elif value not in INLINE:
                self.end_block()
                self.in_link, self.heading = False, what == "start" and value in HEADINGS
                self.start(value, attributes) if what == "start" else self.end(value)
        self.end_block()
        self.judge_forms()

    def kind(self) -> str:
        return self.own_kind or (self.open[-1][1] if self.open else "")

    def text(self, text: str) -> None:
        if self.kind() != "hidden":
            self.parts.append(text)
            # An article's headline may lead to the article itself.
            if self.in_link and not (self.heading and self.kind() == "article"):
                self.linked += len(text.split())

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            self.found.append((" ".join(words), len(words), min(self.linked, len(words)), self.kind()))
        self.parts, self.linked, self.own_kind = [], 0, None

    def start(self, name: str, attributes: str) -> None:
        if name in VOID:
            return
        self.end_others(name)
        kind = self.kind()
        names = " ".join(v.strip("\"'") for _, v in ABOUT.findall(attributes)).lower().split()
        if name == "p":  # reaches to the next block, whether it has an end tag or not
            self.own_kind = "furniture" if kind != "hidden" and tells(names, FURNITURE_WORDS) else None
            return
        if name in HIDDEN or kind == "hidden":
            kind = "hidden"
        elif name in ARTICLE:
            # Readers' comments and teasers come as articles too, within or after the real one.
            beside = tells(names, COMMENT_WORDS) or kind == "furniture" and any(k == "article" for *_, k in self.found)
            kind = "furniture" if beside else "article"
        elif name == "header" and kind == "article":
            pass  # the article's own, whatever its class
        elif name == "form" and kind != "furniture":
            around, kind = kind, f"form {len(self.forms)}"
            self.forms[kind] = [around, len(self.found)]
        elif name in FURNITURE:
            kind = "furniture"
        elif name not in ("html", "body") and names:
            if tells(names, FURNITURE_WORDS):
                kind = "furniture"
            elif ARTICLE_WORDS & set(re.findall(r"[a-z]+", " ".join(names))):
                kind = "article"
        self.places[name].append(len(self.open))
        self.open.append((name, kind))

    def end_others(self, name: str) -> None:
        """Closes an element that ends where this one begins."""
        others, around = ENDED_BY.get(name, ("", ""))

        def last(names: str) -> int:
            return max((self.places[n][-1] for n in names.split() if self.places[n]), default=-1)

        border = last(around)
        first = min((at for n in others.split() if self.places[n] and (at := self.places[n][-1]) > border), default=None)
        if first is not None:
            self.close(first)

    def end(self, name: str) -> None:
        """Closes the last element of this name and all that was left open within it."""
        if self.places[name]:
            self.close(self.places[name][-1])

    def close(self, place: int) -> None:
        if self.open[place][1] in self.forms and (place == 0 or self.open[place - 1][1] != self.open[place][1]):
            self.forms[self.open[place][1]].append(len(self.found))
        while len(self.open) > place:
            self.places[self.open.pop()[0]].pop()

    def judge_forms(self) -> None:
        """Forms are furniture, unless they hold most of the page: then they don't count."""
        if not self.forms:
            return
        before = [0]
        for _, words, _, _ in self.found:
            before.append(before[-1] + words)
        kinds = {}
        for form, (around, first, *last) in self.forms.items():
            inside = before[last[0] if last else -1] - before[first]
            kinds[form] = kinds.get(around, around) if inside > WHOLE_PAGE * before[-1] else "furniture"
        self.found = [(*block[:3], kinds.get(block[3], block[3])) for block in self.found]


def describe(blocks: list[tuple[str, int, int, str]]) -> np.ndarray:
    """A row of FEATURES for each block; beyond the page's ends there are 0 words."""
    own = np.array([(n, linked / n) for _, n, linked, _ in blocks], dtype=float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    kinds = np.array([(k == "article", k == "furniture") for *_, k in blocks], dtype=float).reshape(-1, 2)
    return np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:], kinds])


def grow(x: np.ndarray, y: np.ndarray, depth: int = MAX_DEPTH) -> tuple | bool:
    """A decision tree: (feature, limit, tree up to the limit, tree above), or the answer.

    Each split is the one that leaves the least Gini impurity.
    """
    if depth == 0 or y.min() == y.max():
        return bool(y.mean() >= 0.5)
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = x[:, feature] <= limit
            impurity = sum(len(side) * side.mean() * (1 - side.mean()) for side in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, limit, low
    if best is None:
        return bool(y.mean() >= 0.5)
    _, feature, limit, low = best
    return feature, float(limit), grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1)


def train(pages: tuple[str, ...] = LABELLED_PAGES) -> tuple | bool:
    """The tree for labelled pages, in which the text of each main block begins with ``+``."""
    blocks = [Blocks(page).found for page in pages]
    y = np.array([text.startswith("+") for page in blocks for text, *_ in page], dtype=float)
    return grow(np.vstack([describe(page) for page in blocks]), y)


def is_main(tree: tuple | bool, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree


def main_text(html: str) -> Column:
    """The main text: one line for each block, white space within a block as one space.

    Null, empty and textless pages give an empty text.
    """
    tree = train()

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            texts = []
            for page in pages:
                blocks = Blocks(page.as_py() or "").found
                texts.append("\n".join(b[0] for b, row in zip(blocks, describe(blocks)) if is_main(tree, row)))
            yield pa.array(texts, pa.string())

    return F.arrow_udf(extract, "string")(F.col(html))


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, root, "pages", ["page_id", "url", "html"])
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
