"""The main text of web pages, found by the tag paths that its text lies under.

Running text gathers under a few root-to-leaf tag paths, with many characters and much
punctuation for each node, while menus and notices are spread over nodes of a few words.
For every path both ratios are taken, smoothed over neighbouring nodes and multiplied, also
by the share of text outside links; paths above a threshold hold running text. The
element around all of it, an article if it lies in one, is the main text with all its
headings, lists, tables and captions, however short or full of links.
Elements whose tag marks page furniture, and hidden ones, never count. Names are weaker
evidence, as wrappers and sections of the text bear them too: an element named like
furniture goes only where its text is sparse or a discussion, and never with most of the
page's running text in it.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A tag whose quotes do not close soon ends at the next bracket, so broken ones are not read again and again.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/<>]*+)((?:[^<>"']++|"[^"]{0,2000}"|'[^']{0,2000}')*+|[^<>]*+)>|<[!?/][^<>]*+>""", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_NOT_SHOWN = re.compile(r"\bdisplay\s*:\s*none", re.I)
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
              "strike strong sub sup time tt u var wbr img".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements of the page around its text, by tag and by words in the class, id or role.
_FURNITURE = set("nav footer aside button select menu dialog head".split())
_FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|breadcrumbs?|footer|header|masthead|sidebar|aside|ads?|advert\w*|sponsor\w*|"
    r"promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|"
    r"complementary|contentinfo|search)(?:$|[\s_-])", re.I)
_DISCUSSION_NAME = re.compile(r"(?:^|[\s_-])(?:comments?|respond|replies|disqus)(?:$|[\s_-])", re.I)
#: Headers of the text itself.
_TEXT_HEADER = re.compile(r"\b(?:entry|post|article|page|content|section|story)[_-]+header\b", re.I)
#: What an element's names say: nothing, the topic of a section, furniture, or a discussion.
_PLAIN, _TOPIC, _NAMED, _DISCUSSION = range(4)
#: Tags that end an open element of the first kind.
_ENDS = {"p": set("p address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                  "ol pre section table ul".split()),
         "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
_HEADING = re.compile("h[1-6]")
_ARTICLES = {"article", "main"}
#: Score of an ordinary paragraph; the threshold does not grow with paths of longer ones.
_PARAGRAPH = 1500
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")


class Element(NamedTuple):
    """An element of the page; ``parent`` is the number of the one around it."""

    parent: int
    tag: str
    #: The same number for all elements whose tags and classes, from the root on, are the same.
    path: int
    furniture: bool
    in_article: bool
    kind: int


class Block(NamedTuple):
    """Text between two block tags in an element, and how many of its characters are in links."""

    element: int
    text: str
    linked: int


def blocks_of(page: str) -> tuple[list[Element], list[Block]]:
    """Elements and blocks in page order; element 0 is the page itself."""
    elements, stack, opened = [Element(0, "", 0, False, False, _PLAIN)], [0], Counter()
    paths: dict[tuple[int, str], int] = {}
    blocks, text, linked, in_link, at = [], [], 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        if body := " ".join("".join(text).split()):
            blocks.append(Block(stack[-1], body, linked))
        text.clear()
        linked = 0

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            piece = html.unescape(page[at:tag.start()])
            text.append(piece)
            linked += len(" ".join(piece.split())) if in_link else 0
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            text.append(" ")
        elif name == "a":
            in_link = 0 if tag[2] else 1
        elif name and name not in _INLINE:
            close_block()
            if tag[2]:
                while opened[name]:
                    ended = elements[stack.pop()].tag
                    opened[ended] -= 1
                    if ended == name:
                        break
            elif name not in _EMPTY:
                while name in _ENDS.get(elements[stack[-1]].tag, ()):
                    opened[elements[stack.pop()].tag] -= 1
                above = elements[stack[-1]]
                values = {k.lower(): x or y or z for k, x, y, z in _ATTRIBUTE.findall(tag[4])} if tag[4] else {}
                classes = values.get("class", "")
                furniture = (above.furniture or name in _FURNITURE or _is_hidden(values)
                             or name == "header" and not above.in_article and not _TEXT_HEADER.search(classes))
                path = paths.setdefault((above.path, f"{name}.{classes}"), len(paths) + 1)
                elements.append(Element(stack[-1], name, path, furniture, above.in_article or name in _ARTICLES,
                                        _kind(name, values) if values or name == "form" else _PLAIN))
                stack.append(len(elements) - 1)
                opened[name] += 1
    text.append(html.unescape(page[at:]))
    close_block()
    return elements, blocks


def _is_hidden(values: dict[str, str]) -> bool:
    return values.get("hidden", "false").lower() != "false" or bool(_NOT_SHOWN.search(values.get("style", "")))


def _kind(tag: str, values: dict[str, str]) -> int:
    if tag in ("html", "body", "article", "main"):
        return _PLAIN
    names = _TEXT_HEADER.sub("", f"{values.get('class', '')} {values.get('role', '')}")
    anchor = values.get("id", "")
    if tag == "section" or "section" in names.split():
        anchor, topic = "", anchor
    else:
        topic = ""
    names = f"{names} {_TEXT_HEADER.sub('', anchor)}"
    if _DISCUSSION_NAME.search(names):
        return _DISCUSSION
    if tag == "form" or _FURNITURE_NAME.search(names):
        return _NAMED
    return _TOPIC if _DISCUSSION_NAME.search(topic) or _FURNITURE_NAME.search(topic) else _PLAIN


def _by_name(elements: list[Element], blocks: list[Block], threshold: float) -> tuple[list[bool], list[bool]]:
    """For each element, whether names set it apart from the main text, and whether it goes for them."""
    n = len(elements)
    size, likeness, running, headlines, before = [0] * n, [0] * n, [0] * n, [0] * n, [math.inf] * n
    total = 0
    for at, text, linked in blocks:
        marks = len(_PUNCTUATION.findall(text))
        before[at] = min(before[at], total)
        size[at] += len(text)
        likeness[at] += (len(text) - linked) * len(text) * (1 + marks)
        headlines[at] += elements[at].tag == "h1"
        if marks:
            running[at] += len(text) - linked
            total += len(text) - linked
    own_size, own_likeness = size.copy(), likeness.copy()
    for i in range(n - 1, 0, -1):
        above = elements[i].parent
        for sums in (size, likeness, running, headlines):
            sums[above] += sums[i]
        before[above] = min(before[above], before[i])

    apart, gone = [False] * n, [False] * n
    for i, (above, *_, kind) in enumerate(elements):
        # A discussion follows the text and may be much longer; what holds the headline is a wrapper.
        if kind == _DISCUSSION and not (2 * running[i] > total and (headlines[i] or 20 * before[i] < running[i])):
            total -= 0 if gone[above] else running[i]
            gone[i] = True
        gone[i] = gone[i] or gone[above]
    for i, (above, *_, kind) in enumerate(elements):
        apart[i] = apart[above] or gone[i] or kind != _PLAIN and 2 * running[i] <= total
    plain = [i for i in range(n) if not apart[i]]
    typical = sum(own_likeness[i] for i in plain) / max(sum(own_size[i] for i in plain), 1)
    least = threshold * min(typical, _PARAGRAPH)
    for i, (above, *_, in_article, kind) in enumerate(elements):
        sparse = kind == _NAMED and apart[i] and likeness[i] < least * size[i]
        gone[i] = gone[i] or gone[above] or sparse and not (in_article and headlines[i])
    return apart, gone


def _scores(elements: list[Element], blocks: list[Block]) -> list[float]:
    """For each block, how much the text under its tag path is like running text."""
    paths = [elements[b.element].path for b in blocks]
    sums: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(4))
    for path, block in zip(paths, blocks):
        sums[path] += (1, len(block.text), len(_PUNCTUATION.findall(block.text)), block.linked)
    ratios = np.array([sums[path][1:3] / sums[path][0] for path in paths])
    padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = (padded[:-2] + 2 * ratios + padded[2:]) / 4
    by_path: dict[int, list[float]] = defaultdict(list)
    for path, value in zip(paths, smooth[:, 0] * (1 + smooth[:, 1])):
        by_path[path].append(value)
    means = {path: sum(values) / len(values) * (1 - sums[path][3] / sums[path][1]) for path, values in by_path.items()}
    return [means[path] for path in paths]


def _end(elements: list[Element], root: int) -> int:
    """The number after those of all elements within ``root``."""
    return next((i for i in range(root + 1, len(elements)) if elements[i].parent < root), len(elements))


def _element_around(elements: list[Element], running: list[Block]) -> int:
    """The element that holds all the running text: the article, if it lies in one."""
    in_articles = [b for b in running if elements[b.element].in_article]
    if 2 * sum(len(b.text) for b in in_articles) >= sum(len(b.text) for b in running):
        running = in_articles
    holders = [b.element if elements[b.element].tag in _ARTICLES else elements[b.element].parent for b in running]
    root, last = min(holders), max(holders)
    while root != last:  # an element's number is above that of the one around it
        root, last = min(root, elements[last].parent), max(root, elements[last].parent)
    article = root
    while elements[article].in_article and elements[article].tag not in _ARTICLES:
        article = elements[article].parent
    return article


def _headline_before(elements: list[Element], blocks: list[Block], root: int, first: int) -> int:
    """Where the main text begins whose block ``first`` is the first in ``root``.

    A text without a top heading of its own has it beside the element, or beside one around it.
    """
    around = {root}
    while root:
        root = elements[root].parent
        around.add(root)
    for i in range(first - 1, -1, -1):
        element = elements[blocks[i].element]
        if element.parent in around and (element.tag == "h1" or i == first - 1 and element.tag in ("h2", "h3")):
            return i
    return first


def main_text(page: str, threshold: float = 0.1) -> str:
    """The page's main text: its blocks in page order, joined by single spaces."""
    elements, blocks = blocks_of(page)
    blocks = [b for b in blocks if not elements[b.element].furniture]
    apart, gone = _by_name(elements, blocks, threshold)
    blocks = [b for b in blocks if not gone[b.element]]
    # Where all text is set apart by names, they tell nothing.
    plain = [b for b in blocks if not apart[b.element]] or blocks
    if not plain:
        return ""
    scores = _scores(elements, plain)
    if max(scores) <= 0:  # nothing but links
        return ""
    least = threshold * min(max(scores), _PARAGRAPH)
    running = [b for b, score in zip(plain, scores) if score >= least]
    root = _element_around(elements, running)
    end = _end(elements, root)
    inside = [i for i, b in enumerate(blocks) if root <= b.element < end]
    first = inside[0]
    if not any(elements[blocks[i].element].tag == "h1" for i in inside):
        first = _headline_before(elements, blocks, root, first)
    menus = _menus(elements, blocks[first:inside[-1] + 1], running, root)
    return " ".join(b.text for b in blocks[first:inside[-1] + 1] if b not in menus)


def _menus(elements: list[Element], blocks: list[Block], running: list[Block], root: int) -> set[Block]:
    """Blocks of links that stand beside the text and not in it.

    An article has none. Elsewhere ``root`` may also hold other parts of the page: those
    without running text, and in the page's body whatever comes before the text.
    """
    if elements[root].in_article:
        return set()

    links = [b for b in blocks if 2 * b.linked > len(b.text) and not _HEADING.fullmatch(elements[b.element].tag)]
    if not links:
        return set()
    part = list(range(len(elements)))  # the element's outermost one within the root
    for i, element in enumerate(elements):
        if element.parent > root:
            part[i] = part[element.parent]
    parts = {part[b.element] for b in running}
    direct = any(elements[b.element].parent == root or b.element == root for b in running)
    start = running[0].element if elements[root].tag in ("", "html", "body") else root
    return {b for b in links if b.element < start or not direct and part[b.element] not in parts}


def extract_main_text(page: Column) -> Column:
    """Main text of each HTML page; empty where there is none, and for null."""

    @F.arrow_udf(T.StringType())
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p or "") for p in pages.to_pylist()], pa.string())

    return extract(F.coalesce(page, F.lit("")))
