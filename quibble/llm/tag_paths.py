"""Main text of web pages by tag-path ratios.

Every piece of text hangs on a path of tags from the root.  Text of one kind,
such as the paragraphs of an article, shares its path, and such a path holds
much text and punctuation for each time it occurs, while menus and notices hold
little.  For each path the characters and the punctuation per occurrence are
taken, smoothed over the page's order, fused by multiplication and compared
with the page's spread.  The paths above it mark the content, and the smallest
element around nearly all of it is the core of the article; its short lines,
such as headings, belong to it as well.  So does the rest of an article element
around the core, and headings and content beside it.

Parts that say what they are (scripts, forms, menus, footers, adverts,
comments and the like, by tag, role, class or id) are left out before.  Names
also tell how a page is laid out ("has-sidebar"), and some frameworks put the
whole page into one form, so an element is never left out by name, nor a form,
when it holds an article or most of the page's content.  Ids are often made from
a heading's text ("related-work"): on headings and inside articles they don't
count, and a class does only when all of its words speak of such a part.  The
name of an inline element counts when nothing else stands in its block.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from math import sqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?>[^\"'<>]+|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^<>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# An opening tag ends an open element of the same kind, as browsers do.
CLOSES = {
    **dict.fromkeys("li dt dd tr td th option".split(), None),
    **dict.fromkeys(
        "p address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre "
        "section table ul".split(),
        "p",
    ),
}
LEFT_OUT_TAGS = frozenset("head nav footer aside label legend button select dialog menu object canvas audio video".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo promoted promotion related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Words that say nothing of their own in the name of such a part.
NEUTRAL_NAMES = frozenset(
    "area bar block body box button buttons container content form group header heading icons inner item items link "
    "links list panel post posts section slot stories text thread title unit wrap wrapper".split()
)
LISTS = frozenset("ul ol dl table".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PUNCTUATION = re.compile(r"[.,;:!?…。，；：！？、]")
ARTICLE_TAGS = ("article", "main")
ARTICLE_SHARE = 0.9
# On pages without article and main elements, content that more blocks than this
# separate from the article is no part of it.  A list or table counts as one block,
# unless all its items are links.
FARTHEST = 3
_HEADING = re.compile(r"(?:^|/)h[1-6](?:/|$)")


class Block(NamedTuple):
    """A run of text between block tags: its tag path, the numbers of the
    elements around it, outermost first, the text, and whether it is all links."""

    path: str
    elements: tuple[int, ...]
    text: str
    linked: bool


def _left_out(tag: str, around: list[tuple[str, int, bool]]) -> bool:
    return tag in LEFT_OUT_TAGS or tag == "header" and not any(x[0] in ARTICLE_TAGS for x in around)


def _named_as_left_out(attributes: str, in_article: bool) -> bool:
    if not attributes:
        return False
    for kind, *values in _NAMED.findall(attributes):
        if in_article and kind.lower() == "id":
            continue
        for name in "".join(values).split():
            words = {word.lower() for word in _NAME.findall(name)}
            if words & LEFT_OUT_NAMES and (not in_article or words <= LEFT_OUT_NAMES | NEUTRAL_NAMES):
                return True
    return False


def text_blocks(html: str) -> list[Block]:
    """The text blocks of a page, without parts that say they are no content."""
    blocks: list[Block] = []
    named: set[int] = set()  # elements to leave out by name
    asides: set[int] = set()  # inline elements with such a name
    stack: list[tuple[str, int, bool]] = []  # tag, number, left out
    pending: list[tuple[str, bool, bool]] = []  # text, in a link, in a named inline element
    place: tuple[str, tuple[int, ...]] = "", ()

    def flush() -> None:
        if not pending:
            return
        text = " ".join(unescape("".join(x[0] for x in pending)).split())
        words = [x for x in pending if x[0].strip()]
        if text and not all(x[2] for x in words):
            blocks.append(Block(*place, text, all(x[1] for x in words)))
        pending.clear()

    def close(tag: str) -> None:
        depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
        if depth is not None:
            del stack[depth:]

    def say(text: str) -> None:
        nonlocal place
        if stack and stack[-1][2] or not text:
            return
        if not pending:
            outer = [x for x in stack if x[0] not in INLINE]
            place = "/".join(x[0] for x in outer), tuple(x[1] for x in outer)
        linked = any(x[0] == "a" for x in stack)
        pending.append((text, linked, bool(asides) and any(x[1] in asides for x in stack)))

    at = 0
    for number, found in enumerate(_MARKUP.finditer(html)):
        say(html[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            say(" ")
        if found["end"]:
            close(tag)
            continue
        if tag in CLOSES:
            ended = CLOSES[tag] or tag
            barrier = next((x[0] for x in reversed(stack) if x[0] not in INLINE), None)
            if barrier == ended:
                close(ended)
        if tag not in VOID and not found["attributes"].endswith("/"):
            hidden = bool(stack) and stack[-1][2] or _left_out(tag, stack)
            if not hidden and tag not in ("html", "body"):
                careful = tag in HEADINGS or any(x[0] in ARTICLE_TAGS for x in stack)
                by_name = tag == "form" or _named_as_left_out(found["attributes"], careful)
                if tag == "main" or tag == "article" and not by_name:
                    named.difference_update(x[1] for x in stack)
                elif by_name and tag in INLINE:
                    if not any(x[0] in ("pre", "code") for x in stack):
                        asides.add(number)
                elif by_name and tag != "article":
                    named.add(number)
            stack.append((tag, number, hidden))
    say(html[at:])
    flush()
    return _without_named(blocks, named)


def _without_named(blocks: list[Block], named: set[int]) -> list[Block]:
    """``blocks`` without those in ``named`` elements, except for elements that
    hold most of the text on high-scoring paths while no article stands elsewhere."""
    if not any(named.intersection(b.elements) for b in blocks):
        return blocks
    content = _content(blocks)
    sizes = _sizes(content)
    half = sum(len(b.text) for b in content) / 2
    articles = lambda b: {e for tag, e in zip(b.path.split("/"), b.elements) if tag in ARTICLE_TAGS}

    def article_elsewhere(element: int) -> bool:
        around = articles(next(b for b in blocks if element in b.elements))
        return any(articles(b) - around for b in blocks if element not in b.elements)

    left_out = {e for e in named if sizes.get(e, 0) <= half or article_elsewhere(e)}
    return [b for b in blocks if left_out.isdisjoint(b.elements)]


def path_scores(blocks: list[Block]) -> list[float]:
    """The fused and smoothed ratio of each block's path."""
    sums: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for block in blocks:
        of_path = sums[block.path]
        of_path[0] += len(block.text)
        of_path[1] += len(_PUNCTUATION.findall(block.text))
        of_path[2] += 1
    ratios = {path: (characters / n, marks / n) for path, (characters, marks, n) in sums.items()}
    here = [ratios[block.path] for block in blocks]
    around = zip([here[0], *here[:-1]], here, [*here[1:], here[-1]])
    return [(a[0] + 2 * b[0] + c[0]) / 4 * (1 + (a[1] + 2 * b[1] + c[1]) / 4) for a, b, c in around]


def _spread(values: list[float]) -> float:
    mean = sum(values) / len(values)
    return sqrt(sum((v - mean) ** 2 for v in values) / len(values))


def _content(blocks: list[Block]) -> list[Block]:
    """The blocks on high-scoring paths."""
    scores = path_scores(blocks)
    least = min(_spread(scores), max(scores))
    return [b for b, score in zip(blocks, scores) if score >= least]


def _sizes(blocks: list[Block]) -> dict[int, int]:
    """Characters in each element."""
    sizes: dict[int, int] = defaultdict(int)
    for block in blocks:
        for element in block.elements:
            sizes[element] += len(block.text)
    return sizes


def main_text(html: str | None) -> str:
    """The blocks of a page's article, joined by line breaks."""
    blocks = text_blocks(html or "")
    if not blocks:
        return ""
    content = _content(blocks)
    sizes = _sizes(content)
    depth = {element: level for b in content for level, element in enumerate(b.elements)}
    enough = ARTICLE_SHARE * sum(len(b.text) for b in content)
    # A lone paragraph is no article; its surroundings may hold the heading.
    around = [e for e in sizes if sizes[e] >= enough and not any(b.elements[-1] == e for b in content)]
    core = max(around, key=depth.__getitem__, default=None)
    if core is None:
        return "\n".join(b.text for b in blocks)
    return "\n".join(b.text for b in _whole_article(blocks, set(content), core))


def _whole_article(blocks: list[Block], content: set[Block], core: int) -> list[Block]:
    """The blocks of the element ``core`` and what belongs to it outside."""
    inside = next(b for b in blocks if core in b.elements)
    outer = list(zip(inside.path.split("/"), inside.elements))[: inside.elements.index(core) + 1]
    main = next((e for tag, e in outer if tag == "main"), None)
    article = next((e for tag, e in outer if tag == "article"), main)
    wanted = [b in content or bool(_HEADING.search(b.path)) for b in blocks]
    if article is not None:
        # Of other articles, and of what stands beside this one, the content counts.
        return [
            b
            for b, more in zip(blocks, wanted)
            if article in b.elements or more and main in b.elements or b in content and "article" in b.path.split("/")
        ]

    def ends(element: int) -> tuple[int, int]:
        places = [k for k, b in enumerate(blocks) if element in b.elements]
        return places[0], places[-1]

    # Nothing says where the article ends: it takes in the elements around it
    # that add little, then goes on as long as content follows.
    first, last = ends(core)
    step = _steps(blocks)
    for tag, element in reversed(outer):
        start, end = ends(element)
        if tag in ("html", "body") or step[first] - step[start] > FARTHEST or step[end] - step[last] > FARTHEST:
            break
        first, last = start, end
    for k in range(first - 1, -1, -1):
        if step[first] - step[k] > FARTHEST + 1:
            break
        first = k if wanted[k] else first
    for k in range(last + 1, len(blocks)):
        if step[k] - step[last] > FARTHEST + 1:
            break
        last = k if blocks[k] in content else last
    return blocks[first : last + 1]


def _steps(blocks: list[Block]) -> list[int]:
    """A number for each block that grows by one from block to block, but stays
    within a list or table that holds more than links."""
    lists = [next((e for tag, e in zip(b.path.split("/"), b.elements) if tag in LISTS), None) for b in blocks]
    texts = {e for e, b in zip(lists, blocks) if not b.linked}
    steps = [0]
    for before, here in zip(lists, lists[1:]):
        steps.append(steps[-1] + (here is None or here != before or here not in texts))
    return steps


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``html_col`` replaced by ``text_col``, the main text.

    Character references are decoded, white space within a block becomes one
    space, and blocks stand on lines of their own in page order.  NULL and
    empty pages, and pages without content, give an empty text.  All rows and
    other columns are kept; a column already named ``text_col`` is replaced."""
    kept = pages.select(*[c for c in pages.columns if c != text_col or c == html_col])
    position = kept.columns.index(html_col)
    schema = kept.select(*[c for c in kept.columns if c != html_col], F.lit(None).cast("string").alias(text_col)).schema

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(position)], pa.string())
            others = [k for k in range(batch.num_columns) if k != position]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), texts], schema.names)

    return kept.mapInArrow(extracted, schema)
