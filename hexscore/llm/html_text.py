"""The main text of web pages, by rules on blocks of text in two passes.

A page is cut into blocks at its block-level tags. The first pass decides each block by where it
stands, its length, its share of linked characters, and its share of frequent function words or, in other
languages than theirs, whether it ends like a sentence. Inside an article, links count against a block only in a
list of links above the text. Short blocks that say too little stay open; the second pass gives them the label of the
nearest decided block in the same part of the page. Where no block decides for text, open paragraphs and headings are it.

Menus, comments, forms and the like are asides and don't count. Layouts use some of the same names for
what holds the whole page, so an aside that the page's most running text stands in is none.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexscore.llm.arrays import beside_row

#: Words of a block that is long enough to be judged by itself.
LONG_WORDS = 10
#: Share of characters inside links from which a block is a link rather than text.
LINKED = 0.5
#: So many links in a row, each in an element of the same kind, are a menu even inside an article, if no text comes before.
LINK_LIST = 3
#: Share of function words from which a long block is running text.
FUNCTION_WORDS_SHARE = 0.1

#: Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = frozenset(
    "a and are as at be by for from has he in is it not of on or that the this to was we with you "
    "au aux avec ce dans des du elle est et il je la le les ne nous ou par pas pour que qui sur un une "
    "auf das dem den der die ein eine er es für ich im ist mit nicht sich sie und von wir zu "
    "al como con de del el en esta los las lo más no para pero por se su sus una y".split()
)
#: Elements that start and end blocks.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose short blocks are text on a page that has no long ones.
PROSE = HEADINGS | {"p", "blockquote", "pre", "li", "dd", "dt"}
#: Elements whose content isn't text of the page.
HIDDEN = frozenset("script style noscript template textarea title select button iframe object svg canvas audio video".split())
#: Those that hold all that follows if they are never closed, and that a slash in the tag doesn't close.
RAW = frozenset("script style textarea title iframe".split())
#: Elements that hold no main text as a rule, and names in class, id or role that say the same of an element.
ASIDE = frozenset("aside dialog footer form menu nav".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted promotion related reply "
    "replies respond search share sharing sidebar skip social sponsor sponsored subscribe subscription toolbar widget widgets "
    "ad-container ad-slot author-box breadcrumb-nav comment-body comment-content comment-list comment-respond comments-area comments-section cookie-banner cookie-bar "
    "cookie-consent cookie-notice disqus_thread main-menu main-nav main-navigation nav-links nav-menu newsletter-signup page-footer page-header post-navigation "
    "related-articles related-posts share-buttons sharedaddy site-footer site-header site-navigation skip-link social-links social-share widget-area".split()
)
#: Those of them that may as well hold the whole page.
WRAPPERS = frozenset("banner form header masthead modal page-header popup search share sharing sidebar site-header social toolbar widget widget-area widgets".split())
#: Those that hold the title when they stand in an article.
TITLE_NAMES = frozenset("header masthead page-header".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*+)(?:((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|[^>]*+(?:>|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_CLOSING = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+(?:>|\Z)", re.I) for name in HIDDEN}
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_LETTERS = re.compile(r"[^\W\d_]+")
#: Letters of scripts that put no spaces between words; two make about one word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
_SENTENCE_END = re.compile(r"[.!?…。！？؟।။។][\"'»”’」』)\]]*\Z")


@dataclass
class Block:
    text: str
    linked: int
    asides: tuple[str, ...]
    """What marks each aside around the block, from the outermost."""
    part: int
    """The article or main element that the block stands in, counted from 1; 0 outside."""
    direct: bool
    """Whether that element stands inside all the asides."""
    element: str
    """The innermost block element around the text."""

    @property
    def is_link(self) -> bool:
        return self.linked > LINKED * len(self.text)


def blocks(html: str) -> list[Block]:
    """The blocks of a page that have text, in order."""
    out: list[Block] = []
    open_: list[tuple[str, tuple[str, ...], int, bool]] = []
    pieces: list[str] = []
    asides, part, direct = (), 0, False
    parts, linked, links, at = 0, 0, 0, 0
    unclosed: set[str] = set()

    def close() -> None:
        nonlocal linked
        if text := " ".join(unescape("".join(pieces)).split()):
            element = next((o[0] for o in reversed(open_) if o[0] in BLOCKS), "")
            out.append(Block(text, linked, asides, part, direct, element))
        pieces.clear()
        linked = 0

    while token := _TOKEN.search(html, at):
        if token.start() > at:
            pieces.append(html[at : token.start()])
            linked += links and token.start() - at
        at = token.end()
        ends, name, attributes = token[1], (token[2] or "").lower(), token[3] or ""
        if name in HIDDEN:
            if not ends and (name in RAW or not (attributes.endswith("/") or name in unclosed)):
                if closing := _CLOSING[name].search(html, at):
                    at = closing.end()
                elif name in RAW:
                    at = len(html)
                else:
                    unclosed.add(name)
            continue
        if name == "br":
            pieces.append(" ")
        elif name == "a":
            links = int(not ends)
        if name not in BLOCKS and not _NAMES.search(attributes) and not (ends and any(name == o[0] for o in open_[-8:])):
            continue
        if name in BLOCKS:
            close()
        if ends:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if depth is not None:
                if open_[depth][1] != asides:
                    close()
                _, asides, part, direct = open_[depth]
                del open_[depth:]
        elif name not in VOID and not attributes.endswith("/"):
            if name == "p":  # a paragraph ends where the next one starts
                while open_ and open_[-1][0] == "p":
                    _, asides, part, direct = open_.pop()
            open_.append((name, asides, part, direct))
            if name in ("article", "main"):
                if name == "main":
                    asides = ()
                if not direct:
                    parts += 1
                    part, direct = parts, True
            elif name not in ("html", "body") and (mark := aside_mark(name, attributes, part)):
                close()
                asides, direct = (*asides, mark), False
    pieces.append(html[at:])
    close()
    return out


def aside_mark(name: str, attributes: str, part: int) -> str | None:
    """The name that makes an element an aside, if there is one."""
    if name in ASIDE or (name == "header" and not part):
        return name
    names = ASIDE_NAMES.intersection(" ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower().split())
    if part:
        names -= TITLE_NAMES
    return min(names, key=lambda n: (n in WRAPPERS, n), default=None)


def without_asides(found: list[Block]) -> list[Block]:
    """The blocks that stand in no aside but those around the page's most running text."""
    groups: dict[tuple, list[int]] = {}
    for b in found:
        running, wrapped = bool(by_itself(b)), WRAPPERS.issuperset(b.asides)
        if wrapped:
            rank = 3 + (b.direct or not b.asides) if running else 2 * b.direct
        else:  # an article among comments, say, counts only if the page has no other
            rank = int(running and b.direct)
        group = groups.setdefault((b.part, b.asides), [0, 0])
        group[0] = max(group[0], rank)
        group[1] += len(b.text) if running else 0
    best = max(groups, key=groups.get, default=None)
    around = best[1] if best and groups[best][0] else ()
    return [b for b in found if b.asides == around[: len(b.asides)]]


def main_text(html: str | None) -> str:
    """The blocks of the article, joined by line breaks; empty if there is none."""
    found = without_asides(blocks(html or ""))
    inside = any(b.part for b in found)
    labels, titled = [], {0}
    for b, listed in zip(found, in_link_lists(found)):
        if b.part not in titled and b.element in HEADINGS:  # an article's first heading is its title
            titled.add(b.part)
            labels.append(True)
        else:
            labels.append(False if listed or (inside and not b.part) else by_itself(b, links=bool(b.part)))
    if True not in labels:
        labels = [bool(b.part) or b.element in PROSE if label is None else label for b, label in zip(found, labels)]
    final = list(labels)
    for i, (label, near) in enumerate(zip(labels, nearest_decided(found, labels))):
        if label is None:
            final[i] = not min(near)[1] if near else bool(found[i].part)
    return "\n".join(b.text for b, good in zip(found, final) if good)


def in_link_lists(found: list[Block]) -> list[bool]:
    """For each block, whether it is one of several links that follow each other before any text of its article."""
    out: list[bool] = []
    begun: set[int] = set()
    for (is_link, part, _), run in groupby(found, lambda b: (b.is_link, b.part, b.element)):
        own = list(run)
        out += [is_link and len(own) >= LINK_LIST and part not in begun] * len(own)
        if part and any(by_itself(b) for b in own):
            begun.add(part)
    return out


def by_itself(block: Block, links: bool = False) -> bool | None:
    """Whether a block is main text by its own length, links and words, or None if it says too little.

    ``links``: a link may be main text too.
    """
    if block.is_link and not links:
        return False
    words = _LETTERS.findall(block.text.lower())
    if len(words) + len(_UNSPACED.findall(block.text)) // 2 < LONG_WORDS:
        return None
    return bool(block.part or _SENTENCE_END.search(block.text)) or sum(w in FUNCTION_WORDS for w in words) >= FUNCTION_WORDS_SHARE * len(words)


def nearest_decided(found: list[Block], labels: list[bool | None]) -> list[list[tuple[int, bool]]]:
    """For each block, how far the nearest decided ones before and behind it in its part are, and whether they are no text."""
    near: list[list[tuple[int, bool]]] = [[] for _ in found]
    for way in (range(len(found)), range(len(found) - 1, -1, -1)):
        last, part = None, None
        for i in way:
            if found[i].part != part:
                last, part = None, found[i].part
            if labels[i] is not None:
                last = i
            elif last is not None:
                near[i].append((abs(i - last), not labels[last]))
    return near


def extract_text(pages: DataFrame, *, html_column: str = "html") -> DataFrame:
    """The main text of every page, from the whole HTML.

    Returns one row per input row: ``row`` (a struct of all input columns but the HTML) and ``text``.
    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by one line break. A null or empty page, or one without main text, has an empty text. Pages are read as a whole,
    in time that grows with their length.
    """

    def extract(batches):
        for batch in batches:
            yield pa.record_batch({"row": batch.column(1), "text": pa.array([main_text(h.as_py()) for h in batch.column(0)], pa.string())})

    row = F.struct(*(F.col(f"`{c}`") for c in pages.columns if c != html_column)).alias("row")
    rows = pages.select(F.col(html_column).alias("html"), row)
    return rows.mapInArrow(extract, beside_row(rows, "text string"))
