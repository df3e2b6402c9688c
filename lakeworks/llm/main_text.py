"""Main text of web pages, by two passes of rules over their blocks.

The first pass looks at one block at a time. Blocks in menus, footers, forms
and the like, and blocks that are mostly links, are boilerplate. Other long
blocks are text if they stand in an article or have many stop words; on pages in
a language without known stop words, all are. Short blocks and headings are
undecided. The second pass gives them the label of the nearest decided block, of
those in the same region: the article, if the page marks one, or the rest of the
page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.sources.tables import read_table

# Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about after all also an and are as at be been but by can for from had has have he her his i if in into is it its
    more no not of on one or our she so some than that the their them then there they this to up was we were what when
    which who will with would you aber als am auch auf aus bei bin bis das dass dem den der des die durch ein eine einem
    einen einer es für hat ich ihr im ist man mit nach nicht noch nur oder sich sie sind so um und von vor war wie wir
    zu zum zur au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par
    pas pour que qui sa se ses son sur un une vous al como con del el ella en era es esta este ha hay la las lo los más
    me mi muy no o para pero por que se ser si sin sobre su sus también te un una y ya""".split()
)
# Elements whose content is never text of the page. With the title, that is all a head may hold, so the head itself,
# whose end tag may be left out, needs no care.
RAW = "script|style|noscript|template|svg|math|iframe|object|canvas|select|textarea|button|title"
BOILERPLATE_TAGS = frozenset("nav footer aside form dialog menu header".split())
ARTICLE_TAGS = frozenset(("article", "main"))
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in the class, id or role of elements that hold notices, adverts, menus or reader comments.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter
    notice notices notification pagination popup promo promoted promotion related replies search share sharing sidebar
    skip social sponsor sponsored subscribe subscription toolbar widget""".split()
)

# What stands in a tag after its name. A tag whose quotes don't match ends at the next ">" instead. No search goes past
# the next "<" outside quotes, so broken pages take no longer than others.
_ATTRIBUTES = r"""(?:(?:[^<>"']|"[^"]*"|'[^']*')*+>|[^>]*>)"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|(?P<unclosed>\Z))|<(?P<raw>{RAW})\b{_ATTRIBUTES}.*?(?:</(?P=raw)\s*>|(?P<endless>\Z))"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_TAG_START = re.compile(r"<[a-zA-Z/!?]")
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[a-z]+")


@dataclass
class Block:
    """One block of a page: its text and what the first pass needs to know."""

    text: str
    linked: int
    article: bool
    boilerplate: bool
    # The innermost article around it, by number, and how many marked elements stand around that.
    number: int = 0
    around: int = 0


def blocks(page: str, forms: bool = False) -> list[Block]:
    """Blocks of a page in order, without empty ones; unclosed elements end with those around them.

    Marked elements inside a line, such as a link to share the page, are left
    out of their block. ``forms`` takes forms for ordinary elements.
    """
    found: list[Block] = []
    parts: list[str] = []
    linked, link = 0, False
    # Open elements that matter: tag, number of the innermost article, marked elements around that and inside it, and
    # how many of these are inside a line.
    open_tags: list[tuple[str, int, int, int, int]] = []
    article = around = marks = inline = articles = 0
    opened: Counter[str] = Counter()

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, linked, article > 0, marks > 0, article, around))
        parts, linked = [], 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not inline:
            parts.append(raw)
            linked += len(raw.strip()) if link else 0

    def begin(tag: str, *inside: int) -> None:
        open_tags.append((tag, *inside))
        opened[tag] += 1

    def end(tag: str) -> None:
        while opened[tag]:
            ended = open_tags.pop()[0]
            opened[ended] -= 1
            if ended == tag:
                break

    at = 0
    for token in _TOKEN.finditer(page, 0, page.rfind(">") + 1):
        add(page[at : token.start()])
        at = len(page) if token["unclosed"] is not None or token["endless"] is not None else token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            link = not token["end"]
        if tag in INLINE_TAGS:
            if tag in ("br", "img"):
                parts.append(" ")
            elif tag in VOID_TAGS:
                continue
            elif token["end"]:
                end(tag)
            elif (hides := _marked(token["attributes"])) or opened[tag]:
                begin(tag, article, around, marks, inline + hides)
            article, around, marks, inline = open_tags[-1][1:] if open_tags else (0, 0, 0, 0)
            continue
        close()
        # A paragraph ends where the next block begins, and a list item at the next one.
        for ended in ("p", "li") if not token["end"] and tag not in VOID_TAGS else ():
            if (ended == "p" or tag == "li") and open_tags and open_tags[-1][0] == ended:
                end(ended)
                article, around, marks, inline = open_tags[-1][1:] if open_tags else (0, 0, 0, 0)
        if token["end"]:
            end(tag)
        elif tag not in VOID_TAGS and tag not in ("p", "li"):
            link = False
            if tag in ARTICLE_TAGS:
                articles += 1
                begin(tag, articles, around + marks, 0, inline)
            else:
                # A header inside the article holds its headline.
                unwanted = (tag in BOILERPLATE_TAGS and not (tag == "header" and article) and not (tag == "form" and forms)) or _marked(token["attributes"])
                begin(tag, article, around, marks + (unwanted and tag not in ("html", "head", "body")), inline)
        elif _marked(token["attributes"]) and tag not in VOID_TAGS:
            begin(tag, article, around, marks + 1, inline)
        article, around, marks, inline = open_tags[-1][1:] if open_tags else (0, 0, 0, 0)
    rest = page[at:]
    add(rest[: start.start()] if (start := _TAG_START.search(rest)) else rest)
    close()
    _mark_side_articles(found)
    return found


def _mark_side_articles(found: list[Block]) -> None:
    """Mark articles inside marked elements, such as reader comments and teasers, but not the page's own.

    Names like has-sidebar also stand on elements around the whole page. An
    article in there is the page's own if it is longer than all text with
    fewer marked elements around it.
    """
    lengths: dict[tuple[int, int], int] = {}
    for block in found:
        if not block.boilerplate:
            key = (block.around, block.number)
            lengths[key] = lengths.get(key, 0) + len(block.text) - block.linked
    own = outside = 0
    for level in sorted({around for around, _ in lengths}):
        here = [length for (around, _), length in lengths.items() if around == level]
        if max(here) > outside:
            own = level
        outside += sum(here)
    for block in found:
        block.boilerplate = block.boilerplate or block.around > own


def _marked(attributes: str | None) -> bool:
    """Whether an element's class, id or role names something that isn't the page's text."""
    if not attributes or "=" not in attributes:
        return False
    return any(
        not BOILERPLATE_NAMES.isdisjoint(_NAME_WORDS.findall("".join(found).lower())) for found in _NAMES.findall(attributes)
    )


def first_pass(block: Block, long: int = 70, density: float = 0.25, links: float = 0.5, known: bool = True) -> bool | None:
    """True for text, False for boilerplate, None if the block alone doesn't tell.

    Long blocks with few stop words are text inside an article, and elsewhere
    if the page's language isn't ``known``, that is, has other stop words.
    """
    if block.boilerplate or block.linked > links * len(block.text):
        return False
    if len(block.text) < long:
        return None
    if block.article or not known:
        return True
    words = block.text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= density * len(words)


def second_pass(found: list[Block]) -> list[bool]:
    """Labels of all blocks: a short one takes that of the nearest decided one of its region.

    Of two equally near, text wins. Where a region has none, the article is
    text and so is a page without an article; what surrounds an article isn't.
    Links alone don't decide about the rest of an article.
    """
    first = [first_pass(b) for b in found]
    marked = any(b.article and not b.boilerplate for b in found)
    if not marked:
        long = [(label, len(b.text)) for b, label in zip(found, first, strict=True) if first_pass(b, known=False)]
        if sum(n if label else -n for label, n in long) < 0:
            first = [first_pass(b, known=False) for b in found]
    elif not any(label and b.article for b, label in zip(found, first, strict=True)):
        first = [True if label is None and b.article else label for b, label in zip(found, first, strict=True)]
    nearest: list[tuple[int, bool] | None] = [None] * len(found)
    for order in (range(len(found)), range(len(found) - 1, -1, -1)):
        seen: dict[bool, int] = {}
        for i in order:
            region = found[i].article
            if found[i].boilerplate:
                continue
            if first[i] is not None:
                # Links inside an article say nothing about what stands beside them.
                if first[i] or not region:
                    seen[region] = i
            elif region in seen:
                distance, label = abs(seen[region] - i), bool(first[seen[region]])
                if nearest[i] is None or (distance, not label) < (nearest[i][0], not nearest[i][1]):
                    nearest[i] = (distance, label)
    labels = []
    for i, block in enumerate(found):
        if first[i] is not None:
            labels.append(first[i] and (block.article or not marked))
        elif nearest[i] is not None:
            labels.append(nearest[i][1] and (block.article or not marked))
        else:
            labels.append(block.article or not marked)
    return labels


def main_text(page: str | None) -> str:
    """Text blocks of a page, one to a line; empty for null, empty or text-free pages.

    If nothing is left, the page may stand in one form as a whole; forms are then read like the rest.
    """
    for forms in (False, True):
        found = blocks(page or "", forms)
        text = "\n".join(b.text for b, wanted in zip(found, second_pass(found), strict=True) if wanted)
        if text or "<form" not in (page or "").lower():
            break
    return text


def main_text_column(page: Column) -> Column:
    """``main_text`` of each whole page; null gives an empty text."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return extract(F.coalesce(page, F.lit("")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages (page_id, url, text, n_chars).

    A page without html or without text has an empty text. A page given twice comes back twice.
    """
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", main_text_column(pages["html"]).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
