"""The main text of web pages, by two passes of rules over their blocks.

The visible text is cut into blocks. The first pass looks at each block by itself: mostly links is boilerplate, many stop words
in enough text is main text, and so is long text of any language. Anything else stays open. In the second pass open blocks, which are mostly short,
take the label of the nearest decided one; where both sides are as near, or nothing is decided, they are main text. Blocks of an ``article`` or
``main`` element only look at others of the same element, and a single link among its text is part of it.

Regions that their element or class names as menus, notices, forms and the like take no part in this, unless they hold the article:
some pages stand in a form as a whole, or name the layout of a page and not what is in it.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import partial
from html import unescape
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame

#: Frequent words of the languages read here (English, German, French, Spanish).
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he in is it not of on or that the they this to was were which with you
aber als auch auf aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie sind und von war zu
au avec ce dans de des du elle en est et il je la le les ne nous ou par pas pour que qui sont sur un une vous
al como con del el ella en era es esta la las lo los más no o para pero por que se ser son su un una y
""".split())
RAW = "script|style|noscript|template|textarea|title|svg|iframe|select|button|math|object|canvas"
BOUNDS = frozenset("""address article aside blockquote body br dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
head header hr html li main nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split()) - {"br"}
CONTAINERS = frozenset("article aside blockquote details div dl fieldset figure footer form header main nav ol section table ul".split())
LEFT_OUT = frozenset("aside footer form nav".split())
#: Words in class, id or role that mark a region as no part of the article.
MARKS = frozenset("""ad ads advert advertisement advertisements advertising adverts banner breadcrumb breadcrumbs comment comments contentinfo cookie
cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo promos promoted promotion promotions related respond share
sharing sidebar skip social sponsor sponsored sponsors subscribe toolbar widget""".split())
#: Words that may stand with them in one name, as in site-footer. With any other word the name can mean something else, like with-sidebar.
BESIDE = frozenset("""area articles bar block body bottom box button buttons consent container form global header icons inner items left links list main
media message mobile page panel post posts primary right secondary section site top widgets wrapper""".split())
_TAG = re.compile(rf"<!--.*?(?:-->|$)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)(?:>|$)|<[!?][^>]*(?:>|$)|</[^>]*(?:>|$)", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)


def _mark(attributes: dict[str, str]) -> str | None:
    """The word by which class, id or role mark a region as no part of the article."""
    for name in " ".join(attributes.get(k, "") for k in ("class", "id", "role")).lower().split():
        words = [w for w in re.split(r"[\W\d_]+", name) if w]
        if (marks := [w for w in words if w in MARKS]) and all(w in MARKS or w in BESIDE for w in words):
            return marks[0]
    return None


def _blocks(html: str) -> list[tuple[str, int, int, list[str]]]:
    """Each visible block's text, its characters inside links, where its article element begins (-1: none), and the marks of the regions around
    it that don't hold the article."""
    open_, parts, linked, in_link, hidden = [], [], 0, False, 0  # open_: element, region (a list of its mark), whether hidden, place
    blocks, articles = [], []
    end = 0

    def block():
        nonlocal parts, linked
        if text := " ".join(unescape("".join(parts)).split()):
            article = next((at for n, *_, at in open_ if n in ("article", "main")), -1)
            blocks.append((text, linked, article, [r for _, r, *_ in open_ if r]))
        parts, linked = [], 0

    for tag in _TAG.finditer(html):
        if not hidden and tag.start() > end:
            parts.append(html[end:tag.start()])
            linked += (tag.start() - end) * in_link
        end = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        elif name == "br":
            parts.append(" ")
        if name not in BOUNDS:
            continue
        in_link = False
        block()
        if name not in CONTAINERS:
            continue
        if tag[2]:
            if name in (names := [n for n, *_ in open_]):
                last = len(names) - 1 - names[::-1].index(name)
                hidden -= sum(h for *_, h, _ in open_[last:])
                del open_[last:]
            continue
        attributes = {k.lower(): v.strip("\"'") for k, v in reversed(_ATTRIBUTE.findall(tag[4] or ""))}
        unseen = attributes.get("hidden", "false").lower() != "false" or bool(_NO_DISPLAY.search(attributes.get("style", "")))
        mark = _mark(attributes)
        if name in ("article", "main"):
            open_ = [(n, None if n == "nav" else r, *rest) for n, r, *rest in open_]  # a menu that was never closed ends here
            around = [r for _, r, *_ in open_ if r]
            if name == "main" and not hidden and not unseen:
                for region in around:
                    region.clear()
            elif not mark and not hidden and not unseen:
                articles.append(around)
            mark = None
        elif name in LEFT_OUT or name == "header" and not any(n in ("article", "main") for n, *_ in open_):
            mark = name
        open_.append((name, [mark] if mark else None, unseen, tag.start()))
        hidden += unseen
    if not hidden:
        parts.append(html[end:])
    block()
    if all(any(around) for around in articles):  # else those in marked regions are comments or other pages' teasers
        for region in (r for around in articles for r in around):
            region.clear()
    return [(text, links, article, [m for r in around for m in r]) for text, links, article, around in blocks]


def _label(text: str, linked: int, most_links: float, least_stops: float, enough: int, much: int) -> bool | None:
    """Whether a block is main text; None if it doesn't tell by itself."""
    if linked > most_links * len(text):
        return False
    if len(text) >= much:
        return True
    words = re.findall(r"[^\W\d_]+", text.lower())
    return True if len(text) >= enough and sum(w in STOP_WORDS for w in words) >= least_stops * len(words) > 0 else None


def _in_article(blocks: list, labels: list, much: int) -> list[bool]:
    """Whether each block is outside the marked regions, or in ones that hold more running text than there is outside."""
    freed = set()
    while True:
        outside, inside = 0, Counter()
        for (text, *_, marks), label in zip(blocks, labels, strict=True):
            if label:
                left = set(marks) - freed
                outside += len(text) * (not left)
                inside.update(dict.fromkeys(left, len(text)))
        most = max(inside.values(), default=0)
        if most < much or most <= outside:
            return [freed.issuperset(marks) for *_, marks in blocks]
        freed |= {m for m, n in inside.items() if n == most}


def main_text(html: str | None, most_links: float = 0.5, least_stops: float = 0.15, enough: int = 60, much: int = 250) -> str:
    """The main text of one page, a line for each block.

    Marked regions count like the rest of the page if those of one mark together have at least ``much`` characters of running text and
    more than there is outside.
    """
    blocks = _blocks(html or "")
    labels = [_label(text, links, most_links, least_stops, enough, much) for text, links, *_ in blocks]
    if any(marks for *_, marks in blocks):
        kept = _in_article(blocks, labels, much)
        blocks, labels = list(compress(blocks, kept)), list(compress(labels, kept))
    articles = [article for *_, article, _ in blocks]
    beside = [None, *labels, None]
    labels = [None if label is False and article >= 0 and beside[i] is not False and beside[i + 2] is not False else label
              for i, (label, article) in enumerate(zip(labels, articles, strict=True))]
    before = _nearest(labels, articles)
    after = reversed(_nearest(labels[::-1], articles[::-1]))
    texts = [text for text, *_ in blocks]
    return "\n".join(t for t, a, b in zip(texts, before, after, strict=True) if (a[1] if a[0] < b[0] else b[1] if b[0] < a[0] else a[1] or b[1]))


def _nearest(labels: list, articles: list) -> list[tuple[int, bool]]:
    """For each block how far the last decided one is, and its label; blocks of an article only see those of the same one."""
    far = len(labels) + 1
    out, last, inside, article = [], (far, True), (far, True), -1
    for label, now in zip(labels, articles, strict=True):
        if now != article:
            inside, article = (far, True), now
        last, inside = ((0, label),) * 2 if label is not None else ((last[0] + 1, last[1]), (min(inside[0] + 1, far), inside[1]))
        out.append(last if now < 0 else inside)
    return out


def _extract(batches, rules: dict):
    for batch in batches:
        texts = [main_text(h, **rules) for h in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                         ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, **rules) -> DataFrame:
    """The main text of each row of ``pages (page_id, url, html)``: ``page_id, url, text, n_chars``.

    Character references are decoded, white space within a block becomes one space, and blocks are joined by line feeds in
    page order. Null and empty pages, and those without main text, give an empty text. Repeated rows and null ids are kept,
    other columns are ignored. ``rules``: the limits of ``main_text``.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(partial(_extract, rules=rules), f"page_id {kind}, url string, text string, n_chars long")
