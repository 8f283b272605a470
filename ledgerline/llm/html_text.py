"""Main text of web pages by wrapper induction.

Pages of one host are filled into the same template.  A page of the host's median
length serves as the pattern, as the shortest ones are often stubs: every other page's tree is aligned with it by simple tree
matching, which pairs the most nodes while keeping order and ancestry.  Texts of
the pattern that stay the same on nearly all pages are template; slots whose
text varies are content.  Menus and adverts vary from page to page as well, so
elements that say what they are, by tag, class or id, are left out beforehand.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.url_filter import url_parts
from ledgerline.session import run_dir
from ledgerline.sources.sinks import write_snapshot

#: A text is template if it is the same on this share of the pages that have its slot, and on so many at least.
CONSTANT_SHARE = 0.8
LEAST_PAGES = 5

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "xmp"}
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup "
              "time tt u var".split())
_ASIDE = set("head nav header footer aside form button select dialog menu object canvas audio video".split())
_FRAME = {"html", "body", "article", "main"}
#: Words in a class, id or role that mark what is not the article.
_MARKED = re.compile(
    r"\b(ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menus?|breadcrumbs?|sidebar|widgets?|cookies?|consent|notices?|"
    r"newsletter|subscribe|popup|modal|share|sharing|social|comments?|respond|replies|related|recommended|footer|header|"
    r"masthead|copyright|disclaimer|search|login)\b"
)
#: The same for an article.
_TEASER = re.compile(r"\b(comments?|reply|replies|related|recommended|teasers?|promo\w*|sponsor\w*|ads?|advert\w*)\b")
#: Parts of a label that say what an element has or is about, not what it is.
_ABOUT = re.compile(r"\b(?:has|with|no|without|tag|category|type)-[\w-]*")
_ARTICLE = re.compile(r"<article\b([^>]*)>", re.I)
_MAIN = re.compile(r"<main\b[^>]*>", re.I)
_NO_TEXT = re.compile(r"<(script|style|noscript|template|svg|textarea|title|iframe)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements that a new one of the same group ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}


class Node:
    """A block element, or a run of text, whose tag is empty."""

    __slots__ = ("tag", "children", "text", "number", "links")

    def __init__(self, tag: str, text: str = ""):
        self.tag, self.text, self.children, self.number, self.links = tag, text, [], -1, 0


def parse(page: str) -> tuple[Node, list[Node]]:
    """The tree of blocks without marked elements, and its texts in order.

    An element marked by a label stays if it turns out to hold the page's article.
    """
    root = Node("html")
    stack, skipped, texts = [root], [], []
    run: list[str] = []
    in_link, linked, at = 0, 0, 0
    began, held, by_label, cleared = 0, 0, False, set()
    articles = [m.start() for m in _ARTICLE.finditer(page) if not _is_marked(m[1], _TEASER)]
    articles = articles or [m.start() for m in _MAIN.finditer(page)]

    def holds_article(end: int) -> bool:
        if not by_label:
            return False
        inside = sum(began <= a < end for a in articles)
        if inside and inside == len(articles):
            return True
        return bool(inside or not articles) and 2 * held > len(_NO_TEXT.sub("", page))

    def close() -> None:
        nonlocal linked
        if run:
            text = " ".join(html.unescape("".join(run)).split())
            if text:
                node = Node("", text)
                node.number, node.links = len(texts), linked
                texts.append(node)
                stack[-1].children.append(node)
            run.clear()
        linked = 0

    while at < len(page) or skipped:
        found = _TOKEN.search(page, at)
        end = found.start() if found else len(page)
        if end > at and not skipped:
            run.append(page[at:end])
            linked += (end - at) * (in_link > 0)
        held += end - at
        if not found:
            if not skipped or not holds_article(end):
                break
            skipped.clear()
            cleared.add(began)
            at = began
            continue
        at = found.end()
        if not found[2]:
            continue
        tag, closing = found[2].lower(), bool(found[1])
        if tag in _RAW and not closing:
            last = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = last.end() if last else len(page)
        elif tag in _VOID:
            if tag in ("br", "hr") and not skipped:
                run.append(" ")
        elif skipped:  # only the elements' nesting counts until the marked one ends
            if closing and tag in skipped:
                while skipped.pop() != tag:
                    pass
                if not skipped and holds_article(at):
                    cleared.add(began)
                    at = began
            elif not closing and tag not in ("p", *_ENDS):
                skipped.append(tag)
        elif not closing and found.start() not in cleared and (
            tag in _ASIDE or (tag not in _FRAME and _is_marked(found[3])) or (tag == "article" and _is_marked(found[3], _TEASER))
        ):
            if tag not in _INLINE:
                close()
            began, held, by_label = found.start(), 0, tag not in _ASIDE
            skipped.append(tag)
        elif tag in _INLINE:
            in_link = max(0, in_link + (-1 if closing else 1)) if tag == "a" else in_link
        else:
            close()
            open_tags = [n.tag for n in stack]
            if closing:
                if tag in open_tags[1:]:
                    del stack[len(stack) - 1 - open_tags[::-1].index(tag) :]
            else:
                if stack[-1].tag == "p" or stack[-1].tag in _ENDS.get(tag, ()):
                    stack.pop()
                node = Node(tag)
                stack[-1].children.append(node)
                stack.append(node)
    close()
    return root, texts


@lru_cache(maxsize=4096)
def _is_marked(attributes: str, words: re.Pattern = _MARKED) -> bool:
    if not attributes:
        return False
    labels = " ".join(_LABEL.findall(attributes)).lower().replace("_", "-")
    return bool(labels) and bool(words.search(_ABOUT.sub(" ", labels).replace("-", " ")))


def align(pattern: Node, page: Node, pairs: list[tuple[Node, Node]] | None = None) -> int:
    """Simple tree matching: the most nodes that can be paired; with ``pairs``, which texts were."""
    if pattern.tag != page.tag:
        return 0
    if not pattern.tag:
        if pairs is not None:
            pairs.append((pattern, page))
        return 1 + (pattern.text == page.text)
    rows, cols = pattern.children, page.children
    gains = [[align(a, b) for b in cols] for a in rows]
    best = [[0] * (len(cols) + 1) for _ in range(len(rows) + 1)]
    for i, row in enumerate(gains):
        above, own = best[i], best[i + 1]
        for j, gain in enumerate(row):
            own[j + 1] = max(own[j], above[j + 1], above[j] + gain)
    if pairs is not None:
        i, j = len(rows), len(cols)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                align(rows[i], cols[j], pairs)
    return 1 + best[-1][-1]


@lru_cache(maxsize=256)
def _parsed(pattern: str) -> tuple[Node, list[Node]]:
    return parse(pattern)


def _texts_below(node: Node) -> Iterator[Node]:
    if not node.tag:
        yield node
    for child in node.children:
        yield from _texts_below(child)


def _find(node: Node, *tags: str) -> Iterator[Node]:
    if node.tag in tags:
        yield node
    else:
        for child in node.children:
            yield from _find(child, *tags)


def _without_menus(node: Node) -> Iterator[Node]:
    """Texts below the node; outside articles, lists of links are menus."""
    if node.tag == "article":
        yield from _texts_below(node)
    elif node.tag:
        for child in node.children:
            yield from _without_menus(child)
    elif 2 * node.links <= len(node.text):
        yield node


def main_text(page: str, pattern: str | None = None, constant: frozenset[int] = frozenset()) -> str:
    """The article's text: what varies within the parts of the page that hold it."""
    root, _ = parse(page)
    regions = list(_find(root, "article", "main"))
    if regions and not any(_find(root, "article")):
        texts = [t for n in regions for t in _texts_below(n)]
    else:
        texts = [t for n in regions or [root] for t in _without_menus(n)]
    if pattern and constant:
        pairs: list[tuple[Node, Node]] = []
        align(_parsed(pattern)[0], root, pairs)
        template = {b.number for a, b in pairs if a.number in constant and a.text == b.text}
        kept = [t for t in texts if t.number not in template]
        # A page that is mostly "template" is a copy of the pattern's article.
        if 2 * sum(len(t.text) for t in kept) >= sum(len(t.text) for t in texts):
            texts = kept
    return " ".join(t.text for t in texts)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: Counter = Counter()
        for host, page, pattern in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            pairs: list[tuple[Node, Node]] = []
            align(_parsed(pattern)[0], parse(page)[0], pairs)
            seen.update((host, a.number, a.text == b.text) for a, b in pairs)
        rows = [(h, n, count, count * same) for (h, n, same), count in seen.items()]
        columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.int32(), pa.int64(), pa.int64()))]
        yield pa.record_batch(columns, ["host", "slot", "pages", "same"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages, patterns, constants = (c.to_pylist() for c in batch.columns[1:])
        texts = [main_text(p or "", w, frozenset(c or ())) for p, w, c in zip(pages, patterns, constants, strict=True)]
        yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``id_col``, ``url_col`` and ``text``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one space in page order.  A null or empty
    page, or one without an article, has an empty text.  Pages without a host
    share one wrapper; a host with few pages has none.  Repeated rows are
    extracted each for itself.  Other columns are ignored.
    """
    folder = run_dir(pages.sparkSession, "main_text")
    host, _ = url_parts(F.col(url_col))
    slim = pages.select(F.struct(F.col(id_col).alias("id"), F.col(url_col).alias("url")).alias("row"),
                        host.alias("host"), F.col(html_col).alias("html"))
    usable = slim.where(F.length("html") > 0)
    typical = usable.groupBy(F.col("host").alias("of")).agg(F.percentile_approx(F.length("html"), 0.5).alias("n"))
    patterns = write_snapshot(
        usable.join(typical, (F.col("host") == F.col("of")) & (F.length("html") == F.col("n")))
        .groupBy("host").agg(F.min("html").alias("pattern")),
        f"{folder}/patterns",
    )
    compared = usable.join(patterns, "host").select("host", "html", "pattern").mapInArrow(
        _compare, "host string, slot int, pages long, same long"
    )
    constant = (
        compared.groupBy("host", "slot").agg(F.sum("pages").alias("pages"), F.sum("same").alias("same"))
        .where((F.col("same") >= LEAST_PAGES) & (F.col("same") >= CONSTANT_SHARE * F.col("pages")))
        .groupBy("host").agg(F.collect_list("slot").alias("constant"))
    )
    wrappers = write_snapshot(patterns.join(constant, "host"), f"{folder}/wrappers")
    kind = slim.schema["row"].dataType.simpleString()
    return (
        slim.join(wrappers, "host", "left").select("row", "html", "pattern", "constant")
        .mapInArrow(_extract, f"row {kind}, text string")
        .select(F.col("row.id").alias(id_col), F.col("row.url").alias(url_col), "text")
    )
