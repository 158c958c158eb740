"""Main text of web pages by the style tree of their site.

The pages of a site share a layout. Merging their element trees gives a style
tree: each of its branches stands for the same place on all pages. A branch
whose content is much the same on every page, such as a menu, has little
entropy and so little importance, and is removed from each page. Presentation
tells the rest: elements and class names that stand for menus, adverts, forms
and the like are never part of an article.
"""

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackyard.llm.storage import saved

#: A branch counts as layout below this share of the highest possible entropy.
LEAST_IMPORTANCE = 0.35
#: Different pages of a site that must have a branch before its entropy is trusted.
LEAST_PAGES = 8

#: Elements nested deeper count as neighbours at this depth, much as in browsers.
DEEPEST = 100

# No part is read twice: an attribute ends at a < outside quotes, and a > always follows within the searched part.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*+)((?:\"[^\"]*\"|'[^']*'|[^\"'<>])*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>",
    re.DOTALL,
)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

EMPTY_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is text up to the end tag, whatever it looks like.
RAW_ELEMENTS = frozenset("script style textarea title xmp iframe noembed noframes".split())
INLINE_ELEMENTS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var img wbr br".split()
)
#: Elements that are never part of an article.
LAYOUT_ELEMENTS = frozenset(
    "head nav footer aside form script style noscript template iframe svg button select textarea dialog menu object "
    "canvas audio video map title xmp noembed noframes".split()
)
#: Words in class names, ids and roles that stand for something beside the article.
LAYOUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promotion recommended related replies reply search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: An article's own header holds its title, a page's header doesn't.
HEADER_NAMES = frozenset(("header", "masthead"))
MAIN_ELEMENTS = frozenset(("article", "main"))
#: Names that begin so, as in no-comments, tell what a page has, not what the element is.
TELLING_PARTS = frozenset(("has", "no", "with", "without"))
#: Open elements that end where one of these begins.
ENDED_BY = {
    "li": frozenset(("li",)),
    "dt": frozenset(("dt", "dd")),
    "dd": frozenset(("dt", "dd")),
    "tr": frozenset(("tr", "tbody", "tfoot")),
    "td": frozenset(("td", "th", "tr")),
    "th": frozenset(("td", "th", "tr")),
    "option": frozenset(("option",)),
}


class Element:
    """An open element: its branch, whether it is layout, whether it lies in an article, and the named boxes around it."""

    __slots__ = ("boxes", "branch", "layout", "main", "name")

    def __init__(self, name: str, branch: int, layout: bool, main: bool, boxes: tuple[int, ...]) -> None:
        self.name, self.branch, self.layout, self.main, self.boxes = name, branch, layout, main, boxes


def _opened(parent: Element, name: str, attributes: str, plain: list[bool]) -> Element:
    """The element that a tag opens. If its names stand for layout, it is a box.

    ``plain`` tells of each box whether one of its names has no other words,
    such as comments or cookie-notice, but not page-sidebar.
    """
    labels = sorted("".join(found[1:]) for found in _NAMED.findall(attributes)) if attributes else []
    main = parent.main or name in MAIN_ELEMENTS
    layout = (
        parent.layout
        or name in LAYOUT_ELEMENTS
        or (not main and name == "header")
        or bool(attributes and _HIDDEN.search(attributes))
    )
    boxes = parent.boxes
    if labels and name not in ("html", "body"):
        layout_names = LAYOUT_NAMES if main else LAYOUT_NAMES | HEADER_NAMES
        parts = [[part.lower() for part in _NAME_PART.findall(label)] for label in " ".join(labels).split()]
        named = [own for own in parts if own and own[0] not in TELLING_PARTS and not layout_names.isdisjoint(own)]
        if named:
            boxes = (*boxes, len(plain))
            plain.append(any(layout_names.issuperset(own) for own in named))
    style = re.sub(r"[0-9]+", "0", " ".join(labels))
    return Element(name, xxhash.xxh3_64_intdigest(f"{parent.branch}/{name}.{style}"), layout, main, boxes)


def _wrappers(found: list[tuple[str, Element]], plain: list[bool], around_main: set[int]) -> set[int]:
    """Boxes that hold the article rather than stand beside it.

    These are the boxes around a main element. If no article lies outside all
    boxes, they are also those with more than half of the page's text, unless
    their name is plain.
    """
    open_texts = [(len(text), element) for text, element in found if not element.layout]
    if any(element.main and not element.boxes for _, element in open_texts):
        return around_main
    sizes, total = [0] * len(plain), 0
    for size, element in open_texts:
        if not any(plain[box] and box not in around_main for box in element.boxes):
            total += size
            for box in element.boxes:
                sizes[box] += size
    return around_main | {box for box, size in enumerate(sizes) if not plain[box] and 2 * size > total}


def page_blocks(html: str | None) -> list[tuple[str, tuple[int, ...], bool, bool]]:
    """Text blocks of a page in order: text, branches from the root down, layout or not, in an article or not."""
    html = html or ""
    root = Element("", 0, False, False, ())
    stack, found, parts, place = [root], [], [], 0
    paths: list[tuple[int, ...]] = []
    plain: list[bool] = []
    around_main: set[int] = set()

    def finish() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            parts.clear()
            if text:
                found.append((text, stack[-1]))
                paths.append(tuple(element.branch for element in stack[1:]))

    tags_end = html.rfind(">") + 1
    while True:
        match = _TAG.search(html, place, tags_end)
        if not match:
            parts.append(html[place:].partition("<!--")[0])
            break
        parts.append(html[place : match.start()])
        place = match.end()
        if match[0].startswith("<!--") and not match[0].endswith("-->"):
            break
        name = (match[2] or match[5] or "").lower()
        if not name:
            continue
        if match[1] or match[4]:
            if name not in INLINE_ELEMENTS:
                finish()
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name == name:
                    del stack[depth:]
                    break
            continue
        if name in RAW_ELEMENTS:
            end = re.compile(rf"</{re.escape(name)}[^>]*>", re.IGNORECASE).search(html, place, tags_end)
            place = end.end() if end else len(html)
        elif name in INLINE_ELEMENTS:
            if name == "br":
                parts.append(" ")
        else:
            finish()
            while len(stack) > 1 and _ends(stack[-1].name, name):
                stack.pop()
            if name not in EMPTY_ELEMENTS:
                if len(stack) > DEEPEST:
                    stack.pop()
                if name == "main":
                    around_main.update(stack[-1].boxes)
                stack.append(_opened(stack[-1], name, match[3] or match[6] or "", plain))
    finish()
    wrappers = _wrappers(found, plain, around_main) if plain else set()
    return [
        (text, path, element.layout or not wrappers.issuperset(element.boxes), element.main)
        for (text, element), path in zip(found, paths, strict=True)
    ]


def _ends(opened: str, name: str) -> bool:
    """Whether an open element ends where a block named ``name`` begins. A paragraph always does."""
    return opened == "p" or name in ENDED_BY.get(opened, ())


def main_text(html: str | None, unimportant: set[int] | frozenset[int] = frozenset()) -> str:
    """Text of a page's article, one line per block, without layout and unimportant branches.

    If the page marks an article, only that counts.
    """
    blocks = [block for block in page_blocks(html) if not block[2]]
    marked = any(main for _, _, _, main in blocks)
    return "\n".join(
        text for text, branches, _, main in blocks if (main or not marked) and unimportant.isdisjoint(branches)
    )


def _page_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text of every page as a hash, and the content of each of its branches."""
    for batch in batches:
        texts, branches, contents = [], [], []
        for html in batch.column("html"):
            blocks = [block for block in page_blocks(html.as_py()) if not block[2]]
            marked = any(main for _, _, _, main in blocks)
            own, held = xxhash.xxh3_64(), {}
            for text, path, _, main in blocks:
                words = text.encode("utf-8", "surrogatepass")
                if main or not marked:
                    own.update(words + b"\n")
                for branch in path:
                    held.setdefault(branch, xxhash.xxh3_64()).update(words)
            texts.append(own.intdigest() - 2**63)
            branches.append([branch - 2**63 for branch in held])
            contents.append([content.intdigest() - 2**63 for content in held.values()])
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array(texts, pa.int64()), pa.array(branches, longs), pa.array(contents, longs)],
            names=["host", "own", "branches", "contents"],
        )


def site_of(url: Column) -> Column:
    """Host of an address in small letters, without a leading www; empty if it has none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    return F.regexp_replace(F.lower(host), r"^www\.", "")


def branch_importance(pages: DataFrame) -> DataFrame:
    """Importance of every branch of every site's style tree: ``host``, ``branch``, ``n_pages``, ``importance``.

    The importance is the entropy of the branch's content over the site's
    pages, as a share of the entropy that all different contents would have.
    Pages of a site with the same text count once, so copies don't make an
    article look like layout.
    """
    rows = pages.mapInArrow(_page_rows, "host string, own long, branches array<long>, contents array<long>")
    different = rows.groupBy("host", "own").agg(F.min(F.struct("branches", "contents")).alias("page"))
    held = different.select("host", F.inline(F.arrays_zip("page.branches", "page.contents")).alias("branch", "content"))
    contents = held.groupBy("host", "branch", "content").agg(F.count("*").alias("n"))
    branches = contents.groupBy("host", "branch").agg(
        F.sum("n").alias("n_pages"), F.sum(F.col("n") * F.log("n")).alias("n_log_n")
    )
    entropy = F.log("n_pages") - F.col("n_log_n") / F.col("n_pages")
    return branches.where("n_pages > 1").select("host", "branch", "n_pages", (entropy / F.log("n_pages")).alias("importance"))


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    Takes ``page_id`` (long), ``url`` and ``html``; other columns are ignored.
    Returns per input row ``page_id``, ``url`` and ``text``, one line per block.

    A null or empty page, or one without an article, has an empty text. Pages
    without a host form a site of their own. Repeated rows give a row each; an
    empty table gives an empty one.
    """
    named = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"),
        site_of(F.col("url").cast("string")).alias("host"),
    )
    layout = branch_importance(named.select("host", "html")).where(
        (F.col("n_pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE)
    )
    # Read back, the table has a known size, by which Spark chooses between a broadcast and a shuffle.
    by_host = saved(layout.groupBy("host").agg(F.collect_set("branch").alias("unimportant")), "layout")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(html.as_py(), {branch + 2**63 for branch in unimportant or ()})
                for html, unimportant in zip(batch.column("html"), batch.column("unimportant").to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    return named.join(by_host, "host", "left").select("page_id", "url", "html", "unimportant").mapInArrow(
        rows, "page_id long, url string, text string"
    )
