"""Main text of web pages by wrapper induction.

Pages of one host are filled into the same page frame.  A page that is built
like most of its host serves as the host's model.  The element tree of every
page is aligned with the model's by simple tree matching: elements match in
order, under matching parents, so that as many as possible are matched.  This
tells which places of different pages are the same node of the frame.

A node whose text is the same on nearly all pages is template, and its text is
dropped.  A node whose text varies is content on every page, also where some
pages agree.  Pages whose texts are all equal count as one, so copies of an
article don't turn it into a frame.

Elements that say that they hold something else (menus, headers, footers,
sidebars, notices, adverts, forms, reader comments) are left out even though
their text varies, unless the article turns out to be inside them.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.shared import settle

# A node is template if this percentage of the pages that have it agree in its text, and at least so many pages.
FRAME_PERCENT = 80
FRAME_PAGES = 2
# Within an article, few pages that agree may be versions of one text.
ARTICLE_PAGES = 4
# Frames of all hosts are sent to every executor up to this size.
BROADCAST_BYTES = 8 << 20

# Elements below this depth count as children of the one there.
_DEEPEST = 60
# Lists of children with more pairs than this, or more pairs of parents, are matched a row at a time against whole levels of the other tree.
_CELLS = 250_000
_PAIRS = 400

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""",
    re.S,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose content is never text, elements without content, and elements that are never an article's text.
_RAW = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "title", "head", "object", "canvas"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_ASIDE = {"nav", "footer", "aside", "menu", "dialog", "button", "select"}
# Elements inside a line: they don't end a block.
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that end an open paragraph.
_BLOCKS = set(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
# Elements that a sibling of their kind ends.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Whole names in an element's class, id or role that tell of something other than the article.
_OTHER = set(
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies consent disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot ad-wrapper adsbygoogle comment-form comment-list comment-respond comments-area comments-list comments-section "
    "cookie-banner cookie-bar cookie-consent cookie-notice disqus_thread footer-menu footer-widgets main-menu main-nav main-navigation nav-bar "
    "nav-links nav-menu newsletter-signup page-footer post-navigation primary-menu related-articles related-posts search-form share-buttons "
    "sharing-buttons side-bar site-footer site-header site-navigation skip-link social-icons social-links social-share widget-area".split()
)


class Page(NamedTuple):
    """``nodes``: parent and tag; ``blocks``: node and text, in order; the others tell elements by first block and the one after the last."""

    nodes: list[tuple[int, str]]
    blocks: list[tuple[int, str]]
    articles: list[tuple[int, int]]
    # With whether the tag itself says so, not only a name.
    others: list[tuple[int, int, bool]]


def parse(page: str) -> Page:
    """The blocks of a page; unclosed and stray tags are put right as browsers do."""
    found = Page([(0, "html")], [], [], [])
    # Open elements: tag, node, first block, and whether it is an article, other than the article, and surely so.
    stack, run, at, articles = [("html", 0, 0, False, False, False)], [], 0, 0

    def end_block() -> None:
        if run:
            text = " ".join("".join(run).split())
            if text:
                found.blocks.append((stack[-1][1], text))
            run.clear()

    def close(i: int) -> None:
        nonlocal articles
        while len(stack) > i:
            tag, _, start, article, other, sure = stack[-1]
            if other or tag not in _INLINE:
                end_block()
                articles -= tag in ("article", "main")
                if article:
                    found.articles.append((start, len(found.blocks)))
                if other:
                    found.others.append((start, len(found.blocks), sure))
            stack.pop()

    while True:
        tag = _TAG.search(page, at)
        text = page[at : tag.start()] if tag else page[at:]
        if text:
            run.append(text)
        if not tag:
            close(1)
            end_block()
            return found
        at = tag.end()
        closing, name, attributes = tag.group(1) or tag.group(4), tag.group(2) or tag.group(5), tag.group(3) or tag.group(6) or ""
        if not name:
            continue
        name = name.lower()
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    close(i)
                    break
            continue
        if name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            if name == "head" and not end:
                continue
            at = end.end() if end else len(page)
            continue
        if name in ("html", "body"):
            continue
        ends = {"p"} if name in _BLOCKS else _SIBLINGS.get(name, ())
        for i in range(len(stack) - 1, 0, -1) if ends else ():
            if stack[i][0] in ends:
                close(i)
                break
            if stack[i][0] not in _INLINE and stack[i][0] not in ("td", "th", "p"):
                break
        if name in _VOID or attributes.endswith("/"):
            if name in _BLOCKS:
                end_block()
            elif name not in _INLINE:
                run.append(" ")
            continue
        named = bool(attributes) and not _OTHER.isdisjoint(" ".join("".join(m) for m in _NAMED.findall(attributes)).lower().split())
        article = name in ("article", "main")
        sure = name in _ASIDE or (name == "header" and not articles)
        other = sure or name == "form" or (named and not article)
        if other or name not in _INLINE:
            end_block()
        node = stack[-1][1]
        if name not in _INLINE:
            found.nodes.append((node, name))
            node = len(found.nodes) - 1
        stack.append((name, node, len(found.blocks), article and not named, other, sure))
        articles += article


def _plain(text: str) -> str:
    return " ".join(entities.unescape(text).split())


def _mark(text: str) -> int:
    """A number for a text; never 0."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace")) >> 1 | 1


class Reading(NamedTuple):
    """A page with ``left`` telling blocks that may be content, the article's blocks, and parts that only a name speaks against."""

    page: Page
    left: bytearray
    body: tuple[int, int]
    unsure: list[tuple[int, int]]


def _read(text: str) -> Reading:
    """The article is the article or main element with the most text; nothing around it is left out."""
    page = parse(text)
    sizes = [len(text) for _, text in page.blocks]
    body = max(page.articles, key=lambda a: sum(sizes[a[0] : a[1]]), default=(0, 0))
    left, unsure = bytearray(b"\1") * len(page.blocks), []
    for start, end, sure in page.others:
        if body[0] < body[1] and start <= body[0] and body[1] <= end:
            continue
        if sure or (body[0] < body[1] and not (body[0] <= start and end <= body[1])):
            left[start:end] = bytes(end - start)
        else:
            unsure.append((start, end))
    return Reading(page, left, body, unsure)


def tree(reading: Reading) -> list:
    """The elements that lead to text: tag, then the text's mark and block number, or 0 and the list of children."""
    nodes, children, depth = reading.page.nodes, defaultdict(list), [0]
    for parent, _ in nodes[1:]:
        depth.append(depth[parent] + 1)
    for i, (node, text) in enumerate(reading.page.blocks):
        if reading.left[i]:
            while depth[node] > _DEEPEST:
                node = nodes[node][0]
            item = ["#", _mark(text), i]
            while node not in children and node:
                children[node].append(item)
                item, node = node, nodes[node][0]
            children[node].append(item)
    built = {}
    # Children are opened after their parents.
    for node in sorted(children, reverse=True):
        held = [built.pop(item) if isinstance(item, int) else item for item in children[node]]
        alone = len(held) == 1 and held[0][0] == "#"
        built[node] = [nodes[node][1], *held[0][1:]] if alone else [nodes[node][1], 0, held]
    return built.get(0) or ["html", 0, []]


class _Level:
    """Elements at one depth of a tree, in order, for comparing one element with all of them at once."""

    def __init__(self, items: list, tags: dict[str, int] | None = None) -> None:
        self.tags = {} if tags is None else tags
        self.tag = np.array([self.tags.setdefault(item[0], len(self.tags)) for item in items])
        self.mark = np.array([item[1] for item in items])
        held = [[] if item[1] else item[2] for item in items]
        children = [child for group in held for child in group]
        self.below = _Level(children, self.tags) if children else None
        # Each element has a cell for none of its children and one for each; values of later elements start above those of earlier ones.
        counts = np.array([len(group) for group in held])
        self.last = np.cumsum(counts + 1) - 1
        self.start = np.arange(len(items)) << 32
        self.none = np.repeat(self.start, counts + 1)
        self.cells = np.delete(np.arange(len(self.none)), self.last - counts)

    def weigh(self, item: list) -> np.ndarray:
        """What matching ``item`` with each element gives; 0 where they differ in kind."""
        tag, mark, held = item
        same = (self.tag == self.tags.get(tag, -1)) & ((self.mark == 0) == (mark == 0))
        if mark:
            return same * (1 + (self.mark == mark))
        if not same.any():
            return np.zeros(len(same), np.int64)
        best, gain = self.none.copy(), np.zeros(len(self.none), np.int64)
        for child in held if self.below else ():
            gain[self.cells] = self.below.weigh(child)
            best[1:] = np.maximum(best[1:], best[:-1] + gain[1:])
            np.maximum.accumulate(best, out=best)
        return same * (1 + best[self.last] - self.start)


def _further(best: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The next row of what the first children of two lists give; matches keep their order."""
    row = np.zeros_like(best)
    np.maximum.accumulate(np.maximum(best[1:], best[:-1] + weight), out=row[1:])
    return row


def _match(one: list, other: list) -> tuple[int, list[tuple[int, int]]]:
    """Matched elements of two lists of children, and the pairs of texts among them; equal texts count double."""
    if not one or not other:
        return 0, []
    inside = {}
    parents = [Counter(item[0] for item in items if not item[1]) for items in (one, other)]
    if len(one) * len(other) <= _CELLS and sum(n * parents[1][tag] for tag, n in parents[0].items()) <= _PAIRS:
        tags = {tag: i for i, tag in enumerate({item[0] for item in one} | {item[0] for item in other})}
        kind, other_kind = (np.array([2 * tags[tag] + (mark == 0) for tag, mark, _ in items]) for items in (one, other))
        marks, other_marks = (np.array([item[1] for item in items]) for items in (one, other))
        weight = (kind[:, None] == other_kind) * (1 + (marks[:, None] == other_marks))
        for i, j in np.argwhere((weight > 0) & (marks[:, None] == 0)).tolist():
            inside[i, j] = _match(one[i][2], other[j][2])
            weight[i, j] = 1 + inside[i, j][0]
        weigh = weight.__getitem__
    else:
        level = _Level(other)

        def weigh(i: int) -> np.ndarray:
            return level.weigh(one[i])

    # Some rows are kept, and those between them made again on the way back, so that long lists need little memory.
    step = len(one) if len(one) * len(other) <= _CELLS else int(len(one) ** 0.5)
    kept, rows = [], [np.zeros(len(other) + 1, np.int64)]
    for i in range(len(one)):
        if i % step == 0:
            kept.append(rows[-1])
            rows = rows[-1:]
        rows.append(_further(rows[-1], weigh(i)))
    score, pairs, i, j, start = int(rows[-1][-1]), [], len(one), len(other), (len(kept) - 1) * step
    while i and j:
        if i == start:
            start -= step
            rows = [kept[start // step]]
            for k in range(start, i):
                rows.append(_further(rows[-1], weigh(k)))
        here, above = rows[i - start], rows[i - start - 1]
        if here[j] == above[j]:
            i -= 1
        elif here[j] == here[j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            if one[i][1]:
                pairs.append((one[i][2], other[j][2]))
            else:
                pairs += (inside.get((i, j)) or _match(one[i][2], other[j][2]))[1]
    return score, pairs


def align(page: list, model: list) -> dict[int, int]:
    """Block numbers of a page's tree and those of the model's that are the same node, by simple tree matching."""
    return dict(_match([page], [model])[1])


Frame = dict[tuple[int, int], int]


def main_text(page: str | None, model: list | None = None, frame: Frame | None = None) -> str:
    """The article's text: character references decoded, white space in a block as one blank, blocks joined by one blank.

    ``frame`` tells by node of the model and mark of its text how many pages agree in it.
    """
    if not page:
        return ""
    reading = _read(page)
    (_, blocks, _, _), left, body, unsure = reading
    if frame:
        for i, node in align(tree(reading), model).items():
            if frame.get((node, _mark(blocks[i][1])), 0) >= (ARTICLE_PAGES if body[0] <= i < body[1] else FRAME_PAGES):
                left[i] = 0
    # A part that only its name speaks against stays if it has most of what is left of the article, or of the page.
    sizes = [len(text) if kept else 0 for (_, text), kept in zip(blocks, left, strict=True)] if unsure else []
    most = sum(sizes[slice(*body)] if body[0] < body[1] else sizes) / 2
    for start, end in unsure:
        if sum(sizes[start:end]) <= most:
            left[start:end] = bytes(end - start)
    return _plain(" ".join(text for (_, text), kept in zip(blocks, left, strict=True) if kept))


def _models(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's tree, and a number for the kinds of places that have text in it."""
    for batch in batches:
        sites, shapes, trees = [], [], []
        for site, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            reading = _read(page.as_py() or "")
            if any(reading.left):
                places = {0: ""}
                for i, (parent, tag) in enumerate(reading.page.nodes[1:], 1):
                    places[i] = _mark(f"{places[parent]}/{tag}")
                used = {places[node] for (node, _), kept in zip(reading.page.blocks, reading.left, strict=True) if kept}
                sites.append(site)
                shapes.append(_mark(" ".join(sorted(map(str, used)))))
                trees.append(json.dumps(tree(reading)))
        yield pa.RecordBatch.from_arrays([pa.array(sites, pa.int64()), pa.array(shapes, pa.int64()), pa.array(trees, pa.string())], ["site", "shape", "model"])


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text that each page has at each node of its host's model."""
    for batch in batches:
        rows = []
        for site, page, model in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
            if model.is_valid and page.is_valid:
                reading = _read(page.as_py())
                marks = [_mark(text) if kept else 0 for (_, text), kept in zip(reading.page.blocks, reading.left, strict=True)]
                number = _mark(" ".join(map(str, marks)))
                rows += [(site, node, marks[i], number) for i, node in align(tree(reading), json.loads(model.as_py())).items()]
        columns = zip(*rows, strict=True) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["site", "node", "mark", "page"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, model, held in zip(*(batch.column(i) for i in (2, 3, 4)), strict=True):
            frame = {(f["node"], f["mark"]): f["pages"] for f in held.as_py() or ()}
            texts.append(main_text(page.as_py(), json.loads(model.as_py()) if frame else None, frame))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def _sent(table: DataFrame, size: str) -> DataFrame:
    """``table``, a row per host, for a broadcast if it is small; beyond it, adaptive execution splits the pages of large hosts."""
    weight = table.agg(F.sum(F.expr(size) + 64)).first()[0] or 0
    return F.broadcast(table) if weight <= BROADCAST_BYTES else table


def induce(rows: DataFrame) -> DataFrame:
    """``site``, ``model`` and ``frame`` of each host in ``rows`` (``site``, ``html``) that has a frame."""
    shapes = rows.select("site", "html").mapInArrow(_models, "site bigint, shape bigint, model string")
    shapes = shapes.groupBy("site", "shape").agg(F.count(F.lit(1)).alias("n"), F.min("model").alias("model"))
    models = settle(shapes.groupBy("site").agg(F.max_by("model", F.struct("n", "shape")).alias("model")))
    read = rows.select("site", "html").join(_sent(models, "length(model)"), "site", "left").select("site", "html", "model")
    # Each text of a node is counted once for every distinct page.
    held = read.mapInArrow(_nodes, "site bigint, node bigint, mark bigint, page bigint").distinct()
    held = held.groupBy("site", "node", "mark").agg(F.count(F.lit(1)).alias("pages"))
    nodes = held.groupBy("site", "node").agg(F.sum("pages").alias("all"), F.max(F.struct("pages", "mark")).alias("most"))
    constant = nodes.where((F.col("most.pages") >= FRAME_PAGES) & (100 * F.col("most.pages") >= FRAME_PERCENT * F.col("all")))
    frames = constant.groupBy("site").agg(F.collect_list(F.struct("node", "most.mark", "most.pages")).alias("frame"))
    return settle(frames.join(models, "site").select("site", "model", "frame"))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A null or empty page has the empty text.  Pages without a url form one
    host.  Rows that repeat an id are extracted each.
    """
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = rows.withColumn("site", F.xxhash64(host))
    frames = _sent(induce(rows), "length(model) + 24 * size(frame)")
    return rows.join(frames, "site", "left").select("page_id", "url", "html", "model", "frame").mapInArrow(
        _extract, "page_id bigint, url string, text string, n_chars bigint"
    )
