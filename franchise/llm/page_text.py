"""Main text of web pages, with a wrapper learned for each host.

Pages of one host come from few templates.  Each page is read as a tree of block
elements in which equal siblings share a node.  The distinct trees of a host are
aligned with its commonest one by simple tree matching, which gives nodes that
correspond the same slot.  A slot that shows the same texts on most pages is
template; slots whose texts vary hold content.  Elements that say what they are,
such as navigation or forms, are left out on any page.
"""

from __future__ import annotations

import html
import json
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from franchise.llm.storage import broadcast_if_small, stored

# Distinct articles that a slot needs before it can count as template.
MIN_ARTICLES = 4
# A text is shared if this part of a slot's articles have it, and a slot is
# template if this part of its texts are shared.
SHARED, CONSTANT = 0.5, 0.8
# Elements nested deeper are read as children of the last level.
DEPTH = 150

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
SKIPPED = set("script style noscript template title iframe object svg canvas audio video select textarea".split())
LEFT_OUT = set("nav footer aside form button dialog menu".split())
# Class names and ids of what is not the article.  Names that only have such a
# word in them may be those of layout, and are left to the wrapper.
LEFT_OUT_NAMES = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent footer header masthead "
                     "menu modal nav navbar navigation newsletter notice pagination popup promo promoted recommended related share sharing "
                     "sidebar social sponsor sponsored subscribe toolbar widget".split())
# In names of several words, these count as the first one, and any of the others
# as the last one: "comment-list", "site-footer".  Headers of that kind may be the
# article's own, and a word such as "has" speaks of the layout.
FIRST_NAMES = set("comment comments cookie cookies newsletter promo recommended related share sharing social sponsored".split())
LAST_NAMES = LEFT_OUT_NAMES - {"header", "masthead"}
LAYOUT_WORDS = set("has is no with without".split())
# Articles with less than this part of a page's text are teasers beside its story.
STORY = 0.25
MAIN = {"article", "main"}
# An article in one of these is a teaser; in other elements that are left out it
# is the page's own.
BESIDE = {"nav", "footer", "aside"}
# What a start tag ends when it is still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([A-Za-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([A-Za-z][^\s/>]*+)([^>]*+)>", re.S)
NAME_PARTS = re.compile(r"[-_]+")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _names_other_matter(names: list[str]) -> bool:
    """Whether class names or ids say that an element isn't part of the article."""
    for name in names:
        parts = list(filter(None, NAME_PARTS.split(name)))
        if name in LEFT_OUT_NAMES or LAYOUT_WORDS.isdisjoint(parts) and len(parts) > 1 and (
                parts[0] in FIRST_NAMES or parts[-1] in LAST_NAMES):
            return True
    return False


class Page:
    """``nodes`` are ``parent, label`` of a page's slots and ``blocks`` its texts
    as ``node, text, kept``; ``kept`` is false in elements that are left out."""

    def __init__(self, source: str | None):
        source = source or ""
        self.nodes: list[tuple[int, str]] = [(-1, "")]
        self.blocks: list[tuple[int, str, bool]] = []
        self.title = ""
        self._number: dict[tuple[int, str], int] = {}
        # Open elements: tag, node, left out, within the article.
        self._open = [("", 0, False, False)]
        self._text: list[str] = []
        self._inside: list[bool] = []
        self._main = False
        at = 0
        while at < len(source):
            tag = TAG.search(source, at)
            self._text.append(source[at:tag.start()] if tag else source[at:])
            if not tag:
                break
            at = tag.end()
            name = (tag[2] or tag[5] or "").lower()
            if name in SKIPPED and not (tag[1] or tag[4]):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>|\Z", re.I).search(source, at)
                if name == "title":
                    self.title = self.title or source[at:end.start()]
                at = end.end()
                self._text.append(" ")
            elif name in INLINE:
                self._text.append(" " if name == "br" else "")
            elif name and name not in ("html", "head", "body"):
                self._flush()
                if tag[1] or tag[4]:
                    self._end(name)
                elif name not in VOID:
                    self._start(name, tag[3] or tag[6] or "")
        self._flush()
        if any(self._inside):
            shown = [(len(t), main) for (_, t, kept), main in zip(self.blocks, self._inside) if kept]
            story = self._main or sum(n for n, main in shown if main) >= STORY * sum(n for n, _ in shown)
            self.blocks = [(n, t, kept and main == story) for (n, t, kept), main in zip(self.blocks, self._inside)]

    def _flush(self) -> None:
        text = " ".join(html.unescape("".join(self._text)).split())
        self._text = []
        if text:
            _, node, out, main = self._open[-1]
            self.blocks.append((node, text, not out))
            self._inside.append(main and not out)
            self._main = self._main or main and not out and any(x[0] == "main" for x in self._open)

    def _end(self, name: str) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == name:
                del self._open[i:]
                return

    def _start(self, name: str, attributes: str) -> None:
        if self._open[-1][0] == "p":
            self._open.pop()
        ends = ENDS.get(name, ())
        while self._open[-1][0] in ends:
            self._open.pop()
        _, above, out, main = self._open[-1]
        names = " ".join(filter(None, (x for m in NAMES.finditer(attributes) for x in m.groups()))).lower()
        label = f"{name} {names}".strip()
        node = self._number.get((above, label))
        if node is None:
            node = above
            if len(self._open) <= DEPTH:
                node = self._number[above, label] = len(self.nodes)
                self.nodes.append((above, label))
        article = name in MAIN and "comment" not in names
        if article and not main and BESIDE.isdisjoint(x[0] for x in self._open):
            out = False
        out = out or name in LEFT_OUT or name == "header" and not main or not article and _names_other_matter(names.split())
        self._open.append((name, node, out, main or name in MAIN))


def align(tree: list, other: list) -> dict[int, int]:
    """Simple tree matching: the largest set of pairs of equal nodes that keeps
    parents and the order of siblings.  Maps nodes of ``tree`` to ``other``.
    Siblings differ in their labels, so each has at most one partner."""
    below = [[[] for _ in t] for t in (tree, other)]
    for kids, nodes in zip(below, (tree, other)):
        for i, (above, _) in enumerate(nodes):
            if above >= 0:
                kids[above].append(i)

    def match(a: int, b: int) -> tuple[int, tuple]:
        """How many pairs the subtrees have, and the pairs as a linked list of
        ``(node, other node), pairs below, pairs of earlier siblings``."""
        places = {other[y][1]: (j, y) for j, y in enumerate(below[1][b])}
        # The best choice that ends at each place among the other siblings;
        # both lists grow, since a worse choice that ends later is of no use.
        ends, best = [-1], [(0, None)]
        for x in below[0][a]:
            if tree[x][1] in places:
                j, y = places[tree[x][1]]
                gain, inner = match(x, y)
                at = bisect_left(ends, j)
                total = best[at - 1][0] + gain
                worse = at
                while worse < len(ends) and best[worse][0] <= total:
                    worse += 1
                ends[at:worse], best[at:worse] = [j], [(total, ((x, y), inner, best[at - 1][1]))]
        return best[-1][0] + 1, best[-1][1]

    found, todo = {0: 0}, [match(0, 0)[1]]
    while todo:
        if link := todo.pop():
            found[link[0][0]] = link[0][1]
            todo += link[1:]
    return found


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slots of each page with their hashed texts, and its tree at node -1."""
    for batch in batches:
        rows = []
        for host, source in zip(batch.column(0).to_pylist(), batch.column(1)):
            page = Page(source.as_py())
            tree = json.dumps(page.nodes)
            shape, article = _hash(tree), _hash(page.title or " ".join(t for _, t, kept in page.blocks if kept))
            rows.append((host, shape, -1, 0, article, tree))
            rows += {(host, shape, node, _hash(text), article, None) for node, text, _ in page.blocks}
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, types)],
                                         ["host", "shape", "node", "text", "article", "tree"])


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each tree of a host with the host's commonest tree."""
    for batch in batches:
        rows = []
        for host, shape, tree, common in zip(*(c.to_pylist() for c in batch.columns)):
            nodes = json.loads(tree)
            found = align(nodes, json.loads(common)) if tree != common else {i: i for i in range(len(nodes))}
            rows += [(host, shape, i, found.get(i, _hash(f"{shape} {i}") | 1 << 40)) for i in range(len(nodes))]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, types)],
                                         ["host", "shape", "node", "slot"])


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """``host, shape, template`` from rows ``host, html``: for each tree of the
    host the nodes whose slots are template."""
    read = stored(pages.where("host is not null").mapInArrow(
        _read, "host long, shape long, node int, text long, article long, tree string"))
    trees = read.where("node = -1").groupBy("host", "shape").agg(F.count("*").alias("pages"), F.first("tree").alias("tree"))
    common = trees.groupBy("host").agg(F.max_by("tree", F.struct("pages", "shape")).alias("common"))
    slots = stored(trees.join(common, "host").select("host", "shape", "tree", "common").mapInArrow(
        _slots, "host long, shape long, node int, slot long"))
    seen = read.where("node >= 0").join(slots, ["host", "shape", "node"]).select("host", "slot", "text", "article").distinct()
    # Most texts of a slot that varies occur as often as each other: how many
    # texts occur n times is a short list, also for the busiest slot.
    texts = seen.groupBy("host", "slot", "text").agg(F.count("*").alias("n")).groupBy("host", "slot", "n").agg(
        (F.col("n") * F.count("*")).alias("places"))
    articles = seen.select("host", "slot", "article").distinct().groupBy("host", "slot").agg(F.count("*").alias("articles"))
    shared = F.sum(F.when(F.col("n") >= SHARED * F.col("articles"), F.col("places")).otherwise(0))
    template = (texts.join(articles.where(F.col("articles") >= MIN_ARTICLES), ["host", "slot"]).groupBy("host", "slot")
                .agg((shared >= CONSTANT * F.sum("places")).alias("constant")).where("constant").select("host", "slot"))
    return slots.join(template, ["host", "slot"]).groupBy("host", "shape").agg(F.collect_set("node").alias("template"))


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """``page_id, url, text`` of every page: the blocks of its article, with
    character references decoded and white space made single, joined by empty
    lines.

    Null and empty pages have an empty text.  Pages without a host in their
    address are read without a wrapper.  Rows of equal id each get a row.  Other
    columns are not read.
    """
    host = F.nullif(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(source).alias("html"),
                        F.when(host.isNotNull(), F.xxhash64(host)).alias("host"))
    wrappers = stored(induce_wrappers(rows.select("host", "html")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes, blocks = [], []
            for raw in batch.column("html"):
                page = Page(raw.as_py())
                shapes.append(_hash(json.dumps(page.nodes)))
                blocks.append([{"node": node, "text": text} for node, text, kept in page.blocks if kept])
            kind = pa.list_(pa.struct([("node", pa.int32()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(shapes, pa.int64()), pa.array(blocks, kind)],
                                             ["page_id", "url", "host", "shape", "blocks"])

    kinds = [rows.schema[c].dataType.simpleString() for c in ("page_id", "url")]
    parsed = rows.select("page_id", "url", "host", "html").mapInArrow(
        read, f"page_id {kinds[0]}, url {kinds[1]}, host long, shape long, blocks array<struct<node:int,text:string>>")
    content = F.filter("blocks", lambda b: F.col("template").isNull() | ~F.array_contains("template", b["node"]))
    return parsed.join(broadcast_if_small(wrappers), ["host", "shape"], "left").select(
        "page_id", "url", F.array_join(F.transform(content, lambda b: b["text"]), "\n\n").alias("text"))
