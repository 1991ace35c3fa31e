"""Main text of web pages by wrapper induction.

Pages of one host share a template. Their block trees are aligned by simple
tree matching; nodes whose text stays the same from page to page belong to
the template, varying slots hold content. Only pages that differ in most of
their text are compared, so that an article served in many copies is not taken
for template; a host whose fixed text outweighs what varies keeps it. What markup itself names as
furniture (menus, footers, forms, adverts, comments) is never content.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.texts import Piece, with_text_columns
from tillcast.llm.urls import host_and_path
from tillcast.session import python_workers

#: A node is template if it is the same in this share of at least so many comparisons.
CONSTANT_SHARE, LEAST_COMPARED = 0.9, 4

#: Pages of one host that are aligned in one task, about.
HOST_PAGES = 2000

#: Hosts whose template nodes are broadcast, at most; beyond it Spark shuffles.
BROADCAST_HOSTS = 20_000

#: Blocks nested deeper than this belong to the one at this depth.
DEPTH = 150

#: Siblings of long lists are matched only with so many around the same place.
BAND = 16

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))|[^>])*+)(?:>|\Z)""", re.S)
_MARKS = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

#: Elements whose content is not text of the page.
_RAW = frozenset("script style template noscript iframe svg object canvas audio video head select textarea".split())
#: Elements that start and end a block of text.
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section
summary table tbody td tfoot th thead tr ul""".split())
_FURNITURE = frozenset("nav footer aside form dialog menu search button".split())
_FURNITURE_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
sidebar aside menu nav navbar navigation breadcrumb breadcrumbs pagination pager footer masthead topbar toolbar header
notice notices notification alert cookie cookies consent gdpr popup modal overlay newsletter subscribe signup login
share sharing social related recommended recommendations comment comments respond replies disqus search widget
complementary contentinfo""".split())
#: Words that name the head of a page, but inside an article or on a heading that of the article.
_HEAD_WORDS = frozenset("header banner masthead topbar toolbar".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An opening tag ends open elements of the same kind, up to the nearest of the limits.
_ENDS = {"p": ({"p"}, None), "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}),
         "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
         "th": ({"td", "th"}, {"tr", "table"})}


class Node:
    """A block element: its label, whether it is furniture or inside an
    article, and in page order its blocks of text (strings) and child nodes."""

    __slots__ = ("label", "tag", "furniture", "inside", "parts")

    def __init__(self, tag: str, label: str, furniture: bool, inside: bool):
        self.tag, self.label, self.furniture, self.inside = tag, label, furniture, inside
        self.parts: list[str | Node] = []


def parse(html: str) -> Node:
    """The tree of block elements. Inline elements only pass on their text."""
    root = Node("", "", False, False)
    open_nodes, opened, text, at = [root], Counter(), [], 0

    def close(first: int) -> None:
        opened.subtract(node.tag for node in open_nodes[first:])
        del open_nodes[first:]

    def flush() -> None:
        block = " ".join(unescape("".join(text)).split())
        text.clear()
        if block:
            open_nodes[-1].parts.append(block)

    for token in iter(lambda: _TOKEN.search(html, at), None):
        text.append(html[at:token.start()])
        at = token.end()
        tag = (token[2] or "").lower()
        if tag in _RAW and not token[1]:
            end = re.compile(rf"</{tag}\s*[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "br":
            text.append(" ")
        elif tag in _BLOCKS or tag == "button":
            flush()
            if token[1]:
                if opened[tag] > 0:
                    close(next(i for i in range(len(open_nodes) - 1, 0, -1) if open_nodes[i].tag == tag))
                continue
            if tag == "hr":
                continue
            ended, limits = _ENDS.get(tag, ({"p"}, None))
            for i in range(len(open_nodes) - 1, 0, -1) if any(opened[t] > 0 for t in ended) else ():
                if open_nodes[i].tag in ended:
                    close(i)
                    break
                if limits is None or open_nodes[i].tag in limits:
                    break
            marks = " ".join(a or b or c for a, b, c in _MARKS.findall(token[3])) if "=" in token[3] else ""
            words = set(re.split(r"[^a-z0-9]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", marks).lower())) if marks else set()
            inside = open_nodes[-1].inside
            if inside or tag in _HEADINGS:
                words -= _HEAD_WORDS
            furniture = (tag in _FURNITURE or tag == "header" and not inside or bool(words & _FURNITURE_WORDS)
                         and tag not in {"html", "body", "article", "main"}
                         or bool(token[3]) and bool(_HIDDEN.search(token[3])))
            node = Node(tag, f"{tag}.{marks}", furniture, inside or tag in {"article", "main"})
            if len(open_nodes) <= DEPTH or furniture:
                open_nodes[-1].parts.append(node)
            else:
                node.parts = open_nodes[-1].parts
            open_nodes.append(node)
            opened[tag] += 1
    text.append(html[at:])
    flush()
    return root


class Slot:
    """What tree matching compares: a node, or a run of alike leaves as one."""

    __slots__ = ("label", "children", "text", "blocks", "article", "size")

    def __init__(self, label: str, path: int, blocks: list[str], children: list[Slot], article: bool):
        self.label, self.blocks, self.children, self.article = label, blocks, children, article
        content = "\n".join([*blocks, *(str(child.text) for child in children)])
        self.size = sum(map(len, blocks))
        self.text = xxhash.xxh64_intdigest(content.encode("utf-8", "replace"), path) >> 1


def slots(node: Node, path: int = 0) -> list[Slot]:
    """Slots of a node's parts in page order, without furniture."""
    runs: list[tuple[str, list[str], Node | None]] = []
    for part in node.parts:
        if isinstance(part, str):
            label, blocks, inner = "#", [part], None
        elif part.furniture:
            continue
        elif all(isinstance(p, str) for p in part.parts):
            label, blocks, inner = part.label, part.parts, None
        else:
            label, blocks, inner = part.label, [], part
        if runs and inner is None and runs[-1][2] is None and runs[-1][0] == label:
            runs[-1][1].extend(blocks)
        else:
            runs.append((label, list(blocks), inner))
    made = []
    for label, blocks, inner in runs:
        below = xxhash.xxh64_intdigest(label.encode("utf-8", "replace"), path)
        article = label.startswith(("article.", "main."))
        made.append(Slot(label, below, blocks, slots(inner, below) if inner else [], article))
    return made


def match(a: list[Slot], b: list[Slot]) -> tuple[int, list[tuple[Slot, Slot]]]:
    """Simple tree matching of two lists of siblings: the most nodes that can
    be paired with equal labels, in order, below paired parents. In long lists
    only siblings at about the same place are compared."""
    above: list[tuple[int, tuple | None]] = [(0, None)] * (len(b) + 1)
    reach = max(BAND, BAND ** 3 // max(len(a), len(b), 1))
    for i, x in enumerate(a):
        middle = i * len(b) // len(a)
        row = above[:max(middle - reach, 0) + 1]
        for j in range(len(row) - 1, min(middle + reach, len(b))):
            y, best = b[j], max(above[j + 1], row[j], key=lambda cell: cell[0])
            if x.label == y.label:
                size, inner = match(x.children, y.children)
                if above[j][0] + size + 1 > best[0]:
                    best = (above[j][0] + size + 1, (above[j], x, y, inner))
            row.append(best)
        above = row + row[-1:] * (len(b) + 1 - len(row))
    size, step = above[-1]
    pairs = []
    while step:
        (_, before), x, y, inner = step
        pairs += [(x, y), *inner]
        step = before
    return size, pairs


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """The blocks, one a line, of all slots that are not in the host's
    template; where markup names an article, only of those inside it."""
    lines: list[str] = []

    def collect(found: list[Slot], marked: bool) -> bool:
        any_marked = False
        for slot in found:
            inside = marked or slot.article
            any_marked |= slot.article
            if slot.text not in template and (inside or not only_marked):
                lines.extend(slot.blocks)
            any_marked |= collect(slot.children, inside)
        return any_marked

    found, only_marked = slots(parse(html)), False
    if collect(found, False):
        lines.clear()
        only_marked = True
        collect(found, False)
    return "\n".join(lines)


def _outline(found: list[Slot]) -> list[Slot]:
    """Slots with hashes for their texts: all that alignment needs."""
    for slot in found:
        slot.blocks = slot.blocks and [""]
        _outline(slot.children)
    return found


def _trees(piece: Piece) -> list[list[bytes]]:
    return [[pickle.dumps(_outline(slots(parse(raw.decode(errors="replace"))))) for raw in piece.texts()]]


def _content(found: list[Slot], marked: bool = False) -> tuple[int, set[int]]:
    """Characters in all slots, or only in those inside an article, and the
    hashes of these slots."""
    size, texts = 0, set()
    for slot in found:
        inside = not marked or slot.article
        if inside and slot.blocks:
            size += slot.size
            texts.add(slot.text)
        below, more = _content(slot.children, not inside)
        size += below
        texts |= more
    return size, texts


def _differ(a: list[Slot], b: list[Slot], pairs: list[tuple[Slot, Slot]]) -> bool:
    """Whether most of what two pages say differs. Where markup names an
    article in both, only what is inside counts. Copies of one article differ
    in little, such as a date, and tell nothing about the template."""
    (size, texts), (other, _) = _content(a, True), _content(b, True)
    if not size or not other:
        (size, texts), (other, _) = _content(a), _content(b)
    same = sum(x.size for x, y in pairs if x.text == y.text and x.text in texts)
    return 4 * same <= size + other


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each page with the one before it, if both are of one host. Pages
    arrive sorted by host."""
    last, before = None, []
    for batch in batches:
        counts: dict[tuple[str, int], int] = {}
        for host, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            tree = pickle.loads(packed)
            if not tree:
                continue
            if host == last and [s.text for s in before] != [s.text for s in tree]:
                pairs = match(before, tree)[1]
                if _differ(before, tree, pairs):
                    counts[host, 0] = counts.get((host, 0), 0) + 1
                    for x, y in pairs:
                        if x.text == y.text and x.blocks:
                            counts[host, x.text] = counts.get((host, x.text), 0) + 1
            last, before = host, tree
        yield pa.RecordBatch.from_arrays(
            [pa.array([h for h, _ in counts], pa.string()), pa.array([n for _, n in counts], pa.int64()),
             pa.array(list(counts.values()), pa.int64())], names=["host", "node", "same"])


def host_templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Template nodes of each host: ``host`` and the array ``template``.

    Pages go to tasks by host, those of large hosts to several; each is
    aligned with the one before it, and all counts are added up.
    """
    python_workers(pages.sparkSession)
    host = host_and_path(F.col(url))[0]
    hosted = pages.select(host.alias("host"), F.col(html).alias("html"), F.xxhash64(html).alias("_page")).where(F.col("host") != "")
    shares = hosted.groupBy("host").agg(F.ceil(F.count("*") / HOST_PAGES).alias("_shares"))
    trees = with_text_columns(hosted, "html", _trees, "tree binary", keep_text=False)
    dealt = (trees.join(shares, "host").withColumn("_share", F.pmod(F.col("_page"), F.col("_shares")))
             .repartition("host", "_share").sortWithinPartitions("host", "_page").select("host", "tree"))
    counted = (dealt.mapInArrow(_votes, "host string, node bigint, same bigint")
               .groupBy("host", "node").agg(F.sum("same").alias("same")))
    compared = counted.where("node = 0").select("host", F.col("same").alias("compared"))
    return (counted.where("node != 0").join(compared, "host")
            .where((F.col("compared") >= LEAST_COMPARED) & (F.col("same") >= CONSTANT_SHARE * F.col("compared")))
            .groupBy("host").agg(F.collect_list("node").alias("template")))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Replace the html column by ``text``, the page's main text.

    Each block of text is one line with single spaces, character references
    decoded. Pages may be of any length and nested to any depth. Pages without text, null and empty ones give an empty text;
    broken or cut markup is read as far as it goes. Pages without a host have
    no template. An empty table gives an empty one. Other columns pass through; one named ``text`` is replaced.
    """
    templates = host_templates(pages, url, html).checkpoint()
    if templates.count() <= BROADCAST_HOSTS:
        templates = F.broadcast(templates)
    joined = (pages.withColumn("_host", host_and_path(F.col(url))[0])
              .join(templates.withColumnRenamed("host", "_host"), "_host", "left").drop("_host")
              .withColumnRenamed("template", "_template"))

    def extract(piece: Piece, known: pa.Array) -> list[list[str]]:
        return [[main_text(raw.decode(errors="replace"), frozenset(template or ())) if raw else ""
                 for raw, template in zip(piece.texts(), known.to_pylist())]]

    return with_text_columns(joined, html, extract, "text string", keep_text=False, beside="_template")
