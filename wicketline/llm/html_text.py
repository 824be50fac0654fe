"""Main text of web pages by wrapper induction over the pages of a host.

A page's DOM tree is folded into an outline: siblings with the same label become one node. The
outlines of a host's pages are aligned with that of one reference page by simple tree
matching, so that the same part of the site's template has the same node on every page. Numbers in
class names and ids are left out of labels, as they tend to count articles or comments. A text
that recurs at one node on at least half of a host's pages (and on ``LEAST_PAGES`` or more) is
part of the template; texts that vary are slots. Slots in regions whose markup says that they
aren't the article (navigation, footers, adverts, forms and so on) are left out, and the rest
is the page's content. A form or a class name doesn't hide the article itself or most of the
page's text: some sites wrap whole pages in a form or in a block named after its sidebar.

Texts per node are counted for all pages, with partial sums before the exchange, so a host with
a third of all pages costs no single task more than others. Only template texts are joined back.

Defined results for odd input: a null or empty page has an empty text. Unclosed and cut-off
markup is read as far as it goes, a stray quote in a tag is ignored, and elements may be nested to
any depth. Pages without a host share one group. Repeated rows are
counted as pages of their own. If all texts of a page are template texts, they are kept, as a
host that serves one article under many addresses would otherwise lose it.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketline.llm.storage import sized, stored

LEAST_PAGES = 5
# Only a quote after an equals sign opens a value that may hold a ">".
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*)(?:>|\Z)", re.S
)
NUMBER = re.compile(r"\d+")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template svg".split())
# Only elements of other markup languages end at a slash in their start tag.
FOREIGN = frozenset({"svg", "math"})
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# A start tag of the first kind ends an open element of the second kind.
ENDS = {
    "li": {"li", "p"}, "dt": {"dd", "dt", "p"}, "dd": {"dd", "dt", "p"}, "tr": {"tr", "td", "th", "p"},
    "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"},
}
BLOCKS_OVER_P = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "nav ol p pre section table ul".split()
)
SCOPES = frozenset("article aside body div footer form header html main nav section table td ul ol dl".split())
NOT_TEXT = frozenset("head nav footer header aside button select menu dialog object".split())
NOT_ARTICLE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal|newsletter|"
    r"subscribe|sidebar|widget|menu|nav\w*|breadcrumbs?|footer|header|masthead|comments?|disqus|replies|respond|share|"
    r"sharing|social|related|recommend\w*|pagination|pager|toolbar|complementary|contentinfo|search)(?:$|[\s_-])",
    re.I,
)


# The nodes of a folded tree below its root, parents first: (number of the parent, label). The root
# is number 0, the first node number 1.
Outline = tuple[tuple[int, str], ...]


class Block(NamedTuple):
    node: int
    text: str
    # Numbers of the forms and elements with boilerplate names around it, and of the articles.
    regions: tuple[int, ...]
    articles: tuple[int, ...]


def _size(found: list[Block]) -> int:
    return sum(len(b.text) for b in found)


def _content(found: list[Block]) -> list[Block]:
    """The blocks outside forms and named regions, and those in regions that hold the page's article.

    A region is opened if it has more text of its own than all that is seen so far, or the only
    article of a page that shows none. One beside an article that is seen stays closed.
    """
    outside = [b for b in found if not b.regions]
    single = len({b.articles[0] for b in found if b.articles}) == 1
    opened: set[int] = set()
    while True:
        seen = [b for b in found if opened.issuperset(b.regions)]
        shown = {b.articles[-1] for b in seen if b.articles}
        closed: dict[tuple[int, ...], list[Block]] = {}
        for b in found:
            if not opened.issuperset(b.regions) and shown.issubset(b.articles):
                closed.setdefault(b.regions, []).append(b)
        best = max(closed.items(), key=lambda r: (single and any(b.articles for b in r[1]), _size(r[1])), default=None)
        if best is None:
            break
        lone = single and not shown and any(b.articles for b in best[1])
        if not lone and _size(best[1]) <= _size(seen):
            break
        opened.update(best[0])
    inside = [b for b in seen if b.articles]
    if not inside:
        return seen
    # An article found in a region doesn't replace a longer text outside of all regions.
    both = not any(b.articles for b in outside) and _size(outside) > _size(inside)
    return [b for b in seen if b.articles or (both and not b.regions)]


def blocks(html: str) -> tuple[Outline, list[tuple[int, str]]]:
    """Text blocks outside boilerplate regions with their nodes, in page order, and the nodes' outline.

    If the page marks its article, only blocks inside it are given.
    """
    found: list[Block] = []
    nodes: dict[tuple[int, str], int] = {}
    # Open elements: (tag, node, regions around it or None if it is hidden, articles around it)
    stack: list[tuple[str, int, tuple[int, ...] | None, tuple[int, ...]]] = [("", 0, (), ())]
    text: list[str] = []

    def flush() -> None:
        joined = " ".join(unescape("".join(text)).split())
        text.clear()
        if joined and stack[-1][2] is not None:
            found.append(Block(stack[-1][1], joined, stack[-1][2], stack[-1][3]))

    at, size = 0, len(html)
    while at < size:
        token = TOKEN.search(html, at)
        if token is None:
            text.append(html[at:])
            break
        if token.start() > at:
            text.append(html[at : token.start()])
        at = token.end()
        closing, tag, rest = token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in RAW:
            # What shows nothing of its own doesn't part the text around it.
            if not closing and not (tag in FOREIGN and rest.endswith("/")):
                end = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(html, at)
                at = end.end() if end else size
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            text.append(" ")
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    if stack[i][2] != stack[i - 1][2]:
                        flush()
                    del stack[i:]
                    break
                if stack[i][0] in SCOPES and tag not in SCOPES:
                    break
            continue
        ended = {"p"} if tag in BLOCKS_OVER_P else ENDS.get(tag, ())
        if ended:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ended:
                    del stack[i:]
                    break
                if stack[i][0] in SCOPES:
                    break
        if tag in VOID or (tag in FOREIGN and rest.endswith("/")):
            continue
        names = " ".join(" ".join(a or b or c for a, b, c in NAMES.findall(rest)).split()) if rest else ""
        regions, articles = stack[-1][2:]
        if tag in NOT_TEXT:
            regions = None
        elif regions is not None and (
            tag == "form" or (names and tag not in ("html", "body", "article", "main") and NOT_ARTICLE.search(names))
        ):
            regions = (*regions, at)
        if tag in ("article", "main"):
            articles = (*articles, at)
        if regions != stack[-1][2]:
            flush()
        node = stack[-1][1]
        if tag not in INLINE:
            node = nodes.setdefault((node, f"{tag}.{NUMBER.sub('', names)}" if names else tag), len(nodes) + 1)
        stack.append((tag, node, regions, articles))
    flush()
    content = _content(found)
    number, kept = outline(list(nodes), (b.node for b in content))
    return kept, [(number[b.node], b.text) for b in content]


def outline(nodes: list[tuple[int, str]], used: Iterable[int]) -> tuple[dict[int, int], Outline]:
    """The part of a tree that leads to the used nodes, in the order of their use, and its new numbers."""
    number, kept = {0: 0}, []
    for node in used:
        new = []
        while node not in number:
            new.append(node)
            node = nodes[node - 1][0]
        for node in reversed(new):
            parent, label = nodes[node - 1]
            kept.append((number[parent], label))
            number[node] = len(kept)
    return number, tuple(kept)


def in_order(items: list[tuple[int, int]]) -> list[int]:
    """Which of the items (place, weight) to keep so that places rise and the weights' sum is greatest."""
    # The best sums so far by the place they end at: both rise.
    places: list[int] = []
    sums: list[int] = []
    last: list[int] = []
    before: list[int | None] = []
    for i, (place, weight) in enumerate(items):
        at = end = bisect_left(places, place)
        before.append(last[at - 1] if at else None)
        total = weight + (sums[at - 1] if at else 0)
        while end < len(sums) and sums[end] <= total:
            end += 1
        places[at:end], sums[at:end], last[at:end] = [place], [total], [i]
    chosen = []
    at = last[-1] if last else None
    while at is not None:
        chosen.append(at)
        at = before[at]
    return chosen[::-1]


def align(page: Outline, reference: Outline) -> list[int | None]:
    """Simple tree matching: the most node pairs with equal labels that keep order and depth.

    Gives the reference's node for every node of the page, the root first, or None. Labels of
    siblings differ, so a node can only pair with the one that has the same labels above it.
    """
    numbers = {node: i for i, node in enumerate(reference, 1)}
    twins: list[int | None] = [0]
    children: list[list[int]] = [[] for _ in range(len(page) + 1)]
    for i, (parent, label) in enumerate(page, 1):
        twins.append(numbers.get((twins[parent], label)))
        if twins[i] is not None:
            children[parent].append(i)
    pairs = [1] * len(twins)
    kept = {0}
    for i in range(len(page), -1, -1):
        chosen = [children[i][k] for k in in_order([(twins[c], pairs[c]) for c in children[i]])]
        pairs[i] += sum(pairs[c] for c in chosen)
        kept.update(chosen)
    for i, (parent, _) in enumerate(page, 1):
        if i not in kept or twins[parent] is None:
            twins[i] = None
    return twins


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _packed(page: Outline) -> str:
    return "\x1e".join(f"{parent}\x1f{label}" for parent, label in page)


def _unpacked(packed: str) -> Outline:
    nodes = (node.split("\x1f") for node in packed.split("\x1e")) if packed else ()
    return tuple((int(parent), label) for parent, label in nodes)


@lru_cache(maxsize=512)
def wrapper_nodes(page: str, reference: str) -> list[int]:
    """For each node of a packed outline, the number of its node in the host's wrapper, or -1."""
    return [-1 if twin is None else twin for twin in align(_unpacked(page), _unpacked(reference))]


def host(url: str = "url"):
    """The host name in an address, without its port; an empty text where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def parsed(pages: DataFrame, key: str = "page_id", html: str = "html", url: str = "url") -> DataFrame:
    """One row per page with its blocks: their outline, and per block its node, digest and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outlines, nodes, digests, texts = [], [], [], []
            for value in batch.column("html"):
                tree, page = blocks(value.as_py() or "")
                outlines.append(_packed(tree))
                nodes.append([node for node, _ in page])
                digests.append([_digest(text) for _, text in page])
                texts.append([text for _, text in page])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"), batch.column("url"), batch.column("host"), pa.array(outlines, pa.string()),
                    pa.array(nodes, pa.list_(pa.int32())), pa.array(digests, pa.list_(pa.int64())),
                    pa.array(texts, pa.list_(pa.string())),
                ],
                ["key", "url", "host", "outline", "nodes", "digests", "texts"],
            )

    kind = pages.schema[key].dataType.simpleString()
    columns = "url string, host string, outline string, nodes array<int>, digests array<long>, texts array<string>"
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host(url).alias("host"), F.col(html).alias("html"))
    return rows.mapInArrow(run, f"key {kind}, {columns}")


def references(pages: DataFrame) -> DataFrame:
    """One outline per host: the one that most of its pages share."""
    shared = pages.groupBy("host", "outline").agg(F.count("*").alias("n"))
    return shared.groupBy("host").agg(
        F.min(F.struct(-F.col("n"), F.col("outline"))).alias("first"), F.sum("n").alias("host_pages")
    ).select("host", "host_pages", F.col("first.outline").alias("reference"))


def _marks(batch: pa.RecordBatch) -> Iterator[list[int]]:
    """For each page, one number per block that stands for its wrapper node and its text."""
    columns = [batch.column(n) for n in ("outline", "reference", "nodes", "digests")]
    for page, reference, nodes, digests in zip(*[c.to_pylist() for c in columns]):
        places = wrapper_nodes(page, reference or "")
        yield [places[node] ^ digest for node, digest in zip(nodes, digests)]


def template_texts(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Per host, the marks of the texts found at one node of at least half of its pages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(set(marks)) for marks in _marks(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(found, pa.list_(pa.int64()))], ["host", "marks"])

    of_site = wrappers.where(F.col("host_pages") >= LEAST_PAGES).select("host", "reference")
    rows = pages.select("host", "outline", "nodes", "digests").join(sized(of_site), "host")
    marks = rows.mapInArrow(run, "host string, marks array<long>").select("host", F.explode("marks").alias("mark"))
    counts = marks.groupBy("host", "mark").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES)
    constant = counts.join(sized(wrappers.select("host", "host_pages")), "host")
    return constant.where(2 * F.col("n") >= F.col("host_pages")).groupBy("host").agg(F.collect_list("mark").alias("template"))


def extract(pages: DataFrame, key: str = "page_id", html: str = "html", url: str = "url") -> DataFrame:
    """One row per page: ``key``, ``url`` and ``text``, its blocks parted by an empty line."""
    read = stored(parsed(pages, key, html, url), "page-blocks")
    wrappers = stored(references(read), "page-wrappers")
    template = stored(template_texts(read, wrappers), "page-templates")
    slots = stored(wrappers.select("host", "reference").join(template, "host"), "page-slots")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for marks, page, template in zip(_marks(batch), batch.column("texts"), batch.column("template")):
                page, known = page.as_py(), set(template.as_py() or ())
                texts.append("\n\n".join([t for t, mark in zip(page, marks) if mark not in known] or page))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("url"), pa.array(texts, pa.string())], ["key", "url", "text"]
            )

    kind = read.schema["key"].dataType.simpleString()
    return read.join(sized(slots), "host", "left").mapInArrow(run, f"key {kind}, url string, text string")
