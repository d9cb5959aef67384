"""Main text of web pages, chosen by boosted trees over the nodes of each page.

A page becomes a tree of elements and text blocks.  Every node is described by
the density and links of its subtree, its tag and attribute words, its depth and
its siblings.  Gradient-boosted trees, trained on pages that mark their article,
score whether a node holds main text.  The labels are then decoded from the root
down: no text is kept inside a part that is dropped.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_PAGES = 400
TREES = 12
TREE_DEPTH = 4
PAGES_AT_ONCE = 256

UNSEEN = frozenset("script style template noscript title textarea iframe svg head select button".split())
RAW = frozenset("script style title textarea iframe noscript".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var wbr".split()
)
# A new element of the first kind ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ARTICLE_TAGS = frozenset(["article", "main"])
SIDE_TAGS = frozenset("nav aside footer form menu dialog".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb comment comments cookie footer menu modal nav navbar newsletter notice popup"
    " promo related share sidebar social sponsored subscribe widget".split()
)
TEXT_WORDS = frozenset("article body content entry main post story text".split())
TAG_GROUPS = [frozenset(x.split()) for x in ("p", "h1 h2 h3 h4 h5 h6", "ul ol li dl dt dd", "table tbody tr td th", "div section", "header", "#text")]

# Every part is read once: what isn't closed runs to the end of the page.  Quotes delimit a value only behind an equals sign.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"""
    r"""((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)""",
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Node:
    tag: str
    parent: int
    words: frozenset[str] = frozenset()
    parts: list[str] = field(default_factory=list)
    chars: int = 0
    linked: int = 0


def page_nodes(page: str, until: frozenset[str] = frozenset()) -> list[Node]:
    """Elements and text blocks in page order, parents first; scripts, styles and other unseen parts have no text.

    Reading ends at the first element with a tag in ``until`` that isn't in an unseen part.
    """
    nodes, open_nodes, names = [Node("#root", -1)], [0], ["#root"]
    links, at, block = 0, 0, None
    depths: defaultdict[str, list[int]] = defaultdict(list)

    def close(depth: int) -> None:
        for name in names[depth:]:
            depths[name].pop()
        del open_nodes[depth:], names[depth:]

    def add_text(text: str) -> None:
        nonlocal block
        if not text:
            return
        if block is None:
            block = len(nodes)
            nodes.append(Node("#text", open_nodes[-1]))
        nodes[block].parts.append(text)
        if links:
            nodes[block].linked += len(text)

    while found := _MARKUP.search(page, at):
        add_text(page[at : found.start()])
        at = found.end()
        end, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            continue
        if tag in INLINE:
            links = max(0, links + (-1 if end else 1)) if tag == "a" else links
            continue
        block = None
        if end:
            if depths[tag]:
                close(depths[tag][-1])
            continue
        if tag in RAW:
            ending = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = ending.end() if ending else len(page)
            continue
        if tag in VOID:
            continue
        ended = ENDS.get(tag, ())
        if depths["p"]:
            close(depths["p"][0])
        elif names[-1] in ended:
            close(len(names) - 1)
            if names[-1] in ended:
                close(len(names) - 1)
        words = frozenset(w for value in _NAMES.findall(attributes) for w in _WORD.findall(value.lower()))
        nodes.append(Node(tag, open_nodes[-1], words))
        if tag in until and not any(depths[name] for name in UNSEEN):
            return nodes
        depths[tag].append(len(names))
        open_nodes.append(len(nodes) - 1)
        names.append(tag)
        links = 0
    add_text(page[at:])
    for node in nodes:
        hidden = node.parent >= 0 and (nodes[node.parent].tag in UNSEEN)
        if hidden:
            node.tag = "head"
        if node.parts:
            text = "" if hidden else " ".join(html.unescape("".join(node.parts)).split())
            node.parts, node.chars = [text], len(text)
    return nodes


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row per node: subtree density, links, attribute words, tag, depth and sibling statistics.

    Article tags are left out: the labels follow from them, and pages without such a tag have main text too.
    """
    n = len(nodes)
    parent = np.array([x.parent for x in nodes])
    own = np.zeros((n, 4))  # characters, linked characters, nodes, text blocks
    inside, rank, children = np.zeros((n, 4)), np.zeros(n), np.zeros(n)
    for i, node in enumerate(nodes):
        own[i] = node.chars, min(node.linked, node.chars), 1, node.chars > 0
        if i:
            inside[i] = inside[node.parent]
            inside[i, 0] += 1
            rank[i] = children[node.parent]
            children[node.parent] += 1
        inside[i, 1:] += node.tag in SIDE_TAGS, bool(node.words & SIDE_WORDS), bool(node.words & TEXT_WORDS)
    before = np.cumsum(own[:, 0]) - own[:, 0]
    below = own.copy()
    for i in range(n - 1, 0, -1):
        below[parent[i]] += below[i]
    chars, linked, count, blocks = below.T
    total = max(chars[0], 1)
    up = np.maximum(parent, 0)
    groups = [[node.tag in group for node in nodes] for group in TAG_GROUPS]
    return np.column_stack(
        [
            np.log1p(chars), chars / count, chars / np.maximum(blocks, 1), linked / np.maximum(chars, 1), chars / total,
            before / total, chars / np.maximum(chars[up], 1), inside, rank, children[up], children, *groups,
        ]
    ).astype(np.float64)


def marks_article(page: str) -> bool:
    """Whether ``article_labels`` has labels for a page; reads no further than its first article tag."""
    return page_nodes(page, ARTICLE_TAGS)[-1].tag in ARTICLE_TAGS


def article_labels(nodes: list[Node]) -> np.ndarray | None:
    """Whether each node holds main text, for pages that mark their article; None for others."""
    if not any(node.tag in ARTICLE_TAGS for node in nodes):
        return None
    inside, holds = np.zeros(len(nodes), bool), np.zeros(len(nodes), bool)
    for i, node in enumerate(nodes[1:], 1):
        side = node.tag in SIDE_TAGS or node.words & SIDE_WORDS
        inside[i] = not side and (inside[node.parent] or node.tag in ARTICLE_TAGS)
        holds[i] = inside[i] and node.chars > 0
    for i in range(len(nodes) - 1, 0, -1):
        holds[nodes[i].parent] |= holds[i]
    return holds


@dataclass
class Forest:
    """Boosted regression trees as arrays: feature (-1 at a leaf), threshold, left and right child, and value."""

    trees: list[np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(len(features))
        for tree in self.trees:
            at = np.zeros(len(features), np.int64)
            for _ in range(TREE_DEPTH):
                feature = tree[at, 0].astype(np.int64)
                left = features[np.arange(len(features)), feature] <= tree[at, 1]
                at = np.where(feature < 0, at, np.where(left, tree[at, 2], tree[at, 3]).astype(np.int64))
            total += tree[at, 4]
        return 2 * total


def _tree_rows(node, weight: float) -> list[tuple[float, ...]]:
    rows: list[tuple[float, ...]] = []

    def add(x) -> int:
        at = len(rows)
        rows.append((-1, 0, 0, 0, weight * x.prediction()))
        if x.subtreeDepth():
            split = x.split()
            rows[at] = (split.featureIndex(), split.threshold(), add(x.leftChild()), add(x.rightChild()), 0)
        return at

    add(node)
    return rows


def trained(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> Forest:
    """Trees fitted to the nodes of about SAMPLE_PAGES pages that mark their article, chosen by a hash of the address.

    Without such pages there are no trees, and all text outside menus, forms and
    the like counts as main text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(marks_article(page.as_py()) for page in batch.column(0))]})

    # Only pages that name such a tag somewhere need to be read.
    named = pages.where(F.col(html_col).rlike("(?i)<(article|main)")).select(html_col)
    marked = named.mapInArrow(count, "n long").agg(F.sum("n")).first()[0] or 0
    share = min(1.0, SAMPLE_PAGES / max(1, marked))
    few = pages.where(F.pmod(F.xxhash64(url_col), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).select(html_col)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.column(0):
                nodes = page_nodes(page.as_py() or "")
                if (labels := article_labels(nodes)) is not None:
                    yield pa.RecordBatch.from_pydict({"label": labels.astype(float), "x": list(node_features(nodes))})

    sample = few.mapInArrow(rows, "label double, x array<double>").select("label", array_to_vector("x").alias("features"))
    sample = sample.persist()
    try:
        if sample.select("label").distinct().count() < 2:
            return Forest([])
        model = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=7).fit(sample)
    finally:
        sample.unpersist()
    return Forest(
        [
            np.array(_tree_rows(tree._java_obj.rootNode(), weight))
            for tree, weight in zip(model.trees, model.treeWeights, strict=True)
        ]
    )


def kept_text(nodes: list[Node], scores: np.ndarray) -> str:
    """Text blocks of the best labelling in which everything below a dropped node is dropped."""
    drop, keep = -scores, scores.copy()
    for i in range(len(nodes) - 1, 0, -1):
        drop[nodes[i].parent] += drop[i]
        keep[nodes[i].parent] += max(drop[i], keep[i])
    kept = np.ones(len(nodes), bool)
    for i, node in enumerate(nodes[1:], 1):
        kept[i] = kept[node.parent] and keep[i] > drop[i]
    return " ".join(node.parts[0] for node, good in zip(nodes, kept, strict=True) if good and node.chars)


def main_text(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page, in place of the markup.

    Blocks follow in page order with one space between them.  Null, empty and
    text-free pages give an empty string.  Other columns stay as they are.
    """
    forest = trained(pages, html_col, url_col)

    @F.pandas_udf("string")
    def extract(pages):
        out = []
        for low in range(0, len(pages), PAGES_AT_ONCE):
            trees = [page_nodes(page or "") for page in pages.iloc[low : low + PAGES_AT_ONCE]]
            features = np.concatenate([node_features(nodes) for nodes in trees])
            # Columns 8 and 9: side elements and side words at or above the node.
            scores = forest.scores(features) if forest.trees else np.where(features[:, 8:10].any(1), -1.0, 1.0)
            borders = np.cumsum([len(nodes) for nodes in trees])[:-1]
            out += [kept_text(nodes, score) for nodes, score in zip(trees, np.split(scores, borders), strict=True)]
        return type(pages)(out, dtype=object)

    kept = [name for name in pages.columns if name not in (html_col, "text")]
    return pages.select(*kept, extract(F.col(html_col)).alias("text"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
