"""Extract the main text of web pages with a tree-structured graphical model.

The block elements of a page (paragraphs, headings, lists, divisions) are the nodes of a tree. Each
node is content or not. Its tag and its parent's, the words of its class, id and role, and the shape of its own text
speak for or against it; one potential couples it with its parent. Messages passed up and down the tree
give the exact chance of every node. The weights are learned by gradient ascent on the likelihood
of labelled pages: pages of the corpus whose own markup names their parts, and layouts made here.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.common import table
from sensorwatch.llm.words import slices

BLOCKS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split())
# Elements whose inside is no text of the page.
SILENT = frozenset("head script style template noscript title textarea select option button svg math canvas object "
                   "iframe audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new element of the left kind ends an open one of the same group, up to the container on the right.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


class PageTree(HTMLParser):
    """Blocks of text of a page and the tree of block elements that hold them.

    ``parents``, ``tags`` and ``names`` describe the nodes, each parent before its children; ``blocks``
    lists (node, text) in page order. Missing end tags are supplied where the next element or the
    end of the parent shows them.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.names, self.main = [0], ["html"], [()], [None]
        self.blocks: list[tuple[int, str]] = []
        self.length, self.linked, self.last = [0], [0], [""]
        self._open: list[tuple[str, int, bool, bool]] = [("html", 0, False, False)]   # tag, node, silent, link
        self._count = Counter(html=1)
        self._run: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._run).split())
        self._run.clear()
        if text:
            node = self._open[-1][1]
            self.blocks.append((node, text))
            self.length[node] += len(text)
            self.last[node] = text[-1]

    def _close_to(self, position: int) -> None:
        if any(entry[0] in BLOCKS for entry in self._open[position:]):
            self._end_block()
        for entry in self._open[position:]:
            self._count[entry[0]] -= 1
        del self._open[position:]

    def _close_nearest(self, tags, until) -> None:
        for position in range(len(self._open) - 1, 0, -1):
            tag = self._open[position][0]
            if tag in tags:
                return self._close_to(position)
            if tag in until:
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            if self._count["p"]:
                self._close_nearest({"p"}, BLOCKS)
            if tag in SIBLINGS:
                self._close_nearest(*SIBLINGS[tag])
            self._end_block()
        elif tag == "br":
            self._run.append(" ")
        elif tag == "a" and self._count["a"]:
            self._close_nearest({"a"}, BLOCKS)
        if tag in VOID or tag in ("html", "body"):      # the root stands for both
            return
        _, node, silent, link = self._open[-1]
        if tag in BLOCKS:
            values = dict(attrs)
            self.parents.append(node)
            node = len(self.tags)
            self.tags.append(tag)
            self.names.append(_words(" ".join(values.get(key) or "" for key in ("class", "id", "role"))))
            self.main.append(values.get("data-main"))
            self.length.append(0)
            self.linked.append(0)
            self.last.append("")
        self._open.append((tag, node, silent or tag in SILENT, link or tag == "a"))
        self._count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._count[tag] and tag != "html":
            self._close_nearest({tag}, () if tag in BLOCKS or tag in SILENT else BLOCKS)

    def handle_data(self, data: str) -> None:
        _, node, silent, link = self._open[-1]
        if not silent:
            self._run.append(data)
            if link:
                self.linked[node] += len(data.strip())

    def features(self) -> list[tuple[str, ...]]:
        """What speaks for or against each node."""
        return [_features(tag, self.tags[parent], names, min(length, 400).bit_length(), 2 * linked > length, last in ".!?…。\"”»")
                for tag, parent, names, length, linked, last in zip(
                    self.tags, self.parents, self.names, self.length, self.linked, self.last)]


@lru_cache(maxsize=4096)
def _words(value: str) -> tuple[str, ...]:
    """Lower-case words of a class, id or role, without a plural s."""
    parts = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value[:500]).lower())
    return tuple(sorted({part.rstrip("s") or part for part in parts}))


@lru_cache(maxsize=65536)
def _features(tag: str, parent: str, names: tuple[str, ...], size: int, links: bool, sentence: bool) -> tuple[str, ...]:
    own = (f"size {size}", f"links {links}", f"sentence {bool(size) and sentence}") if size else ("no text",)
    return ("any", f"tag {tag}", f"tag {tag} in {parent}", *(f"name {name}" for name in names), *own)


@dataclass
class TreeModel:
    """Weights of the features and the 2 x 2 potential of (parent is content, child is content)."""

    weights: dict[str, float]
    pair: np.ndarray


def _levels(parents: np.ndarray, roots: np.ndarray) -> list[np.ndarray]:
    """Nodes by depth, roots first. Parents come before their children."""
    depth = np.zeros(len(parents), np.int64)
    for node, parent in enumerate(parents.tolist()):
        if not roots[node]:
            depth[node] = depth[parent] + 1
    order = np.argsort(depth, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)


def sum_product(parents: np.ndarray, levels: list[np.ndarray], scores: np.ndarray, pair: np.ndarray):
    """Exact log-odds of every node being content, by messages up and then down the trees.

    Also returns what each node hears from below (itself included) and its parent's log-odds
    without it, from which the chances of parent and child together follow.
    """
    below, message = scores.copy(), np.zeros(len(scores))
    for nodes in reversed(levels[1:]):
        s = below[nodes]
        message[nodes] = np.logaddexp(s + pair[1, 1], pair[1, 0]) - np.logaddexp(s + pair[0, 1], pair[0, 0])
        np.add.at(below, parents[nodes], message[nodes])
    odds, above = below.copy(), np.zeros(len(scores))
    for nodes in levels[1:]:
        above[nodes] = r = odds[parents[nodes]] - message[nodes]
        odds[nodes] += np.logaddexp(r + pair[1, 1], pair[0, 1]) - np.logaddexp(r + pair[1, 0], pair[0, 0])
    return odds, below, above


def _joined(trees: list[PageTree]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Parents and levels of several trees side by side."""
    starts = np.cumsum([0] + [len(tree.tags) for tree in trees])
    parents = np.concatenate([np.asarray(tree.parents) + start for tree, start in zip(trees, starts)])
    roots = np.zeros(len(parents), bool)
    roots[starts[:-1]] = True
    return parents, _levels(parents, roots)


def content_odds(trees: list[PageTree], model: TreeModel) -> list[np.ndarray]:
    """Log-odds of being content for each node of each tree."""
    parents, levels = _joined(trees)
    score = lru_cache(maxsize=None)(lambda features: sum(model.weights.get(f, 0.0) for f in features))
    scores = np.array([score(features) for tree in trees for features in tree.features()])
    odds = sum_product(parents, levels, scores, model.pair)[0]
    return np.split(odds, np.cumsum([len(tree.tags) for tree in trees])[:-1])


def main_text(tree: PageTree, odds: np.ndarray) -> str:
    return "\n\n".join(text for node, text in tree.blocks if odds[node] >= 0)


# Labelled pages ---------------------------------------------------------------------------------

MAIN_NAMES = "article main content post entry story body text page prose news blog".split()
OTHER_NAMES = (
    "nav navigation menu navbar header masthead topbar footer copyright sidebar aside widget related recommended comment "
    "discussion respond reply disqus cookie consent gdpr notice alert banner ad ads advert advertisement sponsor sponsored promo "
    "newsletter subscribe signup share social breadcrumb pagination login search form popup modal toolbar tag legal").split()
NOT_MAIN_TAGS = {"nav", "aside", "footer", "header", "form"}


def made_pages(count: int = 400, seed: int = 1) -> Iterator[str]:
    """Small pages in many layouts; ``data-main`` tells where the main text begins and ends."""
    rng = random.Random(seed)

    def words(low: int, high: int, end: str = "") -> str:
        return " ".join(["word"] * rng.randint(low, high)) + end

    def other() -> str:
        name = rng.choice(OTHER_NAMES)
        tag = rng.choice(["div", "div", "section", "ul", "aside", "nav", "header", "footer", "form"])
        shapes = [lambda: "".join(f"<li><a href='/'>{words(1, 2)}</a></li>" for _ in range(rng.randint(2, 6))),
                  lambda: words(2, 30, "."), lambda: f"<p>{words(3, 60, '.')}</p>" * rng.randint(1, 4)]
        if name in ("comment", "discussion", "related"):      # these often hold articles of their own
            shapes = [lambda: f"<h3>{words(1, 4)}</h3>" + f"<article><p>{words(3, 60, '.')}</p></article>" * rng.randint(1, 4)]
        inside = rng.choice(shapes)()
        label = f" class='{name}'" if tag in ("div", "section", "ul") or rng.random() < 0.5 else ""
        return f"<{tag}{label} data-main='no'>{inside}</{tag}>"

    def body() -> str:
        parts = [f"<h1>{words(2, 12)}</h1>"]
        for _ in range(rng.randint(1, 9)):
            parts.append(rng.choice([
                lambda: f"<p>{words(1, 90, '.')}</p>", lambda: f"<p>{words(1, 90, '.')}</p>", lambda: "<h{0}>{1}</h{0}>".format(rng.randint(2, 4), words(1, 7)),
                lambda: f"<ul><li>{words(2, 20)}</li><li>{words(2, 20, '.')}</li></ul>",
                lambda: f"<blockquote>{words(5, 40, '.')}</blockquote>", lambda: f"<div><p>{words(4, 90, '.')}</p></div>",
                lambda: f"<table><tr><td>{words(1, 3)}</td><td>{words(1, 3)}</td></tr></table>"])())
            if rng.random() < 0.1:
                parts.append(other())
        return "".join(parts)

    for _ in range(count):
        tag = rng.choice(["div", "div", "article", "article", "main", "section"])
        label = f" class='{rng.choice(MAIN_NAMES)}'" if tag in ("div", "section") else ""
        main = f"<{tag}{label} data-main='yes'>{body()}</{tag}>"
        if rng.random() < 0.3:
            main = f"<div class='{rng.choice(['wrapper', 'container', 'row', 'site'])}'>{other()}{main}{other()}</div>"
        yield "<body>" + "".join(other() for _ in range(rng.randint(0, 3))) + main + "".join(
            other() for _ in range(rng.randint(0, 3))) + "</body>"


def labels(tree: PageTree) -> np.ndarray | None:
    """Which nodes are main text, as the markup itself says; None if it names no main part."""
    marked = np.zeros(len(tree.tags), bool)
    shut = np.zeros(len(tree.tags), bool)       # inside a part that is never main text
    for node in range(1, len(tree.tags)):
        parent, tag, main = tree.parents[node], tree.tags[node], tree.main[node]
        shut[node] = shut[parent] or main == "no" or (main is None and (
            tag in NOT_MAIN_TAGS or not set(OTHER_NAMES).isdisjoint(tree.names[node])))
        marked[node] = not shut[node] and (marked[parent] or main == "yes" or tag in ("article", "main"))
    return marked if marked.any() else None


def fit_tree_model(pages: Iterable[str], steps: int = 600, rate: float = 0.1, ridge: float = 1e-4) -> TreeModel:
    """Learn the weights from labelled pages by gradient ascent on their likelihood."""
    known = [(tree, marked) for tree in map(PageTree, pages) if (marked := labels(tree)) is not None]
    trees = [tree for tree, _ in known]
    parents, levels = _joined(trees)
    truth = np.concatenate([marked for _, marked in known]).astype(float)
    vocabulary: dict[str, int] = {}
    node, feature = [], []
    for i, features in enumerate(f for tree in trees for f in tree.features()):
        for name in features:
            node.append(i)
            feature.append(vocabulary.setdefault(name, len(vocabulary)))
    node, feature = np.array(node), np.array(feature)
    child = np.concatenate(levels[1:])
    up, own = truth[parents[child]], truth[child]
    seen = np.array([[np.sum((1 - up) * (1 - own)), np.sum((1 - up) * own)], [np.sum(up * (1 - own)), np.sum(up * own)]])

    theta = np.zeros(len(vocabulary) + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, pair = theta[:-4], theta[-4:].reshape(2, 2)
        scores = np.bincount(node, weights[feature], len(truth))
        odds, below, above = sum_product(parents, levels, scores, pair)
        miss = truth - 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        b, a = below[child], above[child]
        joint = np.stack([np.full(len(child), pair[0, 0]), b + pair[0, 1], a + pair[1, 0], a + b + pair[1, 1]])
        joint = np.exp(joint - np.logaddexp.reduce(joint))
        slope = np.concatenate([np.bincount(feature, miss[node], len(vocabulary)), seen.ravel() - joint.sum(axis=1)])
        slope = slope / len(trees) - ridge * theta
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        theta += rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return TreeModel(dict(zip(vocabulary, theta.tolist())), theta[-4:].reshape(2, 2))


def train_on_pages(pages: DataFrame, sample: int = 200, longest: int = 100_000) -> TreeModel:
    """Fit on the made layouts and on at most ``sample`` pages of the table, the same on every run.

    Only pages of up to ``longest`` characters whose markup names a main part are taken for learning.
    """
    named = pages.where((F.length("html") <= longest) & F.col("html").rlike("(?i)<(article|main)[ >]")).select(
        "html", F.xxhash64("html").alias("key"))
    last = named.select("key").distinct().orderBy("key").limit(sample).agg(F.max("key")).first()[0]
    picked = named.where(F.col("key") <= F.lit(last)).dropDuplicates(["key"]).orderBy("key").collect()
    return fit_tree_model([*made_pages(), *(row["html"] for row in picked)])


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every page.

    White space inside a block becomes one space; blocks are joined by an empty line. A null or
    empty page, or one without main text, has an empty text. Repeated rows all appear; other columns
    are left out. Every page is read whole.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            trees = [PageTree(html or "") for html in part.column("html").to_pylist()]
            texts = [main_text(tree, odds) for tree, odds in zip(trees, content_odds(trees, model))]
            yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                   pa.array([len(text) for text in texts], pa.int64())], schema=schema)

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return columns.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the pages table."""
    pages = table(spark, tables_dir, "pages")
    return extract_main_text(pages, train_on_pages(pages))
