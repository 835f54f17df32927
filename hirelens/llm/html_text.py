"""Main text of web pages: flat text blocks, judged by a decision tree.

A page is cut into text blocks at its block elements. Each block is described by its own and its
neighbours' word count and link density and by the elements around it. A decision tree trained on
a small labelled table tells main text from menus, notices, adverts and the like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

#: Elements that begin and end a text block.
BLOCK = set("""address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section table tbody td tfoot th thead tr ul""".split())
#: Elements whose text is never part of a page's text.
SILENT = set("button head iframe noscript object option script select style svg template textarea title".split())
#: Elements that hold no main text, and words that begin a class, id or role of such parts ("sidebar-left", not "no-sidebar").
ASIDE = set("aside footer form nav".split())
ASIDE_NAMES = re.compile(r"""(?<!\S)(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|header|menu|
nav|navigation|navbar|newsletter|notice|popup|promo|related|replies|share|sidebar|social|sponsor\w*)(?![a-z])""".replace("\n", ""))
#: Elements around the main text; their names tell what else the page has.
WHOLE = set("article body html main".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: A tag or comment that the end of the page cuts off.
CUT_TAG = re.compile(r"<[/a-zA-Z!][^<>]*\Z")
FEATURES = ("words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after",
            "in_article", "in_aside")


class BlockParser(HTMLParser):
    """Collects the text blocks of a page as (text, words, words in links, in article, in aside)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, bool, bool]] = []
        self.text: list[str] = []
        self.linked: list[str] = []
        self.links = 0
        #: Open elements with what holds inside: in article, in aside, silent.
        self.open: list[tuple[str, bool, bool, bool]] = []

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            _, article, aside, _ = self.open[-1] if self.open else ("", False, False, False)
            self.blocks.append((" ".join(words), len(words), len("".join(self.linked).split()), article, aside))
        self.text, self.linked = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        if tag in VOID:
            self.handle_data(" ") if tag == "br" else None
            return
        if tag not in BLOCK and tag not in SILENT:
            return
        if tag in BLOCK:
            self.end_block()
            if self.open and self.open[-1][0] in ("p", "head"):  # both may be left open
                self.open.pop()
        _, article, aside, silent = self.open[-1] if self.open else ("", False, False, False)
        names = " ".join(v.lower() for k, v in attrs if v and k in ("class", "id", "role"))
        aside = aside or tag in ASIDE or tag == "header" and not article or tag not in WHOLE and bool(ASIDE_NAMES.search(names))
        self.open.append((tag, article or tag in ("article", "main"), aside, silent or tag in SILENT))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCK:
            self.end_block()
        if tag in BLOCK or tag in SILENT:
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] == tag:
                    del self.open[k:]
                    break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][3]):
            self.text.append(data)
            if self.links:
                self.linked.append(data)


def text_blocks(html: str) -> list[tuple[str, int, int, bool, bool]]:
    """The text blocks of a page in order."""
    parser = BlockParser()
    parser.feed(CUT_TAG.sub("", html))
    parser.close()
    parser.end_block()
    return parser.blocks


def block_features(blocks: list[tuple[str, int, int, bool, bool]]) -> list[tuple[float, ...]]:
    """One row of ``FEATURES`` per block; a missing neighbour counts as an empty one."""
    size = [(0.0, 0.0), *((float(b[1]), b[2] / b[1]) for b in blocks), (0.0, 0.0)]
    return [(*size[i + 1], *size[i], *size[i + 2], float(b[3]), float(b[4])) for i, b in enumerate(blocks)]


def labelled_pages() -> Iterator[str]:
    """Small made-up pages to train on, in which main text says "main" and all else says "other".

    On pages of plain blocks only the neighbours tell a linked line of the text from one of a menu.
    """
    says = lambda word, n: " ".join([word] * n)
    menu = "".join(f'<li><a href="/{i}">other</a></li>' for i in range(4))
    asides = [f"<nav><ul>{menu}</ul></nav>", f"<header><p>{says('other', 5)}</p></header>", f'<div class="ad">{says("other", 9)}</div>',
              f'<div id="comments"><p>{says("other", 30)}</p><p>{says("other", 2)}</p></div>', f"<aside>{says('other', 25)}</aside>",
              f'<div class="cookie-notice">{says("other", 14)}</div>', f"<form>{says('other', 3)}</form>", f"<ul>{menu}</ul>"]
    link = lambda word, n: f"<p><a href='/z'>{says(word, n)}</a></p>"
    linked = f"<p>main <a href='/x'>main main</a></p><ul><li><a href='/y'>main</a></li><li>main <a href='/y'>main</a></li></ul>{link('main', 4)}"
    for n in (1, 2, 5, 12, 40, 150):
        for k in range(1, 7):
            text = f"<p>{says('main', n + 25)}</p>"
            yield f"<body>{link('other', k) * 4}{text}{link('main', k)}{text}{text}{link('main', 7 - k)}{text}{link('other', k) * 3}</body>"
        for k, aside in enumerate(asides):
            body = f"<h1>{says('main', 1 + n % 7)}</h1><p>{says('main', n)}</p><p>{says('main', 3)} <a href='/x'>main</a></p><p>{says('main', 60)}</p>{linked}<p>{says('main', 1 + k % 4)}</p>"
            footer = f"<footer>{says('other', 1 + (7 * n + k) % 40)}</footer>"
            yield f"<body>{aside}<article>{body}</article>{footer}</body>"
            yield f"<body>{asides[k - 1]}<article>{body}{aside if k not in (1, 7) else ''}<p>{says('main', n)}</p></article>{footer}</body>"
            plain = f"<div><p>{says('main', n + 15)}</p><p>{says('main', 60)}</p></div>"
            yield f"<body>{aside}{plain}<div>{says('other', 1 + k % 4)}</div>{footer}</body>"


def train_tree(spark: SparkSession, depth: int = 6) -> tuple:
    """A decision tree over ``FEATURES`` as nested (feature, threshold, left, right); leaves are labels."""
    rows = []
    for page in labelled_pages():
        blocks = text_blocks(page)
        rows += [(float(b[0].startswith("main")), Vectors.dense(f)) for b, f in zip(blocks, block_features(blocks), strict=True)]
    model = DecisionTreeClassifier(maxDepth=depth, maxBins=64, seed=1).fit(spark.createDataFrame(rows, ["label", "features"]))

    def read(node) -> tuple | bool:
        if node.subtreeDepth() == 0:
            return node.prediction() == 1.0
        split = node.split()
        return split.featureIndex(), split.threshold(), read(node.leftChild()), read(node.rightChild())

    return read(model._call_java("rootNode"))


def main_text(html: str, tree: tuple | bool) -> str:
    """The blocks that the tree takes for main text, joined by line breaks."""
    blocks = text_blocks(html)
    kept = []
    for block, features in zip(blocks, block_features(blocks), strict=True):
        node = tree
        while isinstance(node, tuple):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block[0])
    return "\n".join(kept)


def extract_text(pages: DataFrame, tree: tuple | None = None) -> DataFrame:
    """Extract the main text of every row of (page_id, url, html).

    Returns page_id, url, text and n_chars. Null and empty pages, and pages without main text, get
    an empty text. Repeated rows are kept, other columns ignored. ``tree`` defaults to a newly
    trained one.
    """
    tree = tree or train_tree(pages.sparkSession)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            text = [main_text(html or "", tree) for html in rows["html"]]
            yield pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"], "text": text, "n_chars": [len(t) for t in text]})

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_text(spark.read.parquet(f"{data}/pages.parquet"))
