"""Main text of web pages, by classifying flat text blocks.

A page is cut into blocks of text at its block-level tags. Each block is described by its number of
words and its link density (share of words inside links), those of its neighbours, and whether the
innermost telling element around it marks an article or page furniture. A decision tree, trained on
a small labelled table, tells which blocks are main text. On pages without telling elements it goes by
words and link densities alone.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from jsonflow.llm.common import map_batches
from jsonflow.llm.labelled_pages import PAGES
from jsonflow.sources.tables import read_table

#: Elements whose content is no text of the page.
HIDDEN = frozenset("script style noscript template title textarea select button iframe object svg math canvas audio video".split())
#: Those that run to the end of the page if they aren't closed; others then hide nothing.
RAW = frozenset("script style textarea title".split())
#: Those that a slash in the start tag closes.
FOREIGN = frozenset("svg math".split())
END_TAGS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|\Z)", re.IGNORECASE) for tag in HIDDEN}
PIECE = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|([^<]+|<)", re.DOTALL)
#: Elements that don't end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that may hold blocks; only these are tracked.
CONTAINERS = frozenset("article aside body center details dialog div dl fieldset footer form header html main menu nav ol section table td ul".split())
FURNITURE_TAGS = frozenset("aside dialog footer form header menu nav".split())
#: Whole class names, ids and roles that mark furniture, with "-" for "_".
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice"
    " pagination pager popup promo promoted recommended related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
    " ad-banner ad-container ad-slot ad-wrapper adsbygoogle comment-form comment-list comment-respond comments-area comments-section cookie-banner cookie-bar cookie-consent cookie-notice disqus-thread"
    " footer-menu footer-nav footer-widgets header-menu header-nav left-sidebar login-form main-menu main-nav main-navigation menu-item modal-dialog nav-bar nav-links nav-menu navbar-nav newsletter-form"
    " newsletter-signup page-footer post-navigation primary-menu primary-nav promo-box related-articles related-content related-links related-posts related-stories right-sidebar share-bar share-buttons"
    " share-links sidebar-left sidebar-right site-footer site-header site-nav site-navigation skip-link social-icons social-links social-media social-share sponsored-content top-bar widget-area".split()
)
#: An attribute's name and, if it has one, its value.
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
NAMING = ("class", "id", "role")
INVISIBLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    place: int  # 1 inside an article, -1 inside page furniture, else 0
    keep: bool  # inside an element with the attribute that labels training pages


def attributes_of(text: str) -> dict[str, str]:
    """The attributes in a start tag by lower-case name; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), value.strip("\"'"))
    return found


def place_of(tag: str, attributes: dict[str, str], around: int, in_article: bool) -> int:
    """Whether an element marks an article (1) or furniture (-1), else what is around it. Names don't
    make furniture of a whole page or of an article that is in no other."""
    if "hidden" in attributes or INVISIBLE.search(attributes.get("style", "")):
        return -1
    named = not (tag in ("html", "body", "main") or (tag == "article" and not in_article))
    names = {n for key in NAMING if key in attributes for n in attributes[key].lower().replace("_", "-").split()} if named else set()
    if names & FURNITURE_NAMES or (tag in FURNITURE_TAGS and not (tag == "header" and around == 1)):
        return -1
    return 1 if tag in ("article", "main") else around


def pieces_of(page: str) -> Iterator[re.Match]:
    """The tags, comments and texts of a page in order, without hidden elements."""
    at, unclosed = 0, set()
    while piece := PIECE.match(page, at):
        at, tag = piece.end(), (piece[2] or "").lower()
        if tag in HIDDEN and not piece[1] and tag not in unclosed:
            if tag in FOREIGN and piece[3].endswith("/"):
                continue
            if end := END_TAGS[tag].search(page, at):
                at = end.end()
                continue
            if tag in RAW:
                return
            unclosed.add(tag)
        yield piece


def blocks_of(page: str | None) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space made single."""
    blocks: list[Block] = []
    open_: list[tuple[str, int, bool]] = [("", 0, False)]
    text, linked, in_link = [], [], False

    def close() -> None:
        nonlocal text, linked
        words = html.unescape("".join(text)).split()
        if words:
            links = len("".join(linked).split())
            blocks.append(Block(" ".join(words), len(words), min(1.0, links / len(words)), *open_[-1][1:]))
        text, linked = [], []

    for piece in pieces_of(page or ""):
        if piece[4]:
            text.append(piece[4])
            if in_link:
                linked.append(piece[4])
        elif piece[2]:
            tag, closing = piece[2].lower(), bool(piece[1])
            if tag == "a":
                in_link = not closing
                linked.append(" ")
            if tag == "br":
                text.append(" ")
            if tag in INLINE:
                continue
            close()
            if tag in CONTAINERS:
                if not closing:
                    attributes = attributes_of(piece[3])
                    place = place_of(tag, attributes, open_[-1][1], any(o[0] == "article" for o in open_))
                    open_.append((tag, place, open_[-1][2] or "keep" in attributes))
                elif any(tag == o[0] for o in open_):
                    while open_.pop()[0] != tag:
                        pass
    close()
    return blocks


def features(blocks: list[Block]) -> Iterator[list[float]]:
    """Of each block: words, link density and place, its neighbours' words and link densities."""
    none = Block("", 0, 0.0, 0, False)
    for before, block, after in zip([none, *blocks], blocks, [*blocks[1:], none]):
        yield [block.words, block.link_density, block.place, before.words, before.link_density, after.words, after.link_density]


def train_tree(spark: SparkSession, pages: tuple[str, ...] = PAGES, depth: int = 5) -> tuple | bool:
    """A decision tree over :func:`features`, as nested (feature, threshold, tree up to it, tree above
    it), with True in leaves of main text."""
    rows = [(float(block.keep), Vectors.dense(f)) for blocks in map(blocks_of, pages) for block, f in zip(blocks, features(blocks))]
    model = DecisionTreeClassifier(maxDepth=depth, minInstancesPerNode=2, seed=1).fit(spark.createDataFrame(rows, ["label", "features"]))

    def read(node) -> tuple | bool:
        if node.getClass().getSimpleName() == "LeafNode":
            return node.prediction() == 1.0
        return node.split().featureIndex(), node.split().threshold(), read(node.leftChild()), read(node.rightChild())

    return read(model._java_obj.rootNode())


def is_main(tree: tuple | bool, values: list[float]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if values[feature] <= threshold else high
    return tree


def extract_main_text(pages: DataFrame, tree: tuple | bool) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` (blocks in page order, joined by a space) and ``n_chars``.

    Null and empty pages, and pages without main text, give an empty text. Repeats are extracted
    each; columns other than ``page_id``, ``url`` and ``html`` are left out.
    """

    def extract(batch: pa.RecordBatch) -> dict:
        texts = []
        for page in batch.column("html").to_pylist():
            blocks = blocks_of(page)
            texts.append(" ".join(b.text for b, f in zip(blocks, features(blocks)) if is_main(tree, f)))
        return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts, "n_chars": [len(t) for t in texts]}

    return map_batches(pages.select("page_id", "url", "html"), extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page, without menus, adverts and other page furniture."""
    return extract_main_text(read_table(spark, tables_dir, "pages"), train_tree(spark))
