"""Extract the main text of web pages.

A page is read as a flat list of text blocks. A decision tree decides which of them belong to the article, from each
block's word count and link density, those of its neighbours, and the kind of element it stands in. The tree is trained
on :data:`LABELLED_BLOCKS` and broadcast.

* A null or empty page has an empty text. Broken markup never fails: unclosed elements last to the end of what holds them,
  and a tag that the page's end cuts off is left out.
* Character references are decoded, white space in a block becomes one space, and blocks are joined by a line break.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Typical blocks of article pages and of pages without an article element, made up and judged by hand: words, link density; the same of the block before and after; place (2 in an article, 1 open
#: page, 0 in an element for something else); whether it is a heading; whether it belongs to the main text.
LABELLED_BLOCKS = """
1 1.0  0 0.0  1 1.0  0 0  0
2 1.0  1 1.0  1 1.0  0 0  0
1 1.0  2 1.0  9 0.0  0 0  0
9 0.0  1 1.0  8 0.0  0 0  0
30 0.0  4 0.5  6 0.0  0 0  0
60 0.1  25 0.0  12 0.2  0 0  0
5 0.0  40 0.0  0 0.0  0 1  0
14 0.2  70 0.0  0 0.0  0 0  0
120 0.0  45 0.0  80 0.0  0 0  0
3 0.0  90 0.0  3 0.0  0 0  0
8 0.0  12 0.0  60 0.0  2 1  1
60 0.0  8 0.0  45 0.0  2 0  1
1 0.0  60 0.0  50 0.0  2 0  1
2 0.0  1 0.0  0 0.0  2 0  1
45 0.05  1 0.0  3 0.0  2 0  1
90 0.3  45 0.0  10 0.0  2 0  1
12 0.0  90 0.1  0 0.0  2 0  1
200 0.0  3 0.0  7 0.5  2 0  1
1 0.0  0 0.0  0 0.0  2 1  1
6 1.0  70 0.0  40 0.0  2 0  1
3 1.0  2 0.0  2 1.0  2 0  1
2 1.0  0 0.0  2 1.0  1 0  0
3 1.0  2 1.0  2 1.0  1 0  0
2 0.0  3 1.0  2 1.0  1 0  0
4 0.5  2 1.0  3 0.0  1 0  0
3 0.0  4 0.5  0 0.0  1 0  0
5 0.0  3 1.0  4 1.0  1 1  0
25 0.9  6 1.0  9 0.8  1 0  0
15 0.7  40 0.0  3 1.0  1 0  0
7 0.0  2 1.0  55 0.0  1 1  1
55 0.0  7 0.0  48 0.0  1 0  1
48 0.1  55 0.0  4 0.0  1 0  1
4 0.0  48 0.0  70 0.0  1 1  1
70 0.0  4 0.0  26 0.05  1 0  1
26 0.05  70 0.0  3 1.0  1 0  1
22 0.0  0 0.0  0 0.0  1 0  1
140 0.2  3 1.0  2 1.0  1 0  1
30 1.0  30 1.0  12 0.0  1 0  0
28 1.0  60 0.0  30 1.0  1 0  0
31 0.95  28 1.0  45 0.0  1 0  0
60 0.8  40 0.0  50 0.9  1 0  0
45 1.0  0 0.0  2 0.0  1 0  0
2 0.0  60 0.0  45 0.0  1 0  1
2 0.0  48 0.1  3 0.0  1 0  1
3 0.0  2 0.0  52 0.0  1 0  1
4 0.0  55 0.0  38 0.1  1 0  1
1 0.0  35 0.0  70 0.0  1 0  1
2 0.0  0 0.0  2 1.0  1 0  0
2 0.0  4 0.0  0 0.0  1 0  0
"""

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea)\b.*?(?:</\1\b[^>]*>|\Z)|<[!?][^>]*(?:>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<(/?)([a-z][^\s/>]*+)([^>]*)(?:>|\Z)|</[^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
_SPACED = frozenset("br td th option img".split())
#: Elements that never hold the article, and those that may hold all of the page.
_OTHER = frozenset("nav footer aside menu dialog noscript template svg button select iframe object head".split())
_AROUND = frozenset(("form", "header"))
_HOLDERS = _OTHER | _AROUND | frozenset("div section article main ul ol dl table figure fieldset details body span p".split())
_NAMES = r"(?:^|[\s_-])(?:{})(?:$|[\s_-])"
_OTHER_NAMES = re.compile(_NAMES.format(
    "ads?|adv|advert\\w*|adsense|sponsor\\w*|promo\\w*|banner|nav\\w*|menu|breadcrumbs?|sidebar|footer|cookies?|consent|gdpr|notice"
    "|newsletter|subscribe|signup|login|social|share|sharing|related|recommend\\w*|comments?|disqus|repl(?:y|ies)|respond|popup"
    "|modal|toolbar|pagination|pager|navigation|complementary|contentinfo|search"
), re.I)
#: Names that tell of something else on the page, or of a state, rather than what the element is.
_STATES = re.compile(r"(?:has|no|with|without|is|hide|show)[-_]\S*|\S*[-_](?:open|closed|enabled|disabled|active|layout|on|off)", re.I)
_AROUND_NAMES = re.compile(_NAMES.format("header|masthead"), re.I)
_ATTRIBUTES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|(?:^|\s)(hidden)(?=[\s=/]|$)""", re.I)


def _place(tag: str, attributes: str, outer: int) -> int:
    """The kind of place inside an element: 2 in an article, 1 open page, 0 in something else, -1 there for good."""
    if outer == -1:
        return -1
    found = _ATTRIBUTES.finditer(attributes) if attributes and tag != "body" else ()
    names = [(" ".join(x for x in (m[2] or "").strip("\"'").split() if not _STATES.fullmatch(x)), m[3]) for m in found]
    if tag in _OTHER or any(hidden or _OTHER_NAMES.search(name) for name, hidden in names):
        return -1
    if tag in ("article", "main"):
        return 2
    if tag == "form" or outer < 2 and (tag in _AROUND or any(_AROUND_NAMES.search(name) for name, _ in names)):
        return 0
    return outer


def text_blocks(page: str) -> list[tuple[str, int, float, int, int]]:
    """Text, word count, link density, place and heading flag of each block of a page that has text."""
    blocks: list[tuple[str, int, float, int, int]] = []
    stack: list[tuple[str, int]] = [("", 1)]
    opened: Counter[str] = Counter()
    text: list[str] = []
    linked: list[str] = []
    at, in_link, heading = 0, False, 0

    def close() -> None:
        if text:
            own = " ".join(html.unescape("".join(text)).split())
            if own:
                count = own.count(" ") + 1
                links = len(html.unescape("".join(linked)).split())
                blocks.append((own, count, min(1.0, links / count), max(stack[-1][1], 0), heading))
            text.clear()
            linked.clear()

    def leave(tag: str) -> None:
        """Close the innermost open ``tag`` and all that it holds."""
        at = len(stack) - 1
        while stack[at][0] != tag:
            at -= 1
        if stack[at - 1][1] != stack[-1][1]:
            close()
        for name, _ in stack[at:]:
            opened[name] -= 1
        del stack[at:]

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at : token.start()])
            if in_link:
                linked.append(text[-1] + " ")
        at = token.end()
        tag = (token[3] or token[6] or "").lower()
        if not tag:
            continue
        ends = bool(token[2] or token[5])
        if tag == "a":
            in_link = not ends
        elif tag in _SPACED:
            text.append(" ")
        if tag in _BLOCKS or tag in _OTHER:
            close()
            heading = int(not ends and len(tag) == 2 and tag[0] == "h" and tag[1] in "123456")
        if not ends:
            if tag in _BLOCKS and opened["p"]:
                leave("p")
            if tag in _HOLDERS:
                place = _place(tag, token[4] or token[7] or "", stack[-1][1])
                if place != stack[-1][1]:
                    close()
                stack.append((tag, place))
                opened[tag] += 1
        elif opened[tag]:
            leave(tag)
    if at < len(page):
        text.append(page[at:])
    close()
    return blocks


def grow_tree(rows: np.ndarray, labels: np.ndarray, least: int = 2) -> tuple | bool:
    """A decision tree by Gini impurity: a decision, or (feature, threshold, tree up to it, tree above it)."""
    best, share = None, labels.mean()
    score = len(labels) * share * (1 - share)
    for k in range(rows.shape[1]):
        values = np.unique(rows[:, k])
        for cut in (values[:-1] + values[1:]) / 2:
            low = rows[:, k] <= cut
            left = sum(len(x) * x.mean() * (1 - x.mean()) for x in (labels[low], labels[~low]))
            if min(low.sum(), (~low).sum()) >= least and left < score - 1e-9:
                best, score = (k, cut, low), left
    if best is None:
        return bool(share >= 0.5)
    k, cut, low = best
    return k, float(cut), grow_tree(rows[low], labels[low], least), grow_tree(rows[~low], labels[~low], least)


def trained_tree(table: str = LABELLED_BLOCKS) -> tuple | bool:
    rows = np.array([line.split() for line in table.strip().splitlines()], float)
    return grow_tree(rows[:, :-1], rows[:, -1])


def main_text(page: str | None, tree: tuple | bool) -> str:
    """The blocks of ``page`` that ``tree`` takes for its article."""
    blocks = text_blocks(page) if page else []
    kept, around = [], [("", 0, 0.0, 0, 0), *blocks, ("", 0, 0.0, 0, 0)]
    for before, own, after in zip(around, around[1:], around[2:]):
        features, node = (own[1], own[2], before[1], before[2], after[1], after[2], own[3], own[4]), tree
        while isinstance(node, tuple):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node:
            kept.append(own[0])
    return "\n".join(kept)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without their markup, with ``text`` and ``n_chars``, its length in characters."""
    names = [x for x in pages.columns if x not in (html_col, "text", "n_chars")]
    tree = trained_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(k, 128) for batch in batches for k in range(0, batch.num_rows, 128)):
            texts = [main_text(page.as_py(), tree) for page in part[html_col]]
            yield pa.RecordBatch.from_arrays([*(part[x] for x in names), pa.array(texts, pa.string())], [*names, "text"])

    out = pages.select(*names, html_col).mapInArrow(extract, pages.select(*names).schema.add("text", "string"))
    return out.withColumn("n_chars", F.length("text").cast("long"))


def page_texts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html"))
