"""Main text of web pages by tag-path ratios.

A page is read as a list of text blocks, each in its innermost block-level element.
Blocks inside elements that never hold the article (menus, footers, forms, scripts,
elements with a class or id such as ``advert`` or ``comment-list``) are left out. For
every tag path from the root to a block, text length and punctuation per block are
aggregated; both ratios are smoothed over neighbouring blocks and fused into one score.
A container (the element around a block's own) scores the geometric mean of its blocks'
path scores and its own ratios, which tells it from others with equal tags, and is
content when that reaches a share of the best container's, however long either is. If a container
stands in an ``article`` element, the whole article is content. All blocks under a
content container are kept, and those directly in the elements around it, so headings,
leads and short paragraphs of an article stay.

Edge cases: a null, empty or text-free page gives an empty text. Unclosed and
crossed tags close with the element around them; work grows with the page, however
deep it is nested. Repeated pages give equal texts. Input columns named ``text`` or
``n_chars`` are replaced.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logsignal.session import ship_package

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = frozenset(
    "aside audio button canvas dialog footer form head header iframe math menu nav noscript object script select style "
    "svg template textarea title video".split())
# Words of a class or id that name such an element.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies copyright disqus "
    "footer header masthead menu nav navbar navigation newsletter notice popup promo related replies share sharing sidebar "
    "social sponsored subscribe widget".split())
# With one of these, a name tells a state of the element around everything: "has-sidebar", "comments-open".
STATES = frozenset("closed disabled enabled has hidden is no not off on open show with without".split())
# With one of these, a header is the article's own.
OWN_HEADERS = frozenset("article body content entry page post section story".split())
SKIPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
# Opening one of these ends an open element of the second kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
PUNCTUATION = re.compile(r"[.,;:!?。，；：！？、]")
ROOTS = ("article", "main")


def never_content(name: str) -> bool:
    """Whether a class or id names an element that never holds the article."""
    words = frozenset(re.split("[-_]+", name))
    found = words & SKIPPED_NAMES
    return name in SKIPPED_NAMES or bool(found) and not words & STATES and not (found == {"header"} and words & OWN_HEADERS)


class BlockReader(HTMLParser):
    """Collects ``(element, text)`` of every block that may be content.

    Block-level elements are numbered as they open; 0 is the page. ``parents`` has each one's
    parent, ``paths`` a number for its tag path, ``roots`` the outermost article or main element
    around it (itself included, else 0) and ``articles`` the outermost article.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, whether text in it is skipped, element
        self.open_blocks: list[int] = []  # places of block-level elements in self.open
        self.open_tags: Counter[str] = Counter()
        self.parents, self.paths, self.roots, self.articles = [0], [0], [0], [0]
        self.known_paths: dict[tuple[int, str], int] = {}
        self.blocks: list[tuple[int, str]] = []
        self.parts: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1][2] if self.open else 0, text))
        self.parts = []

    def leave(self, index: int) -> None:
        """Close the open element at ``index`` and all inside it."""
        if self.open_blocks and self.open_blocks[-1] >= index:
            self.end_block()
            while self.open_blocks and self.open_blocks[-1] >= index:
                self.open_blocks.pop()
        self.open_tags.subtract(tag for tag, _, _ in self.open[index:])
        del self.open[index:]

    def new_element(self, tag: str) -> int:
        parent, number = (self.open[-1][2] if self.open else 0), len(self.parents)
        self.parents.append(parent)
        self.paths.append(self.known_paths.setdefault((self.paths[parent], tag), len(self.known_paths) + 1))
        self.roots.append(self.roots[parent] or (number if tag in ROOTS else 0))
        self.articles.append(self.articles[parent] or (number if tag == "article" else 0))
        return number

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            if tag == "hr":
                self.end_block()
            elif tag != "wbr":
                self.parts.append(" ")
            return
        if tag not in INLINE:
            around = self.open_blocks[-1] if self.open_blocks else None
            if around is not None and self.open[around][0] in CLOSES.get(tag, set()) | {"p"}:
                self.leave(around)
            self.end_block()
        names = {name for k, v in attrs if k in ("class", "id") and v for name in v.lower().split()}
        skipped = (bool(self.open) and self.open[-1][1]) or tag in SKIPPED or any(map(never_content, names)) or any(
            (k == "role" and (v or "").lower() in SKIPPED_ROLES) or k == "hidden" for k, v in attrs)
        element = self.open[-1][2] if self.open else 0
        if tag not in INLINE:
            element = self.new_element(tag)
            self.open_blocks.append(len(self.open))
        self.open.append((tag, skipped and tag not in ("html", "body"), element))
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        last = self.open_blocks[-1] if tag in INLINE and self.open_blocks else -1
        for i in range(len(self.open) - 1, last, -1):
            if self.open[i][0] == tag:
                self.leave(i)
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)


def _smoothed(values: list[float]) -> list[float]:
    padded = [values[0], *values, values[-1]]
    return [(padded[i] + 2 * padded[i + 1] + padded[i + 2]) / 4 for i in range(len(values))]


def content_blocks(page: BlockReader, blocks: list[tuple[int, str]], share: float) -> list[str]:
    """The texts of the blocks under and directly around content containers, in page order."""
    totals: dict[int, list[int]] = {}
    for element, text in blocks:
        total = totals.setdefault(page.paths[element], [0, 0, 0])
        for i, n in enumerate((1, len(text), len(PUNCTUATION.findall(text)))):
            total[i] += n
    found = [totals[page.paths[element]] for element, _ in blocks]
    lengths, marks = _smoothed([t[1] / t[0] for t in found]), _smoothed([t[2] / t[0] for t in found])

    def container(element: int) -> int:
        """The element around a block's own, but none outside the article's root."""
        return element if element == page.roots[element] else page.parents[element]

    # Blocks, score of their paths, and the container's own text length and punctuation.
    sums: dict[int, list[float]] = {}
    for (element, text), length, mark in zip(blocks, lengths, marks, strict=True):
        total = sums.setdefault(container(element), [0, 0, 0, 0])
        for i, x in enumerate((1, length * (1 + mark), len(text), len(PUNCTUATION.findall(text)))):
            total[i] += x
    means = {c: math.sqrt(score / n * own / n * (1 + own_marks / n)) for c, (n, score, own, own_marks) in sums.items()}
    least = share * max(means.values())
    chosen = {page.articles[c] or c for c, mean in means.items() if mean >= least}
    around = set()
    for element in chosen:
        while element not in around:
            around.add(element)
            element = page.parents[element]
    inside = [False] * len(page.parents)
    for element, parent in enumerate(page.parents):
        inside[element] = element in chosen or (element > 0 and inside[parent])
    return [text for element, text in blocks if inside[element] or container(element) in around]


def main_text(html: str | None, share: float = 0.3) -> str:
    """The main text of one page, one line per block."""
    page = BlockReader()
    page.feed(html or "")
    page.close()
    page.end_block()
    # Pages that mark their article need no choice between containers outside it.
    blocks = [b for b in page.blocks if page.roots[b[0]]] or page.blocks
    return "\n".join(content_blocks(page, blocks, share)) if blocks else ""


def extract_main_text(pages: DataFrame, html_col: str = "html", share: float = 0.3) -> DataFrame:
    """Add ``text`` and ``n_chars`` (its characters) to every row, without the page source."""
    ship_package(pages.sparkSession)
    source = pages.select(*[pages[c] for c in pages.columns if c not in ("text", "n_chars", html_col)],
                          pages[html_col].alias("_html"))
    names = source.columns[:-1]
    schema = T.StructType(source.schema.fields[:-1]).add("text", "string").add("n_chars", "long")

    def extract(batches):
        for batch in batches:
            texts = [main_text(page.as_py(), share) for page in batch.column(len(names))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], names=[*names, "text", "n_chars"])

    return source.mapInArrow(extract, schema)
