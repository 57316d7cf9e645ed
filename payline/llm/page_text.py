"""The main text of web pages, found by composite text density.

Every element of a page gets a density: its characters per tag, adjusted for how many
of them stand in links. The element whose children have the largest sum of densities
holds the article. The lowest density on the way from it to the body is the threshold
for further parts beside it. Elements that a page itself marks as menus, adverts,
comments and the like are left out before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from payline.llm.text_arrays import pieces

#: Bytes of pages that are parsed before their texts are handed on, or one longer page.
TOGETHER = 1 << 20

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements that end an open one of the same group when they start.
CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements in which such an ending stops.
HOLDERS = frozenset("ul ol menu dl table select".split())
# Elements that never belong to the article.
NOISE = frozenset(
    "aside audio button canvas dialog footer form head iframe input label menu nav noscript object script select style "
    "svg template textarea title video".split()
)
# Words in an element's class, id or role that say the same.
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "pager popup promo promoted related replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget widgets".split()
)
WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
#: Elements that are kept whatever their names say, with all that holds them.
CORE = frozenset(["h1", "main"])


class Page(HTMLParser):
    """Elements of a page in page order, with the texts in them.

    ``up`` holds each element's parent. Texts are (element, block, text), where a new
    block begins with every element that stands on its own lines.
    """

    def __init__(self, html: str):
        super().__init__()
        self.tags, self.up, self.named = ["html"], [0], [False]
        self.texts: list[tuple[int, int, str]] = []
        self.open = [0]
        self.block = 0
        self.feed(html)
        self.close()

    def _leave(self, names: frozenset | set, stop: frozenset) -> None:
        """End the innermost open element of these names, with all in it, unless one of ``stop`` holds it."""
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[i]]
            if tag in names:
                del self.open[i:]
                return
            if tag in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.block += 1
            self._leave({"p"}, HOLDERS | {"td", "th", "button"})
        if tag in CLOSES:
            self._leave(CLOSES[tag], HOLDERS)
        if tag in ("br", "td", "th"):
            self.handle_data(" ")
        names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        self.tags.append(tag)
        self.up.append(self.open[-1])
        self.named.append(bool(names) and not NOISE_NAMES.isdisjoint(w.lower() for w in WORDS.findall(names)))
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash ends void elements only

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
            self._leave({tag}, frozenset() if tag in HOLDERS else HOLDERS)
        else:
            self._leave({tag}, BLOCKS)

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], self.block, data))

    def noise(self) -> list[bool]:
        """Whether each element, or one that holds it, is apart from the article."""
        core, inner = [tag in CORE for tag in self.tags], [tag == "article" for tag in self.tags]
        for i in range(len(self.tags) - 1, 0, -1):
            core[self.up[i]] |= core[i]
        out = [False]
        for i in range(1, len(self.tags)):
            tag, parent = self.tags[i], self.up[i]
            inner[i] |= inner[parent]
            named = self.named[i] and not core[i] and tag != "body" or tag == "header" and not inner[i]
            out.append(out[parent] or tag in NOISE or named)
        return out


def density(chars: int, linked: int, tags: int, links: int, share: float) -> float:
    """Characters per tag, adjusted for those in links; ``share`` is the part of the page's text in links."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    base = log(chars / max(chars - linked, 1) * linked + share * chars + e)
    ratio = chars / max(linked, 1) * tags / max(links, 1)
    return chars / tags * (log(max(ratio, 1)) / log(base) if base > 1 else 1)  # a page without links needs no adjustment


def densities(page: Page, noise: list[bool]) -> tuple[list[float], list[float]]:
    """Each element's density, and the sum of the densities of its children and of its own text."""
    n = len(page.tags)
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = in_link[page.up[i]] or page.tags[i] == "a"
    own = [0] * n
    everywhere = [0, 0]
    for i, _, text in page.texts:
        size = len("".join(text.split()))
        everywhere[in_link[i]] += size
        own[i] += 0 if noise[i] else size
    share = everywhere[1] / max(sum(everywhere), 1)
    chars, linked, tags, links = own[:], [size * within for size, within in zip(own, in_link)], [0] * n, [0] * n
    for i in range(n - 1, 0, -1):
        if not noise[i]:
            up = page.up[i]
            chars[up] += chars[i]
            linked[up] += linked[i]
            tags[up] += tags[i] + 1
            links[up] += links[i] + (page.tags[i] == "a")
    dense = [density(*counts, share) for counts in zip(chars, linked, tags, links)]
    sums = [density(size, size * within, 1, within, share) for size, within in zip(own, in_link)]
    for i in range(1, n):
        sums[page.up[i]] += dense[i]
    return dense, sums


def main_elements(page: Page, noise: list[bool]) -> list[bool]:
    """Whether each element belongs to the main text."""
    n = len(page.tags)
    dense, sums = densities(page, noise)
    best = list(range(n))  # the element with the largest sum in each subtree
    for i in range(n - 1, 0, -1):
        up = page.up[i]
        if sums[best[i]] > sums[best[up]]:
            best[up] = best[i]
    place = best[0]
    threshold = dense[place]
    while place:
        threshold = min(threshold, dense[place])
        place = page.up[place]
    whole = list(range(n))  # the article that holds an element, or else the element itself
    reached, chosen = [True] * n, [False] * n
    for i in range(n):
        if i and page.tags[i] != "article" and page.tags[whole[page.up[i]]] == "article":
            whole[i] = whole[page.up[i]]
        reached[i] = i == 0 or reached[page.up[i]] and dense[i] >= threshold
    for i in range(n):
        if reached[i] and dense[i]:
            chosen[whole[best[i]]] = True
    for i in range(1, n):
        chosen[i] = (chosen[i] or chosen[page.up[i]]) and not noise[i]
    return chosen


def main_text(html: str) -> str:
    """The blocks of the main text, one blank line between them; white space in a block is one space."""
    page = Page(html)
    chosen = main_elements(page, page.noise())
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.texts:
        if chosen[element]:
            blocks.setdefault(block, []).append(text)
    found = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(filter(None, found))


def with_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of each page as ``name`` (replacing a column of that name); empty if there is none or ``html`` is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, _ in pieces(batches, html, TOGETHER):
            texts = pa.array([main_text(page or "") for page in part.column(html).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, name])

    plain = pages.drop(name)
    return plain.mapInArrow(run, StructType([*plain.schema.fields, StructField(name, StringType())]))


def page_texts(pages: DataFrame) -> DataFrame:
    """Id, address, main text and its length of every page."""
    return with_main_text(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
