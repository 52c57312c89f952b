"""Main text of web pages, found by how much text stands between the tags.

The standard library's parser streams a page's tags and texts. Texts between
block elements become lines. Menus, footers, forms, adverts and the like are
left out by their element or by the words of their class and id, unless these
words stand on an element around the article or most of the text. Elements end
where HTML ends them, also without an end tag. Each other line has a
text-to-tag ratio; smoothed by a Gaussian and cut by a threshold, the ratios
point to the content lines. The content region is the element that holds them:
the article, if there is one, else the smallest with all that are more than
links. Every line of that region belongs to the result, and so do other articles
beside it and what stands between the articles of a ``main`` element, except
lines of links only.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGIONS = frozenset("body article main section div td".split())
BLOCKS = REGIONS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr th caption pre blockquote figure figcaption hr address details summary".split()
)
# Elements without article text. A header counts as one outside an article only.
SKIPPED = frozenset("head nav footer aside form script style noscript template iframe svg button select textarea dialog menu".split())
# Those of them that may stand inside a line of text, which then goes on behind them.
IN_LINE = frozenset("script style noscript template iframe svg button select textarea".split())
# Start tags that end an open element without its end tag: which ones, and the elements that shield them.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "table"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl", "table"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}
IN_HEAD = frozenset("title meta link base style script noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|promo|sponsor(?:ed)?|cookies?|consent|notices?|sidebar|menu|nav|navbar|"
    r"navigation|breadcrumbs?|footer|header|comments?|replies|disqus|share|social|related|newsletter|subscribe|popup|modal|login)(?:$|[\s_-])"
)
# Spread of the smoothing in lines, and part of a page's text that counts as nearly all.
SPREAD = 1.0
MOST_TEXT = 0.8
# Words such as has-sidebar tell what is in or near an element, not what it is.
_MENTIONS = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without)[_-]\S*")
_HIDDEN, _HIDDEN_IN_LINE = -1, -2
_SPACE = re.compile(r"[ \t\n\r\f\v]+")

# Elements that end an open paragraph.
_STRUCTURE = BLOCKS | SKIPPED - IN_LINE | {"header"}


def _tells_kind(name: str, value: str | None, in_article: bool) -> bool:
    """Whether an attribute tells what kind of element this is.

    Ids inside an article are often made from headings, as in ``related-work``.
    They tell the kind only if all their words do.
    """
    if name == "id" and in_article:
        return all(SKIPPED_NAMES.search(word) for word in re.split(r"[\s_-]+", (value or "").lower()))
    return name in ("class", "id", "role")


class _Lines(HTMLParser):
    """Collects the lines of a page, each with its tags, the region that it lies in, and whether it is links only."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, bool]] = []
        self.parents = [0]  # of each region the one around it; 0 is the page
        self.articles: dict[int, str] = {}  # regions of article and main elements, with the tag
        self.named: list[int] = []  # regions to leave out by their names
        self._open: list[tuple[str, int]] = []  # elements around the current place; a region has a number
        self._hidden = 0  # how many of them are left out for certain
        self._text: list[str] = []
        self._links = True
        self._tags = self._region = 0
        self._around: Counter[str] = Counter()  # tags of the open elements

    def _find(self, tags: set[str], shields: set[str] | frozenset[str]) -> int:
        """Place of the innermost open element of ``tags`` that no shield lies in, or -1."""
        for place in range(len(self._open) - 1, -1, -1):
            tag = self._open[place][0]
            if tag in tags:
                return place
            if tag in shields:
                break
        return -1

    def _end(self, start: int, stop: int | None = None) -> None:
        """End the open elements from ``start`` on, or up to ``stop``."""
        regions = [region for _, region in self._open[start:stop]]
        if any(region and region != _HIDDEN_IN_LINE for region in regions):
            self._end_line()
        self._hidden -= sum(region < 0 for region in regions)
        self._around.subtract(tag for tag, _ in self._open[start:stop])
        for region in reversed(regions):
            if region > 0 and region == self._region:
                self._region = self.parents[region]
        del self._open[start:stop]

    def _end_line(self) -> None:
        if self._text:
            text = _SPACE.sub(" ", "".join(self._text)).strip(" ")
            if text:
                self.lines.append((text, max(1, self._tags), self._region, self._links))
                self._tags = 0
            self._text, self._links = [], True

    def _end_implied(self, tag: str) -> None:
        if self._open and self._open[-1][0] == "head" and tag not in IN_HEAD:
            self._end(len(self._open) - 1)
        if tag in _STRUCTURE and (place := self._find({"p"}, _STRUCTURE)) >= 0:
            self._end(place)
        if tag in IMPLIED_ENDS and (place := self._find(*IMPLIED_ENDS[tag])) >= 0:
            self._end(place)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_implied(tag)
        region = 0
        if not self._hidden:
            in_article = self._around["article"] > 0
            names = " ".join(value or "" for name, value in attrs if _tells_kind(name, value, in_article)).lower()
            named = names and tag not in ("html", "body", "article", "main") and tag not in VOID
            if tag in SKIPPED or tag == "header" and not (in_article or self._around["main"]):
                if tag not in IN_LINE:
                    self._end_line()
                self._hidden, region = 1, _HIDDEN_IN_LINE if tag in IN_LINE else _HIDDEN
            else:
                named = bool(named and SKIPPED_NAMES.search(_MENTIONS.sub("", names)))
                if tag in BLOCKS or named:
                    self._end_line()
                elif tag == "br" and self._text:
                    self._text.append(" ")
                self._tags += 1
                if tag in REGIONS or named:
                    region = len(self.parents)
                    self.parents.append(self._region)
                    self._region = region
                    if named:
                        self.named.append(region)
                    if tag in ("article", "main"):
                        self.articles[region] = tag
        if tag not in VOID:
            self._open.append((tag, region))
            self._around[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS and not self._hidden:
            self._end_line()
        place = self._find({tag}, frozenset())
        if place >= 0:
            # The end tag of an inline element does not end the blocks in it.
            alone = tag not in _STRUCTURE and any(name in _STRUCTURE for name, _ in self._open[place + 1 :])
            self._end(place, place + 1 if alone else None)

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)
            self._links = self._links and (data.isspace() or self._around["a"] > 0)

    def close(self) -> None:
        # A tag that the page's end cuts off is not text.
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """True for lines whose text-to-tag ratio, smoothed or their own, lies in the upper of two clusters.

    The threshold starts at the mean and moves to the middle of both clusters'
    means. Lines with nearly equal ratios are one cluster, and all are content.
    """
    reach = int(3 * SPREAD)
    bell = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SPREAD) ** 2)
    smooth = np.convolve(ratios, bell)[reach : reach + len(ratios)] / np.convolve(np.ones(len(ratios)), bell)[reach : reach + len(ratios)]
    if smooth.max() <= 2 * smooth.min():
        return np.ones(len(ratios), dtype=bool)
    threshold = smooth.mean()
    for _ in range(20):
        above = smooth >= threshold
        moved = (smooth[above].mean() + smooth[~above].mean()) / 2
        if abs(moved - threshold) < 1e-6:
            break
        threshold = moved
    return (smooth >= threshold) | (ratios >= threshold)


def _inside(parents: list[int], chosen: Collection[int]) -> list[bool]:
    """Of each region, whether it is or lies in a chosen one. Inner regions have greater numbers."""
    inside = [0 in chosen]
    for region in range(1, len(parents)):
        inside.append(inside[parents[region]] or region in chosen)
    return inside


def _totals(parents: list[int], own: dict[int, float]) -> list[float]:
    """Sums over each region and all regions in it."""
    sums = [own.get(region, 0.0) for region in range(len(parents))]
    for region in range(len(parents) - 1, 0, -1):
        sums[parents[region]] += sums[region]
    return sums


def _left_out(parser: _Lines) -> list[bool]:
    """Of each region, whether its name leaves it out: not those around the article or most of the text."""
    parents, left = parser.parents, set(parser.named)
    if not left:
        return [False] * len(parents)
    own: Counter[int] = Counter()
    for text, _, region, _ in parser.lines:
        own[region] += len(text)
    sizes, article = _totals(parents, own), [0.0] * len(parents)  # text of the largest article in each region
    for region in range(len(parents) - 1, 0, -1):
        largest = max(article[region], sizes[region] if region in parser.articles else 0.0)
        article[parents[region]] = max(article[parents[region]], largest)
    in_articles, out = _inside(parents, parser.articles), _inside(parents, left)
    for region in parser.named:
        if article[region] or 2 * sizes[region] > sizes[0]:
            # Long comments below an article do not make it one of them.
            outside = sum(size for at, size in own.items() if not out[at])
            in_article = any(in_articles[at] and not out[at] for at in own)
            most = MOST_TEXT if in_article else 0.5
            if sizes[region] > most * sizes[0] or not in_article and article[region] > outside:
                left.discard(region)
                out = _inside(parents, left)
    return out


def _region_lines(parser: _Lines, best: int) -> list[bool]:
    """Of each region, whether its lines belong to the content around the article ``best``."""
    parents, tags = parser.parents, parser.articles
    beside = {region for region, tag in tags.items() if tag == tags[best] and parents[region] == parents[best]}
    return _inside(parents, beside)


def main_text(html: str | None) -> str:
    """The article of a page, a block for each line; empty if there is none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    out, parents = _left_out(parser), parser.parents
    lines = [line for line in parser.lines if not out[line[2]]]
    if not lines:
        return ""
    sizes = np.array([len(text) for text, _, _, _ in lines], dtype=float)
    content = content_lines(sizes / np.array([tags for _, tags, _, _ in lines]))
    own, own_prose = Counter(), Counter()
    for (_, _, region, links), size, chosen in zip(lines, sizes.tolist(), content.tolist(), strict=True):
        if chosen:
            own[region] += size
            # A menu beside long lines looks like content, but does not widen the region.
            own_prose[region] += 0.0 if links else size
    inside, prose = _totals(parents, own), _totals(parents, own_prose)
    articles = [region for region in parser.articles if inside[region]]
    if not articles:
        # Regions are numbered in page order, so an inner one has the greater number.
        best = max(region for region, size in enumerate(prose) if size == prose[0])
        kept = _inside(parents, {best})
        return "\n".join(text for text, _, region, _ in lines if kept[region])
    best = max(articles, key=lambda region: (inside[region], region))
    kept, in_article = _region_lines(parser, best), _inside(parents, {r for r, tag in parser.articles.items() if tag == "article"})
    main = best
    while main and parser.articles.get(main) != "main":
        main = parents[main]
    in_main = _inside(parents, {main} if main else ())
    return "\n".join(text for text, _, region, links in lines if kept[region] or in_main[region] and not in_article[region] and not links)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page; a null page is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [main_text(html.as_py()) for html in part.column(2)]
                columns = [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
