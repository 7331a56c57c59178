"""Main text of web pages, by the density of text among tags.

The standard library's parser streams a page into lines, one per block element, each with its amount of text
and tags. The text-to-tag ratios are smoothed along the page with a Gaussian, and a threshold splits the
lines into content and the rest. The article element that holds most of the content is returned whole, or else the
innermost part of the page that holds all of it, without the elements in it that are no part of an article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quire.llm import textbytes

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
thead title tr ul""".split())
_REGIONS = frozenset("article main section div td body".split())
_NEVER = frozenset("""aside button canvas datalist dialog footer form head header iframe menu nav noscript object script
select style svg template textarea title""".split())
# Class names and ids of what is no part of an article. Words that also occur in articles count only alone or in usual pairs.
_BESIDES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|nav\w*"
                      r"|newsletter|popup|promo\w*|sharing|sidebar|social|sponsor\w*|widget)(?:$|[\s_-])"
                      r"|(?:^|\s)(?:(?:(?:site|page)[_-])?header|notice|related(?:[_-](?:articles|content|links|posts|stories))?"
                      r"|share(?:[_-](?:bar|buttons?|links))?)(?:$|\s)", re.I)
_TAG = re.compile("<[A-Za-z/!?]")
_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())


# What a start tag ends when its own end tag is missing, and the elements beyond which it ends nothing.
_ENDS = {
    "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)), "tr": (("tr", "td", "th"), ("table",)),
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
}


class PageLines(HTMLParser):
    """Lines of text of a page with their tag counts and the innermost region they lie in."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.regions: list[tuple[str, int]] = [("", 0)]  # name and surrounding region, which has a smaller number
        self._open: list[tuple[str, bool, int]] = []  # tag, dropped, innermost region
        self._places: defaultdict[str, list[int]] = defaultdict(list)  # places of each tag in the open ones
        self._barriers: list[int] = []  # places of open elements that hold no article text
        self._text: list[str] = []
        self._tags = self._dropped = 0
        self._endless = ""
        end = page.rfind(">") + 1  # no tag begins behind the last one that ends
        self.feed(page[:end])
        self.close()
        self.handle_data(unescape(_TAG.split(page[end:], maxsplit=1)[0]))
        self._end_line()

    def parse_comment(self, i: int, report: int = 1) -> int:
        """Look for the end of comments no more once there is none; the standard parser would search again each time."""
        end = -1 if self._endless is self.rawdata else super().parse_comment(i, report)
        if end < 0:
            self._endless = self.rawdata
        return end

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Anything like ``<![...]>`` is a comment; the standard parser fails on unknown keywords."""
        return self.parse_bogus_comment(i, 0)

    def _region(self) -> int:
        return self._open[-1][2] if self._open else 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append((text, self._tags, self._region()))
            self._tags = 0
        self._text.clear()

    def _last(self, tags: tuple[str, ...]) -> int:
        """The place of the innermost open element with one of these tags, or -1."""
        return max((self._places[tag][-1] for tag in tags if self._places[tag]), default=-1)

    def _close_from(self, at: int) -> None:
        while len(self._open) > at:
            tag, dropped, _ = self._open.pop()
            self._dropped -= dropped
            self._places[tag].pop()
            if tag in _NEVER:
                self._barriers.pop()

    def handle_starttag(self, tag: str, attributes: list) -> None:
        self._tags += 1
        if tag in _BLOCKS:
            self._end_line()
            if self._open and self._open[-1][0] == "p":
                self._close_from(len(self._open) - 1)
        elif tag == "br":
            self._text.append(" ")
        if tag in _VOID:
            return
        if tag in _ENDS:
            ended, around = _ENDS[tag]
            limit = self._last(around)
            inside = [self._places[t][-1] for t in ended if self._places[t] and self._places[t][-1] > limit]
            if inside:
                self._close_from(min(inside))
        in_article = bool(self._places["article"])
        drop = tag in _NEVER and not (tag == "header" and in_article) or any(
            value and (name in ("class", "id") and tag not in ("body", "html", "article", "main") and _BESIDES.search(value)
                       or name == "role" and value in _ROLES or name == "hidden") for name, value in attributes)
        self._dropped += bool(drop)
        region = self._region()
        if tag in _REGIONS and not self._dropped:
            self.regions.append((tag, region))
            region = len(self.regions) - 1
        if tag in _BLOCKS or drop:
            self._places[tag].append(len(self._open))
            if tag in _NEVER:
                self._barriers.append(len(self._open))
            self._open.append((tag, bool(drop), region))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCKS:
            self._end_line()
        at = self._last((tag,))
        # A stray end tag does not close an element around the menu, form or the like that it lies in.
        if at >= 0 and (tag in _REGIONS or not self._barriers or self._barriers[-1] <= at):
            self._close_from(at)

    def handle_data(self, data: str) -> None:
        if not self._dropped:
            self._text.append(data)


def main_text(page: str, width: float = 1.0) -> str:
    """The article of a page: its blocks in order, joined by empty lines; empty if the page has no text."""
    reader = PageLines(page)
    if not reader.lines:
        return ""
    sizes = np.array([len(text) for text, _, _ in reader.lines], float)
    ratios = sizes / np.maximum([tags for _, tags, _ in reader.lines], 1)
    reach = np.arange(-3, 4)
    bell = np.exp(-((reach / width) ** 2) / 2)
    smooth = np.convolve(np.pad(ratios, 3, mode="edge"), bell / bell.sum(), mode="valid")
    enough = min(smooth.std(), smooth.max())
    content = smooth >= enough
    dense = content & (ratios >= enough)  # without links and the like that only lie next to content
    held, lines = np.zeros(len(reader.regions)), np.zeros(len(reader.regions), int)
    for (_, _, region), size, chosen, own in zip(reader.lines, sizes, content, dense):
        held[region] += size * chosen
        lines[region] += own
    for region in range(len(held) - 1, 0, -1):  # inner regions come after those around them
        held[reader.regions[region][1]] += held[region]
        lines[reader.regions[region][1]] += lines[region]
    # The article with most of the content; on pages without one, the innermost region with all dense lines.
    whole = [r for r, (name, _) in enumerate(reader.regions) if name in ("article", "main") and held[r] > sizes[content].sum() / 2]
    best = max(whole or np.flatnonzero(lines == dense.sum()).tolist(), default=0)
    inside = [not best] + [False] * (len(held) - 1)
    for region in range(1, len(held)):
        inside[region] = region == best or inside[reader.regions[region][1]]
    return "\n\n".join(text for text, _, region in reader.lines if inside[region])


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the html by ``text``, the main text of the page, and ``n_chars``, its length (NULL html: empty).

    Malformed pages are read as browsers read them and never fail. Other columns are kept, repeated rows as well,
    except for those named like a result.
    """
    schema, others = textbytes.carried(pages, {"text": "string", "n_chars": "long"}, drop=(html,))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textbytes.row_slices(batches, html):
            texts = [main_text(page or "") for page in batch.column(html).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in others] + [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                schema.names)

    return pages.mapInArrow(run, schema)
