"""The main text of web pages, by the ratio of text to tags.

A page is read as a stream of parser events and cut into lines at its block elements.
Article text has many characters per tag; menus and lists of links have none that are not
part of a link. The ratios are smoothed over neighbouring lines, and a threshold splits
the lines into content and the rest. Parts of the page without any content line go. In
the others, a run of lines that are nothing but links goes unless it is so short that the
text around lifts its smoothed ratio to half of what the text has on average; headings and
short paragraphs of an article survive. Elements that are
never article text, such as forms, adverts and reader comments, are left out first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
LEFT_OUT = frozenset(
    "head title script style noscript template nav footer aside form button select textarea option iframe object svg canvas"
    " audio video map dialog menu math".split()
)
#: Elements that leave an open head open.
_IN_HEAD = frozenset("html head base basefont bgsound link meta title style script noscript noframes template".split())
BLOCKS = frozenset(
    "address article blockquote body br caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6"
    " header hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_PARTS = frozenset("article main section div td body".split())
_ARTICLES = frozenset(("article", "main"))
#: Elements that end where the next one of the same kind starts.
_UNCLOSED = frozenset("p li dt dd td th tr option a".split())
#: Words in the class, id or role of an element that mark it as no part of the article.
_MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|overlay|newsletter"
    r"|subscri\w+|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead|comments?|disqus|replies|respond|related"
    r"|recommended|share|sharing|social|widget|toolbar|pagination|complementary|contentinfo|search)(?=$|[\s_-])",
    re.IGNORECASE,
)
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class _Lines(HTMLParser):
    """Collects ``(text, characters outside links, tags, part, in an article)`` per line of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, bool]] = []
        self.open: list[tuple[str, bool, bool, int, bool]] = []  # tag, left out, in a link, part, in an article
        self.text: list[str] = []
        self.own = self.tags = self.parts = 0

    def _state(self) -> tuple[bool, bool, int, bool]:
        return self.open[-1][1:] if self.open else (False, False, 0, False)

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.own, self.tags, *self._state()[2:]))
        self.text, self.own, self.tags = [], 0, 0

    def _end_head(self, inner: bool = False) -> None:
        """Close a head whose end tag is missing, with ``inner`` also if elements in it are open."""
        for i in range(0 if inner else max(0, len(self.open) - 1), len(self.open)):
            if self.open[i][0] == "template":
                return
            if self.open[i][0] == "head":
                self.end_line()
                del self.open[i:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self._end_head(inner=tag == "body")
        if tag in BLOCKS or tag in LEFT_OUT:
            self.end_line()
        self.tags += 1
        if tag in VOID:
            return
        if tag in _UNCLOSED:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                if i >= len(self.open) or self.open[i][0] in _PARTS or self.open[i][0] in ("ul", "ol", "dl", "table"):
                    break
        left_out, linked, part, article = self._state()
        if not left_out:
            told = dict(attrs)
            linked = linked or (tag == "a" and "href" in told)
            marks = " ".join(filter(None, (told.get(k) for k in ("class", "id", "role"))))
            left_out = (
                tag in LEFT_OUT
                or (tag == "header" and not article)
                or (tag not in ("html", "body", *_ARTICLES) or "comment" in marks.lower())
                and bool(marks and _MARKS.search(marks))
                or "hidden" in told
                or bool(_HIDDEN.search(told.get("style") or ""))
            )
            if tag in _PARTS and not article:
                self.parts += 1
                part, article = self.parts, tag in _ARTICLES
        self.open.append((tag, left_out, linked, part, article))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in LEFT_OUT:
            self.end_line()
        self.tags += 1
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        left_out, linked, *_ = self._state()
        if not left_out:
            self.text.append(data)
            self.own += 0 if linked else len(data.strip())


def smoothed(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian smoothing; the ends are weighted by what lies inside."""
    reach = int(3 * sigma) + 1
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    inside = slice(reach, reach + len(values))
    return np.convolve(values, weights)[inside] / np.convolve(np.ones(len(values)), weights)[inside]


def extract_text(html: str) -> str:
    """The main text of one page: its content lines in page order, joined by one space."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.lines
    in_article = any(article for *_, article in lines)
    if in_article:
        lines = [line for line in lines if line[4]]
    if not any(own for _, own, *_ in lines):  # links at most
        return " ".join(line[0] for line in lines) if in_article else ""
    chars = np.array([own for _, own, *_ in lines])
    ratio = smoothed(chars / np.maximum(1, [tags for _, _, tags, *_ in lines]))
    amid_text = float(chars @ ratio) / int(chars.sum()) / 2
    least = min(float(ratio.std()), float(ratio.max()))
    parts = {line[3] for line, near in zip(lines, ratio.tolist(), strict=True) if near >= least}
    kept = []
    for (part, own), run in groupby(zip(lines, ratio.tolist(), strict=True), lambda x: (x[0][3], x[0][1] > 0)):
        texts, near = zip(*((line[0], r) for line, r in run), strict=True)
        if part in parts and (own or sum(near) >= amid_text * len(near)):
            kept += texts
    return " ".join(kept)


def extract_pages(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """All rows of ``pages`` with ``text`` in place of the markup.

    Keeps every column but ``html_column``; a column called text is replaced. A NULL or
    empty page and one without article text give an empty string.
    """
    kept = [c for c in pages.columns if c not in (html_column, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract_text(html) if html else "" for html in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*kept, "text"])

    schema = T.StructType([*[pages.schema[c] for c in kept], T.StructField("text", T.StringType())])
    return pages.select(*kept, pages[html_column].cast("string")).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    texts = extract_pages(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
