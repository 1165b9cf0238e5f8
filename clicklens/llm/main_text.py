"""The main text of web pages: parser events, text-to-tag ratios, smoothing, threshold.

The page is parsed as a stream of events into blocks, the lines of what a reader
sees. Each block has a ratio of characters to tags. The ratios are smoothed by a
Gaussian, and blocks above their standard deviation are content. A region of the
page is kept or dropped as a whole, so that short lines, sections and tables survive:
an article if it has content, a section or division outside of articles if most of
its text is content. Elements that are never part of an article, by their name or by
what their class, id or role says, are left out. Elements end where HTML ends them,
also without an end tag.

Other names, such as ``side-by-side`` or ``has-sidebar``, and a form around a page
only raise a suspicion. What stands in the fewest suspected elements is preferred,
unless these hold an article or nearly all of the page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clicklens.llm.tables import map_batches

#: Elements that hold no article text.
LEFT_OUT = frozenset("""
    head title script style noscript template nav header footer aside form button select textarea
    iframe object svg math canvas audio video dialog menu""".split())
#: Elements whose start and end separate blocks.
BLOCKS = frozenset("""
    address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5
    h6 hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul""".split()) | LEFT_OUT
REGIONS = frozenset(("article", "main", "section", "div", "td"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may stand in a head; any other one ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Blocks that may stand in a paragraph; any other one ends it.
IN_PARAGRAPH = frozenset("""
    script style noscript template button select textarea iframe object svg math canvas audio video""".split())
CELLS = frozenset(("td", "th"))
ROWS = CELLS | {"tr"}
ROW_GROUPS = ROWS | {"thead", "tbody", "tfoot", "caption"}
#: What a start tag ends if it is still open, and the elements beyond which it ends nothing.
ENDS = ({t: (CELLS, frozenset(("table", "tr"))) for t in CELLS} | {"tr": (ROWS, frozenset(("table",)))}
        | {t: (ROW_GROUPS, frozenset(("table",))) for t in ("thead", "tbody", "tfoot")}
        | {"li": (frozenset(("li",)), frozenset("ul ol menu table td th".split()))}
        | {t: (frozenset(("dt", "dd")), frozenset("dl table td th".split())) for t in ("dt", "dd")})
PARAGRAPH = frozenset("p"), frozenset("table td th caption button object template".split())
#: Elements that an end tag from inside doesn't end, unless it belongs to a table.
CLOSED = frozenset("table td th caption object template".split())
#: Words in a class, id or role by which an element outside of articles is suspected to surround one.
SURROUNDINGS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|sidebar|side|widget|"
    r"footer|header|masthead|comments?|replies|disqus|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"share|sharing|social|related|recommended|pagination|pager|search|login|signup|complementary|contentinfo|"
    r"navigation|alert|dialog|hidden)(?:$|[\s_-])", re.I)
#: Whole classes, ids and roles that mark what isn't part of an article, also inside one.
NEVER_ARTICLE = frozenset("""
    ad ads advert advertisement advertising banner-ad sponsored promo promotion notice notices sidebar menu nav footer
    breadcrumb breadcrumbs comment comments comment-list comments-area comment-section comment-respond user-comments
    replies disqus_thread related-posts related-articles share-buttons social-share sharedaddy newsletter
    newsletter-signup cookies cookie-banner cookie-notice cookie-consent popup modal pagination navbar navigation
    complementary contentinfo search login hidden""".split())
#: Characters that suspected text must have to be taken for the article, and how many times those of the rest.
LEAST_SUSPECTED, MORE_THAN_REST = 200, 10

SMOOTHING = np.exp(-np.arange(-2, 3) ** 2 / 2.0)
SMOOTHING /= SMOOTHING.sum()


class Element(NamedTuple):
    """An open element: its region, whether it is in an article, whether its text is wanted, and its suspected ancestors."""

    tag: str
    region: int
    article: bool
    shown: bool
    suspected: int


class PageBlocks(HTMLParser):
    """Collects ``blocks``: (text, tags, region) in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int]] = []
        self.text: list[str] = []
        self.tags = self.regions = 0
        self.open = [Element("", 0, False, True, 0)]
        self.count: Counter[str] = Counter()  # of the open elements, by name
        self.articles: set[int] = set()
        self.suspected = {0: 0}  # of each region, how many suspected elements it is in

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.tags, self.open[-1].region))
        self.text, self.tags = [], 0

    def end(self, tags: frozenset[str], within: frozenset[str], last: bool = False) -> None:
        """End the innermost open element of ``tags`` (or the outermost, if ``last``), but none around one of ``within``."""
        if not any(self.count[t] for t in tags):
            return
        found = 0
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.open[at].tag
            if tag in tags:
                found = at
                if not last:
                    break
            elif tag in within:
                break
        if found:
            if any(e.shown and e.tag in BLOCKS for e in self.open[found:]):
                self.end_block()
            self.count.subtract(e.tag for e in self.open[found:])
            del self.open[found:]

    def never_article(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether an element that starts here is surely not part of an article."""
        if tag in LEFT_OUT and not (
                tag == "header" and self.open[-1].article  # an article's header has its title
                or tag == "form" and not self.count["article"]):  # some pages are one form
            return True
        if any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs):
            return True
        return tag not in HEADINGS and tag not in ("html", "body", "main") and any(
            not NEVER_ARTICLE.isdisjoint(v.lower().split()) for k, v in attrs if v and k in ("class", "id", "role"))

    def suspicious(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether an element that starts here may surround the article; one in another article may be a comment."""
        if tag == "article":
            return self.count["article"] > 0
        if tag == "form":
            return True
        if tag in ("html", "body", "main") or self.open[-1].article:
            return False
        about = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        return bool(about and SURROUNDINGS.search(about))

    def handle_starttag(self, tag, attrs):
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.end(frozenset(("head",)), frozenset())
        if tag in BLOCKS and tag not in IN_PARAGRAPH:
            self.end(*PARAGRAPH)
        if tag in ENDS:
            self.end(*ENDS[tag], last=True)
        around = self.open[-1]
        if around.shown:
            if tag in BLOCKS:
                self.end_block()
            elif tag == "br":
                self.text.append(" ")
            self.tags += 1
        if tag in VOID:
            return
        shown = around.shown and not self.never_article(tag, attrs)
        suspicious = shown and self.suspicious(tag, attrs)
        if shown and tag not in BLOCKS:
            if not suspicious:
                return  # its end changes nothing
            shown = suspicious = False  # part of a line, so it surrounds no article
        region, article, suspected = around.region, around.article, around.suspected + suspicious
        if suspicious or (shown and tag in REGIONS and not article):
            self.end_block()
            self.regions += 1
            region, article = self.regions, tag in ("article", "main")
            self.suspected[region] = suspected
            if article:
                self.articles.add(region)
        self.open.append(Element(tag, region, article, shown, suspected))
        self.count[tag] += 1

    def handle_endtag(self, tag):
        shown = self.open[-1].shown
        within = frozenset(("table",)) - {tag} if tag in ROW_GROUPS or tag == "table" else CLOSED - {tag}
        self.end(frozenset((tag,)), within)
        if shown:
            if tag in BLOCKS:
                self.end_block()
            self.tags += 1

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip():
            self.end(frozenset(("head",)), frozenset())
        if self.open[-1].shown:
            self.text.append(data)


def content(blocks: list[tuple[str, int, int]], articles: set[int]) -> tuple[list[str], bool]:
    """The texts of the regions that the text-to-tag ratio selects, and whether they are marked articles."""
    texts, tags, regions = zip(*blocks)
    lengths = np.array([len(t) for t in texts])
    smooth = np.convolve(np.pad(lengths / np.maximum(1, tags), 2, mode="edge"), SMOOTHING, "valid")
    high = smooth >= min(smooth.std(), smooth.max())
    chars, selected = Counter(), Counter()
    for region, length, above in zip(regions, lengths, high):
        chars[region] += length
        selected[region] += length * above
    marked = {r for r in chars if r in articles and selected[r]}  # preferred to what stands around them
    kept = marked or {r for r in chars if 2 * selected[r] >= chars[r]}
    return [t for t, r in zip(texts, regions) if r in kept], bool(marked)


def main_text(html: str | None) -> str:
    """The article's blocks, joined by two line feeds; empty if there is none."""
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    by_suspicion: dict[int, list] = {0: []}
    for block in page.blocks:
        by_suspicion.setdefault(page.suspected[block[2]], []).append(block)
    best, size, is_article = [], 0, False
    for suspected, blocks in sorted(by_suspicion.items()):
        if is_article or not blocks:
            continue
        texts, marked = content(blocks, page.articles)
        chars = sum(map(len, texts))
        if not suspected or (chars > size if marked else chars >= max(LEAST_SUSPECTED, MORE_THAN_REST * size)):
            best, size, is_article = texts, chars, marked
    return "\n\n".join(best)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row of ``pages``.

    The whole ``html`` is parsed; a null or empty one gives an empty text. Each
    row is handled by itself, so repeated rows are kept.
    """
    def make():
        def apply(batch):
            texts = [main_text(h) for h in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])
        return apply

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_batches(pages.select("page_id", "url", "html"), make,
                       f"page_id {kind}, url string, text string, n_chars long")
