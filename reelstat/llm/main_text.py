"""Main text of web pages as the maximum-scoring run of tokens.

Words score +1 and tags a negative weight learnt from pages whose markup
names the article. One linear scan finds the best contiguous region.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.common import draw_rows

# A quote counts only after "=", and a tag that never closes takes the rest of the page, as in browsers.
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+>?|[^<]++|<",
    re.S,
)
# Elements whose text is not part of an article.
SKIPPED = frozenset("script style template noscript head title nav header footer aside form button select textarea iframe svg dialog".split())
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in "script style textarea title iframe".split()}
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# What an opening tag ends when the end tag was left out, and the elements that shield it.
IMPLIED_ENDS = {
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "option": ("option", "select"),
    "tr": ("tr", "table"),
    "td": ("td th", "table"),
    "th": ("td th", "table"),
    "tbody": ("thead tbody", "table"),
    "tfoot": ("thead tbody", "table"),
}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dd dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr li main menu nav ol p pre section summary table ul".split()
)
NOISE = re.compile(
    r"(?:^|[\s_-])(?<!with[_-])(?<!has[_-])(?<!no[_-])"
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|menu|nav\w*|breadcrumbs?|cookies?|notice|consent|newsletter|comments?|share|social|related|footer|header)"
    r"(?:$|[\s_-])",
    re.I,
)
ATTRIBUTE = re.compile(r"(?<![\w-])(?:class|id|role)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Weights of tags that no labelled page has: those of running text, and others.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre br b i em strong".split())
PROSE_WEIGHT, DEFAULT_WEIGHT = -0.1, -0.5


class OpenElements:
    """The elements open at a place of the page, and whether its text is skipped there.

    Places of open tags are kept per name, so finding what a tag ends takes
    no walk over the elements between.
    """

    def __init__(self) -> None:
        self.tags: list[str] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.noisy: list[int] = []  # places of open elements whose text is skipped

    def _last(self, tags: str) -> int:
        return max((self.places[t][-1] for t in tags.split() if self.places[t]), default=-1)

    def end(self, tags: str, shields: str = "") -> None:
        """End the last open element of ``tags`` and all within it, unless one of ``shields`` is within it."""
        place = self._last(tags)
        if place > self._last(shields):
            while len(self.tags) > place:
                self.places[self.tags.pop()].pop()
            while self.noisy and self.noisy[-1] >= place:
                self.noisy.pop()

    def start(self, tag: str, attributes: str) -> None:
        if tag in ENDS_PARAGRAPH:
            self.end("p", "button td th table caption object")
        if tag in IMPLIED_ENDS:
            self.end(*IMPLIED_ENDS[tag])
        if tag == "main":  # whatever the elements around it are called
            self.noisy.clear()
        while tag in ("article", "h1") and self.noisy and self.tags[self.noisy[-1]] == "form":
            self.noisy.pop()  # some sites wrap the whole page in a form
        if tag in VOID:
            return
        named = tag not in ("article", "main", "body", "html") and any(NOISE.search(" ".join(a)) for a in ATTRIBUTE.findall(attributes))
        if tag in SKIPPED or named:
            self.noisy.append(len(self.tags))
        elif tag in INLINE:  # ends nothing and hides nothing
            return
        self.places[tag].append(len(self.tags))
        self.tags.append(tag)


def tokens(page: str) -> Iterator[tuple[str, str, bool]]:
    """(tag or "", text, skipped) for each tag and text of the page, in order.

    Scripts and other raw elements last until their own end tag, whatever
    they contain. The time is linear in the length of the page.
    """
    opened, at = OpenElements(), 0
    while m := TOKEN.match(page, at):
        at = m.end()
        tag = (m.group(2) or "").lower()
        if not tag:
            if not m.group(0).startswith(("<!", "<?", "</")):
                yield "", m.group(0), bool(opened.noisy)
            continue
        if m.group(1):
            opened.end(tag)
        else:
            opened.start(tag, m.group(3))
            if tag in RAW:
                closed = RAW[tag].search(page, at)
                at = closed.start() if closed else len(page)
        yield m.group(1) + tag, "", bool(opened.noisy)


def extract(page: str | None, weights: dict[str, float]) -> str:
    """Blocks of the best region, white space collapsed, joined by line feeds."""
    if not page:
        return ""
    run = list(tokens(page))
    best = total = 0.0
    start, span = 0, (0, 0)
    for i, (tag, text, hidden) in enumerate(run):
        if tag:
            score = weights.get(tag, PROSE_WEIGHT if tag.lstrip("/") in PROSE else DEFAULT_WEIGHT)
        else:
            words = len(text.split())
            score = -words if hidden else words
        total += score
        if total > best:
            best, span = total, (start, i + 1)
        if total <= 0:
            total, start = 0.0, i + 1
    inline = lambda i: not run[i][0] or run[i][0].lstrip("/") in INLINE
    start, end = span
    while 0 < start < end and inline(start) and inline(start - 1):  # never part a block
        start -= 1
    while start < end < len(run) and inline(end - 1) and inline(end):
        end += 1
    blocks, block = [], []
    for tag, text, hidden in run[start:end]:
        if not tag:
            if not hidden:
                block.append(text)
        elif tag.lstrip("/") not in INLINE:
            blocks.append("".join(block))
            block = []
        elif tag == "br":
            block.append(" ")
    blocks.append("".join(block))
    clean = (" ".join(html.unescape(b).split()) for b in blocks)
    return "\n".join(b for b in clean if b)


def weigh_tags(pages: Iterable[str]) -> dict[str, float]:
    """Tag weights from pages with an ``article`` element.

    A tag common outside articles and rare inside weighs more against a
    region: the weight is minus the log odds of standing outside, at most -0.1.
    """
    inside: Counter[str] = Counter()
    outside: Counter[str] = Counter()
    for page in pages:
        within = False
        for tag, _, _ in tokens(page):
            if tag in ("article", "/article"):
                within = tag == "article"
            elif tag:
                (inside if within else outside)[tag] += 1
    n_in, n_out = sum(inside.values()) + 1, sum(outside.values()) + 1
    return {
        t: min(-0.1, -math.log(((outside[t] + 1) / n_out) / ((inside[t] + 1) / n_in)) if outside[t] else -0.1)
        for t in {*inside, *outside}
    }


def learn_weights(pages: DataFrame, sample: int = 500) -> dict[str, float]:
    """Tag weights from at most ``sample`` pages that mark their article."""
    labelled = draw_rows(pages.where(F.lower("html").contains("<article")).select("html"), "html", sample)
    return weigh_tags(row["html"] for row in labelled.toLocalIterator())


def extract_main_text(pages: DataFrame, sample: int = 500) -> DataFrame:
    """page_id, url, text and n_chars for every page; a NULL page has an empty text."""
    weights = learn_weights(pages, sample)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            text = [extract(h, weights) for h in frame["html"]]
            yield frame[["page_id", "url"]].assign(text=text, n_chars=[len(t) for t in text])

    page_id = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(run, f"page_id {page_id}, url string, text string, n_chars bigint")
