"""Main text of web pages, by comparing pages with their nearest neighbours.

Pages of one host are ordered by URL path, and each is paired with the neighbour whose
path begins alike for longer. Copies of a page count as one page, and near copies are passed
over: what they share is the text itself. The lines outside the two articles are aligned by
their longest common subsequence; what both pages share is the site's frame and goes. Menus,
adverts and footers that differ from page to page are told by their markup. Lines inside
an article element are its text and always stay, even where a neighbour repeats them.
There, headings and the article's own header are text whatever they are called, and other
elements go only if a class or role as a whole names a frame part, or an id reader comments.

A line is the text of one block element, its white space turned into single blanks.
A null or empty page has an empty text; one without a host is compared with none.
"""

from __future__ import annotations

import bisect
import html
import os.path
import re
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions.ranking import with_rank
from uptake.llm.storage import stored

#: Neighbouring pages that one task compares.
BLOCK_PAGES = 200
#: Pages with the same articles are near copies if less than this share of their open text differs.
LEAST_DIFFERENCE = 0.05

#: Elements whose text isn't part of a page's main text.
FRAME_TAGS = {"head", "title", "nav", "header", "footer", "aside", "form", "button", "select", "noscript", "iframe", "svg", "menu", "dialog", "template", "object"}
RAW_TAGS = {"script", "style", "textarea"}
#: Words of a class, id or role that name such parts.
FRAME_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies",
    "consent", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
    "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "complementary", "contentinfo",
}
#: Inside an article these words may stand beside one of `FRAME_WORDS`, as in "comment-list" or "share-buttons".
PART_WORDS = {"area", "bar", "block", "box", "buttons", "container", "links", "list", "posts", "section", "slot", "widget", "wrapper"}
COMMENT_WORDS = {"comment", "comments"}
HEADING_TAGS = {"header", "hgroup", "h1", "h2", "h3", "h4", "h5", "h6"}
INLINE_TAGS = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ARTICLE_TAGS = {"article", "main"}
#: Elements whose end tag may be left out: by start tag the open elements that it ends, and those that it can't reach beyond.
_CELLS, _ROWS = {"td", "th"}, {"tr", "td", "th"}
_SCOPE = {"table", "td", "th", "caption", "button", "object", "template"}
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(_CELLS, (_CELLS, {"table"})), "tr": (_ROWS, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (_ROWS | {"thead", "tbody", "tfoot"}, {"table"})),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}), "body": ({"head"}, set()),
}
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p",
    "pre", "section", "summary", "table", "ul",
}

IN_ARTICLE, OPEN, FRAME = 0, 1, 2

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>?|[^<]+|<", re.S)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


def _end(elements: list[str], ended: set[str], stops: set[str], all_of_them: bool = True) -> None:
    """Drop the open elements from the first of `ended` on, or from the last, that lies within the innermost of `stops`."""
    cut = len(elements)
    for i in range(len(elements) - 1, -1, -1):
        if elements[i] in ended:
            cut = i
            if not all_of_them:
                break
        elif elements[i] in stops:
            break
    del elements[cut:]


def page_lines(page: str) -> list[tuple[str, int]]:
    """The page's lines in order, each with its place: in an article, in a frame element, or open."""
    lines: list[tuple[str, int]] = []
    text: list[str] = []
    elements: list[str] = []  # those open, without inline ones
    frame, frame_depth, at = "", 0, 0

    def end_line() -> None:
        if line := " ".join(html.unescape("".join(text)).split()):
            lines.append((line, FRAME if frame else OPEN if ARTICLE_TAGS.isdisjoint(elements) else IN_ARTICLE))
        text.clear()

    while m := _TOKEN.match(page, at):
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            if m[0][0] != "<" or m[0] == "<":
                text.append(m[0])
            continue
        if tag in RAW_TAGS and not m[1]:
            close = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        if tag in INLINE_TAGS and not (frame == tag):
            if tag == "br":
                text.append(" ")
            if m[1] or not _is_frame(tag, m[3], elements):
                continue
        end_line()
        if m[1]:
            stops = ENDS[tag][1] if tag in ENDS else set() if tag == "table" else _SCOPE
            _end(elements, {tag}, stops, all_of_them=False)
        else:
            if tag in ENDS_PARAGRAPH:
                _end(elements, {"p"}, _SCOPE)
            if tag in ENDS:
                _end(elements, *ENDS[tag])
        if len(elements) < frame_depth:
            frame, frame_depth = "", 0
        if not m[1] and tag not in VOID_TAGS and (not m[3].endswith("/") or tag in ARTICLE_TAGS):
            elements.append(tag)
            if not frame and _is_frame(tag, m[3], elements[:-1]):
                frame, frame_depth = tag, len(elements)
    end_line()
    return lines


def _is_frame(tag: str, attributes: str, around: list[str]) -> bool:
    """Whether an element within the elements `around` belongs to the page's frame, by its tag or its names."""
    in_article = not ARTICLE_TAGS.isdisjoint(around)
    if in_article and tag in HEADING_TAGS:
        return False
    if tag in FRAME_TAGS:
        return True
    if not attributes or tag in ARTICLE_TAGS | {"html", "body"}:
        return False
    names = [(kind.lower(), value.strip("\"'").lower()) for kind, value in _NAMES.findall(attributes)]
    if not in_article:
        return any(not FRAME_WORDS.isdisjoint(re.split(r"[^a-z]+", value)) for _, value in names)
    for kind, value in names:
        for name in value.split():
            words = set(re.findall(r"[a-z]+", name))
            frame_words = words & (COMMENT_WORDS if kind == "id" else FRAME_WORDS - {"header"})
            if frame_words and words <= frame_words | PART_WORDS:
                return True
    return False


def url_parts(url: str | None) -> tuple[str, str]:
    """Host and path; a URL that can't be read has neither."""
    try:
        parts = urlsplit(url or "")
        return (parts.hostname or ""), parts.path
    except ValueError:
        return "", ""


_LINE = pa.struct([("text", pa.string()), ("place", pa.int32())])
_PAGE = pa.struct([("host", pa.string()), ("path", pa.string()), ("lines", pa.list_(_LINE))])


def shared_lines(a: list[str], b: list[str]) -> list[int]:
    """Places in `a` of a longest common subsequence of both."""
    where: dict[str, list[int]] = {}
    for j, line in enumerate(b):
        where.setdefault(line, []).append(j)
    ends: list[int] = []  # the least end in b of a common subsequence, by length
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(where.get(line, ())):
            k = bisect.bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[k], chains[k] = j, chain
    found, chain = [], chains[-1] if chains else None
    while chain:
        found.append(chain[0])
        chain = chain[1]
    return found[::-1]


def _shared_unless_copy(a: dict, b: dict) -> list[int] | None:
    """Places of the lines of `a` that both pages share, or None if they are near copies."""
    shared = shared_lines([x["text"] for x in a["lines"]], [x["text"] for x in b["lines"]])
    if a["article"] != b["article"]:
        return shared
    size = lambda lines: sum(len(x["text"]) for x in lines if x["place"] == OPEN)
    both, common = size(a["lines"]) + size(b["lines"]), 2 * size(a["lines"][k] for k in shared)
    return None if both - common < LEAST_DIFFERENCE * both else shared


def _compare(pages: pa.Table) -> pa.Table:
    """The lines outside articles that each page of a block shares with the nearest page that is no near copy of it."""
    rows = sorted(pages.to_pylist(), key=lambda r: r["rank"])
    out = []
    for i, r in enumerate(rows):
        if not r["own"] or not r["lines"]:
            continue
        near = []
        for side in (range(i - 1, -1, -1), range(i + 1, len(rows))):
            for k in side:
                if rows[k]["host"] != r["host"]:
                    break
                if (shared := _shared_unless_copy(r, rows[k])) is not None:
                    near.append((len(os.path.commonprefix([rows[k]["path"], r["path"]])), shared))
                    break
        shared = max(near, key=lambda x: x[0], default=(0, []))[1]
        if gone := [r["lines"][k]["at"] for k in shared]:
            out.append({"page": r["page"], "gone": gone})
    return pa.Table.from_pylist(out, pa.schema([("page", pa.int64()), ("gone", pa.list_(pa.int32()))]))


def main_text(pages: DataFrame, id_cols: list[str], url_col: str = "url", html_col: str = "html") -> DataFrame:
    """For every page its `id_cols` and `text`, the lines of the main text.

    `n_shared` lines went because a neighbour has them too, `n_framed` others because of their markup.
    """

    @F.arrow_udf("struct<host: string, path: string, lines: array<struct<text: string, place: int>>>")
    def parse(urls: pa.Array, sources: pa.Array) -> pa.Array:
        out = []
        for url, source in zip(urls, sources):
            host, path = url_parts(url.as_py())
            lines = [{"text": t, "place": p} for t, p in page_lines(source.as_py() or "")]
            out.append({"host": host, "path": path, "lines": lines})
        return pa.array(out, _PAGE)

    parsed = pages.select(*id_cols, parse(url_col, html_col).alias("__page"))
    parsed = stored(parsed.withColumn("__copy", F.xxhash64("__page.host", "__page.lines")))
    outside = F.filter(
        F.transform("__page.lines", lambda x, i: F.struct(x["text"].alias("text"), x["place"].alias("place"), i.alias("at"))),
        lambda x: x["place"] != IN_ARTICLE,
    )
    article = F.xxhash64(F.filter("__page.lines", lambda x: x["place"] == IN_ARTICLE))
    frames = parsed.where("__page.host <> ''").select(F.col("__copy").alias("page"), "__page.host", "__page.path", article.alias("article"), outside.alias("lines"))
    frames = frames.groupBy("page").agg(*[F.min(x).alias(x) for x in ("host", "path", "article")], F.first("lines").alias("lines"))
    ranked = with_rank(frames, "host", "path", "page")
    block, place = F.floor(F.col("rank") / BLOCK_PAGES), F.col("rank") % BLOCK_PAGES
    # A block also gets the page before its first and the one after its last.
    beside = F.when(place == 0, block - 1).when(place == BLOCK_PAGES - 1, block + 1)
    blocks = ranked.select("*", F.explode(F.array_compact(F.array(block, beside))).alias("block")).withColumn("own", F.col("block") == block)
    gone = stored(blocks.groupBy("block").applyInArrow(_compare, "page long, gone array<int>"))

    # Each line is kept, shared with a neighbour, or framed by its markup.
    gone_here = lambda i: F.coalesce(F.array_contains("gone", i), F.lit(False))
    kept = F.filter("__page.lines", lambda x, i: (x["place"] == IN_ARTICLE) | ((x["place"] == OPEN) & ~gone_here(i)))
    text = F.array_join(F.transform(kept, lambda x: x["text"]), "\n")
    n_shared = F.coalesce(F.array_size("gone"), F.lit(0))
    n_framed = F.size("__page.lines") - F.size(kept) - n_shared
    found = parsed.join(gone.withColumnRenamed("page", "__copy"), "__copy", "left")
    return found.select(*id_cols, text.alias("text"), n_shared.alias("n_shared"), n_framed.alias("n_framed"))
