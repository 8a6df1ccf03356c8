"""Main text of web pages, chosen by the text and punctuation of their tag paths."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Elements whose text is never part of the article.
SKIPPED = {"script", "style", "noscript", "template", "head", "title", "nav", "header", "footer", "aside", "form", "button",
           "select", "textarea", "iframe", "svg", "object", "dialog", "menu"}
#: Words that name, in a class, id or role, what stands around an article.
AROUND = {"ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
          "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "login", "masthead", "menu", "modal",
          "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pager", "pagination", "popup", "promo", "recommended",
          "related", "replies", "respond", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
          "toolbar", "widget", "widgets"}
#: Words that such names are joined with, as in "site-header" or "related-posts".
JOINED = {"area", "articles", "bar", "block", "bottom", "box", "buttons", "container", "form", "inner", "items", "left", "links", "list",
          "main", "page", "posts", "primary", "right", "secondary", "section", "site", "top", "wrapper"}
#: What a head holds; anything else ends it.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: What an opening tag ends if it is still open (end tags that may be left out).
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
#: A neighbouring path joins the content if its blocks score at least this share of the content's.
LEAST_SCORE = 0.5
#: A path is a list of links if they hold more of its text than this.
MOST_LINKED = 0.5
_PUNCTUATION = re.compile(r"[.,;:!?…。、！？]")


def stands_around(marks: str) -> bool:
    """Whether a class, id or role says that an element isn't part of the article.

    Whole names count: "cookie-notice" does, "side-effects" doesn't.
    """
    names = [set(re.split("[-_]", name)) for name in marks.lower().split()]
    return any(name & AROUND and name <= AROUND | JOINED for name in names)


class _Blocks(HTMLParser):
    """A page's text blocks in order, each with its tag path and how much of it is link text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self.pieces: list[str] = []
        self.path: tuple[str, ...] = ()
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.path, text, self.linked))
        self.pieces, self.linked = [], 0

    def close_to(self, at: int) -> None:
        if any(tag not in INLINE for tag, _ in self.open[at:]):
            self.end_block()
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD and any(name == "head" for name, _ in self.open):
            self.handle_endtag("head")
        if tag not in INLINE:
            self.end_block()
            # A block tag ends an open paragraph, with the inline tags inside it.
            for ended in ([{"p"}] if tag not in VOID else []) + ([ENDS[tag]] if tag in ENDS else []):
                for at in range(len(self.open) - 1, -1, -1):
                    if self.open[at][0] in ended:
                        self.close_to(at)
                        break
                    if self.open[at][0] not in INLINE | ENDS.get(tag, set()):
                        break
        if tag == "br":
            self.pieces.append("\n")
        if tag in VOID:
            return
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        hidden = any(name == "hidden" for name, _ in attrs)
        skipped = bool(self.open) and self.open[-1][1] or hidden or tag in SKIPPED
        skipped = skipped or tag not in ("html", "body", "article", "main") and stands_around(marks)
        self.open.append((tag, skipped))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.close_to(at)
                return

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            if not self.pieces:
                self.path = tuple(tag for tag, _ in self.open if tag not in INLINE)
            self.pieces.append(data)
            if any(tag == "a" for tag, _ in self.open):
                self.linked += len("".join(data.split()))


def _content(blocks: list[tuple[tuple[str, ...], str, int]]) -> set[tuple[str, ...]]:
    """The tag paths whose blocks make up the main text.

    Every path scores the text outside links and the punctuation of its blocks. Scores are
    smoothed over a path's blocks and fused with those of paths beside it: starting at the
    best one, the container grows to the next element above as long as what that adds
    scores well enough for its number of blocks, or is only headings, or belongs to the
    same ``article``. Of the paths in it, those whose text is mostly links are left out.
    Blocks with equal tag paths are judged as one.
    """
    score: dict[tuple[str, ...], float] = defaultdict(float)
    count, linked, size = Counter(), Counter(), Counter()
    for path, text, links in blocks:
        score[path] += max(0, len(text) - links) + 10 * len(_PUNCTUATION.findall(text))
        count[path] += 1
        linked[path] += links
        size[path] += len("".join(text.split()))
    paths = {path for path in score if linked[path] <= MOST_LINKED * size[path]}
    if not paths:
        return set()
    top = max(sorted(paths), key=score.get)[:-1]
    inside = {path for path in paths if path[: len(top)] == top}
    while top:
        top = top[:-1]
        wider = {path for path in paths if path[: len(top)] == top}
        added = [path for path in wider - inside if not HEADINGS.intersection(path)]
        mean = [sum(score[path] for path in some) / max(1, sum(count[path] for path in some)) for some in (added, inside)]
        if added and "article" not in top and mean[0] < LEAST_SCORE * mean[1]:
            break
        inside = wider
    return inside


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, joined by an empty line; "" if there is none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    content = _content(parser.blocks)
    return "\n\n".join(text for path, text, _ in parser.blocks if path in content)


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add each page's main text and its length in code points (``text``, ``n_chars``).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments go;
    of the rest, the blocks on the best tag paths stay, short ones too. Null, empty and
    text-free pages give "". Every row is read by itself, so repeated rows get equal texts. Input columns named text or n_chars are replaced.
    """
    others = [c for c in pages.columns if c not in ("text", "n_chars")]
    page = pages.select(F.struct(*[F.col(f"`{c}`") for c in others if c != html_column]).alias("row"), F.col(html_column).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [main_text(html.as_py()) for html in part.column("html")]
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("html"), pa.array(texts, pa.string())], ["row", "html", "text"])
    schema = StructType([*page.schema.fields, StructField("text", StringType())])
    return (page.mapInArrow(extract, schema)
            .select(*["html" if c == html_column else F.col(f"row.`{c}`") for c in others], "text", F.length("text").cast("bigint").alias("n_chars")))
