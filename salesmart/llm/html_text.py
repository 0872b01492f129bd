"""Main texts of web pages, by paths that the pages of a host agree on.

The pages of a host share a template.  Each page names the container that holds its whole article, as a path of
tags and classes; the path named most often by the host's pages wins.  The text of each page is taken from there, unless
the page's own article reaches further.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.textbytes import slices
from salesmart.session import saved

# The inside of a tag up to its end.  A quote opens a value only after an equals sign; elsewhere it is a character.
_INSIDE = r"""(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|iframe|svg|math|object|select|textarea|title)\b{_INSIDE}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>{_INSIDE})>"
    r"|<[/!?][^>]*>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

EMPTY_TAGS = set("area base br col embed hr img input link meta source track wbr".split())
# Tags that run on within a line of text; all others begin and end a block.
INLINE_TAGS = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
WHOLE_TAGS = {"html", "body", "main", "article"}
# An open element of the first tag ends where one of the others begins.
ENDED_BY = {"p": set("p div ul ol dl li table h1 h2 h3 h4 h5 h6 section article aside header footer nav form blockquote pre hr main figure".split()), "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
# Elements that hold a piece of text, and are no containers.
TEXT_TAGS = {*ENDED_BY, *"h1 h2 h3 h4 h5 h6 blockquote pre".split()}
# Parts of a page that are no running text, by tag and by the words of their class, id and role.
ASIDE_TAGS = set("nav header footer aside form button dialog menu head".split())
_LISTED = (
    "ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|notices?|alert|popup|modal|"
    "menu|nav|navbar|navigation|breadcrumbs?|sidebar|header|masthead|footer|complementary|contentinfo|comments?|replies|disqus|"
    "share|sharing|social|related|newsletter|subscribe|signup|login|search|pagination|pager|widget"
)
_PLACES = "site|page|main|top|bottom|left|right|primary|secondary|global|post|posts|list|links|box|bar|slot|block|section|form|area|[0-9]+"
# A name counts as a whole: `site-header` is one, `has-sidebar` and `search-result-article` are not.
ASIDE_WORDS = re.compile(rf"(?:^|\s)(?:(?:{_PLACES})[_-]+)*(?:{_LISTED})(?:[_-]+(?:{_LISTED}|{_PLACES}))*(?:$|\s)", re.I)
# These are left out whatever they hold; other asides are not if they turn out to hold the page's article.
ALWAYS_ASIDE = ASIDE_TAGS - {"form", "button"}
# The share of a page's text that makes up its article at least.
MOST = 0.8


@dataclass
class Element:
    tag: str
    # The number of its path: the chain of containers, each with its classes, without digits.
    path: int
    aside: bool
    in_article: bool = False
    # The closest aside around it that may turn out to hold the article, and whether a part that never does lies between.
    within: int = 0
    sealed: bool = False


@dataclass
class Page:
    """The elements of a page, and its running text as blocks: the number of the element that holds one, and its text."""

    elements: list[Element]
    blocks: list[tuple[int, str]]
    # For each path the one it goes on from, its depth, and a name that is the same on all pages.
    above: list[int]
    depths: list[int]
    names: list[str]

    def under(self, path: int) -> list[bool]:
        """For each path, whether it is this one or goes on from it."""
        inside = [False] * len(self.above)
        for k, above in enumerate(self.above):
            inside[k] = k == path or k > 0 and inside[above]
        return inside


def parse_page(page: str) -> Page:
    """Parse a page.  An aside that holds all its articles, or most of its text if there are none, counts as none."""
    parsed, held = _parse(page, frozenset())
    return _parse(page, held)[0] if held else parsed


def _parse(page: str, content: frozenset[int]) -> tuple[Page, frozenset[int]]:
    """The page, and the places of its asides that turn out to hold the article; those in `content` are known to."""
    out = Page([Element("", 0, False)], [], [0], [0], [""])
    elements, open_tags, still_open, text, at = out.elements, [0], Counter(), [], 0
    paths: dict[tuple[int, str], int] = {}
    # Asides that may hold the article: where each begins and the one around it, with the text and articles directly in it.
    asides, sizes, articles = [(-1, 0)], [0], [0]

    def end_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            out.blocks.append((open_tags[-1], joined))

    def take(end: int) -> None:
        own = elements[open_tags[-1]]
        if not own.aside:
            text.append(page[at:end])
        sizes[own.within] += len(page[at:end].strip())

    for m in MARKUP.finditer(page, 0, page.rfind(">") + 1):  # there is no markup after the last of these
        take(m.start())
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        above = elements[open_tags[-1]]
        if tag in INLINE_TAGS and not m["close"] and not above.aside and (m.start() in content or not ASIDE_WORDS.search(_words(m["attributes"]))):
            text.append(" " if tag == "br" else "")
            continue
        if m["close"]:
            # Tags within a line are open elements only if they are left out; such a close does not reach further up.
            reach = len(open_tags) - 2 if tag in INLINE_TAGS else 0
            depths = range(len(open_tags) - 1, max(reach, 0), -1) if still_open[tag] else ()
            depth = next((k for k in depths if elements[open_tags[k]].tag == tag), 0)
            if depth:
                if tag not in INLINE_TAGS:
                    end_block()
                still_open.subtract(elements[k].tag for k in open_tags[depth:])
                del open_tags[depth:]
            continue
        if tag not in INLINE_TAGS:
            end_block()
        while len(open_tags) > 1 and tag in ENDED_BY.get(elements[open_tags[-1]].tag, ()):
            still_open[elements[open_tags.pop()].tag] -= 1
        if tag in EMPTY_TAGS:
            continue
        words, above = _words(m["attributes"]), elements[open_tags[-1]]
        # The header of an article has its headline, whatever it is called.
        headline = tag == "header" and above.in_article
        named = tag not in WHOLE_TAGS and bool(ASIDE_WORDS.search(words))
        own = m.start() not in content and not headline and (tag in ASIDE_TAGS or named)
        sealed, within = above.sealed or own and tag in ALWAYS_ASIDE, above.within
        if own and not sealed:
            asides.append((m.start(), within))
            sizes.append(0)
            articles.append(0)
            within = len(asides) - 1
        if tag in ("article", "main") and (within or not above.aside):
            articles[within] += 1
        step = above.path, ".".join([tag, *sorted(set(re.sub("[0-9]+", "", words).lower().split()))])
        if step not in paths:
            paths[step] = len(out.above)
            out.above.append(above.path)
            out.depths.append(out.depths[above.path] + 1)
            out.names.append(hashlib.blake2b(f"{out.names[above.path]}/{step[1]}".encode(errors="replace"), digest_size=12).hexdigest())
        elements.append(Element(tag, paths[step], above.aside or own, above.in_article or tag == "article", within, sealed))
        open_tags.append(len(elements) - 1)
        still_open[tag] += 1
    take(len(page))
    end_block()
    return out, _holding(asides, sizes, articles)


def _holding(asides: list[tuple[int, int]], sizes: list[int], articles: list[int]) -> frozenset[int]:
    """From the outside in, the places of the asides that hold all articles, or else most of the text."""
    for k in range(len(asides) - 1, 0, -1):
        sizes[asides[k][1]] += sizes[k]
        articles[asides[k][1]] += articles[k]
    held, at = set(), 0
    for k in range(1, len(asides)):
        if asides[k][1] == at and (articles[k] == articles[0] if articles[0] else sizes[k] and sizes[k] >= MOST * sizes[0]):
            held.add(asides[k][0])
            at = k
    return frozenset(held)


def _words(attributes: str) -> str:
    """The class, id and role of a tag."""
    return attributes and " ".join(a or b or c for _, a, b, c in ATTRIBUTE.findall(attributes))


def article_blocks(page: Page) -> set[int]:
    """The elements whose blocks are the page's article.

    These are all within `article` or `main`, or else all headings, paragraphs and the like.  If they make up too little
    of the running text, all of it is the article.
    """
    total = sum(len(text) for _, text in page.blocks)
    marked, above = [], {0: False}
    for e in page.elements:
        above[e.path] = e.path != 0 and (e.tag in ("article", "main") or above[page.above[e.path]])
        marked.append(above[e.path])
    for chosen in (marked, [e.tag in TEXT_TAGS for e in page.elements]):
        if sum(len(text) for number, text in page.blocks if chosen[number]) >= MOST * total:
            return {number for number, _ in page.blocks if chosen[number]}
    return {number for number, _ in page.blocks}


def best_path(page: Page) -> int:
    """The path of the deepest containers that together hold the page's whole article."""
    held, chosen = [0] * len(page.above), article_blocks(page)
    for number in chosen:
        own = page.elements[number]
        held[page.above[own.path] if own.tag in TEXT_TAGS else own.path] += 1
    for k in range(len(held) - 1, 0, -1):
        held[page.above[k]] += held[k]
    return max((k for k, n in enumerate(held) if n == len(chosen)), key=lambda k: page.depths[k]) if chosen else 0


def text_under(page: Page, path: int) -> str:
    """The blocks within containers of this path, a line each."""
    inside = page.under(path)
    return "\n".join(text for number, text in page.blocks if inside[page.elements[number].path])


def main_text(page: Page, name: str | None) -> str:
    """The text under the path of this name if that holds the page's whole article, and else under its own best path."""
    if name in page.names:
        path = page.names.index(name)
        inside = page.under(path)
        if all(inside[page.elements[number].path] for number in article_blocks(page)):
            return text_under(page, path)
    return text_under(page, best_path(page))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        paths = []
        for page in batch.column("html").to_pylist():
            parsed = parse_page(page or "")
            paths.append(parsed.names[best_path(parsed)] if parsed.blocks else None)
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])


def _extract(html_column: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_column):
            pages = zip(batch.column(html_column).to_pylist(), batch.column("_path").to_pylist())
            texts = [main_text(parse_page(page or ""), path) for page, path in pages]
            kept = [c for c in batch.schema.names if c not in (html_column, "_path")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    return run


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Replace the column of HTML by `text`: the page's running text, one line for each block.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are left out, as are scripts, styles and
    markup.  Character references are decoded, and white space within a block becomes one space.  A page whose host is
    unknown, or whose article is not all within the host's container, is read by its own best container.  A null or empty page has an
    empty text.  A column of the input that is called `text` is replaced.
    """
    voting = pages.select(host_of(F.col(url_column)).alias("host"), F.col(html_column).alias("html"))
    votes = voting.mapInArrow(_votes, "host string, path string").where("path IS NOT NULL AND host != ''")
    counts = votes.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))
    winners = saved(counts.groupBy("host").agg(F.max_by("path", F.struct("n", "path")).alias("_path")), "host-paths")
    kept = [c for c in pages.columns if c not in (html_column, "text")]
    hosted = pages.select(*kept, html_column, host_of(F.col(url_column)).alias("_host"))
    rows = hosted.join(winners.withColumnRenamed("host", "_host"), "_host", "left").drop("_host")
    schema = pages.select(*kept, F.lit("").cast("string").alias("text")).schema
    return rows.mapInArrow(_extract(html_column), schema)
