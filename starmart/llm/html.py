"""Main text of web pages, from the container that a host's pages agree on.

Pages of one host share a layout. Each page scores its containers by the prose in
them; the scores vote for the containers' paths, tags and classes without numbers, in
Spark. Every page's text starts at the host's winning path, or at its own best
container where it has no such path, and widens to the container that holds all
prose and headings of the page which aren't marked as menus, adverts and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import new_run_dir

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.DOTALL)
CLASS = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements whose content is markup or code, elements around the main text, and those that hold blocks of text.
RAW = {"script", "style", "template", "noscript", "svg", "iframe", "textarea", "title", "math", "object", "canvas"}
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "select", "button"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINERS = {"body", "main", "article", "section", "div", "td", "center"}
BLOCKS = CONTAINERS | ASIDE | HEADINGS | {
    "p", "li", "ul", "ol", "dl", "dt", "dd", "table", "tr", "th", "thead", "tbody", "tfoot",
    "caption", "blockquote", "pre", "figure", "figcaption", "header", "hr", "html", "head", "address", "fieldset", "details", "summary"}
EMPTY = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr", "param"}
# Whole names in a class, id or role that mark what isn't main text, with parts that only say where it is or what it holds.
MARK = (r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|side-?bar|menu|nav(?:bar|igation)?|breadcrumbs?|footer|masthead|cookies?|consent|"
        r"notices?|alert|popup|modal|newsletter|subscribe|share|sharing|social|related|recommended|comments?|replies|responses|discussions?|disqus|(?:top|quick)-?links|login|search)")
PLACE = r"(?:site|page|main|top|bottom|left|right|primary|secondary|global|header|post|article|widget|wp|js)"
HELD = (r"(?:area|bar|block|box|buttons?|container|form|icons?|inner|items?|links?|list|section|slot|thread|unit|widget|wrap(?:per)?|"
        r"articles|posts|stories|top|bottom|left|right|\d+)")
BESIDE = re.compile(rf"(?:{PLACE}[_-])*{MARK}(?:[_-]*(?:{MARK}|{HELD}))*", re.IGNORECASE)
# Shares of a page's prose from which a marked element is the page's layout: with the first article in it, and without.
WITH_ARTICLE, WITHOUT_ARTICLE = 0.5, 0.9
SPACE = re.compile(r"\s+")


@dataclass(eq=False)
class Element:
    """An open or closed block element.

    path is a digest of the tags and classes down to the innermost container, so that
    deep pages need no long ones. prose counts characters outside links.
    """

    tag: str
    above: Element | None = None
    path: str = ""
    # Never main text; main text only if it holds most of the page.
    aside: bool = False
    marked: bool = False
    heading: bool = False
    prose: int = 0
    score: float = 0.0
    has_article: bool = False

    def line(self) -> Iterator[Element]:
        """The element and all around it, from the inside out."""
        at: Element | None = self
        while at:
            yield at
            at = at.above


@dataclass
class Block:
    text: str
    prose: int
    within: Element


def parsed(html: str | None) -> tuple[list[Element], list[Block]]:
    """The containers of a page with their scores, and its blocks of text in page order, menus and the like left out."""
    page = Element("")
    elements, blocks, text, stack = [page], [], [], [page]
    links = linked = 0
    article = None

    def end_block() -> None:
        nonlocal linked
        block = SPACE.sub(" ", unescape("".join(text))).strip()
        text.clear()
        if block:
            blocks.append(Block(block, max(0, len(block) - 2 * linked), stack[-1]))
        linked = 0

    # How many elements of each tag are open.
    opened = Counter()
    at, html = 0, html or ""
    while token := TOKEN.search(html, at):
        piece = html[at:token.start()]
        text.append(piece)
        linked += len(piece) if links else 0
        at = token.end()
        closing, tag, attributes = token.groups()
        tag = (tag or "").lower()
        if tag in RAW and not closing:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            end_block()
            if closing:
                left = opened[tag] - 1
                while opened[tag] > max(left, 0):
                    opened[stack.pop().tag] -= 1
            elif tag not in EMPTY and tag not in ("p", "html", "head"):
                if tag in ("li", "td", "th", "tr", "dt", "dd") and stack[-1].tag == tag:
                    opened[stack.pop().tag] -= 1
                above = stack[-1]
                names = [(kind.lower(), name) for kind, *values in CLASS.findall(attributes) for name in "".join(values).split()]
                # The id of a heading is often made from its words.
                marked = tag == "form" or tag not in ("body", "main", "article") and any(
                    BESIDE.fullmatch(name) for kind, name in names if kind != "id" or tag not in HEADINGS)
                aside = tag in ASIDE - {"form"} or tag == "header" and not opened["article"] + opened["main"]
                path = above.path
                if tag in CONTAINERS:
                    path += f"/{tag}" + "".join(f".{n}" for n in re.sub(r"\d+", "", " ".join(n for _, n in names)).lower().split())
                    path = blake2b(path.encode("utf-8", "replace"), digest_size=12).hexdigest()
                element = Element(tag, above, path, aside, marked, above.heading or tag in HEADINGS)
                if tag in ("article", "main") and not article:
                    article = element
                    for x in element.line():
                        x.has_article = True
                elements.append(element)
                stack.append(element)
                opened[tag] += 1
    text.append(html[at:])
    end_block()

    for block in blocks:
        block.within.prose += block.prose
    # Elements come after those around them.
    for x in reversed(elements[1:]):
        x.above.prose += x.prose
    for x in elements:
        # Beside an article, other elements are no layout however long they are.
        least = WITH_ARTICLE if x.has_article else 2 if article and article.prose else WITHOUT_ARTICLE
        layout = page.prose and x.prose >= least * page.prose
        x.aside = x.aside or x.marked and not layout or bool(x.above and x.above.aside)
    blocks = [b for b in blocks if not b.within.aside]
    # Prose counts, links and short labels hardly do. A container gets less from blocks deeper inside it.
    for block in blocks:
        block.within.score += block.prose + 1.0
    for x in reversed(elements[1:]):
        x.above.score += x.score * (0.9 if x.tag in CONTAINERS else 1)
        if x.tag not in CONTAINERS:
            x.score = 0
    return elements, blocks


def main_text(html: str | None, path: str | None) -> str:
    """The blocks of the least element that holds the containers at ``path`` and all prose and headings."""
    elements, blocks = parsed(html)
    if not blocks:
        return ""
    inside = [x for x in elements if x.score and x.path == path] or [max(elements, key=lambda x: x.score)]
    inside += [b.within for b in blocks if b.prose or b.within.heading]
    # The last element that holds all of them is the innermost one.
    held = Counter(inside)
    for x in reversed(elements[1:]):
        held[x.above] += held[x]
    top = next(x for x in reversed(elements) if held[x] == len(inside))
    within = {top}
    for x in elements:
        if x.above in within:
            within.add(x)
    return "\n".join(b.text for b in blocks if b.within in within)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, path, vote): each page has one vote, dealt to its containers by score."""
    for batch in batches:
        totals: dict[tuple, float] = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
            by_path: dict[str, float] = {}
            for c in (x for x in parsed(html.as_py())[0] if x.score):
                by_path[c.path] = max(c.score, by_path.get(c.path, 0))
            whole = sum(by_path.values())
            for path, score in by_path.items():
                if score:
                    totals[host, path] = totals.get((host, path), 0) + score / whole
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in totals], pa.string()), pa.array([k[1] for k in totals], pa.string()),
                                          pa.array(totals.values(), pa.float64())], ["host", "path", "vote"])


def _texts(pages: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array([main_text(html.as_py(), path) for html, path in zip(pages, paths.to_pylist(), strict=True)], pa.string())


def main_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    text has all blocks of the page but menus, adverts and the like, each with single spaces, joined by line
    ends; character references are decoded. It is empty for null and empty pages and
    those without text. Pages without a host in their url vote together. Rows given
    twice are returned twice.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_column), r"^[^:/?#]*:?//([^/?#:]+)", 1)), F.lit(""))
    spark = pages.sparkSession
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"), host.alias("host"))
    first = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    folder = new_run_dir(spark, "hosts")
    (rows.select("host", "html").mapInArrow(_votes, "host string, path string, vote double")
     .groupBy("host", "path").agg(F.round(F.sum("vote"), 6).alias("votes"))
     .withColumn("rank", F.row_number().over(first)).where("rank = 1").select("host", "path").write.parquet(folder))
    # Read back, so that Spark knows how large the table is before it chooses the join.
    winners = spark.read.schema("host string, path string").parquet(folder)
    text = F.arrow_udf(_texts, "string")
    return rows.join(winners, "host", "left").withColumn("text", text("html", "path")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
