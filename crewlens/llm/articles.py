"""Main text of web pages, found by deducing the template that the pages of a host share.

Pages of a host are filled in from a template.  What the template prints
occurs equally often in each of its pages, so its tokens share one occurrence
vector: the count of the token in every page.  A token is an element in its
place (``body/article``) or the whole text of a block in its place.

1. Each page reports its tokens.  Spark adds up, per host and token, a hash of
   (page, count).  Equal sums mean equal vectors, so no vector is ever stored
   and a host with a third of all pages needs no more memory than any other.
2. Tokens with equal vectors form a class.  A class is valid when it holds
   several elements that nest in one another.  An element of a valid class
   that takes in nearly all text and headings of its pages is the frame of
   the article; the lowest such element counts.
3. Text in the frame's own class is printed by the template (``Share this``).
   All other text in the frame stands in a slot of the template and is the
   article.

Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts
and styles are told by their elements and names, inside frames as well.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.common import map_batches, settle, utf8
from crewlens.sources.tables import read_table
from crewlens.workers import ship_with_tasks

SHARE = 0.9  # of the text and the headings of its pages that a frame holds at least
CLASS_ELEMENTS = 3  # elements that a valid class holds at least, html and body among them
LEAST_PAGES = 0.01  # part of a host's pages that a frame occurs in at least, which bounds the frames of a host
VARIETY = 10  # different articles that a host shows before repeated text is put down to its template

# Elements whose content is not text, and elements that never hold the article.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "xmp"}
OUTSIDE = RAW | {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "option", "label", "figure", "head"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr", "param"}
# Elements that run on within a line of text; all others end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
HEADINGS = {"h1", "h2"}
# Words in a class, id or role attribute that mark surroundings of an article.
NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banners?|promo\w*|sponsor\w*|sidebar|menu|nav\w*|breadcrumbs?|cookies?|consent|notices?|"
    r"newsletter|subscri\w+|share|sharing|social|related|recommend\w*|comments?|disqus|respond|footer|header|masthead|popup|"
    r"modal|overlay|login|signup|search|widget|contentinfo|complementary|navigation)(?![a-z])", re.I)
HEADER_NAMES = re.compile(r"(?:^|[^a-z])(?:header|masthead)(?![a-z])", re.I)

_markup = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>", re.S)
_naming = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_digits = re.compile(r"\d+")


def key(text: str) -> int:
    """A repeatable 64-bit key of a text, as a signed number."""
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


class Block:
    """A run of text between two borders, with the elements around it."""

    __slots__ = ("path", "text", "outside", "linked", "heading")

    def __init__(self, path, text, outside, linked, heading):
        self.path, self.text, self.outside, self.linked, self.heading = path, text, outside, linked, heading


def read_page(html: str) -> tuple[list[Block], dict[str, int]]:
    """The text blocks of a page in order, and how often each element occurs in its place.

    An element's place is the path of block elements that lead to it, with
    their names; numbers in names are left out, as they differ between pages.
    Unclosed elements end with the element around them, and a paragraph with
    the next block.
    """
    blocks, places = [], {}
    stack = [("", "", False)]  # element, path, whether it lies outside the article
    text, linked, in_link = [], 0, False

    def finish():
        nonlocal text, linked
        if text:
            joined = " ".join(unescape("".join(text)).split())
            if joined:
                name, path, outside = stack[-1]
                blocks.append(Block(path, joined, outside, linked, name in HEADINGS))
            text, linked = [], 0

    at, size = 0, len(html)
    while at < size:
        found = _markup.search(html, at)
        here = html[at:found.start() if found else size]
        if here:
            text.append(here)
            linked += len(here) if in_link else 0
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        name, closes = found[2].lower(), bool(found[1])
        if name in INLINE:
            if name == "a":
                in_link = not closes
            elif name == "br":
                text.append(" ")
            continue
        finish()
        if closes:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
            continue
        if name in VOID:
            continue
        if stack[-1][0] == "p" or (name == stack[-1][0] and name in ("li", "dt", "dd", "tr", "td", "th", "option")):
            stack.pop()
        named = " ".join("".join(n) for n in _naming.findall(found[3])) if "=" in found[3] else ""
        inside = "/article" in stack[-1][1] or "/main" in stack[-1][1]
        outside = stack[-1][2] or name in OUTSIDE or (name == "header" and not inside)
        if named and not outside and name not in ("html", "body", "main", "article") and NAMES.search(named):
            outside = not (inside and HEADER_NAMES.search(named))
        path = f"{stack[-1][1]}/{name}" + (f".{_digits.sub('', named)}" if named else "")
        places[path] = places.get(path, 0) + 1
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else size
        elif not found[3].endswith("/"):
            stack.append((name, path, outside))
    finish()
    return blocks, places


def _slots(blocks: list[Block]) -> list[Block]:
    """Blocks that may belong to an article: not outside of it, and not mainly links."""
    return [b for b in blocks if not b.outside and 2 * b.linked <= len(b.text)]


def _above(path: str) -> list[str]:
    """The path and all that lead to it."""
    parts = path.split("/")
    return ["/".join(parts[:i]) for i in range(2, len(parts) + 1)]


TOKEN_SCHEMA = ("host string, token long, depth int, vector_part long, times long, chars long, of_chars long, headings long, "
                "of_headings long, article long")


def _page_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for page, host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2)), strict=True):
        blocks, places = read_page(html.decode("utf-8", "replace"))
        held: dict[str, list[int]] = {}
        slots = _slots(blocks)
        for block in slots:
            for path in _above(block.path):
                sums = held.setdefault(path, [0, 0])
                sums[0] += len(block.text)
                sums[1] += block.heading
        chars, headings = sum(len(b.text) for b in slots), sum(b.heading for b in slots)
        # One of 64 bits stands for the article; a host that sets ten of them has ten different articles at least.
        article = 1 << (key(max((b.text for b in slots), key=len, default="")) % 63)
        texts: dict[int, int] = {}
        for block in slots:
            token = key(f"{block.path}>{block.text}")
            texts[token] = texts.get(token, 0) + 1
        part = lambda times: xxhash.xxh32_intdigest(f"{page} {times}") >> 1
        rows += [(host, key(path), path.count("/"), part(n), n, *(x for pair in zip(held.get(path, (0, 0)), (chars, headings)) for x in pair), article)
                 for path, n in places.items()]
        rows += [(host, token, 0, part(n), n, 0, 0, 0, 0, article) for token, n in texts.items()]
    columns = list(zip(*rows)) or [[] for _ in range(10)]
    kinds = [pa.string(), pa.int64(), pa.int32(), *[pa.int64()] * 7]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      names=[field.split()[0] for field in TOKEN_SCHEMA.split(", ")])


def host_templates(pages: DataFrame) -> DataFrame:
    """Per host, the ``frames`` of its articles and the ``printed`` text of its template, as token keys."""
    tokens = map_batches(pages, _page_tokens, TOKEN_SCHEMA).groupBy("host", "token", "depth").agg(
        F.sum("vector_part").alias("vector"), F.sum("times").alias("times"), F.count(F.lit(1)).alias("n_pages"),
        F.sum("chars").alias("chars"), F.sum("of_chars").alias("of_chars"),
        F.sum("headings").alias("headings"), F.sum("of_headings").alias("of_headings"),
        F.bit_count(F.bit_or("article")).cast("int").alias("variety"))
    # Text that one page shows alone is never part of a template.
    tokens = settle(tokens.where("depth > 0 or n_pages > 1"))
    same = ["host", "vector", "times", "n_pages"]
    elements = tokens.where("depth > 0")
    classes = elements.groupBy(*same).agg(F.count(F.lit(1)).alias("size"), F.count_distinct("depth").alias("levels")).where(
        (F.col("size") >= CLASS_ELEMENTS) & (F.col("levels") >= CLASS_ELEMENTS))
    sizes = elements.groupBy("host").agg(F.max("n_pages").alias("host_pages"))
    frames = (
        elements.where((F.col("times") == F.col("n_pages")) & (F.col("chars") >= SHARE * F.col("of_chars")) & (F.col("of_chars") > 0)
                       & (F.col("headings") >= SHARE * F.col("of_headings")))
        .join(classes.select(*same), same, "left_semi")
        .join(sizes, "host").where(F.col("n_pages") >= LEAST_PAGES * F.col("host_pages"))
    )
    shown = frames.where(F.col("variety") >= VARIETY).select(*same).distinct()
    printed = tokens.where("depth = 0").join(shown, same, "left_semi").groupBy("host").agg(F.collect_set("token").alias("printed"))
    return frames.groupBy("host").agg(F.collect_set("token").alias("frames")).join(printed, "host", "left")


def article_text(html: str, frames: set[int], printed: set[int]) -> str:
    """The text in the template's slots within the lowest frame that the page has; without one, of the whole page."""
    blocks, places = read_page(html)
    frame = max((p for p in places if key(p) in frames), key=lambda p: p.count("/"), default="")
    return "\n".join(b.text for b in _slots(blocks) if (b.path == frame or b.path.startswith(frame + "/"))
                     and key(f"{b.path}>{b.text}") not in printed)


def _extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    page, url, html, frames, printed = batch.columns
    texts = [article_text(h.decode("utf-8", "replace"), set(f or ()), set(p or ()))
             for h, f, p in zip(utf8(html), frames.to_pylist(), printed.to_pylist(), strict=True)]
    return pa.RecordBatch.from_arrays([page, url, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                      names=["page_id", "url", "text", "n_chars"])


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    A null or empty page gives an empty text.  Rows without URL form one host.
    Repeated pages and rows of one id give a row each.  Copies say nothing
    about a template: repeated text is put down to it only on hosts that show
    ``VARIETY`` different articles.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host.alias("host"))
    templates = settle(host_templates(pages.select("page_id", "host", "html")))
    # Adaptive execution sends the templates to the pages while they are few, and splits hosts with very many pages.
    joined = pages.join(templates, "host", "left").select("page_id", "url", "html", "frames", "printed")
    return map_batches(joined, _extract_batch, "page_id long, url string, text string, n_chars long")


def run_extract_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_articles(read_table(spark, base_dir, "pages"))


ship_with_tasks(__name__)
