"""The main text of web pages.

Pages of one site are made from one template, so what a page shares with the
page at the nearest address is not its article. Pages are ordered by host and
URL path; each is compared with the neighbour whose path has more leading
characters in common, their lines are aligned by a longest common subsequence,
and shared lines are deleted.

Articles share lines too, such as quotations and licence texts, and menus or
adverts may differ on every page. So markup corrects the comparison where it is
clear: a paragraph, heading, list item or the like in an ``article`` or ``main``
element stays although it is shared. Lines outside that element go although they
are not, and so do menus, adverts, forms, comments and the like by name or class.
The comparison decides on all other lines, such as a caption of a button in an
article, and on all lines of pages without such an element.

A line is the text of one block, with character references decoded and each run
of white space as one space. Null pages are empty. A page without a host or
without neighbours loses no line by comparison, nor does one whose lines are all
shared: it is another copy of the same page. Pages fetched more than once are not
compared with themselves. Repeated rows stay.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from math import isqrt
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.tables import staged
from marketpulse.session import ship_package

#: Comments, declarations, elements whose content is no markup, and tags: slash, name, attributes.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>
      | <(?P<raw>script|style|title|textarea|iframe|noembed|noframes|xmp)\b.*?(?:</(?P=raw)\b[^>]*>|\Z)
      | <(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE)

_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_ARTICLE = frozenset(["article", "main"])
_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th caption figcaption".split())
_NEVER_TEXT = frozenset("nav footer aside form button select noscript template svg canvas object audio video dialog menu head".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Words of a class, id or role that mark an element as no part of the article.
_MARKED = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z0-9])(?<!no-)(?<!has-)(?<!with-)
        (?:ads?|advert(?:s|isements?|ising)?|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|notices?|newsletter|subscribe
          |sidebar|complementary|menu|nav(?:bar|igation)?|breadcrumbs?|footer|contentinfo|comments?|replies|respond|disqus
          |shar(?:e|ing)|social|related|popup|modal|login|signup|search)(?![a-z0-9])""",
    re.IGNORECASE | re.VERBOSE)
_SITE_HEADER = re.compile(r"""\b(?:class|id)\s*=\s*["']?[^"'>]*?(?<![a-z0-9])(?:header|masthead)(?![a-z0-9])""", re.IGNORECASE)
_COMMENT = re.compile(r"""\bclass\s*=\s*["']?[^"'>]*?(?<![\w-])comment(?![\w-])""", re.IGNORECASE)


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in _NEVER_TEXT:
        return True
    if name in _ARTICLE:
        return in_article and name == "article" or bool(_COMMENT.search(attributes))
    if name in ("html", "body"):
        return False
    if not in_article and (name == "header" or attributes and _SITE_HEADER.search(attributes)):
        return True
    return bool(attributes) and bool(_MARKED.search(attributes) or re.search(r"\shidden(?=[\s/=]|$)", attributes))


#: Where a line lies: outside of an article element, inside, or inside in an element for text.
OUTSIDE, INSIDE, TEXT = range(3)


def outline(page: str | None) -> tuple[list[tuple[str, int]], bool]:
    """The lines of a page that are no furniture, each with where it lies, and whether the page declares an article."""
    lines: list[tuple[str, int]] = []
    pieces: list[str] = []
    skipped, depth, inside, declared, last, block = "", 0, 0, False, 0, ""

    def close_line() -> None:
        text = " ".join("".join(pieces).split())
        if text:
            lines.append((text, OUTSIDE if not inside else TEXT if block in _TEXT else INSIDE))
        pieces.clear()

    page = page or ""
    for token in _MARKUP.finditer(page):
        if not skipped and token.start() > last:
            pieces.append(html.unescape(page[last:token.start()]))
        last = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if skipped:
            # A paragraph also ends where the next block starts or its parent ends.
            if name == skipped:
                depth += -1 if token["end"] else 1
            if depth and not (skipped == "p" and name not in _INLINE):
                continue
            ended, skipped = name == skipped and token["end"], ""
            if ended:
                continue
        if name in _INLINE and not (token["attributes"] and _is_furniture(name, token["attributes"], inside > 0)):
            if name == "br":
                pieces.append(" ")
            continue
        if name not in _INLINE:
            close_line()
            block = "" if token["end"] else name
        if token["end"]:
            inside -= name in _ARTICLE and inside > 0
        elif _is_furniture(name, token["attributes"], inside > 0):
            if name not in _VOID:
                skipped, depth = name, 1
        elif name in _ARTICLE:
            inside, declared = inside + 1, True
    if not skipped:
        pieces.append(html.unescape(page[last:]))
    close_line()
    return lines, declared


def page_lines(page: str | None) -> tuple[list[str], bool]:
    """The lines of a page that markup does not rule out, and whether they are its declared article."""
    lines, declared = outline(page)
    return [line for line, place in lines if place != OUTSIDE or not declared], declared


def article_lines(page: str | None, shared: Sequence[int]) -> list[str]:
    """The lines of a page that are its text, given the places in its outline of lines shared with the nearest page."""
    lines, declared = outline(page)
    gone = set(shared)
    return [line for i, (line, place) in enumerate(lines) if place == TEXT or i not in gone and (place == INSIDE or not declared)]


def shared_lines(own: Sequence, other: Sequence) -> list[int]:
    """The places in ``own`` of a longest common subsequence with ``other``.

    Row i of the table of lengths is one integer, whose bit j is 0 where the
    length grows at place j of ``other``. Only some rows are kept; those
    between are computed again on the way back.
    """
    places: dict = {}
    for j, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(other)) - 1

    def after(row: int, line) -> int:
        hits = row & places.get(line, 0)
        return (row + hits | row - hits) & full

    step, row, kept = isqrt(len(own)) + 1, full, []
    for i, line in enumerate(own):
        if i % step == 0:
            kept.append(row)
        row = after(row, line)
    found, j = [], len(other)
    for block in reversed(range(len(kept))):
        rows = [kept[block]]
        for line in own[block * step:(block + 1) * step]:
            rows.append(after(rows[-1], line))
        i = len(rows) - 1
        while i and j:
            if rows[i] >> j - 1 & 1:
                j -= 1
            else:
                i -= 1
                if rows[i] >> j - 1 & 1:
                    found.append(block * step + i)
                    j -= 1
    return found[::-1]


def _outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [[line for line, _ in outline(p.as_py())[0]] for p in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("address"), batch.column("page"), pa.array(lines, pa.list_(pa.string()))], ["address", "page", "lines"])


def _nearest(path: str, before: dict | None, after: dict | None) -> Sequence:
    """Lines of the neighbour whose path has more leading characters in common; of equally near ones, the first."""
    near = [n for n in (before, after) if n is not None]
    return max(near, key=lambda n: len(commonprefix([path, n["path"]])))["lines"] if near else []


def _compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        shared = [shared_lines(list(own), list(_nearest(path, before, after)))
                  for path, own, before, after in zip(frame["path"], frame["lines"], frame["before"], frame["after"])]
        out = pd.DataFrame({"page": frame["page"], "shared": shared})
        yield out[[0 < len(s) < len(own) for s, own in zip(shared, frame["lines"])]]


def neighbours(addresses: DataFrame) -> DataFrame:
    """(address, before, after): each address with its neighbours in the order of host and path.

    ``addresses`` holds distinct ``address`` structs of host and path, and the
    ``lines`` of a page there. The order is cut into ranges, so the pages of a
    large host are spread over tasks; only the ends of ranges meet in one.
    """
    own = F.struct("address.host", "address.path", "lines")
    ranges = staged(addresses.repartitionByRange("address").select("address", own.alias("own"), F.spark_partition_id().alias("range")),
                    "addresses")
    ends = ranges.groupBy("range").agg(F.min_by("own", "address").alias("first"), F.max_by("own", "address").alias("last"))
    along = Window.orderBy("range")
    borders = ends.select("range", F.lag("last").over(along).alias("border_before"), F.lead("first").over(along).alias("border_after"))
    within = Window.partitionBy("range").orderBy("address")
    both = ranges.withColumns({"before": F.lag("own").over(within), "after": F.lead("own").over(within)}).join(borders, "range")
    same_host = {c: F.coalesce(c, f"border_{c}") for c in ("before", "after")}
    return both.select("address", *[F.when(n["host"] == F.col("address.host"), n).alias(c) for c, n in same_host.items()])


def template_lines(pages: DataFrame) -> DataFrame:
    """(page, shared) for pages that share some of their lines with the nearest page: the places of these lines.

    ``page`` is a digest of url and html. Only digests of lines are shuffled.
    """
    host, path = F.lower(F.try_parse_url("url", F.lit("HOST"))), F.regexp_replace(F.try_parse_url("url", F.lit("PATH")), "/+$", "")
    named = pages.select(F.struct(host.alias("host"), path.alias("path")).alias("address"), _digest().alias("page"), "html")
    outlines = named.where("address.host IS NOT NULL").mapInArrow(
        _outlined, "address struct<host: string, path: string>, page binary, lines array<string>")
    outlines = staged(outlines.withColumn("lines", F.transform("lines", lambda line: F.xxhash64(line))), "outlines")
    near = neighbours(outlines.groupBy("address").agg(F.min("lines").alias("lines")))
    pairs = outlines.dropDuplicates(["page"]).join(near, "address").select("page", "address.path", "lines", "before", "after")
    return pairs.mapInPandas(_compared, "page binary, shared array<int>")


def _digest():
    return F.unhex(F.sha2(F.to_json(F.struct("url", "html")), 256))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = ["\n".join(article_lines(page.as_py(), shared.as_py() or ()))
                 for page, shared in zip(batch.column("html"), batch.column("shared"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page."""
    ship_package(pages.sparkSession)
    rows = pages.select("page_id", "url", "html")
    compared = rows.withColumn("page", _digest()).join(staged(template_lines(rows), "template-lines"), "page", "left")
    return compared.select("page_id", "url", "html", "shared").mapInArrow(_extracted, "page_id long, url string, text string")
