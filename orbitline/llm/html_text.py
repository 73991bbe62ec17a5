"""Main text of web pages, by comparison with the nearest page of the host and by markup.

A page becomes a list of text lines, one per block, menus and other furniture
included.  Each page is paired with the page whose URL path is nearest within
its host, the two lists of lines are aligned by their longest common
subsequence, and lines that both pages share are deleted.  Markup then settles
what one other page cannot tell: lines inside an article stay, since copies of
one article share all of them, and lines inside menus, headers, footers,
sidebars, notices, adverts, forms and reader comments go, since many of them
stand on one page only.

Pages are ordered by host and path in ranges of bounded size, so a host with
a large share of all pages is spread over many tasks.  Pages are read twice:
to find each one's nearest page, only hashes of lines are kept, so that texts
are moved once.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Generator, Iterator
from hashlib import blake2b
from html import unescape
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import rank_rows
from .urls import url_host, url_path

#: Elements whose text is never part of the article.
DROPPED = frozenset("nav footer aside form script style noscript template title head svg iframe button select textarea "
                    "dialog menu object".split())
#: Elements whose content is no markup, up to their end tag.
RAW = frozenset("script style textarea title noscript iframe".split())
#: Elements that run inside a line; any other tag ends it.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
MAIN = frozenset(("article", "main"))
#: Words of a class, id or role that mark page furniture.
FURNITURE = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
                      "cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related search "
                      "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_OPENING = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*+))")
#: The rest of a tag, in which quoted values may hold any character.
_ATTRIBUTES = re.compile(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>")
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
#: Places of a line in a page beyond which its bits are kept, not made again for each row of an alignment.
FREQUENT = 16
#: Where a line of a page stands: in page furniture, in an article, or outside both.
MARKED, INSIDE, OUTSIDE = "mio"
#: Words that may stand beside them in a name, as in ``site-footer``; ``has-sidebar`` names the layout around one.
PLAIN = frozenset("area articles bar block bottom box button buttons container form global item items left link links list main "
                  "posts primary right secondary section site slot text top unit wrap wrapper".split())


def _is_furniture(attributes: str) -> bool:
    for found in _NAMED.finditer(attributes):
        for name in "".join(filter(None, found.groups())).lower().split():
            words = set(_WORD.findall(name))
            if words & FURNITURE and words <= FURNITURE | PLAIN:
                return True
    return False


def find_tags(html: str) -> Generator[tuple[int, int, bool, str, str], int | None, None]:
    """Begin, end, whether it closes, lower-cased name and attributes of each tag; comments have no name.

    The caller may send the place to go on from.  A tag without an end outside
    quotes ends at its next ``>``, and so do all after it, as quotes can no
    longer be told apart; without any, the rest of the page is that tag.  So no
    part of a page is searched again for each tag.
    """
    at, quotes = 0, True
    while found := _OPENING.search(html, at):
        comment, closing, name = found.groups()
        at = found.end()
        if comment:
            end = html.find("-->", at) + 3
        else:
            rest = _ATTRIBUTES.match(html, at) if name and quotes else None
            quotes = quotes and (rest is not None or not name)
            end = rest.end() if rest else html.find(">", at) + 1
        end = end if end > at else len(html)
        sent = yield found.start(), end, bool(closing), (name or "").lower(), html[at:end].removesuffix(">")
        at = end if sent is None else sent


def next_tag(tags: Generator[tuple[int, int, bool, str, str], int | None, None],
             onward: int | None) -> tuple[int, int, bool, str, str] | None:
    """The next tag, from ``onward`` if given; None after the last."""
    try:
        return tags.send(onward)
    except StopIteration:
        return None


def page_lines(html: str, kept: frozenset[int] = frozenset()) -> list[tuple[str, str]]:
    """All lines of a page, each with ``MARKED``, ``INSIDE`` or ``OUTSIDE``.

    Elements whose tags begin at the places ``kept`` are no furniture.  When
    all articles of a page lie in furniture, the elements around them are kept.
    """
    lines: list[tuple[str, str]] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool, int]] = []  # element, whether text around it is dropped, or in an article, its place
    around: set[int] = set()
    open_names: Counter[str] = Counter()
    dropped = inside = shown = False
    at, onward = 0, None

    def end_line() -> None:
        if parts:
            line = " ".join("".join(parts).split())
            if line:
                lines.append((line, MARKED if dropped else INSIDE if inside else OUTSIDE))
            parts.clear()

    tags = find_tags(html)
    while found := next_tag(tags, onward):
        start, end, closing, name, attributes = found
        parts.append(unescape(html[at:start]))  # a reference ends where a tag begins
        at, onward = end, None
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            elif not attributes or not _is_furniture(attributes):
                continue
            if name in VOID:
                continue
        end_line()
        if closing:
            while open_names[name]:
                last, dropped, inside, _ = stack.pop()
                open_names[last] -= 1
                if last == name:
                    break
        elif name not in VOID and not attributes.endswith("/"):
            if name in RAW:
                end_tag = re.compile(rf"</{name}\s*+>", re.I).search(html, at)
                at = onward = end_tag.end() if end_tag else len(html)
                continue
            if name == "p" and not _is_furniture(attributes):  # paragraphs are often left open and hold no blocks
                continue
            if name in MAIN:
                shown = shown or not dropped
                for *_, place in reversed(stack):
                    if place in around:  # and so are those around it
                        break
                    around.add(place)
            stack.append((name, dropped, inside, start))
            open_names[name] += 1
            inside = inside or name in MAIN
            dropped = dropped or start not in kept and (
                name in DROPPED or (name == "header" and not inside)
                or (name not in ("html", "body", *MAIN) and _is_furniture(attributes)))
    parts.append(unescape(html[at:]))
    end_line()
    return page_lines(html, frozenset(around)) if around and not shown and not kept else lines


def text_lines(html: str) -> list[tuple[str, bool]]:
    """The lines of a page outside its furniture, and whether each is inside an article."""
    return [(line, kind == INSIDE) for line, kind in page_lines(html) if kind != MARKED]


def with_bits(places: list[int], width: int) -> int:
    """The number below ``2 ** width`` that has its ones at ``places``."""
    raw = bytearray(width // 8 + 1)
    for at in places:
        raw[at >> 3] |= 1 << (at & 7)
    return int.from_bytes(raw, "little")


def shared_lines(one: list, other: list) -> np.ndarray:
    """Which lines of ``one`` lie on a longest common subsequence with ``other``.

    Common ends and lines that only one page has are set aside first.  The rest
    is aligned row by row, each row a whole number with a bit for each line of
    ``other``: a zero where the common subsequence grows.  Every so many rows
    one is kept, and those between are worked out again on the way back.
    """
    shared = np.zeros(len(one), bool)
    low, high = 0, min(len(one), len(other))
    while low < high and one[low] == other[low]:
        low += 1
    tail = 0
    while tail < high - low and one[-1 - tail] == other[-1 - tail]:
        tail += 1
    shared[:low] = shared[len(one) - tail:] = True
    both = set(one[low:len(one) - tail]) & set(other[low:len(other) - tail])
    rows = [i for i in range(low, len(one) - tail) if one[i] in both]
    places: dict[object, list[int]] = defaultdict(list)
    columns = [line for line in other[low:len(other) - tail] if line in both]
    for at, line in enumerate(columns):
        places[line].append(at)
    width = len(columns)
    full = (1 << width) - 1
    frequent = {line: with_bits(at, width) for line, at in places.items() if len(at) > FREQUENT}

    def next_row(row: int, i: int) -> int:
        line = one[rows[i]]
        matches = row & (frequent[line] if line in frequent else with_bits(places[line], width))
        return ((row + matches) | (row - matches)) & full

    step = isqrt(len(rows)) + 1
    kept, row = [], full
    for i in range(len(rows)):
        if i % step == 0:
            kept.append(row)
        row = next_row(row, i)
    j = width
    for start in range(len(kept) - 1, -1, -1):
        between = [kept[start]]
        for i in range(start * step, min((start + 1) * step, len(rows))):
            between.append(next_row(between[-1], i))
        for i in range(len(between) - 1, 0, -1):
            while j and between[i] >> (j - 1) & 1:
                j -= 1
            if j and between[i - 1] >> (j - 1) & 1:
                shared[rows[start * step + i - 1]] = True
                j -= 1
    return shared


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_shared`` of every row of ``pages`` (page_id, url, html).

    Blocks are joined by line feeds, and white space inside one is a single
    blank.  Null and empty pages give an empty text.  ``n_shared`` counts the
    lines that were deleted because the nearest page has them too.  A page that
    is alone on its host has nothing to be compared with: only markup tells its
    furniture.
    """
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [page_lines(html or "") for html in part.column("html").to_pylist()]
                own = ("\n".join(line for line, kind in lines if kind != MARKED) for lines in found)
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"),
                     pa.array(["\n".join(line for line, _ in lines) for lines in found], pa.string()),
                     pa.array(["".join(kind for _, kind in lines) for lines in found], pa.string()),
                     pa.array([blake2b(text.encode(), digest_size=16).digest() for text in own], pa.binary())],
                    names=["page_id", "url", "lines", "kinds", "_content"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for lines, kinds, keys, other in zip(*(batch.column(name).to_pylist() for name in ("lines", "kinds", "keys", "other"))):
                shared = shared_lines(keys, other or [])
                texts.append("\n".join(line for line, kind, s in zip(lines.split("\n"), kinds, shared)
                                       if kind == INSIDE or kind == OUTSIDE and not s))
                counts.append(sum(kind != INSIDE and bool(s) for kind, s in zip(kinds, shared)))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array(counts, pa.int64())], names=["page_id", "url", "text", "n_shared"])

    keys = F.transform(F.filter(F.split("lines", "\n"), lambda line: line != ""), lambda line: F.xxhash64(line))
    read = (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
            .mapInArrow(parsed, "page_id long, url string, lines string, kinds string, _content binary")
            .withColumn("_host", url_host(F.col("url"))))
    nearest = nearest_pages(read.select("_host", "_content", url_path(F.col("url")).alias("_path"), keys.alias("keys")))
    return (read.join(nearest, ["_host", "_content"], "left").select("page_id", "url", "lines", "kinds", keys.alias("keys"), "other")
            .mapInArrow(compared, "page_id long, url string, text string, n_shared long"))


def nearest_pages(pages: DataFrame) -> DataFrame:
    """For each ``_host`` and ``_content`` of ``pages``, the ``keys`` of the nearest page as ``other``.

    Pages of a host with equal content count as one, at the first of their
    paths, so a page is never compared with its own copy.  Of the pages before
    and after it in path order, the one whose path shares the longer beginning
    with its own is nearest; the one before wins ties.
    """
    distinct = (pages.groupBy("_host", "_content").agg(F.min(F.struct("_path", "keys")).alias("_first"))
                .select("_host", "_content", "_first.*"))
    order = rank_rows(distinct, [F.col("_host"), F.col("_path"), F.col("_content")], rank_col="_place")
    beside = order.select(F.explode(F.array(F.col("_place") - 1, F.col("_place") + 1)).alias("_place"), F.col("_place").alias("_other_place"),
                          F.col("_host").alias("_other_host"), F.col("_path").alias("_other_path"))
    common = F.expr("""aggregate(sequence(1, greatest(least(length(_path), length(_other_path)), 1)), 0,
                       (n, i) -> if(n = i - 1 and substring(_path, i, 1) = substring(_other_path, i, 1), i, n))""")
    nearest = (order.drop("keys").join(beside, "_place").where("_host = _other_host")
               .groupBy("_host", "_content").agg(F.max_by("_other_place", F.struct(common, -F.col("_other_place"))).alias("_other_place")))
    others = order.select(F.col("_place").alias("_other_place"), F.col("keys").alias("other"))
    return nearest.join(others, "_other_place").drop("_other_place")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    return (extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
            .withColumn("n_chars", F.length("text").cast("long")))
