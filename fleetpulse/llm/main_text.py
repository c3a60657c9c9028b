"""Extracts the main text of web pages.

A page is read as lines, one for each block of text, and compared with the page of the
same host whose URL is nearest: both were filled into one template, so lines in their
longest common subsequence belong to the template and are deleted. The markup then
checks this: lines inside an article stay even if two articles share them, and lines
inside menus, adverts and the like go even if no other page has them.
Copies of a page tell nothing about its template: pages of a host whose lines outside
menus and the like are equal count as one, at the first of their URLs.
"""

from __future__ import annotations

import html
import os
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetpulse.llm import arrays
from fleetpulse.session import run_folder
from fleetpulse.sources.store import write_snapshot

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?][^>]*>""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none""", re.IGNORECASE)

# Elements whose content is no text of the page, up to their end tag.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "object"}
# Elements around the main text.
_ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}
# Parts of class names, ids and roles that mark such elements.
_ASIDE_NAMES = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies discussion disqus footer header masthead menu modal nav navbar navigation newsletter "
    "notice notices pagination popup promo related replies reply search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
_BLOCKS = set(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 "
    "h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements that may lack an end tag: any other block ends them.
_OPEN_ENDED = {"p", "li", "dt", "dd", "tr"}
_EMPTY = {"br", "hr", "img", "input", "link", "meta", "source", "wbr", "area", "base", "col", "embed", "track"}
_SPACED = {"br", "td", "th", "img", "input", "option"}

KEEP, UNSURE, DROP = 0, 1, 2


def _beside(tag: str, attributes: str) -> bool:
    if tag in _ASIDE:
        return True
    if tag in ("html", "body", "main") or "=" not in attributes and "hidden" not in attributes:
        return False
    names = [name for found in _NAMES.findall(attributes) for name in "".join(found).lower().split()]
    parts = [re.split(r"[-_]+", name) for name in names]
    return bool(_HIDDEN.search(attributes)) or any(p[0] in _ASIDE_NAMES or p[-1] in _ASIDE_NAMES and p[0] not in ("has", "with", "no") for p in parts)


def lines(page: str) -> list[tuple[str, int]]:
    """All lines of a page in order, each with KEEP, UNSURE or DROP."""
    found: list[tuple[str, int, bool]] = []
    text: list[str] = []
    beside: tuple[str, int] | None = None  # the element that is dropped, and how deep its own kind nests
    depth = {"article": 0, "main": 0}
    at = 0

    def end_line() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            found.append((line, 2 if depth["article"] else 1 if depth["main"] else 0, beside is not None))

    while match := _TAG.search(page, at):
        text.append(page[at : match.start()])
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if tag in _RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in _SPACED:
            text.append(" ")
        opens = not closing and tag not in _EMPTY and not attributes.endswith("/")
        if tag in _BLOCKS or beside and tag == beside[0] or opens and _beside(tag, attributes):
            end_line()
        if beside and beside[0] in _OPEN_ENDED and tag in _BLOCKS:
            beside = None
            if closing:
                continue
        if beside:
            if tag == beside[0]:
                nested = beside[1] + (-1 if closing else opens)
                beside = (tag, nested) if nested else None
        elif opens and _beside(tag, attributes):
            beside = (tag, 1)
        elif tag in depth:
            depth[tag] = max(0, depth[tag] + (-1 if closing else opens))
    text.append(page[at:])
    end_line()
    best = max((inside for _, inside, aside in found if not aside), default=0)
    return [(line, DROP if aside or inside < best else KEEP if best == 2 else UNSURE) for line, inside, aside in found]


def shared_lines(own: list[int], other: list[int]) -> list[int]:
    """Places in ``own`` of a longest common subsequence of both lists.

    Bit k of a row is 0 if the subsequence grows with line k of ``other``, so that a
    line of ``own`` costs a few operations on whole numbers, however often it repeats.
    """
    places: dict[int, int] = defaultdict(int)
    for k, line in enumerate(other):
        places[line] |= 1 << k
    full = (1 << len(other)) - 1
    rows = [full]
    for line in own:
        row = rows[-1]
        equal = row & places.get(line, 0)
        rows.append((row + equal | row - equal) & full)
    found, i, k = [], len(own), len(other) - 1
    while i and k >= 0:
        if rows[i] >> k & 1:
            k -= 1
            continue
        i -= 1
        if rows[i] >> k & 1:
            found.append(i)
            k -= 1
    return found[::-1]


_PAGE = "key long, kinds array<int>, texts array<string>, hashes array<long>"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            pages = [lines(page or "") for page in part.column("html").to_pylist()]
            flat = pa.array([line for page in pages for line, _ in page], pa.string())
            hashes = []
            for _, data, offsets in arrays.chunks(flat):
                hashes += arrays.span_hash(arrays.prefix_hash(data), offsets[:-1], offsets[1:]).view("int64").tolist()
            it = iter(hashes)
            base = uuid.uuid4().int >> 75 << 10
            columns = [
                pa.array([base + k for k in range(len(pages))], pa.int64()),
                pa.array([[kind for _, kind in page] for page in pages], pa.list_(pa.int32())),
                pa.array([[None if kind == DROP else line for line, kind in page] for page in pages], pa.list_(pa.string())),
                pa.array([[next(it) for _ in page] for page in pages], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], [*part.schema.names[:-1], "key", "kinds", "texts", "hashes"])


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page, the places of its open lines that the nearest of its neighbours has too."""
    for batch in batches:
        found = []
        for page in batch.to_pylist():
            near = max(page["near"], key=lambda x: (len(os.path.commonprefix([x["path"], page["path"]])), x["path"], x["page_key"]))
            found.append(shared_lines(page["open"], near["hashes"]))
        yield pa.RecordBatch.from_arrays([batch.column("lines"), pa.array(found, pa.list_(pa.int32())), batch.column("unsure")], ["lines", "shared", "unsure"])


def _in_url_order(pages: DataFrame, folder: str) -> DataFrame:
    """``pages`` with ``place``, their number in the order of host and path."""
    order = ["host", "path", "key"]
    sorted_pages = pages.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    sorted_pages = write_snapshot(sorted_pages, folder)
    part = F.shiftright("at", 33).alias("part")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sorted_pages.groupBy(part).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    placed = sorted_pages.withColumn("part", part).join(F.broadcast(sizes), "part")
    return placed.withColumn("place", F.col("first") + F.col("at").bitwiseAND((1 << 33) - 1)).drop("part", "at", "first")


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The id, url and main ``text`` of every page, its blocks joined by an empty line.

    A null page is empty, and an empty page has an empty text. A page without an
    article keeps all lines outside menus and the like if its host has no other page,
    or only copies of it. Copies get equal texts. Repeated rows are treated as separate
    pages; other columns are left out.
    """
    folder = run_folder(pages.sparkSession, "main-text")
    named = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    kind = named.schema["id"].dataType.simpleString()
    read = write_snapshot(named.mapInArrow(_read, f"id {kind}, url string, {_PAGE}"), folder, compression="zstd")
    unsure = F.array_contains("kinds", UNSURE)

    url = F.coalesce("url", F.lit(""))
    part = lambda k: F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)", k)
    open_lines = F.filter("hashes", lambda _, k: F.get("kinds", k) != DROP)
    read = read.withColumn("host", F.lower(part(1))).withColumn("lines", F.xxhash64("host", open_lines))
    first = F.min(F.struct(part(2).alias("path"), "key", open_lines.alias("open"), "hashes"))
    distinct = read.groupBy("host", "lines").agg(first.alias("first"), F.max(unsure).alias("unsure"))
    placed = _in_url_order(distinct.select("host", "lines", "first.*", "unsure"), folder)
    beside = F.struct("host", "path", F.col("key").alias("page_key"), "hashes")
    near = placed.select("place", "host", "lines", "path", "open", "unsure")
    for name, step in (("before", 1), ("after", -1)):
        near = near.join(placed.select((F.col("place") + step).alias("place"), beside.alias(name)), "place", "left")
    near = near.withColumn("near", F.filter(F.array("before", "after"), lambda page: page["host"] == F.col("host"))).where("size(near) > 0")
    shared = near.select("lines", "path", "open", "near", "unsure").mapInArrow(_difference, "lines long, shared array<int>, unsure boolean")

    # Where an article holds all lines of a page, none is deleted: only the other pages have to meet their shared lines.
    cuts = write_snapshot(shared.where("unsure AND size(shared) > 0").select("lines", "shared"), folder)
    compared = read.join(cuts, "lines", "left").withColumn("shared", F.coalesce("shared", F.array().cast("array<int>")))
    marked = F.filter(F.arrays_zip("texts", "kinds"), lambda line: line["kinds"] != DROP)
    stays = F.filter(marked, lambda line, k: (line["kinds"] == KEEP) | ~F.array_contains("shared", k))
    text = F.array_join(F.transform(stays, lambda line: line["texts"]), "\n\n")
    return compared.select(F.col("id").alias(id_col), F.col("url").alias(url_col), text.alias("text"))
