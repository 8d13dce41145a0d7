"""Main text of web pages by differencing pages with neighbouring URLs.

Pages of one host that lie next to each other by URL path share their frame:
menus, notices, footers. All pages are put in order of host and path, so each
meets the nearest ones before and after it. A page is read as a list of text
lines, one per block; an element whose markup names it as part of the frame is
one line, compared by its place in the markup, as its words change from page to
page. The lines of both pages are aligned by their longest common subsequence,
and shared lines are deleted. What the markup alone gives away is checked last:
frame elements that no neighbour has go as well, and text inside an ``article``
or ``main`` element stays even where another page quotes it.

Only one text per page is shuffled. A page at the edge of a partition is also
sent to the next one, so results don't depend on how pages are partitioned.

Defined cases: a null or empty page has an empty text; a null URL, or one
without a host, belongs to a host of its own, the empty one; a neighbour that
shares more than 80 % of a page's text is a copy and deletes nothing; equal rows
get equal texts; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.llm.words import small_slices
from demandlake.shipping import ship_package

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|noscript|template|textarea|select|iframe|svg|object)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+|[^>]*)>
    |<[!?/][^>]*>""", re.S | re.I | re.X)
# Elements that continue a line; all others start a new one.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FRAME = frozenset("nav header footer aside form menu dialog button".split())
# Words in class, id and role that name a part of the frame, and first words that name something else.
FRAME_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus "
    "footer header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
OTHER_FIRST = frozenset("category format has no tag type with without".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

OPEN, MAIN, ARTICLE, IN_FRAME = range(4)
COPY_SHARE = 0.8
PARSED = "part int, own boolean, place string, kinds array<tinyint>, marks array<bigint>, texts array<string>"


def _is_frame(tag: str, attributes: str, inside_text: bool) -> bool:
    if tag in FRAME:
        # An article's own header holds its title.
        return tag != "header" or not inside_text
    if tag in ("html", "body", "main") or "=" not in attributes:
        return False
    for groups in NAMES.findall(attributes):
        for name in "".join(groups).lower().split():
            words = re.split(r"[^a-z]+", name)
            if words[0] not in OTHER_FIRST and not FRAME_WORDS.isdisjoint(words):
                if not (inside_text and "header" in words):
                    return True
    return False


@dataclass
class Page:
    """The lines of a page: what kind of element holds each, a mark to compare it by, and its text."""

    kinds: list[int] = field(default_factory=list)
    marks: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)

    def add(self, kind: int, text: str, mark: str) -> None:
        self.kinds.append(kind)
        self.marks.append(xxhash.xxh3_64_intdigest(mark) - (1 << 63))
        self.texts.append(text)


def read_page(source: str) -> Page:
    """Cut a page into text lines; a frame element is one line, without its text."""
    page, parts, at = Page(), [], 0
    zones: list[list] = []  # open article, main and frame elements: kind, tag, open elements of that tag

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            page.add(zones[-1][0] if zones else OPEN, text, text)

    for found in MARKUP.finditer(source):
        framed = bool(zones) and zones[-1][0] == IN_FRAME
        if not framed and found.start() > at:
            parts.append(source[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE and not framed:
            end_line()
        if found[2]:
            same = [i for i, zone in enumerate(zones) if zone[1] == tag]
            if same:
                zones[same[-1]][2] -= 1
                if not zones[same[-1]][2]:
                    if not framed:
                        end_line()
                    del zones[same[-1]:]
            continue
        if tag in EMPTY:
            continue
        if not framed and _is_frame(tag, found[4], any(z[0] in (MAIN, ARTICLE) for z in zones)):
            end_line()
            page.add(IN_FRAME, "", f"<{tag} {sorted(''.join(g).lower() for g in NAMES.findall(found[4]))}")
            zones.append([IN_FRAME, tag, 1])
        elif not framed and tag in ("article", "main"):
            zones.append([ARTICLE if tag == "article" or (zones and zones[-1][0] == ARTICLE) else MAIN, tag, 1])
        elif zones and zones[-1][1] == tag:
            zones[-1][2] += 1
    if not (zones and zones[-1][0] == IN_FRAME):
        parts.append(source[at:])
        end_line()
    return page


def _rows(a: list[int], b: list[int]) -> Iterator[int]:
    """For each start of ``a``, its longest common subsequences with all starts of ``b``, as a number.

    Each zero bit is a place in ``b`` where the subsequence grows by one.
    """
    places: dict[int, int] = {}
    for j, mark in enumerate(b):
        places[mark] = places.get(mark, 0) | 1 << j
    every = (1 << len(b)) - 1
    row = every
    for mark in a:
        met = row & places.get(mark, 0)
        row = ((row + met) | (row - met)) & every
        yield row


def _lengths(row: int, size: int) -> list[int]:
    out = [0]
    for bit in reversed(bin(row | 1 << size)[3:]):
        out.append(out[-1] + (bit == "0"))
    return out


def common_lines(a: list[int], b: list[int], max_bits: int = 1 << 29) -> list[int]:
    """Positions in ``a`` of a longest common subsequence; halves ``a`` where the table would grow too large."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    tail = 0
    while tail < min(len(a), len(b)) - start and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    in_b = set(b[start:len(b) - tail])
    own = [i for i in range(start, len(a) - tail) if a[i] in in_b]
    left = [a[i] for i in own]
    in_a = set(left)
    right = [mark for mark in b[start:len(b) - tail] if mark in in_a]
    shared: list[int] = []
    if len(left) > 1 and len(left) * len(right) > max_bits:
        half = len(left) // 2
        row = back = 0
        for row in _rows(left[:half], right):
            pass
        for back in _rows(left[half:][::-1], right[::-1]):
            pass
        sums = [x + y for x, y in zip(_lengths(row, len(right)), reversed(_lengths(back, len(right))))]
        cut = sums.index(max(sums))
        shared = common_lines(left[:half], right[:cut], max_bits)
        shared += [half + i for i in common_lines(left[half:], right[cut:], max_bits)]
    elif left:
        rows = [(1 << len(right)) - 1, *_rows(left, right)]
        i, j = len(left), len(right)
        while i and j:
            # A zero bit that isn't in the row before is where this line was matched.
            below = (1 << j) - 1
            length = j - (rows[i] & below).bit_count()
            if length == j - (rows[i - 1] & below).bit_count():
                i -= 1
                continue
            while j - 1 - (rows[i] & (below >> 1)).bit_count() == length:
                j, below = j - 1, below >> 1
            shared.append(i - 1)
            i, j = i - 1, j - 1
        shared.reverse()
    return [*range(start), *(own[i] for i in shared), *range(len(a) - tail, len(a))]


def main_text(page: Page, neighbours: list[Page]) -> str:
    """The page's lines that no neighbour shares, joined by one space."""
    kept = max(page.kinds, key=lambda kind: kind % IN_FRAME, default=OPEN) % IN_FRAME
    deleted: set[int] = set()
    size = sum(map(len, page.texts))
    for other in neighbours:
        shared = common_lines(page.marks, other.marks)
        if sum(len(page.texts[i]) for i in shared) <= COPY_SHARE * size:
            deleted.update(shared)
    return " ".join(text for i, (kind, text) in enumerate(zip(page.kinds, page.texts))
                    if kind == kept and (kind != OPEN or i not in deleted))


def _parse(batches: Iterator[pa.RecordBatch], firsts: list[str], lasts: list[str]) -> Iterator[pa.RecordBatch]:
    """Read pages and send each to its part of the order; those at an edge also visit the part beyond."""
    for batch in small_slices(batches, "html"):
        rows, taken = [], []
        for i, (place, source) in enumerate(zip(batch.column("place").to_pylist(), batch.column("html").to_pylist())):
            page = read_page(source or "")
            part = max(bisect_right(firsts, place) - 1, 0)
            visits = [part - 1] * (place == firsts[part]) + [part + 1] * (place == lasts[part])
            for to in (part, *visits):
                if 0 <= to < len(firsts):
                    rows.append((to, to == part, place, page.kinds, page.marks, page.texts))
                    taken.append(i)
        if rows:
            types = (pa.int32(), pa.bool_(), pa.string(), pa.list_(pa.int8()), pa.list_(pa.int64()), pa.list_(pa.string()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("row").take(pa.array(taken))],
                                             names=["part", "own", "place", "kinds", "marks", "texts", "row"])


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each page with the one before and the one after it on the same host."""
    waiting: tuple | None = None  # a page whose successor hasn't come yet: part, host, page, own, row, page before

    def finish(item: tuple, after: Page | None) -> tuple:
        return item[4], main_text(item[2], [p for p in (item[5], after) if p is not None])

    for batch in batches:
        done = []
        columns = [batch.column(c).to_pylist() for c in ("part", "place", "own", "kinds", "marks", "texts")]
        for i, (part, place, own, *lines) in enumerate(zip(*columns)):
            page, host = Page(*lines), place.split("\0", 1)[0]
            together = waiting is not None and waiting[:2] == (part, host)
            if waiting is not None and waiting[3]:
                done.append(finish(waiting, page if together else None))
            waiting = (part, host, page, own, batch.column("row")[i], waiting[2] if together else None)
        if done:
            yield _texts(done, batch.schema.field("row").type)
    if waiting is not None and waiting[3]:
        yield _texts([finish(waiting, None)], waiting[4].type)


def _texts(done: list[tuple], row_type: pa.DataType) -> pa.RecordBatch:
    rows, texts = zip(*done)
    return pa.RecordBatch.from_arrays([pa.array([r.as_py() for r in rows], row_type), pa.array(texts, pa.string())],
                                      names=["row", "text"])


def _place(url: Column, columns: list[str]) -> Column:
    """Host and path, and a hash of the whole row, so that many rows of one URL can be split."""
    found = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(found, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    path = F.regexp_extract(found, r"^(?:[A-Za-z][\w+.-]*://[^/?#]*)?([^?#]*)", 1)
    return F.concat_ws("\0", F.translate(host, "\0", ""), path, F.hex(F.xxhash64(*columns)))


def extract_text(pages: DataFrame, url: str = "url", source: str = "html", result: str = "text") -> DataFrame:
    """All columns but the page source, and its main text as ``result``, which replaces a column of that name."""
    spark = pages.sparkSession
    ship_package(spark)
    hashed = [f.name for f in pages.schema if "map<" not in f.dataType.simpleString()]
    placed = pages.select(_place(F.col(url), [f"`{c}`" for c in hashed]).alias("place"), F.col(source).alias("html"), F.struct(
        *[F.col(f"`{c}`") for c in pages.columns if c not in (source, result)]).alias("row"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One row per partition, so the driver gets as many rows as there are partitions.
    edges = placed.select("place").repartitionByRange(parts, "place").groupBy(F.spark_partition_id()).agg(
        F.min("place").alias("first"), F.max("place").alias("last")).orderBy("first").collect()
    if not edges:
        return placed.select("row.*", F.lit("").alias(result))
    firsts, lasts = [e["first"] for e in edges], [e["last"] for e in edges]
    row_type = placed.schema["row"].dataType.simpleString()
    parsed = placed.mapInArrow(lambda b: _parse(b, firsts, lasts), f"{PARSED}, row {row_type}")
    in_order = parsed.repartitionById(len(edges), F.col("part")).sortWithinPartitions("part", "place")
    return in_order.mapInArrow(_difference, f"row {row_type}, text string").select("row.*", F.col("text").alias(result))
