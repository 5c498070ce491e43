"""Main text of web pages, by differencing pages with neighbouring URLs.

Pages of a host that lie near each other share a template. In order of host and URL path,
each page is aligned by longest common subsequence with the nearest pages of its host
whose lines differ from its own, and lines that they share go. Pages that have most of
its text are likely copies and come last in that choice.

Menus and adverts that a site fills anew for every page are not shared, and an article
may quote a line that a neighbour has too. Markup is a further sign: lines inside
navigation, footers, adverts, forms and the like go, and a line inside an article element
goes only if both of the closest pages share it. Where they share most of the article,
it is the same article and stays. A page that would lose all of its text keeps it.

Pages are dealt out by stretches of that order, so a host of any size spreads over many
partitions. The pages around a stretch are sent along with it, so the result doesn't
depend on the number of partitions.

Defined results: null html is empty and has an empty text; a null url is on a host of its
own; a page without others on its host loses no shared lines; repeated rows are handled
alike; further columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import deque
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.partitions import shuffle_partitions
from fleetlens.llm.text import saved
from fleetlens.plans.session import ship_package

#: Elements whose content is never text.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "object", "canvas", "select", "button", "audio", "video"}
#: Elements around the article.
FRAME = {"head", "nav", "footer", "aside", "form", "dialog", "menu"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Words in class, id or role that mark a part around the article.
PARTS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie", "cookies", "consent", "notice",
         "newsletter", "subscribe", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "comment", "comments", "share",
         "social", "related", "popup", "modal", "footer", "contentinfo", "complementary", "search"}

#: Differing pages that a page meets on each side.
NEAR = 2

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORDS = re.compile(r"[a-z]+")


def _part(attributes: str) -> int:
    """2 if a whole class, id or role names a part around the article, 1 if only a word in it does, else 0."""
    if "=" not in attributes:
        return 0
    names = [_WORDS.findall(x) for value in _NAMES.findall(attributes) for x in value.lower().split()]
    return max((2 if PARTS.issuperset(x) else 0 if PARTS.isdisjoint(x) else 1 for x in names if x), default=0)


def text_lines(page: str) -> list[tuple[str, bool]]:
    """The page's blocks of text outside menus and the like, each with whether an article element holds it.

    A part that holds the page's longest article is no menu, whatever it is called. Within an
    article, and on pages without one, only a whole name marks a part.
    """
    lines, parts, at = [], [], 0
    # Open elements, each with the parts around its text (place, and whether a whole name marks it), its article's number
    # and whether it is a marked inline element, whose own text is left out of the block around it.
    stack: list[tuple[str, tuple, int, bool]] = [("", (), 0, False)]
    around, sizes = {0: ()}, {0: 0}

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, marks, article, _ = next(x for x in reversed(stack) if not x[3])
            lines.append((text, marks, article))
            sizes[article] += len(text)

    while m := _TAG.search(page, at):
        if m.start() > at and not stack[-1][3]:
            parts.append(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        name = m[2].lower()
        if name not in INLINE:
            end_block()
        if m[1]:
            if name not in INLINE and any(x[0] == name for x in stack):
                while stack.pop()[0] != name:
                    pass
            elif name in INLINE and stack[-1][0] == name:
                stack.pop()
        elif name in RAW:
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif name not in VOID:
            _, marks, article, inline = stack[-1]
            marked = _part(m[3])
            if name in INLINE:
                if marked == 2:  # only a marked inline element needs its end
                    stack.append((name, (*marks, (at, True)), article, True))
                elif inline and stack[-1][0] == name:
                    stack.append((name, marks, article, True))
                continue
            if stack[-1][0] == "p" or name == "body" and stack[-1][0] == "head":
                stack.pop()
            _, marks, article, _ = stack[-1]
            if name in FRAME or name == "header" and not article:
                marked = 2
            if name != "body" and (marked == 2 or marked and not article):
                marks = (*marks, (at, marked == 2))
            if name in ("article", "main") and not article:
                article = len(sizes)
                around[article], sizes[article] = marks, 0
            stack.append((name, marks, article, False))
    if not stack[-1][3]:
        parts.append(page[at:])
    end_block()
    longest = max(sizes.keys() - {0}, key=lambda k: (sizes[k], -k), default=0)
    cleared = set(around[longest])
    return [(text, article > 0) for text, marks, article in lines if not any(x not in cleared and (x[1] or longest) for x in marks)]


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``."""
    both = set(a) & set(b)
    x, b = [i for i, line in enumerate(a) if line in both], [line for line in b if line in both]
    places: dict[str, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    # Rows of the usual table as bits: a zero at j means that the length grows there.
    row = full = (1 << len(b)) - 1
    rows = [row]
    for i in x:
        hit = row & places[a[i]]
        row = ((row + hit) | (row - hit)) & full
        rows.append(row)
    found, j = set(), len(b)
    for k in range(len(x), 0, -1):
        grown = ~rows[k] & ((1 << j) - 1)
        if grown.bit_count() > (~rows[k - 1] & ((1 << j) - 1)).bit_count():
            found.add(x[k - 1])
            j = grown.bit_length() - 1
    return found


def main_text(lines: list[tuple[str, bool]], neighbours: list[list[tuple[str, bool]]]) -> str:
    """The lines less those of the template that the page shares with its neighbours (the most alike path first)."""
    texts = [t for t, _ in lines]
    size = lambda places: sum(len(texts[i]) for i in places)
    shared = [common_lines(texts, [t for t, _ in x]) for x in neighbours]
    shared.sort(key=lambda x: 2 * size(x) > size(range(len(texts))))
    article = {i for i, (_, inside) in enumerate(lines) if inside}
    gone = shared[0] - article if shared else set()
    quoted = article.intersection(*shared[:2]) if shared else set()
    if 2 * size(quoted) <= size(article):
        gone |= quoted
    return " ".join([t for i, t in enumerate(texts) if i not in gone] or texts)


def _alike(a: str, b: str) -> int:
    """Length of the common start of two paths."""
    n = 0
    for x, y in zip(a, b, strict=False):
        if x != y:
            break
        n += 1
    return n


def _digest(lines: list[tuple[str, bool]]) -> bytes:
    return blake2b(repr(lines).encode("utf-8", "replace"), digest_size=16).digest()


def _keys(batches):
    for batch in batches:
        digests = [_digest(text_lines(x or "")) for x in batch.column(3).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(digests, pa.binary())], ["host", "path", "page_id", "lines"])


def _place(host: str, path: str, page_id: int | None, lines: bytes) -> tuple:
    """A page's place in the order that Spark sorts by."""
    return host, path, page_id is not None, page_id or 0, lines


def _nearest(places) -> list[tuple]:
    """The first places with different lines on the first one's host, one more than a page meets."""
    found: dict[bytes, tuple] = {}
    for place in places:
        if found and place[0] != next(iter(found.values()))[0] or len(found) > NEAR:
            break
        found.setdefault(place[4], place)
    return list(found.values())


def _ends(batches):
    """The places at both ends of a partition, from the end inwards."""
    first, last, head_done = {}, {}, False
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            place = _place(*row)
            if not head_done:
                head_done = bool(first) and place[0] != next(iter(first.values()))[0] or len(first) > NEAR
                if not head_done:
                    first.setdefault(place[4], place)
            if last and place[0] != next(reversed(last.values()))[0]:
                last = {}
            last.pop(place[4], None)
            last[place[4]] = place
            if len(last) > NEAR + 1:
                del last[next(iter(last))]
    if first:
        rows = [(side, k, *p) for side, places in ((0, first.values()), (1, reversed(last.values()))) for k, p in enumerate(places)]
        names = ["side", "k", "host", "path", "has_id", "page_id", "lines"]
        types = [pa.int32(), pa.int32(), pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _stretches(keys: DataFrame, n: int) -> tuple[list[tuple], dict[tuple, list[int]]]:
    """Where each of up to n stretches of the pages' order starts, and the stretches that a page around them is sent to as well."""
    order = ["host", "path", "page_id", "lines"]
    ends = keys.repartitionByRange(n, *order).sortWithinPartitions(*order).mapInArrow(
        _ends, "side int, k int, host string, path string, has_id boolean, page_id long, lines binary")
    found: dict[int, tuple[list, list]] = {}
    for part, side, _, *place in sorted(tuple(r) for r in ends.select(F.spark_partition_id(), "*").collect()):
        place[4] = bytes(place[4])
        found.setdefault(part, ([], []))[side].append(tuple(place))
    parts, around = sorted(found.values(), key=lambda x: x[0][0]), {}
    for i, (first, last) in enumerate(parts):
        before = _nearest(p for p in _from(first[0], (x[1] for x in reversed(parts[:i]))))
        after = _nearest(p for p in _from(last[0], (x[0] for x in parts[i + 1:])))
        for place in {*before, *after}:
            around.setdefault(place, []).append(i)
    return [x[0][0] for x in parts], around


def _from(edge: tuple, parts):
    """Places of the edge's host in the following parts; none once another host begins."""
    for places in parts:
        if places[0][0] != edge[0]:
            return
        yield from places


def _deal(starts: list[tuple], around: dict[tuple, list[int]]):
    """Sends each page's lines to its stretch, and to those that it lies next to."""
    shape = pa.schema([("stretch", pa.int32()), ("own", pa.bool_()), ("host", pa.string()), ("path", pa.string()), ("page_id", pa.int64()),
                       ("lines", pa.binary()), ("url", pa.string()), ("texts", pa.list_(pa.string())), ("inside", pa.list_(pa.bool_()))])

    def deal(batches):
        for whole in batches:
            for start in range(0, len(whole), 500):
                rows = []
                for host, path, page_id, page, url in zip(*(c.to_pylist() for c in whole.slice(start, 500).columns), strict=True):
                    lines = text_lines(page or "")
                    place = _place(host, path, page_id, _digest(lines))
                    row = host, path, page_id, place[4], url, [t for t, _ in lines], [x for _, x in lines]
                    rows.append((max(0, bisect_right(starts, place) - 1), True, *row))
                    rows.extend((i, False, *row) for i in around.get(place, ()))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), shape, strict=True)], schema=shape)

    return deal


def _extract(batches):
    """Pages arrive in order; each waits until enough differing ones of its host have come after it."""

    def pages():
        for batch in batches:
            for _, own, host, path, page_id, digest, url, texts, inside in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield own, host, path, page_id, digest, url, list(zip(texts, inside, strict=True))

    def differing(page, others):
        found = {}
        for x in others:
            if x[4] != page[4]:
                found.setdefault(x[4], x)
                if len(found) == NEAR:
                    break
        return list(found.values())

    def rows():
        before, waiting, kinds = {}, deque(), {}  # the last differing pages, those without a text yet, and their lines
        last = (None, None)

        def first():
            nonlocal last
            page = waiting.popleft()
            own, host, path, page_id, digest, url, lines = page
            kinds[digest][1] -= 1
            if not kinds[digest][1]:
                del kinds[digest]
            if own:
                near = differing(page, reversed(before.values())) + differing(page, waiting) if host else []
                near.sort(key=lambda x: -_alike(x[2], path))
                key = digest, [x[4] for x in near]
                if last[0] != key:
                    last = key, main_text(lines, [x[6] for x in near])
                yield page_id, url, last[1], len(last[1])
            before.pop(digest, None)
            before[digest] = page
            if len(before) > NEAR + 1:
                del before[next(iter(before))]

        for page in pages():
            if waiting and waiting[-1][1] != page[1] or not waiting and before and next(iter(before.values()))[1] != page[1]:
                while waiting:
                    yield from first()
                before.clear()
            kind = kinds.setdefault(page[4], [page[6], 0])
            kind[1] += 1
            waiting.append((*page[:6], kind[0]))  # copies hold their lines once
            while len(kinds) > NEAR or not page[1]:
                if not waiting:
                    break
                yield from first()
        while waiting:
            yield from first()

    shape = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])
    held, size = [], 0
    for row in rows():
        held.append(row)
        size += row[3]
        if size > 4_000_000 or len(held) == 5000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), shape, strict=True)], schema=shape)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), shape, strict=True)], schema=shape)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Per row: page_id, url, text (the main text, empty if there is none) and n_chars."""
    ship_package(pages.sparkSession)
    url = F.coalesce("url", F.lit(""))
    pages = pages.select(F.lower(F.regexp_extract(url, r"^[^/?#]*//([^/?#]*)", 1)).alias("host"),
                         F.regexp_extract(url, r"^[^/?#]*//[^/?#]*([^?#]*)", 1).alias("path"), F.col("page_id").cast("long").alias("page_id"), "html", "url")
    keys = saved(pages.drop("url").mapInArrow(_keys, "host string, path string, page_id long, lines binary"))
    n = shuffle_partitions(pages.sparkSession)
    starts, around = _stretches(keys, n)
    dealt = pages.mapInArrow(_deal(starts, around), "stretch int, own boolean, host string, path string, page_id long, lines binary, url string, "
                                                    "texts array<string>, inside array<boolean>")
    ordered = dealt.repartitionById(max(1, len(starts)), "stretch").sortWithinPartitions("host", "path", "page_id", "lines")
    return ordered.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
