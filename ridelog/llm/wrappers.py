"""The main text of web pages, found by wrappers that are inferred for each site.

The pages of a site share a template.  Its *wrapper* is a regular expression
without alternatives over the blocks of a page: elements in order, each of them
perhaps optional or repeated, repeated groups of elements, and slots for text.  It
is inferred by alignment.  The first page is its own wrapper; each further page
is aligned with it, and where the two differ, an element that only one has turns
optional, one that follows itself turns repeated, and a text that differs turns
from part of the template into a slot.

The wrapper shows what single pages do not: which element holds the text that
varies from page to page, and which texts inside it are the same everywhere and
so belong to the template.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridelog.llm.arrow_text import small_batches
from ridelog.llm.page_parts import Block, parse_page
from ridelog.llm.storage import stored

SLOT, GROUP = "#", "()"
TEMPLATE_PAGES = 5  # a text is part of the template when so many different pages have it and no other has a different one
LONGEST_GROUP = 8  # elements in a repeated group
MOST_KINDS = 40  # more kinds of elements side by side are told apart by their tag alone
MAIN_SHARE = 0.7  # the main text lies in an element with this share of the text around it
HEADINGS = ("h1", "h2")
SITES_AT_ONCE = 500  # wrappers that a task holds before it passes them on


@dataclass(slots=True)
class Part:
    """An element (``kind`` is its tag and name), a text slot or a group in a wrapper."""

    kind: str
    optional: bool = False
    repeated: bool = False
    size: int = 0  # characters of text in a slot, over all pages
    text: int | None = None  # hash of a slot's text while all pages agree on it
    pages: list[int] = field(default_factory=list)  # hashes of some pages that have the slot
    inner: list[Part] = field(default_factory=list)

    @property
    def tag(self) -> str:
        return self.kind.partition(" ")[0]

    @property
    def in_template(self) -> bool:
        return self.text is not None and len(self.pages) >= TEMPLATE_PAGES


# -- inference ------------------------------------------------------------------


def kind_of(block: Block) -> str:
    return f"{block.tag} {block.name}" if block.tag else SLOT


def page_wrapper(block: Block, page: int) -> Part:
    """The wrapper of a single page."""
    if not block.tag:
        return Part(SLOT, size=len(block.text), text=zlib.crc32(block.text.encode()), pages=[page])
    return Part(kind_of(block), inner=fold([page_wrapper(b, page) for b in block.inner]))


def merge(a: Part, b: Part) -> Part:
    """The wrapper that fits whatever ``a`` or ``b`` fits; both are of one kind."""
    return Part(
        a.kind, a.optional or b.optional, a.repeated or b.repeated, a.size + b.size, a.text if a.text == b.text else None,
        sorted({*a.pages, *b.pages})[:TEMPLATE_PAGES], align(a.inner, b.inner),
    )


def align(a: list[Part], b: list[Part]) -> list[Part]:
    """Two sequences as one: what only one of them has turns optional."""
    out, i, j = [], 0, 0
    matcher = SequenceMatcher(None, [p.kind for p in a], [p.kind for p in b], autojunk=False)
    for x, y, n in matcher.get_matching_blocks():
        for alone in (*a[i:x], *b[j:y]):
            alone.optional = True
            out.append(alone)
        out += [merge(p, q) for p, q in zip(a[x : x + n], b[y : y + n])]
        i, j = x + n, y + n
    return fold(out)


def fold(parts: list[Part]) -> list[Part]:
    """The sequence with neighbours that repeat, alone or in groups, made one repeated part."""
    for length in range(1, LONGEST_GROUP + 1):
        kinds, out, i = [p.kind for p in parts], [], 0
        while i < len(parts):
            end = i + length
            while kinds[i : i + length] == kinds[end : end + length]:
                end += length
            if end == i + length:
                out.append(parts[i])
                i += 1
                continue
            runs = [parts[k : k + length] for k in range(i, end, length)]
            body = [reduce(merge, same) for same in zip(*runs)]
            if length > 1:
                body = [Part(GROUP, inner=body)]
            body[0].repeated = True
            out += body
            i = end
        parts = out
    if len(parts) <= MOST_KINDS:
        return parts
    # Any order of these: a repeated group in which each kind is optional.
    kinds: dict[str, Part] = {}
    for part in flat(parts):
        part.kind, part.optional = part.tag, True
        kinds[part.kind] = merge(kinds[part.kind], part) if part.kind in kinds else part
    return [Part(GROUP, repeated=True, inner=list(kinds.values()))]


def flat(parts: list[Part]) -> list[Part]:
    """The parts with those of groups in place of the groups."""
    return [q for p in parts for q in (flat(p.inner) if p.kind == GROUP else [p])]


def dump(part: Part) -> list:
    return [part.kind, part.optional, part.repeated, part.size, part.text, part.pages, [dump(p) for p in part.inner]]


def load(values: list) -> Part:
    return Part(*values[:-1], [load(v) for v in values[-1]])


# -- extraction -----------------------------------------------------------------


def varied(part: Part) -> int:
    """Characters of text in a part that do not belong to the template."""
    return (0 if part.in_template else part.size) + sum(varied(p) for p in part.inner)


def main_part(wrapper: Part) -> Part:
    """The innermost element that still holds nearly all text around it and every heading."""
    while True:
        inner = flat(wrapper.inner)
        best = max((p for p in inner if p.kind != SLOT), key=varied, default=None)
        if best is None or varied(best) < MAIN_SHARE * varied(wrapper) or not any(p.kind != SLOT for p in flat(best.inner)):
            return wrapper
        if any(p.tag in HEADINGS and varied(p) for p in inner if p is not best):
            return wrapper
        wrapper = best


def main_blocks(page: Block, wrapper: Part) -> list[str] | None:
    """The texts of a page that lie in the wrapper's main part; ``None`` if the page has no such part."""
    main, found, seen = main_part(wrapper), [], False

    def walk(block: Block, part: Part | None, inside: bool) -> None:
        nonlocal seen
        inside = inside or part is main
        seen = seen or inside
        parts, at = flat(part.inner) if part else [], 0
        for b in block.inner:
            kinds = (kind_of(b), b.tag or SLOT)
            # Onwards from the last match, then from the start for repeated groups.
            order = [*range(at, len(parts)), *range(at)]
            at = next((i for i in order if parts[i].kind in kinds), at)
            match = parts[at] if parts and parts[at].kind in kinds else None
            if b.tag:
                walk(b, match, inside)
            elif inside and not (match and match.in_template):
                found.append(b.text)

    walk(page, wrapper, False)
    return found if seen else None


def main_text(page: str, wrapper: Part) -> str:
    """The main text of a page, its blocks joined by blank lines."""
    blocks = parse_page(page)
    found = main_blocks(blocks, wrapper)
    if found is None:
        found = main_blocks(blocks, page_wrapper(blocks, 0))
    return "\n\n".join(found or [])


# -- jobs -----------------------------------------------------------------------


def _site(url: str = "url"):
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``site, wrapper``: the wrapper of each site, from all its pages.

    Each task aligns the pages it reads, whatever their site, so only wrappers are
    shuffled, and those of a busy site are merged in two steps.
    """

    def align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Part] = {}

        def passed_on() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pydict({"site": list(held), "wrapper": [json.dumps(dump(w)) for w in held.values()]})
            held.clear()
            return out

        for batch in batches:
            for part in small_batches(batch, 1):
                for site, page in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    wrapper = page_wrapper(parse_page(page or ""), zlib.crc32((page or "").encode()))
                    held[site] = merge(held[site], wrapper) if site in held else wrapper
                    if len(held) >= SITES_AT_ONCE:
                        yield passed_on()
        if held:
            yield passed_on()

    def merge_wrappers(rows: pd.DataFrame) -> pd.DataFrame:
        merged = reduce(merge, (load(json.loads(w)) for w in rows["wrapper"]))
        return rows.head(1).assign(wrapper=json.dumps(dump(merged)))

    found = pages.select(_site().alias("site"), F.col("html").cast("string")).mapInArrow(align_pages, "site string, wrapper string")
    dealt = found.withColumn("share", F.spark_partition_id() % 32)
    some = dealt.groupBy("site", "share").applyInPandas(merge_wrappers, dealt.schema).drop("share")
    return some.groupBy("site").applyInPandas(merge_wrappers, some.schema)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every page: the article without menus, notices, adverts, comments and the like.

    Blocks are joined by blank lines; nothing else is dropped or cut.  Null or
    empty pages have an empty text.  Pages without a readable url form a site of
    their own.  Repeated rows each come back, and copies of a page do not count as
    different pages of the template.  Other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, wrapper = None, Part("body")
        for batch in batches:
            for part in small_batches(batch, 2):
                texts = []
                for page, inferred in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                    if inferred != last:
                        last, wrapper = inferred, load(json.loads(inferred))
                    texts.append(main_text(page or "", wrapper))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    wrappers = stored(infer_wrappers(pages), "wrappers")
    rows = pages.select("page_id", "url", F.col("html").cast("string"), _site().alias("site"))
    matched = rows.join(wrappers, "site").select("page_id", "url", "html", "wrapper")
    ids = rows.select("page_id", "url").schema
    return matched.mapInArrow(extract, StructType([*ids, StructField("text", StringType())]))
