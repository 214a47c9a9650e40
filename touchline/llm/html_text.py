"""Main text of web pages: what a host doesn't repeat on many of its pages.

1. Each page is cut into blocks of text. The block sequences of a host's pages
   are joined and their suffixes sorted; long runs of blocks that stand on a
   sizeable share of the host's distinct pages are boilerplate and go.
2. Markup is the check for what the comparison can't see, such as adverts that
   change from page to page: text in menus, footers, forms, adverts, scripts and
   comments goes too.

Pages with equal text count as one page, so mirrors and print versions keep it. A
host of any size is compared in tasks of bounded size: the pages of a large one are
dealt at random to parts, and the share is taken within each part.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.suffix_array import neighbour_prefixes, suffix_array
from touchline.llm.text_batches import schema_with
from touchline.llm.url_filter import url_host
from touchline.sources.tables import new_run_folder, write_table

PAGES_PER_TASK = 4000

# Boilerplate has so many characters in a row, on such a share of the host's pages and on so many at least.
LEAST_CHARACTERS = 40
LEAST_SHARE = 0.3
LEAST_PAGES = 4

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_SPACE = re.compile(r"\s+")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

# Elements that stay within a block of text.
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and words in class, id or role, that never hold main text.
_ASIDE = frozenset("aside button dialog footer form head iframe menu nav select".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo promotion related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
_MAIN = frozenset(["article", "main"])


def page_blocks(page: str) -> list[str]:
    """The page's blocks of text in order, without those in elements that never hold main text.

    Character references are decoded and white space inside a block is one space.
    """
    blocks: list[str] = []
    text: list[str] = []
    open_tags: list[tuple[str, bool, bool]] = []  # name, whether it hides its content, whether in an article
    hidden = main = False
    at = 0

    def close() -> None:
        block = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        if block:
            blocks.append(block)
        text.clear()

    for piece in _PIECE.finditer(page):
        if not hidden:
            text.append(page[at : piece.start()])
        at = piece.end()
        name = (piece[3] or "").lower()
        if not name:
            continue
        if name == "br":
            text.append(" ")
            continue
        if name not in _INLINE:
            close()
        if name in _EMPTY:
            continue
        if piece[2]:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] == name:
                    del open_tags[depth:]
                    break
        elif name not in ("p", "li", "html", "body"):
            names = {w for found in _NAMES.findall(piece[4]) for w in re.split(r"[^a-z]+", found.lower())} if "=" in piece[4] else set()
            inside = main or name in _MAIN
            aside = name in _ASIDE or not names.isdisjoint(_ASIDE_NAMES) or (name == "header" and not main)
            if name not in _INLINE or aside:
                if aside:
                    close()
                open_tags.append((name, hidden or aside, inside))
        hidden, main = (open_tags[-1][1], open_tags[-1][2]) if open_tags else (False, False)
    if not hidden:
        text.append(page[at:])
    close()
    return blocks


def shared_by_many(pages: list[int], shared: np.ndarray, least: int) -> np.ndarray:
    """For suffixes in ascending order, the longest prefix each has in common with suffixes of ``least`` pages.

    ``pages`` names each suffix's page and ``shared`` the length of the prefix it
    shares with the suffix before it. Neighbours are joined from the longest shared
    prefix down, until a group has enough pages.
    """
    best = np.zeros(len(pages), dtype=np.int64)
    other_end = list(range(len(pages)))  # right at the two ends of every group
    found: dict[int, set[int] | None] = {}  # a group's pages by its first place; None: enough
    for right in np.argsort(-shared, kind="stable").tolist():
        length = int(shared[right])
        if not length:
            break
        first, last = other_end[right - 1], other_end[right]
        some, others = found.pop(first, {pages[first]}), found.pop(right, {pages[right]})
        if some is not None and others is not None:
            some, others = (some, others) if len(some) >= len(others) else (others, some)
            some |= others
            enough = len(some) >= least
            if enough:
                best[first : last + 1] = length
        else:
            enough = True
            if some is not None:
                best[first:right] = length
            if others is not None:
                best[right : last + 1] = length
        found[first] = None if enough else some
        other_end[first], other_end[last] = last, first
    return best


def repeated_blocks(pages: list[list[int]], lengths: list[list[int]]) -> list[list[int]]:
    """For each page's block hashes, the places of blocks in long runs that many of the pages have.

    ``lengths`` has the characters of each block. The pages are those of one host,
    all different.
    """
    least = max(LEAST_PAGES, math.ceil(LEAST_SHARE * len(pages)))
    if len(pages) < least:
        return [[] for _ in pages]
    sizes = np.array([len(p) + 1 for p in pages])
    # A number of its own ends each page, so no run crosses pages.
    known: dict[int, int] = {}
    sequence = np.array([b for k, p in enumerate(pages) for b in (*(known.setdefault(x, len(known) + len(pages)) for x in p), k)], dtype=np.int64)
    characters = np.concatenate([[0], np.cumsum([c for p in lengths for c in (*p, 0)])])
    order = suffix_array(sequence)
    ranked = np.asarray(order, dtype=np.int64)
    reach = np.zeros(len(sequence), dtype=np.int64)
    owners = np.repeat(np.arange(len(pages)), sizes)[ranked].tolist()
    reach[ranked] = shared_by_many(owners, neighbour_prefixes(sequence, order)[ranked], least)
    starts = np.flatnonzero(characters[np.arange(len(sequence)) + reach] - characters[:-1] >= LEAST_CHARACTERS)
    change = np.zeros(len(sequence) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + reach[starts], -1)
    covered = np.cumsum(change[:-1]) > 0
    ends = np.cumsum(sizes)
    return [np.flatnonzero(covered[b - n : b - 1]).tolist() for b, n in zip(ends, sizes, strict=True)]


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any others) with text, the main text: blocks joined by an empty line.

    NULL and empty pages have an empty text. A column named text is replaced. Stores
    intermediate tables under the session's output folder.
    """
    folder = new_run_folder(pages.sparkSession, "html-text")
    rest = pages.drop("text", "blocks", "_host", "_stream")
    kept = [c for c in rest.columns if c != "html"]
    keyed = rest.withColumn("_host", url_host(F.col("url")))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                own = batch.slice(first, 200)
                texts = [page_blocks(x.as_py() or "") for x in own.column("html")]
                columns = [*(own.column(c) for c in (*kept, "_host")), pa.array(texts, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "_host", "blocks"])

    parsed = keyed.mapInArrow(parse, schema_with(keyed.select(*kept, "_host"), "blocks array<string>"))
    parsed = write_table(parsed.withColumn("_stream", F.xxhash64("_host", "blocks")), f"{folder}/blocks")

    hashes, lengths = F.transform("blocks", lambda b: F.xxhash64(b)), F.transform("blocks", lambda b: F.length(b))
    streams = parsed.filter(F.size("blocks") > 0).select("_host", "_stream", hashes.alias("hashes"), lengths.alias("lengths"))
    streams = streams.dropDuplicates(["_host", "_stream"])
    parts = streams.groupBy("_host").agg(F.ceil(F.count(F.lit(1)) / PAGES_PER_TASK).alias("_parts"))

    def compare(table: pa.Table) -> pa.Table:
        found = repeated_blocks(table.column("hashes").to_pylist(), table.column("lengths").to_pylist())
        repeated = pa.table({"_stream": table.column("_stream"), "repeated": pa.array(found, pa.list_(pa.int64()))})
        return repeated.filter(pc.greater(pc.list_value_length(repeated.column("repeated")), 0))

    repeated = (
        streams.join(parts, "_host")
        # One column, so that the parts of a host don't stay in the task that counted them.
        .withColumn("_part", F.struct("_host", F.pmod("_stream", "_parts")))
        .groupBy("_part")
        .applyInArrow(compare, "_stream long, repeated array<long>")
    )
    # Stored first, so that its true size decides whether the texts must be shuffled to meet it.
    repeated = write_table(repeated, f"{folder}/repeated")
    unique = F.filter("blocks", lambda b, i: ~F.coalesce(F.array_contains("repeated", i.cast("long")), F.lit(False)))
    return parsed.join(repeated, "_stream", "left").select(*kept, F.array_join(unique, "\n\n").alias("text"))
