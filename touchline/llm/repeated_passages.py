"""Find and cut byte strings of a given length that occur more than once in a corpus.

1. Every window of that length is assigned to the lowest-hashed short string in
   it, its anchor. Equal windows have equal anchors at the same place, so all
   windows of one anchor form a region of text, and only regions with equal
   anchors need comparing. Equal regions are counted, not compared.
2. Different regions with one anchor meet in a task. It cuts them into phrases at
   places that the text alone decides, sorts all suffixes of the phrase sequence
   and so learns how far each one is repeated elsewhere.
3. Windows whose phrases are repeated are compared byte for byte, by hash.

Texts are shuffled twice (to take regions out, to cut repeats out); all other
tables are narrow. Copies of a text count as repeats but are worked on once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.blocks import meet
from touchline.llm.suffix_array import common_prefixes, suffix_array
from touchline.llm.text_batches import SpanHashes, schema_with, text_slices
from touchline.sources.tables import new_run_folder, write_table

ANCHOR_BYTES = 32
PHRASE_BITS = 6  # phrases of 2**6 bytes on average
REGIONS_PER_TASK = 8_000


def anchored_regions(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """All windows of ``length`` bytes, grouped by anchor.

    Returns for each region its document, first window, number of windows,
    anchor hash and text hash. A region's text ends ``length - 1`` bytes after
    the start of its last window.
    """
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = SpanHashes(data)
    places = np.arange(len(data) - ANCHOR_BYTES + 1)
    ranked = (hashes.of(places, places + ANCHOR_BYTES) & ~np.uint64(0xFFFFFFFF)) | places.astype(np.uint64)
    lowest, width, wanted = ranked, 1, length - ANCHOR_BYTES + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    windows = np.maximum(np.diff(bounds) - length + 1, 0)
    before = np.cumsum(windows) - windows
    starts = np.arange(windows.sum()) + np.repeat(bounds[:-1] - before, windows)
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    anchors = (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)])
    first, count, anchor = starts[new], np.diff(np.append(new, len(starts))), anchors[new]
    document = np.searchsorted(bounds, first, side="right") - 1
    return document, first, count, hashes.of(anchor, anchor + ANCHOR_BYTES), hashes.of(first, first + count + length - 1)


def repeated_windows(regions: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that occur more than once in the given texts: text, first and last window."""
    sizes = np.array([len(r) for r in regions])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    data = np.frombuffer(b"".join(regions), dtype=np.uint8)
    hashes = SpanHashes(data)

    last_eight = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    cuts = np.flatnonzero((last_eight * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PHRASE_BITS) == 0) + 8
    owner = np.searchsorted(bounds, cuts, side="left") - 1
    inside = cuts - 8 >= bounds[owner]
    cuts, owner = cuts[inside], owner[inside]
    # The phrase after a region's last cut isn't whole, so it matches nothing.
    whole = np.append(owner[1:] == owner[:-1], False)[: len(cuts)]
    following = np.append(cuts[1:], 0)[: len(cuts)]
    phrases = np.arange(len(cuts), dtype=np.uint64)
    phrases[whole] = hashes.of(cuts[whole], following[whole])
    weights = np.where(whole, following - cuts, 0)
    reach = common_prefixes(phrases, suffix_array(phrases), weights)

    windows = np.maximum(sizes - length + 1, 0)
    before = np.cumsum(windows) - windows
    starts = np.arange(windows.sum()) + np.repeat(bounds[:-1] - before, windows)
    if len(cuts):
        first = np.searchsorted(cuts, starts + 8)
        last = np.searchsorted(cuts, starts + length, side="right") - 1
        known = np.flatnonzero(last > first)
        apart = known[reach[first[known]] < cuts[last[known]] - cuts[first[known]]]
        starts = np.delete(starts, apart)
    _, name, count = np.unique(hashes.of(starts, starts + length), return_inverse=True, return_counts=True)
    starts = starts[count[name] > 1]
    text = np.searchsorted(bounds, starts, side="right") - 1
    new = np.r_[True, (starts[1:] != starts[:-1] + 1) | (text[1:] != text[:-1])][: len(starts)]
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(starts))[: len(head)] - 1
    return text[head], starts[head] - bounds[text[head]], starts[tail] - bounds[text[head]]


def cut_repeats(documents: DataFrame, length: int = 400, whole_characters: bool = False) -> DataFrame:
    """``documents`` without the bytes covered by a ``length``-byte string that also starts elsewhere.

    Every text counts as its UTF-8 bytes (NULL: none), strings never cross
    documents, and all copies go, the first included. Whether a string repeats
    is judged on the given texts. Adds removed (the byte ranges cut, in order, as
    structs of start and end) and kept (the bytes left); columns with these
    names are replaced. With ``whole_characters``, cuts grow to whole characters, so
    that kept is valid text. ``length`` is 64 at least. Stores intermediate tables
    under the session's output folder.
    """
    if length < 2 * ANCHOR_BYTES:
        raise ValueError(f"length must be {2 * ANCHOR_BYTES} at least")
    spark = documents.sparkSession
    folder = new_run_folder(spark, "repeated-passages")
    rest = documents.drop("removed", "kept", "_text_key")
    own_columns = rest.columns
    long_texts = rest.select(F.xxhash64("text").alias("text_key"), "text").filter(F.octet_length("text") >= length)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        numbers = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for part in text_slices(batch):
                document, first, windows, anchor, region = anchored_regions(part.data, part.bounds, length)
                keys = batch.column("text_key").slice(part.first, part.last - part.first).to_numpy()
                # A text's second copy in a task is told apart, but its further copies add nothing.
                fresh = np.array([key not in seen and not seen.add(key) for key in keys.tolist()])
                own = fresh[document]
                places = _by_region(keys[document[own]], (first - part.bounds[document])[own], windows[own], anchor[own].view(np.int64), region[own].view(np.int64))
                yield places.append_column("slice", pa.array(np.full(places.num_rows, next(numbers))))

    places = write_table(
        long_texts.mapInArrow(find, "anchor long, region long, windows long, texts array<struct<text_key:long,first:long>>, slice long"), f"{folder}/places"
    )
    regions = places.groupBy("anchor", "region").agg(
        F.min(F.array_min("texts")).alias("place"), F.max(F.array_max("texts")).alias("other"), F.max("windows").alias("windows")
    )
    repeated = (F.col("place") != F.col("other")).alias("repeated")
    regions = write_table(regions.select("anchor", "region", "place", "windows", repeated), f"{folder}/regions")
    compared = regions.groupBy("anchor").agg(F.min("region").alias("a"), F.max("region").alias("b")).filter("a < b").select("anchor")

    wanted = (
        regions.join(compared, "anchor")
        .groupBy(F.col("place.text_key").alias("text_key"))
        .agg(F.collect_list(F.struct("anchor", "region", "repeated", "place.first", "windows")).alias("wanted"))
    )

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py().encode()
                own = batch.column("wanted")[row].as_py()
                columns = [[w["anchor"] for w in own], [w["region"] for w in own], [w["repeated"] for w in own], [text[w["first"] : w["first"] + w["windows"] + length - 1] for w in own]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.bool_(), pa.binary()), strict=True)], names=["anchor", "region", "repeated", "bytes"])

    # The join has brought all copies of a text together, so keeping one costs no further shuffle.
    sources = long_texts.join(wanted, "text_key").groupBy("text_key").agg(F.first("text").alias("text"), F.first("wanted").alias("wanted"))
    texts = write_table(
        sources.mapInArrow(take_out, "anchor long, region long, repeated boolean, bytes binary"), f"{folder}/texts"
    )
    tasks = texts.count() // REGIONS_PER_TASK + 1
    met = meet(texts, "anchor", F.col("region"), REGIONS_PER_TASK)
    task = F.when(F.col("high") == 0, F.pmod(F.xxhash64("anchor"), F.lit(tasks))).otherwise(F.col("anchor"))

    def compare(table: pa.Table) -> pa.Table:
        text, first, last = repeated_windows(table.column("bytes").to_pylist(), length)
        # Regions that repeat as a whole are there for the others to be compared with.
        partly = ~table.column("repeated").to_numpy()[text]
        found = table.select(["anchor", "region"]).take(pa.array(text[partly]))
        return found.append_column("start", pa.array(first[partly], pa.int64())).append_column("end", pa.array(last[partly] + length, pa.int64()))

    span = F.struct("start", "end")
    partly = (
        met.withColumn("task", task)
        .groupBy("task", "low", "high")
        .applyInArrow(compare, "anchor long, region long, start long, end long")
        .groupBy("anchor", "region")
        .agg(F.collect_set(span).alias("spans"))
    )
    entire = F.struct(F.lit(0).cast("long").alias("start"), (F.col("windows") + length - 1).alias("end"))
    entirely = regions.filter("repeated").select("anchor", "region", F.array(entire).alias("spans"))
    copies = long_texts.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"), F.max(F.octet_length("text").cast("long")).alias("size"))
    copies = write_table(copies, f"{folder}/copies")
    spans = (
        places.select("anchor", "region", "texts", "slice")
        .join(partly.unionByName(entirely), ["anchor", "region"])
        # A slice has all of a text, so its regions need not be dealt to their texts one by one.
        .groupBy("slice")
        .applyInArrow(_by_text, "text_key long, removed array<struct<start:long,end:long>>")
        # A text with copies goes whole, wherever else its parts stand. Any other is in one slice.
        .join(copies.filter("copies > 1"), "text_key", "left_anti")
    )
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end")))
    cuts = copies.join(spans, "text_key", "left").select(
        F.col("text_key").alias("_text_key"), F.when(F.col("copies") > 1, whole).otherwise(F.col("removed")).alias("removed")
    ).filter("removed IS NOT NULL")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed, kept = batch.column("text"), [], []
            for row, ranges in enumerate(batch.column("removed")):
                text = (texts[row].as_py() or "").encode()
                found = [(r["start"], r["end"]) for r in ranges.as_py() or ()]
                merged = _merged([_whole_characters(text, *r) for r in found] if whole_characters else found)
                removed.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join(text[a:b] for a, b in zip([0, *(b for _, b in merged)], [*(a for a, _ in merged), len(text)], strict=True)))
            own = batch.select(own_columns)
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(removed, spans_type), pa.array(kept, pa.binary())], names=[*own.schema.names, "removed", "kept"])

    keyed = rest.withColumn("_text_key", F.xxhash64("text"))
    return keyed.join(cuts, "_text_key", "left").drop("_text_key").mapInArrow(
        cut, schema_with(rest, "removed array<struct<start:long,end:long>>, kept binary")
    )


def _by_region(text_key: np.ndarray, first: np.ndarray, windows: np.ndarray, anchor: np.ndarray, region: np.ndarray) -> pa.RecordBatch:
    """One row for all places of a slice where the same region stands."""
    order = np.lexsort((region, anchor))
    anchor, region = anchor[order], region[order]
    heads = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (region[1:] != region[:-1])][: len(order)])
    places = pa.StructArray.from_arrays([pa.array(text_key[order]), pa.array(first[order])], names=["text_key", "first"])
    texts = pa.ListArray.from_arrays(pa.array(np.append(heads, len(order)), pa.int32()), places)
    columns = [*(pa.array(c[heads], pa.int64()) for c in (anchor, region, windows[order])), texts]
    return pa.RecordBatch.from_arrays(columns, names=["anchor", "region", "windows", "texts"])


def _by_text(table: pa.Table) -> pa.Table:
    """For the repeated regions of a slice, one row for each text with the ranges to remove, merged and in order."""
    places, spans = (table.column(c).combine_chunks() for c in ("texts", "spans"))
    region = pc.list_parent_indices(places).to_numpy()
    text_key, first = (pc.struct_field(pc.list_flatten(places), c).to_numpy() for c in ("text_key", "first"))
    start, end = (pc.struct_field(pc.list_flatten(spans), c).to_numpy() for c in ("start", "end"))
    # Every place of a region meets every span of that region.
    sizes = pc.list_value_length(spans).to_numpy().astype(np.int64)
    each = sizes[region]
    place = np.repeat(np.arange(len(region)), each)
    span = np.repeat((np.cumsum(sizes) - sizes)[region] - np.cumsum(each) + each, each) + np.arange(each.sum())
    keys, text = np.unique(text_key[place], return_inverse=True)
    # Texts are laid out one after another, far enough apart that their ranges never touch.
    start, end = ((text << 32) + first[place] + x[span] for x in (start, end))
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    heads = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]][: len(order)])
    owner = text[order][heads]
    low, high = start[heads] - (owner << 32), reach[np.append(heads[1:], len(order))[: len(heads)] - 1] - (owner << 32)
    ranges = pa.StructArray.from_arrays([pa.array(low), pa.array(high)], names=["start", "end"])
    bounds = np.searchsorted(owner, np.arange(len(keys) + 1))
    return pa.table({"text_key": pa.array(keys), "removed": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ranges)})


def _whole_characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The range, grown until neither end lies inside a UTF-8 character."""
    while start > 0 and text[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges in order, those that touch or overlap as one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
