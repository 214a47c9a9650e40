"""Similarity join of documents on their sets of word n-grams.

Two documents link when the n-grams they share reach a given percentage of the
n-grams either has. The join never lists the pairs of a group of copies:

1. Every document becomes a set of hashed n-grams in one global order. Equal
   sets are one set from here on.
2. Sets that may link are brought together: each is hashed by its lowest
   n-grams in several other orders, and sets with one such hash in common form a
   block with the smallest set among them. A pair right at the threshold has
   none in common once in 100 million times, a closer pair more rarely still.
3. A block's sets are stored in a tree that shares common beginnings. The sets
   walk the tree, adding up the overlap on the way, and leave a branch as soon
   as the n-grams that are left can't reach the threshold, or all sets below are
   connected with it already.
4. The links found connect the sets, and the smallest document id names each
   connected component.

Blocks beyond a fixed size are split, and every two parts meet in one task, so
memory stays bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.blocks import meet
from touchline.llm.text_batches import SpanHashes, lower_ascii, mix, shingle_hashes, text_slices, word_spans
from touchline.operators.graph import connected_components
from touchline.sources.tables import new_run_folder, write_table

SETS_PER_BLOCK = 2000


def ngram_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Each document's distinct word n-grams as ascending hashes.

    A-Z count as a-z. A document of fewer words has one n-gram, all its words;
    one without words has none.
    """
    data = lower_ascii(data)
    begins, ends, firsts = word_spans(data, bounds)
    hashes = SpanHashes(data).of(begins, ends)
    runs = shingle_hashes(hashes, words)
    for low, high in zip(firsts.tolist(), firsts[1:].tolist(), strict=False):
        if high - low >= words:
            yield np.unique(runs[low : high - words + 1])
        elif high > low:
            yield shingle_hashes(hashes[low:high], high - low) + np.uint64(high - low)
        else:
            yield runs[:0]


@lru_cache(maxsize=8)
def _bands(percent: int) -> tuple[int, int, np.ndarray]:
    """Rows and number of bands that a link at ``percent`` % misses altogether once in 10**8 times, and a factor for each row."""
    rows = 6 if percent >= 90 else 5 if percent >= 80 else 3
    alike = (percent / 100) ** rows
    bands = math.ceil(math.log(1e-8) / math.log(1 - alike)) if alike < 1 else 1
    return rows, bands, np.random.default_rng(8).integers(1, 2**63, rows * bands, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_signatures(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the set's lowest n-grams under several orders, band by band."""
    if not len(ngrams):
        return ngrams
    rows, bands, factors = _bands(percent)
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for part in np.array_split(ngrams, len(ngrams) // 1024 + 1):
        np.minimum(lowest, (part[:, None] * factors).min(axis=0), out=lowest)
    return mix(mix(lowest + factors).reshape(bands, rows).sum(axis=1, dtype=np.uint64))


def _name(ngrams: np.ndarray) -> int:
    """One 64-bit hash for the whole set."""
    return int(mix(mix(ngrams + np.uint64(1)).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(ngrams))).view(np.int64)[0])


class _Holders:
    """Which of a block's sets have an n-gram. Lists those that lack it where more than half have it."""

    def __init__(self, ids: np.ndarray, owners: np.ndarray, distinct: int, sets: int) -> None:
        self.sets = sets
        self.common = 2 * np.bincount(ids, minlength=distinct) > sets
        frequent = np.flatnonzero(self.common)
        in_common = self.common[ids]
        lacking = np.ones((len(frequent), sets), dtype=bool)
        lacking[np.searchsorted(frequent, ids[in_common]), owners[in_common]] = False
        rows, lackers = np.nonzero(lacking)
        listed = np.concatenate([ids[~in_common], frequent[rows]])
        order = np.argsort(listed, kind="stable")
        self.listed = np.concatenate([owners[~in_common], lackers])[order]
        self.firsts = np.searchsorted(listed[order], np.arange(distinct + 1))

    def count(self, ids: np.ndarray) -> np.ndarray:
        """For every set, how many of these n-grams it has."""
        common, firsts = self.common[ids], self.firsts[ids]
        lengths = self.firsts[ids + 1] - firsts
        places = np.repeat(firsts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        steps = np.repeat(np.where(common, -1, 1), lengths)
        return np.count_nonzero(common) + np.bincount(self.listed[places], weights=steps, minlength=self.sets).astype(np.int64)


def tree_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between the given sets that connect all that are linked, directly or through others.

    The sets walk the tree together: each node is visited once, with all sets that
    can still reach the threshold below it.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
    ranked = [sets[i] for i in order]
    sizes = np.array([len(s) for s in ranked])
    ends = np.cumsum(sizes)
    nodes = _tree(ranked, sizes.tolist())
    ngrams, ids = np.unique(np.concatenate(ranked), return_inverse=True)
    owners = np.repeat(np.arange(len(ranked)), sizes)
    holders = _Holders(ids, owners, len(ngrams), len(ranked))
    places = owners * len(ngrams) + ids  # ascending, to find how much of a set is left

    links = []
    component = np.arange(len(ranked))
    waiting = [(len(nodes) - 1, 0, component.copy(), np.zeros(len(ranked), dtype=np.int64))]
    while waiting:
        node, depth, walkers, overlap = waiting.pop()
        low, high, stop, children, shortest, longest = nodes[node]
        size = sizes[walkers]
        # Each pair is compared once, when the first of the two meets the other.
        stay = (walkers < high) & (100 * longest >= percent * size) & (100 * size >= percent * shortest)
        below = component[low : high + 1]
        if (below == below[0]).all():
            stay &= component[walkers] != below[0]
        walkers, overlap, size = walkers[stay], overlap[stay], size[stay]
        if not len(walkers):
            continue
        edge = ids[ends[low] - sizes[low] + depth : ends[low] - sizes[low] + stop]
        if len(edge):
            overlap = overlap + holders.count(edge)[walkers]
        if not children:
            linked = walkers[(100 + percent) * overlap >= percent * (size + sizes[low])]
            for group, first in zip(*np.unique(component[linked], return_index=True), strict=True):
                if group != component[low]:
                    links.append((order[linked[first]], order[low]))
                    component[component == group] = component[low]
            continue
        if len(edge):
            left = ends[walkers] - np.searchsorted(places, walkers * len(ngrams) + edge[-1], side="right")
            able = (100 + percent) * (overlap + np.minimum(left, longest - stop)) >= percent * (size + shortest)
            walkers, overlap = walkers[able], overlap[able]
        waiting.extend((child, stop, walkers, overlap) for child in children)
    return links


def _tree(ranked: list[np.ndarray], lengths: list[int]) -> list[tuple]:
    """Nodes of the tree over sorted sets, children before parents: first and last set, depth, children, sizes."""
    nodes: list[tuple] = []

    def close(low: int, high: int, depth: int, children: list[int]) -> int:
        nodes.append((low, high, depth, children, min(lengths[low : high + 1]), max(lengths[low : high + 1])))
        return len(nodes) - 1

    open_nodes: list[list] = [[0, 0, []]]  # first set, depth, children so far
    for i, current in enumerate(ranked):
        leaf = close(i, i, lengths[i], [])
        common = 0
        if i + 1 < len(ranked):
            following = ranked[i + 1]
            both = min(len(current), len(following))
            differ = current[:both] != following[:both]
            common = int(np.argmax(differ)) if differ.any() else both
        first = i
        while open_nodes[-1][1] > common:
            start, depth, children = open_nodes.pop()
            leaf = close(start, i, depth, [*children, leaf])
            first = start
        if i + 1 < len(ranked) and open_nodes[-1][1] < common:
            open_nodes.append([first, common, []])
        open_nodes[-1][2].append(leaf)
    close(0, len(ranked) - 1, 0, open_nodes[0][2])
    return nodes


def link_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The set size and component of every document.

    ``documents`` has doc_id (long) and text; other columns are ignored. Two
    documents link when the n-grams of ``words`` words they share are at least
    ``percent`` % of those that either has. Returns doc_id, n_shingles and
    component_id, the smallest doc_id that links lead to. NULL and blank texts
    have no n-grams and stand alone. Repeated and NULL ids give a row each; a
    group is named by a NULL id only if it has no other. Stores intermediate
    tables under the session's output folder.
    """
    return _groups(documents, words, percent).select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("holder.doc_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group that ``link_documents`` finds: that with the smallest doc_id.

    NULL ids count as the largest. Rows equal in id and text are copies like any
    others. All rows with a NULL or blank text stay.
    """
    groups = _groups(documents, words, percent).filter("n_shingles > 0")
    # Rows that go, and rows that stay but stand in the table more than once.
    marks = (
        groups.groupBy("row_key")
        .agg(F.max(F.col("row_key") == F.col("holder.row_key")).alias("_stays"), F.count(F.lit(1)).alias("_rows"))
        .filter("NOT _stays OR _rows > 1")
        .select(F.col("row_key").alias("_row_key"), "_stays")
    )
    marked = documents.withColumn("_row_key", _row_key()).join(marks, "_row_key", "left")
    repeated = marked.filter("_stays").dropDuplicates(["_row_key"])
    return marked.filter("_stays IS NULL").unionByName(repeated).select(documents.columns)


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _groups(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, row_key and n_shingles of every row, and the holder of its group (NULL without n-grams)."""
    spark = documents.sparkSession
    folder = new_run_folder(spark, "jaccard-join")
    documents = documents.select("doc_id", "text", _row_key().alias("row_key"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in text_slices(batch):
                sizes, names, signatures = [], [], []
                for ngrams in ngram_sets(part.data, part.bounds, words):
                    name = _name(ngrams) if len(ngrams) else None
                    sizes.append(len(ngrams))
                    names.append(name)
                    # Copies that a task meets again need no signatures.
                    signatures.append(None if name is None or name in seen else band_signatures(ngrams, percent).view(np.int64))
                    seen.add(name)
                own = batch.slice(part.first, part.last - part.first)
                columns = [own.column("doc_id"), own.column("row_key"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(signatures, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row_key", "n_shingles", "ngram_set", "signatures"])

    sets = write_table(
        documents.mapInArrow(describe, "doc_id long, row_key long, n_shingles long, ngram_set long, signatures array<long>"), f"{folder}/sets"
    )
    bands = sets.filter("signatures IS NOT NULL").select("ngram_set", F.explode("signatures").alias("signature"))
    shared = (
        bands.groupBy("signature")
        .agg(F.min("ngram_set").alias("block"), F.max("ngram_set").alias("last"))
        .filter(F.col("block") < F.col("last"))
        .drop("last")
    )
    members = write_table(bands.join(shared, "signature").select("block", "ngram_set").distinct(), f"{folder}/members")

    wanted = (
        meet(members, "block", F.col("ngram_set"), SETS_PER_BLOCK)
        .groupBy("ngram_set")
        .agg(F.collect_list(F.struct("block", "low", "high")).alias("meetings"))
    )
    holder = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    holders = sets.filter("ngram_set IS NOT NULL").groupBy("ngram_set").agg(F.min(holder).alias("holder"))
    chosen = wanted.join(holders, "ngram_set").select("ngram_set", "meetings", F.col("holder.row_key").alias("row_key"))
    texts = documents.join(chosen, "row_key").select("ngram_set", "text", "meetings")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = [s.tobytes() for s in ngram_sets(part.data, part.bounds, words)]
                own = batch.slice(part.first, part.last - part.first)
                columns = [own.column("ngram_set"), pa.array(found, pa.binary()), own.column("meetings")]
                yield pa.RecordBatch.from_arrays(columns, names=["ngram_set", "ngrams", "meetings"])

    meeting = "array<struct<block:long,low:int,high:int>>"
    blocks = texts.mapInArrow(spread, f"ngram_set long, ngrams binary, meetings {meeting}").select(
        "ngram_set", "ngrams", F.inline("meetings")
    )

    def link(table: pa.Table) -> pa.Table:
        names = table.column("ngram_set").to_pylist()
        links = tree_links([np.frombuffer(x.as_py(), np.uint64) for x in table.column("ngrams")], percent)
        return pa.table({"src": pa.array([names[a] for a, _ in links], pa.int64()), "dst": pa.array([names[b] for _, b in links], pa.int64())})

    links = write_table(blocks.groupBy("block", "low", "high").applyInArrow(link, "src long, dst long"), f"{folder}/links")
    linked = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    components = connected_components(linked, links).withColumnRenamed("node", "ngram_set")
    named = holders.join(components, "ngram_set", "left").withColumn("component", F.coalesce("component", "ngram_set"))
    smallest = named.groupBy("component").agg(F.min("holder").alias("holder"))
    by_set = named.select("ngram_set", "component").join(smallest, "component").select("ngram_set", "holder")
    return sets.join(by_set, "ngram_set", "left").select("doc_id", "row_key", "n_shingles", "holder")
