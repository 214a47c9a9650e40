"""Find and remove documents that contain benchmark items.

A document contains an item when some window of as many words as the item has
is similar enough to it: the weights of the five-word shingles they share,
over the weights of all their shingles, reach the threshold (a shingle weighs
as often as it occurs). Windows are compared by 64-bit SimHash fingerprints. An
index over more fingerprint blocks than bits may differ finds every item
within the radius, as one block at least must then be equal, and the exact
similarity decides. Windows that share no shingle with any item can't reach a
threshold above 0 and get no fingerprint.

Documents stay where they are: each task reads its own rows against the
benchmark, which is sent out in blocks of bounded size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.text_batches import SpanHashes, lower_ascii, shingle_hashes, text_slices, word_spans

SHINGLE_WORDS = 5
RADIUS = 24
ITEMS_PER_BLOCK = 20_000

# Fingerprint bits by index block: one block more than the radius, as equal as 64 bits allow.
_BLOCKS = np.array_split(np.arange(64, dtype=np.uint64), RADIUS + 1)


class ItemIndex:
    """Benchmark items with their shingles, fingerprints and the block index."""

    def __init__(self, items: list[tuple[int, str]], threshold: float):
        self.threshold = threshold
        self.ids, self.sizes, self.bags, self.short = [], [], [], {}
        for item, text in items:
            words = _words(text)
            if 0 < len(words) < SHINGLE_WORDS:
                self.short.setdefault(len(words), {}).setdefault(int(shingle_hashes(words, len(words))[0]), []).append(item)
            elif len(words):
                self.ids.append(item)
                self.sizes.append(len(words))
                self.bags.append(shingle_hashes(words, SHINGLE_WORDS))
        self.sizes = np.array(self.sizes, dtype=np.int64)
        self.shingles = np.unique(np.concatenate(self.bags)) if self.bags else np.zeros(0, np.uint64)
        # A table of low bits sorts out nearly all other shingles before the exact search.
        self._seen = np.zeros(1 << 20, dtype=bool)
        self._seen[(self.shingles & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        by_shingle: dict[int, set[int]] = {}
        for size, bag in zip(self.sizes.tolist(), self.bags, strict=True):
            for shingle in bag.tolist():
                by_shingle.setdefault(shingle, set()).add(size)
        self.sizes_by_shingle = by_shingle
        self.prints = np.array([_fingerprints(bag, np.array([0]), len(bag))[0] for bag in self.bags], dtype=np.uint64)
        self.tables = []
        for block in _BLOCKS if self.bags else ():
            table = np.zeros((1 << len(block), len(self.bags)), dtype=bool)
            table[_block_values(self.prints, block), np.arange(len(self.bags))] = True
            self.tables.append(np.packbits(table, axis=1))

    def hits(self, shingles: np.ndarray) -> np.ndarray:
        """Positions of the shingles that occur in an item."""
        maybe = np.flatnonzero(self._seen[(shingles & np.uint64((1 << 20) - 1)).astype(np.int64)])
        return maybe[np.isin(shingles[maybe], self.shingles)]

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a given fingerprint and an item whose fingerprints differ in at most RADIUS bits."""
        found = reduce(np.bitwise_or, (t[_block_values(prints, b)] for t, b in zip(self.tables, _BLOCKS, strict=True)))
        windows, items = np.nonzero(np.unpackbits(found, axis=1, count=len(self.bags)))
        close = np.bitwise_count(prints[windows] ^ self.prints[items]) <= RADIUS
        return windows[close], items[close]

    def matches(self, words: np.ndarray, shingles: np.ndarray, hits: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """The best window for each item that a document contains: similarity, first word, words."""
        best: dict[int, tuple[float, int, int]] = {}

        def keep(item: int, similarity: float, first: int, size: int) -> None:
            if similarity >= self.threshold and (item not in best or similarity > best[item][0]):
                best[item] = (similarity, first, size)

        starts: dict[int, list[np.ndarray]] = {}
        for p in hits.tolist():
            for size in self.sizes_by_shingle[int(shingles[p])]:
                starts.setdefault(size, []).append(np.arange(p - size + SHINGLE_WORDS, p + 1))
        for size, near in starts.items():
            run = size - SHINGLE_WORDS + 1
            # A window cut short by the document's end is compared as far as it goes.
            first = np.unique(np.clip(np.concatenate(near), 0, max(0, len(shingles) - run)))
            for part in np.array_split(first, len(first) // 4096 + 1):
                windows, items = self.near(_fingerprints(shingles, part, run))
                for w, i in zip(windows.tolist(), items.tolist(), strict=True):
                    if self.sizes[i] == size:
                        keep(self.ids[i], _similarity(shingles[part[w] : part[w] + run], self.bags[i]), int(part[w]), size)
        for size, known in self.short.items():
            for p, value in enumerate(shingle_hashes(words, size).tolist()):
                for item in known.get(value, ()):
                    keep(item, 1.0, p, size)
        return best


def _words(text: str) -> np.ndarray:
    data = lower_ascii(np.frombuffer((text or "").encode(), dtype=np.uint8))
    begins, ends, _ = word_spans(data, np.array([0, len(data)]))
    return SpanHashes(data).of(begins, ends)


def _fingerprints(shingles: np.ndarray, starts: np.ndarray, run: int) -> np.ndarray:
    """SimHash fingerprints of the windows of ``run`` shingles from each start."""
    low = int(starts[0])
    part = shingles[low : int(starts[-1]) + run]
    bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int32) * 2 - 1
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    total = sums[np.minimum(starts - low + run, len(part))] - sums[starts - low]
    return np.packbits(total > 0, axis=1, bitorder="little").view(np.uint64)[:, 0]


def _block_values(prints: np.ndarray, block: np.ndarray) -> np.ndarray:
    return ((prints >> block[0]) & np.uint64((1 << len(block)) - 1)).astype(np.int64)


def _similarity(some: np.ndarray, others: np.ndarray) -> float:
    left, right = Counter(some.tolist()), Counter(others.tolist())
    shared = (left & right).total()
    return shared / (left.total() + right.total() - shared)


def _search(batch: pa.RecordBatch, index: ItemIndex) -> Iterator[tuple[int, dict[int, tuple[float, int, int]]]]:
    """Row number and matches of every row of the batch that contains an item."""
    for part in text_slices(batch):
        data = lower_ascii(part.data)
        begins, ends, firsts = word_spans(data, part.bounds)
        words = SpanHashes(data).of(begins, ends)
        shingles = shingle_hashes(words, SHINGLE_WORDS)
        hits = index.hits(shingles)
        row_of = np.searchsorted(firsts, hits, side="right") - 1
        inside = hits + SHINGLE_WORDS <= firsts[row_of + 1] if len(hits) else np.zeros(0, bool)
        hits, row_of = hits[inside], row_of[inside]
        rows = range(part.last - part.first) if index.short else np.unique(row_of).tolist()
        for row in rows:
            low, high = int(firsts[row]), int(firsts[row + 1])
            own = hits[np.searchsorted(row_of, row) : np.searchsorted(row_of, row, side="right")] - low
            found = index.matches(words[low:high], shingles[low : max(low, high - SHINGLE_WORDS + 1)], own)
            if found:
                yield part.first + row, found


def _item_blocks(benchmark: DataFrame, threshold: float) -> Iterator:
    """Broadcast indexes of up to ITEMS_PER_BLOCK items, so memory doesn't grow with the benchmark."""
    items = ((r.item_id, r.text) for r in benchmark.select("item_id", "text").toLocalIterator() if r.text is not None)
    for block in batched(items, ITEMS_PER_BLOCK):
        yield benchmark.sparkSession.sparkContext.broadcast((list(block), threshold))


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. Returns doc_id, item_id, similarity (of the best
    window), first_word (its 0-based place) and n_words. Upper and lower case
    A-Z are equal. Items of under five words match where their exact words
    stand; NULL and blank items and documents match nothing.
    """
    schema = "doc_id long, item_id long, similarity double, first_word long, n_words long"
    found = []
    for shared in _item_blocks(benchmark, threshold):

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(*shared.value)
            for batch in batches:
                ids = batch.column("doc_id")
                rows = [(ids[row].as_py(), item, *match) for row, matches in _search(batch, index) for item, match in sorted(matches.items(), key=str)]
                columns = list(zip(*rows, strict=True)) or [()] * 5
                types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "item_id", "similarity", "first_word", "n_words"])

        found.append(documents.select("doc_id", "text").mapInArrow(search, schema))
    return reduce(DataFrame.unionByName, found) if found else documents.sparkSession.createDataFrame([], schema)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``documents`` without those that contain a benchmark item; all columns stay.

    Items are found as in ``find_benchmark_items``. Rows with NULL text are kept.
    """
    kept = documents
    for shared in _item_blocks(benchmark, threshold):

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(*shared.value)
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[row for row, _ in _search(batch, index)]] = False
                yield batch.filter(pa.array(keep))

        kept = kept.mapInArrow(clean, documents.schema)
    return kept
