"""Text quality by logistic regression on hashed word n-grams.

The model is trained with follow-the-regularised-leader updates, which keep
most weights at exactly zero, on a bounded sample of labelled documents. A
document's score is the sparse dot product of its n-gram counts with the
weights. Training needs one small table in memory; scoring reads every
document once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.sampling import bounded_sample
from touchline.llm.text_batches import SpanHashes, lower_ascii, mix, schema_with, shingle_hashes, text_slices, word_spans

FEATURE_BITS = 18

# From this score on a document counts as good.
GOOD_SCORE = 0.7

# What a word looks like: A for capitals, a for other letters, 0 for digits; other characters as they are.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("a") : ord("z") + 1] = ord("a")
_SHAPE[0x80:] = ord("a")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")


@dataclass
class QualityModel:
    """One weight for each n-gram bucket, and the constant term."""

    weights: np.ndarray
    bias: float


def ngram_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed word n-grams of each document: document index, bucket and value.

    Words count as they are in lower case, one at a time, and by their look
    (`Aa.`, `a*`, or a mark for a repeat of the word before) in runs of one, two
    and three. Values are shares of the document's words, so length has no say.
    """
    begins, ends, firsts = word_spans(data, bounds)
    if not len(begins):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.float32),)
    counts = np.diff(firsts)
    docs = np.repeat(np.arange(len(counts)), counts)
    words = SpanHashes(lower_ascii(data)).of(begins, ends)
    look = _SHAPE[data]
    kept = np.ones(len(look), dtype=bool)
    kept[1:] = look[1:] != look[:-1]
    kept[begins] = True
    shift = np.concatenate([[0], np.cumsum(kept)])
    looks = SpanHashes(look[kept]).of(shift[begins], shift[ends])
    looks[1:][words[1:] == words[:-1]] = np.uint64(1)
    found_docs, found = [docs], [mix(words + np.uint64(7))]
    for size in (1, 2, 3):
        run = shingle_hashes(looks, size)
        inside = docs[: len(run)] == docs[size - 1 :]
        found_docs.append(docs[: len(run)][inside])
        found.append(mix(run[inside] + np.uint64(size)))
    buckets = (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    keys, repeats = np.unique((np.concatenate(found_docs) << FEATURE_BITS) | buckets, return_counts=True)
    owner = keys >> FEATURE_BITS
    return owner, keys & ((1 << FEATURE_BITS) - 1), np.sqrt(repeats / counts[owner]).astype(np.float32)


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    passes: int = 3,
    alpha: float = 0.3,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.1,
) -> QualityModel:
    """Fit a model on the texts of ``documents`` and the ``quality`` (0 or 1) that ``labels`` gives their doc_id.

    At most ``max_documents`` rows of each label take part, those with the
    lowest hash of their id, so the fit needs bounded memory and doesn't depend
    on the order of rows. The constant term follows the numbers of all labels, so
    it doesn't depend on the bound. Rows without a label are ignored. With one label
    only, or no rows, all scores are equal.
    """
    known = labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1))
    sizes = {int(row.quality): row["count"] for row in known.groupBy("quality").count().collect()}
    chosen = bounded_sample(known, "quality", max_documents)
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    examples = []
    features = labelled.mapInArrow(_labelled_features, "doc_id long, quality int, buckets binary, counts binary")
    for row in features.orderBy("doc_id", "quality", "buckets").toLocalIterator():
        examples.append((row.quality, np.frombuffer(row.buckets, np.int32), np.frombuffer(row.counts, np.float32)))
    order = np.random.default_rng(5)
    pull, squares = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    positives = sum(e[0] for e in examples)
    bias = float(np.log((positives + 1) / (len(examples) - positives + 1)))
    for _ in range(passes):
        for k in order.permutation(len(examples)):
            label, buckets, values = examples[k]
            weights = _weights(pull[buckets], squares[buckets], alpha, beta, l1, l2)
            chance = 1 / (1 + np.exp(-np.clip(bias + weights @ values, -35, 35)))
            slope = (chance - label) * values
            growth = (np.sqrt(squares[buckets] + slope**2) - np.sqrt(squares[buckets])) / alpha
            pull[buckets] += slope - growth * weights
            squares[buckets] += slope**2
    # The sample holds fewer of a label than there are: give the scores the odds of the whole table.
    left_out = [np.log((sizes.get(label, 0) + 1) / (min(sizes.get(label, 0), max_documents) + 1)) for label in (0, 1)]
    return QualityModel(_weights(pull, squares, alpha, beta, l1, l2).astype(np.float32), bias + float(left_out[1] - left_out[0]))


def _weights(pull, squares, alpha, beta, l1, l2):
    """The weights that the updates so far imply: zero unless the pull exceeds ``l1``."""
    return -np.sign(pull) * np.maximum(np.abs(pull) - l1, 0) / ((beta + np.sqrt(squares)) / alpha + l2)


def _labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            owner, buckets, values = ngram_features(part.data, part.bounds)
            cuts = np.searchsorted(owner, np.arange(part.last - part.first + 1))
            rows = [(buckets[a:b].astype(np.int32).tobytes(), values[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
            own = batch.slice(part.first, part.last - part.first)
            yield pa.RecordBatch.from_arrays(
                [own.column("doc_id"), own.column("quality"), pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())],
                names=["doc_id", "quality", "buckets", "counts"],
            )


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with a column ``score``: the chance, 0 to 1, that the text is good.

    A text that is NULL or has no words gets the score of the constant term. A column
    named score is replaced; all others are kept.
    """
    rest = documents.drop("score")
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            for part in text_slices(batch):
                owner, buckets, values = ngram_features(part.data, part.bounds)
                total = bias + np.bincount(owner, weights[buckets] * values, part.last - part.first)
                own = batch.slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(1 / (1 + np.exp(-total)))], names=[*own.schema.names, "score"])

    return rest.mapInArrow(scored, schema_with(rest, "score double"))
