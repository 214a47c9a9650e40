"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed byte trigrams, weighted by how rare each is among
the training texts (TF-IDF) and scaled to length 1. The training texts of a
language are clustered, so that a language may have several kinds of text, and
a new text gets the language of the centroid with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.sampling import bounded_sample
from touchline.llm.text_batches import lower_ascii, schema_with, text_slices

BUCKETS = 4096
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Centroids (one row each, of length 1), their languages, and the trigram weights."""

    languages: list[str]
    centroids: np.ndarray
    rarity: np.ndarray


def trigram_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashed byte trigrams of each document in lower case, those without a letter or foreign character left out."""
    size = len(bounds) - 1
    if len(data) < 3:
        return np.zeros((size, BUCKETS), dtype=np.float32)
    data = lower_ascii(data)
    letter = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    wide = np.where(letter, data, 0x20).astype(np.uint32)
    trigrams = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
    document = np.searchsorted(bounds, np.arange(len(trigrams)), side="right") - 1
    good = (np.arange(len(trigrams)) + 3 <= bounds[document + 1]) & (trigrams != 0x202020)
    buckets = ((trigrams[good] * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
    return np.bincount(document[good] * BUCKETS + buckets, minlength=size * BUCKETS).reshape(size, BUCKETS).astype(np.float32)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def train(documents: DataFrame, max_documents: int = 400, clusters: int = 4) -> LanguageModel:
    """Fit centroids on ``documents`` (doc_id, text, lang).

    At most ``max_documents`` texts of each language take part, those with the
    lowest hash of their id. Rows without text or lang are ignored.
    """
    named = documents.filter("lang IS NOT NULL AND text IS NOT NULL")
    chosen = bounded_sample(named.select("doc_id", "lang"), "lang", max_documents)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                counts = trigram_counts(part.data, part.bounds)
                own = batch.slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("lang"), pa.array([c.tobytes() for c in counts], pa.binary())], names=["doc_id", "lang", "counts"])

    texts = named.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "lang", "text")
    rows = texts.mapInArrow(counted, "doc_id long, lang string, counts binary").orderBy("lang", "doc_id", "counts").toLocalIterator()
    languages, vectors = [], []
    for row in rows:
        languages.append(row.lang)
        vectors.append(np.frombuffer(row.counts, np.float32))
    if not vectors:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.ones(BUCKETS, np.float32))
    counts, names = np.array(vectors), np.array(languages)
    rarity = (np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 1).astype(np.float32)
    vectors = _scaled(np.sqrt(counts) * rarity)
    found, of = [], []
    for language in sorted(set(languages)):
        centroids = _cluster(vectors[names == language], clusters)
        found.append(centroids)
        of += [language] * len(centroids)
    return LanguageModel(of, np.concatenate(found), rarity)


def _cluster(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means, started from vectors far from each other."""
    chosen = [0]
    while len(chosen) < min(clusters, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        centroids = _scaled(np.array([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centroids[k] for k in range(len(centroids))]))
    return centroids


def identify(documents: DataFrame, model: LanguageModel, least_cosine: float = 0.2) -> DataFrame:
    """``documents`` with lang_pred, score (the largest cosine, 0 to 1) and rejected.

    A text that is NULL or has no letter is `und` with score 0. A text whose
    score is below ``least_cosine`` is far from all known languages: rejected is true
    and lang_pred names the nearest. Without any known language all are `und`.
    Columns with the new names are replaced.
    """
    rest = documents.drop("lang_pred", "score", "rejected", "_lettered").withColumn("_lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        languages = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in text_slices(batch):
                own = batch.slice(part.first, part.last - part.first)
                known = own.column("_lettered").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
                cosines = _scaled(np.sqrt(trigram_counts(part.data, part.bounds)) * model.rarity) @ model.centroids.T
                best = np.where(known, np.argmax(cosines, axis=1) if model.languages else -1, len(model.languages))
                score = np.where(known, np.clip(cosines.max(axis=1, initial=0), 0, 1), 0).astype(float)
                new = [pa.array(languages[best], pa.string()), pa.array(score), pa.array(score < least_cosine)]
                yield pa.RecordBatch.from_arrays([*own.columns, *new], names=[*own.schema.names, "lang_pred", "score", "rejected"])

    return rest.mapInArrow(identified, schema_with(rest, "lang_pred string, score double, rejected boolean")).drop("_lettered")
