"""Quality rules from how well a public vocabulary fits a text.

Ordinary prose needs about as many tokens for its length as other prose in its
language. Shouting, symbol noise and stuffed text need more, or say the same
tokens over and over. Each document is measured by characters per token, share
of tokens that are parts of characters, and token entropy; a document outside
the band of its language is rejected. The bands come from all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.bpe import load_vocabulary
from touchline.llm.text_batches import SpanHashes, mix, shingle_hashes, text_slices, word_spans
from touchline.sources.tables import new_run_folder, write_table

MEASURES = ("chars_per_token", "part_share", "entropy")
WINDOW_WORDS = 8

_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


def word_counts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Plain counts for each document.

    n_words; word_chars, the characters in words; n_symbols; n_dup_lines, lines
    with a word that equal an earlier line; n_repeat_words, words in 8-word
    windows that occur more than once in the text.
    """

    def total(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])

    begins, ends, firsts = word_spans(data, bounds)
    words = np.diff(firsts)
    counts = {"n_words": words, "n_symbols": total(_SYMBOL[data])}
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    counts["word_chars"] = np.diff(np.concatenate([[0], np.cumsum(characters[ends] - characters[begins])])[firsts])

    hashes = SpanHashes(data)
    line_starts = np.union1d(np.flatnonzero(data == 0x0A) + 1, bounds[:-1])
    line_starts = line_starts[line_starts < len(data)]
    owner = np.searchsorted(bounds, line_starts, side="right") - 1
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), bounds[owner + 1]) if len(owner) else line_starts
    line_ends = line_ends - (data[line_ends - 1] == 0x0A) if len(owner) else line_ends
    worded = np.searchsorted(begins, line_ends) > np.searchsorted(begins, line_starts)
    owner = owner[worded]
    lines = mix(hashes.of(line_starts[worded], line_ends[worded]) + mix(owner.astype(np.uint64)))
    fresh = np.unique(lines, return_index=True)[1]
    size = len(bounds) - 1
    counts["n_dup_lines"] = np.bincount(owner, minlength=size) - np.bincount(owner[fresh], minlength=size)

    document = np.repeat(np.arange(size), words)
    windows = shingle_hashes(hashes.of(begins, ends), WINDOW_WORDS)
    starts = np.flatnonzero(document[: len(windows)] == document[WINDOW_WORDS - 1 :]) if len(windows) else np.zeros(0, np.int64)
    _, name, times = np.unique(mix(windows[starts] + mix(document[starts].astype(np.uint64))), return_inverse=True, return_counts=True)
    starts = starts[times[name] > 1]
    cover = np.zeros(len(begins) + 1, dtype=np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + WINDOW_WORDS, -1)
    counts["n_repeat_words"] = np.bincount(document[np.cumsum(cover[:-1]) > 0], minlength=size)
    return counts


def measure(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, lang, the counts of ``word_counts`` and the three token measures of every whole text.

    Entropy is relative to the most that so many tokens can have. Texts without
    tokens have NULL measures.
    """
    shared = load_vocabulary(documents.sparkSession, tokenizer_file)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.vocabulary()
        for batch in batches:
            for part in text_slices(batch):
                counts = word_counts(part.data, part.bounds)
                whole, rows = part.data.tobytes(), []
                for start, end in zip(part.bounds.tolist(), part.bounds[1:].tolist(), strict=False):
                    ids = vocabulary.encode(whole[start:end])
                    times = np.bincount(ids) if len(ids) else np.zeros(1)
                    times = times[times > 0]
                    chars = int(np.count_nonzero((part.data[start:end] & 0xC0) != 0x80))
                    entropy = float(np.log2(len(ids)) - (times @ np.log2(times)) / len(ids)) / max(1.0, float(np.log2(len(ids)))) if len(ids) else None
                    rows.append((len(ids), chars / len(ids), float(vocabulary.partial[ids].mean()), entropy) if len(ids) else (0, None, None, None))
                own = batch.slice(part.first, part.last - part.first)
                columns = [own.column("doc_id"), own.column("lang"), *(pa.array(counts[n], pa.int64()) for n in names)]
                columns += [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), *[pa.float64()] * 3), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang", *names, "n_tokens", *MEASURES])

    schema = ", ".join(["doc_id long", "lang string", *(f"{n} long" for n in names), "n_tokens long", *(f"{m} double" for m in MEASURES)])
    return documents.select("doc_id", F.col("lang").cast("string").alias("lang"), "text").mapInArrow(measured, schema)


def apply_rules(documents: DataFrame, tokenizer_file: str, width: float = 4.0, length_step: float = 4.0) -> DataFrame:
    """Counts, measures and a verdict for every document.

    ``documents`` has doc_id, text and lang (NULL is a language of its own). A
    document fails base_failed with under 20 words or over 30 % of its words in
    repeated windows. Others are kept if each measure lies within ``width``
    interquartile ranges of the middle half of the documents in their language
    and of like length (each class ``length_step`` times as long as the one before,
    since longer texts repeat more tokens). Stores the measures under the
    session's output folder.
    """
    folder = new_run_folder(documents.sparkSession, "fertility")
    measured = write_table(measure(documents, tokenizer_file), f"{folder}/measures")
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = measured.withColumn("base_failed", base_failed).withColumn(
        "length_class", F.when(F.col("n_tokens") > 0, F.floor(F.log(length_step, F.col("n_tokens")))).otherwise(0)
    )
    group = ["lang", "length_class"]
    quartiles = measured.filter(~F.col("base_failed")).groupBy(*group).agg(
        *(F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"{m}_quartiles") for m in MEASURES)
    )
    bands = quartiles.select(F.col("lang").alias("_lang"), F.col("length_class").alias("_class"), *(f"{m}_quartiles" for m in MEASURES))
    joined = measured.join(bands, F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("length_class") == F.col("_class")), "left")
    inside = F.lit(True)
    for m in MEASURES:
        low, high = F.col(f"{m}_quartiles")[0], F.col(f"{m}_quartiles")[1]
        # Where nearly all documents are equal, a hundredth is no sign of anything.
        reach = F.greatest(high - low, F.lit(0.01)) * width
        inside = inside & F.col(m).between(low - reach, high + reach)
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))).drop(
        "_lang", "_class", "length_class", *(f"{m}_quartiles" for m in MEASURES)
    )
