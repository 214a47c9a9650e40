"""Words that differ by one character, found in full-text indexes of the vocabulary.

If two words differ by one inserted, deleted or replaced character, the first or the
second half of one stands unchanged at the same end of the other. So a word is searched
for twice: one half is matched exactly from its outer end inwards, then the search goes
on over the other half and allows one error. The words of a task, each between two
delimiters, are one text. Its suffix ranks give for every string the interval of places
where it stands, and one look-up extends all strings of a batch by a character. Text
and index run backwards for the search that starts with the first half.

Words meet in a task if they share their first or last characters, which both halves
of any word to be compared have. Groups that are too large for a task are cut into parts of
which every two meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import fold_ascii
from touchline.llm.blocks import meet
from touchline.sources.tables import new_run_folder, write_table

LEAST_LENGTH = 7
SHARED = LEAST_LENGTH // 2  # characters that the shorter half of a word has at least
WORDS_PER_TASK = 30_000
QUERIES_AT_ONCE = 3_000


class SuffixIndex:
    """Intervals of suffix ranks over a delimited word list, extended to the left."""

    def __init__(self, words: list[str]):
        points = np.frombuffer(("\n" + "\n".join(words) + "\n").encode("utf-32-le"), "<u4")
        self.alphabet, text = np.unique(points, return_inverse=True)  # the delimiter is the lowest
        self.size = len(text)
        order = _suffix_order(text)
        before = text[order - 1]
        rows = np.argsort(before, kind="stable")
        self._places = before[rows] * (self.size + 1) + rows
        self.word_at = np.cumsum(text == 0)[order] - 1  # of the delimiter before a word: the word
        self.codes = [np.searchsorted(self.alphabet, np.frombuffer(w.encode("utf-32-le"), "<u4")) for w in words]

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the strings one character longer, ``code`` in front."""
        start = code * (self.size + 1)
        return np.searchsorted(self._places, start + low), np.searchsorted(self._places, start + high)


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by sorting prefixes of doubling length; equal words end at the delimiters, so few rounds do."""
    rank, length = text.astype(np.int64), 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-length] = rank[length:] + 1
        key = rank * (len(rank) + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty_like(new)
        rank[order] = new
        length *= 2
        if new[-1] == len(rank) - 1 or length >= len(rank):
            return order


def near_pairs(words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words and of the words one error away that end in the same ``exact`` characters.

    ``words`` are distinct; ``exact`` says how many characters of each to match from its end.
    """
    index = SuffixIndex(words)
    found = [_search(index, np.arange(first, min(first + QUERIES_AT_ONCE, len(words))), exact) for first in range(0, len(words), QUERIES_AT_ONCE)]
    word, other = [np.concatenate(column) for column in zip(*found)] if found else (np.zeros(0, np.int64),) * 2
    return word, other


def _search(index: SuffixIndex, word: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(index.codes[i]) for i in word])
    starts = np.cumsum(lengths) - lengths
    letters = np.concatenate([index.codes[i] for i in word])
    query, left = np.arange(len(word)), lengths.copy()
    low, high = index.extend(np.zeros(len(word), np.int64), np.zeros(len(word), np.int64), np.full(len(word), index.size))
    inexact = lengths - exact[word]
    characters = np.arange(1, len(index.alphabet))
    errors: list[tuple[np.ndarray, ...]] = []
    while len(query):
        # Where the exact part is over, one error may stand next: an added, replaced or missing character.
        free = np.flatnonzero(left <= inexact[query])
        q, rest = query[free], left[free]
        wide_low, wide_high = index.extend(characters[None, :], low[free, None], high[free, None])
        row, column = np.nonzero(wide_low < wide_high)
        added = (q[row], rest[row], wide_low[row, column], wide_high[row, column])
        own = letters[starts[q[row]] + np.maximum(rest[row] - 1, 0)]
        replaced = np.flatnonzero((rest[row] > 0) & (characters[column] != own))
        missing = np.flatnonzero(rest > 0)
        errors += [
            added,
            (q[row][replaced], rest[row][replaced] - 1, added[2][replaced], added[3][replaced]),
            (q[missing], rest[missing] - 1, low[free][missing], high[free][missing]),
        ]
        on = np.flatnonzero(left > 0)
        query, left = query[on], left[on] - 1
        low, high = index.extend(letters[starts[query] + left], low[on], high[on])
        alive = low < high
        query, left, low, high = query[alive], left[alive], low[alive], high[alive]
    query, left, low, high = [np.concatenate(column) for column in zip(*errors)]
    pairs = []
    while len(query):
        # What is left of the word must follow as it is, and then the delimiter.
        ended = left == 0
        code = np.where(ended, 0, letters[starts[query] + np.maximum(left - 1, 0)])
        low, high = index.extend(code, low, high)
        alive = low < high
        whole = alive & ended
        pairs.append(np.stack([word[query[whole]], index.word_at[low[whole]]]))
        on = alive & ~ended
        query, left, low, high = query[on], left[on] - 1, low[on], high[on]
    pair = np.unique(np.concatenate([np.zeros((2, 0), np.int64), *pairs], axis=1), axis=1)
    return pair[0][pair[0] != pair[1]], pair[1][pair[0] != pair[1]]


def _compare(table: pa.Table) -> pa.Table:
    """The near words of one task that share the half that its groups stand for."""
    words, first = np.unique(np.array(table.column("word").to_pylist(), dtype=object), return_index=True)
    n = table.column("n").to_numpy()[first]
    backwards = table.column("at_start")[0].as_py()
    lengths = np.array([len(w) for w in words])
    word, near = near_pairs([w[::-1] if backwards else w for w in words], lengths // 2 if backwards else lengths - lengths // 2)
    return pa.table({"word": pa.array(words[word], pa.string()), "near": pa.array(words[near], pa.string()), "near_n": pa.array(n[near], pa.int64())})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Each two words of ``vocabulary`` (word, n; words distinct, of seven characters at least) one error apart.

    Returns word, near and near_n, both ways round and each once. An error is one inserted, deleted or
    replaced code point.
    """
    first, last = F.substring("word", 1, SHARED), F.substring("word", -SHARED, SHARED)
    keyed = vocabulary.select(
        "word", "n", F.inline(F.array(F.struct(F.lit(True).alias("at_start"), first.alias("ends")), F.struct(F.lit(False).alias("at_start"), last.alias("ends"))))
    ).withColumn("group", F.concat(F.col("at_start").cast("string"), "ends"))
    tasks = vocabulary.count() // WORDS_PER_TASK + 1
    met = meet(keyed, "group", F.col("word"), WORDS_PER_TASK)
    task = F.when(F.col("high") == 0, F.pmod(F.xxhash64("group"), F.lit(tasks)).cast("string")).otherwise(F.col("group"))
    compared = met.withColumn("task", task).groupBy("at_start", "task", "low", "high").applyInArrow(_compare, "word string, near string, near_n long")
    return compared.distinct()


def word_occurrences(documents: DataFrame, pattern: str) -> DataFrame:
    """Every word of the texts that ``pattern`` matches, A-Z lower-cased, as column word beside the other columns.

    NULL texts have none. Words shorter than LEAST_LENGTH are left out.
    """
    words = documents.withColumn("word", F.explode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))).drop("text")
    folded = F.when(F.rlike("word", F.lit("[A-Z]")), fold_ascii("word")).otherwise(F.col("word"))
    return words.filter(F.length("word") >= LEAST_LENGTH).withColumn("word", folded)


def group_variants(occurrences: DataFrame, least: int = 2, ratio: int = 10) -> DataFrame:
    """For each word, the commoner word it is likely to be a variant or misspelling of.

    ``occurrences`` has a column word; NULL, words shorter than LEAST_LENGTH and words with
    fewer than ``least`` occurrences (n) are left out. Two words are near if they are one error
    apart. A word's form is its near word of largest n (ties: the smallest) if that n is at least
    ``ratio`` times its own; else NULL. Its root is where the forms lead to in the end, the
    word itself if it has none. Also returns n_near, the number of near words, and form_n.
    Stores intermediate tables under the session's output folder.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 at least, or forms could lead in circles")
    folder = new_run_folder(occurrences.sparkSession, "spelling-variants")
    counted = occurrences.filter(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    words = write_table(counted, f"{folder}/words")
    best = near_words(words).groupBy("word").agg(F.count("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    forms = write_table(
        words.join(best, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.n")).alias("form_n"),
        ),
        f"{folder}/forms",
    )
    # Each round doubles how far a root has been followed; n grows with every form, so there are few.
    roots, round_number = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = write_table(
            roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{folder}/roots-{round_number}"
        )
        roots, round_number = followed.select("word", "root"), round_number + 1
        if followed.filter("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

