"""Exact vector search, token alignment and spelling variants against plain versions, on rows made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import bpe, exact_search, spelling_variants, tokenizer_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_FILE, PIECE_FILE = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


# ---------------------------------------------------------------- exact search


def plain_top(rows, queries, k):
    found = []
    for query, own in queries:
        scores = sorted((-sum(a * b for a, b in zip(own, vector)), i) for i, vector in rows if i != query and vector is not None and len(vector) == len(own))
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], start=1)]
    return sorted(found)


@pytest.mark.parametrize("k", [1, 5])
def test_search_equals_scoring_all_pairs(spark, monkeypatch, k):
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", 50)
    monkeypatch.setattr(exact_search, "QUERY_ROWS", 7)
    chance = random.Random(k)
    rows = [(i, [chance.randint(-256, 256) for _ in range(8)]) for i in range(300)]
    # A third of all vectors are equal, so ties go far beyond k, for them and for those near them.
    rows += [(i, [200] * 8) for i in range(300, 500)]
    rows += [(500, [0] * 8), (501, [2**20] * 8), (502, None), (503, [1, 2]), (504, [3, 4]), (505, [1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(5).withColumn("score", F.lit("clash"))
    queries = [r for r in rows if r[0] % 20 == 0 or r[0] > 499]
    got = exact_search.top_matches(table, table.filter("vec_id % 20 = 0 OR vec_id > 499"), k).collect()
    assert sorted(map(tuple, got)) == plain_top(rows, [q for q in queries if q[1]], k)


def test_search_without_rows_or_with_few(spark):
    schema = "vec_id long, vector array<long>"
    nothing = spark.createDataFrame([], schema)
    assert exact_search.top_matches(nothing, nothing, 5).collect() == []
    few = spark.createDataFrame([(1, [1]), (2, [2]), (2, [2]), (None, [9]), (3, [None])], schema)
    got = exact_search.top_matches(few, few, 5).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 2), (1, 2, 2, 2), (2, 1, 1, 2)]
    large = spark.createDataFrame([(1, [2**30, 1]), (2, [2**30, 3]), (3, [2**30, 2])], schema)
    assert [tuple(r)[2:] for r in exact_search.top_matches(large, large.filter("vec_id = 1"), 1).collect()] == [(2, 2**60 + 3)]


# ---------------------------------------------------------------- token alignment


def plain_alignment(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(BYTE_FILE), SentencePieceProcessor(model_file=PIECE_FILE)
    a_model.encode_special_tokens = True
    a_bytes, b_bytes = bpe.Vocabulary(open(BYTE_FILE, encoding="utf-8").read()).bytes, tokenizer_alignment.PieceModel(open(PIECE_FILE, "rb").read()).bytes
    documents, links = [], Counter()
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        whole = (" " + (text or "")).encode()
        if b"".join(a_bytes[i] for i in a) != whole or b"".join(b_bytes[i] for i in b) != whole:
            documents.append(None)
            continue
        spans = []
        for ids, known in ((a, a_bytes), (b, b_bytes)):
            ends = np.cumsum([len(known[i]) for i in ids]).tolist()
            spans.append(list(zip(ids, [0, *ends], ends)))
        pairs = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = ";".join(
            "|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in spans) for start, end in zip([0, *ends], ends)
        )
        documents.append((len(a), len(b), len(ends), pairs, groups))
        links.update(pairs)
    highest = defaultdict(int)
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)
    return [
        (0, 0, 0, 0, 0, 0, "") if d is None else (*d[:3], len(d[3]), sum(links[p] == highest[p[1]] for p in d[3]), sum(links[p] for p in d[3]), d[4])
        for d in documents
    ]


def test_alignment_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(tokenizer_alignment, "SLICE_BYTES", 500)
    chance = random.Random(8)
    words = ["naïve", "token", "tokenizers", "l'été", "漢字", "1998", "<|endoftext|>", "<s>", "…", "unbelievable", "co-operate", "\n", "  ", "x" * 50, "🙂"]
    texts = [None, "", " ", "a", "▁ odd", "\x00", *(" ".join(chance.choices(words, k=chance.randint(1, 60))) for _ in range(60))]
    texts += [texts[-1]] * 3
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).withColumns({"slice": F.lit("clash"), "n_best": F.lit("clash")})
    want = plain_alignment(texts)
    assert sum(w[0] > 0 for w in want) > 50
    aligned = {r.doc_id: r for r in tokenizer_alignment.align_documents(table, BYTE_FILE, PIECE_FILE).collect()}
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) for _, r in sorted(aligned.items())] == [(*w[:4], w[6]) for w in want]
    counted = {r.doc_id: (r.n_best, r.count_sum) for r in tokenizer_alignment.link_statistics(table, BYTE_FILE, PIECE_FILE).collect()}
    assert [counted[i] for i in range(len(texts))] == [w[4:6] for w in want]
    assert tokenizer_alignment.link_statistics(table.limit(0), BYTE_FILE, PIECE_FILE).collect() == []


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + "\n" * 2_000_000 + "b", "\t" * 1_500_000 + " word", " " * 1_200_000 + "<|endoftext|>", "　" * 20_000 + " é"])
def test_very_long_white_space_is_encoded_as_by_the_library(text):
    from tokenizers import Tokenizer

    with open(BYTE_FILE, encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    assert vocabulary.encode(text.encode()).tolist() == Tokenizer.from_file(BYTE_FILE).encode(text, add_special_tokens=False).ids


# ---------------------------------------------------------------- spelling variants


def one_error_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    forms, near = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if one_error_apart(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        near[word] = len(others)
        forms[word] = best if best and counts[best] >= 10 * n else None
    result = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        result[word] = (forms[word], root, n, near[word], counts[forms[word]] if forms[word] else None)
    return result


@pytest.mark.parametrize("words_per_task", [30_000, 40])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, words_per_task):
    monkeypatch.setattr(spelling_variants, "WORDS_PER_TASK", words_per_task)
    monkeypatch.setattr(spelling_variants, "QUERIES_AT_ONCE", 50)
    chance = random.Random(9)
    words = {"".join(chance.choices("abé", k=chance.randint(7, 9))) for _ in range(150)} | {"abbbbba" + "b" * i for i in range(60)} | {"z" * 3000, "z" * 3001}
    counts = {w: chance.choice([1, 2, 3, 30, 400]) for w in sorted(words)}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("short",), ("short",)]
    got = spelling_variants.group_variants(spark.createDataFrame(rows, "word string")).collect()
    want = plain_variants({w: n for w, n in counts.items() if n > 1})
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == want
    assert any(root not in (word, form) for word, (form, root, *_) in want.items())


def test_words_are_taken_from_whole_texts(spark):
    texts = [(1, "Straßen STRASSEN, éÉlargir! l'abcdefgh"), (2, None), (3, ""), (4, "x" * 20_000)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    got = [tuple(r) for r in spelling_variants.word_occurrences(table, "[A-Za-zÀ-ÿ]+").collect()]
    assert sorted(got) == [(1, "abcdefgh"), (1, "strassen"), (1, "straßen"), (1, "éÉlargir"), (4, "x" * 20_000)]
    assert spelling_variants.group_variants(table.limit(0).select(F.col("text").alias("word"))).collect() == []
