"""The text operators against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from touchline.llm import bpe, decontamination, fertility, html_text, jaccard_join, language_id
from touchline.llm import quality_classifier, repeated_passages, sharding, url_filter
from touchline.llm.sampling import bounded_sample
from touchline.llm.suffix_array import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, lang string, size string, score string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def prose(seed: int, words: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("aeiounrstldé") for _ in range(chance.randint(2, 8))) for _ in range(words))


def edited(text: str, at: int) -> str:
    words = text.split()
    words[at] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """NULL, empty, blank, tiny, repeated, near, very long and ordinary texts."""
    base, passage = prose(1, 300), prose(2, 90)
    return [
        None, "", " \n\t ", "one", "one two", "Ends é", "漢字 かな", "1234 !!", base, base, edited(base, 5), edited(base, 290),
        prose(3, 60) + " " + passage + " " + prose(4, 20), passage + "\n" + prose(5, 70), "word " * 900, prose(6, 40_000),
        "<|endoftext|> a<|endoftext|>", "x" * 3000, "same line\nsame line\nother", prose(7, 30), prose(8, 200), prose(8, 200).upper(),
    ]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_array_equals_plain_sorting():
    chance = random.Random(4)
    for _ in range(1500):
        values = [chance.randint(0, chance.choice([1, 3, 9])) for _ in range(chance.randint(0, 30))]
        order = suffix_array(np.array(values, dtype=np.int64))
        assert order == sorted(range(len(values)), key=lambda i: values[i:])
        if values:
            shared = common_prefixes(np.array(values), order, np.ones(len(values), dtype=np.int64))
            for i, length in enumerate(shared.tolist()):
                ends = {tuple(values[j : j + length]) for j in range(len(values)) if j != i}
                assert not length or tuple(values[i : i + length]) in ends


@pytest.mark.parametrize("length", [100, 400])
def test_repeated_passages_equal_brute_force(documents, texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for row in repeated_passages.cut_repeats(documents, length).collect():
        text = data[row.doc_id]
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        assert bytes(row.kept) == bytes(b for b, g in zip(text, gone, strict=True) if not g)
        assert sum(r.end - r.start for r in row.removed) == sum(gone)


def test_shards_grow_only_into_the_new_one(spark, documents):
    tree = sharding.even_tree(2, 2, 2)
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    rows = sharding.shard_documents(many, tree, sharding.with_new_region(tree, 8)).collect()
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {8}
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 400 < len(slots) < 600
    assert sharding.shard_documents(documents, tree, tree).count() == documents.count()
    with pytest.raises(ValueError, match="no weight"):
        sharding.shard_of(F.lit(1), {"region": {"rack": {0: 0.0}}})


def test_changed_weights_move_rows_only_into_the_heavier_region(spark):
    tree = sharding.even_tree(3, 2, 2)
    heavier = {**tree, "region-1": {**tree["region-1"], "rack-1-0": {4: 3.0, 5: 1.0}}}
    keys = spark.range(3000)
    rows = keys.select(sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), heavier).alias("b")).collect()
    moved = [r for r in rows if r.a != r.b]
    assert moved and {r.b // 4 for r in moved} == {1}


def test_bpe_equals_the_tokenizers_library(documents, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    for row in bpe.decode_documents(bpe.encode_documents(documents, TOKENIZER), TOKENIZER).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded_text == library.decode(ids, skip_special_tokens=False)


def test_word_counts_and_verdicts(documents, texts):
    for row in fertility.apply_rules(documents, TOKENIZER).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_similar_documents_equal_brute_force(documents, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for i, some in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if some and other and 100 * len(some & other) >= 90 * len(some | other):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(documents, 3, 90).collect()}
    assert found == {i: (len(s), component[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_tree_links_connect_what_plain_comparison_connects(percent):
    chance = random.Random(percent)
    for _ in range(400):
        base = range(chance.choice([4, 12, 40]))
        # Near copies with some n-grams lost and some new, the whole beginnings of others, and unrelated sets.
        sets = {tuple(sorted({x for x in base if chance.random() < 0.93} | {chance.randint(0, 90) for _ in range(chance.randint(1, 3))})) for _ in range(chance.randint(1, 25))}
        sets |= {s[: chance.randint(1, len(s))] for s in list(sets)[:4]} | {tuple(sorted(chance.sample(range(90), 9)))}
        sets = chance.sample(sorted(sets), len(sets))

        def joined(links):
            groups = {i: {i} for i in range(len(sets))}
            for a, b in links:
                both = groups[a] | groups[b]
                groups |= dict.fromkeys(both, both)
            return {frozenset(g) for g in groups.values()}

        near = {(i, j) for i, s in enumerate(sets) for j, o in enumerate(sets[:i]) if 100 * len({*s} & {*o}) >= percent * len({*s} | {*o})}
        found = jaccard_join.tree_links([np.array(s, dtype=np.uint64) for s in sets], percent)
        assert joined(found) == joined(near) and {(max(p), min(p)) for p in found} <= near and len(found) < len(sets)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    base, other, third = prose(50, 200), prose(51, 200), prose(52, 200)
    rows = [(7, base), (7, base), (7, other), (3, edited(other, 4)), (None, third), (None, edited(third, 9)), (9, edited(base, 8)),
            (None, None), (None, None), (7, ""), (5, prose(53, 40)), (5, prose(54, 40))]
    documents = spark.createDataFrame([(*row, "clash", True) for row in rows], "doc_id long, text string, holder string, _x boolean").repartition(3)
    named = Counter((r.doc_id, r.component_id) for r in jaccard_join.link_documents(documents).collect())
    assert named == {(7, 7): 3, (7, 3): 1, (3, 3): 1, (None, None): 4, (9, 7): 1, (5, 5): 2}
    kept = jaccard_join.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    found = Counter((r.doc_id, r.text) for r in kept.collect())
    thirds = found.pop((None, third), 0) + found.pop((None, edited(third, 9)), 0)
    assert thirds == 1 and found == Counter([rows[0], rows[3], *rows[7:]])


def test_benchmark_items_are_found_and_removed(spark):
    items = [(1, prose(20, 30)), (2, prose(21, 14)), (3, "Two words"), (4, None), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(1, prose(30, 50) + " " + items[0][1].upper().replace("É", "é") + " " + prose(31, 9)), (2, items[1][1]), (3, "has two words inside"),
            (4, prose(32, 400)), (5, None), (6, ""), (7, " ".join(items[0][1].split()[:12]) + " " + prose(33, 60))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.find_benchmark_items(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (3, 3)}
    assert next(r.first_word for r in found if r.doc_id == 1) == 50
    assert {r.doc_id for r in decontamination.remove_contaminated(documents, benchmark).collect()} == {4, 5, 6, 7}
    assert decontamination.find_benchmark_items(documents, benchmark.limit(0)).count() == 0


def test_learned_models_on_held_out_documents(spark, tables_medium):
    documents = spark.read.parquet(f"{tables_medium}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{tables_medium}/labels.parquet")
    scored = quality_classifier.score(documents, quality_classifier.train(documents, labels.filter(~held_out)))
    judged = scored.filter(held_out).join(labels, "doc_id").select((F.col("score") >= 0.7).cast("int").alias("good"), "quality").collect()
    assert sum(r.good == r.quality for r in judged) >= 0.95 * len(judged) > 0
    model = language_id.train(documents.filter(~held_out))
    named = language_id.identify(documents.filter(held_out & F.col("lang").isNotNull()), model).select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in named) >= 0.97 * len(named) > 0


def test_constant_term_does_not_depend_on_the_bound(spark):
    documents = spark.createDataFrame([(i, prose(100 + i, 20)) for i in range(60)], "doc_id long, text string")
    labels = documents.select("doc_id", (F.col("doc_id") >= 10).cast("int").alias("quality"))
    every, few = (quality_classifier.train(documents, labels, max_documents=n).bias for n in (100, 8))
    assert few == pytest.approx(every) == pytest.approx(np.log(51 / 11))


def test_samples_are_ranked_in_parts_first(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 3 == 0).alias("label"))
    sample = bounded_sample(rows, "label", 1200)
    assert "hashpartitioning(label" in (plan := sample._jdf.queryExecution().toString()) and re.search(r"hashpartitioning\(label#\d+, _part#", plan)
    ranked = rows.orderBy(F.xxhash64("doc_id")).collect()
    lowest = {r.doc_id for label in (True, False) for r in [r for r in ranked if r.label == label][:1200]}
    assert sorted(r.doc_id for r in sample.collect()) == sorted(lowest)


def test_pipeline_drops_what_does_not_count_as_good(spark, tmp_path):
    documents = spark.createDataFrame([(i, "") for i in range(30)], "doc_id long, text string")
    documents.select("doc_id", (F.col("doc_id") < 18).cast("int").alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    # Without words, every score is the share of good labels, about 0.6.
    assert corpus_pipeline.keep_good_quality(spark, documents, str(tmp_path)).count() == 0


def test_models_without_examples(documents, nothing):
    labels = nothing.select("doc_id", F.lit(1).alias("quality"))
    assert {r.score for r in quality_classifier.score(documents, quality_classifier.train(documents, labels)).collect()} == {0.5}
    assert {r.lang_pred for r in language_id.identify(documents, language_id.train(nothing)).collect()} == {"und"}


def test_page_text(spark):
    article = "<nav>menu</nav><article><h1>A &amp; B</h1><p>one<br>two  three<p><b>four</b><div class='comments'>no</div></article><footer>f"
    note, long = "<p>Shared note that all pages of the host have</p>", prose(60, 30)
    pages = [(1, "http://a.org/1", article), (2, "http://a.org/2", article + " "), (5, None, None), (6, "x", "")]
    pages += [(10 + i, f"http://b.org/{i}", f"{note}<p>Only here {i}</p>") for i in range(5)]
    # Text beside an article, and a notice inside it under a class name that says nothing.
    pages += [(20 + i, f"http://c.org/{i}", f"<p>Lead {i}</p><article><p>Text {i}</p><div class='x7'>{note}<p>OK</p></div></article>") for i in range(5)]
    # Two addresses of one text, and a heading and a sentence on two pages of five.
    pages += [(30 + i, f"http://d.org/{i}", f"<h2>Summary</h2><p>{long}</p>" + (f"<p>{i}" if i > 1 else "")) for i in range(4)]
    pages += [(34 + i, f"http://d.org/x{i}", f"<p>Alone {i}</p>") for i in range(4)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(frame).collect()}
    expected = {1: "A & B\n\none two three\n\nfour", 2: "A & B\n\none two three\n\nfour", 5: "", 6: ""}
    expected |= {10 + i: f"Only here {i}" for i in range(5)} | {20 + i: f"Lead {i}\n\nText {i}" for i in range(5)}
    expected |= {30 + i: f"Summary\n\n{long}" + (f"\n\n{i}" if i > 1 else "") for i in range(4)} | {34 + i: f"Alone {i}" for i in range(4)}
    assert found == expected


def test_repeated_blocks_equal_brute_force():
    chance = random.Random(8)
    for _ in range(300):
        pages = [list(p) for p in {tuple(chance.randint(0, 5) for _ in range(chance.randint(1, 7))) for _ in range(chance.randint(1, 12))}]
        lengths = [[(5, 13, 20, 39, 40, 90)[b] for b in p] for p in pages]
        runs = {tuple(p[i:j]): set() for p in pages for i in range(len(p)) for j in range(i + 1, len(p) + 1)}
        for run, owners in runs.items():
            owners |= {k for k, p in enumerate(pages) if any(tuple(p[i : i + len(run)]) == run for i in range(len(p)))}
        boilerplate = {r for r, o in runs.items() if len(o) >= max(4, 0.3 * len(pages)) and sum((5, 13, 20, 39, 40, 90)[b] for b in r) >= 40}
        expected = [sorted({k for i in range(len(p)) for j in range(i + 1, len(p) + 1) if tuple(p[i:j]) in boilerplate for k in range(i, j)}) for p in pages]
        assert html_text.repeated_blocks(pages, lengths) == expected


def test_url_verdicts(spark):
    rules = [url_filter.UrlRule("org", "/", "allow"), url_filter.UrlRule("bad.org", "/x/", "block"), url_filter.UrlRule("com", "/spam/", "block")]
    urls = [f"http://h{i}.com/spam/{i}" for i in range(9)] + [f"https://h{i}.org/fine/{i}" for i in range(9)]
    urls += ["http://A.BAD.org/x/1?q", "http://bad.org/y", "ftp://new.net/spam/1", "http://new.net/fine/1", "no url", None, "http://notorg/x"]
    frame = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(frame, rules).collect()}
    assert found["http://A.BAD.org/x/1?q"] == ("a.bad.org", "/x/1", "bad.org/x/", "block")
    assert found["http://bad.org/y"][2:] == ("org/", "allow")
    assert found["ftp://new.net/spam/1"][2:] == (None, "block") and found["http://new.net/fine/1"][2:] == (None, "allow")
    assert found["no url"] == found[None] == ("", "", None, "allow")


def test_a_long_path_adds_no_combinations(spark):
    rules = [url_filter.UrlRule("org", "/", "allow"), url_filter.UrlRule("com", "/", "block")]
    long = "/".join("".join(chr(97 + int(d)) for d in f"{i:02}") + "x" for i in range(40))
    urls = [f"http://site.org/good/{i}" for i in range(20)] + [f"http://shop.com/{long}", "http://new.net/bcx/1", "http://new.net/z/bjx/dax", "http://new.net/good"]
    frame = spark.createDataFrame([(i, u, ["clash"]) for i, u in enumerate(urls)], "page_id long, url string, item array<string>")
    found = {r.url: r.verdict for r in url_filter.judge_urls(frame, rules, default="neither").collect()}
    assert [found[u] for u in urls[20:]] == ["block", "block", "block", "allow"]


def test_empty_tables(spark, nothing):
    tree = sharding.even_tree(1, 1, 2)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (
        repeated_passages.cut_repeats(nothing), sharding.shard_documents(nothing, tree, tree), bpe.encode_documents(nothing, TOKENIZER),
        fertility.apply_rules(nothing, TOKENIZER), jaccard_join.link_documents(nothing), html_text.extract_text(pages), url_filter.judge_urls(pages, []),
    ):
        assert result.count() == 0


def test_cut_text_stays_valid(spark):
    passage = "é" * 200
    rows = spark.createDataFrame([(1, "a" + passage + "ü"), (2, "b" + passage + "ö")], "doc_id long, text string")
    kept = {r.doc_id: bytes(r.kept).decode() for r in repeated_passages.cut_repeats(rows, 101, whole_characters=True).collect()}
    assert kept.keys() == {1, 2} and all(len(k) <= 2 for k in kept.values())
