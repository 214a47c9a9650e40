"""One job for each text operator, over a folder of tables: ``job(spark, tables_dir) -> DataFrame``.

The jobs apply the operators with production settings to whole tables and
return digests that are cheap to store and compare. The operators themselves
return texts, token ids and spans.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import bpe, decontamination, exact_search, fertility, html_text, jaccard_join, language_id, quality_classifier
from touchline.llm import repeated_passages, sharding, tokenizer_alignment, url_filter

URL_RULES = (
    url_filter.UrlRule("org", "/", "allow"),
    url_filter.UrlRule("example.org", "/es/", "block"),
    url_filter.UrlRule("example.org", "/en/1", "block"),
    url_filter.UrlRule("com", "/fr/", "allow"),
    url_filter.UrlRule("com", "/de/", "block"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """True for the documents kept out of training, chosen by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def _tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without its 400-byte strings that occur elsewhere too."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    lengths = F.transform("removed", lambda r: r["end"] - r["start"])
    return repeated_passages.cut_repeats(documents).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A place in one of 16 shards for each document, and its shard if there were one more."""
    tree = sharding.even_tree(regions=4, racks=2, shards=2)
    return sharding.shard_documents(_table(spark, tables_dir, "documents"), tree, sharding.with_new_region(tree, 16))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and checksum of each document's BPE tokens, and a checksum of the text decoded from them."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_documents(documents, _tokenizer_file()).select("doc_id", "n_tokens", "token_ids")
    return bpe.decode_documents(encoded, _tokenizer_file()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles, named by the smallest id."""
    return jaccard_join.link_documents(_table(spark, tables_dir, "documents"), words=3, percent=90)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items and where they stand."""
    return decontamination.find_benchmark_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is good, by a model that saw no held-out document's label."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").filter(~_held_out(4, 2))
    return quality_classifier.score(documents, quality_classifier.train(documents, labels)).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", F.when(F.col("score") >= quality_classifier.GOOD_SCORE, 1).otherwise(0).alias("predicted")
    )


def vocabulary_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of each document, and whether its tokens look like those of its language."""
    rules = fertility.apply_rules(_table(spark, tables_dir, "documents"), _tokenizer_file())
    return rules.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *fertility.MEASURES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each text, by a model that saw no held-out document."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(documents.filter(~_held_out(5, 0)))
    return language_id.identify(documents.select("doc_id", "text"), model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "lang_pred", "score", "rejected"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    texts = html_text.extract_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by URL_RULES or by what is mined from their verdicts."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors most like each fiftieth one, by the inner product of their components in steps of 1/256."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.filter(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x * 256.0)).alias("vector"))
    return exact_search.top_matches(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer align in each document."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    piece_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokenizer_alignment.link_statistics(documents, _tokenizer_file(), piece_file).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )

