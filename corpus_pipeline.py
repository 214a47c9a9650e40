"""From raw documents to training tokens: each stage reads what the one before kept.

``run(spark, tables_dir)`` applies STAGES in order to the table documents. A
stage takes (spark, documents, tables_dir) and returns a DataFrame, which is
stored as Parquet and read again for the next one. All stages but the last
return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import bpe, decontamination, jaccard_join, quality_classifier, repeated_passages
from touchline.sources.tables import new_run_folder, write_table

# Fifty words are some 300 bytes: shorter than that, so that whole repeated passages go.
PASSAGE_BYTES = 256


def keep_good_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier holds for bad rather than good."""
    model = quality_classifier.train(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_classifier.score(documents, model).filter(F.col("score") >= quality_classifier.GOOD_SCORE).select(documents.columns)


def keep_one_of_similar(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles."""
    return jaccard_join.keep_one_of_each_group(documents, words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur more than once; documents with nothing left go."""
    cut = repeated_passages.cut_repeats(documents, PASSAGE_BYTES, whole_characters=True)
    kept = cut.filter((F.size("removed") == 0) | (F.octet_length("kept") > 0))
    text = F.when(F.size("removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return kept.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def remove_benchmark_items(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.remove_contaminated(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_documents(documents.select("doc_id", "text"), tokenizer_file).drop("text")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", remove_benchmark_items),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of the documents that pass all stages."""
    folder = new_run_folder(spark, "corpus-pipeline")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, start=1):
        documents = write_table(stage(spark, documents, tables_dir), f"{folder}/stage-{number}")
    return documents
