"""Clean and tokenise a document corpus in five stages.

Each stage takes ``(spark, docs, table_folder)`` and returns the documents it
keeps, with their columns; the last returns token digests. A stage's result is
written as Parquet and read again as the next stage's input, so a lost
executor costs no more than its part of the running stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paylake.llm import decontaminate, exact_dedup, language, queries, sentencepiece_bpe, simhash
from paylake.session import work_path
from paylake.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Names the language of documents that lack it, and drops those in which none can be identified."""
    return language.label_languages(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, the one with the largest id stays."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id stays."""
    return simhash.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that share a passage with the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes each document with SentencePiece: its ids, and digests of them and of the text they decode to."""
    model = sentencepiece_bpe.read_model(queries.tokenizer_file("piece_bpe_32k.model"))
    return queries.sentencepiece_digests(sentencepiece_bpe.encode_and_decode(docs, model))


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to ``documents``; their results stay below the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
