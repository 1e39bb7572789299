"""The corpus operators as functions of ``(spark, table_folder)``.

Each reads its tables from ``<table_folder>/<name>.parquet`` whole and reports
one row for each document or page, with digests in place of long results.
"""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm import (
    chat_repair,
    decontaminate,
    exact_dedup,
    fill_in_middle,
    grid_order_join,
    language,
    main_text,
    secret_ledger,
    sentencepiece_bpe,
    simhash,
    surrogates,
    token_shards,
)
from paylake.session import work_path
from paylake.sources.tables import read_table, spread

HELD_OUT_FOLDS = 5


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "documents"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document with a SentencePiece model and decode it again."""
    model = sentencepiece_bpe.read_model(tokenizer_file("piece_bpe_32k.model"))
    return sentencepiece_digests(sentencepiece_bpe.encode_and_decode(_documents(spark, base), model))


def sentencepiece_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the one with the same text that stays."""
    return exact_dedup.text_classes(read_table(spark, base, "documents"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_documents(spark, base))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document occur in benchmark items, and in which."""
    found = decontaminate.benchmark_overlap(_documents(spark, base), read_table(spark, base, "benchmark"))
    return found.withColumn("items_sha256", F.sha2(F.array_join("items", ","), 256)).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language, learned from the labelled documents outside the held-out fold."""
    docs = _documents(spark, base)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS
    found = language.identify_languages(docs, docs.filter(fold != 0))
    return found.select("doc_id", (fold == 0).alias("held_out"), F.coalesce("lang_pred", F.lit(language.UNKNOWN)).alias("lang_pred"), "score")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    found = main_text.extract_main_text(spread(read_table(spark, base, "pages")))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document, found by a first scan into a new ledger."""
    found = secret_ledger.scan(_documents(spark, base), work_path(spark, "secrets", uuid.uuid4().hex))
    basic = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in basic),
        F.sha2(listed(of_kind(*basic)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def stored_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Write every document's token ids to compressed files and read them back."""
    path = work_path(spark, "tokens", uuid.uuid4().hex)
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        token_shards.write_token_files(read_table(spark, base, "documents"), path, file.read())
    tokens = (F.octet_length("ids") / 4).cast("bigint")
    return token_shards.read_token_files(spark, path).select("doc_id", "start", tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def anonymised_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its personal data replaced.

    The key comes from the session setting ``paylake.surrogates.key``. Without
    one, a new key makes surrogates that no other run repeats.
    """
    key = spark.conf.get("paylake.surrogates.key", None) or secrets.token_hex(16)
    return surrogates.replace_personal_data(_documents(spark, base), key)


def training_conversations(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation with its roles in legal order, as training text."""
    return chat_repair.format_conversations(read_table(spark, base, "conversations"))


def filled_in_middles(spark: SparkSession, base: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, and that it can be restored."""
    done = fill_in_middle.round_trip(fill_in_middle.rearranged_pieces(_documents(spark, base)))
    return done.select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every vector's links to others of its label, and whether it stays as the first of its group."""
    found = grid_order_join.linked_vectors(spread(read_table(spark, base, "embeddings")))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
