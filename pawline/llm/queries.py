"""The operators applied, with the parameters used in production, to whole tables
in a folder of Parquet tables. Each function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawline.llm import (decision_lists, exact_dedup, language_id, matrices, mixing, packing, preferences,
                         pseudonyms, simhash, vector_copies, wrappers)

SEQUENCE = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(docs: DataFrame) -> DataFrame:
    """`docs` as pieces of training sequences of 2048 ids."""
    return packing.packed(docs, _tokenizer("word_bpe_49k.json"), end_id=1, length=SEQUENCE)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences, with a checksum of each piece's ids."""
    return packed_documents(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    return simhash.near_copies(_table(spark, folder, "documents"), shingle_words=4, bits=4)


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one that stays of all documents with its text."""
    return exact_dedup.exact_groups(_table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language_id.predictor(docs, language_id.fit(docs.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's target."""
    return mixing.mixed(_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether base rules and learned rules keep it."""
    return decision_lists.judged(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def extract_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.main_texts(_table(spark, folder, "pages"))


def pack_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as matrices of 64 x 2048 token ids."""
    return matrices.id_matrices(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1,
                                length=SEQUENCE)


def _secret_key() -> str:
    """The key of pseudonyms; whoever knows it can work them out."""
    if not os.environ.get("PSEUDONYM_KEY"):
        raise RuntimeError("set PSEUDONYM_KEY to a secret")
    return os.environ["PSEUDONYM_KEY"]


def pseudonymise_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with pseudonyms for personal values, dates and secrets among them."""
    return pseudonyms.pseudonymised(_table(spark, folder, "documents"), _secret_key())


def replace_personal_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with pseudonyms for what names or reaches a person."""
    return pseudonyms.pseudonymised(_table(spark, folder, "documents"), _secret_key(),
                                    kinds=("email", "card", "ip", "ssn", "phone"))


def format_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable preference pair as the turns both sides share and the two continuations."""
    return preferences.parted_pairs(_table(spark, folder, "preference_pairs"))


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links to others at a cosine of 0.9 or more, and its group of near copies."""
    return vector_copies.near_vectors(_table(spark, folder, "embeddings"), cosine=0.9)
