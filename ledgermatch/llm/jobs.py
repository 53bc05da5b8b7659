"""The operators applied to a folder of Parquet tables.

Each job takes ``(spark, data_dir)``. Vocabulary files are looked up in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm import (
    byte_bpe, neighbours, packing, quality, quality_model, repeats, secrets, sharding, simhash, token_files, toxicity,
)
from ledgermatch.session import new_run_dir

END_ID = 2
SHARDS = 24
SEQUENCE_TOKENS = 1024
REPEAT_BYTES = 100
SHINGLE_WORDS = 3
MOST_BITS = 3
TOXIC_FROM = 0.3
GOOD_FROM = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents that reviewers found good."""
    return _table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether to keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.judge(docs, trusted_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds keys, passwords and the like."""
    return secrets.scan(_table(spark, data_dir, "documents"))


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as flat token files, read them back, and list each document's place."""
    path = new_run_dir(spark, "tokens")
    docs = _table(spark, data_dir, "documents")
    parts = token_files.write_token_files(docs, path, vocabulary("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, path, parts)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the first document of its near-duplicate group."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), SHINGLE_WORDS, MOST_BITS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, from a tagger that never sees the held-out quarter of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    tagger = toxicity.train(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs, tagger).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of each document to be good, from a classifier that never sees the held-out quarter of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    weights = quality_model.train(docs, _table(spark, data_dir, "labels").where(~held_out))
    return quality_model.score(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, with digests of both results."""
    return byte_bpe.round_trip(_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document's pieces in training sequences."""
    docs = _table(spark, data_dir, "documents")
    return packing.pack(docs, vocabulary("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of each hundredth vector among all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)


def key_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document by its id, and its shard if there were one more."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(sized, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    return repeats.digests(_table(spark, data_dir, "documents"), REPEAT_BYTES)
