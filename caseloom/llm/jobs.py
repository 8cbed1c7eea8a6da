"""One job per table of corpus preparation: ``job(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.llm import (
    alignment,
    centroids,
    decontamination,
    jaccard_join,
    language_id,
    lm_scoring,
    packing,
    piece_merges,
    quality,
    sharding,
    token_counts,
    vector_dedup,
)


def _fold(number: int) -> Column:
    """Whether a document is in one of five folds of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == number, F.lit(False))


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of them is kept out of training."""
    return lm_scoring.score_documents(_read(spark, source_dir, "documents"), held_out=_fold(1))


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return packing.pack_documents(_read(spark, source_dir, "documents"), default_tokenizer())


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 512 tokens."""
    counts = token_counts.count_tokens(_read(spark, source_dir, "documents"), default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard, 0 to 23, of every document, with near-equal bytes in each."""
    placed = sharding.shard_by_bytes(_read(spark, source_dir, "documents"), shards=24)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return jaccard_join.similar_documents(_read(spark, source_dir, "documents"))


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings that nearly repeat another, and which one of each group to keep."""
    return vector_dedup.similar_vectors(_read(spark, source_dir, "embeddings"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; a fifth of them is kept out of training."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text", "lang", _fold(0).alias("held_out"))
    found = language_id.identify_languages(docs, learn_from=~F.col("held_out"))
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def quality_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled documents: good ones are of quality 1 and not toxic."""
    return _read(spark, source_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good")
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How good every document is by its text and its source, and whether it is accepted."""
    docs = _read(spark, source_dir, "documents")
    rated = quality.classify_quality(docs, quality_labels(spark, source_dir), F.col("source"), F.col("lang"))
    return rated.select("doc_id", "text_score", "site_score", "quality_score", "accepted")


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, and where."""
    return decontamination.find_benchmark_passages(
        _read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark")
    )


def tokenizer_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary align in every document."""
    return alignment.align_tokenizers(_read(spark, source_dir, "documents"), default_tokenizer(), piece_model())


def piece_encodings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    return piece_merges.encode_and_decode(_read(spark, source_dir, "documents"), piece_model())


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight clusters of the embeddings, after ten rounds of exact k-means."""
    return centroids.cluster_vectors(_read(spark, source_dir, "embeddings"))
