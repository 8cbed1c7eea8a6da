"""From raw documents to packed training sequences.

Each stage works on what the one before it kept and is written in the folder that the driver
and the executors share:

1. documents whose text and source rate as poor or toxic go;
2. documents in no language that can be told go;
3. of documents that nearly repeat each other, the one with the smallest id stays;
4. documents that hold a passage of the benchmark go;
5. what is left is tokenized and packed into sequences of 1,024 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.llm import decontamination, jaccard_join, jobs, language_id, packing, quality
from caseloom.llm.storage import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    rated = quality.classify_quality(docs, jobs.quality_labels(spark, sf_dir), F.col("source"), F.col("lang"))
    return rated.where("accepted").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in a language that the labelled documents teach."""
    found = language_id.identify_languages(docs, learn_from=F.col("lang").isNotNull())
    return found.where("lang_pred <> 'und'").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that nearly repeat one of a smaller id."""
    groups = jaccard_join.similar_documents(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = decontamination.find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, jobs.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, apply) in enumerate(STAGES, 1):
        docs = stage(apply(spark, docs, sf_dir), f"corpus-{number}")
    return docs
