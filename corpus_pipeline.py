"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept. All but the last return
the columns of ``documents``: texts without a language go, then texts of poor
quality, then near copies; sources are mixed to their target weights; the rest is
encoded and packed into training windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from piezoflow.llm.language import has_language, learn_languages
from piezoflow.llm.mixing import mix_documents
from piezoflow.llm.ngram_join import without_copies
from piezoflow.llm.packing import pack_documents
from piezoflow.llm.quality import GOOD_FROM, learn_quality, quality_of
from piezoflow.llm.workers import ship_package
from piezoflow.session import materialize


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; the classifier learns from their ``lang``."""
    ship_package(spark)
    return docs.where(has_language(F.col("text"), learn_languages(docs)))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality, as the ``labels`` table marks it."""
    ship_package(spark)
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_of(F.col("text"), model) >= GOOD_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    ship_package(spark)
    return without_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target weights."""
    return mix_documents(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in windows of 2,048."""
    ship_package(spark)
    return pack_documents(docs)


STAGES = [
    ("language", keep_languages),
    ("quality", keep_quality),
    ("near_copies", drop_copies),
    ("mix", mix_sources),
    ("pack", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of Parquet tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
