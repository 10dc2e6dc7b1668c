"""Prepares a text corpus for training: five stages over `documents`, each written and read again by the next.

Run it with `run(spark, folder)`, where the folder holds `documents`, `labels`
and `benchmark` as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from agelens.llm import bpe_codec, decontaminate, ngram_join, quality, secret_scan
from agelens.session import new_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is most likely of good quality and not toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.train(docs, quality.grades_from_labels(labels))
    return quality.score(docs, model).filter(quality.good_enough()).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts replaced."""
    return secret_scan.redact_secrets(docs, secret_scan.forest_from_documents(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their token ids, and the text that these decode to."""
    return bpe_codec.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages. Each stage's rows are stored in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
