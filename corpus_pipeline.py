"""Prepare the ``documents`` table for training: filter, deduplicate, mix and encode.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)``, where ``folder`` has the
input tables, and returns the rows for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventstar.llm import bpe, mixing, passages, quality, simhash
from eventstar.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the base rules or the rules learned from labelled documents reject."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return quality.keep_good(docs, quality.fit_rules(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with close fingerprints."""
    return simhash.keep_one_each(docs, shingle_words=3, distance=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave each passage that documents share in one of them."""
    return passages.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and shorten documents until sources have their shares."""
    return mixing.mixed_texts(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, in place of the text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.tokenize(docs, path).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality rules", keep_good),
    ("near-copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are written, and read by the next."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
