"""Corpus jobs over a folder of Parquet tables: each reads its tables whole and returns a result.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html), ``conversations`` (conv_id, turn, role, text) and
``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstar.llm import bpe, chat, hamming, lines, mixing, passages, phrases, quality, repair, simhash, toxicity, warc, wrappers
from eventstar.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether base rules and learned rules keep it."""
    docs = _table(spark, folder, "documents")
    return quality.judge(docs, quality.fit_rules(docs, _table(spark, folder, "labels")))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint (hex) of every document and the least id of its near-copies."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def find_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share, each with the document that keeps it."""
    return passages.shared_passages(_table(spark, folder, "documents")).drop("key")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    return mixing.mix(_table(spark, folder, "documents")).select("doc_id", "mix.*", "source")


def digest_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of their decoded text.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = bpe.round_trip(_table(spark, folder, "documents"), vocabulary)
    return rows.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def format_chats(turns: DataFrame) -> DataFrame:
    """Format conversations as training examples, and read them back as one digest row each."""
    return chat.read_back(chat.examples(turns))


def score_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from labelled ones that are not held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = toxicity.fit(docs, labels.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def search_nearest(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k nearest embeddings by sign bits, for every fiftieth id."""
    vectors = _table(spark, folder, "embeddings")
    return hamming.nearest_codes(vectors, vectors.where("vec_id % 50 = 0"), k)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read all records back; digests are those of what was read."""
    pages = _table(spark, folder, "pages")
    to = warc.archive_folder(pages)
    records = warc.read_records(warc.write_archives(pages, to), to)
    read = F.when(F.col("payload").isNotNull(), F.sha1("payload")).otherwise(F.col("payload_digest"))
    return records.select("page_id", "payload_bytes", read.alias("payload_digest"), "record_type", "refers_to")


def extract_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    texts = wrappers.main_texts(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them it loses to others, and the digest of the rest."""
    found = lines.drop_repeated(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together most often for what they are."""
    return phrases.collocations(_table(spark, folder, "documents"))


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of every id in ``conversations``; zeros for those without turns."""
    path = scratch_path(turns.sparkSession, "repaired")
    repair.repair(turns).write.parquet(path)
    found = repair.digests(turns.sparkSession.read.parquet(path)).withColumnRenamed("conv_id", "_id")
    ids = conversations.select("conv_id").distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
