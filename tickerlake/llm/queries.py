"""The text, vector and archive jobs over a folder of Parquet tables, as functions of (session, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import (archives, contamination, lexicon, licences, manifest, packing, quality, ranking,
                            secrets, simhash, topk, toxicity)
from tickerlake.session import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer(name: str, folder: str | None = None) -> str:
    """Definition of a tokenizer: a file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and the perplexity verdict of every document."""
    return quality.quality_report(table(spark, folder, "documents"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence that a document states, with its place."""
    return licences.licence_scan(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), with_ids=False)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return toxicity.toxicity_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return topk.top_k(table(spark, folder, "embeddings"), F.expr("vec_id % 50 = 0"), k=5)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back through their index."""
    return archives.archive_pages(table(spark, folder, "pages"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return lexicon.encoding_report(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with their places."""
    return secrets.secret_report(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_report(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands word for word in benchmark items, and in which."""
    return contamination.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a hash tree over all of them, checked against altered texts."""
    return manifest.manifest_report(table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item's words best."""
    return ranking.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=50)
