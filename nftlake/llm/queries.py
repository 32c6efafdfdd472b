"""The operators applied to whole stored tables: functions of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlake.llm import decontamination, embeddings, jaccard, language, lines, packing, quality, ranked_search
from nftlake.llm import shards, substrings, token_files
from nftlake.llm.encoding import default_tokenizer
from nftlake.llm.storage import read_documents


def token_file_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-id files of all documents, read back: place, length and checksum of each document."""
    return token_files.token_file_digest(read_documents(spark, tables_dir), default_tokenizer())


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack_documents(read_documents(spark, tables_dir), default_tokenizer())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = read_documents(spark, tables_dir)
    found = language.predict_language(docs, docs.where(~language.held_out("doc_id")))
    return found.select("doc_id", language.held_out("doc_id").alias("held_out"), "lang_pred", "score", "languages")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.9."""
    return embeddings.near_duplicate_vectors(read_documents(spark, tables_dir, "embeddings"), 0.9)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard.near_duplicate_documents(read_documents(spark, tables_dir), words=4, percent=85)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of junk and toxic text for every document, and whether it is rejected."""
    docs = read_documents(spark, tables_dir)
    judged = quality.judge_documents(docs.select("doc_id", "text", "source"), read_documents(spark, tables_dir, "labels"))
    return judged.drop("text")


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one holds."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return lines.remove_shared_lines(docs)


def benchmark_items_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, word for word or reworded."""
    return decontamination.find_items(read_documents(spark, tables_dir), read_documents(spark, tables_dir, "benchmark"))


def repeated_string_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that stand earlier in the corpus."""
    left = substrings.remove_repeated_strings(read_documents(spark, tables_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size. More shards would move documents between all of them."""
    placed = shards.shard_documents(read_documents(spark, tables_dir), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return ranked_search.ranked_documents(read_documents(spark, tables_dir), read_documents(spark, tables_dir, "benchmark"))
