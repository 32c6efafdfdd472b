"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables folder) and returns the documents it
keeps, with the columns of the input; the last returns packed pieces. ``run``
stores every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nftlake.llm.decontamination import find_items
from nftlake.llm.encoding import default_tokenizer
from nftlake.llm.jaccard import near_duplicate_documents
from nftlake.llm.lines import remove_shared_lines
from nftlake.llm.packing import pack_documents
from nftlake.llm.quality import judge_documents
from nftlake.llm.storage import joined, read_documents, written


def fit_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops junk and toxic documents."""
    judged = judge_documents(docs, read_documents(spark, tables_dir, "labels"))
    return judged.where("not rejected").select(docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts blocks of lines that an earlier document holds, and drops documents of which nothing is left."""
    cut = remove_shared_lines(docs)
    return cut.where(r"n_removed = 0 or text rlike '\\S'").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    others = near_duplicate_documents(docs).where("component_id < doc_id").select("doc_id").distinct()
    return joined(docs, others, "doc_id", "left_anti")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    found = find_items(docs, read_documents(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return joined(docs, found, "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2,048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", fit_documents),
    ("shared lines", without_shared_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark items", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the stored documents."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
