"""Turns raw documents into packed training sequences, stage by stage.

Each stage works on all documents that the one before kept. ``run`` writes every stage's result to the
shared folder and reads it again, so a lost executor costs no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.near_duplicates import near_duplicates
from hirelens.llm.packing import pack_documents
from hirelens.llm.quality import judge_documents, trusted_documents
from hirelens.llm.repeats import remove_repeats
from hirelens.session import materialize


#: Column that numbers the rows. Ids of documents can be missing or repeated.
ROW = "row_key"


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number per row, written with them so that it is the same at each reading."""
    return docs if ROW in docs.columns else materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def by_row(docs: DataFrame) -> DataFrame:
    """The texts with their row's number as doc_id."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules; those labelled as good are the trusted text."""
    docs = numbered(docs)
    trusted = docs.join(F.broadcast(trusted_documents(spark.read.parquet(f"{sf_dir}/labels.parquet"))), "doc_id", "left_semi")
    kept = judge_documents(by_row(docs), by_row(trusted)).where("kept").select(F.col("doc_id").alias(ROW))
    return docs.join(kept, ROW, "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id; missing ids come last."""
    docs = numbered(docs)
    groups = near_duplicates(by_row(docs)).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    first = groups.join(docs.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(first.select(f"first.{ROW}"), ROW, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that occur more than once; documents with no word left go."""
    docs = numbered(docs)
    left = remove_repeats(by_row(docs)).where("n_words > n_removed").select(F.col("doc_id").alias(ROW), F.col("text").alias("rest"))
    rest = docs.drop("text", "n_chars").join(left, ROW)
    return rest.withColumns({"text": F.col("rest"), "n_chars": F.char_length("rest").cast("long")}).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences; TOKENIZER_DIR names the folder of the vocabulary."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
