"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents that it keeps, with the columns
of ``documents``; the last returns packed sequences. ``run`` writes each stage's result to the shared
folder and reads it again, so that a stage never repeats the work of the ones before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.contamination import drop_contaminated
from tripframe.llm.lines import remove_repeated_lines
from tripframe.llm.packing import pack_documents
from tripframe.llm.quality import filter_documents
from tripframe.llm.simhash import drop_near_duplicates
from tripframe.llm.text import free_name
from tripframe.session import work_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return filter_documents(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut line passages that repeat an earlier one; documents with nothing left are dropped."""
    removed = free_name(docs, "n_removed")
    cut = remove_repeated_lines(docs, removed=removed).filter(F.col(removed).eqNullSafe(0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("repeated lines", cut_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
