"""Cleans, mixes and tokenizes a text corpus, stage by stage.

Each stage takes the documents that the stage before it kept.  Its result is
written to the shared scratch folder and read again, so a lost executor never
repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemsift.llm import boilerplate, mixing, pieces, simhash, toxicity
from chemsift.llm.texts import read_table
from chemsift.runtime import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return boilerplate.drop_boilerplate(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.with_positions(docs)


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pieces.encode_texts(docs, pieces.read_model(), keep=["position"])


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("near-duplicate documents", without_near_duplicates),
    ("mixing of sources", mixed),
    ("encoding", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table: (doc_id, ids, decoded, position) of every document that stays.

    Sorting by position gives the mixed order.
    """
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
