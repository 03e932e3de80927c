"""Helpers shared by the text operators: tables, held-out folds, bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift.runtime import scratch_path, ship_package

# Bytes of text that a Python worker handles at once.
SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """The frame as a table in the shared scratch folder; the shuffle files behind it are freed at once."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    free = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(free, "false")
    spark.conf.set(free, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(free, before)
    return spark.read.parquet(path)


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """True for rows of one fold: crc32 of the id as text, modulo ``folds``; null ids are in none."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds ``max_bytes`` of text, or a single longer one."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(size, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def byte_list(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes, nulls as empty ones."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def text_list(column: pa.Array) -> list[str]:
    """The texts as strings, nulls as empty ones."""
    return pc.fill_null(column, "").to_pylist()


def training_rows(docs: DataFrame, labels: DataFrame, label: str, *, rows: int, max_chars: int,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A bounded sample of labelled texts: (label, text), at most ``rows`` of each of the labels 0 and 1.

    Rows are chosen by the hash of their id, so the sample is the same in every
    run and spreads over the whole table.  Texts above ``max_chars`` characters
    are left out (not cut), which bounds the sample in bytes.  Rows with a null
    id, label or text are left out too; of repeated ids one counts.
    """
    named = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("label")).where("_id IS NOT NULL")
    named = named.groupBy("_id").agg(F.max("label").alias("label"))
    some = [named.where(F.col("label") == value).orderBy(F.xxhash64("_id"), "_id").limit(rows) for value in (0, 1)]
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).where(F.length("text") <= max_chars)
    return texts.join(F.broadcast(some[0].unionByName(some[1])), "_id").dropDuplicates(["_id"]).select("label", "text")


def text_scorer(spark: SparkSession, model):
    """A column function that gives each text the model's score; ``model.score`` takes a list of strings.

    The model is broadcast, so it must be small.  Null texts are scored as empty.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            batch = pa.RecordBatch.from_arrays([column], names=["text"])
            found = [model_scores(shared.value, part) for part in slices([batch])]
            yield pa.array(np.concatenate([*found, np.empty(0)]), pa.float64())

    def model_scores(model, part: pa.RecordBatch) -> np.ndarray:
        return np.asarray(model.score(text_list(part.column("text"))), np.float64)

    return F.arrow_udf(score, "double")
