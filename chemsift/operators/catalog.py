"""Catalog operators: numbering, new listings, previews, file-order subsets, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chemsift.operators.numbering import global_positions, max_int


def catalog_order():
    """(id, smiles) ascending, nulls first; text compares by code point."""
    return [F.col("id").asc_nulls_first(), F.col("smiles").asc_nulls_first()]


def empty_to_null(df: DataFrame, *cols: str) -> DataFrame:
    """Empty text counts as null, as in the vendor's text files."""
    return df.select(
        *[F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
          for c in df.columns]
    )


def number_catalog(listing: DataFrame, start: int = 0, keep_order: bool = True) -> DataFrame:
    """db_index (long, gap-free from ``start``) in (id, smiles) order, nulls first.

    Text compares by code point (Spark's binary string order).  Rows equal in
    both columns take consecutive numbers.  Keys are longs, so catalogs past
    2**31 rows number correctly.  The rows come in that order if ``keep_order``.
    """
    numbered = global_positions(listing.select("id", "smiles"), catalog_order(), out="db_index", start=start,
                                keep_order=keep_order)
    return numbered.select("db_index", "id", "smiles")


def new_listings(listing: DataFrame, store: DataFrame) -> DataFrame:
    """Listing rows whose exact (id, smiles) the store lacks, numbered after its maximum key."""
    stored = store.select("id", "smiles").where(F.col("id").isNotNull() & F.col("smiles").isNotNull()).distinct()
    fresh = listing.select("id", "smiles").join(stored, ["id", "smiles"], "left_anti")
    start = max_int(store, "db_index", -1) + 1
    return number_catalog(fresh, start)


def tail_of_numbering(listing: DataFrame, n: int = 5) -> DataFrame:
    """The n largest db_index rows of the numbering, without numbering everything.

    The last n rows of (id, smiles) order are a distributed top-n
    (TakeOrderedAndProject); their keys follow from the total row count.
    """
    total = listing.count()
    top = listing.select("id", "smiles").orderBy(F.col("id").desc_nulls_last(), F.col("smiles").desc_nulls_last()).limit(n)
    w = Window.orderBy(F.col("id").desc_nulls_last(), F.col("smiles").desc_nulls_last())
    return top.withColumn("db_index", (F.lit(total) - F.row_number().over(w)).cast("bigint")).select(
        "db_index", "id", "smiles"
    )


def file_lines(table: DataFrame) -> DataFrame:
    """Add ``line``: zero-based row position in file order (file, then row in file).

    Uses Parquet's row index and per-file counts; no sort of the rows.
    """
    spark = table.sparkSession
    located = table.select("*", F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.row_index").alias("_row"))
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for r in sorted(per_file, key=lambda r: r["_file"]):
        offsets.append((r["_file"], running))
        running += int(r["_n"])
    offset_df = spark.createDataFrame(offsets, "_file string, _off long")
    # One row per input file: a proven bound for the broadcast.
    return located.join(F.broadcast(offset_df), "_file").withColumn(
        "line", (F.col("_off") + F.col("_row")).cast("bigint")
    ).drop("_file", "_row", "_off")


def head_rows(table: DataFrame, n: int) -> DataFrame:
    """The first n rows in file order, with ``line``."""
    if n < 0:
        raise ValueError("n must be at least 0")
    return file_lines(table).where(F.col("line") < F.lit(n))


def duplicate_listings(listing: DataFrame) -> DataFrame:
    """SMILES texts listed under two or more distinct ids.

    (smiles, id) pairs are counted first, so repeated rows shrink on the
    map side before the per-SMILES grouping.
    """
    pairs = (
        listing.where(F.col("smiles").isNotNull() & (F.col("smiles") != "") & F.col("id").isNotNull())
        .groupBy("smiles", "id").agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        pairs.groupBy("smiles")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_ids"),
            F.sum("_n").cast("bigint").alias("n_rows"),
            F.sort_array(F.collect_list("id")).alias("ids"),
        )
        .where(F.col("n_ids") >= 2)
    )
