"""Operators over stored fingerprints: validity, decoding, statistics, groups.

Most are built-in expressions and aggregates.  Bit expansion (dense vectors,
per-bit counts) runs on Arrow batches with NumPy, where a 1024-step
higher-order function per row would run interpreted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemsift.functions import bits
from chemsift.settings import N_BITS


def valid_rows(store: DataFrame, *cols: str) -> DataFrame:
    """Store rows with a valid (non-null, 128-byte) fingerprint."""
    keep = list(cols) or list(store.columns)
    return store.where(bits.is_valid_fp("fingerprints")).select(*keep)


def valid_fingerprints(store: DataFrame) -> DataFrame:
    """db_index, fp (128-byte binary) of valid rows; the input of the search scans."""
    return valid_rows(store, "db_index", "fingerprints").withColumnRenamed("fingerprints", "fp")


def split_valid(store: DataFrame) -> DataFrame:
    """db_index, status ('valid' / 'missing' / 'wrong_length') and byte length."""
    return store.select(
        "db_index",
        bits.fp_status("fingerprints").alias("status"),
        F.octet_length("fingerprints").cast("int").alias("n_bytes"),
    )


def rejected(store: DataFrame) -> DataFrame:
    """The rows an index leaves out, with their reason."""
    return split_valid(store).where(F.col("status") != "valid")


def decode(store: DataFrame) -> DataFrame:
    """db_index, fp (16 longs) and n_on; null for anything but 128 bytes."""
    fp = bits.decode_words("fingerprints")
    return store.select("db_index", fp.alias("fp")).withColumn("n_on", bits.popcount("fp"))


def encode(decoded: DataFrame) -> DataFrame:
    """db_index and fingerprints (128 bytes) from 16-word fingerprints."""
    return decoded.where(F.col("fp").isNotNull()).select(
        "db_index", bits.encode_words("fp").alias("fingerprints")
    )


def dense_vectors(store: DataFrame) -> DataFrame:
    """db_index and 1024 floats of 0/1 for each valid row (Arrow batches, NumPy unpack)."""
    from chemsift.operators.lsh import with_dense

    return with_dense(valid_fingerprints(store))


def table_stats(store: DataFrame) -> DataFrame:
    """rows, with_fp, valid_fp and the column count, in one pass."""
    return store.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count("fingerprints").cast("bigint").alias("with_fp"),
        F.sum(bits.is_valid_fp("fingerprints").cast("long")).cast("bigint").alias("valid_fp"),
    ).select(
        "rows", "with_fp", F.coalesce("valid_fp", F.lit(0).cast("bigint")).alias("valid_fp"),
        F.lit(len(store.columns)).cast("int").alias("n_columns"),
    )


def high_water_mark(store: DataFrame) -> DataFrame:
    """last_key: the largest db_index with a valid fingerprint, -1 when none."""
    return valid_rows(store, "db_index").agg(
        F.coalesce(F.max("db_index"), F.lit(-1).cast("bigint")).cast("bigint").alias("last_key")
    )


def rows_after(store: DataFrame, last: int = -1) -> DataFrame:
    """Rows with db_index above the checkpoint, fingerprints as stored."""
    return store.where(F.col("db_index") > F.lit(last)).select("db_index", "fingerprints")


def bit_count_histogram(store: DataFrame) -> DataFrame:
    counted = decode(valid_rows(store, "db_index", "fingerprints"))
    return counted.groupBy("n_on").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def bit_frequencies(store: DataFrame) -> DataFrame:
    """For each bit 0..1023: valid rows with it set and the fraction of valid rows.

    Each task unpacks its Arrow batches with NumPy and emits one partial count
    per bit, so the shuffle carries at most 1024 rows per task.
    """
    from chemsift.operators.lsh import bit_totals

    spark = store.sparkSession
    per_bit = bit_totals(valid_fingerprints(store)).groupBy("bit").agg(F.sum("n").alias("n_rows"))
    n_valid = valid_rows(store, "db_index").count()
    all_bits = spark.range(N_BITS).select(F.col("id").cast("int").alias("bit"))
    # per_bit has at most 1024 rows: a proven bound for the broadcast.
    counted = F.coalesce("n_rows", F.lit(0)).cast("bigint")
    fraction = (counted / F.lit(n_valid)) if n_valid > 0 else F.lit(None)
    return all_bits.join(F.broadcast(per_bit), "bit", "left").select(
        "bit", counted.alias("n_rows"), fraction.cast("double").alias("fraction")
    )


def identical_groups(store: DataFrame) -> DataFrame:
    """Sets of two or more valid rows with byte-identical fingerprints."""
    return (
        valid_rows(store, "db_index", "fingerprints")
        .groupBy("fingerprints")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.min("db_index").alias("first_key"),
            F.sort_array(F.collect_list("db_index")).alias("keys"),
        )
        .where(F.col("n_rows") >= 2)
        .select("first_key", "fingerprints", "n_rows", "keys")
    )


def score_against(store: DataFrame, query_words) -> DataFrame:
    """common, either and ratio of every valid row against one fingerprint.

    ``query_words`` is the query as 16 Python ints; it becomes a literal, so
    each row is scored by unrolled built-in popcounts with no join.
    """
    q = F.array(*[F.lit(int(w)).cast("bigint") for w in query_words])
    q_on = sum(bin(int(w) & ((1 << 64) - 1)).count("1") for w in query_words)
    decoded = decode(valid_rows(store, "db_index", "fingerprints"))
    common = bits.common_bits("fp", q)
    return decoded.select(
        "db_index",
        common.alias("common"),
        (F.col("n_on") + F.lit(q_on) - common).cast("int").alias("either"),
    ).withColumn("ratio", bits.tanimoto_ratio("common", "either"))
