"""Sign codes: 1024-bit random-hyperplane (LSH) codes of fingerprints.

Code bit j is set when the j-th projection of the fingerprint's 0/1 vector is
zero or more.  Projection weights are +1 or -1: w(j, i) = +1 when the first
hex digit of md5('{seed}:{j}:{i}') is below 8.  Integer sums are exact, so
equal fingerprints always give equal codes and a seed always gives the same
codes.  The 1024 x 1024 matrix (1 MB) is made once on the driver and
broadcast; each task projects whole Arrow batches with one matrix product.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemsift import runtime, settings
from chemsift.operators.topk import words_from_bytes


@lru_cache(maxsize=4)
def projection_matrix(seed: int) -> np.ndarray:
    """(1024 code bits, 1024 input bits) matrix of +1/-1 as float32."""
    n = settings.N_BITS
    w = np.empty((n, n), dtype=np.float32)
    for j in range(n):
        prefix = f"{seed}:{j}:"
        w[j] = [1.0 if hashlib.md5(f"{prefix}{i}".encode()).hexdigest()[0] < "8" else -1.0
                for i in range(n)]
    return w


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """(n, 16) uint64 words to (n, 1024) 0/1 bits, column b = bit b."""
    little = words.astype("<u8").view(np.uint8).reshape(len(words), settings.FP_BYTES)
    return np.unpackbits(little, axis=1, bitorder="little")


def pack_bits(bit_matrix: np.ndarray) -> np.ndarray:
    """(n, 1024) booleans to (n, 16) int64 words (two's complement)."""
    packed = np.packbits(bit_matrix.astype(np.uint8), axis=1, bitorder="little")
    return packed.view("<u8").reshape(len(bit_matrix), settings.N_WORDS).view(np.int64)


def sign_codes(words: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """(n, 16) fingerprint words to (n, 16) int64 code words."""
    if len(words) == 0:
        return np.zeros((0, settings.N_WORDS), dtype=np.int64)
    x = unpack_bits(words).astype(np.float32)
    return pack_bits((x @ matrix.T) >= 0)


def code_array(codes: np.ndarray) -> pa.Array:
    n = len(codes)
    offsets = pa.array(np.arange(0, (n + 1) * settings.N_WORDS, settings.N_WORDS, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(codes.reshape(-1)))


def with_codes(rows: DataFrame, seed: int = settings.DEFAULT_LSH_SEED, fp_col: str = "fp",
               keep: tuple[str, ...] = ("db_index",)) -> DataFrame:
    """Add ``code`` (16 longs) to rows holding a valid 128-byte ``fp_col``.

    Returns ``keep`` columns plus ``code``; ``keep`` columns must be longs.
    """
    spark = rows.sparkSession
    runtime.ship_package(spark)
    shared = spark.sparkContext.broadcast(projection_matrix(seed))
    keep = list(keep)

    def per_batch(batches):
        matrix = shared.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            words = words_from_bytes(batch.column(fp_col))
            codes = sign_codes(words, matrix)
            cols = {k: batch.column(k) for k in keep}
            cols["code"] = code_array(codes)
            yield pa.RecordBatch.from_pydict(cols)

    schema = ", ".join(f"{k} long" for k in keep) + ", code array<long>"
    typed = rows.select(*[F.col(k).cast("bigint").alias(k) for k in keep], fp_col)
    return runtime.spread(typed).mapInArrow(per_batch, schema)


def code_bytes_expr(code_col: str = "code"):
    """The 16-word code as 128 bytes, the layout the scans read."""
    from chemsift.functions.bits import encode_words

    return encode_words(code_col)


def with_dense(rows: DataFrame, fp_col: str = "fp", keep: tuple[str, ...] = ("db_index",)) -> DataFrame:
    """Add ``dense``: 1024 floats of 0/1 expanded from a valid 128-byte ``fp_col``.

    One ``unpackbits`` per Arrow batch; a higher-order ``transform`` over
    1024 positions runs interpreted, row by row, and is far slower.
    """
    runtime.ship_package(rows.sparkSession)
    keep = list(keep)

    def per_batch(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            dense = unpack_bits(words_from_bytes(batch.column(fp_col))).astype(np.float32)
            n = len(dense)
            offsets = pa.array(np.arange(0, (n + 1) * settings.N_BITS, settings.N_BITS, dtype=np.int32))
            cols = {k: batch.column(k) for k in keep}
            cols["dense"] = pa.ListArray.from_arrays(offsets, pa.array(dense.reshape(-1)))
            yield pa.RecordBatch.from_pydict(cols)

    schema = ", ".join(f"{k} long" for k in keep) + ", dense array<float>"
    typed = rows.select(*[F.col(k).cast("bigint").alias(k) for k in keep], fp_col)
    return typed.mapInArrow(per_batch, schema)


def bit_totals(rows: DataFrame, fp_col: str = "fp") -> DataFrame:
    """Per task, (bit, n): how many of its rows have each bit set (1024 rows per task)."""
    runtime.ship_package(rows.sparkSession)

    def per_task(batches):
        total = np.zeros(settings.N_BITS, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                total += unpack_bits(words_from_bytes(batch.column(fp_col))).sum(axis=0, dtype=np.int64)
        yield pa.RecordBatch.from_pydict({
            "bit": pa.array(np.arange(settings.N_BITS, dtype=np.int32)),
            "n": pa.array(total),
        })

    return rows.select(fp_col).mapInArrow(per_task, "bit int, n long")
