import hashlib
import struct

import numpy as np

from chemsift import runtime
from chemsift.operators.lsh import with_codes


def _fp(bits_):
    words = [0] * 16
    for b in bits_:
        words[b // 64] |= 1 << (b % 64)
    return struct.pack(">16Q", *words)


def _code_bits_by_definition(bits_, seed=0):
    out = []
    for j in range(1024):
        total = sum(1 if hashlib.md5(f"{seed}:{j}:{i}".encode()).hexdigest()[0] < "8" else -1 for i in bits_)
        if total >= 0:
            out.append(j)
    return out


def _words_to_bits(words):
    return [64 * w + p for w, word in enumerate(words) for p in range(64) if (word >> p) & 1]


def test_sign_codes_follow_the_md5_projection(spark):
    samples = {1: [0, 63, 64, 1023], 2: [], 3: [5, 6, 7, 500]}
    df = spark.createDataFrame([(k, _fp(v)) for k, v in samples.items()], "db_index long, fp binary")
    codes = {r["db_index"]: r["code"] for r in with_codes(df).collect()}
    for key, set_bits in samples.items():
        got = _words_to_bits([w & ((1 << 64) - 1) for w in codes[key]])
        assert got == _code_bits_by_definition(set_bits)
    assert _words_to_bits([w & ((1 << 64) - 1) for w in codes[2]]) == list(range(1024))


def test_dense_vectors_sum_to_bit_count(spark):
    from chemsift.operators.fingerprints import dense_vectors

    store = spark.createDataFrame([(1, _fp([0, 63, 64, 1023])), (2, None)], "db_index long, fingerprints binary")
    [row] = dense_vectors(store).collect()
    dense = np.array(row["dense"])
    assert dense.sum() == 4 and list(np.nonzero(dense)[0]) == [0, 63, 64, 1023]


def test_rows_of_one_full_partition_are_dealt_to_all(spark):
    rows = spark.range(800, numPartitions=1).union(spark.range(0, numPartitions=20))
    sizes = [len(part) for part in runtime.spread(rows).rdd.glom().collect()]
    assert len(sizes) == 8 and max(sizes) <= 200
    assert "RoundRobin" not in runtime.spread(rows)._jdf.queryExecution().executedPlan().toString()  # it sorts first
    assert runtime.spread(rows, part_rows=50).rdd.getNumPartitions() == 16
    even = spark.range(800, numPartitions=8)
    assert runtime.spread(even) is even
