import datetime as dt
import struct

import os


def _fp(bits_):
    words = [0] * 16
    for b in bits_:
        words[b // 64] |= 1 << (b % 64)
    return struct.pack(">16Q", *words)


def _store(spark, n=30):
    rows = [(i * 3, f"Z{i}", "CCO", _fp({i % 40, (i * 11) % 1024}) if i % 7 else None) for i in range(n)]
    return spark.createDataFrame(rows, "db_index long, id string, smiles string, fingerprints binary")


def _entries(df):
    return sorted((r.db_index, r.shard, tuple(r.code)) for r in df.itertuples())


def test_an_append_can_skip_problem_rows(spark, scratch):
    from chemsift.sources.compound_table import write_compounds

    schema = "db_index long, id string"
    write_compounds(spark.createDataFrame([(1, "a")], schema), scratch + "/t", "replace")
    new = spark.createDataFrame([(1, "b"), (2, "c"), (3, "d"), (3, "e"), (None, "f")], schema)
    write_compounds(new, scratch + "/t", "append", skip_problems=True)
    assert sorted(map(tuple, spark.read.parquet(scratch + "/t").collect())) == [(1, "a"), (2, "c")]
