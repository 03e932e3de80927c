"""Jobs that answer or check requests, over small tables written by the test."""

import datetime as dt
import os
import struct

import pytest

from chemsift.plans import catalog, compounds


def _fp(bits_):
    words = [0] * 16
    for b in bits_:
        words[b // 64] |= 1 << (b % 64)
    return struct.pack(">16Q", *words)


@pytest.fixture()
def tables(spark, scratch, tables_dir):
    """Made-up compounds, of which one has no fingerprint, and requests of every kind."""
    t = dt.datetime(2025, 1, 1)
    store = [(i, f"Z{i}", "C" * i, _fp({i % 5, i, 40}), t) for i in range(1, 13)] + [(20, "Zx", "C(", None, t)]
    requests = [(1, 3, None, 2, None, "exact", t), (2, 3, None, 2, 12, " LSH", t), (3, None, "CCO", 2, None, None, t),
                (4, 3, None, 0, None, None, t), (5, 999, None, 2, None, None, t), (6, None, "C(", 2, None, None, t)]
    spark.createDataFrame(store, "db_index long, id string, smiles string, fingerprints binary, loaded_at timestamp") \
        .write.parquet(scratch + "/compound_store.parquet")
    spark.createDataFrame(requests, "request_id long, query_ref long, smiles string, k int, probe int, mode string, "
                                    "submitted_at timestamp").write.parquet(scratch + "/search_requests.parquet")
    spark.read.parquet(os.path.join(tables_dir, "element_valences.parquet")) \
        .write.parquet(scratch + "/element_valences.parquet")
    return scratch


def test_only_bad_requests_are_written_as_rejected(spark, tables):
    status = {r["request_id"]: r["status"] for r in
              compounds.validate_requests(spark, tables, tables + "/rejected").collect()}
    written = {r["request_id"] for r in spark.read.parquet(tables + "/rejected").collect()}
    assert written == {i for i, s in status.items() if s not in ("ok", "smiles_query")} and 3 not in written


def test_a_copied_head_keeps_microseconds(spark, scratch):
    t = dt.datetime(2025, 1, 1, 9, 51, 51, 764672)
    spark.createDataFrame([("C", "VQ1", t)], "smiles string, id string, listed_at timestamp") \
        .coalesce(1).write.parquet(scratch + "/listing")
    catalog.head_subset(spark, spark.read.parquet(scratch + "/listing"), scratch + "/head", 1).collect()
    assert "2025-01-01 09:51:51.764672" in "".join(r[0] for r in spark.read.text(scratch + "/head").collect())
