import struct

import pytest

from chemsift.operators import search as S


def _fp(bits_):
    words = [0] * 16
    for b in bits_:
        words[b // 64] |= 1 << (b % 64)
    return struct.pack(">16Q", *words)


STORE_SCHEMA = "db_index long, id string, smiles string, fingerprints binary"
REQ_SCHEMA = "request_id long, query_ref long, smiles string, k int, probe int, mode string"


def _store(spark, n=25):
    # Made-up compounds: small bit patterns with repeats (ties) and invalid rows.
    rows = [(i, f"Z{i}", f"C{i}", _fp({(i * 7) % 50, (i * 3) % 50, i % 4})) for i in range(n)]
    rows += [(100, "Zbad", "C(", None), (101, "Zshort", "CC", b"\x00" * 12), (102, "Zdup", "C0", _fp({0}))]
    return spark.createDataFrame(rows, STORE_SCHEMA)


def test_best_match_is_row_zero_itself(spark):
    store = _store(spark)
    req = spark.createDataFrame([(1, 0, None, 3, None, None)], REQ_SCHEMA)
    out = S.search_exact(store, req).orderBy("rank").collect()
    assert out[0]["db_index"] == 0 and out[0]["Score"] == 1.0 and len(out) == 3


def test_k_above_row_count_returns_every_valid_row_once(spark):
    store = _store(spark)
    req = spark.createDataFrame([(1, 5, None, 10_000, None, None), (2, 100, None, 5, None, None),
                                 (3, 5, None, 0, None, None), (4, 999, None, 5, None, None)], REQ_SCHEMA)
    out = S.search_exact(store, req).toPandas()
    assert set(out["request_id"]) == {1}
    assert sorted(out["db_index"]) == list(range(25)) + [102]
    assert sorted(out["rank"]) == list(range(1, 27))


def test_ties_break_by_db_index_under_any_partitioning(spark):
    store = _store(spark)
    req = spark.createDataFrame([(1, 0, None, 26, None, None)], REQ_SCHEMA)
    a = S.search_exact(store.coalesce(1), req).orderBy("rank").toPandas()
    b = S.search_exact(store.repartition(5), req).orderBy("rank").toPandas()
    assert list(a["db_index"]) == list(b["db_index"])
    ratios = list(zip(-a["Score"], a["db_index"]))
    assert ratios == sorted(ratios)


def test_many_queries_find_the_same_rows_as_few(spark, monkeypatch):
    from chemsift import settings

    store = _store(spark)
    requests = spark.createDataFrame([(i, i, None, 6, None, None) for i in range(25)], REQ_SCHEMA)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    rows = lambda: [sorted(map(tuple, search(store, requests).collect())) for search in (S.exact_search, S.hamming_search)]
    few = rows()
    monkeypatch.setattr(settings, "MAX_BROADCAST_QUERIES", 3)
    monkeypatch.setattr(settings, "QUERY_TILE", 4)
    monkeypatch.setattr(settings, "CANDIDATE_TILE", 5)
    spark.conf.set(setting, "false")  # merged partitions would bring tiles together by chance
    try:
        assert rows() == few and len(few[0]) == 150
    finally:
        spark.conf.unset(setting)
