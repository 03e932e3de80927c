"""Exact scores of the candidates that an index offers."""

import numpy as np

from chemsift import runtime
from chemsift.operators import search as S


def test_candidates_are_scored_without_being_written_aside(spark, monkeypatch):
    # Fingerprints made up for the test: row i has the first i bits set.
    prints = [bytes(np.packbits(np.arange(1024) < i)) for i in range(6)]
    store = spark.createDataFrame(
        [(i, f"id{i}", "C", bytearray(fp)) for i, fp in enumerate(prints)], "db_index long, id string, smiles string, fingerprints binary")
    requests = spark.createDataFrame(
        [(1, 4, None, 2, 6, "lsh"), (2, 0, None, 6, 6, "lsh")],
        "request_id long, query_ref long, smiles string, k int, probe int, mode string")
    offered = spark.createDataFrame(
        [(r, q, 0, 1, i, 0) for r, q in ((1, 4), (2, 0)) for i in range(6)],
        "request_id long, qkey long, shard long, rank int, db_index long, hamming int")
    written, write = [], runtime.materialize
    monkeypatch.setattr(runtime, "materialize", lambda df: written.append(df.columns) or write(df))
    ranked = S.rerank_shards(offered, store, requests).orderBy("request_id", "rank").collect()
    assert [(r["db_index"], r["ratio"]) for r in ranked if r["request_id"] == 1] == [(4, 1.0), (5, 0.8)]
    assert [(r["db_index"], r["ratio"]) for r in ranked if r["request_id"] == 2] == [(i, 0.0) for i in range(6)]
    assert not [columns for columns in written if "db_index" in columns]
