"""The per-task kernel against a brute-force ranking (pure NumPy, no Spark)."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from chemsift.operators import topk


def _brute(ids, words, q_words, k, metric):
    out = []
    for j in range(len(q_words)):
        rows = []
        for i in range(len(ids)):
            if metric == topk.TANIMOTO:
                c = int(np.bitwise_count(words[i] & q_words[j]).sum())
                u = int(np.bitwise_count(words[i]).sum() + np.bitwise_count(q_words[j]).sum()) - c
                rows.append(((-(c / u) if u else 0.0), ids[i], c, u))
            else:
                h = int(np.bitwise_count(words[i] ^ q_words[j]).sum())
                rows.append((h, ids[i], h, 0))
        rows.sort()
        out += [(j, r[1], r[2], r[3]) for r in rows[: k[j]]]
    return sorted(out)


@settings(max_examples=40, deadline=None)
@given(
    n=st.integers(0, 60), q=st.integers(1, 5), density=st.floats(0.0, 0.2),
    kmax=st.integers(1, 80), seed=st.integers(0, 10_000), hamming=st.booleans(),
)
def test_kernel_equals_brute_force(n, q, density, kmax, seed, hamming):
    rng = np.random.default_rng(seed)
    # Few distinct rows so that ties (equal scores) are common.
    base = (rng.random((max(n // 3, 1), 1024)) < density)
    rows = base[rng.integers(0, len(base), n)] if n else np.zeros((0, 1024), bool)
    words = np.packbits(rows, axis=1, bitorder="little").view("<u8").reshape(n, 16).astype(np.uint64)
    ids = rng.permutation(n * 3)[:n].astype(np.int64)
    qb = rng.random((q, 1024)) < density
    q_words = np.packbits(qb, axis=1, bitorder="little").view("<u8").reshape(q, 16).astype(np.uint64)
    k = rng.integers(1, kmax + 1, q)
    metric = topk.HAMMING if hamming else topk.TANIMOTO
    qs = topk.QuerySet(keys=np.arange(q, dtype=np.int64), words=q_words, k=k)
    qi, db, a, b = topk.scan_rows(ids, words, qs, metric)
    got = sorted(zip(qi.tolist(), db.tolist(), a.tolist(), b.tolist()))
    assert got == _brute(ids.tolist(), words, q_words, k, metric)


@settings(max_examples=40, deadline=None)
@given(
    n=st.integers(1, 400), density=st.floats(0.0, 0.1), kmax=st.integers(1, 60), seed=st.integers(0, 10_000),
    hamming=st.booleans(),
)
def test_added_up_bits_find_the_same_rows(n, density, kmax, seed, hamming):
    rng = np.random.default_rng(seed)
    # Rows of very different sizes, many of them equal.
    base = rng.random((max(n // 3, 1), 1024)) < density * rng.random((max(n // 3, 1), 1))
    pack = lambda rows: np.packbits(rows, axis=1, bitorder="little").view("<u8").astype(np.uint64)
    words = pack(base[rng.integers(0, len(base), n)])
    q_words = np.concatenate([words[:4], pack(rng.random((4, 1024)) < density), np.zeros((1, 16), np.uint64)])
    qs = topk.QuerySet(np.arange(len(q_words)), q_words, rng.integers(0, kmax + 1, len(q_words)))
    metric = topk.HAMMING if hamming else topk.TANIMOTO
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(topk, "_FIRST_ROWS", 16)
        patch.setattr(topk, "_PLANE_ROWS", 100)
        found = topk._best_by_planes(words, qs, metric)
    plain = topk._best_by_pairs(words, qs, metric)
    assert sorted(zip(*map(np.ndarray.tolist, found))) == sorted(zip(*map(np.ndarray.tolist, plain)))


@settings(max_examples=40, deadline=None)
@given(
    n=st.integers(1, 900), density=st.floats(0.0, 1.0), kmax=st.integers(1, 300), seed=st.integers(0, 10_000),
    hamming=st.booleans(),
)
def test_products_find_the_same_rows(n, density, kmax, seed, hamming):
    rng = np.random.default_rng(seed)
    base = rng.random((max(n // 3, 1), 1024)) < density * rng.random((max(n // 3, 1), 1))
    pack = lambda rows: np.packbits(rows, axis=1, bitorder="little").view("<u8").astype(np.uint64)
    words = pack(base[rng.integers(0, len(base), n)])
    q_words = np.concatenate([words[:4], pack(rng.random((4, 1024)) < density), pack(np.ones((1, 1024), bool)),
                              np.zeros((1, 16), np.uint64)])
    qs = topk.QuerySet(np.arange(len(q_words)), q_words, rng.integers(0, kmax + 1, len(q_words)))
    metric = topk.HAMMING if hamming else topk.TANIMOTO
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(topk, "_PRODUCT_ROWS", 300)
        patch.setattr(topk, "_QUERY_BLOCK", 4)
        found = topk._best_by_products(words, qs, metric)
    plain = topk._best_by_pairs(words, qs, metric)
    assert sorted(zip(*map(np.ndarray.tolist, found))) == sorted(zip(*map(np.ndarray.tolist, plain)))


def test_many_queries_are_compared_by_products(monkeypatch):
    rng = np.random.default_rng(2)
    words = rng.integers(0, 1 << 63, (3000, 16)).astype(np.uint64)
    monkeypatch.setattr(topk, "_best_by_pairs", None)  # a pass over all pairs for every word
    qs = topk.QuerySet(np.arange(40), words[:40], np.full(40, 1))
    for metric in (topk.TANIMOTO, topk.HAMMING):
        assert topk.scan_rows(np.arange(3000), words, qs, metric)[1].tolist() == list(range(40))


def test_a_task_scans_its_rows_in_parts(monkeypatch):
    monkeypatch.setattr(topk, "_SCAN_ROWS", 100)
    rows = pa.RecordBatch.from_pydict({"db_index": list(range(60))})
    assert [t.num_rows for t in topk._tables(iter([rows] * 5))] == [120, 120, 60]
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 63, (300, 16)).astype(np.uint64) & rng.integers(0, 1 << 63, (300, 16)).astype(np.uint64)
    qs = topk.QuerySet(np.arange(5), words[:5], np.array([1, 2, 7, 150, 400]))
    for metric in (topk.TANIMOTO, topk.HAMMING):
        parts = [topk.scan_rows(np.arange(a, a + 100), words[a:a + 100], qs, metric) for a in (0, 100, 200)]
        whole, joined = topk.scan_rows(np.arange(300), words, qs, metric), topk._best_of(parts, qs, metric)
        assert sorted(zip(*map(np.ndarray.tolist, whole))) == sorted(zip(*map(np.ndarray.tolist, joined)))


def test_a_query_that_asks_for_many_rows_does_not_widen_the_others(monkeypatch):
    rng = np.random.default_rng(5)
    words = rng.integers(0, 1 << 63, (3000, 16)).astype(np.uint64)
    k = np.array([3, 2500, 20, 0, 600, 5000, 17])
    queries = topk.QuerySet(np.arange(7), words[:7], k)
    merged, partition = [], np.argpartition
    monkeypatch.setattr(np, "argpartition", lambda a, *rest, **more: merged.append(a.size) or partition(a, *rest, **more))
    found_q, found_r = topk._best_by_pairs(words, queries, topk.HAMMING)
    differing = np.bitwise_count(words[:, None] ^ words[None, :7]).sum(axis=2, dtype=np.int64)
    for q in range(7):
        best = np.lexsort((np.arange(3000), differing[:, q]))[:k[q]]
        assert sorted(found_r[found_q == q]) == sorted(best)
    assert sum(merged) < 60_000  # 273,000 when every query keeps as many rows as the widest
