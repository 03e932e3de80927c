"""Ranked search, held against scores computed one by one."""

import math
import random
import re
from collections import Counter

import numpy as np

from chemsift.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, queries, k):
    held = {i: Counter(split(t)) for i, t in docs if split(t)}
    n, total = len(held), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    found = []
    for q, text in queries:
        scores = {}
        for i, c in held.items():
            m = 75 + 25 * c.total() * n // total
            scores[i] = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                            for t in split(text) if c[t])
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return found


def test_numbers_survive_packing():
    values = np.array([0, 1, 127, 128, 16_383, 16_384, 2**21, 2**28, 2**31 - 1])
    packed, end = ranking.pack(values)
    assert ranking.unpack(packed).tolist() == values.tolist() and end[-1] == len(packed)


def test_skipped_blocks_hold_no_better_document(monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_DOCS", 16)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(200)]
    docs = [(i, " ".join(rng.choices(words, [1 / (i + 1) for i in range(200)], k=rng.choice([3, 9, 80])))) for i in range(800)]
    held = [ranking.terms(t.encode()) for _, t in docs]
    whole, *rows = ranking.shard_rows(0, [i for i, _ in docs], held).to_pylist()
    total = sum(map(len, held))
    norm = lambda lengths: 75 + 25 * lengths * len(docs) // total
    norms, lists = norm(np.frombuffer(whole["blocks"], np.int64)), {}
    for row in rows:
        weight = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * row["n_docs"] + 1)))
        lists[row["term"].decode()] = weight, ranking.TermList(row, norms, norm)
    for text in ("w0 w1 w150", "w199 w0", " ".join(words[:40]), docs[7][1]):
        best = ranking.Best(5)
        ranking.search_shard(best, [(w * n, t) for (w, t), n in ((lists[t], n) for t, n in Counter(text.split()).items() if t in lists)],
                             np.frombuffer(whole["postings"], np.int64))
        assert [(i, s) for i, s in zip(best.ids.tolist(), best.scores.tolist())] == [
            (i, s) for _, _, i, s in plain_search(docs, [(0, text)], 5)]
    assert any(len(t.opened) < len(t.place) for _, t in lists.values())


def test_ranks_equal_scores_computed_one_by_one(spark, make_docs, monkeypatch):
    monkeypatch.setattr(ranking, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(ranking, "BLOCK_DOCS", 16)
    rng = random.Random(2)
    words = [f"W{i}" for i in range(300)] + ["é", "漢字", "don't", "x-1"]
    share = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, share, k=rng.choice([1, 5, 40, 200])))) for i in range(900)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, " .,- ")]
    queries = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 12])))) for i in range(40)]
    queries += [(50, None), (51, "nowhere"), (52, docs[3][1]), (53, "w0 w0 W0 w1")]
    monkeypatch.setattr(ranking, "QUERIES_AT_ONCE", 15)
    table = make_docs([(i, t, "en", "a") for i, t in docs]).repartition(3)
    found = ranking.search_documents(table, spark.createDataFrame(queries, "query_id long, text string"), 7)
    assert sorted(map(tuple, found.collect())) == plain_search(docs, queries, 7)


def test_odd_rows_and_empty_tables(spark, make_docs, odd_docs):
    queries = spark.createDataFrame([(1, "ID known"), (None, "one"), (2, "one seven"), (2, "seven one")], "query_id long, text string")
    found = ranking.search_documents(odd_docs, queries).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["doc_id"]) for r in found] == [(1, None), (2, 1), (2, 2), (2, 2), (2, None)]
    assert ranking.search_documents(make_docs([]), queries).count() == 0
    assert ranking.search_documents(odd_docs, queries.limit(0)).count() == 0
