"""Repeated strings, held against a plain count of all strings."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chemsift.llm import substrings


def plain_removal(texts, length):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    found = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if times[d[i:i + length]] > 1:
                gone.update(range(i, i + length))
        found.append(bytes(b for i, b in enumerate(d) if i not in gone))
    return found


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=60), st.binary(max_size=60), st.binary(max_size=60))
def test_shared_prefix(head, a, b):
    exact = next((i for i, (x, y) in enumerate(zip(head + a, head + b)) if x != y), min(len(head + a), len(head + b)))
    assert substrings.shared_prefix(head + a, head + b) == exact == substrings.shared_prefix(head + a, head + b, len(head))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.text("ab", max_size=12).map(str.encode), max_size=9), max_size=6))
def test_merged_runs_are_sorted_and_know_what_they_share(runs):
    packed = [substrings.write_run([(s, b"", [(0, 0)]) for s in sorted(run)]) for run in runs]
    merged = list(substrings.merge_runs([substrings.read_run(p) for p in packed]))
    assert [s for _, s, _ in merged] == sorted(s for run in runs for s in run)
    for (_, a, _), (shared, b, _) in zip(merged, merged[1:]):
        assert shared == substrings.shared_prefix(a, b)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.text("ab", max_size=9), st.text("ab", max_size=5).map("aba".__add__)), min_size=1, unique=True, max_size=12))
def test_both_ways_to_match_texts_agree(texts):
    order = sorted((after.encode(), before.encode()) for before, after in texts)
    known = [(substrings.shared_prefix(a[0], b[0]), b[1], b[0]) for a, b in zip([(b"", b"")] + order, order)]
    assert substrings.match_pairs(known, 8) == substrings.match_starts(known, 8)


@pytest.mark.parametrize("crowd", [10_000, 3])
def test_removal_equals_a_plain_count(make_docs, monkeypatch, crowd):
    monkeypatch.setattr(substrings, "CROWD", crowd)
    rng = random.Random(crowd)
    words = ["ab", "c", "déf", "漢字", "xyz ", "\n"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = [text(n) for n in (45, 60, 90, 200, 400)]
    texts = [None, "", "short", "z" * 199, "y" * 200, "x" * 450, text(300) * 2]
    for _ in range(60):
        parts = [text(rng.randrange(60)), rng.choice(shared), text(rng.randrange(30))]
        copy = list(rng.choice(shared))
        for _ in range(rng.randrange(3)):  # a changed copy
            copy[rng.randrange(len(copy))] = "Q"
        texts.append("".join([*parts, "".join(copy)]))
    texts += [texts[9], texts[9], texts[12][5:-5]]
    docs = make_docs([(i, t, "en", "a") for i, t in enumerate(texts)]).repartition(4)
    found = {r["doc_id"]: r for r in substrings.remove_repeats(docs).collect()}
    assert len(found) == len(texts)
    for i, kept in enumerate(plain_removal(texts, 200)):
        assert bytes(found[i]["kept"]) == kept, i
        assert found[i]["n_bytes"] == len(kept) + sum(s["end"] - s["start"] for s in found[i]["spans"])


def test_odd_rows_and_empty_tables(make_docs, odd_docs):
    found = substrings.remove_repeats(odd_docs).collect()
    assert sorted(r["doc_id"] or 0 for r in found) == [0, 1, 2, 2, 3, 4, 5, 6, 7, 8]
    assert {r["doc_id"]: len(r["kept"]) for r in found if r["doc_id"] in (3, 4, 6, 7)} == {3: 0, 4: 0, 6: 0, 7: 0}
    assert substrings.remove_repeats(make_docs([])).count() == 0
