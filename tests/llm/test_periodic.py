"""Periodic runs and collapsed texts, held against a plain search over all periods."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from chemsift.llm import periodic


def plain_runs(words, min_words, min_times):
    n, found = len(words), {}
    for period in range(1, n // min_times + 1):
        start = 0
        while start < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, min_times * period):
                found.setdefault((start, end - start), period)  # the smallest period comes first
            start = max(start + 1, end - period + 1)
    return sorted((s, length, p) for (s, length), p in found.items())


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=7), st.integers(1, 9)), max_size=7))
def test_runs_equal_a_plain_search(parts):
    words = [w for part, times in parts for w in part * times]
    for min_words, min_times in ((24, 3), (6, 2), (8, 4)):
        assert periodic.find_runs(words, min_words, min_times) == plain_runs(words, min_words, min_times)


def test_long_repeats_are_found_in_bounded_time():
    rng = random.Random(1)
    stretch = [str(rng.random()).encode() for _ in range(9_000)]
    assert periodic.find_runs(stretch * 4) == [(0, 36_000, 9_000)]
    assert periodic.find_runs([b"x"] * 60_000) == [(0, 60_000, 1)]


def test_collapsed_texts_keep_one_period(make_docs):
    ten = " ".join(f"w{i}" for i in range(10))
    docs = make_docs([(1, f"start  {ten} {ten}\n{ten} end", "en", "a"), (2, f"{ten} {ten}", "en", "a"), (3, None, "en", "a")])
    found = {r["doc_id"]: r for r in periodic.collapse_runs(docs).collect()}
    assert found[1]["collapsed"] == f"start {ten} end" and tuple(found[1]["strongest"]) == (1, 30, 10)
    assert found[2]["collapsed"] == f"{ten} {ten}" and found[2]["runs"] == [] and found[3]["collapsed"] == ""
