"""Finds and collapses stretches of text that repeat with a fixed period of words.

A run with period p is a stretch in which words p apart are equal.  The suffixes
that start at its first word and p words later share all but p of its words, and
no suffix between them shares as many.  So suffixes are united into classes from
the longest common prefix down to the shortest, each class keeps its positions in
order, and two positions that become neighbours are the seed of a run if they lie
no farther apart than their common prefix is long.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemsift.llm.texts import byte_list, slices
from chemsift.runtime import ship_package

# A run has at least so many words and repeats its period so many times.
MIN_WORDS = 24
MIN_TIMES = 3

_MIX = np.uint64(0x9E3779B97F4A7C15)


class Run(NamedTuple):
    start: int
    length: int
    period: int


def repeats_a_window(ids: np.ndarray, width: int) -> bool:
    """Whether a window of ``width`` words may occur twice; False is certain, True nearly so."""
    hashes, covered = (ids.astype(np.uint64) + np.uint64(1)) * _MIX, 1
    while 2 * covered <= width:
        hashes = (hashes[:-covered] ^ (hashes[:-covered] >> np.uint64(31))) * _MIX + hashes[covered:]
        covered *= 2
    hashes = np.sort(hashes)
    return bool((hashes[1:] == hashes[:-1]).any())


def suffix_order(ids: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in ascending order, by doubling the compared prefix."""
    n, width = len(ids), 1
    rank = ids.astype(np.int64) + 1
    while True:
        after = np.zeros(n, np.int64)
        after[:n - width] = rank[width:]
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        in_order = key[order]
        rank[order] = np.cumsum(np.concatenate([[1], in_order[1:] != in_order[:-1]]))
        width *= 2
        if rank[order[-1]] == n:
            return order


def common_prefixes(ids: list[int], order: list[int]) -> list[int]:
    """For each suffix but the first in ``order``: the words it shares with the one before it."""
    n = len(ids)
    before = [-1] * n
    for a, b in zip(order, order[1:]):
        before[b] = a
    shared, length = [0] * n, 0
    for i in range(n):
        j = before[i]
        if j < 0:
            length = 0
            continue
        end = n - max(i, j)
        while length < end and ids[i + length] == ids[j + length]:
            length += 1
        shared[i] = length
        length = max(length - 1, 0)
    return [shared[i] for i in order[1:]]


def unite(large: list[int], small: list[int]) -> list[tuple[int, int]]:
    """Merge ``small`` into ``large``, both ascending; the pairs of neighbours that were in different lists."""
    at = [bisect(large, x) for x in small]
    pairs = []
    for k, (x, i) in enumerate(zip(small, at)):
        if i and (k == 0 or at[k - 1] < i):
            pairs.append((large[i - 1], x))
        if i < len(large) and (k + 1 == len(at) or at[k + 1] > i):
            pairs.append((x, large[i]))
    if len(small) == 1:
        large.insert(at[0], small[0])
    else:
        large += small
        large.sort()
    return pairs


def find_runs(words: list[bytes], min_words: int = MIN_WORDS, min_times: int = MIN_TIMES) -> list[Run]:
    """All maximal runs of ``min_words`` words and ``min_times`` periods or more, by start and period.

    The period is the smallest one of its stretch; ``min_times`` is 2 or more.
    """
    # Of a run's words, all but one period are shared by the two suffixes that seed it.
    least = min_words - min_words // min_times
    if len(words) < min_words:
        return []
    seen: dict[bytes, int] = {}
    numbers = [seen.setdefault(w, len(seen)) for w in words]
    ids = np.array(numbers, np.int64)
    if not repeats_a_window(ids, least):
        return []
    order = suffix_order(ids).tolist()
    links = [(shared, a, b) for shared, a, b in zip(common_prefixes(numbers, order), order, order[1:]) if shared >= least]
    links.sort(reverse=True)
    classes: dict[int, list[int]] = {}
    runs = []
    for shared, a, b in links:
        large, small = classes.setdefault(a, [a]), classes.setdefault(b, [b])
        if len(large) < len(small):
            large, small = small, large
        for i, j in unite(large, small):
            period = j - i
            long_enough = shared + period >= max(min_words, min_times * period)
            if long_enough and (i == 0 or numbers[i - 1] != numbers[j - 1]):
                runs.append(Run(i, shared + period, period))
        classes.update(dict.fromkeys(small, large))
    return sorted(runs, key=lambda r: (r.start, r.period))


def kept_words(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words outside of all runs or in the first period of every run around them."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        change[run.start + run.period] += 1
        change[run.start + run.length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_times: int = MIN_TIMES,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, runs, strongest, collapsed): periodic runs of every whole text, and the text with one period of each.

    Words end at ASCII white space and count from 0; ``collapsed`` joins the kept
    ones with single spaces.  ``strongest`` is the run that repeats its period most
    often, the first of equals.  Null and empty texts have no runs and collapse to
    an empty text; every row has its own result, also if its id is null or repeated.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, strongest, collapsed = [], [], []
            for data in byte_list(batch.column("text")):
                words = data.split()
                found = find_runs(words, min_words, min_times)
                runs.append([r._asdict() for r in found])
                best = min(found, key=lambda r: (-Fraction(r.length, r.period), r.start, r.period), default=None)
                strongest.append(best and best._asdict())
                collapsed.append(b" ".join(kept_words(words, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(runs, pa.list_(run_type)), pa.array(strongest, run_type),
                 pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "strongest", "collapsed"])

    one = "struct<start:long,length:long,period:long>"
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, runs array<{one}>, strongest {one}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its strongest run, and digests of all runs and of the collapsed text."""
    line = lambda r: F.concat_ws("", F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
