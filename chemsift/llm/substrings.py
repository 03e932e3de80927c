"""Removes every long string that occurs more than once in a corpus, down to the byte.

A string can only repeat if the shorter stretch inside it with the lowest hash
repeats as well.  So a first pass over the texts finds these anchors, and only the
suffixes at repeated anchors are sorted.  Each task sorts the suffixes of its own
texts, merges equal ones, and sends the sorted run front-coded: of each suffix
only what differs from the one before it.  The runs of a range of anchors are then
combined by a tree of losers that remembers how much two suffixes share and never
compares these bytes again.  Suffixes that share an anchor come out side by side,
and what precedes them tells which long strings around the anchor are equal.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift.llm.texts import byte_list, read_table, slices, written
from chemsift.runtime import join_sized, ship_package

# Strings of so many bytes are removed if they repeat.
LENGTH = 200
# Starts of strings that share an anchor, a power of 2; an anchor is as long as what these strings have in common.
STARTS = 128
# An anchor found more often is crowded: its strings are sorted one by one, so that equal ones merge early.
CROWD = 10_000
# Of up to so many different texts around an anchor, each two are compared.
PAIRS_UP_TO = 300
# Suffixes in a sorted run, suffixes in a range of anchors, and anchors that are sent whole to every task.
RUN_SUFFIXES = 60_000
RANGE_SUFFIXES = 30_000
BROADCAST_ANCHORS = 1_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64)
_RUN = pa.schema([("shared", pa.uint16()), ("rest", pa.binary()), ("before", pa.binary()),
                  ("docs", pa.list_(pa.int64())), ("at", pa.list_(pa.int32()))])


def _extreme(values: np.ndarray, pick) -> np.ndarray:
    """The lowest or highest of each STARTS values in a row."""
    width = 1
    while width < STARTS:
        values = pick(values[:-width], values[width:])
        width *= 2
    return values


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's anchors; every string of ``length`` bytes holds its stretch of lowest hash."""
    size = length - STARTS + 1
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    power = np.multiply.accumulate(np.full(len(data), _STEP))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[np.frombuffer(data, np.uint8)] * power)])
    # Dividing by the power of the position makes equal stretches equal wherever they are.
    back = np.multiply.accumulate(np.full(len(data) - size + 1, np.uint64(pow(int(_STEP), -1, 1 << 64))))
    hashes = (total[size:] - total[:-size]) * back
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _STEP
    lowest = _extreme(hashes, np.minimum)
    none = np.zeros(STARTS - 1, np.uint64)
    chosen = np.flatnonzero(_extreme(np.concatenate([none, lowest, none]), np.maximum) == hashes)
    return chosen, hashes[chosen].view(np.int64)


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many bytes two strings share, if they share the first ``known``."""
    low, high = known, min(len(a), len(b))
    step = 8
    while low < high:
        end = min(low + step, high)
        if a[low:end] == b[low:end]:
            low, step = end, 2 * step
        elif end - low == 1:
            break
        else:
            high, step = end - 1 if end < high else high, max((end - low) // 2, 1)
    return low


def write_run(entries: list[tuple[bytes, bytes, list[tuple[int, int]]]]) -> bytes:
    """A sorted run of (suffix, bytes before it in reverse, places), front-coded and compressed."""
    shared, last = [], b""
    for suffix, _, _ in entries:
        shared.append(shared_prefix(last, suffix))
        last = suffix
    columns = [shared, [e[0][n:] for e, n in zip(entries, shared)], [e[1] for e in entries],
               [[doc for doc, _ in e[2]] for e in entries], [[at for _, at in e[2]] for e in entries]]
    batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _RUN)], schema=_RUN)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _RUN, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def read_run(packed: bytes) -> Iterator[tuple[int, bytes, tuple]]:
    """(bytes shared with the suffix before, suffix, (bytes before it, documents, positions)) in ascending order."""
    suffix = b""
    for batch in pa.ipc.open_stream(packed):
        for shared, rest, *value in zip(*(c.to_pylist() for c in batch.columns)):
            suffix = suffix[:shared] + rest
            yield shared, suffix, tuple(value)


def merge_runs(runs: list[Iterator[tuple[int, bytes, tuple]]]) -> Iterator[tuple[int, bytes, tuple]]:
    """Combine sorted runs into one, which again tells how much each suffix shares with the one before it."""
    size = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [next(run, None) for run in runs] + [None] * (size - len(runs))
    # How much each run's head shares with the last suffix that won against it.
    shared = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        x, y = heads[a][1], heads[b][1]
        common = shared_prefix(x, y, shared[a])
        winner, loser = (a, b) if x[common:common + 1] <= y[common:common + 1] else (b, a)
        shared[loser] = common
        return winner, loser

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if size > 1 else 0
    while heads[winner] is not None:
        yield shared[winner], *heads[winner][1:]
        heads[winner] = next(runs[winner], None)
        if heads[winner] is not None:
            shared[winner] = heads[winner][0]
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_spans(group: list[tuple[int, bytes, tuple]], length: int) -> Iterator[tuple[int, int, int]]:
    """(document, start, end) of the strings around one anchor that occur at least twice.

    ``group`` has the suffixes at the anchor in order, each with what it shares with
    the one before it, the bytes before it (last one first) and its places.
    """
    times: list[int] = []
    texts: list[tuple[int, bytes, bytes]] = []
    number: dict[tuple[bytes, bytes], int] = {}
    least = 0
    for i, (shared, suffix, (before, docs, _)) in enumerate(group):
        least = shared if not i else min(least, shared)
        own = number.setdefault((before, suffix), len(texts))
        if own == len(texts):
            texts.append((least, before, suffix))
            times.append(0)
            least = len(suffix)
        times[own] += len(docs)
    if times == [1]:
        return
    whole = [n > 1 and len(before) + len(suffix) >= length for n, (_, before, suffix) in zip(times, texts)]
    if all(whole):
        matches = [(len(before), len(suffix)) for _, before, suffix in texts]
    else:
        matches = (match_pairs if len(texts) <= PAIRS_UP_TO else match_starts)(texts, length)
    for _, suffix, (before, docs, positions) in group:
        own = number[before, suffix]
        back, after = (len(before), len(suffix)) if whole[own] else matches[own]
        if after:
            for doc, at in zip(docs, positions):
                yield doc, at - back, at + after


def match_pairs(texts: list[tuple[int, bytes, bytes]], length: int) -> list[tuple[int, int]]:
    """How far the repeated strings around the anchor reach back and on in each text, from what each two share.

    All of these strings hold the anchor, so together they leave no gap.
    """
    n = np.array([len(before) for _, before, _ in texts])
    before = np.frombuffer(b"".join(b.ljust(STARTS, b"\0") for _, b, _ in texts), np.uint8).reshape(-1, STARTS)
    differ = before[:, None] != before[None]
    back = np.where(differ.any(axis=2), differ.argmax(axis=2), STARTS)
    back = np.minimum(back, np.minimum(n[:, None], n[None]))
    # Two suffixes share the least that any two neighbours between them share.
    later = np.triu(np.ones_like(back, bool), 1)
    after = np.minimum.accumulate(np.where(later, np.array([shared for shared, _, _ in texts]), length), axis=1) * later
    after += after.T
    long_enough = (back + after >= length) & (later | later.T)
    return list(zip((back * long_enough).max(axis=1).tolist(), (after * long_enough).max(axis=1).tolist()))


def match_starts(texts: list[tuple[int, bytes, bytes]], length: int) -> list[tuple[int, int]]:
    """The same for many texts, by counting the strings that start at each distance from the anchor and hold it."""
    whole = [(len(before), before[::-1] + suffix) for _, before, suffix in texts]
    reach = [(0, 0)] * len(texts)
    for back in range(STARTS):
        size = max(length, back + 1)
        strings = [text[n - back:n - back + size] if back <= n else b"" for n, text in whole]
        times = Counter(strings)
        for i, string in enumerate(strings):
            if times[string] > 1 and len(string) == size:
                reach[i] = back, reach[i][1] or size - back
    return reach


def _text_anchors(docs: DataFrame, length: int) -> DataFrame:
    """(doc, at, anchor) of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [anchors(data, length) for data in byte_list(batch.column("text"))]
            docs = np.repeat(batch.column("doc").to_numpy(), [len(at) for at, _ in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs), pa.array(np.concatenate([at for at, _ in found]).astype(np.int32)),
                 pa.array(np.concatenate([h for _, h in found]))], names=["doc", "at", "anchor"])

    return docs.mapInArrow(run, "doc long, at int, anchor long")


def _sorted_runs(marked: DataFrame, length: int, ranges: int) -> DataFrame:
    """(crowded, range, run, suffixes): the sorted runs of each task, cut into ranges of anchors."""
    size = length - STARTS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries: defaultdict[tuple, list[tuple[int, int]]] = defaultdict(list)
        number = TaskContext.get().partitionId()
        for batch in slices(batches):
            for doc, data, places in zip(batch.column("doc").to_pylist(), byte_list(batch.column("text")), batch.column("places").to_pylist()):
                starts = set()
                for place in places:
                    at = place["at"]
                    if place["crowded"]:
                        starts.update(range(max(at - STARTS + 1, 0), min(at, len(data) - length) + 1))
                        continue
                    part = crc32(data[at:at + size]) % ranges
                    entries[False, part, data[at:at + length], data[max(at - STARTS + 1, 0):at][::-1]].append((doc, at))
                    if len(entries) >= RUN_SUFFIXES:
                        yield from flush(entries, number)
                for at in starts:
                    string = data[at:at + length]
                    entries[True, crc32(string) % ranges, string, b""].append((doc, at))
                    if len(entries) >= RUN_SUFFIXES:
                        yield from flush(entries, number)
        yield from flush(entries, number)

    def flush(entries: dict, number: int) -> Iterator[pa.RecordBatch]:
        rows = sorted(entries.items())
        entries.clear()
        for (crowded, part), own in groupby(rows, key=lambda e: e[0][:2]):
            packed = write_run([(suffix, before, places) for (_, _, suffix, before), places in own])
            yield pa.RecordBatch.from_arrays([pa.array([crowded]), pa.array([part], pa.int32()), pa.array([packed])],
                                             names=["crowded", "part", "suffixes"])

    return marked.mapInArrow(run, "crowded boolean, part int, suffixes binary")


def _merged_spans(runs: DataFrame, length: int) -> DataFrame:
    """(doc, start, end) of all strings that occur at least twice."""
    size = length - STARTS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        spans: list[tuple[int, int, int]] = []
        for (crowded, _), own in groupby(rows, key=lambda r: r[:2]):
            group: list[tuple[int, bytes, tuple]] = []
            for shared, suffix, value in merge_runs([read_run(packed) for *_, packed in own]):
                if group and shared < (length if crowded else size):
                    spans += repeated_spans(group, length)
                    group = []
                group.append((shared, suffix, value))
                if len(spans) > 100_000:
                    yield _spans(spans)
                    spans = []
            spans += repeated_spans(group, length)
        yield _spans(spans)

    dealt = runs.repartition("crowded", "part").sortWithinPartitions("crowded", "part")
    return dealt.mapInArrow(run, "doc long, start int, end int")


def _spans(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    return pa.RecordBatch.from_arrays([pa.array(c.astype(t)) for c, t in zip(columns, (np.int64, np.int32, np.int32))],
                                      names=["doc", "start", "end"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, spans, kept): every text's repeated stretches and the bytes outside of them.

    A byte goes if any string of ``length`` bytes around it starts anywhere else in
    the texts, the same one included; all copies go, also the first.  ``length`` is
    above STARTS.  Stretches are byte positions in UTF-8, joined where they touch or overlap; ``kept`` is
    binary, since a cut can split a character.  Null texts count as empty.  Repeated
    rows are repeats of each other, and rows may lack an id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    key = F.xxhash64(F.col(doc_id).cast("string"), F.col(text))
    texts = docs.select(key.alias("doc"), F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = written(_text_anchors(texts.select("doc", "text"), length), "anchors")
    repeated = written(found.groupBy("anchor").count().where("count > 1").select(
        "anchor", (F.col("count") > CROWD).alias("crowded")), "repeated-anchors")
    places = written(join_sized(found, repeated, "anchor", limit=BROADCAST_ANCHORS).groupBy("doc").agg(
        F.collect_set(F.struct("at", "crowded")).alias("places")), "anchor-places")
    ranges = places.agg(F.sum(F.size("places"))).first()[0] or 0
    runs = _sorted_runs(texts.select("doc", "text").join(places, "doc"), length, ranges // RANGE_SUFFIXES + 1)
    spans = written(_merged_spans(runs, length).groupBy("doc").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")), "repeated-spans")
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            joined, kept = [], []
            data = byte_list(batch.column("text"))
            for text, own in zip(data, batch.column("spans").to_pylist()):
                whole: list[dict[str, int]] = []
                for s in own or []:
                    if whole and s["start"] <= whole[-1]["end"]:
                        whole[-1]["end"] = max(whole[-1]["end"], s["end"])
                    else:
                        whole.append(s)
                ends = [0, *(s["end"] for s in whole)]
                kept.append(b"".join(text[a:b] for a, b in zip(ends, [*(s["start"] for s in whole), len(text)])))
                joined.append(whole)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, data), pa.int64()), pa.array(joined, pa.list_(span)), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
