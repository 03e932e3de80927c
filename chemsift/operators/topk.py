"""Per-task top-k nearest fingerprints: the scan behind every search.

Scoring every candidate against every query and keeping the best k cannot be
written with built-in operators without pairing all rows (a cross join), so
this is the one place where work drops to NumPy inside Spark tasks:

* Each task reads its slice of the candidate table as Arrow batches, scores
  it against the query fingerprints with vectorized popcounts and keeps only
  the best ``K`` rows per query.  Only those rows leave the task, so the
  shuffle carries ``queries x K x tasks`` rows, never ``queries x rows``.
* Up to :data:`settings.MAX_BROADCAST_QUERIES` query fingerprints travel to
  every task as a broadcast variable (their number is checked first).  More
  queries are cut into tiles: candidates and queries are hashed into blocks
  and each (query block, candidate block) pair is one bounded group.

Ordering inside a task is exact: a candidate's rank key packs the exact order
of its ratio (``floor(common * 2**21 / either)``, injective on ratios of
integers up to 1024) with its position in db_index order, so ties fall to the
smaller db_index exactly as the final ranking does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chemsift import runtime, settings

_POS_BITS = 40
_POS_MASK = (1 << _POS_BITS) - 1
# Blocks of 256 rows x 1024 queries keep the pair temporaries near the cache.
_ROW_BLOCK = 256
_QUERY_BLOCK = 1024
# Candidates that a task holds and scans at once.
_SCAN_ROWS = 1 << 19
# Rows whose bits are added up side by side, 64 to a machine word.
_PLANE_ROWS = 1 << 16
# Rows that are compared first, to know what score the rest must reach.
_FIRST_ROWS = 1 << 11
# Matrix products pay for so many queries and rows or more.
_LEAST_QUERIES = 32
_LEAST_ROWS = 1 << 10
# Rows in one product, at most.
_PRODUCT_ROWS = 1 << 11
# Adding up bits is faster still for so many rows, if queries have no more bits than this on average.
_PLANES_FROM = 1 << 18
_FEW_BITS = 32
# Steps between the ratios 0 and 1 that tell any two apart.
_LEVELS = 1 << 21

TANIMOTO = "tanimoto"
HAMMING = "hamming"


@dataclass
class QuerySet:
    """Query fingerprints as arrays: keys, words (q x 16 uint64) and K per query."""

    keys: np.ndarray
    words: np.ndarray
    k: np.ndarray

    @property
    def n_on(self) -> np.ndarray:
        return np.bitwise_count(self.words).sum(axis=1).astype(np.int64)


def words_from_bytes(values) -> np.ndarray:
    """128-byte values (Arrow binary array or sequence of bytes) to (n, 16) uint64."""
    if isinstance(values, (pa.Array, pa.ChunkedArray)):
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        n = len(values)
        if pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
            flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            if flat.size != n * settings.N_WORDS:
                raise ValueError("codes must all hold 16 words")
            return flat.reshape(n, settings.N_WORDS).view(np.uint64)
        if n == 0:
            return np.zeros((0, settings.N_WORDS), dtype=np.uint64)
        off_type = np.int64 if pa.types.is_large_binary(values.type) else np.int32
        offsets = np.frombuffer(values.buffers()[1], dtype=off_type)[values.offset: values.offset + n + 1]
        data = np.frombuffer(values.buffers()[2], dtype=np.uint8)[offsets[0]: offsets[-1]]
    else:
        values = list(values)
        n = len(values)
        if n and not isinstance(values[0], (bytes, bytearray)):
            return np.asarray(np.stack(values), dtype=np.int64).reshape(n, settings.N_WORDS).view(np.uint64)
        data = np.frombuffer(b"".join(values), dtype=np.uint8)
    if data.size != n * settings.FP_BYTES:
        raise ValueError("fingerprints must all be 128 bytes")
    return data.view(">u8").reshape(n, settings.N_WORDS).astype(np.uint64)


def _pair_scores(rows: np.ndarray, queries: np.ndarray, metric: str, scratch: dict) -> np.ndarray:
    """(B, Q) popcounts of AND (common bits) or XOR (differing bits).

    Temporaries are reused across calls (``scratch``) so the inner loop does
    not allocate.
    """
    shape = (rows.shape[0], queries.shape[0])
    if scratch.get("shape") != shape:
        scratch.update(shape=shape, tmp=np.empty(shape, np.uint64), cnt=np.empty(shape, np.uint8))
    tmp, cnt = scratch["tmp"], scratch["cnt"]
    acc = np.zeros(shape, dtype=np.uint16)
    op = np.bitwise_and if metric == TANIMOTO else np.bitwise_xor
    rows_t, queries_t = np.ascontiguousarray(rows.T), np.ascontiguousarray(queries.T)
    for w in range(settings.N_WORDS):
        op(rows_t[w][:, None], queries_t[w][None, :], out=tmp)
        np.bitwise_count(tmp, out=cnt)
        np.add(acc, cnt, out=acc)
    return acc


def common_bits(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many bits each row shares with each of the others."""
    return _pair_scores(rows, others, TANIMOTO, {})


def with_ratio(pairs: DataFrame) -> DataFrame:
    """``ratio``, the exact Tanimoto of the 128-byte columns fp and query_fp, in place of the two."""
    runtime.ship_package(pairs.sparkSession)
    kept = pairs.drop("fp", "query_fp")
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, query = words_from_bytes(batch.column("fp")), words_from_bytes(batch.column("query_fp"))
            common = np.bitwise_count(own & query).sum(axis=1, dtype=np.int64)
            either = np.bitwise_count(own | query).sum(axis=1, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(common / np.maximum(either, 1))], [*names, "ratio"])

    return pairs.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("ratio", T.DoubleType())]))


def _rank_keys(scores: np.ndarray, row_n_on: np.ndarray, q_n_on: np.ndarray,
               pos: np.ndarray, metric: str) -> np.ndarray:
    """Larger is better: exact ratio (or fewer differing bits) first, then smaller db_index.

    floor(ratio * 2**21) separates every two distinct ratios of integers up to
    1024 (they differ by more than 2**-20), and equal ratios give equal
    doubles, so the float division keeps the exact order.
    """
    if metric == TANIMOTO:
        s = scores.astype(np.float64)
        either = row_n_on[:, None] + q_n_on[None, :] - s
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.where(either > 0, s / either, 0.0)
        order = (ratio * float(1 << 21)).astype(np.int64)
    else:
        order = settings.N_BITS - scores.astype(np.int64)
    return (order << _POS_BITS) | (_POS_MASK - pos)[:, None]


def _best_by_pairs(words: np.ndarray, qs: QuerySet, metric: str) -> tuple[np.ndarray, np.ndarray]:
    """Queries and their best K_j rows, from the scores of all pairs; rows are in db_index order."""
    n = len(words)
    row_n_on = np.bitwise_count(words).sum(axis=1).astype(np.int64)
    q_n_on = qs.n_on
    k_eff = np.minimum(qs.k.astype(np.int64), n)
    by_k = np.argsort(k_eff, kind="stable")
    pos_all = np.arange(n, dtype=np.int64)
    scratch: dict = {}
    out_q, out_r = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    # A block keeps as many rows for each query as its largest K asks, so K at most doubles within one.
    ends = np.searchsorted(k_eff[by_k], 1 << np.arange(4, 41))
    cuts = np.union1d(ends, np.arange(0, len(by_k) + 1, _QUERY_BLOCK))
    for qi in np.split(by_k, cuts):
        if not len(qi):
            continue
        kq = k_eff[qi]
        kmax = int(kq.max())
        if kmax <= 0:
            continue
        qw, qn = qs.words[qi], q_n_on[qi]
        # best[:, j] holds query j's kmax best keys so far (-1 = empty); thr is
        # the worst of them.  Only columns where a new key beats thr are merged.
        best = np.full((kmax, len(qi)), -1, dtype=np.int64)
        thr = np.full(len(qi), -1, dtype=np.int64)
        held: list[np.ndarray] = []
        for r0 in range(0, n, _ROW_BLOCK):
            r1 = min(r0 + _ROW_BLOCK, n)
            held.append(_rank_keys(_pair_scores(words[r0:r1], qw, metric, scratch), row_n_on[r0:r1], qn,
                                   pos_all[r0:r1], metric))
            # Merging costs as much as there are rows to keep, so it waits for as many new ones.
            if len(held) * _ROW_BLOCK < kmax and r1 < n:
                continue
            keys, held = np.concatenate(held), []
            cols = np.nonzero((keys > thr[None, :]).any(axis=0))[0]
            if cols.size == 0:
                continue
            merged = np.vstack([best[:, cols], keys[:, cols]])
            cut = np.argpartition(merged, merged.shape[0] - kmax, axis=0)[-kmax:]
            best[:, cols] = np.take_along_axis(merged, cut, axis=0)
            thr[cols] = best[:, cols].min(axis=0)
        best = -np.sort(-best, axis=0)
        rank = np.arange(best.shape[0])[:, None]
        r_idx, c_idx = np.nonzero((rank < kq[None, :]) & (best >= 0))
        out_q.append(qi[c_idx])
        out_r.append(_POS_MASK - (best[r_idx, c_idx] & _POS_MASK))
    return np.concatenate(out_q), np.concatenate(out_r)


def _bit_planes(words: np.ndarray) -> np.ndarray:
    """For each of the 1024 bits, which rows have it: one bit a row, 64 rows to a word."""
    padded = np.zeros((-(-len(words) // 64) * 64, settings.N_WORDS), "<u8")
    padded[:len(words)] = words
    planes = np.empty((settings.N_BITS, len(padded) // 8), np.uint8)
    for i, column in enumerate(np.ascontiguousarray(padded.view(np.uint8).T)):
        eight = np.unpackbits(column[:, None], axis=1, bitorder="little")
        planes[8 * i:8 * i + 8] = np.packbits(np.ascontiguousarray(eight.T), axis=1, bitorder="little")
    return planes.view("<u8")


def _digits(planes: np.ndarray) -> list[np.ndarray]:
    """How many of the planes have each row, as binary digits, the lowest first."""
    digits = []
    while len(planes):
        carries = []
        while len(planes) > 1:
            third = max(len(planes) // 3, 1)
            a, b, rest = planes[:third], planes[third:2 * third], planes[2 * third:]
            differ = a ^ b
            if len(planes) == 2:
                carries.append(a & b)
                planes = differ
            else:
                carries.append((a & b) | (differ & rest[:third]))
                planes = np.concatenate([differ ^ rest[:third], rest[third:]])
        digits.append(planes[0])
        planes = np.concatenate(carries) if carries else planes[:0]
    return digits


def _reaching(digits: list[np.ndarray], least: int, n: int) -> np.ndarray:
    """The rows, out of n, whose number is ``least`` or more."""
    if least <= 0:
        return np.arange(n)
    if least >> len(digits):
        return np.zeros(0, np.int64)
    reached = None  # true for every row at first
    for i, digit in enumerate(digits):
        if least >> i & 1:
            reached = digit if reached is None else digit & reached
        elif reached is not None:
            reached = digit | reached
    some = np.flatnonzero(reached)
    place = np.flatnonzero(np.unpackbits(reached[some].view(np.uint8), bitorder="little"))
    return some[place >> 6] * 64 + (place & 63)


def _best_by_planes(words: np.ndarray, qs: QuerySet, metric: str) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`_best_by_pairs`, for queries with few bits.

    Some rows are compared first.  From then on a row must share a certain number of
    bits with a query to be among its best, and only rows that do are scored: their
    shared bits are added up for 64 rows at a time.
    """
    n = len(words)
    sizes, q_sizes = np.bitwise_count(words).sum(axis=1, dtype=np.int64), qs.n_on
    k = np.minimum(qs.k.astype(np.int64), n)
    best: list = [None] * len(k)
    first = np.where(k <= _FIRST_ROWS, min(_FIRST_ROWS, n), k.max(initial=0))
    # Of the worst row that a query keeps so far: shared bits and bits of both, or differing bits and 0.
    shared, either = np.zeros(len(k), np.int64), np.zeros(len(k), np.int64)

    def keep(q: int, rows: np.ndarray) -> None:
        common = np.bitwise_count(words[rows] & qs.words[q]).sum(axis=1, dtype=np.int64)
        union = q_sizes[q] + sizes[rows] - common
        score = common / np.maximum(union, 1) if metric == TANIMOTO else common - union
        if best[q] is not None:
            rows, score = np.concatenate([best[q][0], rows]), np.concatenate([best[q][1], score])
        order = np.lexsort((rows, -score))[:k[q]]
        best[q] = rows[order], score[order]
        last = best[q][0][-1]
        shared[q] = np.bitwise_count(words[last] & qs.words[q]).sum(dtype=np.int64)
        either[q] = q_sizes[q] + sizes[last] - shared[q]

    for size in np.unique(first):
        own = np.flatnonzero((first == size) & (k > 0))
        found_q, found_r = _best_by_pairs(words[:size], QuerySet(qs.keys[own], qs.words[own], k[own]), metric)
        order = np.argsort(found_q, kind="stable")
        ends = np.searchsorted(found_q[order], np.arange(len(own) + 1))
        for q, a, b in zip(own, ends, ends[1:]):
            keep(q, found_r[order[a:b]])
    bits = [np.flatnonzero(row) for row in np.unpackbits(
        qs.words.astype("<u8").view(np.uint8).reshape(len(k), settings.FP_BYTES), axis=1, bitorder="little")]
    by_size = np.argsort(sizes, kind="stable")
    for at in range(0, n, _PLANE_ROWS):
        rows = by_size[at:at + _PLANE_ROWS]
        planes = _bit_planes(words[rows])
        smallest, largest = sizes[rows[0]], sizes[rows[-1]]
        if metric == TANIMOTO:
            # Rows that share nothing score 0; the k smallest db_index, compared at first, are ahead of them.
            least = np.maximum(-(-shared * (q_sizes + smallest) // np.maximum(shared + either, 1)), 1)
        else:
            least = -(-(q_sizes + smallest - (either - shared)) // 2)
        for q in np.flatnonzero((k > 0) & (least <= np.minimum(q_sizes, largest))):
            found = rows[_reaching(_digits(planes[bits[q]]), int(least[q]), len(rows))]
            found = found[found >= first[q]]
            if len(found):
                keep(q, found)
    kept = [np.zeros(0, np.int64) if own is None else own[0] for own in best]
    return np.repeat(np.arange(len(k)), [len(own) for own in kept]), np.concatenate([np.zeros(0, np.int64), *kept])


def dense(words: np.ndarray) -> np.ndarray:
    """(n, 1024) 0/1 bytes."""
    return np.unpackbits(words.astype("<u8").view(np.uint8).reshape(len(words), settings.FP_BYTES), axis=1, bitorder="little")


def shared_bits(rows: np.ndarray, queries: np.ndarray, bits: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Queries and the bits that rows share with them, for numbers below ``2 ** bits``.

    Single precision holds whole numbers of 24 bits, so one product adds up the shared
    bits of two or three queries at once, in different digits of the sum.
    """
    together = 24 // bits
    width = -(-len(queries) // together)
    parts = [slice(at, min(at + width, len(queries))) for at in range(0, len(queries), width)]
    weights = np.zeros((width, settings.N_BITS), np.float32)
    for i, part in enumerate(parts):
        weights[:part.stop - part.start] += queries[part] * np.float32(1 << bits * i)
    sums = (dense(rows).astype(np.float32) @ weights.T).astype(np.int32)
    for i, part in enumerate(parts):
        yield part, (sums[:, :part.stop - part.start] >> bits * i) & ((1 << bits) - 1)


def _best_by_products(words: np.ndarray, qs: QuerySet, metric: str) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`_best_by_pairs`, with the shared bits of all pairs from matrix products.

    Rows are taken by number of bits, after a first few of every size.  Those give each
    query a score to reach, which in rows of one size takes a certain number of shared
    bits, so that most pairs are left after one comparison.
    """
    n = len(words)
    sizes, q_sizes = np.bitwise_count(words).sum(axis=1, dtype=np.int64), qs.n_on
    k = np.minimum(qs.k.astype(np.int64), n)
    by_size = np.argsort(sizes, kind="stable")
    first = np.arange(n) % 32 == 0
    rows = np.concatenate([by_size[first], by_size[~first]])
    cuts = [0, 256]
    while cuts[-1] < n:
        cuts.append(cuts[-1] + min(cuts[-1], _PRODUCT_ROWS))
    asked = np.argsort(k, kind="stable")
    asked = asked[k[asked] > 0]
    out_q, out_r = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(asked), _QUERY_BLOCK):
        own = asked[at:at + _QUERY_BLOCK]
        queries, q_on, wanted = dense(qs.words[own]), q_sizes[own], k[own]
        # A pair is one number: query, how far its score is from the best, row.
        kept, fresh, waiting = np.zeros(0, np.int64), [], 0
        reached = np.zeros(len(own), np.int64)  # by the worst row that a query keeps, once it has all it wants
        for start, end in zip(cuts, cuts[1:]):
            block = rows[start:end]
            n_on = sizes[block]
            if metric == TANIMOTO:
                ratio = reached / _LEVELS
                least = np.ceil(ratio * (n_on.min() + q_on) / (1 + ratio) - 1e-6).astype(np.int32)
            else:
                least = ((n_on.min() + q_on + reached - settings.N_BITS + 1) // 2).astype(np.int32)
            for part, common in shared_bits(words[block], queries, 8 if q_on.max() < 256 else 11):
                place = np.flatnonzero(common >= least[part])
                row, q = np.divmod(place, common.shape[1])
                shared = common.ravel()[place].astype(np.int64)
                q += part.start
                either = n_on[row] + q_on[q] - shared
                score = (shared / np.maximum(either, 1) * _LEVELS).astype(np.int64) if metric == TANIMOTO \
                    else settings.N_BITS - either + shared
                good = score >= reached[q]
                fresh.append((q[good] << 53) | ((_LEVELS - score[good]) << 31) | block[row[good]])
                waiting += len(fresh[-1])
            if 4 * waiting < len(kept) and end < n:
                continue  # sorting costs as much as there is to keep
            kept, fresh, waiting = np.sort(np.concatenate([kept, *fresh])), [], 0
            q = kept >> 53
            kept = kept[np.arange(len(kept)) - np.searchsorted(q, np.arange(len(own)))[q] < wanted[q]]
            ends = np.searchsorted(kept >> 53, np.arange(len(own)), side="right")
            full = np.diff(ends, prepend=0) == wanted
            reached[full] = _LEVELS - (kept[ends[full] - 1] >> 31 & (1 << 22) - 1)
        out_q.append(own[kept >> 53])
        out_r.append(kept & (1 << 31) - 1)
    return np.concatenate(out_q), np.concatenate(out_r)


def scan_rows(ids: np.ndarray, words: np.ndarray, qs: QuerySet, metric: str):
    """Best K_j rows per query j among (ids, words).

    Returns arrays (query_index, row_index, a, b): for Tanimoto a = common
    bits and b = bits set in either; for Hamming a = differing bits, b = 0.
    """
    if len(ids) == 0 or len(qs.keys) == 0:
        return (np.zeros(0, np.int64),) * 4
    order = np.argsort(ids, kind="stable")
    ids, words = ids[order], words[order]
    if len(qs.keys) < _LEAST_QUERIES or len(ids) < _LEAST_ROWS:
        best = _best_by_pairs
    elif metric == TANIMOTO and len(ids) >= _PLANES_FROM and qs.n_on.mean() <= _FEW_BITS:
        best = _best_by_planes
    else:
        best = _best_by_products
    q_idx, r_idx = best(words, qs, metric)
    op = np.bitwise_and if metric == TANIMOTO else np.bitwise_xor
    a = np.bitwise_count(op(words[r_idx], qs.words[q_idx])).sum(axis=1).astype(np.int64)
    if metric == TANIMOTO:
        b = np.bitwise_count(words[r_idx] | qs.words[q_idx]).sum(axis=1).astype(np.int64)
    else:
        b = np.zeros_like(a)
    return q_idx, ids[r_idx], a, b


def _best_of(found: list[tuple], qs: QuerySet, metric: str) -> tuple:
    """The best K_j rows per query of several scans."""
    if len(found) == 1:
        return found[0]
    q_idx, ids, a, b = (np.concatenate(column) for column in zip(*found))
    score = a / np.maximum(b, 1) if metric == TANIMOTO else -a
    order = np.lexsort((ids, -score, q_idx))
    queries = q_idx[order]
    rank = np.arange(len(order)) - np.searchsorted(queries, queries)
    order = order[rank < qs.k[queries]]
    return q_idx[order], ids[order], a[order], b[order]


def _output_schema(with_group: bool) -> str:
    g = "grp long, " if with_group else ""
    return f"qkey long, {g}db_index long, a int, b int"


def _emit(qs: QuerySet, q_idx, db_idx, a, b, group=None) -> pa.RecordBatch:
    cols = {"qkey": pa.array(qs.keys[q_idx].astype(np.int64))}
    if group is not None:
        cols["grp"] = pa.array(np.full(len(q_idx), group, dtype=np.int64))
    cols["db_index"] = pa.array(db_idx.astype(np.int64))
    cols["a"] = pa.array(a.astype(np.int32))
    cols["b"] = pa.array(b.astype(np.int32))
    return pa.RecordBatch.from_pydict(cols)


def _scan_table(ids, words, groups, qs: QuerySet, metric: str):
    if groups is None:
        res = scan_rows(ids, words, qs, metric)
        if len(res[0]):
            yield _emit(qs, *res)
        return
    for g in np.unique(groups):
        sel = groups == g
        res = scan_rows(ids[sel], words[sel], qs, metric)
        if len(res[0]):
            yield _emit(qs, *res, group=int(g))


def collect_queries(queries: DataFrame) -> QuerySet:
    """Bring (qkey, fp binary, k) to the driver as arrays, after a size check."""
    n = queries.count()
    if n > settings.MAX_BROADCAST_QUERIES:
        raise ValueError(f"{n} queries exceed the broadcast bound")
    pdf = queries.select("qkey", "fp", "k").toPandas()
    return QuerySet(
        keys=pdf["qkey"].to_numpy(dtype=np.int64),
        words=words_from_bytes(list(pdf["fp"])) if len(pdf) else np.zeros((0, 16), np.uint64),
        k=pdf["k"].to_numpy(dtype=np.int64),
    )


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables of bounded size."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= _SCAN_ROWS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def top_k_candidates(candidates: DataFrame, queries: DataFrame, metric: str = TANIMOTO,
                     group_col: str | None = None) -> DataFrame:
    """Per query (and group), the best K candidates of every task.

    ``candidates``: db_index long, fp binary (128 bytes, valid only) and
    optionally ``group_col`` (e.g. the index shard).  ``queries``: qkey long,
    fp binary, k int (K wanted for that query).  Returns qkey, [grp,]
    db_index, a, b; the caller ranks them across tasks.
    """
    spark = candidates.sparkSession
    runtime.ship_package(spark)
    cols = ["db_index", "fp"] + ([group_col] if group_col else [])
    cands = candidates.select(*cols)
    n_queries = queries.count()
    if n_queries <= settings.MAX_BROADCAST_QUERIES:
        qs = collect_queries(queries)
        shared = spark.sparkContext.broadcast(qs)
        with_group = group_col is not None

        def per_task(batches):
            q, best = shared.value, []
            for table in _tables(batches):
                ids = table.column("db_index").to_numpy()
                words = words_from_bytes(table.column("fp"))
                if with_group:
                    yield from _scan_table(ids, words, table.column(group_col).to_numpy(), q, metric)
                else:
                    best = [_best_of([*best, scan_rows(ids, words, q, metric)], q, metric)]
            for found in best:
                yield _emit(q, *found)

        return runtime.spread(cands).mapInArrow(per_task, _output_schema(with_group))
    return _tiled_candidates(cands, queries, metric, group_col, n_queries)


def _tiled_candidates(cands: DataFrame, queries: DataFrame, metric: str,
                      group_col: str | None, n_queries: int) -> DataFrame:
    """Many queries: bounded (query block, candidate block) groups.

    Both sides number their blocks in the same type: keys of different types
    would hash to different partitions and never meet.
    """
    n_cands = cands.count()
    n_qb = max(1, -(-n_queries // settings.QUERY_TILE))
    n_cb = max(1, -(-n_cands // settings.CANDIDATE_TILE))
    c_rep = cands.withColumn("_qb", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_qb - 1).cast("bigint")))).withColumn(
        "_cb", F.pmod(F.xxhash64("db_index"), F.lit(n_cb).cast("bigint"))
    )
    q_rep = (
        queries.select("qkey", "fp", "k")
        .withColumn("_qb", F.pmod(F.xxhash64("qkey"), F.lit(n_qb).cast("bigint")))
        .withColumn("_cb", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_cb - 1).cast("bigint"))))
    )
    with_group = group_col is not None

    def per_tile(cand_pdf: pd.DataFrame, query_pdf: pd.DataFrame) -> pd.DataFrame:
        if cand_pdf.empty or query_pdf.empty:
            return pd.DataFrame({c: [] for c in (["qkey"] + (["grp"] if with_group else []) + ["db_index", "a", "b"])})
        qs = QuerySet(
            keys=query_pdf["qkey"].to_numpy(dtype=np.int64),
            words=words_from_bytes(list(query_pdf["fp"])),
            k=query_pdf["k"].to_numpy(dtype=np.int64),
        )
        ids = cand_pdf["db_index"].to_numpy(dtype=np.int64)
        words = words_from_bytes(list(cand_pdf["fp"]))
        groups = cand_pdf[group_col].to_numpy(dtype=np.int64) if with_group else None
        parts = [b.to_pandas() for b in _scan_table(ids, words, groups, qs, metric)]
        if not parts:
            return pd.DataFrame({c: [] for c in (["qkey"] + (["grp"] if with_group else []) + ["db_index", "a", "b"])})
        return pd.concat(parts, ignore_index=True)

    return (
        c_rep.groupBy("_qb", "_cb")
        .cogroup(q_rep.groupBy("_qb", "_cb"))
        .applyInPandas(per_tile, _output_schema(with_group))
    )
