"""Ranked lexical search: the best documents of a whole corpus for each of many queries.

The corpus is indexed once, in shards of bounded size.  A shard lists, for each
term, the documents that hold it, compressed in blocks of neighbouring documents,
each with the values that bound its scores.  A search takes only the lists of its
terms from each shard.  Lists whose bounds together stay below the k-th best score
so far cannot bring a new document up; they are read only for documents that the
other lists found and only where the bound of their block can still matter.  Each
task keeps its k best for every query, and these are merged.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chemsift.llm.texts import byte_list, read_table, slices
from chemsift.runtime import join_sized, scratch_path, ship_package

# Bytes of text in a shard, and documents in a block.
SHARD_BYTES = 8 << 20
BLOCK_DOCS = 1024
# Queries that a task answers at once, and query terms that are sent whole to every task.
QUERIES_AT_ONCE = 2000
BROADCAST_TERMS = 100_000

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
# Stands for a missing id and sorts before all others.
_NO_ID = np.iinfo(np.int64).min
# One block of a list: its number in the shard, the highest count, the shortest document and the end of its bytes.
_BLOCK = np.dtype([("at", "<i4"), ("most", "<i4"), ("shortest", "<i8"), ("end", "<i8")])
_INDEX = "shard long, term binary, n_docs long, n_terms long, blocks binary, postings binary"


def terms(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in as few bytes of 7 bits as each needs, the last one below 128; and where each ends."""
    size = 1 + sum((values >= 1 << bits).astype(np.int64) for bits in (7, 14, 21, 28))
    end = np.cumsum(size)
    packed = np.empty(end[-1] if len(end) else 0, np.uint8)
    for k in range(5):
        more = size > k
        packed[(end - size)[more] + k] = (values[more] >> 7 * k) & 127 | (size[more] > k + 1) * 128
    return packed, end


def unpack(packed: np.ndarray) -> np.ndarray:
    start = np.concatenate([[0], np.flatnonzero(packed < 128)[:-1] + 1])
    place = np.arange(len(packed)) - np.repeat(start, np.diff(np.append(start, len(packed))))
    return np.add.reduceat((packed & 127).astype(np.int64) << 7 * place, start)


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def shard_rows(shard: int, ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
    """The lists of one shard, one row for each term; the row of the empty term has the documents' ids and lengths."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    found = np.fromiter((numbers[t] for text in texts for t in text), np.int64, lengths.sum())
    doc_of = np.repeat(np.arange(len(texts)), lengths)
    pairs, counts = np.unique(found * len(texts) + doc_of, return_counts=True)
    term, doc = np.divmod(pairs, len(texts))
    block = doc // BLOCK_DOCS
    new_term = np.concatenate([[True], term[1:] != term[:-1]])
    first = np.flatnonzero(new_term | np.concatenate([[True], block[1:] != block[:-1]]))
    gaps = np.diff(doc, prepend=0)
    gaps[first] = doc[first] - block[first] * BLOCK_DOCS
    packed, end = pack(np.stack([gaps, counts], axis=1).ravel())
    last = np.append(first[1:], len(doc)) - 1
    blocks = np.empty(len(first), _BLOCK)
    blocks["at"], blocks["most"] = block[first], np.maximum.reduceat(counts, first)
    blocks["shortest"] = np.minimum.reduceat(lengths[doc], first)
    term_last = np.append(np.flatnonzero(new_term)[1:], len(doc)) - 1
    list_end = end[2 * term_last + 1]
    blocks["end"] = end[2 * last + 1] - np.concatenate([[0], list_end])[term[first]]
    size = np.bincount(term)
    rows = [
        pa.array(np.full(len(size), shard, np.int64)), pa.array(list(numbers), pa.binary()), pa.array(size),
        pa.array(np.add.reduceat(counts, np.flatnonzero(new_term))),
        _binary(blocks.view(np.uint8), np.cumsum(np.bincount(term[first])) * _BLOCK.itemsize), _binary(packed, list_end)]
    whole = [[shard], [b""], [len(texts)], [int(lengths.sum())], [lengths.tobytes()], [np.array(ids, np.int64).tobytes()]]
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays([pa.array(w, r.type), r]) for w, r in zip(whole, rows)],
        names=["shard", "term", "n_docs", "n_terms", "blocks", "postings"])


def index_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The search index of all whole texts, to be written as a table before it is searched.

    Documents without terms are left out, since no query finds them.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = count(TaskContext.get().partitionId() << 32)
        ids, texts, size = [], [], 0
        for batch in slices(batches):
            for number, data in zip(batch.column("doc_id").to_pylist(), byte_list(batch.column("text"))):
                words = terms(data)
                if words:
                    ids.append(_NO_ID if number is None else number)
                    texts.append(words)
                    size += len(data)
                if size >= SHARD_BYTES:
                    yield shard_rows(next(shards), ids, texts)
                    ids, texts, size = [], [], 0
        if texts:
            yield shard_rows(next(shards), ids, texts)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, _INDEX)


class TermList:
    """The documents of a shard that hold one term, with what each gains by it for a weight of 1."""

    def __init__(self, row: dict, norms: np.ndarray, norm_of):
        self.blocks, self.postings, self.norms = np.frombuffer(row["blocks"], _BLOCK), row["postings"], norms
        self.place = {int(at): i for i, at in enumerate(self.blocks["at"])}
        self.bounds = gain(self.blocks["most"].astype(np.int64), norm_of(self.blocks["shortest"]))
        self.bound = int(self.bounds.max())
        self.opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block_bound(self, at: int) -> int:
        i = self.place.get(at)
        return 0 if i is None else int(self.bounds[i])

    def open(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in the block and gains of its documents; each block is decompressed once."""
        if at not in self.opened:
            i = self.place[at]
            start = int(self.blocks["end"][i - 1]) if i else 0
            values = unpack(np.frombuffer(self.postings, np.uint8)[start:int(self.blocks["end"][i])])
            docs = np.cumsum(values[::2])
            self.opened[at] = docs, gain(values[1::2], self.norms[at * BLOCK_DOCS + docs])
        return self.opened[at]


def gain(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a document gains by a term of weight 1 that it holds so many times, in integers."""
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


class Best:
    """The k documents with the highest scores so far; of equal scores, smaller ids are better."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The lowest score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort([ids, -scores])[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def search_shard(best: Best, lists: list[tuple[int, TermList]], ids: np.ndarray) -> None:
    """Add one shard's documents to the best of a query, which has (weight, list) for each of its terms."""
    lists = sorted(lists, key=lambda x: -x[0] * x[1].bound)
    # What all lists from each one on can add to a document.
    rest = np.cumsum([0] + [w * t.bound for w, t in reversed(lists)])[::-1].tolist()
    blocks: Counter[int] = Counter()
    for weight, found in lists:
        for at, bound in zip(found.place, found.bounds.tolist()):
            blocks[at] += weight * bound
    for at, bound in blocks.most_common():
        least = best.least
        if bound < least:
            break
        scores = np.zeros(min(BLOCK_DOCS, len(ids) - at * BLOCK_DOCS), np.int64)
        candidates = None
        for i, (weight, found) in enumerate(lists):
            if rest[i] >= least:  # a document of this and later lists alone may enter
                if at in found.place:
                    docs, gains = found.open(at)
                    scores[docs] += weight * gains
                continue
            if candidates is None:
                candidates = np.flatnonzero(scores)
            candidates = candidates[scores[candidates] + weight * found.block_bound(at) + rest[i + 1] >= least]
            if not len(candidates):
                break
            if at in found.place:
                docs, gains = found.open(at)
                scores[docs] += weight * gains
        candidates = np.flatnonzero(scores >= least) if candidates is None else candidates[scores[candidates] >= least]
        if len(candidates):
            best.add(scores[candidates], ids[at * BLOCK_DOCS + candidates])


def query_terms(queries: DataFrame, query_id: str, text: str) -> DataFrame:
    """(query_id, term, times) for every term of every query."""
    rows = queries.where(F.col(query_id).isNotNull()).groupBy(F.col(query_id).cast("long").alias("query_id")).agg(
        F.min(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(q, t, n) for q, data in zip(batch.column("query_id").to_pylist(), byte_list(batch.column("text")))
                     for t, n in Counter(terms(data)).items()]
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.int64()))],
                names=["query_id", "term", "times"])

    return rows.mapInArrow(run, "query_id long, term binary, times long")


def search_index(index: DataFrame, queries: DataFrame, k: int = 20, query_id: str = "query_id",
                 text: str = "text") -> DataFrame:
    """(query_id, rank, doc_id, score): the k best documents of a written index for each query.

    A document scores, for each term of the query, repeats included, the term's
    weight times a gain that grows with the term's count and shrinks with the
    document's length; only scores above 0 count and equal ones go to the smaller
    id.  Queries without an id or terms have no rows; of several queries with one
    id the alphabetically first counts.  Repeated documents are ranked one by one,
    and a missing id comes before all others.
    """
    spark = index.sparkSession
    ship_package(spark)
    totals = index.where(F.col("term") == F.lit(b"")).agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = (totals[0] or 0), (totals[1] or 1)
    asked = query_terms(queries, query_id, text)
    asked = asked.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(-(-queries.count() // QUERIES_AT_ONCE) or 1)))
    by_term = asked.groupBy("part", "term").agg(F.collect_list(F.struct("query_id", "times")).alias("queries"))
    by_term = by_term.unionByName(asked.select("part", F.lit(b"").alias("term"), F.expr(
        "cast(array() as array<struct<query_id:long,times:long>>)").alias("queries")).distinct())
    path = scratch_path(spark, "query-terms")
    by_term.write.parquet(path)
    by_term = spark.read.parquet(path)
    held = join_sized(index.select("term", "n_docs"), by_term.select("term").distinct(), "term", limit=BROADCAST_TERMS)
    weight = F.floor(1000 * F.log((F.lit(2.0) * n_docs + 2) / (2 * F.col("n_docs") + 1))).cast("long")
    weights = held.groupBy("term").agg(F.sum("n_docs").cast("double").alias("n_docs")).select("term", weight.alias("weight"))
    found = join_sized(index.select("shard", "term", "blocks", "postings"), by_term.join(weights, "term"), "term",
                       limit=BROADCAST_TERMS)

    def norm(lengths: np.ndarray) -> np.ndarray:
        return 75 + 25 * lengths * n_docs // n_terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, part in groupby(rows, key=lambda r: r["part"]):
            best: defaultdict[int, Best] = defaultdict(lambda: Best(k))
            for _, shard in groupby(part, key=lambda r: r["shard"]):
                whole = next(shard)  # the empty term comes first
                ids, norms = np.frombuffer(whole["postings"], np.int64), norm(np.frombuffer(whole["blocks"], np.int64))
                lists = defaultdict(list)
                for row in shard:
                    if row["weight"]:
                        opened = TermList(row, norms, norm)
                        for query in row["queries"]:
                            lists[query["query_id"]].append((row["weight"] * query["times"], opened))
                for query, own in lists.items():
                    search_shard(best[query], own, ids)
            for query, top in best.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(top.ids), query, np.int64)), pa.array(top.ids, mask=top.ids == _NO_ID), pa.array(top.scores)],
                    names=["query_id", "doc_id", "score"])

    dealt = found.repartition("part", "shard").sortWithinPartitions("part", "shard", "term")
    tops = dealt.mapInArrow(run, "query_id long, doc_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return tops.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20, query_id: str = "query_id") -> DataFrame:
    """The k best documents for each query; see ``search_index``, which answers further queries from a saved index."""
    path = scratch_path(docs.sparkSession, "search-index")
    index_documents(docs).write.parquet(path)
    return search_index(docs.sparkSession.read.parquet(path), queries, k, query_id)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item, to find leaked ones."""
    found = search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"),
                             query_id="item_id")
    return found.withColumnRenamed("query_id", "item_id")
