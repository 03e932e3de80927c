"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most d of 64 bits agree in at least two of
d + 2 blocks, so equal pairs of blocks bring all close fingerprints together.
Crowded pairs of blocks are cut into tiles of bounded size that are compared two
by two.  Each comparison returns a spanning forest of its links, never all
pairs, and the forests are joined into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift.llm.components import connected
from chemsift.llm.texts import byte_list, read_table, slices
from chemsift.runtime import materialize, ship_package

# Shingles whose hashes are held at once.
SHINGLES_AT_ONCE = 1 << 16
# Fingerprints in a tile of a crowded bucket.
TILE = 2048


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """64-bit SimHash: a bit is 1 if over half of the shingles' XXH64 have it set.

    ASCII letters are lower-cased and words end at ASCII white space; a text of
    fewer words than a shingle is one shingle, one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(len(words) - shingle_words + 1, 1)
    starts = np.concatenate([[0], ends[:n - 1] + 1]).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, SHINGLES_AT_ONCE):
        spans = zip(starts[i:i + SHINGLES_AT_ONCE], ends[i:i + SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fp): the SimHash of every whole text as a signed 64-bit number; null texts give 0."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(t, shingle_words, seed) for t in byte_list(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], names=["doc_id", "fp"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fp long")


def block_keys(fp: Column, max_bits: int) -> Column:
    """An array with one key for each pair of the max_bits + 2 blocks of a fingerprint."""
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return F.array(*[
        F.struct(F.lit(i).alias("pair"), fp.bitwiseAND(F.lit(signed(a | b))).alias("bits"))
        for i, (a, b) in enumerate(combinations(masks, 2))
    ])


def _forest(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all values within max_bits of each other, at most one fewer than values."""
    found, rest = [], values
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= max_bits
            if near.any():
                linked = rest[near]
                found += [(int(at), int(x)) for x in linked]
                queue += list(linked)
                rest = rest[~near]
    return found


def links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """(a, b): links between distinct fingerprints that connect all those within max_bits.

    ``distinct`` has one row for each fingerprint, column fp.
    """
    keyed = distinct.select("fp", F.explode(block_keys(F.col("fp"), max_bits)).alias("key")).select(
        "fp", "key.pair", "key.bits")
    crowd = keyed.groupBy("pair", "bits").count().where("count > 1")
    # A bucket of n fingerprints is dealt into c = n / TILE parts; each part meets each other one once.
    parts = keyed.join(crowd, ["pair", "bits"]).select(
        "pair", "bits", "fp", F.ceil(F.col("count") / TILE).cast("int").alias("parts"))
    parts = parts.withColumn("part", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tiles = parts.select("pair", "bits", "fp", "part", other.alias("other")).select(
        "pair", "bits", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "fp")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        found: list[tuple[int, int]] = []
        for _, tile in groupby(rows, key=lambda r: r[:4]):
            found += _forest(np.array([r[4] for r in tile], np.int64), max_bits)
            if len(found) > 50_000:
                yield _pairs(found)
                found = []
        yield _pairs(found)

    key = ["pair", "bits", "low", "high"]
    return tiles.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "a long, b long")


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, seed: int = 42,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fp, component_id): groups of documents linked by close fingerprints.

    component_id is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits.  Null and empty texts have fingerprint 0 and are
    linked like any other.  Repeated rows keep their rows; a null doc_id is never
    a component's id, unless no member has one.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    prints = materialize(fingerprints(docs, shingle_words, seed, doc_id, text))
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected(links(distinct.select("fp"), max_bits))
    labelled = distinct.join(groups, distinct.fp == groups.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    roots = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = labelled.join(roots, "root").select("fp", "component_id")
    return prints.join(by_print, "fp").select("doc_id", "fp", "component_id")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every document: 3-word shingles, 3 bits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    Rows without a doc_id cannot be told apart and all stay.  Different texts that
    share a doc_id are different documents.
    """
    ids = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), F.struct(*docs.columns).alias("row"))
    keyed = ids.select(F.struct("id", "version").alias("key"), "row.text")
    firsts = near_duplicates(keyed, shingle_words, max_bits, doc_id="key").select("component_id.*").distinct()
    kept = ids.join(firsts, ["id", "version"], "left_semi").dropDuplicates(["id", "version"])
    return kept.select("row.*").unionByName(docs.where(F.col("doc_id").isNull()))
