"""Document fingerprints that tell which paragraphs two texts do not share.

A fingerprint is an invertible Bloom lookup table of a text's paragraph digests.
Subtracting two tables leaves only the digests that differ; peeling then takes
them out one by one.  A table has room for an edit of about half the text.  If
that is too small for the difference, both texts get larger tables until the
peeling succeeds.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift.llm.texts import read_table, slices, text_list
from chemsift.runtime import ship_package

# A digest enters one cell in each third of a table.  A third has this many cells at least, and for
# each paragraph; its size is a power of two, so that a table can be folded to the size of a smaller one.
LEAST_THIRD = 8
CELLS_PER_PARAGRAPH = 1.0
# Characters of text that a task compares at once.
CHARS_AT_ONCE = 2 << 20

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_CHECK = np.uint64(0xD6E8FEB86659FD93)
_CELL = np.dtype([("count", "u1"), ("key", "<u8")])


def checked(hashes: np.ndarray) -> np.ndarray:
    """The upper 48 bits of each hash, with a check value of them in the lower 16."""
    high = hashes >> np.uint64(16)
    return high << np.uint64(16) | (high ^ (high >> np.uint64(29))) * _CHECK >> np.uint64(48)


def digests(text: str) -> np.ndarray:
    """A distinct digest, 48 bits and their check value, for each paragraph; the n-th copy of one has its own.

    A paragraph ends at a line break or, inside a line, at the end of a sentence.
    """
    for mark in ".!?":
        text = text.replace(f"{mark} ", f"{mark}\n")
    found = [xxhash.xxh3_64_intdigest(p) for p in text.split("\n") if p]
    if len(set(found)) < len(found):
        seen: Counter[int] = Counter()
        for i, digest in enumerate(found):
            if seen[digest]:
                found[i] = xxhash.xxh3_64_intdigest(digest.to_bytes(8, "little"), seen[digest])
            seen[digest] += 1
    return checked(np.array(found, np.uint64))


def thirds(paragraphs: np.ndarray) -> np.ndarray:
    """The size of a third for texts with so many paragraphs."""
    return 2 ** np.ceil(np.log2(np.maximum(paragraphs * CELLS_PER_PARAGRAPH, LEAST_THIRD))).astype(np.int64)


class Tables:
    """Invertible Bloom lookup tables, one for each of many texts, side by side in the same arrays.

    A cell holds the number of its digests and their combination by exclusive or.
    """

    def __init__(self, third: np.ndarray):
        self.third = third
        self.start = np.concatenate([[0], np.cumsum(3 * third)])
        self.owner = np.repeat(np.arange(len(third)), 3 * third)
        self.count = np.zeros(self.start[-1], np.int64)
        self.keys = np.zeros(self.start[-1], np.uint64)

    @classmethod
    def of(cls, texts: list[np.ndarray], third: np.ndarray | None = None) -> Tables:
        size = np.array([len(t) for t in texts], np.int64)
        tables = cls(thirds(size) if third is None else third)
        tables.add(np.concatenate([*texts, np.empty(0, np.uint64)]), np.repeat(np.arange(len(texts)), size), 1)
        return tables

    @classmethod
    def read(cls, fingerprints: list[str]) -> Tables:
        cells = [np.frombuffer(base64.b64decode(f), _CELL) for f in fingerprints]
        tables = cls(np.array([len(c) // 3 for c in cells], np.int64))
        tables.count[:], tables.keys[:] = (np.concatenate([c[name] for c in cells]) for name in ("count", "key"))
        return tables

    def add(self, keys: np.ndarray, owner: np.ndarray, sign: np.ndarray | int) -> None:
        third = self.third[owner]
        for i, mix in enumerate(_MIX):
            cell = self.start[owner] + i * third + ((keys * mix) >> np.uint64(33)).astype(np.int64) % third
            np.add.at(self.count, cell, sign)
            np.bitwise_xor.at(self.keys, cell, keys)

    def minus(self, other: Tables) -> Tables:
        """The digests that differ, in tables of the smaller size of each two."""
        left = Tables(np.minimum(self.third, other.third))
        for tables, sign in ((self, 1), (other, -1)):
            place = np.arange(len(tables.owner)) - tables.start[tables.owner]
            part, inside = np.divmod(place, tables.third[tables.owner])
            third = left.third[tables.owner]
            cell = left.start[tables.owner] + part * third + inside % third
            np.add.at(left.count, cell, sign * tables.count)
            np.bitwise_xor.at(left.keys, cell, tables.keys)
        return left

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Take out digests that are alone in a cell, and those that are alone then.

        Returns the digests, their tables and signs (1: first text, -1: second),
        and for each table whether it was emptied.  Several digests in a cell can
        look like a single other one.  Taking that out puts it into cells from
        which it is taken again, without end; no true digest comes twice, so a
        table that repeats one is given up.
        """
        keys, owners, signs = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        taken: set[tuple[int, int]] = set()
        given_up = np.zeros(len(self.third), bool)
        while True:
            cell = np.flatnonzero(np.abs(self.count) == 1)
            cell = cell[(checked(self.keys[cell]) == self.keys[cell]) & ~given_up[self.owner[cell]]]
            if not len(cell):
                break
            # A digest may be alone in several of its cells.
            cell = cell[np.lexsort((self.keys[cell], self.owner[cell]))]
            key, owner = self.keys[cell], self.owner[cell]
            new = np.concatenate([[True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])])
            key, owner, sign = key[new], owner[new], self.count[cell][new]
            pairs = list(zip(owner.tolist(), key.tolist()))
            given_up[[pair[0] for pair in pairs if pair in taken]] = True
            taken.update(pairs)
            self.add(key, owner, -sign)
            for found, now in ((keys, key), (owners, owner), (signs, sign)):
                found.append(now)
        rest = np.bincount(self.owner[(self.count != 0) | (self.keys != 0)], minlength=len(self.third))
        return np.concatenate(keys), np.concatenate(owners), np.concatenate(signs), (rest == 0) & ~given_up

    def text(self) -> list[str]:
        """Each table as text: 9 bytes a cell, in 12 characters."""
        cells = np.empty(len(self.count), _CELL)
        cells["count"], cells["key"] = self.count & 0xFF, self.keys
        return [base64.b64encode(cells[a:b].tobytes()).decode("ascii") for a, b in pairwise(self.start)]


def recovered(left: Tables) -> list[tuple[np.ndarray, np.ndarray] | None]:
    """For each difference the digests of only the first and only the second text; None if it is too large."""
    keys, owners, signs, emptied = left.peel()
    order = np.argsort(owners, kind="stable")
    ends = np.searchsorted(owners[order], np.arange(len(emptied) + 1))
    own = [order[a:b] for a, b in pairwise(ends)]
    return [(keys[o[signs[o] > 0]], keys[o[signs[o] < 0]]) if whole else None for o, whole in zip(own, emptied)]


def differing(pairs: list[tuple[np.ndarray, np.ndarray]], first: Tables | None = None,
              second: Tables | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pair of texts the digests that only the first and only the second holds.

    The given tables of the texts are subtracted first.  Where they cannot be
    emptied, larger ones are made.
    """
    found: list = [None] * len(pairs)
    index = np.arange(len(pairs))
    first, second = first or Tables.of([a for a, _ in pairs]), second or Tables.of([b for _, b in pairs])
    while len(index):
        left = first.minus(second)
        results = recovered(left)
        for i, result in zip(index, results):
            found[i] = result
        failed = np.array([result is None for result in results])
        index = index[failed]
        third = np.maximum(2 * left.third[failed], thirds(np.array([len(pairs[i][0]) + len(pairs[i][1]) for i in index])))
        first, second = (Tables.of([pairs[i][side] for i in index], third) for side in (0, 1))
    return found


def shared_part(size: int, only_first: int, only_second: int) -> float:
    """Shared paragraphs as a part of all paragraphs of two texts; 1 for two texts without any."""
    union = size + only_second
    return (size - only_first) / union if union else 1.0


def likeness(pairs: list[tuple[np.ndarray, np.ndarray]], first: Tables, second: Tables) -> list[float]:
    return [shared_part(len(a), len(only_a), len(only_b))
            for (a, _), (only_a, only_b) in zip(pairs, differing(pairs, first, second))]


def compare_fingerprints(first: str, second: str) -> float | None:
    """The likeness of two texts from their fingerprints alone; None if they differ too much for these."""
    tables = Tables.read([first])
    (found,) = recovered(tables.minus(Tables.read([second])))
    return found and shared_part(int(tables.count[:tables.third[0]].sum()), len(found[0]), len(found[1]))


def in_order(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(stretch, follows, doc_id, text): documents by descending id, in stretches that can be read one by one.

    Each stretch ends with a copy of the document that follows it (``follows`` is
    true); after the last document comes the first.  Null ids come last, ties are
    ordered by text.  Texts are shuffled once.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select("doc_id").approxQuantile("doc_id", [i / wanted for i in range(1, wanted)], 0.1 / wanted)
    # The stretch of a document is the number of cuts above its id.
    above = F.filter(F.array(*[F.lit(int(c)) for c in sorted(set(cuts))]), lambda c: c > key) if cuts else F.array()
    rows = rows.withColumn("stretch", F.size(above)).withColumn("key", key)
    heads = dict(rows.groupBy("stretch").agg(F.max("key")).collect())
    order = sorted(heads)
    before = {s: order[i - 1] for i, s in enumerate(order)}
    every = range(max(order, default=0) + 1)
    look_up = lambda values: F.element_at(F.array(*[F.lit(values.get(i)).cast("long") for i in every]), F.col("stretch") + 1)
    places = F.array(F.struct(F.col("stretch").cast("long").alias("stretch"), F.lit(False).alias("follows")))
    copy = F.array(F.struct(look_up(before).alias("stretch"), F.lit(True).alias("follows")))
    places = F.when(F.col("key") == look_up(heads), F.concat(places, copy)).otherwise(places)
    placed = rows.select(F.explode(places).alias("p"), "doc_id", "text").select("p.stretch", "p.follows", "doc_id", "text")
    return placed.repartition(wanted, "stretch").sortWithinPartitions(
        "stretch", "follows", F.col("doc_id").desc_nulls_last(), "text")


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited version of it, and what they tell apart.

    The edited text replaces the last half (rounded down) by as many characters
    from the beginning of the next document, in order of descending ids.  Returns
    (doc_id, n_chars, edited, fingerprint, edited_fingerprint, near_edited,
    near_next): likeness is the shared part of all paragraphs, 1 for two texts
    without any.  Null texts count as empty, repeated rows follow each other, and
    a single document follows itself.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, done, size = None, [], 0
        for batch in slices(batches):
            rows = zip(batch.column("stretch").to_pylist(), batch.column("follows").to_pylist(),
                       batch.column("doc_id").to_pylist(), text_list(batch.column("text")))
            for stretch, follows, doc, following in rows:
                keys = digests(following)
                if own and own[0] == stretch:
                    half = len(own[2]) // 2
                    edited = own[2][:len(own[2]) - half] + following[:half]
                    done.append((own[1], len(own[2]), edited, own[3], digests(edited), keys))
                    size += len(edited)
                own = None if follows else (stretch, doc, following, keys)
                if size > CHARS_AT_ONCE:
                    yield compared(done)
                    done, size = [], 0
        if done:
            yield compared(done)

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        ids, sizes, edited, keys, edited_keys, next_keys = map(list, zip(*rows))
        own, changed, following = map(Tables.of, (keys, edited_keys, next_keys))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(edited), pa.array(own.text()),
             pa.array(changed.text()), pa.array(likeness(list(zip(keys, edited_keys)), own, changed)),
             pa.array(likeness(list(zip(keys, next_keys)), own, following))],
            names=["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    ddl = ("doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")
    return in_order(docs).mapInArrow(run, ddl)


def version_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited version, with the edited text's digest."""
    found = compare_with_edits(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")
