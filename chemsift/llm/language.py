"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector binds those of
its letters, each permuted by its place, by multiplying them; a text bundles its
trigrams by adding them up.  A language's prototype bundles its training texts,
and a text's language is the one whose prototype has the highest cosine.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift.llm.texts import in_fold, read_table, slices, text_list
from chemsift.runtime import ship_package

DIMENSIONS = 512
UNKNOWN = "und"

# Training texts, and the characters that each may have.
TRAINING_ROWS = 5000
TRAINING_CHARS = 10_000

# Trigrams whose vectors a Python worker remembers: 2 KB each.
CACHED_TRIGRAMS = 20_000
# Texts that are bundled at once.
TEXTS_AT_ONCE = 64

# Bits of a code point.
_POINT = 21
_BLANK = ord(" ")


def _letters() -> np.ndarray:
    """For every code point: itself in a word, a blank elsewhere."""
    points = np.arange(0x110000, dtype=np.int64)
    is_letter = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    return np.where(is_letter, points, _BLANK)


@dataclass
class Encoder:
    """Turns texts into vectors; the same in every process."""

    dimensions: int = DIMENSIONS
    letters: np.ndarray = field(default_factory=_letters, repr=False)
    known: dict[int, int] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self.vectors = np.empty((CACHED_TRIGRAMS, self.dimensions), np.float32)

    def letter(self, point: int) -> np.ndarray:
        seed = zlib.crc32(f"letter {point}".encode())
        return np.random.default_rng(seed).integers(0, 2, self.dimensions, np.int8) * 2 - 1

    def trigram(self, code: int) -> np.ndarray:
        mask = (1 << _POINT) - 1
        a, b, c = (self.letter(code >> shift & mask) for shift in (2 * _POINT, _POINT, 0))
        return np.roll(a, 2) * np.roll(b, 1) * c

    def trigrams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Distinct trigrams of letters and word edges, and how often each occurs; none without a letter."""
        points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
        points = self.letters[points]
        # Runs of anything but letters are one blank.
        points = points[np.concatenate([[True], (points[1:] != _BLANK) | (points[:-1] != _BLANK)])]
        if len(points) < 3:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.unique(points[:-2] << 2 * _POINT | points[1:-1] << _POINT | points[2:], return_counts=True)

    def bundle(self, texts: list[str]) -> np.ndarray:
        """A row for each text: the sum of its trigrams' vectors, zeros if it has no letter."""
        parts = [self.trigrams(t) for t in texts]
        total = np.zeros((len(texts), self.dimensions), np.float32)
        every = np.unique(np.concatenate([codes for codes, _ in parts])) if parts else np.empty(0, np.int64)
        for start in range(0, len(every), CACHED_TRIGRAMS):
            some = every[start:start + CACHED_TRIGRAMS]
            counts = np.zeros((len(texts), len(some)), np.float32)
            for row, (codes, count) in zip(counts, parts):
                low, high = np.searchsorted(codes, [some[0], some[-1] + 1])
                row[np.searchsorted(some, codes[low:high])] = count[low:high]
            total += counts @ self._vectors_of(some.tolist())
        return total

    def _vectors_of(self, codes: list[int]) -> np.ndarray:
        new = [c for c in codes if c not in self.known]
        if len(self.known) + len(new) > CACHED_TRIGRAMS:
            self.known.clear()
            new = codes
        for code in new:
            self.vectors[len(self.known)] = self.trigram(code)
            self.known[code] = len(self.known)
        return self.vectors[[self.known[c] for c in codes]]


_ENCODER: list[Encoder] = []


def encoder() -> Encoder:
    if not _ENCODER:
        _ENCODER.append(Encoder())
    return _ENCODER[0]


@dataclass
class LanguageModel:
    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Each text's language and its cosine, 0 at least; ties go to the first in alphabetical order."""
        vectors = encoder().bundle(texts)
        length = np.linalg.norm(vectors, axis=1)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cosines = vectors @ self.prototypes.T / np.maximum(length, 1e-9)[:, None]
        best = cosines.argmax(axis=1)
        names = [self.languages[i] if n else UNKNOWN for i, n in zip(best, length)]
        return names, np.clip(cosines.max(axis=1), 0, 1).astype(np.float64)


def train_on(docs: DataFrame, rows: int = TRAINING_ROWS, text: str = "text", lang: str = "lang",
             doc_id: str = "doc_id") -> LanguageModel:
    """Prototypes from at most about ``rows`` documents with a language, chosen by the hash of their id.

    Every language may have the same number, so that rare ones are learnt too.
    Each text counts alike, whatever its length.  Tasks bundle their own texts, and
    only one vector per task and language is shuffled.
    """
    ship_package(docs.sparkSession)
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    named = named.where("lang IS NOT NULL AND doc_id IS NOT NULL").where(F.length("text") <= TRAINING_CHARS)
    # One row for each language, like the model.
    counts = named.groupBy("lang").agg(F.count("*").alias("n")).collect()
    shares = docs.sparkSession.createDataFrame(
        [(r.lang, min(1.0, rows / len(counts) / r.n)) for r in counts], "lang string, share double")
    sample = named.join(F.broadcast(shares), "lang").where(
        F.crc32(F.concat(F.lit("sample"), F.col("doc_id").cast("string"))) <= F.col("share") * 2**32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            names, texts = batch.column("lang").to_pylist(), text_list(batch.column("text"))
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                vectors = encoder().bundle(texts[i:i + TEXTS_AT_ONCE])
                vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                for name, vector in zip(names[i:i + TEXTS_AT_ONCE], vectors.astype(np.float64)):
                    sums[name] = sums.get(name, 0) + vector
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            names=["lang", "vector"])

    parts = sample.select("lang", "text").mapInArrow(run, "lang string, vector array<double>")
    totals = (parts.select("lang", F.posexplode("vector").alias("i", "x")).groupBy("lang", "i").agg(F.sum("x").alias("x"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("v"))
              .select("lang", F.col("v.x").alias("v")).orderBy("lang").collect())
    vectors = np.array([r.v for r in totals]).reshape(len(totals), DIMENSIONS)
    return LanguageModel([r.lang for r in totals], vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def identify(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, language, cosine) of every whole text; ``und`` and 0 if it is null or has no letter.

    Rows are handled one by one: null ids and repeated rows keep their rows.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = text_list(batch.column("text"))
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                names, cosines = shared.value.predict(texts[i:i + TEXTS_AT_ONCE])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, TEXTS_AT_ONCE), pa.array(names, pa.string()), pa.array(cosines)],
                    names=["doc_id", "language", "cosine"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, language string, cosine double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by prototypes that have not seen a fifth of them."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify(docs, train_on(docs.where(~in_fold("doc_id", 5, 0))))
    return found.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("cosine").alias("score"))
