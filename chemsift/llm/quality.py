"""Text quality by supervised subword embeddings.

Words, pairs of words and character n-grams are hashed to buckets, each with a
learned vector.  A document is the mean of the vectors of all its parts, and a
softmax layer turns it into probabilities.  Vectors and layer are learned
together by stochastic gradient descent.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift.llm.texts import in_fold, read_table, text_scorer, training_rows

BUCKET_BITS = 17
DIMENSIONS = 8
NGRAMS = (3, 4)

TRAINING_ROWS = 3000
TRAINING_CHARS = 10_000
EPOCHS, BATCH, RATE = 10, 8, 20.0
GOOD_FROM = 0.3

_MIX = np.uint32(2654435761)
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\r\v\f")] = True


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = codes * _MIX
    return (codes ^ (codes >> np.uint32(15))) * _MIX


def text_parts(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words, pairs of words and each length of n-gram: buckets, and the bounds of each text's own.

    Character n-grams are runs of UTF-8 bytes with white space at their ends only,
    where it marks the edge of a word.  Case and punctuation count.
    """
    raw = [b" %b " % t.encode("utf-8") for t in texts]
    bounds = np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int64)
    data = np.frombuffer(b"".join(raw), np.uint8)
    space, wide = _SPACE[data], data.astype(np.uint32)
    found, trigrams = [], None
    for n in NGRAMS:
        code = np.full(len(data) - n + 1, n, np.uint32)
        broken = np.zeros(len(code), bool)
        for i in range(n):
            code = code * np.uint32(257) + wide[i:len(code) + i]
            if 0 < i < n - 1:
                broken |= space[i:len(code) + i]
        code = _mixed(code)
        trigrams = code if trigrams is None else trigrams
        at = np.flatnonzero(~broken)
        found.append((code[at], np.searchsorted(at, bounds)))
    # A word's hash is the sum of those of its trigrams, edges included.
    before = np.concatenate([np.zeros(1, np.uint32), np.cumsum(trigrams, dtype=np.uint32)])
    start = np.flatnonzero(~space[1:] & space[:-1])
    stop = np.flatnonzero(space[1:] & ~space[:-1])
    words = _mixed(before[stop] - before[start])
    first = np.searchsorted(start, bounds)
    pairs = _mixed(words[:-1] * np.uint32(31) + words[1:])
    # The pair of a text's last word and the next text's first is no pair.
    inside = np.ones(len(pairs), bool)
    inside[first[(first > 0) & (first <= len(pairs))] - 1] = False
    kept = np.concatenate([[0], np.cumsum(inside)])
    found += [(words, first), (pairs[inside], kept[np.minimum(first, len(pairs))])]
    return [(codes >> np.uint32(32 - BUCKET_BITS), ends) for codes, ends in found]


@dataclass
class QualityModel:
    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    @functools.cached_property
    def margins(self) -> np.ndarray:
        """How far each bucket moves the softmax towards label 1: means are linear, so buckets add up."""
        return (self.vectors @ (self.layer[:, 1] - self.layer[:, 0])).astype(np.float64)

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text; an empty one has no parts and gets the bias alone."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, bounds in text_parts(texts) if texts else []:
            sums = np.concatenate([[0.0], np.cumsum(self.margins[buckets])])[bounds]
            total += np.diff(sums)
            count += np.diff(bounds)
        margin = total / np.maximum(count, 1) + self.bias[1] - self.bias[0]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def train(labelled: list[tuple[int, str]], share: float | None = None, seed: int = 1) -> QualityModel:
    """A model from (label, text) rows with labels 0 and 1.

    ``share`` is the part of label 1 outside the sample, if that differs.
    """
    rng = np.random.default_rng(seed)
    model = QualityModel(rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32),
                         rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32))
    labels = np.array([y for y, _ in labelled], np.int64)
    rows = []
    for _, text in labelled:
        buckets, count = np.unique(np.concatenate([b for b, _ in text_parts([text])]), return_counts=True)
        rows.append((buckets, (count / max(count.sum(), 1)).astype(np.float32)))
    steps = EPOCHS * -(-len(rows) // BATCH)
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), BATCH):
            some = order[start:start + BATCH]
            rate = RATE * (1 - step / steps)
            step += 1
            means = np.stack([rows[i][1] @ model.vectors[rows[i][0]] for i in some])
            out = means @ model.layer + model.bias
            p = np.exp(out - out.max(axis=1, keepdims=True))
            error = p / p.sum(axis=1, keepdims=True)
            error[np.arange(len(some)), labels[some]] -= 1
            back = error @ model.layer.T
            model.layer -= 0.02 * rate / len(some) * means.T @ error
            model.bias -= 0.02 * rate / len(some) * error.sum(axis=0)
            for i, gradient in zip(some, back):
                buckets, part = rows[i]
                model.vectors[buckets] -= rate * part[:, None] * gradient
    ones = labels.mean() if len(labels) else 0.0
    if share is not None and 0 < share < 1 and 0 < ones < 1:
        model.bias[1] += np.log(share / (1 - share)) - np.log(ones / (1 - ones))
    return model


def train_on(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """A model from at most ``rows`` labelled documents of each kind (column quality of labels)."""
    sample = training_rows(docs, labels, "quality", rows=rows, max_chars=TRAINING_CHARS).toArrow()
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    return train(list(zip(sample.column("label").to_pylist(), sample.column("text").to_pylist())), share)


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, quality): the probability that a whole text is good.

    Null and empty texts are scored alike.  Rows are scored one by one: null ids
    and repeated rows keep their rows.
    """
    score = text_scorer(docs.sparkSession, model)
    return docs.select(F.col(doc_id).alias("doc_id"), score(F.col(text)).alias("quality"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, by a model that has not seen a fifth of them."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = score_quality(docs, train_on(docs, labels.where(~in_fold("doc_id", 5, 0))))
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= GOOD_FROM).cast("int").alias("predicted"))
