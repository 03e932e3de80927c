"""Toxic text, found by how well two zstandard dictionaries compress it.

One dictionary is trained on toxic text and one on ordinary text.  Each window of
a text is compressed with both.  How much more often a pair of lengths occurs in
toxic training texts than in ordinary ones tells how toxic such a window is.  A
text is read in overlapping passages, and its score follows from the most toxic
one, so ordinary text around an insult does not hide it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift.llm.calibration import fit_logistic, logistic
from chemsift.llm.texts import in_fold, read_table, text_scorer, training_rows

# A window is a word, or a part of a very long one.
WINDOW = re.compile(r"\S{1,24}")
WORD = re.compile(r"[^\W\d_]{4,24}")
TOXIC_BYTES = 4000
# Large, so that few ordinary words are as hard to compress as unknown ones.
ORDINARY_BYTES = 16_000
# Windows in a passage; passages overlap by half.
PASSAGE = 100
# Blanks around a window, so that no window is too short to be compressed.
PAD = b" " * 16
# Longest length that is told apart, of windows and of their compressed forms.
LONGEST = 64
# Windows whose scores a Python worker remembers.
CACHED_WINDOWS = 300_000
# Windows below this log ratio count as ordinary.
LEAST_RATIO = 2.2
# A passage with a higher mean is as toxic as can be.
HIGHEST_MEAN = 0.15

TRAINING_ROWS = 3000
TRAINING_CHARS = 10_000
TOXIC_FROM = 0.7


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    ratios: np.ndarray = field(default_factory=lambda: np.zeros((LONGEST,) * 3, np.float32))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(2))
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    def lengths(self, windows: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Length of each window, and its compressed lengths with the toxic and the ordinary dictionary."""
        raw = [w.encode("utf-8") for w in windows]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        data = PAD + b"".join(w + PAD for w in raw)
        start = np.cumsum(size + len(PAD)) - size - len(PAD)
        segments = np.stack([start, size + 2 * len(PAD)], axis=1).astype(np.uint64).tobytes()
        found = [size]
        for content in (self.toxic, self.ordinary):
            settings = zstandard.ZstdCompressionParameters(
                window_log=15, hash_log=14, chain_log=14, search_log=6, min_match=4, target_length=64,
                strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False,
                format=zstandard.FORMAT_ZSTD1_MAGICLESS)
            shared = zstandard.ZstdCompressionDict(content + PAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            packed = zstandard.ZstdCompressor(dict_data=shared, compression_params=settings).multi_compress_to_buffer(
                zstandard.BufferWithSegments(data, segments), threads=1)
            found.append(np.fromiter(map(len, packed), np.int64, len(raw)))
        return tuple(np.minimum(x, LONGEST - 1) for x in found)

    def toxic_part(self, text: str) -> float:
        """The highest mean log ratio over the distinct windows of a passage, ordinary ones counting 0.

        It is 0 for an empty text.
        """
        windows = WINDOW.findall(text.lower())
        distinct = set(windows)
        new = list(distinct.difference(self.known))
        if new:
            if len(self.known) + len(new) > CACHED_WINDOWS:
                self.known.clear()
                new = list(distinct)
            self.known.update(zip(new, self.ratios[self.lengths(new)].tolist()))
        highest = 0.0
        for start in range(0, max(len(windows) - PASSAGE // 2, min(len(windows), 1)), PASSAGE // 2):
            passage = set(windows[start:start + PASSAGE])
            highest = max(highest, sum(map(self.known.__getitem__, passage)) / len(passage))
        return min(highest, HIGHEST_MEAN)

    def score(self, texts: Iterable[str]) -> np.ndarray:
        return logistic(self.weights, np.array([self.toxic_part(t) for t in texts]))


def characteristic_words(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Words that far more toxic texts hold than ordinary ones, the most telling first."""
    with_word = [Counter(w for t in texts for w in set(WORD.findall(t.lower()))) for texts in (toxic, ordinary)]
    share = {w: (n / len(toxic)) / ((with_word[1][w] + 1) / (len(ordinary) + 1)) for w, n in with_word[0].items() if n > 2}
    telling = {w: with_word[0][w] * np.log(x) for w, x in share.items() if x > 4}
    return sorted(telling, key=lambda w: (-telling[w], w))


def train(labelled: list[tuple[int, str]], share: float | None = None) -> ToxicityModel:
    """A model from (label, text) rows; without toxic or ordinary rows it gives every text their share.

    ``share`` is the part of toxic texts outside the sample, if that differs.
    """
    by_label = [sorted({t for y, t in labelled if y == label}) for label in (0, 1)]
    # Every third text is kept for the last step, to which the dictionaries must be new.
    kept = [[t for i, t in enumerate(texts) if i % 3 == 0] for texts in by_label]
    ordinary, toxic = ([t for i, t in enumerate(texts) if i % 3] for texts in by_label)
    if not ordinary or not toxic:
        return ToxicityModel(b"", b"", weights=np.array([np.log((len(by_label[1]) + 0.5) / (len(by_label[0]) + 0.5)), 0.0]))
    common = Counter(w for t in ordinary for w in set(WORD.findall(t.lower())))
    model = ToxicityModel(_dictionary(characteristic_words(toxic, ordinary), TOXIC_BYTES),
                          _dictionary([w for w, _ in common.most_common(ORDINARY_BYTES)], ORDINARY_BYTES))
    seen = []
    for texts in (toxic, ordinary):
        count = Counter(w for t in texts for w in set(WINDOW.findall(t.lower())))
        table = np.zeros_like(model.ratios)
        np.add.at(table, model.lengths(list(count)), np.fromiter(count.values(), np.float32, len(count)))
        seen.append(table / table.sum() + 2e-5)
    ratios = np.log(seen[0] / seen[1])
    model.ratios = np.where(ratios > LEAST_RATIO, ratios, 0).astype(np.float32)
    values = np.array([model.toxic_part(t) for texts in kept for t in texts])
    model.weights = fit_logistic(values, np.repeat([0, 1], [len(t) for t in kept]), share)
    return model


def _dictionary(words: list[str], size: int) -> bytes:
    """A dictionary of the first words, the most useful ones last, where they are cheapest to refer to."""
    content = b""
    for word in words:
        longer = word.encode("utf-8") + b" " + content
        if len(longer) > size:
            break
        content = longer
    return content


def train_on(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from at most ``rows`` labelled documents of each kind (column toxic of labels)."""
    sample = training_rows(docs, labels, "toxic", rows=rows, max_chars=TRAINING_CHARS).toArrow()
    share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    return train(list(zip(sample.column("label").to_pylist(), sample.column("text").to_pylist())), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, toxicity): the score of every whole text, from 0 to 1.

    Null and empty texts have no windows and get the lowest score.  Rows are
    scored one by one: null ids and repeated rows keep their rows.
    """
    score = text_scorer(docs.sparkSession, model)
    return docs.select(F.col(doc_id).alias("doc_id"), score(F.col(text)).alias("toxicity"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that has not seen a third of them."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = train_on(docs, labels.where(~in_fold("doc_id", 3, 1)))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The documents whose toxicity is below the threshold, by a model trained on the labelled ones."""
    model = train_on(docs, labels)
    score = text_scorer(docs.sparkSession, model)
    return docs.where(score(F.col("text")) < toxic_from)
