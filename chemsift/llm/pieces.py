"""SentencePiece BPE encoding and decoding of whole texts.

The encoder finds the sequence of pieces that merging would give without merging
the text.  Aho-Corasick lists the longest piece at every position; a piece may
follow another only if merging the two together leaves them as they are; and a
position from which no continuation works is marked in a bitfield and never
tried again.  A text has exactly one sequence whose neighbours all fit, so the
result equals the library's.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift.llm.texts import read_table, slices, text_list
from chemsift.runtime import ship_package

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"

# Words whose pieces a Python worker remembers.
CACHED_WORDS = 800_000

# Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


class _Words(dict):
    """Remembers the ids of words, and starts afresh when there are too many."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.encode(word)
        return ids


class PieceCodec:
    """Encoder and decoder of one merge-type model with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        norm = proto.normalizer_spec
        kinds = {p.type for p in proto.pieces}
        if (proto.trainer_spec.model_type != 2 or BYTE not in kinds or kinds & {USER_DEFINED, UNUSED}
                or norm.precompiled_charsmap or norm.remove_extra_whitespaces):
            raise ValueError("only merge-type models with byte fallback and no text normalization are supported")
        self.prefix = SPACE if norm.add_dummy_prefix else ""
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.byte_ids = [0] * 256
        # Bytes stand as surrogate escapes until a text is put together.
        self.surface = []
        for i, p in enumerate(proto.pieces):
            if p.type == BYTE:
                value = int(p.piece[1:-1], 16)
                self.byte_ids[value] = i
                self.surface.append(bytes([value]).decode("utf-8", "surrogateescape"))
            else:
                self.surface.append("" if p.type == CONTROL else " ⁇ " if p.type == UNKNOWN
                                    else p.piece.replace(SPACE, " "))
        self.letters = {c for piece in self.ids for c in piece}

        # Pieces that merging can reach, and the next shorter one that each begins with.
        reachable = [p for p in self.ids if len(p) == 1 or self.merge(p) == [p]]
        known = set(reachable)
        self.automaton = ahocorasick.Automaton()
        self.shorter = {}
        for piece in reachable:
            self.automaton.add_word(piece, piece)
            self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in known), None)
        self.automaton.make_automaton()
        self.reach = max(map(len, reachable), default=0)

        # Merging never joins two characters that stand side by side in no piece, so text may be
        # cut there: before spaces, around line breaks and around punctuation.
        breaks = "".join(c for c in "\n\r\t" if c not in self.letters)
        marks, letter = r"[!-/:-@\[-^`{-~]", r"[^\W\d_]"
        joined = re.findall(f"{letter}(?={marks})|(?<={marks}){letter}", "\n".join(self.ids))
        word = rf"[^\W\d_{''.join(set(joined))}]"
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            cut = "(?s).+"
        else:
            cut = f"{SPACE}*(?:{word}++(?={marks})|{marks}++(?={word})|[^{SPACE}{breaks}]+)|{SPACE}+"
        self.words = re.compile(f"{cut}|[{breaks}]" if breaks else cut)
        self.fits = functools.lru_cache(1 << 20)(self._fits)
        self.known = _Words(self._word)

    def merge(self, text: str) -> list[str]:
        """Merge neighbours by score, leftmost first, until no pair is a piece."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(itertools.pairwise(parts)) if a + b in self.scores]
            if not pairs:
                break
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fits(self, left: str, right: str) -> bool:
        return self.merge(left + right) == [left, right]

    def _span(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all in the vocabulary."""
        longest, fits, size, reach = self.automaton.iter_long, self.fits, len(text), self.reach
        dead = bytearray(size // 8 + 1)
        found: list[str] = []
        last, at = "", 0
        piece = next(longest(text[:reach]))[1]
        while True:
            while piece:
                end = at + len(piece)
                if not dead[end >> 3] >> (end & 7) & 1 and (not last or fits(last, piece)):
                    break
                piece = self.shorter[piece]
            if piece:
                found.append(piece)
                if end == size:
                    return found
                last, at = piece, end
                piece = next(longest(text[at:at + reach]))[1]
            else:
                dead[at >> 3] |= 1 << (at & 7)
                piece = self.shorter[found.pop()]
                at -= len(last)
                last = found[-1] if found else ""

    def _word(self, word: str) -> tuple[int, ...]:
        if self.letters.issuperset(word):
            return tuple(map(self.ids.__getitem__, self._span(word)))
        ids: list[int] = []
        for known, part in itertools.groupby(word, self.letters.__contains__):
            text = "".join(part)
            ids += map(self.ids.__getitem__, self._span(text)) if known else map(self.byte_ids.__getitem__, text.encode("utf-8"))
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without begin or end ids; none for an empty text."""
        if not text:
            return []
        words = self.words.findall(self.prefix + text.replace(" ", SPACE))
        return list(itertools.chain.from_iterable(map(self.known.__getitem__, words)))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids: what was encoded, where they come from ``encode``."""
        text = "".join(map(self.surface.__getitem__, ids))
        if self.prefix and text.startswith(" "):
            text = text[1:]
        try:
            text.encode("utf-8")
            return text
        except UnicodeEncodeError:
            return text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")


@functools.lru_cache(2)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text",
                 keep: Sequence[str] = ()) -> DataFrame:
    """Encode every whole text and decode the ids again: (doc_id, ids, decoded) and the columns named in ``keep``.

    A null text counts as empty and has no ids; null and repeated ids of
    documents keep their rows; other columns are not read.  ``model`` (under a
    megabyte) is broadcast.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(shared.value)
        for batch in slices(batches):
            ids = [pieces.encode(t) for t in text_list(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32())),
                 pa.array([pieces.decode(x) for x in ids], pa.string()), *map(batch.column, keep)],
                names=["doc_id", "ids", "decoded", *keep])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *keep)
    kind = rows.schema["doc_id"].dataType.simpleString()
    kept = "".join(f", `{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string{kept}")


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    coded = encode_texts(read_table(spark, tables_dir, "documents"), read_model())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
