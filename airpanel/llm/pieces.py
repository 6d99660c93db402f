"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them, by streaming Viterbi."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpanel.llm.lookup import Lookup

UNKNOWN_PENALTY = 10.0  # below the lowest piece score, for a character that no piece holds
CACHED_WORDS = 1 << 19
RANK_SHIFT = 100  # a piece of merge rank r is taken to have a probability in proportion to 1 / (r + RANK_SHIFT)
ROWS_AT_ONCE = 500


class PieceVocabulary(Lookup):
    """Pieces with ids and scores; the best segmentation has the highest sum of scores.

    A text gets one leading space, which decoding takes off again. A character without a piece
    becomes the pieces of its UTF-8 bytes. The mark that stands for a space in vocabulary files is
    an ordinary character in texts, so every text decodes to itself.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        super().__init__(pieces, byte_ids)
        self.pieces, self.byte_ids = pieces, byte_ids
        self.longest = max(map(len, pieces), default=1)
        # Every beginning of a piece; those that are pieces themselves have a score and ids.
        self.steps: dict[str, tuple[float, tuple[int]] | None] = {p[:n]: None for p in pieces for n in range(1, len(p))}
        self.steps |= {p: (score, (i,)) for p, (i, score) in pieces.items()}
        self.unknown = min((s for _, s in pieces.values()), default=0.0) - UNKNOWN_PENALTY
        # All paths meet before a word's first space, unless a piece runs across such a place.
        across = any(re.search("[^ ] ", p) for p in pieces)
        self.parts = re.compile("(?s).+" if across else "(?s) *[^ ]+| +")
        self.texts = {i: p.encode() for p, (i, _) in pieces.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.cache: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> PieceVocabulary:
        """Read a SentencePiece model file with byte pieces.

        Files made by merging pairs hold negated merge ranks, whole numbers, instead of scores that may be summed.
        Their pieces get log-probabilities by rank, as frequencies of words fall with theirs.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        normal = [i for i in range(model.get_piece_size())
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in normal}
        if all(s <= 0 and s.is_integer() for s in scores.values()):
            scores = {i: -math.log(RANK_SHIFT - s) for i, s in scores.items()}
        return cls({model.id_to_piece(i).replace("▁", " "): (i, s) for i, s in scores.items()},
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def best_path(self, text: str) -> list[int]:
        """Ids of the best segmentation, holding only what lies after the last settled boundary."""
        ids: list[int] = []
        settled, look = 0, 4 * self.longest
        scored: list = [(0.0, 0, ())] + [None] * self.longest  # [k]: best score, start and ids of the piece that ends at settled + k
        for at in range(len(text)):
            here = scored[at - settled][0]
            for end in range(at + 1, len(text) + 1):
                piece = self.steps.get(text[at:end], False)
                if piece is False:
                    break
                if piece:
                    total, best = here + piece[0], scored[end - settled]
                    if best is None or total > best[0]:
                        scored[end - settled] = (total, at, piece[1])
            if text[at] not in self.pieces:
                total, best = here + self.unknown, scored[at + 1 - settled]
                if best is None or total > best[0]:
                    spelled = tuple(self.byte_ids[b] for b in text[at].encode("utf-8", "replace"))
                    scored[at + 1 - settled] = (total, at, spelled)
            if at >= look:
                meet = self._meeting(scored, settled, at + 1)
                if meet > settled:
                    ids += self._trace(scored, settled, meet)
                    scored = scored[meet - settled:]
                    settled = meet
                look = at + max(at - settled, 4 * self.longest)  # paths that stay apart are followed back only when twice as long
            scored.append(None)
        return ids + self._trace(scored, settled, len(text))

    @staticmethod
    def _meeting(scored: list, settled: int, end: int) -> int:
        """The last boundary that the paths to every place from ``end`` on share."""
        ends = {settled + k for k in range(end - settled, len(scored)) if scored[k]}
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(scored[last - settled][1])
        return max(settled, *ends) if ends else settled

    @staticmethod
    def _trace(scored: list, settled: int, end: int) -> list[int]:
        pieces = []
        while end > settled:
            _, start, ids = scored[end - settled]
            pieces.append(ids)
            end = start
        return [i for ids in reversed(pieces) for i in ids]

    def encode(self, text: str) -> np.ndarray:
        """The text's piece ids; none for an empty text."""
        if not text:
            return np.empty(0, np.int32)
        out = []
        for part in self.parts.findall(" " + text):
            ids = self.cache.get(part)
            if ids is None:
                ids = np.array(self.best_path(part), np.int32).tobytes()
                if len(part) <= 4 * self.longest:
                    if len(self.cache) >= CACHED_WORDS:
                        self.cache.clear()
                    self.cache[part] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encode_texts(docs: DataFrame, vocabulary: PieceVocabulary, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """All rows and columns of ``docs`` plus ``ids_col``: the text's piece ids.

    A null text has null ids, an empty one an empty list. An existing ``ids_col`` is replaced.
    Repeated rows and empty tables need no care.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
                ids = [None if t is None else vocabulary.encode(t) for t in texts]
                ends = np.cumsum([0] + [0 if i is None else len(i) for i in ids]).astype(np.int32)
                values = np.concatenate([np.empty(0, np.int32), *[i for i in ids if i is not None]])
                lists = pa.ListArray.from_arrays(
                    pa.array(ends, mask=np.array([i is None for i in ids] + [False])), pa.array(values))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, ids_col])

    rest = docs.drop(ids_col)
    return rest.mapInArrow(encoded, T.StructType([*rest.schema, T.StructField(ids_col, T.ArrayType(T.IntegerType()))]))


def decode_ids(rows: DataFrame, vocabulary: PieceVocabulary, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """All rows and columns plus ``text_col``: the text that the ids stand for (null ids: null)."""
    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: None if i is None else vocabulary.decode(i))

    return rows.withColumn(text_col, decoded(ids_col))
