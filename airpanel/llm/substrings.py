"""Remove passages that repeat anywhere in a corpus: a count-min sketch finds what may repeat, an exact count settles it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 2  # of the sketch
SLICE = 1 << 17  # bytes of a sketch that travel as one row
LARGEST = 1 << 26  # bytes of each of the sketch's rows; a corpus that would need more has more windows counted exactly
WORDS_AT_ONCE = 1 << 18
PLACE = np.uint64((1 << 20) - 1)  # low bits that hold a place within a part of a text
ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))  # multipliers that spread bits


def _mixed(a: np.ndarray, b: np.ndarray, by: int) -> np.ndarray:
    """A hash of two hashes in their order."""
    out = (a ^ a >> np.uint64(29)) * ODD[by] + b
    out = (out ^ out >> np.uint64(32)) * ODD[1 - by]
    return out ^ out >> np.uint64(29)


def run_hashes(words: np.ndarray, length: int, by: int = 0) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words, from the words' own hashes."""
    runs, size = words, 1
    for bit in bin(length)[3:]:  # double the runs, and add a word where the length is odd
        runs, size = _mixed(runs[:-size], runs[size:], by), 2 * size
        if bit == "1":
            runs, size = _mixed(runs[:-1], words[size:], by), size + 1
    return runs


def text_parts(text: str | None, length: int) -> Iterator[tuple[int, list[bytes]]]:
    """The words of a text in parts of bounded size, each with its first word's place.

    A part begins with the last ``length`` - 1 words of the one before, so each window lies whole in one part.
    """
    rest, at, last = (text or "").encode("utf-8", "surrogatepass"), 0, []
    while rest:
        words = rest.split(None, WORDS_AT_ONCE)
        rest = words.pop() if len(words) > WORDS_AT_ONCE else b""
        if words:
            part = last + words
            yield at - len(last), part
            at, last = at + len(words), part[max(0, len(part) - length + 1):]


class Windows:
    """All windows of ``length`` words in a part of a text."""

    def __init__(self, words: list[bytes], length: int):
        self.words, self.length = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), length
        if len(words) < length:
            self.runs, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            return
        half = (length + 1) // 2
        self.runs = run_hashes(self.words, half)
        # The place of the run with the least hash in each window; of equal ones, the first.
        least, size = self.runs & ~PLACE | np.arange(len(self.runs), dtype=np.uint64), 1
        while size < length - half + 1:
            step = min(size, length - half + 1 - size)
            least, size = np.minimum(least[:-step], least[step:]), size + step
        self.at = (least & PLACE).astype(np.int64)

    def sampled(self) -> np.ndarray:
        """The runs that stand for one or more of the windows, each place once."""
        return self.runs[self.at[np.flatnonzero(np.diff(self.at, prepend=-1))]] if len(self.at) else self.runs

    def likely(self, sketch: np.ndarray) -> np.ndarray:
        """Places of the windows of which the sketch counted more than one."""
        if not len(self.at):
            return self.at
        some = np.ones(len(self.runs), bool)
        for row, (byte, bit) in zip(sketch, _cells(self.runs, sketch.shape[1])):
            some &= row[byte] & bit != 0
        return np.flatnonzero(some[self.at])


def _cells(runs: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each row of a sketch, the byte and the bit in it that count each run."""
    cells = [(runs * ODD[row] >> np.uint64(20)) % np.uint64(8 * size) for row in range(ROWS)]
    return [((c >> np.uint64(3)).astype(np.int64), np.left_shift(1, c & np.uint64(7), dtype=np.uint8, casting="unsafe")) for c in cells]


def _counted(runs: np.ndarray, once: np.ndarray, more: np.ndarray) -> None:
    """Count runs in a sketch whose counters stop at two: a bit for the first, another for any after it."""
    for row, (byte, bit) in enumerate(_cells(runs, once.shape[1])):
        cell = np.sort(byte << 8 | bit)
        again = np.flatnonzero(cell[1:] == cell[:-1]) + 1
        for cells, seen in ((cell[again], True), (cell, False)):
            byte, bit = cells >> 8, (cells & 255).astype(np.uint8)
            if not seen:
                old = once[row, byte] & bit != 0
                np.bitwise_or.at(more[row], byte[old], bit[old])
                np.bitwise_or.at(once[row], byte, bit)
            else:
                np.bitwise_or.at(more[row], byte, bit)


def repeat_sketch(docs: DataFrame, length: int, size: int) -> np.ndarray:
    """A count-min sketch of all windows in the column ``text``: a bit for each cell that counted more than one.

    Each partition counts for itself and sends the slices of its sketch that hold anything. They are
    merged as they stream by, sorted, so no task holds more than one slice.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, more = np.zeros((ROWS, size), np.uint8), np.zeros((ROWS, size), np.uint8)
        for batch in batches:
            runs, some = [], 0
            for text in batch.column(0):
                for _, words in text_parts(text.as_py(), length):
                    runs.append(Windows(words, length).sampled())
                    some += len(runs[-1])
                    if some > WORDS_AT_ONCE:
                        _counted(np.concatenate(runs), once, more)
                        runs, some = [], 0
            if some:
                _counted(np.concatenate(runs), once, more)
        for row in range(ROWS):
            for start in range(0, size, SLICE):
                part = slice(start, start + SLICE)
                if once[row, part].any():
                    yield pa.RecordBatch.from_arrays([pa.array([row * size + start]), pa.array([once[row, part].tobytes()]),
                                                      pa.array([more[row, part].tobytes()])], names=["slice", "once", "more"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for number, parts in groupby(rows, lambda row: row[0]):
            once = more = np.zeros(1, np.uint8)
            for _, some, twice in parts:
                some, twice = np.frombuffer(some, np.uint8), np.frombuffer(twice, np.uint8)
                once, more = once | some, more | twice | once & some
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([more.tobytes()])], names=["slice", "more"])

    slices = docs.select("text").mapInArrow(counted, "slice bigint, once binary, more binary").repartition("slice").sortWithinPartitions("slice")
    out = np.zeros(ROWS * size, np.uint8)
    for start, more in slices.mapInArrow(merged, "slice bigint, more binary").toLocalIterator():
        out[start:start + len(more)] = np.frombuffer(more, np.uint8)
    return out.reshape(ROWS, size)


def _single_windows(docs: DataFrame, length: int, sketch: Broadcast) -> DataFrame:
    """By document, the places of the windows that the sketch takes for repeated although they stand alone."""
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for first, words in text_parts(text.as_py(), length):
                    found = Windows(words, length)
                    some = found.likely(sketch.value)
                    if len(some):
                        keys = [pa.array(run_hashes(found.words, length, by)[some].view(np.int64)) for by in (0, 1)]
                        yield pa.RecordBatch.from_arrays([*keys, pa.array(np.full(len(some), doc)), pa.array((first + some).astype(np.int32))],
                                                         names=["a", "b", "doc", "place"])

    windows = docs.select("doc", "text").mapInArrow(likely, "a bigint, b bigint, doc bigint, place int")
    single = windows.groupBy("a", "b").agg(F.count("*").alias("times"), F.min("doc").alias("doc"), F.min("place").alias("place")).where("times = 1")
    return single.groupBy("doc").agg(F.collect_list("place").alias("single"))


def _kept_words(text: str | None, length: int, sketch: np.ndarray, single: np.ndarray) -> tuple[int, list[bytes]]:
    """The number of words in a text, and those that no repeated window covers."""
    count, kept, open_words, open_gone = 0, [], [], np.zeros(0, bool)
    for first, words in text_parts(text, length):
        some = Windows(words, length).likely(sketch)
        some = some[~np.isin(first + some, single)] if len(single) else some
        turns = np.zeros(len(words) + 1, np.int64)
        turns[some] += 1
        turns[some + length] -= 1
        gone = np.cumsum(turns[:-1]) > 0
        gone[:len(open_gone)] |= open_gone  # the part before may cover the words that both hold
        done = max(0, len(words) - length + 1)
        kept += [words[i] for i in np.flatnonzero(~gone[:done])]
        count, open_words, open_gone = first + len(words), words[done:], gone[done:]
    return count, kept + [w for w, g in zip(open_words, open_gone) if not g]


def without_repeated_passages(docs: DataFrame, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's text without the passages of ``length`` or more words that occur elsewhere too.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by single spaces. Words are
    what spaces, tabs and line breaks (ASCII) part. A word goes if a window of ``length`` consecutive words
    over it also starts at another place, in the same document or another one. All windows are judged
    on the given texts, so every occurrence goes, the first one too.

    First, each partition counts its windows in a count-min sketch; merged, they never count too few.
    A window is counted by the run of half its words that hashes lowest in it. Neighbours mostly share that
    run, so the sketch counts about a tenth of the windows. Then the windows that may repeat are
    grouped by 128 bits of hash. Only those that turn out to stand alone go back to their documents, so a
    passage that fills a third of the corpus is never gathered.

    Null and empty texts have no words and keep an empty text. Null ids and repeated rows are documents like
    any other. Other columns are ignored; an empty table gives an empty result.
    """
    # A text is known by its hash with the id: equal ones may share it, as none of their windows stands alone.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("doc", F.xxhash64("id", "text"))
    letters = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    size = min(LARGEST, max(SLICE, 1 << (letters // 64).bit_length()))
    sketch = docs.sparkSession.sparkContext.broadcast(repeat_sketch(texts, length, size))
    nothing = np.zeros(0, np.int32)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, single in zip(batch.column(1), batch.column(2)):
                count, words = _kept_words(text.as_py(), length, sketch.value, single.values.to_numpy() if single.is_valid else nothing)
                counts.append(count)
                removed.append(count - len(words))
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             names=[id_col, "n_words", "n_removed", "kept"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.join(_single_windows(texts, length, sketch), "doc", "left").select("id", "text", "single").mapInArrow(
        cleaned, f"`{id_col}` {kind}, n_words bigint, n_removed bigint, kept string")
