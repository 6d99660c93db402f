"""Find test passages in training texts by spaced-seed hashes that tolerate replaced words."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 1: the token counts; 0: any token will do. A stretch of five or more tokens of which four fifths agree has five in
# a row with at most one that differs, and these hold a hit of one of the first four masks. The others are for items
# of just their length.
MASKS = ("1111", "11101", "11011", "10111", "111", "11", "1")
SHARE = 0.8  # of equal tokens in an overlap
LENGTH = 13  # tokens in an overlap, or the whole passage, if shorter
FILTER_BITS = 1 << 24
MARGIN = 64  # tokens kept on either side of a hit
WORD = re.compile(r"\w+")


class _TokenNumbers(dict):
    """Word to its number, remembered for a bounded count of words."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 1 << 20:
            self.clear()
        value = self[word] = zlib.crc32(word.encode("utf-8", "replace"))
        return value


def token_numbers(text: str | None, known: _TokenNumbers) -> np.ndarray:
    """A number for each lower-cased word of a text."""
    return np.fromiter(map(known.__getitem__, WORD.findall((text or "").lower())), np.uint64)


def item_masks(count: int) -> list[int]:
    """The places in ``MASKS`` of those that find an item of ``count`` tokens."""
    return [n for n, mask in enumerate(MASKS) if len(mask) == count or len(mask) >= 4 and len(mask) <= count]


def seed_hashes(tokens: np.ndarray, masks: list[int]) -> Iterator[np.ndarray]:
    """For each of these ``MASKS``, a hash at every start of a window, taken over the positions that count."""
    for number in masks:
        mask = MASKS[number]
        count = max(0, len(tokens) - len(mask) + 1)
        hashes = np.full(count, number + 1, np.uint64)
        for place in (i for i, m in enumerate(mask) if m == "1"):
            hashes = (hashes ^ tokens[place:place + count]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        yield hashes


def _filter_slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes % np.uint64(FILTER_BITS), (hashes >> np.uint64(32)) % np.uint64(FILTER_BITS)


def overlap(text: np.ndarray, item: np.ndarray, shift: int) -> int:
    """Equal tokens in the longest stretch that reaches ``SHARE``, with ``item`` laid ``shift`` tokens into ``text``.

    0 if that stretch is shorter than ``LENGTH`` tokens and than the item.
    """
    low, high = max(0, -shift), min(len(item), len(text) - shift)
    same = item[low:high] == text[low + shift:high + shift]
    gain = np.concatenate(([0.0], np.cumsum(same - SHARE)))
    first_low = np.minimum.accumulate(gain)
    best = (0, 0)
    for end in range(len(gain) - 1, 0, -1):
        if end <= best[0]:
            break
        start = int(np.searchsorted(-first_low[:end], -gain[end] - 1e-9))
        if start < end:
            best = max(best, (end - start, int(same[start:end].sum())))
    return best[1] if best[0] >= min(LENGTH, len(item)) else 0


def _item_seeds(texts: DataFrame) -> DataFrame:
    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _TokenNumbers()
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = token_numbers(text, known)
                masks = item_masks(len(tokens))
                for mask, hashes in zip(masks, seed_hashes(tokens, masks)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(hashes), key, np.int64)), pa.array(np.full(len(hashes), mask, np.int32)),
                         pa.array(np.arange(len(hashes), dtype=np.int32)), pa.array(hashes.view(np.int64))],
                        names=["key", "mask", "item_at", "seed"])

    return texts.mapInArrow(seeded, "key bigint, mask int, item_at int, seed bigint")


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of fixed size over all seeds, as bytes."""
    slots = seeds.select(F.explode(F.array(
        F.expr(f"pmod(seed, {FILTER_BITS}L)"), F.expr(f"pmod(shiftrightunsigned(seed, 32), {FILTER_BITS}L)"))).alias("slot"))
    words = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS >> 6, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def _regions(docs: DataFrame, bloom: np.ndarray, masks: list[int]) -> DataFrame:
    """Stretches of each text around seeds that pass the filter: their tokens, and the seeds with their places."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _TokenNumbers()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = token_numbers(text, known)
                at, seeds = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
                for hashes in seed_hashes(tokens, masks):
                    a, b = _filter_slots(hashes)
                    hit = np.nonzero(bloom[a >> np.uint64(3)] >> (a & np.uint64(7)).astype(np.uint8) & 1)[0]
                    b = b[hit]
                    hit = hit[(bloom[b >> np.uint64(3)] >> (b & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
                    at.append(hit)
                    seeds.append(hashes[hit].view(np.int64))
                at, seeds = np.concatenate(at), np.concatenate(seeds)
                order = np.argsort(at, kind="stable")
                at, seeds = at[order], seeds[order]
                for part in np.split(np.arange(len(at)), np.nonzero(np.diff(at) > MARGIN)[0] + 1) if len(at) else []:
                    first = max(0, int(at[part[0]]) - MARGIN)
                    rows.append((doc, tokens[first:int(at[part[-1]]) + 2 * MARGIN].astype(np.int64), at[part] - first, seeds[part]))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema.types[0]), pa.array(columns[1], pa.list_(pa.int64())),
                 pa.array(columns[2], pa.list_(pa.int32())), pa.array(columns[3], pa.list_(pa.int64()))],
                names=["doc", "tokens", "places", "seeds"])

    numbers = T.ArrayType(T.LongType())
    return docs.mapInArrow(found, T.StructType([
        docs.schema["doc"], T.StructField("tokens", numbers), T.StructField("places", T.ArrayType(T.IntegerType())), T.StructField("seeds", numbers)]))


def benchmark_overlaps(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Passages of ``items`` that occur in ``docs``: ``id_col``, ``item_col`` and ``shared_words``.

    Every window of a text is hashed under fixed masks that may ignore one of its words, and joined
    to the items' hashes, so that every stretch that counts has a hit. Around each hit, the item is laid along the text: a stretch of at least
    ``LENGTH`` words (or the whole item) counts if a share of ``SHARE`` of its words agree. There is one
    row per document and item, with the most words shared.

    Texts far longer than memory aside, whole texts are searched. Items of fewer than five words match
    only word for word; null texts and those without words match nothing. Items with equal texts are each reported;
    repeated rows of documents give one result; null ids are kept. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
    texts = items.select(F.xxhash64("text").alias("key"), "text").where("text is not null").distinct()
    seeds = _item_seeds(texts).checkpoint()
    masks = sorted(r.mask for r in seeds.select("mask").distinct().collect())
    regions = _regions(docs, _seed_filter(seeds), masks).withColumn("region", F.xxhash64("tokens")).checkpoint()

    distinct = regions.groupBy("region").agg(F.first(F.struct("tokens", "places", "seeds")).alias("one")).select("region", "one.*")
    hits = distinct.select("region", F.explode(F.arrays_zip("places", "seeds")).alias("hit")).select(
        "region", "hit.places", F.col("hit.seeds").alias("seed"))
    laid = hits.join(seeds, "seed").select("region", "key", (F.col("places") - F.col("item_at")).alias("shift")).distinct()

    @F.pandas_udf("int")
    def shared(tokens: pd.Series, text: pd.Series, shift: pd.Series) -> pd.Series:
        known = _TokenNumbers()
        return pd.Series([overlap(t.astype(np.uint64), token_numbers(i, known), s) for t, i, s in zip(tokens, text, shift)])

    checked = (laid.join(distinct.select("region", "tokens"), "region").join(texts, "key")
               .select("region", "key", shared("tokens", "text", "shift").alias("shared_words")).where("shared_words > 0")
               .groupBy("region", "key").agg(F.max("shared_words").alias("shared_words")))
    named = checked.join(items.select("item", F.xxhash64("text").alias("key")), "key")
    return (regions.select("doc", "region").join(named, "region").groupBy("doc", "item")
            .agg(F.max("shared_words").alias("shared_words"))
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "shared_words"))


def without_benchmark(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id has no overlap with ``items``, with all their columns."""
    leaked = benchmark_overlaps(docs, items, id_col, text_col).select(F.col(id_col).alias("leaked")).distinct()
    return docs.join(leaked, docs[id_col].eqNullSafe(leaked["leaked"]), "left_anti")
