"""Near-duplicate documents by SimHash fingerprints, matched through Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.llm.components import connected_components

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, of the binary Golay code
SEGMENTS = ((42, 22), (21, 21), (0, 21))  # shift and width of the fingerprint's three segments
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[: max(1, len(words) - shingle + 1)]
    ends = ends[min(shingle, len(words)) - 1:] - 1
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42)
                           for s, e in zip(starts[part].tolist(), ends[part].tolist())], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and its text's ``fingerprint`` as a signed long, one row per document."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             names=[id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(id_col, F.col(text_col).cast("string"))
            .mapInArrow(hashed, f"`{id_col}` {kind}, fingerprint bigint"))


@cache
def _codewords_near() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the error to the nearest codeword, and all errors of up to four bits (padded).

    Every 23-bit word lies within three bits of exactly one codeword. A word one bit away from it
    lies within four bits of that same codeword.
    """
    def syndrome(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    single = [syndrome(1 << bit) for bit in range(23)]
    errors: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            at = 0
            for bit in bits:
                at ^= single[bit]
            errors[at].append(sum(1 << bit for bit in bits))
    width = max(map(len, errors))
    return np.array([e[0] for e in errors]), np.array([e + e[:1] * (width - len(e)) for e in errors])


def _syndromes(words: np.ndarray) -> np.ndarray:
    left = words.copy()
    for bit in range(22, 10, -1):
        left ^= (left >> bit & 1) * (GENERATOR << (bit - 11))
    return left


def golay_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two (fingerprint x key) arrays: two fingerprints within four bits share a key across them.

    Four differing bits over three segments leave either two segments with at most one each, or
    one segment with none. In the first case, each fingerprint is decoded to its own codeword in
    one of the two segments and to all codewords near by in the other, the second array the other
    way round, so that both codeword indices agree. In the second case the plain segment agrees.
    """
    nearest, near = _codewords_near()
    unsigned = values.view(np.uint64)
    segments = [(unsigned >> np.uint64(s) & np.uint64((1 << w) - 1)).astype(np.int64) for s, w in SEGMENTS]
    own, close = [], []
    for segment in segments:
        at = _syndromes(segment)
        own.append((segment ^ nearest[at])[:, None] >> 11)
        close.append((segment[:, None] ^ near[at]) >> 11)
    left, right = [], []
    for table, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        left.append(table << 32 | own[i] << 12 | close[j])
        right.append(table << 32 | close[i] << 12 | own[j])
    for table, segment in enumerate(segments, 3):
        left.append((table << 32 | segment)[:, None])
        right.append((table << 32 | segment)[:, None])
    return np.hstack(left), np.hstack(right)


def _keyed(distinct: DataFrame) -> DataFrame:
    """Each fingerprint under each of its keys, with the side of the match it serves."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for side, keys in enumerate(golay_keys(values)):
                keys = np.sort(keys, axis=1)
                fresh = np.hstack((np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1]))
                rows, _ = np.nonzero(fresh)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[fresh]), pa.array(values[rows]), pa.array(np.full(len(rows), side, np.int8))],
                    names=["key", "fingerprint", "side"])

    return distinct.select("fingerprint").mapInArrow(keyed, "key bigint, fingerprint bigint, side tinyint")


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose fingerprints link at ``max_bits`` (up to 4) or fewer differing bits.

    Returns one row per document: ``id_col``, ``fingerprint`` (signed long) and ``component_id``,
    the smallest id reachable over links, the document itself included. Equal fingerprints are one
    node, so exact copies never meet in pairs. Under each key, all fingerprints are first compared
    with the smallest and the largest one alone, which joins a large family of near copies with
    few rows; only fingerprints still in different components are then compared with each other.

    Null and empty texts have fingerprint 0 and are linked like any other. Documents with a null id
    take part and get the smallest id of their group (null, if it has none). Repeated rows each
    get a row. Other columns are ignored. An empty table gives an empty result.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("Golay keys find fingerprints that differ in at most 4 bits")
    marked = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    distinct = marked.select("fingerprint").distinct()
    keyed = _keyed(distinct).checkpoint()

    ends = keyed.groupBy("key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low < high")
    near_end = " or ".join(f"fingerprint <> {end} and bit_count(fingerprint ^ {end}) <= {max_bits}" for end in ("low", "high"))
    ended = keyed.select("key", "fingerprint").join(ends, (keyed["key"] == ends["key"]) & F.expr(near_end))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    links = ended.select(F.col("fingerprint").alias("a"), F.explode(F.array("low", "high")).alias("b")).where(
        "a <> b").where(apart).distinct().checkpoint()
    found = connected_components(links, "a", "b").checkpoint()

    placed = keyed.join(found, keyed["fingerprint"] == found["node"], "left").select(
        "key", "side", "fingerprint", F.coalesce("component", "fingerprint").alias("part"))
    left = placed.where("side = 0").select("key", F.col("fingerprint").alias("a"), F.col("part").alias("part_a"))
    right = placed.where("side = 1").select("key", F.col("fingerprint").alias("b"), F.col("part").alias("part_b"))
    across = left.join(right, (left["key"] == right["key"]) & (F.col("part_a") < F.col("part_b")) & apart)
    parts = connected_components(links.union(across.select("part_a", "part_b").distinct()).union(
        found.select("node", "component")), "a", "b")
    grouped = marked.join(parts, marked["fingerprint"] == parts["node"], "left").select(
        id_col, "fingerprint", F.coalesce("component", "fingerprint").alias("part"))
    smallest = grouped.groupBy("part").agg(F.min(id_col).alias("component_id"))
    return grouped.join(smallest, "part").select(id_col, "fingerprint", "component_id")
