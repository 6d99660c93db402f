"""Shards of equal row counts, cut from the documents' order along a Hilbert curve over metadata."""

from __future__ import annotations

from functools import cache
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 4  # of each dimension's quantile number
ROWS_AT_ONCE = 100_000  # rows that are numbered in one group
TEXT_BYTES = 6  # of a string's order, after the prefix that all values share


def hilbert_position(cell: tuple[int, ...], bits: int) -> int:
    """Place of a cell on the Hilbert curve that fills a grid of 2**bits cells a side."""
    x = list(cell)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            if x[i] >> level & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = 0
    for level in range(bits - 1, 0, -1):
        if x[-1] >> level & 1:
            flip ^= (1 << level) - 1
    x = [v ^ flip for v in x]
    place = 0
    for level in range(bits - 1, -1, -1):
        for v in x:
            place = place << 1 | v >> level & 1
    return place


@cache
def _curve(dims: int) -> str:
    return ",".join(str(hilbert_position(cell, BITS)) for cell in product(range(1 << BITS), repeat=dims))


def _ordered_number(docs: DataFrame, dims: list[str]) -> dict[str, Column]:
    """Each dimension as a double in the order of its values (strings by their first distinct bytes)."""
    texts = [d for d in dims if isinstance(docs.schema[d].dataType, T.StringType)]
    out = {d: F.col(d).cast("double") for d in dims if d not in texts}
    if texts:
        ends = docs.agg(*[f(F.encode(d, "utf-8")).alias(f"{k}{i}") for i, d in enumerate(texts)
                          for k, f in (("low", F.min), ("high", F.max))]).first()
        for i, d in enumerate(texts):
            low, high = bytes(ends[f"low{i}"] or b""), bytes(ends[f"high{i}"] or b"")
            same = next((k for k, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
            rest = F.hex(F.substring(F.encode(d, "utf-8"), same + 1, TEXT_BYTES))
            out[d] = F.conv(F.rpad(rest, 2 * TEXT_BYTES, "0"), 16, 10).cast("double")
    return out


def curve_order(docs: DataFrame, dims: list[str]) -> Column:
    """Place on the curve of a row's cell, from the quantile of each of its ``dims`` (null: the first)."""
    numbers = _ordered_number(docs, dims)
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = docs.agg(*[F.percentile_approx(numbers[d], shares).alias(f"c{i}") for i, d in enumerate(dims)]).first()
    cell = F.lit(0)
    for i, d in enumerate(dims):
        above = [F.when(numbers[d] > F.lit(cut), 1).otherwise(0) for cut in sorted(set(cuts[f"c{i}"] or []))]
        cell = cell * (1 << BITS) + sum(above, F.lit(0))
    return F.split(F.lit(_curve(len(dims))), ",").cast("array<int>")[cell]


def hilbert_shards(docs: DataFrame, shards: int, dims: list[str],
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` runs along the curve, so files prune by any of ``dims``.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32`` (null for a null
    text), ``shard`` and ``slot`` (place within the shard, from 0). Row counts of shards differ by at
    most one. Rows of one cell are ordered by the id's hash; a cell of any size is numbered in
    groups of about ``ROWS_AT_ONCE`` rows, whose offsets come from counts.

    Nulls in a dimension count as its lowest value. Null ids and repeated rows are rows like any
    other. With fewer rows than shards, some shards stay empty. Other columns are ignored.
    """
    place = curve_order(docs, dims)
    counts = docs.groupBy(place.alias("place")).count()
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cells = counts.select(
        "place", F.ceil(F.col("count") / ROWS_AT_ONCE).alias("groups"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("cell_start"))
    total = docs.count()

    mixed = F.xxhash64(F.col(id_col))
    text = F.col(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"), place.alias("place"), mixed.alias("mixed"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"))
    rows = rows.join(F.broadcast(cells), "place").withColumn("group", F.pmod("mixed", "groups"))
    in_cell = Window.partitionBy("place").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = docs.select(place.alias("place"), mixed.alias("mixed")).join(F.broadcast(cells), "place")
    starts = (sizes.groupBy("place", F.pmod("mixed", "groups").alias("group"), "cell_start").count()
              .select("place", "group", (F.col("cell_start") + F.coalesce(F.sum("count").over(in_cell), F.lit(0))).alias("start")))
    in_group = Window.partitionBy("place", "group").orderBy("mixed", "id", "text_crc32")
    ranked = rows.withColumn("nth", F.row_number().over(in_group)).join(starts, ["place", "group"]).withColumn(
        "rank", F.col("start") + F.col("nth") - 1)
    shard = F.expr(f"rank * {shards} div {max(total, 1)}L")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard.cast("int")).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("rank") - first).cast("long").alias("slot"))
