"""Shards: equal counts, gapless slots, a curve without jumps, and files that prune."""

from itertools import product

from airpanel.llm.shard import hilbert_position, hilbert_shards


def test_curve_visits_neighbouring_cells():
    for dims, bits in ((2, 4), (3, 3)):
        cells = sorted(product(range(1 << bits), repeat=dims), key=lambda c: hilbert_position(c, bits))
        assert [hilbert_position(c, bits) for c in cells] == list(range(len(cells)))
        assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(cells, cells[1:]))


def test_counts_slots_and_odd_rows(spark):
    rows = [(i, "é" * (i % 7) if i % 5 else None, "hot" if i % 3 else f"s{i}", i % 50) for i in range(1003)] + [(None, "x", None, None), (7, "x", "hot", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = hilbert_shards(docs, 8, ["source", "size"]).collect()
    assert len(found) == 1005
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} <= {125, 126}
    assert {r.doc_id: r.size for r in found}[6] == 2 * 6 + 1
    assert hilbert_shards(docs.limit(0), 8, ["source", "size"]).count() == 0
    assert hilbert_shards(docs.limit(3), 8, ["source", "size"]).count() == 3
