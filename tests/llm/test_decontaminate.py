"""Benchmark passages in texts, exact and with replaced words."""

import random
from itertools import combinations

import numpy as np

from airpanel.llm.decontaminate import benchmark_overlaps, item_masks, overlap, seed_hashes, without_benchmark


def test_finds_copies_with_replaced_words_only(spark):
    rng = random.Random(4)

    def words(count):
        return [f"w{rng.randrange(3000)}" for _ in range(count)]

    items = {i: words(rng.randint(12, 50)) for i in range(30)}
    docs, want = [], set()
    for doc in range(90):
        text = words(rng.randint(0, 300))
        if doc % 3 == 0:
            item = rng.choice(list(items))
            passage = list(items[item])
            for place in range(rng.randint(3, 8), len(passage), 12):
                passage[place] = "replaced"
            text[len(text) // 2:len(text) // 2] = passage
            want.add((doc, item))
        docs.append((doc, " ".join(text).upper()))
    docs = spark.createDataFrame([*docs, (None, None), (91, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(None, None), (40, "too short")], "item_id long, text string")
    found = benchmark_overlaps(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert {r.doc_id for r in without_benchmark(docs, bench).collect()} == {None, 91, *(d for d in range(90) if d % 3)}
    assert without_benchmark(docs, bench.limit(0)).count() == 92
    assert benchmark_overlaps(docs.limit(0), bench).count() == 0


def test_every_accepted_overlap_has_a_hit():
    """All replacements up to the limit; a longer overlap holds one of 13 to 25 words that is accepted too."""
    for size in range(1, 26):
        item = np.arange(1, size + 1, dtype=np.uint64)
        masks = item_masks(size)
        wanted = list(seed_hashes(item, masks))
        places = np.array(list(combinations(range(size), size // 5)), int)
        texts = np.tile(item, (len(places), 1))
        np.put_along_axis(texts, places, np.uint64(999), axis=1)
        assert overlap(texts[0], item, 0) == overlap(texts[-1], item, 0) == size - size // 5
        found = np.zeros(len(texts), bool)
        for hashes, want in zip(seed_hashes(texts.ravel(), masks), wanted):
            found |= (hashes[np.arange(len(texts))[:, None] * size + np.arange(len(want))] == want).any(axis=1)
        assert found.all(), size


def test_finds_overlaps_at_the_limit_and_short_items(spark):
    sizes = (1, 2, 3, 4, 5, 9, 10, 13, 15, 20, 47, 200)
    items = {n: [f"i{n}w{k}" for k in range(n)] for n in sizes}
    docs = []
    for n, item in items.items():
        fifth = ["replaced" if n >= 5 and k % 5 == 4 else w for k, w in enumerate(item)]
        third = ["replaced" if k % 3 == 1 else w for k, w in enumerate(item)]
        docs += [(n, " ".join(["before", *fifth, "after"])), (-n, " ".join(["before", *third, "after"]))]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.shared_words for r in benchmark_overlaps(docs, bench).collect()}
    assert found == {(-1, 1): 1, **{(n, n): n - n // 5 for n in sizes}}
