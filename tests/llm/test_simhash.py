"""Near-duplicate groups against a comparison of all fingerprints."""

import random

import numpy as np
import xxhash

from airpanel.llm.simhash import fingerprint, golay_keys, near_duplicates


def test_fingerprint_follows_its_definition():
    text = "Ä b\x0bC d  e\nf"
    words = ["Ä", "b", "c", "d", "e", "f"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(3)]
    assert fingerprint(text, 4) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert fingerprint("A b", 4) == xxhash.xxh64_intdigest(b"a b", 42)
    assert fingerprint(" \t", 4) == fingerprint(None, 4) == 0


def test_any_two_within_four_bits_share_a_key():
    rng = random.Random(1)
    a = [rng.getrandbits(64) for _ in range(4000)]
    b = [x ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4))) for x in a]
    left, _ = golay_keys(np.array(a, np.uint64).view(np.int64))
    _, right = golay_keys(np.array(b, np.uint64).view(np.int64))
    assert all(set(x) & set(y) for x, y in zip(left.tolist(), right.tolist()))


def test_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    bases = [[f"w{rng.randrange(500)}" for _ in range(rng.randint(0, 120))] for _ in range(20)]
    rows = []
    for doc in range(150):
        words = list(rng.choice(bases))
        if words:
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = "new"
        rows.append((doc, " ".join(words)))
    rows += [(150, None), (151, "")]
    group = {doc: doc for doc, _ in rows}
    prints = {doc: fingerprint(text, 4) for doc, text in rows}
    for a in group:
        for b in group:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 4).collect()
    assert {r.doc_id: r.component_id for r in found} == group and len(found) == len(rows)
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string"), 4, 4).count() == 0
