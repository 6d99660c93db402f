"""Removed passages against a comparison of all windows."""

import random
from collections import Counter

import numpy as np
import pytest

from airpanel.llm import substrings
from airpanel.llm.substrings import run_hashes, without_repeated_passages


def brute_force(docs, length):
    texts = [(text or "").encode().split() for _, text in docs]
    windows = Counter(tuple(t[i:i + length]) for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc, _), words in zip(docs, texts):
        gone = {i + j for i in range(len(words) - length + 1) if windows[tuple(words[i:i + length])] > 1 for j in range(length)}
        out.append((repr(doc), len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out)


@pytest.mark.parametrize("length, largest", [(7, substrings.LARGEST), (8, 4), (1, substrings.LARGEST)])
def test_equals_all_windows(spark, monkeypatch, length, largest):
    monkeypatch.setattr(substrings, "LARGEST", largest)  # a sketch of 4 bytes takes every window for repeated
    rng = random.Random(length)
    passages = [[f"w{rng.randrange(40)}" for _ in range(rng.randint(3, 25))] for _ in range(12)]
    docs = []
    for doc in range(150):
        words = [w for _ in range(rng.randint(0, 5)) for w in (rng.choice(passages) if rng.random() < 0.4 else [f"x{rng.randrange(3000)}" for _ in range(9)])]
        docs.append((doc, "  \t".join(words)))
    docs += [(200, "a " * 60), (201, "b a " * 30), (None, "c\x0bc\x0cc " * 3), (202, None), (203, ""), (204, " \n"), (205, "é ß 日本 " * 8), docs[3], docs[3]]
    table = spark.createDataFrame([(*d, "text") for d in docs], "doc_id long, text string, doc string").repartition(5)
    found = without_repeated_passages(table, length).collect()
    assert sorted((repr(r.doc_id), r.n_words, r.n_removed, r.kept) for r in found) == brute_force(docs, length)
    assert without_repeated_passages(table.limit(0), length).count() == 0


def test_runs_of_equal_words_have_equal_hashes():
    words = np.random.default_rng(1).integers(0, 3, 2000).astype(np.uint64)
    for length in (1, 2, 3, 5, 18, 35):
        hashes = run_hashes(words, length)
        runs = {tuple(words[i:i + length].tolist()): hashes[i] for i in range(len(words) - length + 1)}
        assert len(hashes) == len(words) - length + 1 and len(set(runs.values())) == len(runs)
        assert all(hashes[i] == runs[tuple(words[i:i + length].tolist())] for i in range(len(hashes)))


def test_long_texts_in_parts(monkeypatch):
    words = [f"w{i}" for i in range(90)]
    text, sketch = " ".join(words[:40] + words[20:80]), np.full((substrings.ROWS, 8), 255, np.uint8)
    single = np.array([i for i in range(94) if not (20 <= i <= 33 or 40 <= i <= 53)])
    expected = (100, [w.encode() for w in words[:20] + words[40:80]])
    for size in (1, 5, 13, 1000):
        monkeypatch.setattr(substrings, "WORDS_AT_ONCE", size)
        assert substrings._kept_words(text, 7, sketch, single) == expected
