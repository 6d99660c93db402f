"""Token counts after edits against a fresh encoding of the edited text."""

import os
import random

import pytest

from airpanel.llm.token_counts import Counter, SegmentTree, apply_edit, count_tokens, cut_text, load_ranks, recount_edited


@pytest.fixture(scope="module")
def count():
    return Counter(load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


def test_counts_stay_exact_over_many_edits(count):
    rng = random.Random(9)
    alphabet = ["don't ", "word", " ", "  ", "\n", "\x1c", "12", "é!", "...", "\t x"]
    for _ in range(40):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 2000)))
        parts = cut_text(text)
        tree = SegmentTree([len(p) for p in parts], [count(p) for p in parts])
        assert tree.tokens[1] == count(text)
        for _ in range(12):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 5, 900]))
            new = "".join(rng.choice(alphabet) for _ in range(rng.choice([0, 1, 3, 6, 1500])))
            want = text[:start] + new + text[end:]
            text, _ = apply_edit(text, tree, start, end, new, count)
            assert text == want and tree.tokens[1] == count(text) and tree.chars[1] == len(text)


def test_a_small_edit_inside_a_large_insert_stays_small(count):
    tree = SegmentTree([10], [count("some words")])
    text, _ = apply_edit("some words", tree, 4, 4, " more words" * 20_000, count)
    for place in (100_000, 3, len(text)):
        text, encoded = apply_edit(text, tree, place, place, "x", count)
        assert encoded < 2000 and tree.tokens[1] == count(text) and tree.chars[1] == len(text)


def test_only_touched_parts_are_encoded_in_tables(spark, count):
    rows = [(1, "some words " * 5000, [(20_000, 20_004, "other")]), (2, None, None), (3, "", [(5, 9, "new text")]), (4, None, [(0, 0, None)]),
            (5, "kept", [])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>")
    found = {r.doc_id: r for r in recount_edited(count_tokens(docs, count), count).collect()}
    assert sum(found[1].leaf_tokens) == count(found[1].text) and found[1].encoded_chars < 2000
    assert found[2].text is None and found[2].leaf_tokens is None
    assert found[3].text == "new text" and sum(found[3].leaf_tokens) == 2
    assert found[4].text == "" and found[5].text == "kept"
    assert recount_edited(count_tokens(docs.limit(0), count), count).count() == 0
