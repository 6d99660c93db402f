"""Piece encoding against a full dynamic programme, and exact round trips."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from airpanel.llm.pieces import PieceVocabulary, decode_ids, encode_texts
from airpanel.llm.queries import piece_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return piece_vocabulary()


def best_score(v, text):
    best = [0.0] + [-1e300] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(max(0, end - v.longest), end):
            piece = v.pieces.get(text[start:end])
            if piece:
                best[end] = max(best[end], best[start] + piece[1])
        if text[end - 1] not in v.pieces:
            best[end] = max(best[end], best[end - 1] + v.unknown)
    return best[-1]


def score(v, ids):
    scores, total, left = {i: s for i, s in v.pieces.values()}, 0.0, 0
    for i in ids:
        if i in scores:
            total += scores[i]
        else:
            first = v.texts[i][0]
            total += v.unknown if first < 128 or first >= 192 else 0
    return total


def test_windowed_path_is_as_good_as_the_full_one(vocabulary):
    rng = random.Random(6)
    for _ in range(200):
        text = "".join(rng.choice("aeinrst thé▁\n漢") for _ in range(rng.randint(1, 400))).replace(" ", rng.choice(["", " "]))
        assert score(vocabulary, vocabulary.best_path(text)) == pytest.approx(best_score(vocabulary, text))


def test_long_runs_take_time_in_proportion(vocabulary):
    looks = []
    meeting = vocabulary._meeting
    vocabulary._meeting = lambda scored, settled, end: looks.append(end - settled) or meeting(scored, settled, end)
    try:
        ids = vocabulary.best_path("-" * 50_000)
    finally:
        del vocabulary._meeting
    assert vocabulary.decode(np.array([vocabulary.pieces[" "][0], *ids])) == "-" * 50_000
    assert sum(looks) < 4 * 50_000  # characters followed back, all attempts together


def test_number_of_ids_is_near_the_merging_encoders(vocabulary):
    text = "The committee will publish its findings in the spring, after another round of interviews. " * 3
    merged = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).encode(text)
    assert len(vocabulary.encode(text)) <= 1.02 * len(merged)


def test_pieces_across_spaces_are_found():
    v = PieceVocabulary({"a": (0, -3.0), " ": (1, -3.0), "a a": (2, -1.0)}, list(range(10, 266)))
    assert v.encode("a a").tolist() == [1, 2] and v.decode(v.encode("a a")) == "a a"


def test_round_trip_in_tables(spark, vocabulary):
    texts = [None, "", " ", "  two  spaces ", "▁mark\tand\r\nlines\x00", "漢字 😀 é", "x" * 30_000, "word " * 5000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "piece_ids_of")
    back = decode_ids(encode_texts(rows, vocabulary), vocabulary).collect()
    assert [r.decoded for r in sorted(back)] == texts
    assert {r.piece_ids_of: r.piece_ids for r in back}[0] is None and not {r.piece_ids_of: r.piece_ids for r in back}[1]
    assert encode_texts(rows.limit(0), vocabulary).count() == 0
    assert vocabulary.decode(np.array([], np.int32)) == ""
