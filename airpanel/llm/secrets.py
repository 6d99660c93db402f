"""Find secrets in texts: long tokens judged by a random forest that removes false findings."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.llm.lookup import Lookup

CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-]{16,}")
WORD_SHARE = 20_000  # a dictionary word makes up at least one in this many of all words
FIT_ROWS = 20_000  # labelled findings that a fit uses at most
NEAR = 40  # characters on either side that count as neighbouring words
NEIGHBOURS = {  # stems of words that speak for or against a secret
    "key_near": ("key", "token", "secret", "passw", "pwd", "auth", "credential", "bearer"),
    "sample_near": ("example", "sample", "dummy", "test", "placeholder", "changeme", "xxxx"),
    "digest_near": ("sha", "md5", "commit", "checksum", "digest", "uuid", "hash"),
}
SAMPLE_PATHS = ("test", "example", "fixture", "doc", "mock", "vendor")
FEATURES = ["size", "digit_share", "upper_share", "class_changes", "spread", "surprise", "covered", "path_depth", "sample_path",
            "assigned", *NEIGHBOURS]


class WordModel(Lookup):
    """Common words, and how likely one character follows another in them."""

    def __init__(self, words: dict[str, int]):
        super().__init__(words)
        self.words = {w for w in words if len(w) >= 3}
        self.longest = max(map(len, self.words), default=0)
        self.pairs: Counter = Counter()
        self.firsts: Counter = Counter()
        for word, count in words.items():
            for a, b in zip(word, word[1:]):
                self.pairs[a + b] += count
                self.firsts[a] += count

    def surprise(self, text: str) -> float:
        """Mean bits of a character, given the one before it."""
        text = text.lower()
        bits = [-math.log2((self.pairs[a + b] + 0.5) / (self.firsts[a] + 20)) for a, b in zip(text, text[1:])]
        return sum(bits) / max(1, len(bits))

    def covered(self, text: str) -> float:
        """Share of the characters that dictionary words cover, the longest word first from the left."""
        text, at, inside = text.lower(), 0, 0
        while at < len(text):
            size = next((n for n in range(min(self.longest, len(text) - at), 2, -1) if text[at:at + n] in self.words), 0)
            inside += size
            at += size or 1
        return inside / max(1, len(text))


def common_words(docs: DataFrame, text_col: str = "text") -> WordModel:
    """The words that make up at least one in ``WORD_SHARE`` of all, so never more than that many."""
    words = docs.select(F.explode(F.split(F.lower(F.col(text_col)), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    counts = words.groupBy("word").count().checkpoint()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return WordModel({w: n for w, n in counts.where(F.col("count") * WORD_SHARE >= total).collect()})


def _features(found: str, text: str, start: int, path: str, model: WordModel) -> list[float]:
    size = len(found)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in found]
    before, after = text[max(0, start - NEAR):start].lower(), text[start + size:start + size + NEAR].lower()
    around, path = before + " " + after, path.lower()
    counts = Counter(found)
    return [size, kinds.count("d") / size, kinds.count("u") / size, sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
            -sum(n / size * math.log2(n / size) for n in counts.values()), model.surprise(found), model.covered(found),
            path.count("/"), any(p in path for p in SAMPLE_PATHS), bool(re.search(r"[=:]\s*[\"']?$", before)),
            *(any(stem in around for stem in stems) for stems in NEIGHBOURS.values())]


def secret_candidates(docs: DataFrame, model: WordModel, id_col: str = "doc_id", text_col: str = "text",
                      path_col: str | None = None) -> DataFrame:
    """Every token of at least 16 key characters: ``id_col``, ``start``, ``length`` and the forest's features.

    ``path_col`` names where a text comes from; null counts as an empty path. Null and empty texts have
    no candidates; repeated rows each have theirs; other columns are ignored.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, path in zip(*(c.to_pylist() for c in batch.columns)):
                for m in CANDIDATE.finditer(text or ""):
                    rows.append((doc, m.start(), len(m[0]), *map(float, _features(m[0], text, m.start(), path or "", model))))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=schema)

    kind = docs.schema[id_col].dataType.simpleString()
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                         (F.col(path_col) if path_col else F.lit(None)).cast("string").alias("path"))
    arrow = pa.schema([("start", pa.int32()), ("length", pa.int32()), *((f, pa.float64()) for f in FEATURES)])
    schema = pa.schema([pa.field(id_col, _arrow_type(docs, id_col)), *arrow])
    return chosen.mapInArrow(found, f"`{id_col}` {kind}, start int, length int, " + ", ".join(f"{f} double" for f in FEATURES))


def _arrow_type(docs: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(docs.schema[column].dataType)


def fit_forest(candidates: DataFrame, findings: DataFrame, id_col: str = "doc_id",
               seed: int = 5) -> RandomForestClassificationModel | None:
    """Train on labelled findings: ``id_col``, ``start`` and ``secret`` (true or false), joined to their candidates.

    Uses the ``FIT_ROWS`` findings with the smallest hashes of their places. Without findings of both
    kinds there is no forest.
    """
    sample = findings.where("secret is not null").orderBy(F.xxhash64(id_col, "start"), id_col, "start").limit(FIT_ROWS)
    rows = candidates.join(F.broadcast(sample), [id_col, "start"]).select(*FEATURES, F.col("secret").cast("double").alias("label"))
    rows = rows.repartition(8).checkpoint()
    if rows.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=30, maxDepth=6, seed=seed).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))


def find_secrets(candidates: DataFrame, forest: RandomForestClassificationModel | None, id_col: str = "doc_id",
                 threshold: float = 0.5) -> DataFrame:
    """The candidates that the forest takes for secrets: ``id_col``, ``start``, ``length``, ``score``.

    Without a forest, no candidate is removed and the scores are null.
    """
    if forest is None:
        return candidates.select(id_col, "start", "length", F.lit(None).cast("double").alias("score"))
    scored = forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates))
    return scored.select(id_col, "start", "length", vector_to_array("probability")[1].alias("score")).where(F.col("score") >= threshold)
