"""Token counts that follow edits: only the touched parts of a text are encoded again."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from airpanel.llm.lookup import Lookup

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LEAF_CHARS = 512
#: Pre-tokens never run from other characters into white space, so a text may be cut there.
CUT = re.compile(r"(?<=\S)(?=[^\S\x1c-\x1f])")


def load_ranks(path: str) -> dict[bytes, int]:
    """The byte-pair ranks of a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Counter(Lookup):
    """Counts a text's tokens under given byte-pair ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__(ranks)
        self.encoding = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> int:
        return len(self.encoding.encode_ordinary(text))


def cut_text(text: str) -> list[str]:
    """Parts of about ``LEAF_CHARS`` characters that end where a pre-token ends."""
    parts, start = [], 0
    while start < len(text):
        found = CUT.search(text, start + LEAF_CHARS) if start + LEAF_CHARS < len(text) else None
        end = found.start() if found else len(text)
        parts.append(text[start:end])
        start = end
    return parts


class SegmentTree:
    """Sums of characters and tokens over the leaves of one text."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.width = 1 << max(0, len(chars) - 1).bit_length()
        self.leaves = len(chars)
        fill = [0] * (self.width - len(chars))
        self.chars, self.tokens = [0] * self.width + chars + fill, [0] * self.width + tokens + fill
        for node in range(self.width - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where that leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.width
        self.chars[node], self.tokens[node] = chars, tokens
        while node := node // 2:
            self._add_up(node)

    def values(self) -> tuple[list[int], list[int]]:
        return tuple(side[self.width:self.width + self.leaves] for side in (self.chars, self.tokens))


def apply_edit(text: str, tree: SegmentTree, start: int, end: int, new: str, count: Counter) -> tuple[str, int]:
    """Replace ``text[start:end]`` by ``new``; returns the text and how many characters were encoded.

    The leaves with the characters just before and after the edit are encoded too, so that the
    region starts and ends where pre-tokens do. Its first leaf takes it whole and the others become empty,
    unless it is longer than three leaves: then it is cut into new ones, so that later edits stay cheap.
    """
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    edited = text[:start] + new + text[end:]
    if not tree.leaves:
        tree.__init__([0], [0])
    first, low = tree.find(max(0, start - 1))
    last, high = tree.find(end)
    high += tree.chars[last + tree.width]
    grown = len(new) - (end - start)
    region = edited[low:high + grown]
    if len(region) > 3 * LEAF_CHARS:
        parts = cut_text(region)
        chars, tokens = tree.values()
        chars[first:last + 1], tokens[first:last + 1] = map(len, parts), map(count, parts)
        tree.__init__(chars, tokens)
        return edited, len(region)
    for leaf in range(first + 1, last + 1):
        if tree.chars[leaf + tree.width]:
            tree.put(leaf, 0, 0)
    tree.put(first, len(region), count(region))
    return edited, len(region)


def count_tokens(docs: DataFrame, count: Counter, text_col: str = "text") -> DataFrame:
    """All rows and columns plus ``leaf_chars`` and ``leaf_tokens``: the leaves of each text's tree.

    A null text has null leaves, an empty one none. Columns of these names are replaced.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [None if t is None else cut_text(t) for t in batch.column(names.index(text_col)).to_pylist()]
            chars = [p and list(map(len, p)) if p is not None else None for p in parts]
            tokens = [None if p is None else list(map(count, p)) for p in parts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(x, pa.list_(pa.int32())) for x in (chars, tokens))], names=[*names, "leaf_chars", "leaf_tokens"])

    rest = docs.drop("leaf_chars", "leaf_tokens")
    names = rest.columns
    return rest.mapInArrow(counted, T.StructType([*rest.schema, *(T.StructField(n, T.ArrayType(T.IntegerType())) for n in ("leaf_chars", "leaf_tokens"))]))


def recount_edited(trees: DataFrame, count: Counter, edits_col: str = "edits", text_col: str = "text") -> DataFrame:
    """Apply each row's edits to its text and tree, without encoding the rest of the text.

    ``trees`` comes from :func:`count_tokens` and has a column ``edits_col``: an array of structs
    (start, end, text), each of which replaces the characters from start to end of the text as the
    edits before it left it. Places outside the text are moved to its ends; a null replacement is
    an empty one. Returns all other columns with the new text and leaves, plus ``encoded_chars``.
    Rows without edits pass unchanged; edits to a null text start from an empty one.
    """
    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, chars, tokens, edits = (batch.column(names.index(c)).to_pylist() for c in (text_col, "leaf_chars", "leaf_tokens", edits_col))
            again = []
            for row, changes in enumerate(edits):
                encoded = 0
                if changes:
                    text, tree = texts[row] or "", SegmentTree(chars[row] or [], tokens[row] or [])
                    for e in changes:
                        text, more = apply_edit(text, tree, e["start"] or 0, e["end"] or 0, e["text"] or "", count)
                        encoded += more
                    texts[row], (chars[row], tokens[row]) = text, tree.values()
                again.append(encoded)
            new = {text_col: pa.array(texts, pa.string()), "leaf_chars": pa.array(chars, pa.list_(pa.int32())),
                   "leaf_tokens": pa.array(tokens, pa.list_(pa.int32())), "encoded_chars": pa.array(again, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(names.index(n)) for n in out.names], names=out.names)

    rest = trees.drop("encoded_chars")
    names = rest.columns
    out = T.StructType([*rest.drop(edits_col).schema, T.StructField("encoded_chars", T.LongType())])
    return rest.mapInArrow(edited, out)
