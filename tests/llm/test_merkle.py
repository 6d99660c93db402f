"""The manifest against a tree built by hand, and proofs of changed rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from airpanel.llm.merkle import fold, manifest, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The top of a run-by-run tree, and each leaf's siblings from the bottom up."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at, leaves in enumerate(members):
            first = at - at % 8
            for leaf in leaves:
                proofs[leaf].append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 8])))
        members = [sum(members[i:i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def by_hand(rows):
    groups = {}
    for group, at, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((at, leaf))
    tops = {g: tree([leaf for _, leaf in some]) for g, some in groups.items()}
    root, upper = tree([top for top, _ in tops.values()])
    return sorted((repr(g), repr(at), leaf, tuple(proof + above), tops[g][0], root)
                  for (g, some), above in zip(groups.items(), upper) for (at, leaf), proof in zip(some, tops[g][1]))


@pytest.mark.parametrize("sizes", [{"b": 700, "a": 65, None: 9, "ä": 1, "Z": 8}, {"a": 1}, {"a": 3, "b": 1}, {str(i): i % 3 + 1 for i in range(20)}])
def test_equals_a_tree_by_hand(spark, sizes):
    rows = [(g, (i * 7) % n, sha(f"{g} {i}")) for g, n in sizes.items() for i in range(n)]
    rows += rows[:1] * 2 + [(next(iter(sizes)), None, sha("no place"))] * (len(rows) > 2)
    table = spark.createDataFrame([(*r, 1) for r in rows], "name string, at long, leaf string, tree int")
    found = manifest(table, "name", "at").collect()
    got = sorted((repr(r.name), repr(r.at), r.leaf, tuple(tuple(s) for s in r.proof), r.subroot, r.root) for r in found)
    assert got == by_hand(rows)


def test_only_changed_rows_miss_the_root(spark):
    rows = spark.createDataFrame([(i, "x", "Text" if i % 4 else None) for i in range(50)], "id long, lang string, text string")
    proven = manifest(rows.withColumn("leaf", row_digest(["id", "text"])), "lang", "id")
    later = proven.withColumn("text", F.expr("if(id in (5, 8), 'text', text)"))
    same = fold(row_digest(["id", "text"]), F.col("proof")) == F.col("root")
    assert {r.id for r in later.where(~same).collect()} == {5, 8}
    assert proven.where("id = 5").first().leaf == sha("1:54:Text") and proven.where("id = 8").first().leaf == sha("1:8-")
    assert manifest(rows.limit(0).withColumn("leaf", F.lit("")), "lang", "id").count() == 0
