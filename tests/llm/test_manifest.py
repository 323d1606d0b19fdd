"""Manifests against a plain hash tree built level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from textlake.llm import manifest as m


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and each leaf's siblings joined level by level."""
    level, members, seen = leaves, [[i] for i in range(len(leaves))], [""] * len(leaves)
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    seen[leaf] += "".join(level[k] for k in run if k != i)
        level, members = [h(*(level[i] for i in run)) for run in runs], [[x for i in run for x in members[i]] for run in runs]
    return level[0], seen


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_roots_and_proofs(spark, levels):
    sizes = {None: 1, "": 3, "a": 31, "b": 9, "É": 2, "z": 10, "zz": 4}
    rows = [(100 * p + i, s, h(str(i), str(s)), "old") for p, (s, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [rows[5], rows[5]]  # repeated rows
    table = spark.createDataFrame(rows[::-1], "doc_id int, source string, leaf string, root string")
    got = m.build_manifest(table, ["doc_id"], block_levels=levels)
    got = got.select("*", m.folded(F.col("leaf"), F.col("proof")).alias("again"), m.proof_digest(F.col("proof")).alias("digest")).collect()
    parts = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, leaf in sorted((r[0], r[2]) for r in rows if r[1] == s)]) for s in sizes}
    root, above = plain_tree([trees[s][0] for s in parts])
    want = []
    for s in sizes:
        own = sorted(r[:3] for r in rows if r[1] == s)
        want += [(*r, trees[s][0], root, h(seen + above[parts.index(s)])) for r, seen in zip(own, trees[s][1])]
    assert sorted((r.doc_id, str(r.source), r.leaf, r.subroot, r.root, r.digest) for r in got) == sorted((a, str(b), *c) for a, b, *c in want)
    assert all(r.again == root for r in got)


def test_row_digest_keeps_values_apart(spark):
    rows = spark.createDataFrame([("é", None), ("", "-"), (None, "")], "a string, b string")
    assert [r[0] for r in rows.select(m.row_digest(F.col("a"), F.col("b"))).collect()] == [h("2:é-"), h("0:1:-"), h("-0:")]


def test_audit_finds_changed_and_missing_rows(spark):
    rows = spark.createDataFrame([(i, "a", h(str(i))) for i in range(5)], "doc_id int, source string, leaf string")
    copy = rows.where("doc_id != 1").withColumn("leaf", F.when(F.col("doc_id") == 3, "x").otherwise(F.col("leaf")))
    checked = {r.doc_id: r.verified for r in m.audit(m.build_manifest(rows, ["doc_id"]), copy, "doc_id").collect()}
    assert checked == {0: True, 1: False, 2: True, 3: False, 4: True}


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, None, "d1")], "doc_id int, source string, leaf string")
    row = m.build_manifest(one, ["doc_id"]).first()
    assert (row.subroot, row.root, row.proof) == ("d1", "d1", [])
    assert m.build_manifest(one.limit(0), ["doc_id"]).count() == 0
