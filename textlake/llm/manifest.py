"""A Merkle tree over a dataset, with a proof for every row that is kept up while rows are appended.

Each part of the dataset (a source, say) has a tree over its rows, and one more
tree stands over the parts' roots.  A node is the SHA-256 of up to three
digests of the level below.  A row's ``proof`` lists, level by level, the
digests left and right of its own way to the root: whoever holds the root can
check one row with it and needs no other row.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlake.llm.numbering import number_sorted
from textlake.session import work_root

ARITY = 3
# Rows are appended in blocks of ARITY ** BLOCK_LEVELS, one block at a time in a task.
BLOCK_LEVELS = 6
STEP = "struct<left:string,right:string>"
_PROOF = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values as text, each with its byte count in front; a null is ``-``.

    The byte counts keep values apart: no two different rows hash the same text.
    """
    values = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


class OpenTree:
    """A hash tree that grows by appending, with a witness for every leaf.

    ``open`` holds the nodes of each level that still wait for siblings.  Once
    a run of siblings is complete, every leaf below it gets the siblings of its
    own node as the next step of its witness, and the run becomes one node of
    the level above.
    """

    def __init__(self) -> None:
        self.open: list[list[tuple[str, int, int]]] = [[]]
        self.witnesses: list[list[tuple[str, str]]] = []

    def append(self, digest: str) -> None:
        leaf = len(self.witnesses)
        self.witnesses.append([])
        self._add(0, (digest, leaf, leaf + 1))

    def _add(self, level: int, node: tuple[str, int, int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == ARITY:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _, _ in run]
        for i, (_, first, end) in enumerate(run):
            step = ("".join(digests[:i]), "".join(digests[i + 1 :]))
            for witness in self.witnesses[first:end]:
                witness.append(step)
        parent = hashlib.sha256("".join(digests).encode()).hexdigest()
        self._add(level + 1, (parent, run[0][1], run[-1][2]))

    def finish(self, levels: int | None = None) -> str:
        """Close the incomplete runs and return the root, or the one node at height ``levels``."""
        level = 0
        while level < levels if levels is not None else sum(map(len, self.open)) > 1:
            if self.open[level]:
                self._close(level)
            level += 1
        return next(run[0][0] for run in reversed(self.open) if run)


def _append_block(block: pa.Table, levels: int) -> pa.Table:
    block = block.sort_by("_place")
    tree = OpenTree()
    for digest in block["_digest"].to_pylist():
        tree.append(digest)
    whole = block["_size"][0].as_py() <= ARITY**levels
    top = tree.finish(None if whole else levels)
    block = block.append_column("_top", pa.array([top] * len(block), pa.string()))
    return block.append_column("_steps", pa.array(tree.witnesses, _PROOF))


def _grow(nodes: DataFrame, levels: int) -> DataFrame:
    """Add ``_top``, the root of each node's tree, and ``_steps``, its way there.

    ``nodes`` has ``_tree``, ``_place`` in the tree, ``_size`` of the tree and
    ``_digest``.  Blocks grow side by side; their tops are then appended to the
    tree in the same way, and what that adds to a block's witness extends the
    witness of every node in it.
    """
    span = ARITY**levels
    block = F.floor(F.col("_place") / span)
    added = T.StructType.fromDDL(f"_top string, _steps array<{STEP}>")
    schema = T.StructType([*nodes.withColumn("_block", block).schema, *added])
    blocks = nodes.withColumn("_block", block).groupBy("_tree", "_block")
    grown = blocks.applyInArrow(lambda rows: _append_block(rows, levels), schema).checkpoint()
    if not grown.where(F.col("_size") > span).isEmpty():
        tops = grown.where((F.col("_place") % span == 0) & (F.col("_size") > span)).select(
            "_tree", F.col("_block").alias("_place"), F.ceil(F.col("_size") / span).alias("_size"), F.col("_top").alias("_digest")
        )
        further = _grow(tops, levels).select(
            F.col("_tree").alias("_in"), F.col("_place").alias("_of"), F.col("_top").alias("_above"), F.col("_steps").alias("_more")
        )
        grown = grown.join(further, F.col("_tree").eqNullSafe(F.col("_in")) & (F.col("_block") == F.col("_of")), "left")
        more = F.coalesce("_more", F.expr(f"CAST(array() AS array<{STEP}>)"))
        grown = grown.withColumn("_steps", F.concat("_steps", more)).withColumn("_top", F.coalesce("_above", "_top"))
    return grown.drop("_block", "_in", "_of", "_above", "_more")


def _trees(rows: DataFrame, tree: str, keys: list[str], digest: str, levels: int) -> DataFrame:
    numbered = number_sorted(rows, [*keys, digest], tree, "_place", "_size")
    grown = _grow(numbered.withColumns({"_tree": F.col(tree), "_digest": F.col(digest)}), levels)
    return grown.drop("_tree", "_place", "_size", "_digest")


def build_manifest(
    rows: DataFrame, keys: list[str], part: str = "source", digest: str = "leaf", block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that carry a ``digest``.

    Within a ``part`` the leaves follow ``keys``, and the parts follow their
    names (nulls first, then UTF-8 bytes); a null part is a part of its own.
    Rows equal in all keys follow their digests, so repeated rows do no harm.
    Rows without a digest are left out.  No rows give no rows.  Leave texts
    out of ``rows``: the digest stands for them.  Input columns with the added
    names are replaced.
    """
    work_root(rows.sparkSession)
    rows = rows.drop("subroot", "root", "proof").where(F.col(digest).isNotNull())
    leaves = _trees(rows, part, keys, digest, block_levels).withColumnsRenamed({"_top": "subroot", "_steps": "_own"})
    parts = leaves.select(F.col(part).alias("_part"), "subroot").distinct().withColumn("_all", F.lit(0))
    above = _trees(parts, "_all", ["_part"], "subroot", block_levels).select("_part", F.col("_top").alias("root"), "_steps")
    joined = leaves.join(above, F.col(part).eqNullSafe(F.col("_part")))
    return joined.withColumn("proof", F.concat("_own", "_steps")).drop("_part", "_own", "_steps")


def folded(digest: Column, proof: Column) -> Column:
    """The root that a digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda d, step: F.sha2(F.concat(step["left"], d, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """One SHA-256 over all digests of a proof."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda step: F.concat(step["left"], step["right"]))), 256)


def audit(manifest: DataFrame, copy: DataFrame, key: str, digest: str = "leaf") -> DataFrame:
    """Check a copy of the dataset against its manifest: add ``folded_root`` and ``verified``.

    ``copy`` has one row per ``key`` with the ``digest`` worked out anew.  A row
    that the copy lacks has a null ``folded_root`` and is not verified; rows
    that only the copy has do not appear.
    """
    now = copy.select(F.col(key).alias("_key"), F.col(digest).alias("_now"))
    found = manifest.drop("folded_root", "verified").join(now, F.col(key) == F.col("_key"), "left")
    found = found.withColumn("folded_root", folded(F.col("_now"), F.col("proof"))).drop("_key", "_now")
    return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
