"""A manifest of a dataset: one hash over all rows, and for each row a proof that it belongs to it.

Every group of rows has a hash tree over its leaves in order, and a tree above
the groups joins their roots. The trees are persistent: a changed leaf makes a
new version that has copies of the nodes between that leaf and the root and
shares all others. Nodes are worked on in aligned blocks, so a group of any
size is spread over many tasks: the tops of the blocks are the nodes of the next
tier, and a version that leaves its block goes on with the nodes beside its path
in the tiers above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audiencelab.session import materialize

_PATH = T.StructType([T.StructField("siblings", T.ArrayType(T.StringType())), T.StructField("turns", T.LongType())])


def leaf_hash(*columns: str | Column) -> Column:
    """SHA-256 of the values as text, each after its length in bytes and a colon; NULL is ``-``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def build_manifest(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "lang", height: int = 10) -> DataFrame:
    """One row for each leaf with its proof and, if it was changed, its version of the tree.

    ``leaves`` has the columns ``leaf`` (a hash in hexadecimal digits) and
    ``changed_leaf`` (the hash after a change, NULL if there was none). Two
    neighbours become the hash of both; a last node without a neighbour is
    hashed alone. Groups are ordered as text, leaves by id and hash, NULL first.
    A block holds up to 2 ** ``height`` nodes; it does not change the result.

    Returns ``id_col``, ``group_col`` (as text), ``leaf``, ``subroot`` (of the group),
    ``root``, ``siblings`` and ``turns`` (the proof, see ``fold``) and ``version``:
    the new nodes from the changed leaf to the new root, else NULL. Repeated rows
    have a leaf each. Other columns are left out.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))  # NULL sorts first
    rows = leaves.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col("leaf").alias("node"), "changed_leaf")
    tiers = _climb(_numbered(materialize(rows), "id", "node"), height)
    subroots = tiers[-1].select("tree", F.col("node").alias("subroot"))

    above_groups = _climb(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("subroot").alias("node")), "id"), height)
    top = above_groups[-1].select("tree", "place", F.array().cast("array<string>").alias("siblings"), F.lit(0).cast("long").alias("turns"), "node")
    proofs = _descend(above_groups, top, height)
    proofs = proofs.select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("place"), "siblings", "turns")

    root = (top.select("node").first() or [None])[0]
    proved = _descend(tiers, proofs, height).join(subroots, "tree")
    group = F.when(F.col("tree") != "", F.expr("substring(tree, 2)"))
    return proved.select(
        F.col("id").alias(id_col), group.alias(group_col), F.col("node").alias("leaf"), "subroot", F.lit(root).cast("string").alias("root"), "siblings", "turns", "version"
    )


def fold(leaf: Column, siblings: Column, turns: Column) -> Column:
    """The root that follows from a leaf and its proof.

    ``siblings`` are the nodes beside the path, from the leaf upwards, NULL where
    there is none. Bit k of ``turns`` is 1 if the path's node on level k is the right one.
    """

    def up(state: Column, sibling: Column) -> Column:
        left = state["turns"] % 2 == 1
        pair = F.when(sibling.isNull(), state["node"]).when(left, F.concat(sibling, state["node"])).otherwise(F.concat(state["node"], sibling))
        return F.struct(F.sha2(pair, 256).alias("node"), F.shiftright(state["turns"], 1).alias("turns"))

    return F.aggregate(siblings, F.struct(leaf.alias("node"), turns.alias("turns")), up, lambda state: state["node"])


# --- places ----------------------------------------------------------------------


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place`` (from 0 in each ``tree``) and ``size`` (rows of the tree); no tree is in one task."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    stored = materialize(ordered.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}))
    spans = stored.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")  # a row for each part of a tree
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = materialize(spans.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size")))
    return stored.join(shifts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


# --- trees -------------------------------------------------------------------------


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """The levels of a block whose tier has ``size`` nodes in the tree."""
    levels = [nodes]
    while size > 1 and len(levels) <= height:
        below = levels[-1]
        levels.append([_hash("".join(below[k : k + 2])) for k in range(0, len(below), 2)])
        size = (size + 1) // 2
    return levels


def _copied_path(leaf: str, siblings: list[str | None], turns: int) -> list[str]:
    """The nodes that a version does not share: the changed leaf and all above it."""
    path = [leaf]
    for level, sibling in enumerate(siblings):
        pair = (sibling or "", path[-1]) if turns >> level & 1 else (path[-1], sibling or "")
        path.append(_hash("".join(pair)))
    return path


def _climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """All tiers, from ``nodes`` to the one with a single node in each tree."""
    nodes = materialize(nodes)
    tiers, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0

    def top(key: tuple, table: pa.Table) -> pa.Table:
        size = table["size"][0].as_py()
        node = _levels(table.sort_by("place")["node"].to_pylist(), size, height)[-1][0]
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "node": [node], "size": [-(-size >> height)]})

    while size > 1 or len(tiers) == 1:
        below = tiers[-1].select("tree", F.shiftright("place", height).alias("block"), "place", "node", "size")
        tiers.append(materialize(below.groupBy("tree", "block").applyInArrow(top, "tree string, place long, node string, size long")))
        size = -(-size >> height)
    return tiers


def _descend(tiers: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The lowest tier with proofs and versions, given the proofs of the highest tier's nodes."""
    for tier in reversed(tiers[:-1]):
        schema = T.StructType([*tier.schema, *_PATH, T.StructField("version", _PATH["siblings"].dataType)])
        own = tier.withColumn("block", F.shiftright("place", height)).groupBy("tree", "block")
        above = own.cogroup(above.select("tree", "place", "siblings", "turns").groupBy("tree", "place")).applyInArrow(_prove(schema.names, height), schema)
    return above


def _prove(names: list[str], height: int) -> Callable:
    def run(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, above = nodes.sort_by("place"), above.to_pylist()[0]
        levels = _levels(nodes["node"].to_pylist(), nodes["size"][0].as_py(), height)
        changed = nodes["changed_leaf"].to_pylist() if "changed_leaf" in names else [None] * len(nodes)
        siblings, turns, versions = [], [], []
        for at, leaf in enumerate(changed):
            beside = [level[at >> k ^ 1] if at >> k ^ 1 < len(level) else None for k, level in enumerate(levels[:-1])]
            siblings.append(beside + above["siblings"])
            turns.append(at | above["turns"] << len(beside))
            versions.append(_copied_path(leaf, siblings[-1], turns[-1]) if leaf else None)
        texts = pa.list_(pa.string())
        out = nodes.append_column("siblings", pa.array(siblings, texts)).append_column("turns", pa.array(turns, pa.int64()))
        return out.append_column("version", pa.array(versions, texts)).select(names)

    return run
