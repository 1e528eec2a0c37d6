"""Merkle manifests: one digest that commits to every record of a table, and a proof for each record.

The records of a group form a tree whose nodes join up to ``FAN`` children,
and the roots of all groups form the last tree. A task holds a block of
neighbouring leaves. It works out which nodes it lacks for all its proofs
together, gets those once, and derives everything between by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.common import stage

FAN = 3
LIFT = 7  # levels that one task builds, so that a block has FAN ** LIFT leaves
PROOF = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
NODE = "tree string, size long, level int, index long, digest string"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record in lowercase hex: per value its UTF-8 byte count, a colon and the value, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def height(size: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FAN), levels + 1
    return levels


def joined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def missing_nodes(places: Iterable[int], size: int) -> list[tuple[int, int]]:
    """Level and index of the fewest nodes that complete the proofs of the leaves at ``places`` in a tree of ``size`` leaves."""
    known, level, missing = set(places), 0, []
    while size > 1:
        above = {place // FAN for place in known}
        missing += [(level, i) for parent in above for i in range(FAN * parent, min(FAN * parent + FAN, size)) if i not in known]
        known, size, level = above, -(-size // FAN), level + 1
    return missing


def proofs(nodes: dict[tuple[int, int], str], places: list[int], size: int) -> dict[int, tuple]:
    """The proof of each leaf, from the leaves and the nodes that they miss; proofs share their upper parts."""
    runs, known, level = [], set(places), 0
    while size > 1:
        above = {}
        for parent in {place // FAN for place in known}:
            above[parent] = [nodes[level, i] for i in range(FAN * parent, min(FAN * parent + FAN, size))]
            nodes[level + 1, parent] = joined(above[parent])
        runs.append((known, above))
        known, size, level = set(above), -(-size // FAN), level + 1
    found = {0: ()}
    for below, above in reversed(runs):
        found = {i: (("".join(above[i // FAN][:i % FAN]), "".join(above[i // FAN][i % FAN + 1:])), *found[i // FAN]) for i in below}
    return found


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Leaves with their ``place`` in their tree and the tree's ``size``.

    Rows are sorted by range and numbered within each partition; the rows of
    earlier partitions are added from one count per partition and tree.
    """
    by = ["tree", *order, "leaf"]
    leaves = stage(leaves.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("row", F.monotonically_increasing_id()), "leaves")
    leaves = leaves.withColumn("part", F.shiftright("row", 33))
    runs = leaves.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = stage(runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size")), "runs")
    return leaves.join(runs, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _lifted(nodes: DataFrame, level: int) -> DataFrame:
    """Nodes above those of one ``level``: all of the next ``LIFT`` levels, or of leaves only the last of these.

    Nodes between a block's leaves and its top are derived where they are needed. A lone leaf is its tree's root.
    """

    def build(table: pa.Table) -> pa.Table:
        tree, size = table.column("tree")[0].as_py(), table.column("size")[0].as_py()
        rows = sorted(zip(table.column("index").to_pylist(), table.column("digest").to_pylist()))
        first, digests, last = rows[0][0], [digest for _, digest in rows], min(level + LIFT, height(size))
        out = [(tree, size, 0, 0, digests[0])] if size == 1 else []
        for above in range(level + 1, last + 1):
            first, digests = first // FAN, [joined(digests[i:i + FAN]) for i in range(0, len(digests), FAN)]
            if level or above == last:
                out += [(tree, size, above, first + i, digest) for i, digest in enumerate(digests)]
        columns = zip(*out) if out else [()] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.string()))],
                        ["tree", "size", "level", "index", "digest"])

    block = F.floor(F.col("index") / FAN ** LIFT).alias("block")
    return nodes.select("tree", "size", "index", "digest", block).groupBy("tree", "block").applyInArrow(build, NODE)


def _proved(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Leaves with the ``proof`` up to their tree's root, and the root (``top``) of every ``tree``."""
    leaves = _placed(leaves, order)
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes = lower = stage(_lifted(leaves.select("tree", "size", F.col("place").alias("index"), F.col("leaf").alias("digest")), 0), "nodes")
    for level in range(LIFT, height(largest), LIFT):
        lower = stage(_lifted(lower.where(F.col("level") == level), level), "nodes")
        nodes = nodes.unionByName(lower)
    names = [c for c in leaves.columns if c not in ("size", "place")]

    def lacking(table: pa.Table) -> pa.Table:
        rows = missing_nodes(table.column("place").to_pylist(), table.column("size")[0].as_py())
        level, index = zip(*rows) if rows else ((), ())
        columns = [pa.array([table.column(c)[0].as_py()] * len(rows), t) for c, t in (("tree", pa.string()), ("block", pa.int64()))]
        return pa.table([*columns, pa.array(level, pa.int32()), pa.array(index, pa.int64())], ["tree", "block", "level", "index"])

    def expand(table: pa.Table, fetched: pa.Table) -> pa.Table:
        places = table.column("place").to_pylist()
        known = {(0, place): leaf for place, leaf in zip(places, table.column("leaf").to_pylist())}
        known |= {(level, i): digest for level, i, digest in zip(*(fetched.column(c).to_pylist() for c in ("level", "index", "digest")))}
        found = proofs(known, places, table.column("size")[0].as_py())
        proof = [[{"left": left, "right": right} for left, right in found[place]] for place in places]
        return table.select(names).append_column("proof", pa.array(proof, PROOF))

    blocks = leaves.withColumn("block", F.floor(F.col("place") / FAN ** LIFT))
    wanted = blocks.select("tree", "block", "size", "place").groupBy("tree", "block").applyInArrow(lacking, "tree string, block long, level int, index long")
    fetched = wanted.join(nodes.select("tree", "level", "index", "digest"), ["tree", "level", "index"])
    kinds = ", ".join(f"`{c}` {leaves.schema[c].dataType.simpleString()}" for c in names)
    proved = blocks.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(
        expand, f"{kinds}, proof array<struct<left: string, right: string>>")
    return proved, nodes.groupBy("tree").agg(F.max_by("digest", "level").alias("top"))


def manifest(records: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Every record with the root of its group (``subroot``), the ``root`` of all, and its ``proof``.

    ``leaf`` holds the records' digests (see :func:`record_digest`). Leaves
    ascend by ``order`` within their group, equal ones by digest; groups ascend
    by the bytes of their name, null first. While a tree has several nodes,
    every ``FAN`` neighbours (the last run may be shorter) join into the digest
    of their digests. A proof lists, from the leaf to the root, the digests
    left and right of the node in its run, so :func:`folded` gives the root.

    All columns come back, repeated rows included; columns named like the new
    ones are replaced. An empty table gives no rows.
    """
    added = ("subroot", "root", "proof")
    kept = [c for c in records.columns if c not in added]
    # Names of the caller's columns can't clash with those used on the way.
    name = F.col(group).cast("string")
    rows = records.select(F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"), F.col(order).alias("by"), F.col(leaf).alias("leaf"),
                          F.struct(*[F.col(f"`{c}`") for c in kept]).alias("record"))
    proved, tops = _proved(rows, ["by"])
    tops = stage(tops, "tops")
    groups, root = _proved(tops.select(F.lit("").alias("tree"), F.col("tree").alias("by"), F.col("top").alias("leaf")), ["by"])
    groups = groups.join(root, "tree").select(F.col("by").alias("tree"), F.col("leaf").alias("subroot"), F.col("top").alias("root"), F.col("proof").alias("upper"))
    # Stored, so that the planner knows the size of one row for each group.
    return proved.join(stage(groups, "groups"), "tree").select("record.*", "subroot", "root", F.concat("proof", "upper").alias("proof"))
