"""A Merkle manifest of a dataset, with a proof for every record.

Records are the leaves of one tree per group, and the groups' roots are the leaves of
a tree above. Trees are cut into aligned blocks of equal height. A block is built in
one task and stored in van Emde Boas order: the upper half of its levels first, then
the subtrees below them, each laid out in the same way. A path through a block thus
touches few stretches of memory, whatever the size of a cache line. The roots of
blocks are the leaves of further blocks, until one is left.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countflow.llm.tables import read_table, stored
from countflow.session import ship_code

#: Levels of edges in a block; it holds up to 2**HEIGHT leaves.
HEIGHT = 12
#: The number of the tree over all groups. Groups count from 0.
TOP = -1

BLOCK = "tree long, block long, n long, leaves int, root string, nodes binary"


@lru_cache
def stored_order(levels: int) -> np.ndarray:
    """Where each node of a complete tree lies, with the nodes counted level by level from the root.

    The tree is split at half its height. The part above comes first, then the
    subtrees below it from left to right, all in this same order.
    """
    if levels == 1:
        return np.zeros(1, np.int64)
    below = levels // 2
    above = levels - below
    upper, lower = stored_order(above), stored_order(below)
    size = len(lower)
    # Node k of the subtree at place s stands, level by level, s subtree widths to the right.
    parts = [upper]
    for depth in range(below):
        level = lower[2**depth - 1 : 2 ** (depth + 1) - 1]
        parts.append((len(upper) + np.arange(2**above)[:, None] * size + level).ravel())
    return np.concatenate(parts)


def digest_of(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def build_nodes(leaves: list[str], height: int) -> tuple[str, bytes]:
    """The root of a block and all its nodes, 32 bytes each, in stored order.

    Two neighbours make one node above, and a last one without a neighbour makes
    one by itself. Places without a node hold zeros.
    """
    nodes, order = np.zeros((2 ** (height + 1) - 1, 32), np.uint8), stored_order(height + 1)
    level = leaves
    for depth in range(height, -1, -1):
        places = order[2**depth - 1 : 2**depth - 1 + len(level)]
        nodes[places] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
        if depth:
            level = [digest_of(*level[k : k + 2]) for k in range(0, len(level), 2)]
    return level[0], nodes.tobytes()


def siblings(nodes: bytes, leaves: int, slots: np.ndarray) -> list[np.ndarray]:
    """The other child at each level above the given leaves, from below: its digest and its side.

    Sides are -1 (left), 1 (right) and 0 (there is none).
    """
    table = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    height = (len(table) + 1).bit_length() - 2
    order, found, width = stored_order(height + 1), [], leaves
    for depth in range(height, 0, -1):
        other = slots ^ 1
        side = np.where(other < slots, -1, np.where(other < width, 1, 0))
        digests = table[order[2**depth - 1 + np.minimum(other, 2**depth - 1)]]
        found.append((digests, side))
        slots, width = slots >> 1, (width + 1) >> 1
    return found


def paths(nodes: bytes, leaves: int, slots: np.ndarray, above: str) -> list[str]:
    """For each leaf, the way from it to the root: L or R and the sibling's digest, or - if there is none, level by level."""
    steps = []
    for digests, side in siblings(nodes, leaves, slots):
        text = digests.tobytes().hex()
        steps.append(["-" if s == 0 else ("L" if s < 0 else "R") + text[64 * k : 64 * k + 64] for k, s in enumerate(side.tolist())])
    return ["".join(way) + above for way in zip(*steps)] if steps else [above] * len(slots)


def fold(leaf: str, path: str) -> tuple[str, str]:
    """The root that follows from a leaf and its path, and the digest of all siblings on it."""
    others, at = [], 0
    while at < len(path):
        side = path[at]
        if side == "-":
            leaf, at = digest_of(leaf), at + 1
            continue
        other = path[at + 1 : at + 65]
        others.append(other)
        leaf, at = digest_of(other, leaf) if side == "L" else digest_of(leaf, other), at + 65
    return leaf, digest_of(*others)


def ranked(rows: DataFrame, group: str, order: list[str], name: str) -> tuple[DataFrame, DataFrame]:
    """Number the rows of each group from 0, in order, without gathering a group in one task.

    Rows are dealt out by ranges and stored in order. A row's number is its place
    within its part, plus the rows of the group in the parts before. Returns the rows
    with ``rank``, and the groups with their number of rows, ``n``.
    """
    keys = [group, *order]
    placed = stored(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), name
    ).withColumn("part", F.shiftright("place", 33))
    parts = stored(placed.groupBy(group, "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows")), f"{name}-parts")
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        F.col(group).alias("_group"), F.col("part").alias("_part"), (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift")
    )
    numbered = placed.join(starts, placed[group].eqNullSafe(starts["_group"]) & (placed["part"] == starts["_part"]))
    return (
        numbered.select(*rows.columns, (F.col("place") + F.col("shift")).alias("rank")),
        parts.groupBy(group).agg(F.sum("rows").alias("n")),
    )


@dataclass
class Manifest:
    """The stored trees of a dataset.

    ``leaves`` has the records with their tree, ``block`` and ``slot``. ``tiers`` are the blocks of the
    groups' trees from the records up, ``top`` those of the tree over the groups. ``roots`` has one
    row per group: ``tree`` and ``subroot``. ``root`` is null if there are no records.
    """

    leaves: DataFrame
    tiers: list[DataFrame]
    top: list[DataFrame]
    roots: DataFrame
    root: str | None
    height: int


def build_tiers(rows: DataFrame, most: int, height: int) -> list[DataFrame]:
    """Build blocks over ``tree``, ``rank``, ``leaf`` and ``n`` (leaves of the tree), and over their roots, until each tree has one."""
    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        tree, n, first = (block[name][0].as_py() for name in ("tree", "n", "rank"))
        levels = height if n > 2**height else (n - 1).bit_length()
        root, nodes = build_nodes(block["leaf"].to_pylist(), levels)
        return pa.table({
            "tree": [tree], "block": [first >> height], "n": [n], "leaves": pa.array([len(block)], pa.int32()), "root": [root], "nodes": pa.array([nodes], pa.binary()),
        })

    tiers = []
    while True:
        blocks = rows.select("tree", "rank", "leaf", "n").groupBy("tree", F.shiftright("rank", height)).applyInArrow(build, BLOCK)
        tiers.append(stored(blocks, "merkle-blocks"))
        if most <= 2**height:
            return tiers
        most = -(-most >> height)
        rows = tiers[-1].filter(F.col("n") > 2**height).select(
            "tree", F.col("block").alias("rank"), F.col("root").alias("leaf"), F.ceil(F.col("n") / 2**height).alias("n")
        )


def build_manifest(records: DataFrame, height: int = HEIGHT) -> Manifest:
    """Build the trees over ``records``: ``grouping`` (a string), ``id`` and ``leaf`` (a digest in hexadecimal), and any others.

    The leaves of a group ascend by id, null first; equal ids are told apart by their
    leaves, and rows equal in both are interchangeable. Groups ascend by their bytes,
    null first. A group with one record has that leaf as its root.
    """
    ship_code()
    leaves, sizes = ranked(stored(records, "merkle-records"), "grouping", ["id", "leaf"], "merkle-leaves")
    groups, _ = ranked(sizes.withColumn("all", F.lit(0)), "all", ["grouping"], "merkle-groups")
    groups = stored(groups.select(F.col("grouping").alias("_grouping"), F.col("rank").alias("tree"), "n"), "merkle-trees")
    placed = stored(
        leaves.join(groups, F.col("grouping").eqNullSafe(F.col("_grouping"))).drop("_grouping")
        .withColumns({"block": F.shiftright("rank", height), "slot": F.col("rank") % 2**height}),
        "merkle-placed",
    )
    trees, most = groups.agg(F.count(F.lit(1)), F.max("n")).first()
    tiers = build_tiers(placed, most or 0, height)
    roots = None
    for tier in tiers:
        ended = tier.filter(F.col("n") <= 2**height).select("tree", F.col("root").alias("subroot"))
        roots = ended if roots is None else roots.unionByName(ended)
    top = build_tiers(roots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("rank"), F.col("subroot").alias("leaf"), F.lit(trees).alias("n")), trees, height)
    last = top[-1].first()
    return Manifest(placed, tiers, top, roots, last["root"] if last else None, height)


def descend(tiers: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """Add ``above`` to the blocks of the lowest tier: the path from each block's root to the root of all.

    ``above`` has the path of each tree's own root: ``tree`` and ``above``.
    """
    def spread(block: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        slots = np.arange(row["leaves"])
        return pa.table({
            "tree": np.full(len(slots), row["tree"]), "block": (row["block"] << height) + slots,
            "above": pa.array(paths(row["nodes"], row["leaves"], slots, row["above"]), pa.string()),
        })

    known = None
    for k in range(len(tiers) - 1, -1, -1):
        whole = tiers[k].filter(F.col("n") <= 2**height).join(above, "tree")
        blocks = whole if known is None else whole.unionByName(tiers[k].filter(F.col("n") > 2**height).join(known, ["tree", "block"]))
        if k:
            known = blocks.groupBy("tree", "block").applyInArrow(spread, "tree long, block long, above string")
    return blocks


def prove(manifest: Manifest, claim: str = "claim") -> DataFrame:
    """Check every record of a manifest against its root.

    ``claim`` names a column of the records with the leaf to check. Returns ``id``, ``leaf``, ``subroot``,
    ``root``, ``proof`` (the digest of all siblings from the leaf to the root) and ``folded`` (the root
    that follows from the claim and these siblings).
    """
    ship_code()
    height = manifest.height

    def spread(block: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        slots = np.arange(row["leaves"])
        return pa.table({"tree": (row["block"] << height) + slots, "above": pa.array(paths(row["nodes"], row["leaves"], slots, row["above"]), pa.string())})

    def check(rows: pa.Table, block: pa.Table) -> pa.Table:
        one = block.to_pylist()[0]
        ways = paths(one["nodes"], one["leaves"], rows["slot"].to_numpy(), one["above"])
        folded = [fold(leaf, way) for leaf, way in zip(rows[claim].to_pylist(), ways)]
        return pa.table({
            "id": rows["id"], "leaf": rows["leaf"], "subroot": [one["subroot"]] * len(rows),
            "proof": pa.array([f[1] for f in folded], pa.string()), "folded": pa.array([f[0] for f in folded], pa.string()),
        })

    top = descend(manifest.top, manifest.top[-1].select("tree", F.lit("").alias("above")), height)
    above = stored(top.groupBy("block").applyInArrow(spread, "tree long, above string"), "merkle-subroots")
    blocks = stored(descend(manifest.tiers, above, height).join(manifest.roots, "tree"), "merkle-paths")
    checked = manifest.leaves.select("tree", "block", "slot", "id", "leaf", claim).groupBy("tree", "block").cogroup(
        blocks.select("tree", "block", "leaves", "nodes", "above", "subroot").groupBy("tree", "block")
    ).applyInArrow(check, "id long, leaf string, subroot string, proof string, folded string")
    return checked.withColumn("root", F.lit(manifest.root).cast("string"))


def field(value: Column) -> Column:
    """A value as the digest of a record takes it: its length in bytes, a colon and itself, or a dash for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def record_digest(*columns: Column) -> Column:
    return F.sha2(F.concat(*[field(c) for c in columns]), 256)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf with its proof, and whether tampering with some of them is noticed.

    The tampered documents, about one in seven by their id, claim one more sign than they have.
    Columns: doc_id, leaf, subroot (of its language), root, proof_sha256, folded_root, verified.
    """
    docs = read_table(spark, folder, "documents")
    fields = [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col("text")]
    tampered = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0) & F.col("n_chars").isNotNull()
    leaf = record_digest(*fields)
    claim = F.when(tampered, record_digest(*fields[:3], F.col("n_chars") + 1, fields[4])).otherwise(leaf)
    records = docs.select(F.col("lang").alias("grouping"), F.col("doc_id").alias("id"), leaf.alias("leaf"), claim.alias("claim"))
    return prove(build_manifest(records)).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )
