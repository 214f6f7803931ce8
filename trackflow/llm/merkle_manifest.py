"""Merkle manifest of a table: one root digest, and a proof for every row.

The rows of each group form a tree, in the order of their ids, and the roots of
these trees form one more. A proof holds the digests beside a row's way to the
root. Proofs grow by pointer jumping: each node starts with the step to its
parent, and each self-join of the nodes doubles the distance they reach, so a
tree of a billion rows needs five joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.llm.common import stored

#: Most bytes of nodes that a join sends to every executor.
BROADCAST_BYTES = 8_000_000
#: Rows of one group that take the rest of their proof from the same row.
ROWS_PER_LOOKUP = 100_000

PATH = "array<struct<left:string,right:string>>"


def digest(*values: str | Column) -> Column:
    """SHA-256, as lowercase hex, of the values one after the other.

    Each value stands after its length in UTF-8 bytes and a colon; NULL is a dash.
    """

    def framed(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def fold(leaf: str | Column, path: str) -> Column:
    """The root that a leaf's digest leads to along the steps of a proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(path: str) -> Column:
    """SHA-256 of all digests of a proof, from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with their place (from 0) in their tree and the tree's size.

    Sorted ranges are numbered one by one, and each starts where those before it
    end, so that a tree of any size is spread over many tasks.
    """
    ranged = stored(
        rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), "ranges"
    )
    earlier, all_ranges = Window.partitionBy("tree").orderBy("range"), Window.partitionBy("tree")
    starts = ranged.groupBy("tree", "range").count().select(
        "tree",
        "range",
        (F.sum("count").over(earlier) - F.col("count")).alias("start"),
        F.sum("count").over(all_ranges).alias("size"),
    )
    number = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    return (
        ranged.withColumn("number", number)
        .join(starts, ["tree", "range"])
        .withColumn("place", F.col("start") + F.col("number"))
        .drop("range", "start", "number")
    )


def _steps(runs: DataFrame, level: int) -> DataFrame:
    """The nodes of a level, each with the step to its parent."""

    def joined(start: Column, length: Column | int) -> Column:
        return F.array_join(F.slice("run.node", start, length), "")

    i = F.col("i")
    return runs.select("tree", "size", "run", F.posexplode("run").alias("i", "item")).select(
        F.lit(level).alias("level"),
        "tree",
        "size",
        "item.*",
        F.array(F.struct(joined(F.lit(1), i).alias("left"), joined(i + 2, F.size("run")).alias("right"))).alias("path"),
    )


def _jump(nodes: DataFrame, above: DataFrame, distance: int, fanout: int) -> DataFrame:
    """The nodes with the steps of their ancestors at a distance added to their own."""
    above = above.select(
        (F.col("level") - distance).alias("level"), "tree", F.col("place").alias("ancestor"), F.col("path").alias("further")
    )
    return (
        nodes.withColumn("ancestor", F.expr(f"place div {fanout**distance}"))
        .join(above, ["level", "tree", "ancestor"], "left")
        .withColumn("path", F.concat("path", F.coalesce("further", F.array().cast(PATH))))
        .drop("ancestor", "further")
    )


def _prove(rows: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """The rows with their paths to the root of their tree, and those roots.

    Rows have tree, size, place, node (their digest) and row (anything else).
    """
    largest = rows.agg(F.max("size")).first()[0] or 0
    roots = rows.where("size = 1").select("tree", "size", "node")
    lone = rows.where("size = 1").select("tree", "size", "place", "node", "row", F.array().cast(PATH).alias("path"))
    steps, height, level = [], 0, rows
    while fanout**height < largest:
        item = F.struct(*(c for c in ("place", "node", "row") if c in level.columns))
        runs = stored(
            level.where(f"size > {fanout**height}")
            .groupBy("tree", "size", F.expr(f"place div {fanout}").alias("parent"))
            .agg(F.sort_array(F.collect_list(item)).alias("run")),
            "tree-level",
        )
        steps.append(_steps(runs, height))
        height += 1
        level = runs.select("tree", "size", F.col("parent").alias("place"), F.sha2(F.array_join("run.node", ""), 256).alias("node"))
        roots = roots.union(level.where(f"size <= {fanout**height}").select("tree", "size", "node"))
    if not steps:
        return lone, roots
    leaves, distance = steps[0], 1
    if height > 1:
        inner = steps[1]
        for level in steps[2:]:
            inner = inner.union(level)
        inner = stored(inner.drop("node"), "nodes")
    while distance < height:
        # Only nodes at multiples of the doubled distance are jumped from later on.
        above = inner.where(F.col("level") % (2 * distance) == distance)
        if above.count() * distance * fanout * 64 <= BROADCAST_BYTES:
            above = F.broadcast(above)
        leaves = _jump(leaves, above, distance, fanout)
        inner = stored(_jump(inner.where(F.col("level") % (2 * distance) == 0), above, distance, fanout), "nodes")
        distance *= 2
    return lone.unionByName(leaves.drop("level")), roots


def merkle_proofs(
    docs: DataFrame,
    columns: list[str],
    id_col: str = "doc_id",
    group_col: str = "source",
    keep: tuple[str, ...] = (),
    fanout: int = 3,
) -> DataFrame:
    """A proof for each row that it belongs to the table with this root.

    A row's leaf is the digest of the given columns. In each group the leaves
    stand in the order of their ids; every fanout neighbours become the digest of
    their hex digests, until one is left, the group's subroot. The subroots, in
    the order of their groups (NULL first, then by UTF-8 bytes), become the root
    in the same way. Returns the id and the columns in keep, with leaf, subroot,
    root and path: for each step to the root the digests to the left and to the
    right, joined. fold(leaf, "path") gives the root again.

    NULL ids come first, and rows with the same id are in the order of their
    leaves; repeated rows each have a leaf. A group of one row has its leaf as
    subroot. An empty table gives an empty result.
    """
    kept = F.struct(F.col(id_col).alias("id"), *(F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)))
    tree = F.coalesce(F.concat(F.lit(":"), F.col(group_col).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), digest(*columns).alias("node"), kept.alias("row"))
    rows, subroots = _prove(_placed(leaves, "row.id", "node"), fanout)
    groups = subroots.select(F.lit("").alias("tree"), "node", F.struct(F.col("tree").alias("group"), F.col("size").alias("rows")).alias("row"))
    groups, roots = _prove(_placed(groups, "row.group"), fanout)
    # A large group's rows would all look for one row, so that row is repeated.
    lookups = F.sequence(F.lit(0).cast("long"), F.expr(f"(row.rows - 1) div {ROWS_PER_LOOKUP}"))
    groups = groups.join(roots.select("tree", F.col("node").alias("root")), "tree").select(
        F.col("row.group").alias("tree"), F.explode(lookups).alias("part"), F.col("node").alias("subroot"), "root", F.col("path").alias("last_steps")
    )
    return (
        rows.withColumn("part", F.expr(f"place div {ROWS_PER_LOOKUP}"))
        .join(groups, ["tree", "part"])
        .select(
            F.col("row.id").alias(id_col),
            *(F.col(f"row.kept_{i}").alias(c) for i, c in enumerate(keep)),
            F.col("node").alias("leaf"),
            "subroot",
            "root",
            F.concat("path", "last_steps").alias("path"),
        )
    )
