"""A manifest of a dataset as a tree of digests, with a proof for every row.

Each row has a digest.  Within a group, rows stand in order; every 16 consecutive
digests become the digest of their node, level by level, until one is left.  The
groups' digests, in order of the groups, become the dataset's root in the same way.
A row's proof lists the digests beside it on the way up: whoever has the row, its
proof and the root can check the row without the rest of the dataset.

The tree is built from ranks.  A rank's lowest three digits (base 16) say where
a row stands inside its block of 4,096 rows, so blocks are grouped by one digit
after another, each node as a struct that holds its children.  Blocks' digests are
the rows of the next table, a 4,096th in size, and so on up to the root.  Then
proofs go down the same way: each block meets its own proof in one aggregation,
and its nested nodes are exploded into rows with theirs.  No task holds more than
a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ethospark.sources.storage import checkpointed

#: Children of a node, and levels inside a block.
WIDTH, DEPTH = 16, 3


def digest(text: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of a string in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value with its length in bytes before it, so that no two rows read the same; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Number the rows of each ``group`` (any value, null too) by ``order``: ``rank`` from 0, and ``n``, the group's size.

    Rows are sorted across the cluster and stored; each part of the sorted table
    then needs only to know how many rows of a group stand in earlier parts.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("group", *order)]
    placed = checkpointed(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()))
    numbered = placed.withColumn("part", F.shiftright("at", 33))
    parts = numbered.groupBy("group", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    group = Window.partitionBy("group")
    before = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("group").alias("own"), F.col("part").alias("own_part"), "first", F.sum("size").over(group).alias("n"),
                          F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    joined = numbered.join(starts, F.col("group").eqNullSafe(F.col("own")) & (F.col("part") == F.col("own_part")))
    return joined.select(*rows.columns, (F.col("at") - F.col("first") + F.col("before")).alias("rank"), "n")


def nodes_left(n: Column, level: int) -> Column:
    """How many nodes a group of ``n`` has after so many levels."""
    return F.ceil(n / WIDTH**level)


def blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of 4,096 nodes: ``group``, ``block``, ``n``, ``digest``, and ``below``, their nodes nested level by level.

    ``nodes`` have ``group``, ``rank``, ``n`` (the group's size), ``digest`` and ``below``, a struct that is carried along.
    """
    digits = [f"digit{level}" for level in range(DEPTH)]
    rows = nodes.select("group", "n", F.floor(F.col("rank") / WIDTH**DEPTH).alias("block"), "digest", "below", *[
        F.floor(F.col("rank") / WIDTH**level % WIDTH).cast("int").alias(digit) for level, digit in enumerate(digits)])
    rows = rows.repartition("group", "block")
    for level, digit in enumerate(digits):
        children = F.array_sort(F.collect_list(F.struct(F.col(digit).alias("digit"), "digest", "below")))
        rows = rows.groupBy("group", "block", "n", *digits[level + 1 :]).agg(children.alias("below"))
        joined = digest(F.array_join("below.digest", ""))
        rows = rows.withColumn("digest", F.when(nodes_left(F.col("n"), level) > 1, joined).otherwise(F.col("below")[0]["digest"]))
    return checkpointed(rows)


def grown(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of the nodes, the blocks of those blocks, and so on; the last table has one for each group."""
    largest = nodes.agg(F.max("n")).first()[0] or 0
    tables = [blocks(nodes)]
    while largest > WIDTH**DEPTH:
        upper = tables[-1].select("group", F.col("block").alias("rank"), nodes_left(F.col("n"), DEPTH).alias("n"), "digest",
                                  F.struct("group", "block").alias("below"))
        tables.append(blocks(upper))
        largest = -(-largest // WIDTH**DEPTH)
    return tables


def opened(table: DataFrame, *carried: str) -> DataFrame:
    """One row per node of the blocks: ``below``, ``digest``, the block's ``carried`` columns, and its ``proof`` with the node's own steps before it."""
    rows = table
    for level in reversed(range(DEPTH)):
        beside = F.col("below.digest")
        nodes = F.transform("below", lambda node, i: F.struct(node["below"].alias("below"), node["digest"].alias("digest"), F.struct(
            F.array_join(F.slice(beside, F.lit(1), i), "").alias("before"),
            F.array_join(F.slice(beside, i + 2, F.lit(WIDTH)), "").alias("after")).alias("step")))
        proof = F.when(nodes_left(F.col("n"), level) > 1, F.concat(F.array("node.step"), "proof")).otherwise(F.col("proof"))
        rows = rows.select("n", "proof", *carried, F.explode(nodes).alias("node")).select(
            "n", F.col("node.below").alias("below"), F.col("node.digest").alias("digest"), proof.alias("proof"), *carried)
    return rows.drop("n")


def descended(tables: list[DataFrame], above: DataFrame, *carried: str) -> DataFrame:
    """The nodes of the lowest table with their proofs, given those of each group (``group``, ``block`` 0, ``proof``, ``carried``)."""
    for table in reversed(tables):
        both = table.select("group", "block", "n", "below").unionByName(above, allowMissingColumns=True)
        met = both.groupBy("group", "block").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("n", "below", "proof", *carried)])
        nodes = opened(met, *carried)
        if table is not tables[0]:
            above = nodes.select("below.*", "proof", *carried)
    return nodes


def prove_rows(rows: DataFrame, leaf: Column, group: str = "source", order: str = "doc_id") -> DataFrame:
    """``rows`` with the digest of each (``leaf``), of its group (``subroot``), of all (``root``), and its ``proof``.

    A proof is an array of steps from the row up to the root, each with the digests
    ``before`` and ``after`` the row's own in one node.  A missing group is one of
    its own and comes first; groups and then rows are ordered by value, strings by their UTF-8
    bytes, rows without an order value first, and rows that share one by their digest.
    An empty table has no proofs.  Columns already named like an added one are replaced.
    Pass only the columns that are needed further on, as they travel through the tree.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("leaf", "subroot", "root", "proof")])
    leaves = ranked(rows.select(F.col(group).alias("group"), F.col(order).alias("place"), leaf.alias("digest"), own.alias("below")), "place", "digest")
    trees = grown(leaves)
    subroots = trees[-1].select(F.lit(0).alias("group"), F.col("group").alias("place"), "digest", F.struct("group", "block").alias("below"))
    top = grown(ranked(subroots, "place"))
    no_steps = F.expr("cast(array() as array<struct<before:string,after:string>>)")
    groups = descended(top, top[-1].select("group", "block", no_steps.alias("proof"), F.col("digest").alias("root")), "root")
    found = descended(trees, groups.select("below.*", "proof", "root", F.col("digest").alias("subroot")), "root", "subroot")
    return found.select("below.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest leads to with a proof; the dataset's own root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda own, step: digest(F.concat(step["before"], own, step["after"])))
