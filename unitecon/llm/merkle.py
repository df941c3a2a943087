"""Merkle trees over the documents of a dataset, one tree per source.

Each row is a leaf. Within a source, leaves follow the row order; every 16
consecutive nodes become their parent until one node, the subroot, is left. The
subroots form a last tree of the same kind, whose root stands for the dataset.

Leaves are held in blocks of 256 neighbours, each a complete subtree. Blocks
learn the upper part of their proofs by a butterfly exchange: in every round a
block sends the root of its subtree to the 16 blocks that have the same place
in the subtrees beside it, and each of them hashes the common parent itself.
After the last round all blocks hold the root and every sibling on the way, so
nothing is passed down again. No task ever holds more than one block.

Defined cases: NULL values have an encoding of their own; rows without an id
come first; rows with equal ids are ordered by digest; an empty table gives no
rows; columns that are not named are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitecon.llm.text import materialise

FANOUT = 16
BLOCK = FANOUT**2

#: One level of a proof: the node's place in its run, and the run's digests.
STEP = "struct<place:int,run:array<string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 over the given values, each with its length so none run together."""
    return F.sha2(F.concat(*(encoded(F.col(x) if isinstance(x, str) else x) for x in columns)), 256)


def encoded(value: Column) -> Column:
    """``-`` for NULL, else the UTF-8 byte count, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _parent(digests: Column) -> Column:
    return F.sha2(_joined(digests), 256)


def _run(digests: Column, index: Column) -> Column:
    """The ``index``-th run of 16 digests; the last may be shorter."""
    return F.slice(digests, index * FANOUT + 1, F.lit(FANOUT))


def _places(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place`` of each node in its tree, from 0, and the tree's ``leaves``.

    Rows are range-partitioned once; only one count per tree and partition is
    summed up, so a tree may spread over any number of partitions.
    """
    keys = ["tree", *order]
    ordered = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = materialise(ordered.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    counts = ordered.groupBy("tree", part).agg(F.count(F.lit(1)).alias("rows"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("leaves")
    )
    placed = ordered.withColumn("part", part).join(offsets, on=["tree", "part"])
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _blocks(nodes: DataFrame, order: list[str]) -> DataFrame:
    """One row per 256 neighbouring nodes: their rows, digests and common root.

    ``nodes`` has ``tree``, ``digest`` and a struct ``item`` to carry along.
    """
    member = F.struct("place", "digest", "item")
    grouped = (
        _places(nodes, order)
        .groupBy("tree", F.expr(f"place div {BLOCK}").alias("block"))
        .agg(F.sort_array(F.collect_list(member)).alias("members"), F.expr(f"(max(leaves) + {BLOCK - 1}) div {BLOCK}").alias("blocks"))
    )
    digests = F.col("members.digest")
    several = F.col("blocks") > 1
    runs = F.sequence(F.lit(0), F.expr(f"(size(members) - 1) div {FANOUT}").cast("int"))
    parents = F.when(several | (F.size(digests) > 1), F.transform(runs, lambda i: _parent(_run(digests, i)))).otherwise(digests)
    tops = grouped.withColumn("parents", parents)
    root = F.when(several | (F.size("members") > FANOUT), _parent(F.col("parents"))).otherwise(F.get("parents", F.lit(0)))
    return materialise(tops.withColumn("digest", root))


def _exchange(blocks: DataFrame) -> DataFrame:
    """``tree, block, root, upper``: the proof of each block's own root."""
    state = blocks.select("tree", "block", "blocks", "digest", F.array().cast(f"array<{STEP}>").alias("upper"))
    most = blocks.agg(F.max("blocks")).first()[0] or 1
    span = 1
    while span < most:
        state = _swap(state, span)
        span *= FANOUT
    return state.select("tree", "block", F.col("digest").alias("root"), "upper")


def _swap(state: DataFrame, span: int) -> DataFrame:
    """One round: subtrees of ``span`` blocks become subtrees of 16 times as many.

    The last subtree of a tree may hold fewer blocks than places to serve; its
    blocks then serve several places each.
    """
    group = span * FANOUT
    mine = F.expr(f"least({span}, blocks - (block div {span}) * {span})")
    served = F.sequence(F.col("block") % span, F.lit(span - 1).cast("bigint"), mine)
    starts = F.transform(F.sequence(F.lit(0), F.lit(FANOUT - 1)), lambda i: F.expr(f"(block div {group}) * {group}") + i * span)
    targets = F.flatten(F.transform(starts, lambda start: F.transform(served, lambda low: start + low)))
    sent = state.select("tree", "blocks", "block", "digest", "upper", F.explode(targets).alias("target")).where("target < blocks")
    own = F.col("target") == F.col("block")
    met = sent.groupBy("tree", F.col("target").alias("block")).agg(
        F.max("blocks").alias("blocks"),
        F.sort_array(F.collect_list(F.struct(F.expr(f"block div {span}").alias("subtree"), "digest"))).alias("run"),
        F.first(F.when(own, F.col("upper")), ignorenulls=True).alias("upper"),
    )
    digests = F.col("run.digest")
    place = F.expr(f"(block div {span}) % {FANOUT}").cast("int")
    step = F.array(F.struct(place.alias("place"), digests.alias("run")))
    grows = F.col("blocks") > span
    return met.select(
        "tree",
        "block",
        "blocks",
        F.when(grows, _parent(digests)).otherwise(F.get(digests, F.lit(0))).alias("digest"),
        F.when(grows, F.concat("upper", step)).otherwise(F.col("upper")).alias("upper"),
    )


def _proofs(blocks: DataFrame) -> DataFrame:
    """``item, digest, proof`` and the block's other columns, one row per node."""

    def prove(member: Column, i: Column) -> Column:
        inside = F.array(
            F.when(
                (F.col("blocks") > 1) | (F.size("members") > 1),
                F.struct((i % FANOUT).cast("int").alias("place"), _run(F.col("members.digest"), F.floor(i / FANOUT).cast("int")).alias("run")),
            ),
            F.when(
                (F.col("blocks") > 1) | (F.size("members") > FANOUT),
                F.struct(F.floor(i / FANOUT).cast("int").alias("place"), F.col("parents").alias("run")),
            ),
        )
        steps = F.concat(F.filter(inside, lambda step: step.isNotNull()), F.col("upper"))
        return F.struct(member["item"].alias("item"), member["digest"].alias("digest"), steps.alias("proof"))

    return blocks.select("tree", "root", F.explode(F.transform("members", prove)).alias("node")).select("tree", "root", "node.*")


def dataset_manifest(leaves: DataFrame) -> DataFrame:
    """Proves every leaf of ``leaves(source, doc_id, digest, ...)``.

    Returns its columns with ``subroot`` (of the source), ``root`` (of the
    dataset) and ``proof``: for each level from the leaf to the root, the run
    of digests the node belongs to and its place there.
    """
    item = F.struct(*(name for name in leaves.columns if name != "digest"))
    # NULL becomes the empty string, which no other source can be.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    nodes = leaves.select(tree.alias("tree"), "doc_id", "digest", item.alias("item"))
    blocks = _blocks(materialise(nodes), ["doc_id", "digest"])
    proven = materialise(_exchange(blocks))

    subroots = proven.where("block = 0").select(F.lit("").alias("tree"), F.col("root").alias("digest"), F.struct("tree").alias("item"), F.col("tree").alias("name"))
    top_blocks = _blocks(subroots, ["name"])
    tops = _proofs(top_blocks.join(_exchange(top_blocks), on=["tree", "block"])).select(
        F.col("item.tree").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("last")
    )
    upper = proven.select("tree", "block", "upper").join(tops, on="tree")
    upper = upper.select("tree", "block", F.concat("upper", "last").alias("upper"), F.struct("subroot", "root").alias("root"))
    return _proofs(blocks.join(upper, on=["tree", "block"])).select("item.*", "digest", "root.*", "proof")


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""

    def climb(node: Column, step: Column) -> Column:
        run, place = step["run"], step["place"]
        return F.sha2(F.concat(_joined(F.slice(run, F.lit(1), place)), node, _joined(F.slice(run, place + 2, F.lit(FANOUT)))), 256)

    return F.aggregate(proof, digest, climb)


def siblings(proof: Column) -> Column:
    """All siblings of a proof in order, joined."""
    others = F.transform(proof, lambda step: _joined(F.filter(step["run"], lambda _, i: i != step["place"])))
    return _joined(others)
