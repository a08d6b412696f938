"""A Merkle manifest of a dataset: one digest for all of it, and a short proof for every row.

Rows are leaves, grouped by a column; each group's leaves go in the order of
their ids. Every few neighbours become one digest, those digests become
further ones, and so on to the group's root; the groups' roots give the
dataset's root the same way. A row can then be checked alone: its own digest
and those of its neighbours on the way up must lead to the root.

The tree is climbed without joining parents to children. Rows of a block of
neighbouring leaves meet in one task, where, level by level, conditional
aggregates spread the digests of each parent's children into one column per
slot. All slots joined give the parent's digest, all but a row's own slot
its siblings. Only one digest per block goes on to the next blocks, so a
group of any size takes few steps and no task sees more than a block of it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circstat.sources.store import written

FANOUT = 3
# Levels climbed within one block, which has FANOUT ** LEVELS nodes.
LEVELS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: of each its length in UTF-8 bytes, a colon and the value as text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root to which ``leaf`` leads with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of ``proof``, from the leaf up, each level from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``at``, their place in their tree from 0 on, by ``id``, then ``digest``, and ``n``, the leaves in it.

    The rows are sorted across all tasks, so a tree may be of any size; what
    is added up in one place is a row per tree and task.
    """
    sorted_leaves = leaves.orderBy("tree", "id", "digest").withColumn("place", F.monotonically_increasing_id())
    places = written(sorted_leaves.withColumn("task", F.shiftright("place", 33)), "manifest_order")
    parts = places.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("held").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("n"))
    return places.join(parts, ["tree", "task"]).withColumn("at", F.col("place") + F.col("shift")).drop("place", "task", "shift")


def _climbed(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``nodes`` with their ``block``, ``top``, the digest that it ends in, and ``proof``, the siblings on the way there."""
    above = {f"up{k}": F.expr(f"at div {fanout**k}") for k in range(1, levels + 1)}
    keys = list(above)[::-1]
    found = nodes.withColumns(above | {"top": F.col("digest"), "proof": F.array().cast(PROOF)}).repartition("tree", keys[0])
    for level in range(levels):
        # Nodes of one block are together already and in order, so no level moves or sorts them again.
        family = Window.partitionBy("tree", *keys[: levels - level])
        slot = F.expr(f"at div {fanout**level} % {fanout}")
        found = found.select("*", *[F.max(F.when(slot == k, F.col("top"))).over(family).alias(f"slot{k}") for k in range(fanout)])
        digests = [F.coalesce(f"slot{k}", F.lit("")) for k in range(fanout)]
        before = F.concat(*[F.when(slot > k, digest).otherwise("") for k, digest in enumerate(digests)])
        after = F.concat(*[F.when(slot < k, digest).otherwise("") for k, digest in enumerate(digests)])
        several = F.col("n") > fanout**level
        found = found.withColumns({
            "top": F.when(several, F.sha2(F.concat(*digests), 256)).otherwise(F.col("top")),
            "proof": F.when(several, F.array_append("proof", F.struct(before.alias("before"), after.alias("after")))).otherwise(F.col("proof")),
        }).drop(*[f"slot{k}" for k in range(fanout)])
    return found.withColumnRenamed(keys[0], "block").drop(*keys[1:])


def _proved(leaves: DataFrame, crown: Callable[[DataFrame], DataFrame], fanout: int, levels: int) -> DataFrame:
    """``leaves`` (``tree``, ``id``, ``digest`` and more) with ``subroot``, ``root`` and ``proof``.

    ``crown`` gets the trees with their ``subroot`` and adds the ``root``
    above them and the ``proof`` from there on.
    """
    span = fanout**levels
    steps, tops, more = [written(_numbered(leaves), "manifest_leaves")], [], True
    while more:
        top = _climbed(steps[-1].select("tree", "at", "n", "digest"), fanout, levels).where(F.col("at") % span == 0)
        tops.append(written(top.select("tree", "n", F.col("block").alias("at"), F.col("top").alias("digest")), "manifest_tops"))
        if more := not tops[-1].where(F.col("n") > span).isEmpty():
            steps.append(tops[-1].where(F.col("n") > span).withColumn("n", F.expr(f"(n + {span - 1}) div {span}")))
    # A tree's root is the top of its only block.
    ends = [top.where(F.col("n") <= span).select("tree", F.col("digest").alias("subroot")) for top in tops]
    crowned = written(crown(reduce(DataFrame.unionAll, ends)), "manifest_roots")
    above = None
    for step, end in zip(reversed(steps), reversed(ends), strict=True):
        block = crowned.join(end.select("tree"), "tree").select("tree", F.lit(0).cast("bigint").alias("block"), "subroot", "root", F.col("proof").alias("on"))
        if above is not None:
            block = block.unionAll(above.select("tree", F.col("at").alias("block"), "subroot", "root", F.col("proof").alias("on")))
        found = _climbed(step, fanout, levels).join(block, ["tree", "block"]).withColumn("proof", F.concat("proof", "on")).drop("block", "top", "on")
        above = found if step is steps[0] else written(found, "manifest_proofs")
    return above


def manifest(
    docs: DataFrame, id_col: str = "doc_id", group_col: str = "source", fields: Sequence[str] = FIELDS, kept: Sequence[str] = (),
    fanout: int = FANOUT, levels: int = LEVELS,
) -> DataFrame:
    """Per row its id, ``leaf``, the ``subroot`` of its group, the ``root`` of all and the ``proof`` that leads there.

    ``leaf`` digests the ``fields``. Groups go by name, null first, rows by
    id, null first; rows of equal id by leaf, so repeated rows each have
    their place and any order of the same rows gives the same manifest. The
    columns ``kept`` are passed on. No rows give no manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = docs.select(
        tree.alias("tree"), F.col(id_col).alias("id"), leaf_digest(*[F.col(field) for field in fields]).alias("digest"),
        F.struct(F.lit(None).cast("int").alias("_"), *kept).alias("kept"),
    )

    def joined(trees: DataFrame) -> DataFrame:
        nodes = trees.select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("subroot").alias("digest"))
        found = _proved(nodes, lambda top: top.select("*", F.col("subroot").alias("root"), F.array().cast(PROOF).alias("proof")), fanout, levels)
        return found.select(F.col("id").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")

    found = _proved(leaves, joined, fanout, levels)
    return found.select(F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "proof", *[F.col("kept")[c].alias(c) for c in kept])
