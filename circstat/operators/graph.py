"""Connected components of a large undirected graph with DataFrame joins.

The graph is contracted until no link is left. In each round every node
picks the member of its closed neighbourhood with the smallest hash, the
hash being drawn anew each round, and is merged into it; links inside a
merged group vanish and repeated links collapse. A constant share of the
nodes disappears per round whatever the shape of the graph, so the number
of rounds grows with the logarithm of its size, for long chains too, and
there is no limit on rounds. Each round's choices are checkpointed to the
cluster's shared folder; at the end they are followed back from the last
round to the first, and the smallest node of every component becomes its
label. Once the links left are few enough for one task (a fixed, counted
bound), a single task finishes them instead of further rounds. The driver
only learns how many links are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circstat.sources.store import checkpoint_root


def star_edges(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member.

    This connects a group without emitting all pairs inside it: a group of
    n members gives n - 1 edges, and the smallest member is found with a
    partially aggregated min, so a huge group costs no single task its rows.
    """
    pairs = memberships.select(F.col(member).alias("node"), F.col(group).alias("grp")).distinct()
    hubs = pairs.groupBy("grp").agg(F.min("node").alias("hub"))
    return (
        pairs.join(hubs, "grp")
        .where(F.col("node") != F.col("hub"))
        .select(F.col("node").alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )


def _merge_partners(links: DataFrame, turn: int) -> DataFrame:
    """Per node, the member of its closed neighbourhood whose hash of this round is smallest."""

    def drawn(name: str):
        return F.struct(F.xxhash64(F.col(name), F.lit(turn)).alias("draw"), F.col(name).alias("node"))

    best = links.groupBy("src").agg(F.min(drawn("dst")).alias("other"))
    return best.select(F.col("src").alias("node"), F.least("other", drawn("src"))["node"].alias("into"))


def _merge_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One task's links merged to the end: every node with the node its group gathers at."""
    into: dict = {}

    def top(node):
        while (up := into.setdefault(node, node)) != node:
            into[node] = into[up]
            node = up
        return node

    for batch in batches:
        for a, b in zip(batch["src"], batch["dst"], strict=True):
            a, b = top(a), top(b)
            into[max(a, b)] = min(a, b)
    if into:
        yield pd.DataFrame({"node": list(into), "into": [top(node) for node in into]})


def linked_components(edges: DataFrame, one_task_links: int = 200_000) -> DataFrame:
    """Label (``node``, ``label``) every node that has a link with its component's smallest node.

    ``edges`` has columns ``src`` and ``dst``; direction, repeats, links of a
    node to itself and rows with a null end change nothing. At most
    ``one_task_links`` links (both directions counted) are ever given to a
    single task.
    """
    checkpoint_root(edges.sparkSession)
    there = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    links = there.unionByName(there.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    rounds: list[DataFrame] = []
    while left := links.count():
        if left <= one_task_links:
            shape = links.select(F.col("src").alias("node"), F.col("dst").alias("into")).schema
            rounds.append(links.coalesce(1).mapInPandas(_merge_all, shape).checkpoint())
            break
        merged = _merge_partners(links, len(rounds)).checkpoint()
        rounds.append(merged)
        links = (
            links.join(merged.select(F.col("node").alias("src"), F.col("into").alias("a")), "src")
            .join(merged.select(F.col("node").alias("dst"), F.col("into").alias("b")), "dst")
            .where(F.col("a") != F.col("b"))
            .select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .distinct()
            .checkpoint()
        )
    if not rounds:
        return there.select(F.col("src").alias("node"), F.col("dst").alias("label")).limit(0)
    found = rounds.pop()
    for merged in reversed(rounds):
        later = found.select(F.col("node").alias("into"), F.col("into").alias("last"))
        found = merged.join(later, "into", "left").select("node", F.coalesce("last", "into").alias("into")).checkpoint()
    lowest = found.groupBy("into").agg(F.min(F.least("node", "into")).alias("label"))
    return found.join(lowest, "into").select("node", "label")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node of ``nodes`` (column ``node``) with its component's smallest node.

    ``edges`` has columns ``src`` and ``dst`` naming nodes of ``nodes``;
    direction is ignored. Nodes without links are their own component.
    """
    alone = nodes.select("node").distinct()
    return alone.join(linked_components(edges), "node", "left").select("node", F.coalesce("label", "node").alias("label"))
