"""Connected components of an undirected graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir


def group_edges(members: DataFrame, node: str, group: str) -> DataFrame:
    """Edges linking every node of a group to the group's smallest node.

    A group of n nodes gives n - 1 edges (a star), never n^2 pairs, and the
    star keeps every node of the group in one component.
    """
    g = members.where(F.col(node).isNotNull() & F.col(group).isNotNull()).select(node, group).distinct()
    hub = g.groupBy(group).agg(F.min(node).alias("_hub"))
    return (
        g.join(hub, group)
        .where(F.col(node) != F.col("_hub"))
        .select(F.col(node).alias("src"), F.col("_hub").alias("dst"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbourhood."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("least"))
    return (
        both.where(F.col("dst") > F.col("src"))
        .join(least, "src")
        .select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("src").agg(F.min("dst").alias("least"))
    return (
        links.join(least, "src")
        .where(F.col("dst") != F.col("least"))
        .select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        .unionByName(least.select("src", F.col("least").alias("dst")))
        .distinct()
    )


def component_links(edges: DataFrame, on_round=None) -> DataFrame:
    """One row (src, dst) per node that is not the smallest of its component,
    ``dst`` being that smallest node.

    Alternates large-star and small-star steps until no link changes.  The
    number of rounds grows with the logarithm of the longest chain, and the
    links never outnumber the edges.  Neighbourhoods are only reduced to their
    minimum, so a node with very many neighbours is never gathered in a task.
    Each round's links are checkpointed to the shared folder, which cuts the
    lineage and survives lost executors.  ``on_round`` is called after each
    round with its number.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def state(links: DataFrame):
        return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst")), F.sum(F.hash("src", "dst"))).first())

    links = (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint(eager=True)
    )
    before, rounds = state(links), 0
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint(eager=True)
        now, rounds = state(links), rounds + 1
        if on_round:
            on_round(rounds)
        if now == before:
            break
        before = now
    return links


def connected_components(nodes: DataFrame, edges: DataFrame, on_round=None) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst``.  See
    :func:`component_links` for how it scales.
    """
    links = component_links(edges, on_round).select(F.col("src").alias("id"), F.col("dst").alias("label"))
    return nodes.select("id").distinct().join(links, "id", "left").select(
        "id", F.coalesce("label", "id").alias("label")
    )
