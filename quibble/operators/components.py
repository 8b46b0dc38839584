"""Connected components of a link table, with DataFrames.

``component_labels`` alternates two star operations until nothing changes.
The first links every larger neighbour of a node to the smallest neighbour the
node knows; the second links a node's smaller neighbours to their minimum.
Both keep the components as they are and shorten every path, so a chain of n
links needs about log(n) rounds, and there is no limit on its length.  At the
end each node points straight at the smallest node of its component.

Each round is made of grouped minimums, which combine before the shuffle, and
joins against one row per node.  Those rows are written out before they are
joined: the join then either broadcasts them, when they are small, or shuffles
both of its sides, and adaptive execution can split the rows of a node with
very many neighbours.  Only a count and a
checksum of the links reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quibble.operators.staging import Staging


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``.

    ``links`` has two columns of one orderable type; each row links two nodes.
    A row with a NULL on either side is ignored, and a node linked only to
    itself is its own component.  ``component`` is the smallest node that can
    be reached."""
    staging = Staging(links.sparkSession, "components")
    left, right = (F.col(f"`{name}`") for name in links.columns)
    links = links.where(left.isNotNull() & right.isNotNull())
    pairs = staging.write(
        links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct()
    )
    edges = pairs.where("high != low")
    before = _fingerprint(edges)
    last = []
    while True:
        lowest = staging.write(_both_ways(edges).groupBy("node").agg(F.min("other").alias("lowest")))
        shorter = staging.write(_small_star(_large_star(edges, lowest)))
        staging.drop(*last, lowest)
        edges, last = shorter, [shorter]
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("low").alias("high"), "low")
    return (
        edges.union(roots)
        .union(pairs.where("high = low"))
        .groupBy(F.col("high").alias("node"))
        .agg(F.min("low").alias("component"))
    )


def _fingerprint(edges: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), total).first())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    return (
        _both_ways(edges)
        .where("other > node")
        .join(lowest, "node")
        .select(F.col("other").alias("high"), F.least("node", "lowest").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = edges.join(lowest, "high").where("low != lowest").select(F.col("low").alias("high"), "lowest")
    return lowest.union(moved).distinct().toDF("high", "low")


def connected_components(edges: DataFrame, entity: str, attribute: str, entities: DataFrame) -> DataFrame:
    """Component label (smallest entity id) and size for every entity.

    ``edges`` holds (entity, attribute) links, such as a customer and an email;
    entities sharing an attribute belong together.  ``entities`` holds every
    entity, linked or not."""
    links = edges.select(F.col(entity).alias("node"), F.col(attribute).alias("via")).distinct()
    staging = Staging(edges.sparkSession, "clusters")
    links = staging.write(links)
    hubs = staging.write(links.groupBy("via").agg(F.min("node").alias("hub")))
    linked = component_labels(links.join(hubs, "via").select("node", "hub"))
    labels = staging.write(
        entities.select(F.col(entity).alias("node"))
        .distinct()
        .join(linked, "node", "left")
        .select("node", F.coalesce("component", "node").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias(entity), F.col("label").alias("cluster_id"), "cluster_size"
    )
