"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node id of each connected component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` of the
    same type.  Edges with a NULL end are ignored, NULL nodes form no group.

    Large-star and small-star steps alternate: first every node hands its
    larger neighbours to its smallest neighbour, then its smaller ones.  The
    edges turn into one star per component in a number of rounds that grows
    with the logarithm of the graph, not with the length of its paths.  No
    step lists pairs of neighbours, and the minimum per node combines before
    the shuffle, so a node with very many edges stays cheap.  Each round is
    checkpointed to the session's checkpoint folder.
    """
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
        .checkpoint()
    )
    before = _fingerprint(links)
    while before[0]:
        both = links.select(F.col("hi").alias("node"), F.col("lo").alias("near")).unionByName(
            links.select(F.col("lo").alias("node"), F.col("hi").alias("near"))
        )
        smallest = both.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.where(F.col("near") > F.col("node")).join(smallest, "node").select(F.col("near").alias("hi"), F.col("low").alias("lo")).distinct()
        low = large.groupBy("hi").agg(F.min("lo").alias("low"))
        small = large.join(low, "hi").select(
            F.inline(F.array(F.struct(F.col("hi"), F.col("low").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("low").alias("lo"))))
        )
        links = small.where(F.col("hi") != F.col("lo")).distinct().checkpoint()
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    root = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return nodes.select("node").distinct().join(root, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
