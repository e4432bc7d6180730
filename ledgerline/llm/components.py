"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.sinks import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, itself included.

    ``links`` has two columns of one orderable type; direction, repeats and
    loops don't matter. Returns ``node, component`` for every node with a link
    to another. Each round points a node's greater neighbours, then its smaller
    ones, at the least node around it; a long chain takes about the logarithm
    of its length in rounds. Only a count and a checksum reach the driver.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges = cut_lineage(edges, "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        down = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(down.union(least.select("u", "m")).where("u > v").distinct(), "links")
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
