"""Connected components of a graph given as links, without gathering any group.

Alternates two steps that only need each node's smallest neighbour: first every
larger neighbour of a node is linked to that smallest one, then every smaller
one is. Both keep the components as they are, and the links end up as stars
around each component's smallest node after about log(n) rounds.

The smallest neighbours are written before they are joined, so that Spark knows
their size and can split the links of a node that has very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demopanel.sources.sinks import materialize, new_location, save_and_reload


def _relink_larger(links: DataFrame) -> DataFrame:
    """Links the larger neighbours of each node to the smallest of its neighbours and itself."""
    both = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("near")),
    )).alias("x")).select("x.*")
    least = materialize(both.groupBy("node").agg(F.least("node", F.min("near")).alias("least")), "least_neighbours")
    larger = both.where("near > node").join(least, "node")
    return larger.select(F.col("least").alias("a"), F.col("near").alias("b")).distinct()


def _relink_smaller(links: DataFrame) -> DataFrame:
    """Links each node, and its smaller neighbours, to the smallest of these."""
    least = materialize(links.groupBy("b").agg(F.min("a").alias("least")), "least_neighbours")
    smaller = links.join(least, "b").where("a > least").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return smaller.union(least.select(F.col("least").alias("a"), "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with its component, named by the component's smallest node.

    `links` has two bigint columns a and b; order, repeats, self-links and nulls
    don't matter. Returns node, component. Nodes without a link to another
    aren't returned.
    """
    spark = links.sparkSession
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links, before = save_and_reload(links, new_location(spark, "links")), None
    while True:
        links = save_and_reload(_relink_smaller(materialize(_relink_larger(links), "links")), new_location(spark, "links"))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
