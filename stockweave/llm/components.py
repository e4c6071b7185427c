"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.session import shared_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Edges (a, b) to rows (node, component): every node that has an edge to
    another, with the smallest node it can reach.

    Alternates the large-star and small-star steps: each node's neighbours are
    hooked to the smallest of them until every component is a star. The number
    of rounds grows with the logarithm of the size. Minima are combined before
    the shuffle, so a node with very many neighbours is no hot spot. Each round
    cuts its lineage in the shared checkpoint folder.
    """
    shared_folder(edges.sparkSession)
    # Every edge goes from the larger to the smaller node.
    graph = (edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct().checkpoint())
    before = None
    while True:
        state = graph.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return (graph.select(F.col("a").alias("node"), F.col("b").alias("component"))
                         .unionAll(graph.select("b", "b")).distinct())
        before = state
        both = graph.unionAll(graph.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        graph = small.unionAll(least.select("a", "m")).distinct().checkpoint()
