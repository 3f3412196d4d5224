"""Connected components of a graph of any shape, in a logarithmic number of rounds.

Each round rewires the edges twice. First every node hangs its larger
neighbours on the smallest node it knows; then it does the same with itself
and its smaller neighbours. Paths halve instead of shrinking by one step, and
the graph ends as one star per component, with its smallest node in the
middle. The edge list never grows. Every round is checkpointed to the shared
folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import checkpoint_root


EDGES_PER_TASK = 100_000


def serve_larger(edges: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node among its neighbours and itself."""
    seen = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = seen.groupBy("node").agg(F.min("low").alias("least")).select(
        F.col("node").alias("low"), F.least("node", "least").alias("least"))
    return edges.join(least, "low").select("node", F.col("least").alias("low")).filter(F.col("node") != F.col("low"))


def serve_smaller(edges: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    # Groups should come linked to their smallest node; then no node has many smaller neighbours here.
    least = F.min("low").over(Window.partitionBy("node"))
    pairs = edges.withColumn("least", least).select(F.explode(F.array("node", "low")).alias("node"), F.col("least").alias("low"))
    return pairs.filter(F.col("node") != F.col("low")).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """node, component (the smallest node reachable) for every node that has an edge to another.

    Edges with a null end, from a node to itself and repeated ones change nothing.
    """
    checkpoint_root(edges.sparkSession)
    edges = (edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low"))
             .filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("low")))
             .distinct().checkpoint())
    state = None
    while True:
        count, digest = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if (count, digest) == state:
            break
        state = count, digest
        # Few edges need few tasks, whatever number of partitions they were written in.
        edges = serve_smaller(serve_larger(edges.coalesce(1 + count // EDGES_PER_TASK))).checkpoint()
    middles = edges.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.withColumnRenamed("low", "component").unionByName(middles).coalesce(1 + 2 * state[0] // EDGES_PER_TASK)
