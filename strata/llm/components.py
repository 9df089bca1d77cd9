"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph by component.

    ``edges`` has two bigint columns ``a`` and ``b``. Returns one row per node
    that has an edge to another node: ``node`` and the label columns ``level``
    and ``root``, which are equal exactly within a component.

    Every round gives the nodes a random order (a bijective hash, new in each
    round), moves each node to its lowest neighbour and replaces the edges by
    those between the nodes that are left. The number of nodes falls by a
    constant factor a round, also on long chains. Neighbours are only ever
    reduced to a minimum, never gathered, so a node may have any number.
    """

    def shuffled(name: str, level: int):
        return F.xxhash64(F.lit(level), F.col(name))

    current = stored(edges.where("a <> b").select(shuffled("a", 0).alias("a"), shuffled("b", 0).alias("b")), "edges")
    moves: list[DataFrame] = []
    while not current.isEmpty():
        level = len(moves) + 1
        both = current.union(current.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        step = stored(
            lowest.select("node", F.least("node", "low").alias("low")).select("node", shuffled("low", level).alias("to")),
            "component-moves",
        )
        moves.append(step)
        current = stored(
            current.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "edges",
        )
    nodes = edges.where("a <> b").select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = None
    for level in range(len(moves), 0, -1):
        step = moves[level - 1]
        if labels is None:
            labels = step.select("node", F.lit(level).alias("level"), F.col("to").alias("root"))
            continue
        later = labels.select(F.col("node").alias("to"), F.col("level").alias("later"), F.col("root").alias("last"))
        labels = step.join(later, "to", "left").select(
            "node", F.coalesce("later", F.lit(level)).alias("level"), F.coalesce("last", "to").alias("root")
        )
    if labels is None:
        return nodes.select("node", F.lit(0).alias("level"), F.col("node").alias("root"))
    named = labels.withColumnRenamed("node", "key")
    return nodes.withColumn("key", shuffled("node", 0)).join(named, "key").select("node", "level", "root")
