"""Connected components of a graph given as edges, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.storage import stored


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node hangs by a single edge on a node that itself hangs on none."""
    ends = edges.select(F.explode(F.array(F.struct("node", F.lit(1).alias("hangs")), F.struct(F.col("to").alias("node"), F.lit(0).alias("hangs")))))
    uses = ends.select("col.*").groupBy("node").agg(F.sum("hangs").alias("hung"), F.min("hangs").alias("least"))
    return uses.where((F.col("hung") > 1) | ((F.col("hung") == 1) & (F.col("least") == 0))).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (columns ``a``, ``b``) with the smallest node it is connected to.

    Returns ``node`` and ``component``. Every round hangs each node's neighbours on its smallest
    neighbour, first the larger ones, then the smaller ones, until all components are stars; that
    takes about log(longest path) rounds. Loops and repeated edges do no harm; edges with a null
    end are ignored.
    """
    a, b = F.col("a"), F.col("b")
    found = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    while True:
        found = stored(found, "components")
        if _are_stars(found):
            break
        both = found.union(found.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
        larger = (
            both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        ).distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").where("to != least")
        found = least.union(smaller.select("to", "least")).toDF("node", "to").distinct()
    roots = found.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return found.toDF("node", "component").union(roots)
