"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored


def _point_to_least(pairs: DataFrame, keep_self: bool) -> DataFrame:
    """Link every neighbour of ``u`` (and ``u`` itself on request) to the least node that ``u`` sees."""
    least = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    moved = pairs.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if keep_self:
        moved = moved.union(least.select("u", F.col("m").alias("v")))
    return moved.filter("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; ``component`` is the least node reachable.

    ``links`` has two columns of one integer type.  Alternates two steps until
    nothing changes: link a node's larger neighbours to its least neighbour,
    then its smaller ones.  Both keep the components and flatten them to stars
    in a logarithmic number of rounds, whatever the size of the largest one;
    minima are combined before the shuffle, so a hub costs no task more than
    its links.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct(),
                   "components")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        seen = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _point_to_least(both, keep_self=True)
        edges = stored(_point_to_least(larger, keep_self=True), "components")
