"""Connected components of a table of links, by alternating star contractions.

Every node repeatedly hands its neighbours to the smallest node it knows, first
to larger neighbours (large star), then to smaller ones (small star), until
each component is a star around its smallest node.  A round is two aggregates
and two joins over the links; no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfit.llm.common import stored


def _state(pairs: DataFrame) -> tuple:
    """Tells two sets of distinct pairs apart."""
    code = F.xxhash64("a", "b")
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(code), F.sum(F.shiftright(code, 20))).first())


def components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of node numbers; returns (node, root) for every linked node.

    ``root`` is the smallest node that can be reached.  Links from a node to
    itself and links with a null end are ignored; the order and number of
    repeated links do not matter.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    pairs = stored(links.sparkSession.createDataFrame([], "a long, b long").union(
        pairs.where((F.col("a") != F.col("b")) & links[a].isNotNull() & links[b].isNotNull()).distinct()), "links")
    before, now = None, _state(pairs)
    while now != before:
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(low, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stored(small.union(low).distinct(), "links")
        before, now = now, _state(pairs)
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return roots.union(pairs.select("a", "b"))
