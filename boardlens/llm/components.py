"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlens.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``links`` (columns ``a, b``); the root is its component's smallest node.

    Links turn until all point to roots: first each node hands its larger
    neighbours to its smallest one, then its smaller ones (alternating large
    and small stars).  Only minima per node are shuffled besides the links.
    """
    links = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .where("high != low").distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        large = both.where("low > high").join(_smallest(both), "high").select(F.col("low").alias("high"), F.col("to").alias("low"))
        lowest = _smallest(large)
        small = (large.join(lowest, "high").select(F.col("low").alias("high"), F.col("to").alias("low"))
                 .union(lowest.select("high", "to")))
        links = stored(small.where("high != low").distinct(), "links")
        before, state = state, _state(links)
        if before == state:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(links.select("low", "low").distinct())


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("to"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
