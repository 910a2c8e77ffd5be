"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.store import stored


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest index that each one reaches."""
    least = np.arange(len(linked))
    while True:
        step = np.minimum(least, np.where(linked, least[None, :], len(linked)).min(axis=1, initial=len(linked)))
        if (step == least).all():
            return least
        least = step


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``edges`` (``a``, ``b``).

    Alternates large-star and small-star steps: every node links its larger,
    then its smaller neighbours to the smallest one, until all nodes hang on the
    smallest of their component.  Each step aggregates before it joins, and the
    joins are ones that adaptive execution can split at nodes with many edges.
    """
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen, links = None, stored(links)
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen = state
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(small.union(low).distinct())
