"""Connected components of a graph whose links may outgrow any machine.

Links are pointed at ever smaller nodes until each component is a star around its smallest node.
The number of steps grows with the logarithm of a component's size, and no task gathers a node's links.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.texts import checkpointed


def _smallest(links: DataFrame) -> DataFrame:
    """For links (a, b): a and the smallest b, or a itself if that is smaller."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node of its component.

    Repeated links and links of a node to itself do no harm; rows with a null are ignored.
    """
    forward = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b and a is not null and b is not null")
    forward, before = checkpointed(forward.distinct()), None
    while True:
        state = forward.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            break
        before = state
        both = forward.unionByName(forward.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # larger neighbours of a node move to the smallest one
        large = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # then smaller neighbours do, together with the node itself
        pointed = large.join(_smallest(large), "a")
        small = pointed.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("s")).select("s.*")
        forward = checkpointed(small.where("a > b").distinct())
    roots = forward.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return forward.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node of each node's component, for links between nodes 0 to n - 1 in memory."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new != new[new]).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new
