"""Connected components of a graph of links, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscore.llm.storage import saved


def _smallest(links: DataFrame) -> DataFrame:
    """For each node the smallest among itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it is connected to.

    ``links`` has columns ``a`` and ``b``; the result has ``node`` and ``root``. Each pass links every node's
    larger neighbours, then its smaller ones, to the smallest of them, until only stars around each
    component's smallest node remain. The passes needed grow with the logarithm of the longest path.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        links = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = links.distinct()
        low = _smallest(links)
        links = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low).where("a != b")
        links = saved(links.distinct(), "links")
        last, mark = mark, links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if mark == last:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
