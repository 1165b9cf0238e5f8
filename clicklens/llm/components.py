"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked with over any way.

    ``links`` has two long columns. Each round hangs the neighbours of a node
    on the smallest of them, first the larger ones, then the smaller ones, until
    only stars are left; this takes few rounds even for long chains, and no
    node's neighbours meet in one task. Nodes without links and roots are left out.
    """
    a, b = links.columns
    edges = stored(_ordered(links.select(F.col(a).alias("u"), F.col(b).alias("v"))), "components")
    seen = _checksum(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _ordered(_hang(both, "v > u"))
        edges = stored(_ordered(_hang(larger, "true").unionByName(
            larger.groupBy("u").agg(F.min("v").alias("v")))), "components")
        now = _checksum(edges)
        if now == seen:  # already stars
            break
        seen = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node ``u`` to the smaller ``v``."""
    return edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _hang(edges: DataFrame, moved: str) -> DataFrame:
    """The neighbours of each node that fulfil ``moved``, linked with its smallest neighbour or itself."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return edges.where(moved).join(smallest, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
