"""Connected components of a large set of links, on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest reachable id, for every id in ``links`` (a, b).

    Alternates two steps until nothing changes: every node passes the smallest id it knows to its
    larger neighbours, then to itself and its smaller ones. This shortens paths quickly and ends
    with a star around each component's smallest id. Each round is checkpointed.
    """
    edges = _directed(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    before = None
    while True:
        edges = edges.checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = _with_smallest(_directed(larger))
        edges = _directed(
            down.select(F.col("v").alias("u"), F.col("m").alias("v")).union(down.select("u", F.col("m").alias("v")))
        )


def _directed(edges: DataFrame) -> DataFrame:
    return edges.where("u > v").distinct()


def _with_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` with ``m``, the smallest id among each ``u`` and its neighbours."""
    return edges.join(edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "u")
