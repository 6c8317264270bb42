"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns a and b).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours. Both keep the
    components as they are and flatten them to stars. Returns node and
    component, without the components' own smallest nodes. No row count grows
    beyond the links given.
    """
    links = scratch.store(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links-0")
    state, turn = _state(links), 0
    while True:
        turn += 1
        both = links.union(links.select("b", "a"))
        large = _to_smallest(both, _lowest(both, scratch, f"low-{turn}"), larger=True)
        large = scratch.store(large.distinct(), f"large-{turn}")
        small = _to_smallest(large, _lowest(large, scratch, f"lower-{turn}"), larger=False)
        small = scratch.store(small.distinct(), f"links-{turn}")
        for done in (f"low-{turn}", f"large-{turn}", f"lower-{turn}", f"links-{turn - 1}"):
            scratch.drop(done)
        links, before, state = small, state, _state(small)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _lowest(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Each node's smallest neighbour, stored: only a join with a table of its own can split a node of very many links."""
    return scratch.store(links.groupBy("a").agg(F.min("b").alias("low")), name)


def _to_smallest(links: DataFrame, lowest: DataFrame, larger: bool) -> DataFrame:
    """Link the larger, or the smaller, neighbours of each node ``a`` to its smallest neighbour or itself."""
    joined = links.join(lowest, "a").withColumn("low", F.least("a", "low"))
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.where("a <> b")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
