"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from keyledger.session import stored



def _to_least(links: DataFrame) -> DataFrame:
    """Link every neighbour ``b`` of ``a`` to the least of ``a`` and its neighbours.

    The least neighbour comes from an aggregation and is joined back, so that a
    node with very many neighbours is spread over tasks.
    """
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return links.join(least, "a").select("a", "b", "least")


def components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every id in ``links`` (a, b: long) that is not the least of its component.

    Each round links every node's larger neighbours to its least neighbour and
    then its smaller ones too.  The links of a component thus turn into a star
    around its least id after a few rounds, also for long chains.  Every round
    is written to the shared folder; null ids are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        larger = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = _to_least(larger.where("a <> b").distinct())
        links = (smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(smaller.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        links = stored(links, "components")
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
