"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.llm.texts import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every linked node.

    ``links`` has two columns, ``a`` and ``b``, of one sortable type.  Each
    round hangs larger neighbours onto the smallest one and then smaller ones,
    which takes a number of rounds logarithmic in the longest path.  Every
    step is written to the shared scratch folder; as a table of its own, the
    smallest neighbour of a node joins its many links in as many tasks as
    Spark splits them into.  No links give no rows.
    """
    edges = stored(_downward(links), "component-links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "component-least")
        outer = stored(_downward(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))),
                       "component-links")
        least = stored(outer.groupBy("a").agg(F.min("b").alias("m")), "component-least")
        inner = outer.join(least, "a")
        edges = stored(_downward(inner.select(F.col("b").alias("a"), F.col("m").alias("b"))
                                 .unionAll(least.select("a", F.col("m").alias("b")))), "component-links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end; loops go."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
