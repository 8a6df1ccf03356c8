"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored


def _hooked(links: DataFrame, own: bool) -> DataFrame:
    """Tie each node's neighbours to the least among them and the node.

    With ``own`` the node looks at its smaller neighbours and is tied itself too,
    otherwise its larger ones are tied. ``links`` has node > other.
    """
    both = links if own else links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    tied = both.join(least, "node")
    if own:
        tied = (tied.where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
                .unionByName(least.select("node", F.col("least").alias("other"))))
    else:
        tied = tied.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return tied.where("node > other").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (node, other) that isn't its own component's least.

    The component is its least node. Each pass ties nodes to smaller ones until all
    links lead straight to the least node; the number of passes grows with the
    logarithm of the longest chain.
    """
    state = stored(links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                   .where("node > other").distinct(), "links")
    seen = None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if mark == seen:
            return state.withColumnRenamed("other", "component")
        seen = mark
        state = stored(_hooked(_hooked(state, own=False), own=True), "links")
