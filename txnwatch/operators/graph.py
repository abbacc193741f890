"""Connected components of a link table that may not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.session import save


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for each node of the links ``a, b`` (none null; other columns are ignored).

    All nodes of a component share one root, a node of it. Each round hangs every node
    under its smallest neighbour and contracts the links. Nodes are ordered by a hash first,
    so even chains in order of their nodes take a logarithmic number of rounds. Links of a
    much-linked node meet only in partial minima and in joins that Spark can split.
    """
    a, b = (F.struct(F.xxhash64(c).alias("hash"), F.col(c).alias("node")) for c in ("a", "b"))
    ordered = lambda x, y: (F.least(x, y).alias("low"), F.greatest(x, y).alias("high"))
    links = save(links.where("a <> b").select(*ordered(a, b)).distinct())
    roots = links.select(F.explode(F.array("low", "high")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        parents = save(links.groupBy(F.col("high").alias("root")).agg(F.min("low").alias("parent")))
        roots = roots.join(parents, "root", "left").select("node", F.coalesce("parent", "root").alias("root"))
        ends = links.join(parents.toDF("low", "low_parent"), "low", "left").join(parents.toDF("high", "y"), "high")
        ends = ends.select(F.coalesce("low_parent", "low").alias("x"), "y").where("x <> y")
        links = save(ends.select(*ordered(F.col("x"), F.col("y"))).distinct())
    return roots.select("node.node", F.col("root.node").alias("root"))
