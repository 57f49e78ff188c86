"""Iterative graph operators on edge DataFrames.

Both run a loop on the driver whose body is a DataFrame plan; the driver
only reads one count per round to test for convergence.  Each round's
result is written to the shared folder, which cuts the lineage so that a
lost executor recomputes one round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.sources.sinks import keep


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label each vertex with the smallest vertex id of its component.

    ``edges`` holds undirected links.  Each round every vertex takes the
    smallest label among itself and its neighbours, then jumps to its
    label's label (pointer jumping), which shortens long chains quickly.
    Labels only ever get smaller, so the loop ends by itself.
    Returns (vertex, component).
    """
    e = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
              .filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = keep(both)
    labels = keep(both.select(F.col("a").alias("v")).distinct().withColumn("c", F.col("v")))
    while True:
        via = (both.join(labels.withColumnRenamed("v", "b").withColumnRenamed("c", "cb"), "b")
                   .groupBy(F.col("a").alias("v")).agg(F.min("cb").alias("cn")))
        step = (labels.join(via, "v", "left")
                      .select("v", F.least("c", F.coalesce("cn", "c")).alias("c")))
        jump = (step.join(step.select(F.col("v").alias("c"), F.col("c").alias("cc")), "c", "left")
                    .select("v", F.least("c", F.coalesce("cc", "c")).alias("c")))
        new = keep(jump)
        changed = (new.join(labels.withColumnRenamed("c", "old"), "v")
                      .filter(F.col("c") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            return labels.select(F.col("v").alias("vertex"), F.col("c").alias("component"))


def ancestor_closure(links: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """All (node, ancestor, distance) pairs reachable upward through links.

    Semi-naive evaluation: each round extends only the pairs found in the
    previous round by one link, keeps pairs not seen before, and stops when
    a round finds none.  Distance is the smallest number of steps; a node is
    never reported as its own ancestor, so cycles end.
    """
    l = keep(links.select(F.col(child).alias("c"), F.col(parent).alias("p"))
                  .filter(F.col("c") != F.col("p")).distinct())
    found = l.select(F.col("c").alias("node"), F.col("p").alias("ancestor"), F.lit(1).alias("distance"))
    delta = found
    step = 1
    while True:
        step += 1
        ext = (delta.alias("d").join(l.alias("l"), F.col("d.ancestor") == F.col("l.c"))
                    .select("d.node", F.col("l.p").alias("ancestor"))
                    .filter(F.col("node") != F.col("ancestor"))
                    .distinct())
        fresh = keep(ext.join(found, ["node", "ancestor"], "left_anti")
                        .withColumn("distance", F.lit(step)))
        if fresh.limit(1).count() == 0:
            break
        found = found.unionByName(fresh)  # only the new pairs are written
        delta = fresh
    return found
