"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.llm.common import saved


def _rooted(spark: SparkSession, parents: DataFrame) -> DataFrame:
    """(id, label) with every chain of parents followed to its end; each pass doubles the reach."""
    while True:
        above = parents.select(F.col("id").alias("label"), F.col("label").alias("above"))
        moved = saved(
            spark,
            parents.join(above, "label", "left").select("id", F.coalesce("above", "label").alias("label"), F.col("above").isNotNull().alias("moved")),
            "labels",
        )
        parents = moved.select("id", "label")
        if moved.filter("moved").isEmpty():
            return parents


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest id each node of ``edges`` (a, b: bigint) is connected to, as (id, label).

    Every round hangs each node below its smallest neighbour and shrinks the
    graph to the roots of the trees that arise, so the number of rounds grows
    with the logarithm of the graph. Each round's tables are written to the
    checkpoint folder; a node with very many edges only ever takes part in
    joins and partial minima. Nodes without an edge to another do not appear.
    """
    labels = None
    while True:
        edges = saved(
            spark,
            edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(),
            "edges",
        )
        if edges.isEmpty():
            break
        roots = _rooted(spark, edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("label")))
        if labels is None:
            labels = roots
        else:  # roots of earlier rounds may now hang below others
            further = roots.select(F.col("id").alias("label"), F.col("label").alias("further"))
            labels = labels.join(further, "label", "left").select("id", F.coalesce("further", "label").alias("label")).union(roots)
            labels = saved(spark, labels, "labels")
        for end in ("a", "b"):
            edges = edges.join(roots.select(F.col("id").alias(end), "label"), end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
    if labels is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("label"))
    smallest = labels.select("label").distinct().select(F.col("label").alias("id"), "label")
    return saved(spark, labels.union(smallest), "components")
