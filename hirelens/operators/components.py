"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Name each linked id by the smallest id that it can reach.

    ``links`` has two columns of ids; direction and repeats don't matter. Returns (id, component)
    for every id that occurs. Each round takes the smallest label among an id and its neighbours,
    then that label's own label, and is written to the shared folder, until no label changes.
    """
    a, b = links.columns
    ends = F.explode(F.array(F.struct(F.col(a).alias("id"), F.col(b).alias("other")),
                             F.struct(F.col(b).alias("id"), F.col(a).alias("other"))))
    edges = materialize(links.where(F.col(a) != F.col(b)).select(ends.alias("end")).select("end.*").distinct(), "links")
    labels = materialize(edges.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), "labels")
    total = lambda t: t.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
    before, now = None, total(labels)
    while now != before:
        seen = edges.join(labels.select(F.col("id").alias("other"), "component"), "other").select("id", "component")
        nearest = seen.union(labels).groupBy("id").agg(F.min("component").alias("component"))
        target = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        labels = materialize(nearest.join(target, "component", "left").select(
            "id", F.least("component", "further").alias("component")), "labels")
        before, now = now, total(labels)
    return labels
