"""Connected components of a link table, by contracting it until no link is left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.store import stored


def _flatten(parents: DataFrame) -> DataFrame:
    """Point every node of a forest (node, component) straight at its root."""
    while True:
        above = parents.select(F.col("node").alias("component"), F.col("component").alias("higher"))
        parents = stored(parents.join(above, "component", "left")
                         .select("node", F.coalesce("higher", "component").alias("component"),
                                 (F.col("higher") < F.col("component")).alias("moved")), "forest")
        done = parents.where("moved").isEmpty()
        parents = parents.drop("moved")
        if done:
            return parents


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that a link (a, b) names.

    In each round every node joins its smallest neighbour; the links that then
    still connect different groups form a smaller table for the next round.
    """
    found = None
    while True:
        both = links.select("a", "b").union(links.select("b", "a"))
        step = _flatten(stored(both.groupBy("a").agg(F.min("b").alias("b"))
                               .select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "parents"))
        if found is None:
            found = step
        else:
            higher = step.toDF("component", "higher")
            found = stored(found.join(higher, "component", "left")
                           .select("node", F.coalesce("higher", "component").alias("component")), "components")
        links = stored(links.join(step.toDF("a", "of_a"), "a").join(step.toDF("b", "of_b"), "b")
                       .where("of_a <> of_b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct(),
                       "open-links")
        if links.isEmpty():
            return found
