"""The outermost place that encloses each place, through any number of levels.

Every place points at its parent.  In each round all pointers jump to where their
target points, so they double their reach, and a chain of a thousand levels takes ten
rounds.  Once a round brings no place to its top, the pointers still under way run in
circles.  The smallest place of a circle is then taken as its top, and the places
that lead there follow their parents once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import written_once


def _follow(links: DataFrame) -> tuple[DataFrame, int]:
    """Follow ``place_id, parent`` until a place without parent or without a row.

    Returns place_id, top, levels (links followed), lowest (the smallest place
    passed) and arrived; and how many places have not arrived.
    """
    top = F.col("parent").isNull()
    state = written_once(links.select(
        "place_id", F.coalesce("parent", "place_id").alias("top"), F.when(top, 0).otherwise(1).cast("bigint").alias("levels"),
        F.col("place_id").alias("lowest"), top.alias("arrived")), "enclosing")
    reach, before = 1, None
    # Pointers in a circle go on until they have passed every place of it.
    while (under_way := state.where(~F.col("arrived")).count()) and (under_way != before or reach < under_way):
        ahead = state.select(F.col("place_id").alias("top"), F.col("top").alias("next_top"), F.col("levels").alias("more"),
                             F.col("lowest").alias("next_lowest"), F.col("arrived").alias("next_arrived"))
        moved = (state.where(~F.col("arrived")).join(ahead, "top", "left")
                 .select("place_id", F.coalesce("next_top", "top").alias("top"),
                         (F.col("levels") + F.coalesce("more", F.lit(0))).alias("levels"),
                         F.least("lowest", "next_lowest").alias("lowest"),
                         F.coalesce("next_arrived", F.lit(True)).alias("arrived")))
        state = written_once(state.where("arrived").unionByName(moved), "enclosing")
        reach, before = 2 * reach, under_way
    return state, under_way


def outermost_places(registry: DataFrame) -> DataFrame:
    """``place_id, root_place_id, levels`` of every row of ``registry``.

    ``registry`` has one row per place_id with its parent_place_id.  The root is
    the first place on the way up that has no parent or no row of its own.  Where
    the links run into a circle it is the smallest place_id on that circle.
    """
    links = registry.select("place_id", F.col("parent_place_id").alias("parent"))
    state, circling = _follow(links)
    found = state.where("arrived")
    if circling:
        # So far along, every pointer is on a circle, and its place's own pointer has gone all the way round.
        astray = state.where(~F.col("arrived"))
        on_circle = astray.select(F.col("top").alias("place_id")).distinct()
        tops = astray.join(on_circle, "place_id", "left_semi").select(F.col("lowest").alias("place_id")).distinct()
        cut = (links.join(astray.select("place_id"), "place_id", "left_semi")
               .join(tops.withColumn("is_top", F.lit(True)), "place_id", "left")
               .select("place_id", F.when(F.col("is_top").isNull(), F.col("parent")).alias("parent")))
        found = found.unionByName(_follow(cut)[0])
    return found.select("place_id", F.col("top").alias("root_place_id"), "levels")
