"""Places among other places: what encloses them and who competes with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.categories import classify_places, place_group_lookup
from footfall.operators.enclosing import outermost_places
from footfall.operators.nearby import count_nearby
from footfall.streaming.registry import latest_lines

WALKING_DISTANCE_M = 1000.0
WHOLE = "decimal(38,0)"


def enclosing_place_visits(places: DataFrame, place_weeks: DataFrame) -> DataFrame:
    """Visits rolled up to the outermost enclosing place, such as a mall.

    One row per root of at least one other listed place: root_place_id, places
    (listed ones with this root), levels (the longest way up) and visits (all
    counts of these places in ``place_weeks``, which has one row per place,
    panel and week; null beyond the BIGINT range).
    """
    roots = outermost_places(latest_lines(places))
    # One number per place before the join, however many weeks a place has.
    total = F.aggregate("visits", F.lit(0).cast(WHOLE), lambda s, n: (s + n).cast(WHOLE))
    visits = place_weeks.groupBy("place_id").agg(F.sum(total).alias("visits"))
    return (roots.join(visits, "place_id", "left").groupBy("root_place_id")
            .agg(F.count(F.lit(1)).alias("places"), F.max("levels").cast("int").alias("levels"),
                 F.coalesce(F.sum("visits"), F.lit(0)).cast(WHOLE).try_cast("bigint").alias("visits"),
                 F.max(F.col("place_id") != F.col("root_place_id")).alias("encloses"))
            .where("encloses").drop("encloses"))


def nearby_competitors(places: DataFrame, radius_m: float = WALKING_DISTANCE_M) -> DataFrame:
    """For each store: stores of its category within ``radius_m``, and how far the nearest is.

    A store stands where its newest registry line says; without a valid position
    there it is left out.
    """
    position = F.max_by(F.struct("latitude", "longitude"), "record_no")
    stands = places.groupBy("place_id").agg(position.alias("at")).select("place_id", "at.*")
    return count_nearby(place_group_lookup(classify_places(places)).join(stands, "place_id"), radius_m)
