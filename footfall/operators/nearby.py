"""How many places of a kind lie around each one, and how far the nearest is.

Positions are put into cells at least as large as the distance searched, so only
the cells next to a position are looked at.  Places at one position count together.
Where the first search finds nothing, the distance grows step by step; the positions
still searching then lie far apart, so that few of them meet any one cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import written_once

EARTH_RADIUS_M = 6371008.8
FARTHEST_M = math.pi * EARTH_RADIUS_M
GROWTH = 4
POSITION = ("group_id", "latitude", "longitude")


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """The great-circle distance of two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), F.lit(2.0))
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)


class Cells:
    """Bands of latitude, each cut into equal cells, for searches up to ``reach_m``."""

    def __init__(self, reach_m: float):
        # A little more than the distance itself, for rounding.
        self._reach = math.degrees(reach_m / EARTH_RADIUS_M) * (1 + 1e-9) + 1e-9

    def _spread(self, latitude: Column) -> Column:
        """How many degrees of longitude the search covers at a latitude: 180 near a pole."""
        apart = F.sin(F.radians(F.lit(min(self._reach, 90.0)))) / F.cos(F.radians(latitude))
        near_pole = F.abs(latitude) + self._reach >= 90
        return F.when(near_pole, 180.0).otherwise(F.degrees(F.asin(F.least(apart, F.lit(1.0)))) + 1e-9)

    def _in_band(self, band: Column) -> Column:
        """The number of cells in a band, none narrower than a search from the next band."""
        edge = F.greatest(F.abs(band * self._reach - 90), F.abs((band + 1) * self._reach - 90)) + self._reach
        return F.greatest(F.floor(360 / self._spread(edge)), F.lit(1))

    def _band(self, latitude: Column) -> Column:
        return F.floor((latitude + 90) / self._reach)

    def place(self, positions: DataFrame) -> DataFrame:
        """``positions`` with their ``band`` and ``cell``."""
        cells = self._in_band(F.col("band"))
        return positions.withColumn("band", self._band(F.col("latitude"))).withColumn(
            "cell", F.pmod(F.floor((F.col("longitude") + 180) / 360 * cells), cells))

    def around(self, positions: DataFrame) -> DataFrame:
        """``positions`` once for each ``band`` and ``cell`` that the search touches."""
        lat, lon = F.col("latitude"), F.col("longitude")
        bands = F.sequence(self._band(lat - self._reach), self._band(lat + self._reach))
        cells, spread = self._in_band(F.col("band")), self._spread(lat)
        first = F.floor((lon - spread + 180) / 360 * cells)
        last = F.least(F.floor((lon + spread + 180) / 360 * cells), first + cells - 1)
        return positions.withColumn("band", F.explode(bands)).withColumn(
            "cell", F.explode(F.transform(F.sequence(first, last), lambda c: F.pmod(c, cells))))


def _search(seeking: DataFrame, positions: DataFrame, reach_m: float) -> DataFrame:
    """For each position: the places at others within reach, and the distance of the nearest."""
    cells = Cells(reach_m)
    other = cells.place(positions).select(
        "group_id", "band", "cell", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("places").alias("near"))
    apart = distance_m(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    elsewhere = (F.col("latitude") != F.col("lat")) | (F.col("longitude") != F.col("lon"))
    return (cells.around(seeking.select(*POSITION)).join(other, ["group_id", "band", "cell"]).where(elsewhere)
            .withColumn("apart", apart).where(F.col("apart") <= reach_m)
            .groupBy(*POSITION).agg(F.sum("near").alias("near"), F.min("apart").alias("nearest_m")))


def count_nearby(places: DataFrame, radius_m: float) -> DataFrame:
    """For each place: others of its group within ``radius_m``, and the distance to the nearest.

    ``places`` has place_id (unique), group_id, latitude and longitude; rows
    without a valid position are left out.  Columns: place_id, group_id,
    competitors, nearest_m (at any distance; null for the only one of its group).
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = lat.between(-90, 90) & lon.between(-180, 180)  # NaN is above any number
    # One longitude for the date line and for each pole.
    lon = F.when(F.abs(lat) == 90, 0.0).when(lon == 180, -180.0).otherwise(lon)
    placed = written_once(places.where(valid).select("place_id", "group_id", "latitude", lon.alias("longitude")), "placed")
    positions = written_once(placed.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("places")), "positions")

    around = written_once(positions.join(_search(positions, positions, radius_m), list(POSITION), "left"), "around")
    nearest = around.select(*POSITION, "near", F.when(F.col("places") > 1, 0.0).otherwise(F.col("nearest_m")).alias("nearest_m"))
    several = positions.groupBy("group_id").count().where("count > 1").select("group_id")
    alone = nearest.where("nearest_m is null").select(*POSITION)
    seeking = written_once(alone.join(several, "group_id", "left_semi"), "seeking")
    reach, farther = radius_m, []
    while not seeking.isEmpty():
        reach = min(reach * GROWTH, FARTHEST_M)
        farther.append(written_once(_search(seeking, positions, reach).select(*POSITION, F.col("nearest_m").alias("beyond_m")), "farther"))
        if reach == FARTHEST_M:
            break
        seeking = written_once(seeking.join(farther[-1], list(POSITION), "left_anti"), "seeking")
    beyond = farther[0] if farther else nearest.limit(0).select(*POSITION, F.col("nearest_m").alias("beyond_m"))
    for more in farther[1:]:
        beyond = beyond.unionByName(more)
    counted = around.select(*POSITION, (F.coalesce("near", F.lit(0)) + F.col("places") - 1).alias("competitors"))
    return (placed.join(counted.join(nearest.drop("near"), list(POSITION)).join(beyond, list(POSITION), "left"), list(POSITION))
            .select("place_id", "group_id", "competitors", F.coalesce("nearest_m", "beyond_m").alias("nearest_m")))
