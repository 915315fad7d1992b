"""The nearest point of another set on the globe, without comparing all pairs.

Points lie on the unit sphere in three dimensions, so neither the poles nor the date line are
special.  Cubes of halving size form a grid of levels.  A first join compares each point with
one target from every cube that it shares with any; the least distance is an upper bound.  A
second join looks at the targets in the cubes that lie within this bound, at the level whose
cubes are just wider than it: the nearest target must be among them.  The smallest cubes are
so small that the number of targets to compare doesn't grow as places get denser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: The smallest cubes are about 3 m wide.
LEVELS = 22
#: Up to this level, with cubes 50 km wide, all points of a city may share a cube, but the globe has few cubes.
WIDE = 8
_AXES = ("x", "y", "z")


def great_circle_km(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere of the Earth's mean radius, exact also for close points."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half(lat, lat2) + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * half(lon, lon2))))


def _on_sphere(points: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return points.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(at: Column, level: Column) -> Column:
    """Which cube of a level a coordinate from -1 to 1 falls into; level 0 has a single cube, 2.1 wide."""
    return F.floor((at + 1) / (2.1 / F.pow(F.lit(2.0), level))).cast("int")


def _in_cubes(places: DataFrame, first: int = 0, last: int = LEVELS) -> DataFrame:
    """Each place once a level, with a hash of its cube. A collision adds a comparison, but loses none."""
    levels = _on_sphere(places).withColumn("level", F.explode(F.sequence(F.lit(first), F.lit(last))))
    cube = F.xxhash64("level", *(_cube(F.col(a), F.col("level")) for a in _AXES))
    return levels.withColumn("cube", cube).drop("level", *_AXES)


def candidates(points: DataFrame, targets: DataFrame) -> DataFrame:
    """The pairs to compare: id, nearest_id and distance_km, with all nearest targets of each point among them."""
    points = points.select("id", "latitude", "longitude").dropna()
    places = targets.dropna(subset=["latitude", "longitude"]).groupBy("latitude", "longitude").agg(F.min("id").alias("nearest_id"))
    lat2, lon2 = F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2")
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat2"), F.col("lon2"))

    def sharing(first: int, last: int, hint=lambda table: table) -> DataFrame:
        held = _in_cubes(places, first, last).select("cube", lat2, lon2).groupBy("cube").agg(
            F.first("lat2").alias("lat2"), F.first("lon2").alias("lon2"))
        return _in_cubes(points, first, last).join(hint(held), "cube").select("id", "latitude", "longitude", distance.alias("km"))

    bounds = sharing(0, WIDE, F.broadcast).unionByName(sharing(WIDE + 1, LEVELS)).groupBy(
        "id", "latitude", "longitude").agg((F.min("km") * 1.000001 + 1e-6).alias("bound"))
    reach = F.col("bound") / EARTH_KM
    # The highest level with cubes wider than the bound.
    fitting = F.greatest(F.least(F.floor(F.log2(2.1 / reach)), F.lit(LEVELS)), F.lit(0)).cast("int")
    asking = _on_sphere(bounds).withColumn("level", fitting)
    for a in _AXES:
        within = F.sequence(_cube(F.col(a) - reach, F.col("level")), _cube(F.col(a) + reach, F.col("level")))
        asking = asking.withColumn(f"c{a}", F.explode(within))
    asking = asking.select("id", "latitude", "longitude", "bound", F.xxhash64("level", *(f"c{a}" for a in _AXES)).alias("cube"))
    return (asking.join(_in_cubes(places).select("cube", "nearest_id", lat2, lon2), "cube")
            .select("id", "nearest_id", distance.alias("distance_km"), "bound").where("distance_km <= bound").drop("bound"))


def nearest(points: DataFrame, targets: DataFrame) -> DataFrame:
    """For each point (id, latitude, longitude) the nearest target: id, nearest_id, distance_km.

    On equal distances the smaller id wins.  Without targets there are no rows.
    """
    return (candidates(points, targets).groupBy("id").agg(F.min(F.struct("distance_km", "nearest_id")).alias("best"))
            .select("id", "best.nearest_id", "best.distance_km"))


def nearest_accessible(stations: DataFrame) -> DataFrame:
    """Each station's nearest fully accessible one: an accessible station is its own, at distance 0.

    ``stations`` is the staged station list; rows without a stop id or a usable coordinate are left out.
    """
    usable = stations.where("gtfs_stop_id is not null and not isnan(latitude) and not isnan(longitude)").withColumn(
        "accessible", F.coalesce(F.col("ada") == 1, F.lit(False)))
    place = usable.select(F.col("gtfs_stop_id").alias("id"), "latitude", "longitude", "accessible")
    found = nearest(place.where("not accessible").drop("accessible"), place.where("accessible").drop("accessible"))
    own = F.col("accessible")
    return usable.join(found.withColumnRenamed("id", "gtfs_stop_id"), "gtfs_stop_id", "left").select(
        "gtfs_stop_id", "stop_name", F.when(own, F.col("gtfs_stop_id")).otherwise(F.col("nearest_id")).alias("nearest_stop_id"),
        F.when(own, 0.0).otherwise(F.col("distance_km")).alias("distance_km"))
