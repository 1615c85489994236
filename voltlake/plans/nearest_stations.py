"""Nearest stations with a shared connector, searched cell by cell on the sphere.

Stations lie in cubes that cut the unit sphere, so neither the date line nor the
poles need special care. A station first looks into the cubes around its own; if
those can't prove the answer, the cubes double, and only stations without an
answer go on. A station asks in wide cubes only where few others are near.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.operators.ranking import top_k_per_group

EARTH_KM = 6371.0
#: Distances are rounded to metres; what is nearer by less than this may tie.
ROUNDING_KM = 0.001


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance of two places in degrees, in kilometres to 3 places."""
    dlat, dlon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    h = F.pow(F.sin(dlat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon), 2)
    return F.round(2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0)))), 3)


def _cells(side: float) -> list[Column]:
    """The cube of the given side that a place lies in, by its three coordinates."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(c / side).alias(name) for name, c in (("cx", F.cos(lat) * F.cos(lon)), ("cy", F.cos(lat) * F.sin(lon)), ("cz", F.sin(lat)))]


def _meetings(asking: DataFrame, offers: DataFrame, side: float) -> DataFrame:
    """Every station of ``asking`` as ``a`` beside those of ``offers`` as ``b`` in the cubes around it that share a type."""
    step = F.array(*[F.lit(k).cast("long") for k in (-1, 0, 1)])
    around = asking.select("station_id", "latitude", "longitude", "types", F.explode("types").alias("type"), *_cells(side))
    for axis in ("cx", "cy", "cz"):
        around = around.withColumn("_d", F.explode(step)).withColumn(axis, F.col(axis) + F.col("_d")).drop("_d")
    # 27 cubes per station and type are far more rows than the size of the stations suggests, so Spark must not broadcast them
    a, b = around.alias("a"), offers.select("*", *_cells(side)).hint("merge").alias("b")
    met = a.join(b, ["type", "cx", "cy", "cz"]).where("a.station_id <> b.station_id")
    return met.where(F.col("type") == F.array_min(F.array_intersect("a.types", "b.types")))  # a pair meets once, however many types it shares


def nearest_alternative_stations(stations: DataFrame, top_k: int = 5) -> DataFrame:
    """(station_id, rank, alternative_station_id, distance_km): the nearest others that share a connector type.

    ``stations`` needs a unique ``station_id``, ``latitude``, ``longitude`` and ``connector_types`` separated by
    ``|``. Stations without a place (null, or both coordinates 0) or without a connector take no part. Equal
    rounded distances rank by station_id. A station with fewer than ``top_k`` alternatives gets them all.
    """
    types = F.array_distinct(F.filter(F.split("connector_types", r"\|"), lambda t: t != ""))
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ((F.col("latitude") != 0) | (F.col("longitude") != 0))
    placed = stations.where(known).select("station_id", "latitude", "longitude", types.alias("types")).where("size(types) > 0").checkpoint()
    offers = placed.select("*", F.explode("types").alias("type"))
    # of the stations at one place, only the first by id can be among anyone's nearest
    offers = top_k_per_group(offers, ["type", "latitude", "longitude"], [F.col("station_id")], top_k + 1, "_n").drop("_n").checkpoint()
    # cubes that would hold about top_k stations each if these were spread evenly over the sphere, then two sizes finer
    side = min(2.0, 2.0 ** (math.floor(math.log2(math.sqrt(4 * math.pi * top_k / max(1, placed.count())))) - 2))
    asking, answers = placed, []
    while True:
        met = _meetings(asking, offers, side)
        distance = great_circle_km(*(F.col(c) for c in ("a.latitude", "a.longitude", "b.latitude", "b.longitude")))
        pairs = met.select("a.station_id", F.col("b.station_id").alias("alternative_station_id"), distance.alias("distance_km"))
        ranked = top_k_per_group(pairs, ["station_id"], [F.col("distance_km"), F.col("alternative_station_id")], top_k)
        if side >= 2:  # the cubes around any place now hold the whole sphere
            answers.append(ranked)
            break
        # everything within one side of a place lies in the cubes around it
        sure = F.max(F.when(F.col("rank") == top_k, F.col("distance_km"))).over(Window.partitionBy("station_id")) < EARTH_KM * side - ROUNDING_KM
        found = ranked.withColumn("_sure", sure).where("_sure").drop("_sure").checkpoint()
        answers.append(found)
        asking = asking.join(found.select("station_id").distinct().hint("merge"), "station_id", "left_anti").checkpoint()
        if asking.isEmpty():
            break
        side *= 2
    out = answers[0]
    for more in answers[1:]:
        out = out.union(more)
    return out.select("station_id", "rank", "alternative_station_id", "distance_km")
