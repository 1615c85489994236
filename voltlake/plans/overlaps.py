"""Charging sessions that share time with another one on the same port or of the same vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions import parse_instant


def _overlaps(sessions: DataFrame, keys: list[str], name: str) -> DataFrame:
    """(session_id, name): how many other sessions with the same keys overlap each one.

    Those are the sessions that start before its end, less those that end by its start,
    less itself. Running counts over starts and ends in time order give both, so no
    pairs of sessions are made.
    """
    known = sessions.dropna(subset=keys)
    at = lambda time, start: known.select("session_id", *keys, F.col(time).alias("t"), F.lit(start).alias("start"))
    so_far = Window.partitionBy(*keys).orderBy("t", "start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edges = at("s", 1).unionByName(at("e", 0)).select(
        "session_id", "start", F.sum("start").over(so_far).alias("started"), F.sum(1 - F.col("start")).over(so_far).alias("ended")
    )
    others = F.sum(F.when(F.col("start") == 0, F.col("started")).otherwise(-F.col("ended"))) - 1
    return edges.groupBy("session_id").agg(others.alias(name)).where(F.col(name) > 0)


def session_overlap_audit(clean_sessions: DataFrame) -> DataFrame:
    """Sessions with an overlap, and how many others they overlap by port and by vehicle.

    A session lasts from its start up to its end; one without a readable, positive
    duration takes no part. A null station, port or vehicle matches nothing.
    """
    timed = clean_sessions.select(
        "session_id", "station_id", "port_number", "vehicle_id", parse_instant("session_start_utc").alias("s"), parse_instant("session_end_utc").alias("e")
    ).where("e > s")
    ports = _overlaps(timed, ["station_id", "port_number"], "port_overlaps")
    vehicles = _overlaps(timed, ["vehicle_id"], "vehicle_overlaps")
    found = ports.join(vehicles, "session_id", "full")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return timed.join(found, "session_id").select("session_id", "station_id", "port_number", "vehicle_id", count("port_overlaps"), count("vehicle_overlaps"))
