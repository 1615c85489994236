"""A better station near the one that each driver uses most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions import parse_instant
from voltlake.operators.ranking import top_k_per_group


def driver_station_suggestions(clean_sessions: DataFrame, vehicles: DataFrame, snapshot: DataFrame, nearest: DataFrame, max_risk: float = 0.35) -> DataFrame:
    """Per driver: their usual station, and the best-scored one among it and its nearest alternatives.

    ``snapshot`` holds scored stations and ``nearest`` ranked alternatives per station. The usual station is
    that of most sessions (of equals, the one used last, then the lowest id). An alternative counts if its risk is at
    most ``max_risk`` and one of the driver's vehicles fits its connectors; on equal scores the
    usual station stays, then the nearer one wins. Drivers without a session at a scored station have no row.
    """
    scored = snapshot.select("station_id", "recommendation_score", "predicted_failure_probability", F.split("connector_types", r"\|").alias("offers"))
    visits = clean_sessions.where("user_id IS NOT NULL AND station_id IS NOT NULL").groupBy("user_id", "station_id").agg(F.count("*").alias("visits"), F.max(parse_instant("session_start_utc")).alias("last"))
    visits = visits.join(scored.select("station_id", F.col("recommendation_score").alias("usual_score")), "station_id")
    usual = top_k_per_group(visits, ["user_id"], [F.desc("visits"), F.desc_nulls_last("last"), F.col("station_id")], 1)
    usual = usual.select("user_id", F.col("station_id").alias("usual_station_id"), "usual_score")

    fits = vehicles.groupBy("user_id").agg(F.collect_set("connector_type").alias("fits"))  # a few connector types
    near = nearest.select(F.col("station_id").alias("usual_station_id"), "rank", F.col("alternative_station_id").alias("station_id"), "distance_km")
    options = near.join(scored, "station_id").where(F.col("predicted_failure_probability") <= max_risk)
    better = (
        usual.join(options, "usual_station_id")
        .where("recommendation_score > usual_score")
        .join(fits, "user_id")
        .where(F.arrays_overlap("offers", "fits"))
        .groupBy("user_id")
        .agg(F.max_by(F.struct("station_id", "recommendation_score", "distance_km"), F.struct("recommendation_score", -F.col("rank"))).alias("best"))
    )
    return usual.join(better, "user_id", "left").select(
        "user_id", "usual_station_id", "usual_score", F.coalesce("best.station_id", "usual_station_id").alias("suggested_station_id"),
        F.coalesce("best.recommendation_score", "usual_score").alias("suggested_score"), F.coalesce("best.distance_km", F.lit(0.0)).alias("distance_km"),
    )
