"""Station recommendations: the snapshot score and batched top-k requests.

Missing numbers count as 0 before scaling, so a station without a prediction
counts as risk-free, and scaling spans all states together.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions import bounded
from voltlake.operators.ranking import latest_per_key, min_max_scale, top_k_per_group

# Score weights: predicted risk, failure rate, latest queue time, latest demand.
WEIGHTS = {"risk": 0.4, "failure_rate": 0.3, "queue": 0.2, "sessions": 0.1}
MAX_TOP_K = 20

SNAPSHOT_COLUMNS = [
    "station_id", "source_station_id", "station_name", "network", "city", "state", "connector_types", "port_count",
    "traffic_segment", "latest_avg_queue_minutes", "latest_session_count", "failure_rate_per_100_sessions",
    "predicted_failure_probability", "recommendation_score",
]


def latest_station_day(station_daily: DataFrame) -> DataFrame:
    """Each station's station-day row of greatest non-null date."""
    return latest_per_key(station_daily, "station_id", "metric_date")


def _clip01(c):
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def recommendation_snapshot(
    stations: DataFrame, health: DataFrame, station_daily: DataFrame, predictions: DataFrame, weights=WEIGHTS
) -> DataFrame:
    """Scores every station from risk, failure rate, latest queue time and latest demand."""
    h = health.select(
        F.col("station_id").alias("_hid"), F.col("state").alias("_hstate"), "failure_rate_per_100_sessions"
    )
    latest = latest_station_day(station_daily).select(
        "station_id",
        F.col("avg_queue_minutes").alias("latest_avg_queue_minutes"),
        F.col("session_count").alias("latest_session_count"),
    )
    risk = latest_per_key(predictions.select("station_id", "metric_date", "predicted_failure_probability"), "station_id", "metric_date").drop("metric_date")
    s = stations.join(h, (stations["station_id"] == h["_hid"]) & (stations["state"] == h["_hstate"]), "left").drop("_hid", "_hstate")
    s = s.join(latest, "station_id", "left").join(risk, "station_id", "left")
    s = s.fillna(0, subset=["failure_rate_per_100_sessions", "latest_avg_queue_minutes", "latest_session_count", "predicted_failure_probability"])
    s = min_max_scale(s, ["latest_avg_queue_minutes", "latest_session_count"])
    score = (
        weights["risk"] * (1 - _clip01(F.col("predicted_failure_probability")))
        + weights["failure_rate"] * (1 - _clip01(F.col("failure_rate_per_100_sessions") / 100.0))
        + weights["queue"] * (1 - F.col("latest_avg_queue_minutes_scaled"))
        + weights["sessions"] * F.col("latest_session_count_scaled")
    )
    return s.withColumn("recommendation_score", F.round(score, 4)).select(
        *[F.col(c).cast("long") if c == "latest_session_count" else F.col(c) for c in SNAPSHOT_COLUMNS]
    )


def normalised_state(c):
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def _reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by state, then best first: those with fewer than ``MAX_TOP_K`` better rows at their risk or below."""
    state, lowest = None, []  # the least risks so far in this state, negated
    for batch in batches:
        keep = []
        for name, risk in zip(batch.column("_state").to_pylist(), batch.column("predicted_failure_probability").to_pylist()):
            if name != state:
                state, lowest = name, []
            keep.append(len(lowest) < MAX_TOP_K or risk < -lowest[0])
            if len(lowest) < MAX_TOP_K:
                heapq.heappush(lowest, -risk)
            elif keep[-1]:
                heapq.heapreplace(lowest, -risk)
        yield batch.filter(pa.array(keep, pa.bool_()))


def contenders(snapshot: DataFrame) -> DataFrame:
    """The stations that some request can return: fewer than ``MAX_TOP_K`` of their state are better and no riskier.

    Every partition first drops its own hopeless stations, so only a few of each
    travel to the task that decides for a state.
    """
    best_first = ["_state", F.col("recommendation_score").desc(), "station_id"]
    rows = snapshot.withColumn("_state", normalised_state("state")).where("_state IS NOT NULL AND predicted_failure_probability IS NOT NULL")
    few = rows.sortWithinPartitions(*best_first).mapInArrow(_reachable, rows.schema)
    return few.repartition("_state").sortWithinPartitions(*best_first).mapInArrow(_reachable, rows.schema).drop("_state")


def recommend_stations(snapshot: DataFrame, requests: DataFrame) -> DataFrame:
    """Answers a table of (request_id, state, top_k, max_risk) requests in one job.

    State matches ignoring case and surrounding blanks; stations at or below
    the risk cap rank by score, then station_id. A top_k outside 1-20 is an error.
    """
    req = requests.select(
        F.col("request_id").cast("long").alias("request_id"),
        normalised_state("state").alias("_state"),
        bounded(F.coalesce(F.col("top_k").cast("long"), F.lit(5)), 1, MAX_TOP_K).alias("_k"),
        F.coalesce(F.col("max_risk").cast("double"), F.lit(0.35)).alias("_cap"),
    )
    snap = snapshot.withColumn("_state", normalised_state("state"))
    j = snap.join(req, "_state").filter(F.col("predicted_failure_probability") <= F.col("_cap"))
    ranked = top_k_per_group(
        j, ["request_id"], [F.col("recommendation_score").desc(), F.col("station_id").asc()], MAX_TOP_K
    ).filter(F.col("rank") <= F.col("_k"))
    rationale = F.format_string(
        "%s scores %.4f on reliability, queue time and demand, with predicted risk %.4f.",
        F.coalesce(F.col("station_name"), F.col("station_id")), F.col("recommendation_score"),
        F.col("predicted_failure_probability"),
    )
    return ranked.select(
        "request_id", "rank", "station_id", "station_name", "city", "state", "predicted_failure_probability",
        "recommendation_score", rationale.alias("rationale"),
    )
