"""Gold marts: station-day, state-day, station health and model features.

Every mart aggregates facts to the grain it needs before joining, so a join
sees one row per station-day or per station instead of one per session. The
station registry and the daily weather and grid context are small tables
that Spark may broadcast once their measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions import as_exact, exact_sum, mean_half_up, ratio_half_up, round_half_up

STATION_DAILY_COLUMNS = [
    "station_id", "metric_date", "state", "session_count", "total_energy_kwh", "total_revenue_usd",
    "avg_session_duration_minutes", "avg_queue_minutes", "queue_event_count", "failure_event_count",
]


def queue_events_per_session(queue_fact: DataFrame) -> DataFrame:
    return queue_fact.groupBy("session_id").agg(F.count_distinct("queue_event_id").alias("_nq"))


def failures_per_station_day(failure_fact: DataFrame) -> DataFrame:
    return (
        failure_fact.filter(F.col("failure_date").isNotNull() & F.col("station_id").isNotNull())
        .groupBy("station_id", "failure_date")
        .agg(F.count_distinct("failure_event_id").alias("_nf"))
    )


def _weighted(value, weight, fanout: bool):
    return value * weight.cast("decimal(10,0)") if fanout else value


def station_day_partials(sessions_fact: DataFrame, queue_fact: DataFrame, fanout: bool = False) -> DataFrame:
    """Per (station_id, session_date): counts and exact sums, before any rounding.

    With ``fanout`` every session is weighted by its number of queue events
    (at least 1), which is what joining queue rows before aggregating does.
    """
    s = sessions_fact.join(queue_events_per_session(queue_fact), "session_id", "left")
    nq = F.coalesce(F.col("_nq"), F.lit(0)).cast("long")
    w = F.greatest(nq, F.lit(1)).cast("long") if fanout else F.lit(1).cast("long")

    def wsum(c):
        return F.sum(F.col(c) * w)

    def wcount(c):
        return F.sum(F.when(F.col(c).isNotNull(), w).otherwise(F.lit(0)))

    return s.groupBy("station_id", F.col("session_date").alias("metric_date")).agg(
        F.sum(w).alias("_n"),
        F.sum(_weighted(as_exact("energy_kwh"), w, fanout)).alias("_energy"),
        F.sum(_weighted(as_exact("price_usd"), w, fanout)).alias("_revenue"),
        wsum("session_duration_minutes").alias("_dur_sum"),
        wcount("session_duration_minutes").alias("_dur_n"),
        wsum("queue_minutes").alias("_q_sum"),
        wcount("queue_minutes").alias("_q_n"),
        F.sum(nq).alias("queue_event_count"),
    )


def station_daily_metrics(
    sessions_fact: DataFrame,
    registry: DataFrame,
    queue_fact: DataFrame,
    failure_fact: DataFrame,
    fanout: bool = False,
    extra_registry_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Per station and session date at stations known to the registry.

    Each session counts once however many queue events or failures match
    (``fanout=True`` repeats a session once per matching queue event and
    same-day failure, the literal join-then-aggregate result). A station-day
    without sessions has no row.
    """
    parts = station_day_partials(sessions_fact.filter(F.col("station_id").isNotNull()), queue_fact, fanout)
    fails = failures_per_station_day(failure_fact)
    j = parts.join(
        fails,
        (parts["station_id"] == fails["station_id"]) & (parts["metric_date"] == fails["failure_date"]),
        "left",
    ).drop(fails["station_id"]).drop("failure_date")
    nf = F.coalesce(F.col("_nf"), F.lit(0)).cast("long")
    mult = F.greatest(nf, F.lit(1)).cast("long") if fanout else F.lit(1).cast("long")
    reg = registry.select("station_id", "state", *extra_registry_columns)
    j = j.join(reg, "station_id", "inner")
    return j.select(
        "station_id",
        "metric_date",
        "state",
        *extra_registry_columns,
        (F.col("_n") * mult).cast("long").alias("session_count"),
        round_half_up(_weighted(F.col("_energy"), mult, fanout), 2).alias("total_energy_kwh"),
        round_half_up(_weighted(F.col("_revenue"), mult, fanout), 2).alias("total_revenue_usd"),
        ratio_half_up("_dur_sum", "_dur_n", 2).alias("avg_session_duration_minutes"),
        ratio_half_up("_q_sum", "_q_n", 2).alias("avg_queue_minutes"),
        F.col("queue_event_count").cast("long").alias("queue_event_count"),
        nf.alias("failure_event_count"),
    )


def weather_daily(weather_fact: DataFrame) -> DataFrame:
    """Per state and date: mean temperature and precipitation probability, 2 places."""
    g = weather_fact.groupBy("state", "weather_date").agg(
        exact_sum("temperature_2m").alias("_t"), F.count("temperature_2m").alias("_tn"),
        exact_sum("precipitation_probability").alias("_p"), F.count("precipitation_probability").alias("_pn"),
    )
    return g.select(
        "state", "weather_date",
        mean_half_up("_t", "_tn", 2).alias("avg_temperature_2m"),
        mean_half_up("_p", "_pn", 2).alias("avg_precipitation_probability"),
    )


def grid_daily(energy_fact: DataFrame) -> DataFrame:
    """Per state and date: mean hourly value over all respondents and types, 2 places."""
    g = energy_fact.groupBy("state", "energy_date").agg(
        exact_sum("value").alias("_v"), F.count("value").alias("_vn")
    )
    return g.select("state", "energy_date", mean_half_up("_v", "_vn", 2).alias("avg_grid_demand_mw"))


def _with_context(df: DataFrame, weather_day: DataFrame, grid_day: DataFrame) -> DataFrame:
    """Left-joins the state's daily weather and grid context by exact state text and date."""
    w = weather_day.withColumnRenamed("state", "_ws")
    g = grid_day.withColumnRenamed("state", "_gs")
    out = df.join(w, (df["state"] == w["_ws"]) & (df["metric_date"] == w["weather_date"]), "left")
    out = out.join(g, (out["state"] == g["_gs"]) & (out["metric_date"] == g["energy_date"]), "left")
    return out.drop("_ws", "weather_date", "_gs", "energy_date")


def state_daily_demand(
    sessions_fact: DataFrame, registry: DataFrame, weather_day: DataFrame, grid_day: DataFrame
) -> DataFrame:
    """Per state and session date: sessions, energy and revenue, with that day's context."""
    per_station = (
        sessions_fact.filter(F.col("station_id").isNotNull())
        .groupBy("station_id", F.col("session_date").alias("metric_date"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            exact_sum("energy_kwh").alias("_e"),
            exact_sum("price_usd").alias("_r"),
        )
    )
    per_state = (
        per_station.join(registry.select("station_id", "state"), "station_id", "inner")
        .groupBy("state", "metric_date")
        .agg(F.sum("_n").alias("_n"), F.sum("_e").alias("_e"), F.sum("_r").alias("_r"))
        .select(
            "state", "metric_date",
            F.col("_n").cast("long").alias("session_count"),
            round_half_up("_e", 2).alias("total_energy_kwh"),
            round_half_up("_r", 2).alias("total_revenue_usd"),
        )
    )
    out = _with_context(per_state, weather_day, grid_day)
    return out.select(
        "state", "metric_date", "session_count", "total_energy_kwh", "total_revenue_usd",
        "avg_temperature_2m", "avg_precipitation_probability", "avg_grid_demand_mw",
    )


def station_health(
    registry: DataFrame, sessions_fact: DataFrame, failure_fact: DataFrame, telemetry_fact: DataFrame
) -> DataFrame:
    """One row per registered station over all history; missing values become 0."""
    s = sessions_fact.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("queue_minutes").alias("_qs"), F.count("queue_minutes").alias("_qn")
    )
    f = failure_fact.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_f"), F.sum("downtime_minutes").alias("_down")
    )
    t = telemetry_fact.groupBy("station_id").agg(
        exact_sum("packet_loss_pct").alias("_pl"), F.count("packet_loss_pct").alias("_pln")
    )
    j = registry.select("station_id", "state").join(s, "station_id", "left").join(f, "station_id", "left").join(t, "station_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    fails = F.coalesce(F.col("_f"), F.lit(0)).cast("long")
    return j.select(
        "station_id", "state",
        n.alias("total_sessions"),
        fails.alias("total_failures"),
        F.coalesce(F.col("_down"), F.lit(0)).cast("long").alias("total_downtime_minutes"),
        F.coalesce(ratio_half_up("_qs", "_qn", 2), F.lit(0.0)).alias("avg_queue_minutes"),
        F.coalesce(mean_half_up("_pl", "_pln", 3), F.lit(0.0)).alias("avg_packet_loss_pct"),
        F.coalesce(ratio_half_up(fails * 100, n, 2), F.lit(0.0)).alias("failure_rate_per_100_sessions"),
    )


STATION_DAY_FEATURE_COLUMNS = [
    "station_id", "metric_date", "state", "traffic_segment", "port_count", "session_count", "total_energy_kwh",
    "avg_queue_minutes", "queue_event_count", "failure_event_count", "avg_temperature_2m",
    "avg_precipitation_probability", "avg_grid_demand_mw",
]


def station_day_features(
    sessions_fact: DataFrame,
    registry: DataFrame,
    queue_fact: DataFrame,
    failure_fact: DataFrame,
    weather_day: DataFrame,
    grid_day: DataFrame,
) -> DataFrame:
    """Station-day activity with site traits and the state's daily context."""
    daily = station_daily_metrics(
        sessions_fact, registry, queue_fact, failure_fact, extra_registry_columns=("traffic_segment", "port_count")
    )
    return _with_context(daily, weather_day, grid_day).select(*STATION_DAY_FEATURE_COLUMNS)
