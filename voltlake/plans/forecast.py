"""Demand forecasts per state for the days after the data ends, one day at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.operators.ranking import latest_per_key
from voltlake.plans import features as feat
from voltlake.plans import models

LAGGED = ("session_count", "total_energy_kwh", "avg_grid_demand_mw")


def forecast_days(model: PipelineModel, state_daily: DataFrame, weather_daily: DataFrame, states: DataFrame, last_date: dt.date, days: int = 7) -> DataFrame:
    """(state, forecast_date, horizon_day, predicted_session_count) for each of ``states(state)`` and the ``days`` after ``last_date``.

    The first day's lags are the state's newest row of ``state_daily``. Each forecast then
    becomes the next day's session lag, with energy in the same proportion to sessions as in
    the newest row; grid demand stays at its newest value. Weather comes from the
    forecast feed where it reaches that far; the model fills what is unknown as in training.
    """
    newest = latest_per_key(state_daily.where("state IS NOT NULL"), "state", "metric_date").join(states, "state", "left_semi")
    lags = newest.select("state", *[F.col(c).cast("double").alias(f"lag_{c}") for c in LAGGED]).checkpoint()
    weather = weather_daily.select("state", "weather_date", "avg_temperature_2m", "avg_precipitation_probability")
    out = None
    for day in range(1, days + 1):
        date = F.lit(last_date + dt.timedelta(days=day))
        today = lags.withColumn("metric_date", date).join(weather.where(F.col("weather_date") == date).drop("weather_date"), "state", "left")
        done = model.transform(feat.with_calendar(today)).select("state", "metric_date", *[f"lag_{c}" for c in LAGGED], F.col("_pred").alias("count")).checkpoint()
        part = done.select("state", F.col("metric_date").alias("forecast_date"), F.lit(day).cast("long").alias("horizon_day"), F.round("count", 2).alias("predicted_session_count"))
        out = part if out is None else out.union(part)
        per_session = F.when(F.col("lag_session_count") > 0, F.col("lag_total_energy_kwh") / F.col("lag_session_count"))
        lags = done.select("state", F.col("count").alias("lag_session_count"), (F.col("count") * per_session).alias("lag_total_energy_kwh"), "lag_avg_grid_demand_mw")
    return out


def _forecast(state_daily: DataFrame, weather_daily: DataFrame, last_date: dt.date) -> DataFrame:
    """Fits on every feature row up to ``last_date`` and forecasts the seven days after it."""
    rows = feat.demand_features(state_daily).where(F.col("metric_date") <= F.lit(last_date)).withColumn("split", F.lit("train")).cache()
    model, _, _ = models.train_demand_model(rows, feat.DEMAND_CANDIDATES)
    known = state_daily.where(F.col("metric_date") <= F.lit(last_date))
    found = forecast_days(model, known, weather_daily, rows.select("state").distinct(), last_date)
    rows.unpersist()
    return found


def _last_date(state_daily: DataFrame) -> dt.date | None:
    return feat.demand_features(state_daily).agg(F.max("metric_date")).first()[0]


def forecast_state_demand(state_daily: DataFrame, weather_daily: DataFrame) -> DataFrame:
    """(state, forecast_date, horizon_day, predicted_session_count) for the seven days after the last one with features.

    One row per day for each state that has a feature row; without any, there is nothing to forecast from and no rows.
    """
    last = _last_date(state_daily)
    if last is None:
        return state_daily.sparkSession.createDataFrame([], "state string, forecast_date date, horizon_day long, predicted_session_count double")
    return _forecast(state_daily, weather_daily, last)


BACKTEST = "fold long, cutoff_date date, state string, forecast_date date, session_count long, predicted_session_count double, week_before_session_count long"


def forecast_backtest(state_daily: DataFrame, weather_daily: DataFrame, folds: int = 4) -> DataFrame:
    """The forecast as it would have been 7, 14, ... days before the data ends, from nothing dated later than that.

    Returns the days that have an actual count, with that count and the one of a week before (null if
    there is none). A fold whose past has no feature rows gives none.
    """
    state_daily = state_daily.where("state IS NOT NULL").checkpoint()
    last = _last_date(state_daily)
    out = state_daily.sparkSession.createDataFrame([], BACKTEST)
    for fold in range(1, folds + 1) if last else ():
        cutoff = last - dt.timedelta(days=7 * fold)
        if feat.demand_features(state_daily).where(F.col("metric_date") <= F.lit(cutoff)).isEmpty():
            continue
        found = _forecast(state_daily, weather_daily.where(F.col("weather_date") <= F.lit(cutoff)), cutoff)
        actual = state_daily.select("state", F.col("metric_date").alias("forecast_date"), "session_count")
        before = state_daily.select("state", F.date_add("metric_date", 7).alias("forecast_date"), F.col("session_count").alias("week_before_session_count"))
        rows = found.join(actual, ["state", "forecast_date"]).join(before, ["state", "forecast_date"], "left")
        out = out.union(rows.select(F.lit(fold).cast("long"), F.lit(cutoff), "state", "forecast_date", "session_count", "predicted_session_count", "week_before_session_count"))
    return out


def backtest_errors(backtest: DataFrame) -> DataFrame:
    """Mean absolute error of each fold's forecast, and of repeating the week before."""
    error = lambda guess: F.round(F.avg(F.abs(F.col(guess) - F.col("session_count"))), 4)
    return backtest.groupBy("fold", "cutoff_date").agg(error("predicted_session_count").alias("forecast_mae"), error("week_before_session_count").alias("week_before_mae"))
