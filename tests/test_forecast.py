"""Demand forecasts: their dates, their range, and no look into the future."""

import datetime as dt

import pytest

from voltlake.plans import forecast, models

DAILY = "state string, metric_date date, session_count long, total_energy_kwh double, total_revenue_usd double, avg_temperature_2m double, avg_precipitation_probability double, avg_grid_demand_mw double"
WEATHER = "state string, weather_date date, avg_temperature_2m double, avg_precipitation_probability double"
START = dt.date(2026, 3, 1)


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    monkeypatch.setattr(models, "DEMAND_TREES", 10)


def days(state, n, level):
    """Made-up days: weekends are busier."""
    return [(state, START + dt.timedelta(days=k), level + 5 * (k % 7 in (0, 6)), 10.0 * level, 1.0, 20.0, None, 900.0) for k in range(n)]


def test_seven_days_for_every_state_with_features(spark):
    daily = spark.createDataFrame(days("CA", 40, 50) + days("tx ", 30, 10) + days("NV", 1, 7) + [(None, START, 3, 1.0, 1.0, 1.0, 1.0, 1.0)], DAILY)
    weather = spark.createDataFrame([("CA", START + dt.timedelta(days=40), 30.0, 5.0)], WEATHER)
    rows = forecast.forecast_state_demand(daily, weather).collect()
    dates = [START + dt.timedelta(days=40 + k) for k in range(7)]
    assert sorted((r.state, r.forecast_date, r.horizon_day) for r in rows) == [(s, d, k + 1) for s in ("CA", "tx ") for k, d in enumerate(dates)]
    by_state = {s: [r.predicted_session_count for r in rows if r.state == s] for s in ("CA", "tx ")}
    assert all(10 <= x <= 55 for found in by_state.values() for x in found)
    assert min(by_state["CA"]) > max(by_state["tx "])


def test_backtest_ignores_what_came_later(spark):
    rows = days("CA", 20, 50)
    weather = spark.createDataFrame([], WEATHER)
    cutoff = START + dt.timedelta(days=19 - 7)
    later = [(s, d, 9_000, *rest) if d > cutoff else (s, d, n, *rest) for s, d, n, *rest in rows]
    found, changed = (forecast.forecast_backtest(spark.createDataFrame(r, DAILY), weather, 3).collect() for r in (rows, later))
    key = lambda r: (r.fold, r.state, r.forecast_date, r.predicted_session_count)
    assert sorted(map(key, found)) == sorted(map(key, changed)) and {r.fold for r in found} == {1, 2}
    actual = {d: n for _, d, n, *_ in rows}
    for r in found:
        assert r.cutoff_date == START + dt.timedelta(days=19 - 7 * r.fold) and 1 <= (r.forecast_date - r.cutoff_date).days <= 7
        assert r.session_count == actual[r.forecast_date] and r.week_before_session_count == actual.get(r.forecast_date - dt.timedelta(days=7))
    errors = {r.fold: r for r in forecast.backtest_errors(spark.createDataFrame(found)).collect()}
    mine = [abs(r.predicted_session_count - r.session_count) for r in found if r.fold == 2]
    assert errors[2].forecast_mae == pytest.approx(sum(mine) / len(mine), abs=1e-3) and errors[2].week_before_mae == 0


def test_nothing_to_forecast_from(spark):
    daily, weather = spark.createDataFrame([], DAILY), spark.createDataFrame([], WEATHER)
    assert forecast.forecast_state_demand(daily, weather).collect() == [] == forecast.forecast_backtest(daily, weather).collect()
