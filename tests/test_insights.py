"""Directory versions, grid load and stage tables on small made-up rows and against their laws."""

import datetime as dt

import pytest

from frames import data_dir
from voltlake.plans import directory_history, grid_load, jobs, metering, repairs, suggestions
from voltlake.plans.build import STAGE_TABLES, stage_operational_tables
from voltlake.sources.schemas import STATION_FEED, TABLES
from voltlake.sources.tables import Tables


def test_directory_versions(spark, scratch):
    def row(pull, key, name):
        known = {"snapshot_id": pull, "fetched_at": dt.datetime(2024, 1, 1), "id": key, "station_name": name}
        return tuple(known.get(f) for f in STATION_FEED.fieldNames())

    rows = [
        row("1", 7, "a"), row("2", 7, "a"), row("2", 7, "a"), row("3", 7, "b"),  # renamed in the third pull
        row("1", 8, None), row("3", 8, None), row("4", 8, None),  # missing from the second
        row("4", None, "no id"),
    ]
    feed = spark.createDataFrame(rows, STATION_FEED)
    # all at once, then pull by pull: late ones cut and join versions, repeated ones change nothing
    for k, arrivals in enumerate([["1234"], ["1", "2", "3", "4"], ["4", "14", "3", "2"], ["13", "13", "24"], ["2", "4", "1", "3", "1234"]]):
        for pulls in arrivals:
            out = directory_history.merge_directory_history(spark, feed.where(feed.snapshot_id.isin(*pulls)), f"{scratch}/{k}").collect()
        got = {(r.source_station_id, r.valid_from_snapshot_id): (r.valid_to_snapshot_id, r.is_current, r.station_name) for r in out}
        assert len(out) == len(got)
        assert got == {("7", "1"): ("3", False, "a"), ("7", "3"): ("4", False, "b"), ("8", "1"): ("2", False, None), ("8", "3"): (None, True, None)}, arrivals


def test_empty_directory(spark, scratch):
    for _ in range(2):
        assert directory_history.merge_directory_history(spark, spark.createDataFrame([], STATION_FEED), scratch).collect() == []


def test_energy_is_spread_over_hours(spark):
    T = dt.datetime
    sessions = spark.createDataFrame(
        [("A", 30.0, T(2024, 1, 1, 9, 30), T(2024, 1, 1, 11, 0)), ("B", 5.0, T(2024, 1, 1, 9, 0), T(2024, 1, 1, 9, 30)), ("A", -1.0, T(2024, 1, 1, 9), T(2024, 1, 1, 10)), ("Z", 9.0, T(2024, 1, 1, 9), T(2024, 1, 1, 10))],
        "station_id string, energy_kwh double, session_start_utc timestamp, session_end_utc timestamp",
    )
    registry = spark.createDataFrame([("A", "TX"), ("B", None)], "station_id string, state string")
    grid = spark.createDataFrame([("TX", T(2024, 1, 1, 9), "D", 2.0), ("TX", T(2024, 1, 1, 10), "D", 0.0), ("TX", T(2024, 1, 1, 9), "DF", 3.0)], "state string, period_utc timestamp, value_type string, value double")
    got = {(r.state, r.hour_utc.hour): (r.active_sessions, pytest.approx(r.charging_energy_kwh), r.grid_demand_mwh, r.charging_share_pct) for r in grid_load.charging_load_vs_grid(sessions, registry, grid).collect()}
    assert got == {("TX", 9): (1, 10.0, 2.0, pytest.approx(0.5)), ("TX", 10): (1, 20.0, 0.0, None), (None, 9): (1, 5.0, None, None)}


def test_charging_load_keeps_all_energy(spark):
    root = data_dir("sf0.001")
    total = jobs.charging_load_vs_grid(spark, root).selectExpr("sum(charging_energy_kwh)").first()[0]
    known = jobs.fact_charging_sessions(spark, root).join(jobs.dim_station(spark, root).select("station_id"), "station_id")
    want = known.where("energy_kwh >= 0 AND session_end_utc > session_start_utc").selectExpr("sum(energy_kwh)").first()[0]
    assert total == pytest.approx(want)


def test_stage_tables_hold_every_row(spark, scratch):
    tables = Tables(spark, data_dir("odd"))
    for _ in range(2):  # staging again replaces the tables
        rows = stage_operational_tables(tables, scratch).collect()
    assert {r.source_table: r.stage_table for r in rows} == STAGE_TABLES
    for r in rows:
        source, staged = getattr(tables, r.source_table), spark.read.schema(TABLES[r.source_table]).parquet(f"{scratch}/stage/{r.stage_table}")
        assert r.row_count == source.count() == staged.count()
        assert source.exceptAll(staged).isEmpty()


def test_suggested_stations(spark):
    sessions = spark.createDataFrame(
        [("ann", "A", "2024-01-01T00:00:00Z"), ("ann", "A", "2024-01-02T00:00:00Z"), ("ann", "B", "2024-01-03T00:00:00Z"), ("bo", "B", "2024-01-02T00:00:00Z"),
         ("bo", "A", "2024-01-02T01:00:00+00:00"), ("cy", "A", None), ("cy", "C", None), ("di", "unlisted", "2024-01-02T00:00:00Z"), (None, "A", None), ("ed", "C", "x")],
        "user_id string, station_id string, session_start_utc string",
    )
    vehicles = spark.createDataFrame([("ann", "CCS"), ("ann", "J1772"), ("bo", "CCS2"), ("cy", "J1772"), ("ed", "CCS")], "user_id string, connector_type string")
    snapshot = spark.createDataFrame(
        [("A", 0.5, 0.9, "CCS"), ("B", 0.7, 0.35, "CCS|CHADEMO"), ("C", 0.7, 0.1, "J1772|CCS"), ("D", 0.9, 0.36, "CCS|J1772")],
        "station_id string, recommendation_score double, predicted_failure_probability double, connector_types string",
    )
    nearest = spark.createDataFrame(
        [("A", 1, "D", 1.0), ("A", 2, "B", 2.0), ("A", 3, "C", 3.0), ("C", 1, "B", 1.5)], "station_id string, rank long, alternative_station_id string, distance_km double"
    )
    got = {r[0]: tuple(r)[1:] for r in suggestions.driver_station_suggestions(sessions, vehicles, snapshot, nearest).collect()}
    assert got == {
        "ann": ("A", 0.5, "B", 0.7, 2.0),  # D is too risky; B and C score the same, and B is nearer
        "bo": ("A", 0.5, "A", 0.5, 0.0),  # used last; no connector fits elsewhere
        "cy": ("A", 0.5, "C", 0.7, 3.0),
        "ed": ("C", 0.7, "C", 0.7, 0.0),  # an equal score is no reason to change
    }


def test_repairs_that_failed(spark):
    T = "2024-01-{}T00:00:00Z".format
    failures = spark.createDataFrame(
        [("1", "A", 1, "X", T("01"), T("02")), ("2", "A", 1, "X", T("02"), T("03")), ("3", "A", 1, "X", T("09"), None), ("4", "A", 2, "X", T("04"), T("05")), ("5", None, 1, "X", T("02"), T("02"))],
        "failure_event_id string, station_id string, port_number long, failure_code string, opened_at_utc string, resolved_at_utc string",
    )
    tickets = spark.createDataFrame([("a", "1", T("02"), "reset"), ("b", "1", T("02"), None), ("c", "2", "soon", "swap")], "ticket_id string, failure_event_id string, closed_at_utc string, resolution_code string")
    telemetry = spark.createDataFrame(
        [("r", "A", 1, T("02"), "ok", 1.0, 2.0), ("r", "A", 1, T("02"), "ok", 1.0, 2.0), ("s", "A", 1, T("09"), "ok", 1.0, 2.1), ("t", "A", 2, T("05"), "ok", 1.0, None)],
        "telemetry_id string, station_id string, port_number long, event_ts_utc string, heartbeat_status string, connector_temperature_c double, packet_loss_pct double",
    )
    got = {r[0]: tuple(r)[4:] for r in repairs.repair_outcomes(failures, tickets, telemetry).collect()}
    # the seventh day after a repair is out, its own instant is in
    assert got == {"1": (None, 1, 2.0, False), "2": (None, 1, 2.1, True), "4": (None, 0, None, None), "5": (None, 0, None, None)}


def test_metered_energy(spark):
    at = "2024-01-01T0{}:00Z".format
    sessions = spark.createDataFrame(
        [("s", "v", 9.0, 20, 70, at("1:00"), at("3:00")), ("none", "?", 1.0, 0, 1, at("1:00"), at("1:00"))],
        "session_id string, vehicle_id string, energy_kwh double, start_soc_pct long, end_soc_pct long, session_start_utc string, session_end_utc string",
    )
    # the first reading holds back to the start, two at one instant act as their mean, one at the end is out
    readings = [("a", "s", 4.0, at("1:30")), ("a", "s", 4.0, at("1:30")), ("b", "s", 2.0, at("2:00")), ("c", "s", 6.0, at("2:00")), ("d", "s", 99.0, at("3:00")), ("e", "none", 9.0, at("1:00"))]
    telemetry = spark.createDataFrame(readings, "telemetry_id string, session_id string, power_kw double, event_ts_utc string")
    vehicles = spark.createDataFrame([("v", 60.0)], "vehicle_id string, battery_kwh double")
    got = {r[0]: tuple(r)[1:] for r in metering.session_energy_audit(sessions, telemetry, vehicles).collect()}
    assert got == {"s": (3, 9.0, pytest.approx(8.0), 30.0, pytest.approx(1.0)), "none": (0, 1.0, None, None, None)}
