"""Full warehouse rebuild and the BI export bundle.

The build stages feeds and operational tables with declared schemas,
quarantines conflicting session versions, checks every dimension and fact
key, publishes dimensions and facts, then builds the marts from the
published facts (cutting the lineage), runs the quality checks and exports
CSVs. Each run writes to a new folder and is marked complete last.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from voltlake.operators.keys import require_unique
from voltlake.plans import marts, quality, warehouse
from voltlake.plans.layers import Layers
from voltlake.sources.publish import export_csv, mark_complete, new_run_dir, publish_table
from voltlake.sources.schemas import TABLES
from voltlake.sources.tables import Tables

#: Operational tables and their stage tables.
STAGE_TABLES = {
    "site_profiles": "stage_augmented_stations",
    "drivers": "stage_users",
    "vehicles": "stage_vehicles",
    "charge_sessions": "stage_charging_sessions",
    **{name: f"stage_{name}" for name in ("telemetry_events", "queue_events", "failure_events", "maintenance_tickets", "maintenance_notes")},
}

FACT_KEYS = {
    "fact_charging_sessions": "session_id",
    "fact_telemetry_events": "telemetry_id",
    "fact_queue_events": "queue_event_id",
    "fact_failure_events": "failure_event_id",
    "fact_maintenance_tickets": "ticket_id",
    "fact_maintenance_notes": "note_id",
    "fact_energy_hourly": ("respondent", "period_utc", "value_type"),
}


def build_warehouse(spark: SparkSession, raw_root: str, out_base: str) -> DataFrame:
    """Rebuilds everything into a new run folder; returns (layer, table_name, row_count)."""
    L = Layers(spark, raw_root)
    run = new_run_dir(out_base)
    published: list[tuple[str, str, str]] = []

    def put(layer: str, name: str, df: DataFrame, partition_by=None, csv: bool = False):
        path = publish_table(df, run, layer, name, partition_by=partition_by)
        if csv:
            export_csv(spark.read.parquet(path), os.path.join(run, "export"), name)
        published.append((layer, name, path))
        return spark.read.parquet(path)

    publish_table(L.stage_stations, run, "stage", "stage_raw_stations")
    publish_table(L.stage_weather, run, "stage", "stage_raw_weather_hourly")
    publish_table(L.stage_grid, run, "stage", "stage_raw_energy_hourly")
    publish_table(warehouse.session_quarantine(L.raw.charge_sessions), run, "stage", "quarantine_charge_sessions")
    stage_operational_tables(L.raw, run)

    facts = {
        "fact_charging_sessions": (L.sessions, ["session_date"]),
        "fact_telemetry_events": (L.telemetry, None),
        "fact_queue_events": (L.queue, ["queue_date"]),
        "fact_failure_events": (L.failures, None),
        "fact_maintenance_tickets": (L.tickets, None),
        "fact_maintenance_notes": (L.notes, None),
    }
    require_unique(L.registry, "station_id", "dim_station")
    require_unique(L.raw.drivers, "user_id", "dim_user")
    require_unique(L.raw.vehicles, "vehicle_id", "dim_vehicle")

    put("warehouse", "dim_station", warehouse.dim_station(L.registry, check=False))
    put("warehouse", "dim_user", warehouse.dim_user(L.raw.drivers, check=False))
    put("warehouse", "dim_vehicle", warehouse.dim_vehicle(L.raw.vehicles, check=False))
    pub = {name: put("warehouse", name, df, partition_by=parts) for name, (df, parts) in facts.items()}
    weather = put("warehouse", "fact_weather_hourly", L.weather)
    energy = pub["fact_energy_hourly"] = put("warehouse", "fact_energy_hourly", L.energy)
    # checked on the written tables, so that no fact is worked out twice; readers see the run only once it is complete
    for name, key in FACT_KEYS.items():
        require_unique(pub[name], key, name)

    registry = spark.read.parquet(os.path.join(run, "warehouse", "dim_station")).drop("station_key")
    wd, gd = marts.weather_daily(weather), marts.grid_daily(energy)
    sessions = pub["fact_charging_sessions"]
    daily = put("gold", "gold_station_daily_metrics", marts.station_daily_metrics(
        sessions, registry, pub["fact_queue_events"], pub["fact_failure_events"]), csv=True)
    put("gold", "gold_state_daily_demand", marts.state_daily_demand(sessions, registry, wd, gd), csv=True)
    put("gold", "gold_station_health", marts.station_health(
        registry, sessions, pub["fact_failure_events"], pub["fact_telemetry_events"]), csv=True)
    put("gold", "gold_ml_station_day_features", marts.station_day_features(
        sessions, registry, pub["fact_queue_events"], pub["fact_failure_events"], wd, gd), csv=True)
    put("quality", "dq_results", quality.quality_report(
        L.raw.site_profiles, sessions, L.raw.vehicles, L.raw.maintenance_tickets,
        L.raw.maintenance_notes.dropDuplicates(), daily), csv=True)

    rows = [(layer, name, spark.read.parquet(path).count()) for layer, name, path in published]
    mark_complete(spark, run)
    return spark.createDataFrame(rows, "layer string, table_name string, row_count long")


def stage_operational_tables(tables: Tables, root: str) -> DataFrame:
    """Replaces the stage table of every operational table, all rows as they are; returns (source_table, stage_table, row_count)."""
    spark, rows = tables.spark, []
    for source, name in STAGE_TABLES.items():
        path = publish_table(getattr(tables, source), root, "stage", name)
        rows.append((source, name, spark.read.schema(TABLES[source]).parquet(path).count()))
    return spark.createDataFrame(rows, "source_table string, stage_table string, row_count long")


def export_tables(layers: Layers, predictions: DataFrame, snapshot: DataFrame) -> dict[str, DataFrame]:
    """What the export bundle holds, by name."""
    return {
        "station_daily_metrics": layers.station_daily(),
        "state_daily_demand": layers.state_daily,
        "station_health": layers.health,
        "station_day_features": layers.station_day_features,
        "failure_predictions": predictions,
        "recommendation_snapshot": snapshot,
    }


def export_bi_bundle(spark: SparkSession, tables: dict[str, DataFrame], root: str, prefix: str = "", single_file: bool = False) -> DataFrame:
    """Writes each table as CSV with a header; returns (dataset, row_count, path)."""
    rows = []
    for name, df in tables.items():
        written = Observation()
        path = export_csv(df.observe(written, F.count(F.lit(1)).alias("rows")), root, f"{prefix}{name}", single_file=single_file)
        rows.append((name, written.get["rows"], path))
    return spark.createDataFrame(rows, "dataset string, row_count long, path string")
