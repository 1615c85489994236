"""Lazy warehouse layers over one folder of raw tables.

``Layers(spark, root)`` exposes every stage, fact, dimension and mart as a
lazily built DataFrame, each defined once so all jobs share the same logic.
Nothing runs until a job acts on a result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from voltlake.plans import marts, warehouse
from voltlake.session import use_utc, weigh_scans
from voltlake.sources import feeds
from voltlake.sources.tables import Tables


class Layers:
    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        weigh_scans(spark)
        self.spark = spark
        self.root = root
        self.raw = Tables(spark, root)

    # stage
    @cached_property
    def stage_stations(self) -> DataFrame:
        return feeds.ingest_station_feed(self.raw.station_feed)

    @cached_property
    def stage_weather(self) -> DataFrame:
        return feeds.ingest_weather_feed(self.raw.weather_feed)

    @cached_property
    def stage_grid(self) -> DataFrame:
        return feeds.ingest_grid_feed(self.raw.grid_feed)

    @cached_property
    def clean_sessions(self) -> DataFrame:
        return warehouse.clean_sessions(self.raw.charge_sessions)

    # facts
    @cached_property
    def sessions(self) -> DataFrame:
        return warehouse.fact_charging_sessions(self.clean_sessions)

    @cached_property
    def telemetry(self) -> DataFrame:
        return warehouse.fact_telemetry_events(self.raw.telemetry_events)

    @cached_property
    def queue(self) -> DataFrame:
        return warehouse.fact_queue_events(self.raw.queue_events)

    @cached_property
    def failures(self) -> DataFrame:
        return warehouse.fact_failure_events(self.raw.failure_events)

    @cached_property
    def tickets(self) -> DataFrame:
        return warehouse.fact_maintenance_tickets(self.raw.maintenance_tickets)

    @cached_property
    def notes(self) -> DataFrame:
        return warehouse.fact_maintenance_notes(self.raw.maintenance_notes)

    @cached_property
    def weather(self) -> DataFrame:
        return warehouse.fact_weather_hourly(self.stage_weather)

    @cached_property
    def energy(self) -> DataFrame:
        return warehouse.fact_energy_hourly(self.stage_grid)

    # dimensions
    @cached_property
    def registry(self) -> DataFrame:
        return warehouse.station_registry(self.raw.site_profiles, self.stage_stations.dropDuplicates())

    # marts
    @cached_property
    def session_measures(self) -> DataFrame:
        return warehouse.session_measures(self.raw.charge_sessions)

    @cached_property
    def weather_daily(self) -> DataFrame:
        return marts.weather_daily(self.weather)

    @cached_property
    def grid_daily(self) -> DataFrame:
        return marts.grid_daily(self.energy)

    def station_daily(self, fanout: bool = False) -> DataFrame:
        return marts.station_daily_metrics(self.session_measures, self.registry, self.queue, self.failures, fanout=fanout)

    @cached_property
    def state_daily(self) -> DataFrame:
        return marts.state_daily_demand(self.session_measures, self.registry, self.weather_daily, self.grid_daily)

    @cached_property
    def health(self) -> DataFrame:
        return marts.station_health(
            self.registry, self.session_measures, self.failures, warehouse.telemetry_packet_loss(self.raw.telemetry_events)
        )

    @cached_property
    def station_day_features(self) -> DataFrame:
        return marts.station_day_features(
            self.session_measures, self.registry, self.queue, self.failures, self.weather_daily, self.grid_daily
        )
