"""One run that rebuilds everything from the present tables, and goes on where it failed."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.plans import build, jobs, retrieval
from voltlake.plans.layers import Layers
from voltlake.sources.publish import COMPLETE_MARKER, files_state, latest_complete_run, mark_complete, new_run_dir, path_exists, read_table, run_dirs

MANIFEST = "stage string, dataset string, row_count long"


class PublishedLayers(Layers):
    """The layers of a folder of raw tables, with stations and marts read from a built warehouse."""

    def __init__(self, spark: SparkSession, root: str, warehouse: str):
        super().__init__(spark, root)
        self.warehouse = warehouse

    def _read(self, layer: str, name: str) -> DataFrame:
        return read_table(self.spark, [self.warehouse], layer, name)

    @cached_property
    def registry(self) -> DataFrame:
        return self._read("warehouse", "dim_station").drop("station_key")

    def station_daily(self, fanout: bool = False) -> DataFrame:
        return super().station_daily(fanout) if fanout else self._read("gold", "gold_station_daily_metrics")

    @cached_property
    def state_daily(self) -> DataFrame:
        return self._read("gold", "gold_state_daily_demand")

    @cached_property
    def health(self) -> DataFrame:
        return self._read("gold", "gold_station_health")

    @cached_property
    def station_day_features(self) -> DataFrame:
        return self._read("gold", "gold_ml_station_day_features")


class Refresh:
    """The stages of one run; each returns its part of the manifest and reads only this run's folder and the raw tables."""

    def __init__(self, spark: SparkSession, root: str, run: str):
        self.spark, self.root, self.run = spark, root, run

    def _path(self, name: str) -> str:
        return os.path.join(self.run, name)

    def _layers(self) -> Layers:
        return PublishedLayers(self.spark, self.root, latest_complete_run(self.spark, self._path("warehouse")))

    def _predictions(self, model: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self._path(model), "predictions"))

    def _snapshot(self) -> DataFrame:
        return read_table(self.spark, [latest_complete_run(self.spark, self._path("recommendations"))], "recommender", "recommendation_snapshot")

    def build_warehouse(self) -> DataFrame:
        return build.build_warehouse(self.spark, self.root, self._path("warehouse"))

    def fit_demand(self) -> DataFrame:
        jobs.fit_demand_model(self._layers(), self._path("demand-model"))
        return self._counted("ml", "demand_predictions", self._predictions("demand-model"))

    def fit_failure(self) -> DataFrame:
        jobs.fit_failure_model(self._layers(), self._path("failure-model"))
        return self._counted("ml", "failure_predictions", self._predictions("failure-model"))

    def recommend(self) -> DataFrame:
        jobs.publish_recommendations(self._layers(), self._predictions("failure-model"), self._path("recommendations"))
        return self._counted("recommender", "recommendation_snapshot", self._snapshot())

    def index_maintenance(self) -> DataFrame:
        corpus = lambda: jobs.build_corpus(self.spark, self.root)
        documents, _, _ = retrieval.load_or_build_index(self.spark, self._path("maintenance-index"), corpus, retrieval.default_stop_words(self.spark))
        return self._counted("rag", "maintenance_corpus", documents)

    def export(self) -> DataFrame:
        tables = build.export_tables(self._layers(), self._predictions("failure-model"), self._snapshot())
        build.export_bi_bundle(self.spark, tables, self._path("export"))
        return self.spark.createDataFrame([], MANIFEST)

    def _counted(self, stage: str, dataset: str, table: DataFrame) -> DataFrame:
        return table.agg(F.count("*").alias("n")).select(F.lit(stage), F.lit(dataset), "n")


#: In order; a later stage reads what earlier ones published.
STAGES = ("build_warehouse", "fit_demand", "fit_failure", "recommend", "index_maintenance", "export")


def _unfinished(spark: SparkSession, store: str, state: str) -> str | None:
    """The newest run, if it stopped before its end and the tables haven't changed since it began."""
    runs = run_dirs(spark, store)
    if not runs or path_exists(spark, os.path.join(runs[-1], COMPLETE_MARKER)) or not path_exists(spark, os.path.join(runs[-1], "tables", "_SUCCESS")):
        return None
    return runs[-1] if spark.read.text(os.path.join(runs[-1], "tables")).first()[0] == state else None


def refresh_network(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Rebuilds warehouse, models, recommendations, search index and exports; returns (stage, dataset, row_count) per published table.

    Each run has a folder of its own below ``store`` and a ledger with the result of every finished stage. A run that
    failed is taken up at the stage where it stopped, unless a table has changed since; nothing else of earlier runs is
    used. The run is marked complete last, and not at all if a table changed while it ran.
    """
    state = files_state(spark, root)
    run = _unfinished(spark, store, state)
    if run is None:
        run = new_run_dir(store)
        spark.createDataFrame([(state,)], "state string").coalesce(1).write.text(os.path.join(run, "tables"))
    stages, ledger = Refresh(spark, root, run), os.path.join(run, "ledger")
    for name in STAGES:
        entry = os.path.join(ledger, name)
        if not path_exists(spark, os.path.join(entry, "_SUCCESS")):
            getattr(stages, name)().toDF("stage", "dataset", "row_count").coalesce(1).write.mode("overwrite").parquet(entry)
    if files_state(spark, root) != state:
        raise RuntimeError(f"tables below {root} changed during the run {run}")
    mark_complete(spark, run)
    return spark.read.schema(MANIFEST).parquet(*[os.path.join(ledger, name) for name in STAGES])
