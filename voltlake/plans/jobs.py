"""One job per published result: ``job(spark, root) -> DataFrame``.

``root`` is a folder holding the raw tables as ``<name>.parquet``. Each job
builds what it needs through :class:`~voltlake.plans.layers.Layers`, so the
same definition of clean sessions, facts and marts serves every result.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators.dedupe import row_hash, tasks_for
from voltlake.plans import features as feat
from voltlake.plans import marts, models, quality, recommend, reports, warehouse
from voltlake.plans.layers import Layers
from voltlake.session import scratch_path, shared_dir, use_utc
from voltlake.sources.publish import export_csv, files_state, latest_complete_run, mark_complete, new_run_dir, publish_table, read_table
from voltlake.sources.schemas import OPERATIONAL_KEYS

# ------------------------------------------------------------------ stage


def ingest_station_feed(spark: SparkSession, root: str) -> DataFrame:
    """Stage rows of the newest station-directory snapshot (typed, counts read leniently)."""
    return Layers(spark, root).stage_stations


def ingest_weather_feed(spark: SparkSession, root: str) -> DataFrame:
    """One row per location record and forecast hour of the newest weather snapshot."""
    return Layers(spark, root).stage_weather


def ingest_grid_feed(spark: SparkSession, root: str) -> DataFrame:
    """Hourly balancing-area rows of the newest grid snapshot, with state and parsed value."""
    return Layers(spark, root).stage_grid


def dedupe_session_stage(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with re-deliveries collapsed; session ids whose deliveries disagree are left out."""
    return Layers(spark, root).clean_sessions


def key_uniqueness_report(spark: SparkSession, root: str) -> DataFrame:
    """Per operational table: rows, surplus key rows, conflicting keys and null keys."""
    L = Layers(spark, root)
    parts = []
    for table, key in OPERATIONAL_KEYS.items():
        df = getattr(L.raw, table)
        # nearly every key is unique, so copies of a row are sent to one task before they are counted
        rows = df.select(F.col(key).alias("_key"), row_hash(df.columns).alias("_row")).repartition(tasks_for(df), "_key", "_row")
        g = rows.groupBy("_key", "_row").agg(F.count("*").alias("_n")).groupBy("_key").agg(F.sum("_n").alias("_n"), F.count("*").alias("_versions"))
        k = F.col("_key").isNotNull()
        parts.append(
            g.agg(
                F.sum("_n").alias("row_count"),
                F.sum(F.when(k, F.col("_n") - 1).otherwise(F.lit(0))).alias("surplus_rows"),
                F.count_if(k & (F.col("_versions") > 1)).alias("conflicting_keys"),
                F.sum(F.when(~k, F.col("_n")).otherwise(F.lit(0))).alias("null_keys"),
            ).select(
                F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("row_count", "surplus_rows", "conflicting_keys", "null_keys")],
            )
        )
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------- warehouse


def dim_station(spark: SparkSession, root: str) -> DataFrame:
    """Station dimension: operated sites enriched from the newest directory snapshot, dense key."""
    return warehouse.dim_station(Layers(spark, root).registry)


def dim_user(spark: SparkSession, root: str) -> DataFrame:
    """Driver dimension with a dense key by user_id."""
    return warehouse.dim_user(Layers(spark, root).raw.drivers)


def dim_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle dimension with a dense key by vehicle_id."""
    return warehouse.dim_vehicle(Layers(spark, root).raw.vehicles)


def fact_charging_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Clean sessions typed, dated by start text, with a 0/1 peak flag."""
    return Layers(spark, root).sessions


def fact_telemetry_events(spark: SparkSession, root: str) -> DataFrame:
    """Charger readings once each, typed, without port."""
    return Layers(spark, root).telemetry


def fact_queue_events(spark: SparkSession, root: str) -> DataFrame:
    """Queue events typed and dated."""
    return Layers(spark, root).queue


def fact_failure_events(spark: SparkSession, root: str) -> DataFrame:
    """Failure events typed and dated by opening; empty session links become null."""
    return Layers(spark, root).failures


def fact_maintenance_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Maintenance tickets typed; empty failure links become null."""
    return Layers(spark, root).tickets


def fact_maintenance_notes(spark: SparkSession, root: str) -> DataFrame:
    """Technician notes once each, dated, text kept byte for byte."""
    return Layers(spark, root).notes


def fact_weather_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly forecast rows of the newest weather snapshot with a generated row id."""
    return Layers(spark, root).weather


def fact_energy_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly grid rows of the newest grid snapshot with a generated row id."""
    return Layers(spark, root).energy


# ------------------------------------------------------------------ marts


def station_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day: sessions, energy, revenue, means, queue events and failures."""
    return Layers(spark, root).station_daily()


def station_daily_metrics_fanout(spark: SparkSession, root: str) -> DataFrame:
    """The station-day mart as joining before aggregating gives it (sessions repeat per match)."""
    return Layers(spark, root).station_daily(fanout=True)


def weather_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per state and date: mean forecast temperature and precipitation probability."""
    return Layers(spark, root).weather_daily


def grid_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per state and date: mean hourly grid value over all respondents and value types."""
    return Layers(spark, root).grid_daily


def state_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per state and day: sessions, energy and revenue with that day's weather and grid context."""
    return Layers(spark, root).state_daily


def station_health(spark: SparkSession, root: str) -> DataFrame:
    """One health row per registered station over all history."""
    return Layers(spark, root).health


def station_day_features(spark: SparkSession, root: str) -> DataFrame:
    """Station-day activity with site traits and daily context, for failure modelling."""
    return Layers(spark, root).station_day_features


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The seven named data-quality checks with level, status and failing-row count."""
    L = Layers(spark, root)
    daily = marts.station_daily_metrics(L.sessions, L.registry, L.queue, L.failures)  # of the sessions that are checked, so these are sent once
    return quality.quality_report(
        L.raw.site_profiles, L.clean_sessions, L.raw.vehicles, L.raw.maintenance_tickets,
        L.raw.maintenance_notes.dropDuplicates(), daily,
    )


# ---------------------------------------------------------------- reports


def latest_station_day(spark: SparkSession, root: str) -> DataFrame:
    """Each station's most recent station-day row."""
    return recommend.latest_station_day(Layers(spark, root).station_daily())


def state_trend(spark: SparkSession, root: str, states=None) -> DataFrame:
    """Daily sessions, failures and energy per state for the chosen states."""
    return reports.state_trend(Layers(spark, root).station_daily(), states)


def fragile_stations(spark: SparkSession, root: str, states=None, k: int = 12) -> DataFrame:
    """Per state, the k stations with the highest failure rate, then mean queue time."""
    return reports.fragile_stations(Layers(spark, root).health, states, k)


def available_states(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct non-null registry states."""
    return reports.available_states(Layers(spark, root).registry)


# --------------------------------------------------------------- features

DEMAND_HOLDOUT_DAYS = 7
FAILURE_HOLDOUT_DAYS = 10


def demand_features(spark: SparkSession, root: str) -> DataFrame:
    """State-day training rows with previous-row lags and calendar features."""
    return feat.demand_features(Layers(spark, root).state_daily)


def failure_features(spark: SparkSession, root: str) -> DataFrame:
    """Station-day training rows with health, lags, prior-failure flag, calendar and label."""
    L = Layers(spark, root)
    return feat.failure_features(L.station_day_features, L.health)


def _demand_rows(layers: Layers) -> DataFrame:
    rows = feat.demand_features(layers.state_daily).cache()
    return feat.time_holdout_split(rows, "metric_date", DEMAND_HOLDOUT_DAYS)


def demand_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Demand rows marked 'test' for the last seven distinct dates, else 'train'."""
    return _demand_rows(Layers(spark, root)).select("state", "metric_date", "split")


def _split_failures(rows: DataFrame) -> DataFrame:
    return feat.class_aware_split(rows, "metric_date", "failure_target", FAILURE_HOLDOUT_DAYS, ["station_id", "metric_date"])


def _failure_rows(layers: Layers) -> DataFrame:
    return _split_failures(feat.failure_features(layers.station_day_features, layers.health).cache())


def failure_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Failure rows split by the last ten dates, or a seeded random split when classes are missing."""
    return _failure_rows(Layers(spark, root)).select("station_id", "metric_date", "split", "fallback")


def failure_usable_features(spark: SparkSession, root: str) -> DataFrame:
    """Which of the fifteen failure-model candidates have a non-null training value."""
    train = _failure_rows(Layers(spark, root)).filter(F.col("split") == "train")
    return feat.usable_features(train, feat.FAILURE_CANDIDATES)


def failure_imputation_values(spark: SparkSession, root: str) -> DataFrame:
    """Training mode (categories) and exact median (numbers) used to fill nulls."""
    train = _failure_rows(Layers(spark, root)).filter(F.col("split") == "train").cache()
    usable, _ = models.feature_plan(train, feat.FAILURE_CANDIDATES)
    return feat.imputation_values(train, usable)


def failure_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every failure row encoded as the model's numeric input vector."""
    rows = _failure_rows(Layers(spark, root))
    train = rows.filter(F.col("split") == "train")
    usable, fills = models.feature_plan(train, feat.FAILURE_CANDIDATES)
    pre = models.fit_preprocessing(train, usable, fills)
    vectors = models.feature_vectors(pre, rows, ["station_id", "metric_date", "split", "failure_target"])
    return vectors.select("station_id", "metric_date", "split", "features", "failure_target")


def ml_exploratory_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen headline statistics over the demand and failure training rows."""
    L = Layers(spark, root)
    summary = reports.exploratory_summary(feat.demand_features(L.state_daily), feat.failure_features(L.station_day_features, L.health))
    out = os.path.join(scratch_path(spark, "model-outputs"), "exploratory_summary")
    summary.coalesce(1).write.mode("overwrite").json(out)
    return spark.read.schema(summary.schema).json(out)


# ------------------------------------------------------------------ models


# The newest trained run of each kind. Readers use it only while the tables' files
# are the ones it was fitted on; training always fits.
_newest_runs: dict[str, tuple[tuple[str, str], str]] = {}


def _run(spark: SparkSession, root: str, kind: str, fit, refit: bool = False) -> str:
    """The folder of the newest run of a kind over the present tables; ``fit(layers, path)`` makes a new one."""
    state = (spark.sparkContext.applicationId, files_state(spark, root))
    if refit or _newest_runs.get(kind, (None,))[0] != state:
        path = scratch_path(spark, f"{kind}-model")
        fit(Layers(spark, root), path)
        _newest_runs[kind] = (state, path)
    return _newest_runs[kind][1]


def _predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(os.path.join(path, "predictions"))


def fit_failure_model(layers: Layers, path: str) -> None:
    """Fits the failure-risk model and saves it with its feature rows, metadata, holdout metrics and holdout predictions."""
    features = os.path.join(path, "features")
    feat.failure_features(layers.station_day_features, layers.health).write.mode("overwrite").parquet(features)
    rows = _split_failures(layers.spark.read.parquet(features))
    feat.require_training_rows(rows)
    fitted, usable, fills, _ = models.train_failure_model(rows, feat.FAILURE_CANDIDATES)
    model = models.save_bundle(layers.spark, fitted, path, usable, fills, "failure_target")
    scored = models.failure_scores(model, rows.filter(F.col("split") == "test"), ["station_id", "metric_date", "failure_target"]).cache()
    models.save_metrics(models.classification_metrics(scored, "failure_target", "predicted_failure_probability"), path)
    scored.select(
        "station_id", "metric_date", "failure_target",
        F.round("predicted_failure_probability", 4).alias("predicted_failure_probability"),
        "predicted_failure_flag",
    ).write.mode("overwrite").parquet(os.path.join(path, "predictions"))
    scored.unpersist()


def train_failure_model(spark: SparkSession, root: str) -> DataFrame:
    """Fits the failure-risk model, saves it with metadata and metrics, returns holdout predictions."""
    return _predictions(spark, _run(spark, root, "failure", fit_failure_model, refit=True))


def failure_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Holdout accuracy, precision, recall, F1, positive rate and ROC AUC of the failure model."""
    return models.saved_metrics(spark, _run(spark, root, "failure", fit_failure_model), models.CLASSIFICATION_METRICS)


def score_failure_risk(spark: SparkSession, root: str) -> DataFrame:
    """Reloads the saved failure model and scores every feature row, saved beside it, in one batch."""
    path = _run(spark, root, "failure", fit_failure_model)
    model, _ = models.load_bundle(spark, path)
    out = os.path.join(path, "scored_station_days")
    models.failure_scores(model, spark.read.parquet(os.path.join(path, "features")), ["station_id", "metric_date"]).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def fit_demand_model(layers: Layers, path: str) -> None:
    """Fits the demand forest and saves it with metadata, holdout metrics and holdout predictions."""
    rows = _demand_rows(layers)
    feat.require_training_rows(rows)
    fitted, usable, fills = models.train_demand_model(rows, feat.DEMAND_CANDIDATES)
    model = models.save_bundle(layers.spark, fitted, path, usable, fills, "session_count")
    test = model.transform(rows.filter(F.col("split") == "test")).cache()
    models.save_metrics(models.regression_metrics(test, "session_count", "_pred"), path)
    preds = test.select("state", "metric_date", "session_count", F.round("_pred", 2).alias("predicted_session_count"))
    preds.write.mode("overwrite").parquet(os.path.join(path, "predictions"))
    test.unpersist()


def train_demand_model(spark: SparkSession, root: str) -> DataFrame:
    """Fits the demand forest, saves it with metadata and metrics, returns holdout predictions."""
    return _predictions(spark, _run(spark, root, "demand", fit_demand_model, refit=True))


def demand_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Holdout MAE, RMSE and R squared of the demand model."""
    return models.saved_metrics(spark, _run(spark, root, "demand", fit_demand_model), models.REGRESSION_METRICS)


def forecast_state_demand(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publishes a forecast of each state's sessions for the seven days after the data ends."""
    from voltlake.plans import forecast

    L = Layers(spark, root)
    found = forecast.forecast_state_demand(L.state_daily, L.weather_daily)
    return spark.read.parquet(publish_table(found, out_root or scratch_path(spark, "forecast"), "ml", "demand_forecast"))


def forecast_backtest(spark: SparkSession, root: str, folds: int = 4, out_root: str | None = None) -> DataFrame:
    """The same forecast made in past weeks, beside what happened and the week before; publishes each fold's mean errors."""
    from voltlake.plans import forecast

    L = Layers(spark, root)
    out_root = out_root or scratch_path(spark, "forecast")
    found = spark.read.parquet(publish_table(forecast.forecast_backtest(L.state_daily, L.weather_daily, folds), out_root, "ml", "demand_backtest"))
    publish_table(forecast.backtest_errors(found), out_root, "ml", "demand_backtest_errors")
    return found


# --------------------------------------------------------- recommendations


def _place(spark: SparkSession, root: str, kind: str) -> str:
    """Where results over a table folder's present files are published (under the shared folder); changed files get a new place."""
    digest = hashlib.sha1(files_state(spark, root).encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), kind, digest)


def publish_recommendations(layers: Layers, predictions: DataFrame, store: str) -> str:
    """Writes a new, complete-marked snapshot below ``store``: the scored stations, as CSV too, and those that requests can reach."""
    run = new_run_dir(store)
    snapshot = recommend.recommendation_snapshot(layers.registry, layers.health, layers.station_daily(), predictions)
    published = layers.spark.read.parquet(publish_table(snapshot, run, "recommender", "recommendation_snapshot"))
    export_csv(published, os.path.join(run, "export"), "recommendation_snapshot")
    publish_table(recommend.contenders(published), run, "recommender", "recommendation_contenders")
    mark_complete(layers.spark, run)
    return run


def recommendation_snapshot(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Scores every station for drivers from risk, failure rate, latest queue and demand, and publishes the result."""
    predictions = _predictions(spark, _run(spark, root, "failure", fit_failure_model))
    run = publish_recommendations(Layers(spark, root), predictions, store or _place(spark, root, "recommendations"))
    return read_table(spark, [run], "recommender", "recommendation_snapshot")


def high_risk_station_days(spark: SparkSession, root: str, k: int = 12) -> DataFrame:
    """The k most recent, riskiest scored station-days with station name, city and state."""
    predictions = _predictions(spark, _run(spark, root, "failure", fit_failure_model))
    return reports.high_risk_station_days(predictions, Layers(spark, root).registry, k)


def recommend_stations(spark: SparkSession, root: str, requests: DataFrame, store: str | None = None) -> DataFrame:
    """Answers (request_id, state, top_k, max_risk) requests from the newest published snapshot, which is made first if there is none."""
    store = store or _place(spark, root, "recommendations")
    if latest_complete_run(spark, store) is None:
        recommendation_snapshot(spark, root, store)
    reachable = read_table(spark, [latest_complete_run(spark, store)], "recommender", "recommendation_contenders")
    return recommend.recommend_stations(reachable, requests)


def network_overview(spark: SparkSession, root: str, state: str = "CA") -> DataFrame:
    """A state's top three recommendations next to the headline summary."""
    L = Layers(spark, root)
    req = spark.createDataFrame([(1, state, 3, 0.35)], "request_id long, state string, top_k long, max_risk double")
    summary = reports.exploratory_summary(
        feat.demand_features(L.state_daily), feat.failure_features(L.station_day_features, L.health)
    )
    return reports.network_overview(summary, recommend_stations(spark, root, req))


def nearest_alternative_stations(spark: SparkSession, root: str, top_k: int = 5) -> DataFrame:
    """Per station, the nearest others with a shared connector type, for when it is down or full."""
    from voltlake.plans import nearest_stations

    L = Layers(spark, root)
    shared_dir(spark)
    return nearest_stations.nearest_alternative_stations(L.raw.site_profiles, top_k)


# --------------------------------------------------------------- retrieval


def _stop_words(spark: SparkSession, stop_words):
    from voltlake.plans import retrieval

    return retrieval.default_stop_words(spark) if stop_words is None else list(stop_words)


def build_corpus(spark: SparkSession, root: str, procedures: DataFrame | None = None) -> DataFrame:
    """Notes, ticket summaries and optional procedure documents as one document table."""
    from voltlake.plans import retrieval

    L = Layers(spark, root)
    return retrieval.build_corpus(L.raw.maintenance_notes, L.raw.maintenance_tickets, procedures)


def _index(spark: SparkSession, root: str, procedures=None, stop_words=None, index_path: str | None = None):
    """(documents, vocabulary, postings), read from the published index or built and published first."""
    from voltlake.plans import retrieval

    sw = _stop_words(spark, stop_words)
    if procedures is not None or stop_words is not None:
        corpus = build_corpus(spark, root, procedures)
        vocab, postings = retrieval.tfidf_index(corpus, sw)
        return corpus, vocab, postings
    path = index_path or _place(spark, root, "maintenance-index")
    return retrieval.load_or_build_index(spark, path, lambda: build_corpus(spark, root), sw)


def build_maintenance_index(spark: SparkSession, root: str, procedures=None, stop_words=None) -> DataFrame:
    """TF-IDF postings (unigrams and bigrams, unit length per document) over the corpus."""
    return _index(spark, root, procedures, stop_words)[2]


def corpus_stats(spark: SparkSession, root: str) -> DataFrame:
    """Document count per source type plus the total."""
    from voltlake.plans import retrieval

    return retrieval.corpus_stats(build_corpus(spark, root))


def retrieve_maintenance_documents(spark: SparkSession, root: str, questions: DataFrame, stop_words=None) -> DataFrame:
    """Top documents for a table of (query_id, text, top_k) questions."""
    from voltlake.plans import retrieval

    corpus, vocab, postings = _index(spark, root, None, stop_words)
    hits = retrieval.retrieve_documents(questions, corpus, vocab, postings, _stop_words(spark, stop_words))
    return hits.drop("content")


def _hits(spark, root, questions, stop_words=None):
    from voltlake.plans import retrieval

    corpus, vocab, postings = _index(spark, root, None, stop_words)
    return retrieval.retrieve_documents(questions, corpus, vocab, postings, _stop_words(spark, stop_words))


def answer_maintenance_questions(spark: SparkSession, root: str, questions: DataFrame) -> DataFrame:
    """Per question: an extractive answer quoting it, the hit snippets and their sources."""
    from voltlake.plans import retrieval

    return retrieval.extractive_answers(questions, _hits(spark, root, questions))


def grounding_context(spark: SparkSession, root: str, questions: DataFrame) -> DataFrame:
    """Per question: the text an external language model would receive (question plus full hits)."""
    from voltlake.plans import retrieval

    return retrieval.grounding_context(questions, _hits(spark, root, questions))


# -------------------------------------------------------------- generation

GENERATION_SEED = 42


def augment_stations(spark: SparkSession, root: str, seed: int = GENERATION_SEED) -> DataFrame:
    """Operated-site profiles from newest directory stations with seeded traits."""
    from voltlake.plans import generate

    return generate.augment_stations(Layers(spark, root).stage_stations, seed)


def generate_users(spark: SparkSession, root: str, seed: int = GENERATION_SEED) -> DataFrame:
    """Six seeded driver profiles per site."""
    from voltlake.plans import generate

    return generate.generate_users(Layers(spark, root).raw.site_profiles, seed)


def generate_vehicles(spark: SparkSession, root: str, seed: int = GENERATION_SEED) -> DataFrame:
    """One seeded vehicle per driver from a small catalog."""
    from voltlake.plans import generate

    return generate.generate_vehicles(Layers(spark, root).raw.drivers, seed)


def generate_sessions(spark: SparkSession, root: str, seed: int = GENERATION_SEED) -> DataFrame:
    """24-48 seeded charging sessions per site with a drawn driver and that driver's vehicle."""
    from voltlake.plans import generate

    L = Layers(spark, root)
    return generate.generate_sessions(L.raw.site_profiles, L.raw.drivers, L.raw.vehicles, seed)


def generate_telemetry(spark: SparkSession, root: str, seed: int = GENERATION_SEED) -> DataFrame:
    """Two to five seeded charger readings per clean session, evenly spaced."""
    from voltlake.plans import generate

    return generate.generate_telemetry(Layers(spark, root).clean_sessions, seed)


def generate_queue_events(spark: SparkSession, root: str, seed: int = GENERATION_SEED) -> DataFrame:
    """Seeded queue events for a sample of sessions that had queue time."""
    from voltlake.plans import generate

    return generate.generate_queue_events(Layers(spark, root).clean_sessions, seed)


def generate_failures(spark: SparkSession, root: str, seed: int = GENERATION_SEED) -> DataFrame:
    """At most one seeded failure per site, at one of its sessions when it has any."""
    from voltlake.plans import generate

    L = Layers(spark, root)
    return generate.generate_failures(L.raw.site_profiles, L.clean_sessions, seed)


def generate_tickets(spark: SparkSession, root: str, seed: int = GENERATION_SEED) -> DataFrame:
    """A corrective ticket per failure plus seeded preventive tickets."""
    from voltlake.plans import generate

    L = Layers(spark, root)
    return generate.generate_tickets(L.raw.site_profiles, L.raw.failure_events, seed)


def generate_notes(spark: SparkSession, root: str, seed: int = GENERATION_SEED) -> DataFrame:
    """Four templated technician notes per ticket, twelve minutes apart."""
    from voltlake.plans import generate

    L = Layers(spark, root)
    return generate.generate_notes(L.raw.maintenance_tickets, L.raw.failure_events, seed)


def generation_manifest(spark: SparkSession, root: str, seed: int = GENERATION_SEED) -> DataFrame:
    """Newest station snapshot, seed and the row counts of the nine operational tables."""
    from voltlake.plans import generate

    r = Layers(spark, root).raw
    tables = {
        "stations": r.site_profiles, "users": r.drivers, "vehicles": r.vehicles, "sessions": r.charge_sessions,
        "telemetry_events": r.telemetry_events, "queue_events": r.queue_events, "failure_events": r.failure_events,
        "maintenance_tickets": r.maintenance_tickets, "maintenance_notes": r.maintenance_notes,
    }
    return generate.generation_manifest(r.station_feed, tables, seed)


# ----------------------------------------------------------------- history


def merge_grid_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merges the grid pulls that ``store`` doesn't hold yet; returns the history, newest pull first per hour."""
    from voltlake.plans import history

    return history.grid_history(spark, store or _place(spark, root, "grid-history")).merge(Layers(spark, root).raw.grid_feed)


def merge_weather_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merges the weather pulls that ``store`` doesn't hold yet; returns the history, newest forecast per hour."""
    from voltlake.plans import history

    return history.weather_history(spark, store or _place(spark, root, "weather-history")).merge(Layers(spark, root).raw.weather_feed)


def state_daily_demand_history(spark: SparkSession, root: str) -> DataFrame:
    """State-day demand with context from the merged feed history."""
    from voltlake.plans import history

    L = Layers(spark, root)
    return history.state_daily_demand_history(
        L.session_measures, L.registry, merge_weather_history(spark, root), merge_grid_history(spark, root)
    )


# ------------------------------------------------------------- approximate


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per station: approximate p50 and p90 of duration and queue time."""
    from voltlake.plans import approx

    return approx.session_quantiles(Layers(spark, root).sessions)


def approx_daily_active_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Per state and day: sessions and approximate distinct drivers (mergeable sketches)."""
    from voltlake.plans import approx

    L = Layers(spark, root)
    return approx.daily_active_drivers(L.sessions, L.registry)


# --------------------------------------------------------- land and build


def land_feed_snapshot(spark: SparkSession, root: str, landing_root: str | None = None) -> DataFrame:
    """Lands all three feeds per source and snapshot, then summarises what was landed."""
    from voltlake.sources import landing
    from voltlake.sources.schemas import TABLES
    from pyspark.sql.types import StringType, StructField, StructType

    L = Layers(spark, root)
    landing_root = landing_root or scratch_path(spark, "landing")
    for table, source in landing.FEED_SOURCES.items():
        landing.land_snapshots(getattr(L.raw, table), landing_root, source)
    parts = []
    for table, source in landing.FEED_SOURCES.items():
        schema = StructType(list(TABLES[table].fields) + [StructField("landed_source", StringType())])
        back = landing.read_landed(spark, landing_root, source, schema)
        parts.append(back.groupBy(F.lit(source).alias("source"), "snapshot_id").agg(
            F.count(F.lit(1)).cast("long").alias("row_count"), F.min("fetched_at").alias("first_fetched_at")
        ))
    return reduce(DataFrame.unionByName, parts)


def build_warehouse(spark: SparkSession, root: str, out_base: str | None = None) -> DataFrame:
    """Full rebuild into a new, complete-marked run folder; returns the published-table manifest."""
    from voltlake.plans import build

    return build.build_warehouse(spark, root, out_base or scratch_path(spark, "warehouse"))


def export_bi_bundle(spark: SparkSession, root: str, export_root: str | None = None, prefix: str = "") -> DataFrame:
    """Refreshes the recommendation snapshot, then exports six CSV files."""
    from voltlake.plans import build

    snapshot = recommendation_snapshot(spark, root)
    predictions = _predictions(spark, _run(spark, root, "failure", fit_failure_model))
    tables = build.export_tables(Layers(spark, root), predictions, snapshot)
    return build.export_bi_bundle(spark, tables, export_root or scratch_path(spark, "bi-export"), prefix)


def refresh_network(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rebuilds warehouse, models, recommendations, search index and exports in one run; returns its manifest."""
    from voltlake.plans import refresh

    return refresh.refresh_network(spark, root, store or scratch_path(spark, "network"))


def incremental_station_daily_refresh(spark: SparkSession, root: str, batches: list[tuple[str, DataFrame]], store_root: str | None = None) -> DataFrame:
    """Applies session batches in order to a station-day store; returns the final mart."""
    from voltlake.plans.incremental import StationDailyStore

    L = Layers(spark, root)
    store = StationDailyStore(spark, store_root or scratch_path(spark, "station-daily"), L.registry, L.queue, L.failures)
    for batch_id, batch in batches:
        store.apply(batch, batch_id)
    return store.current()


# --------------------------------------------------------------- streaming


def stream_station_daily_metrics(spark: SparkSession, root: str, source_folder: str | None = None, glob: str | None = "charge_sessions.parquet", work: str | None = None, max_files: int | None = None) -> DataFrame:
    """Runs the station-day stream over the session files until caught up; returns the mart."""
    from voltlake.plans.incremental import StationDailyStore
    from voltlake.streaming.jobs import station_daily_stream

    L = Layers(spark, root)
    work = work or scratch_path(spark, "stream-station-daily")
    store = StationDailyStore(spark, os.path.join(work, "store"), L.registry, L.queue, L.failures)
    station_daily_stream(spark, source_folder or root, store, os.path.join(work, "checkpoint"), glob, max_files)
    return store.current()


def stream_telemetry_station_health(spark: SparkSession, root: str, source_folder: str | None = None, glob: str | None = "telemetry_events.parquet", work: str | None = None, max_files: int | None = None) -> DataFrame:
    """Runs the telemetry stream until caught up; returns running per-station health."""
    from voltlake.streaming.jobs import TelemetryHealth, telemetry_health_stream

    use_utc(spark)
    work = work or scratch_path(spark, "stream-telemetry")
    health = TelemetryHealth(spark, os.path.join(work, "health"))
    telemetry_health_stream(spark, source_folder or root, health, os.path.join(work, "checkpoint"), glob, max_files)
    return health.current()


def stream_queue_pressure_hourly(spark: SparkSession, root: str, source_folder: str | None = None, glob: str | None = "queue_events.parquet", work: str | None = None, max_files: int | None = None) -> DataFrame:
    """Runs the queue-event stream until caught up; returns hourly queue pressure per station."""
    from voltlake.streaming.jobs import KeyedTable, queue_pressure_stream

    use_utc(spark)
    work = work or scratch_path(spark, "stream-queue")
    table = KeyedTable(spark, os.path.join(work, "table"), ["station_id", "window_start"], partition_by="window_date")
    queue_pressure_stream(spark, source_folder or root, table, os.path.join(work, "checkpoint"), glob, max_files)
    columns = "station_id string, window_start timestamp, queue_events long, max_queue_depth long, avg_wait_minutes double"
    return table.current(columns).select("station_id", "window_start", "queue_events", "max_queue_depth", "avg_wait_minutes")


# ---------------------------------------------------------------- downtime


def station_downtime_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per station and UTC day: failures open, merged downtime minutes and availability."""
    from voltlake.plans import downtime

    L = Layers(spark, root)
    return downtime.station_downtime_daily(L.failures, L.registry)


def technician_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per technician and week: tickets opened by type, closed, and mean hours to close."""
    from voltlake.plans import workload

    return workload.technician_workload(Layers(spark, root).tickets)


def connector_demand_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per state and connector type: sessions, energy and share of the state's sessions."""
    from voltlake.plans import connectors

    L = Layers(spark, root)
    return connectors.connector_demand_mix(L.clean_sessions, L.registry)


def port_utilization_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per station and UTC hour: sessions active, busy port-minutes and utilization of its ports."""
    from voltlake.plans import utilization

    L = Layers(spark, root)
    return utilization.port_utilization_hourly(L.sessions, L.registry)


# ---------------------------------------------------------------- insights


def driver_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Per driver segment and first-charge week: how many drivers still charge in each later week."""
    from voltlake.plans import driver_retention

    L = Layers(spark, root)
    return driver_retention.driver_retention_weekly(L.sessions, L.raw.drivers)


def session_overlap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that share time with another on the same port, or of the same vehicle."""
    from voltlake.plans import overlaps

    return overlaps.session_overlap_audit(Layers(spark, root).clean_sessions)


def charging_load_vs_grid(spark: SparkSession, root: str) -> DataFrame:
    """Per state and UTC hour: charging energy beside the grid's demand."""
    from voltlake.plans import grid_load

    L = Layers(spark, root)
    return grid_load.charging_load_vs_grid(L.sessions, L.registry, merge_grid_history(spark, root))


def station_directory_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merges the directory pulls that ``store`` doesn't hold yet; returns every version of each station's listing."""
    from voltlake.plans import directory_history

    return directory_history.merge_directory_history(spark, Layers(spark, root).raw.station_feed, store or _place(spark, root, "directory-history"))


def failure_precursor_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Per failure: what its port reported in the week before."""
    from voltlake.plans import precursors

    L = Layers(spark, root)
    return precursors.failure_precursor_telemetry(L.raw.failure_events, L.raw.telemetry_events)


def repair_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per resolved failure: whether the fault came back within a week, and the port's packet loss since."""
    from voltlake.plans import repairs

    r = Layers(spark, root).raw
    return repairs.repair_outcomes(r.failure_events, r.maintenance_tickets, r.telemetry_events)


def session_energy_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per session: billed energy beside metered energy and what the battery took."""
    from voltlake.plans import metering

    L = Layers(spark, root)
    return metering.session_energy_audit(L.clean_sessions, L.raw.telemetry_events, L.raw.vehicles)


def driver_station_suggestions(spark: SparkSession, root: str, max_risk: float = 0.35, out_root: str | None = None) -> DataFrame:
    """Publishes, for every driver, the best station among their usual one and its nearest alternatives."""
    from voltlake.plans import suggestions

    L = Layers(spark, root)
    found = suggestions.driver_station_suggestions(
        L.clean_sessions, L.raw.vehicles, recommendation_snapshot(spark, root), nearest_alternative_stations(spark, root), max_risk
    )
    return spark.read.parquet(publish_table(found, out_root or scratch_path(spark, "suggestions"), "recommender", "driver_station_suggestions"))


def stage_operational_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publishes the nine operational tables as typed stage tables and counts their rows."""
    from voltlake.plans import build

    return build.stage_operational_tables(Layers(spark, root).raw, out_root or scratch_path(spark, "stage"))
