"""Features, splits, fill values and metrics on worked examples."""

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from voltlake.operators.keys import exact_medians, exact_modes, with_running_sum
from voltlake.plans import features, models


def d(day):
    return dt.date(2024, 1, day)


def test_demand_lags_are_previous_rows(spark):
    rows = [("CA", d(1), 5, 1.0, 1.0, None, None, None), ("CA", d(2), 7, 2.0, 2.0, None, None, 10.0), ("CA", d(6), 9, 3.0, 3.0, None, None, 11.0)]
    df = spark.createDataFrame(rows, "state string, metric_date date, session_count long, total_energy_kwh double, total_revenue_usd double, avg_temperature_2m double, avg_precipitation_probability double, avg_grid_demand_mw double")
    out = features.demand_features(df).collect()
    assert len(out) == 1 and out[0].metric_date == d(6) and out[0].lag_session_count == 7
    assert (out[0].day_of_week, out[0].is_weekend) == (5, 1)


def test_time_holdout_takes_last_dates(spark):
    df = spark.createDataFrame([(d(1),), (d(2),), (d(10),), (d(20),), (d(20),)], "metric_date date")
    got = sorted((r.metric_date.day, r.split) for r in features.time_holdout_split(df, "metric_date", 2).collect())
    assert got == [(1, "train"), (2, "train"), (10, "test"), (20, "test"), (20, "test")]


def test_class_aware_fallback_counts(spark):
    rows = [(f"s{i}", d(i + 1), 1 if i < 3 else 0) for i in range(11)]
    df = spark.createDataFrame(rows, "station_id string, metric_date date, failure_target long")
    out = features.class_aware_split(df, "metric_date", "failure_target", 3, ["station_id", "metric_date"]).collect()
    assert all(r.fallback for r in out)
    assert sum(r.split == "train" for r in out) == 8 and sum(r.split == "test" for r in out) == 3


def test_medians_and_modes(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (None, None), (None, "b"), (None, "a")], "x double, c string")
    assert exact_medians(df, ["x"]).collect()[0]["median"] == 1.5
    assert exact_modes(df, ["c"]).collect()[0]["mode"] == "a"


def test_unseen_category_encodes_as_zeros(spark):
    train = spark.createDataFrame([("b", 1.0), ("a", 2.0), ("a", None)], "state string, lag_session_count double")
    usable, fills = models.feature_plan(train, ["state", "lag_session_count"])
    assert fills["state"] == ("categorical", "a") and float(fills["lag_session_count"][1]) == 1.5
    pre = models.fit_preprocessing(train, usable, fills)
    test = spark.createDataFrame([("z", None), ("b", 4.0)], "state string, lag_session_count double")
    got = [r.features for r in models.feature_vectors(pre, test, ["state"]).orderBy("state").collect()]
    assert got == [[0.0, 1.0, 4.0], [0.0, 0.0, 1.5]]


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 5.0)], "y long, p double")
    m = models.regression_metrics(df, "y", "p").collect()[0]
    assert (m.mae, m.rmse, m.r2, m.test_rows) == (0.6667, 1.1547, -1.0, 3)


def test_classification_metrics_and_auc(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y long, p double")
    m = models.classification_metrics(df, "y", "p").collect()[0]
    assert (m.accuracy, m.precision, m.recall, m.f1, m.roc_auc) == (0.75, 0.6667, 1.0, 0.8, 0.875)
    assert abs(models.roc_auc_reference(df, "y", "p") - 0.875) < 1e-9
    one = spark.createDataFrame([(0, 0.1), (0, 0.7)], "y long, p double")
    assert models.classification_metrics(one, "y", "p").collect()[0].roc_auc == 0.0


def test_running_sum(spark):
    df = spark.createDataFrame([(i, 1) for i in range(50)], "k long, v long").repartition(4)
    got = {r.k: r.before for r in with_running_sum(df, ["k"], "v", "before").collect()}
    assert got == {i: i for i in range(50)}


def test_failure_model_reload_scores_the_same(spark, scratch):
    rows = []
    for i in range(60):
        y = 1 if i % 6 == 0 else 0
        rows.append((f"s{i % 5}", d(1 + i % 28), "CA" if i % 2 else "TX", float(i % 7) + 3 * y, y, "train" if i < 45 else "test"))
    df = spark.createDataFrame(rows, "station_id string, metric_date date, state string, lag_session_count double, failure_target long, split string")
    model, usable, fills, _ = models.train_failure_model(df, ["state", "lag_session_count"], max_iter=200)
    df.observe(Observation(), F.count("*").alias("n")).count()  # a fitted model can't be sent to tasks once a session observes a query
    first = models.failure_scores(models.save_bundle(spark, model, scratch, usable, fills, "failure_target"), df, ["station_id", "metric_date", "split"])
    again, meta = models.load_bundle(spark, scratch)
    second = models.failure_scores(again, df, ["station_id", "metric_date", "split"])
    a = sorted((r.station_id, r.metric_date, r.split, round(r.predicted_failure_probability, 9)) for r in first.collect())
    b = sorted((r.station_id, r.metric_date, r.split, round(r.predicted_failure_probability, 9)) for r in second.collect())
    assert a == b and meta["features"] == ["state", "lag_session_count"]
    assert all(0.0 <= x[3] <= 1.0 for x in a)


def test_medians_with_a_dominant_value(spark):
    import statistics

    vals = [0.0] * 700 + [float(i) for i in range(1, 301)] + [None] * 50
    df = spark.createDataFrame([(v, 1.0 if v is None else v * 2) for v in vals], "x double, y double").repartition(6)
    got = {r.feature: r.median for r in exact_medians(df, ["x", "y"]).collect()}
    xs = [v for v in vals if v is not None]
    assert got["x"] == statistics.median(xs)
    assert got["y"] == statistics.median([1.0 if v is None else v * 2 for v in vals])


def test_medians_sort_only_values_near_the_middle(spark, monkeypatch):
    """Many different values, infinite and NaN ones among them: exact, with a fraction of them ranked."""
    import math
    import statistics

    from voltlake.operators import keys

    ranked = []
    running = keys.with_running_sum
    monkeypatch.setattr(keys, "with_running_sum", lambda df, *rest: ranked.append(df.count()) or running(df, *rest))
    df = spark.range(20_000).select(
        F.expr("double(id * 7919 % 20011) / 8").alias("x"),
        F.expr("CASE WHEN id % 3 = 0 THEN double('NaN') WHEN id % 3 = 1 THEN double('Infinity') ELSE -double(id) END").alias("y"),
        F.expr("CASE WHEN id % 3 > 0 THEN double('NaN') ELSE 1.0D END").alias("z"),
        F.lit(None).cast("double").alias("none"),
    ).repartition(6)
    got = {r.feature: r.median for r in exact_medians(df, ["x", "y", "z", "none"]).collect()}
    assert got["x"] == statistics.median(i * 7919 % 20011 / 8 for i in range(20_000))
    assert got["y"] == math.inf and math.isnan(got["z"]) and "none" not in got
    assert ranked[0] < 1_000
