"""Laws the trained models must satisfy on the sf0.01 tables."""

from pyspark.sql import functions as F

from frames import data_dir
from voltlake.plans import jobs


def test_reloaded_failure_model_scores_like_training(spark):
    root = data_dir("sf0.01")
    trained = {(r.station_id, r.metric_date): r for r in jobs.train_failure_model(spark, root).collect()}
    scored = {(r.station_id, r.metric_date): r for r in jobs.score_failure_risk(spark, root).collect()}
    assert set(trained) <= set(scored) and len(scored) == jobs.failure_features(spark, root).count()
    for k, t in trained.items():
        s = scored[k]
        assert round(s.predicted_failure_probability, 4) == t.predicted_failure_probability
        assert s.predicted_failure_flag == t.predicted_failure_flag == (1 if s.predicted_failure_probability >= 0.5 else 0)
    m = jobs.failure_model_metrics(spark, root).collect()[0]
    assert m.test_rows == len(trained)
    assert all(0.0 <= v <= 1.0 for v in (m.accuracy, m.precision, m.recall, m.f1, m.test_positive_rate, m.roc_auc))


def test_scoring_reads_the_feature_rows_saved_with_the_model(spark, monkeypatch):
    root = data_dir("sf0.01")
    derived = []
    features = jobs.feat.failure_features
    monkeypatch.setattr(jobs.feat, "failure_features", lambda *a: derived.append(1) or features(*a))
    jobs.train_failure_model(spark, root)
    assert jobs.score_failure_risk(spark, root).count() > 0 and len(derived) == 1


def test_demand_forest_stays_within_training_range(spark):
    root = data_dir("sf0.01")
    preds = jobs.train_demand_model(spark, root)
    split = jobs.demand_holdout_split(spark, root)
    feats = jobs.demand_features(spark, root)
    train = feats.join(split.filter(F.col("split") == "train"), ["state", "metric_date"])
    lo, hi = train.agg(F.min("session_count"), F.max("session_count")).first()
    rows = preds.collect()
    assert rows and all(lo <= r.predicted_session_count <= hi for r in rows)
    assert len(rows) == split.filter(F.col("split") == "test").count()
    m = jobs.demand_model_metrics(spark, root).collect()[0]
    assert 0 <= m.mae <= m.rmse and m.r2 <= 1 and m.test_rows == len(rows)


def test_models_recover_a_planted_signal(spark, scratch):
    import datetime as dt

    from voltlake.plans import models

    # made-up station-days: failures happen exactly when the lagged load is high
    rows = []
    for i in range(400):
        load = float((i * 37) % 100)
        rows.append((f"s{i % 20}", dt.date(2024, 1, 1) + dt.timedelta(days=i // 20), "CA" if i % 3 else "TX", load,
                     1 if load >= 70 else 0, "train" if i < 300 else "test"))
    df = spark.createDataFrame(rows, "station_id string, metric_date date, state string, lag_session_count double, failure_target long, split string")
    fitted, usable, fills, _ = models.train_failure_model(df, ["state", "lag_session_count"], max_iter=500)
    model = models.save_bundle(spark, fitted, scratch, usable, fills, "failure_target")
    scored = models.failure_scores(model, df.filter("split = 'test'"), ["station_id", "metric_date", "failure_target"])
    m = models.classification_metrics(scored, "failure_target", "predicted_failure_probability").collect()[0]
    assert m.roc_auc > 0.95 and m.accuracy > 0.85

    demand = [("CA" if i % 2 else "TX", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i % 10), 10 * (i % 10) + (50 if i % 2 else 0),
               "train" if i < 150 else "test") for i in range(200)]
    ddf = spark.createDataFrame(demand, "state string, metric_date date, lag_session_count double, session_count long, split string")
    forest, *_ = models.train_demand_model(ddf, ["state", "lag_session_count"])
    pred = forest.transform(ddf.filter("split = 'test'"))
    fit = models.regression_metrics(pred, "session_count", "_pred").collect()[0]
    mean = ddf.filter("split = 'train'").agg(F.avg("session_count")).first()[0]
    const = models.regression_metrics(ddf.filter("split = 'test'").withColumn("_c", F.lit(mean)), "session_count", "_c").collect()[0]
    assert fit.mae < const.mae / 3 and fit.r2 > 0.9
