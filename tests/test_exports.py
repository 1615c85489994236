"""Index build-on-first-use and the BI export round trip."""

import os

from frames import data_dir
from voltlake.plans import jobs, retrieval


def test_index_built_once_then_read(spark, scratch):
    root = data_dir("sf0.001")
    calls = []

    def corpus():
        calls.append(1)
        return jobs.build_corpus(spark, root)

    sw = retrieval.default_stop_words(spark)
    path = os.path.join(scratch, "index")
    docs, vocab, postings = retrieval.load_or_build_index(spark, path, corpus, sw)
    again = retrieval.load_or_build_index(spark, path, corpus, sw)
    assert calls == [1]
    assert again[2].count() == postings.count() and docs.count() == jobs.build_corpus(spark, root).count()


def test_bi_bundle_round_trip(spark, scratch):
    root = data_dir("sf0.001")
    out = jobs.export_bi_bundle(spark, root, os.path.join(scratch, "bi"), prefix="ev_")
    rows = {r.dataset: r for r in out.collect()}
    assert set(rows) == {"station_daily_metrics", "state_daily_demand", "station_health", "station_day_features", "failure_predictions", "recommendation_snapshot"}
    assert rows["station_health"].row_count == jobs.station_health(spark, root).count()
    assert rows["recommendation_snapshot"].row_count == jobs.dim_station(spark, root).count()
    back = spark.read.option("header", True).csv(rows["station_daily_metrics"].path)
    assert back.count() == jobs.station_daily_metrics(spark, root).count()
    assert os.path.basename(rows["station_health"].path) == "ev_station_health"
