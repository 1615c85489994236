"""Full warehouse build: manifest, completion marker, key enforcement and CSV exports."""

import os

import pytest

from frames import data_dir
from voltlake.operators.keys import DuplicateKeyError
from voltlake.plans import build, jobs
from voltlake.sources.publish import COMPLETE_MARKER, latest_complete_run
from voltlake.sources.schemas import TABLES
from voltlake.sources.tables import read_raw


def test_build_publishes_sixteen_tables(spark, scratch):
    root = data_dir("sf0.001")
    manifest = {r.table_name: (r.layer, r.row_count) for r in build.build_warehouse(spark, root, scratch).collect()}
    assert len(manifest) == 16
    assert manifest["gold_station_health"] == ("gold", jobs.station_health(spark, root).count())
    assert manifest["gold_station_daily_metrics"][1] == jobs.station_daily_metrics(spark, root).count()
    assert manifest["dq_results"] == ("quality", 7)
    run = latest_complete_run(spark, scratch)
    assert run and os.path.exists(os.path.join(run.replace("file:", ""), COMPLETE_MARKER))
    csv = spark.read.option("header", True).csv(os.path.join(run, "export", "gold_station_health"))
    assert csv.count() == manifest["gold_station_health"][1]


def test_repeated_dimension_key_aborts_before_publishing(spark, scratch):
    src = data_dir("sf0.001")
    tables = os.path.join(scratch, "tables")
    for name in TABLES:
        df = read_raw(spark, src, name)
        if name == "drivers":
            df = df.unionByName(df.limit(1))  # one repeated user_id
        df.write.parquet(os.path.join(tables, f"{name}.parquet"))
    out = os.path.join(scratch, "out")
    with pytest.raises(DuplicateKeyError):
        build.build_warehouse(spark, tables, out)
    assert latest_complete_run(spark, out) is None
