"""The full refresh: its manifest, a run that is taken up again, and results that follow the tables."""

import os
import shutil

import pytest
from frames import data_dir

from voltlake.plans import jobs, models, refresh
from voltlake.sources.publish import latest_complete_run, run_dirs


def test_refresh_resumes_where_it_failed(spark, scratch, monkeypatch):
    root, store = os.path.join(scratch, "tables"), os.path.join(scratch, "store")
    shutil.copytree(data_dir("sf0.001"), root)
    os.chmod(root, 0o755)
    monkeypatch.setattr(models, "DEMAND_TREES", 10)

    def broken(self):
        raise RuntimeError("no space left")

    with monkeypatch.context() as m:
        m.setattr(refresh.Refresh, "recommend", broken)
        with pytest.raises(RuntimeError, match="no space left"):
            jobs.refresh_network(spark, root, store)
    assert latest_complete_run(spark, store) is None

    with monkeypatch.context() as m:  # what was done isn't done again
        for stage in ("build_warehouse", "fit_demand", "fit_failure"):
            m.setattr(refresh.Refresh, stage, broken)
        first = {r.dataset: (r.stage, r.row_count) for r in jobs.refresh_network(spark, root, store).collect()}
    assert len(first) == 20 and run_dirs(spark, store) == [latest_complete_run(spark, store)]
    assert first["recommendation_snapshot"] == ("recommender", first["dim_station"][1])
    assert first["maintenance_corpus"] == ("rag", jobs.build_corpus(spark, root).count())
    assert {stage for stage, _ in first.values()} == {"warehouse", "gold", "quality", "ml", "recommender", "rag"}

    # a changed table changes every result that depends on it, in a run of its own
    notes = spark.read.parquet(f"{root}/maintenance_notes.parquet")
    notes.limit(10).write.parquet(f"{root}/few")
    os.rename(f"{root}/maintenance_notes.parquet", f"{root}/all_notes")
    os.rename(f"{root}/few", f"{root}/maintenance_notes.parquet")
    second = {r.dataset: (r.stage, r.row_count) for r in jobs.refresh_network(spark, root, store).collect()}
    changed = {name for name in first if first[name] != second[name]}
    assert changed == {"fact_maintenance_notes", "maintenance_corpus"} and len(run_dirs(spark, store)) == 2
