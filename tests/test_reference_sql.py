"""Spark jobs against the DuckDB reference SQL, at two scales and on the odd tables."""

import pytest

from frames import assert_same, data_dir
from voltlake.plans import jobs
from voltlake.plans.reference_sql import reference_sql

SQL = reference_sql()
# generated row ids and keys whose values are open are left out of the comparison
DROP = {"fact_weather_hourly": ("weather_row_id",), "fact_energy_hourly": ("energy_row_id",)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, name, scale):
    root = data_dir(scale)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, SQL[name], root, DROP.get(name, ()))
