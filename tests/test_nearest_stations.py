"""Nearest alternatives equal a comparison of all pairs."""

import math
import random

from frames import data_dir

from test_plans import plan_text
from voltlake.plans import jobs
from voltlake.plans.nearest_stations import _meetings, nearest_alternative_stations

SCHEMA = "station_id string, latitude double, longitude double, connector_types string"


def plain_nearest(rows, k):
    def km(a, b):
        p, q = math.radians(a[1]), math.radians(b[1])
        h = math.sin(math.radians(b[1] - a[1]) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return math.floor(2 * 6371 * math.asin(math.sqrt(min(1, h))) * 1000 + 0.5) / 1000

    types = lambda r: {t for t in (r[3] or "").split("|") if t}
    known = [r for r in rows if r[1] is not None and r[2] is not None and (r[1], r[2]) != (0, 0)]
    out = set()
    for a in known:
        others = sorted((km(a, b), b[0]) for b in known if b[0] != a[0] and types(a) & types(b))
        out |= {(a[0], n + 1, other, d) for n, (d, other) in enumerate(others[:k])}
    return out


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equal_to_all_pairs_on_made_up_places(spark):
    rng = random.Random(4)
    rows = [(f"s{k:03}", 30 + rng.random(), -100 + rng.random(), rng.choice(["A|B", "B", "A", "|", "A||C"])) for k in range(120)]
    rows += [(f"d{k:02}", 10 + k / 50, rng.choice([179.99, -179.99]), "A") for k in range(12)]  # both sides of the date line
    rows += [(f"p{k:02}", 90 - k / 40, k * 51.0, "B") for k in range(9)]  # around a pole
    rows += [(f"x{k:02}", 31.5, -99.5, "A|B") for k in range(15)]  # one place: ties by id
    rows += [(f"t{k}", 0.0, 1e-9 * k + 5, "T") for k in range(9)]  # equal after rounding
    rows += [("rare1", -33.0, 151.0, "R"), ("rare2", 51.0, 0.0, "R|Q"), ("alone", 40.0, -75.0, "Q2")]
    rows += [("zero", 0.0, 0.0, "A"), ("null", None, 5.0, "A"), ("none", 31.0, -99.0, None), ("north", 1.0, 0.0, "A")]
    stations = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for k in (1, 5):
        assert found(nearest_alternative_stations(stations, k)) == plain_nearest(rows, k)


def test_equal_to_all_pairs_on_the_registry(spark):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir('sf0.01')}/site_profiles.parquet").select("station_id", "latitude", "longitude", "connector_types").collect()]
    assert found(jobs.nearest_alternative_stations(spark, data_dir("sf0.01"))) == plain_nearest(rows, 5)


def test_no_stations(spark):
    assert found(nearest_alternative_stations(spark.createDataFrame([], SCHEMA))) == set()


def test_cubes_of_small_files_are_not_broadcast(spark, scratch):
    spark.createDataFrame([(f"s{k}", 30.0 + k, -100.0, ["A"], "A") for k in range(9)], "station_id string, latitude double, longitude double, types array<string>, type string").write.parquet(f"{scratch}/sites")
    sites = spark.read.parquet(f"{scratch}/sites")
    assert "Broadcast" not in plan_text(_meetings(sites.drop("type"), sites, 0.1))
