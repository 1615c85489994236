"""Readings before a failure equal a comparison of every reading with every failure."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from voltlake.plans.precursors import failure_precursor_telemetry
from voltlake.plans.repairs import repair_outcomes

READING = "telemetry_id string, station_id string, port_number long, event_ts_utc string, heartbeat_status string, connector_temperature_c double, packet_loss_pct double"
FAILURE = "failure_event_id string, station_id string, port_number long, failure_code string, opened_at_utc string"
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def made_up(spark, per_minute, failures, minutes):
    rng = random.Random(7)
    at = lambda: (START + dt.timedelta(microseconds=rng.choice([60_000_000, 1_000_000, 1]) * rng.randrange(60) + 60_000_000 * rng.randrange(minutes))).isoformat()
    readings = [(f"r{k}", "hub", 1, at(), rng.choice(["degraded", "online", None]), rng.uniform(20, 60), rng.choice([None, 1.25, 2.5])) for k in range(per_minute * minutes)]
    events = [(f"f{k}", "hub", rng.choice([1, 1, 2]), "X", at()) for k in range(failures)]
    return readings, events, spark.createDataFrame(events, FAILURE), spark.createDataFrame(readings + readings[:50], READING)


@pytest.mark.parametrize("hours", [1, 30, 168])
def test_equal_to_every_pair(spark, hours):
    readings, events, failures, telemetry = made_up(spark, 1, 60, 3000)
    got = {r[0]: tuple(r)[4:] for r in failure_precursor_telemetry(failures, telemetry, hours).collect()}
    for name, _, port, _, opened in events:
        until = dt.datetime.fromisoformat(opened)
        seen = [r for r in readings if r[2] == port and until - dt.timedelta(hours=hours) <= dt.datetime.fromisoformat(r[3]) < until]
        loss = [r[6] for r in seen if r[6] is not None]
        assert got[name][:3] == (len(seen), sum(r[4] == "degraded" for r in seen), max((r[5] for r in seen), default=None))
        assert got[name][3] == (pytest.approx(sum(loss) / len(loss)) if loss else None)


def largest_join(df) -> int:
    """Most rows that a join of an executed query returned."""
    joined, nodes = [], [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif "QueryStage" in name:
            nodes.append(node.plan())
        if "Join" in name:
            joined.append(node.metrics().apply("numOutputRows").value())
        nodes += [node.children().apply(k) for k in range(node.children().size())]
    return max(joined)


def test_busy_port_does_not_pair_readings_with_failures(spark):
    _, _, failures, telemetry = made_up(spark, 20, 300, 200)
    found = failure_precursor_telemetry(failures, telemetry)
    found.collect()
    assert 0 < largest_join(found) <= telemetry.count()  # 4,000 readings; pairs would be some 400,000


def test_busy_port_does_not_pair_readings_with_repairs(spark):
    _, _, failures, telemetry = made_up(spark, 20, 300, 200)
    apart = failures.withColumn("failure_code", F.col("failure_event_id")).withColumn("resolved_at_utc", F.col("opened_at_utc"))
    found = repair_outcomes(apart, spark.createDataFrame([], "ticket_id string, failure_event_id string, closed_at_utc string, resolution_code string"), telemetry)
    found.collect()
    assert 0 < largest_join(found) <= telemetry.count()
