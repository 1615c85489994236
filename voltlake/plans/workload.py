"""Weekly technician workload from maintenance tickets.

Per technician and week (weeks start on Monday, UTC, by opening time): tickets
opened, of which corrective and preventive, tickets closed, and the mean hours
from opening to closing over closed tickets with both times, rounded half away
from zero on exact microsecond totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions import ratio_half_up

MICROS_PER_HOUR = 3_600_000_000


def technician_workload(ticket_fact: DataFrame) -> DataFrame:
    t = ticket_fact.filter(F.col("opened_at_utc").isNotNull())
    closed_pair = F.col("closed_at_utc").isNotNull() & (F.col("status") == "closed")
    took = F.when(closed_pair, F.unix_micros("closed_at_utc") - F.unix_micros("opened_at_utc"))
    g = t.groupBy("technician_name", F.to_date(F.date_trunc("week", "opened_at_utc")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("tickets_opened"),
        F.count_if(F.col("ticket_type") == "corrective").alias("corrective_tickets"),
        F.count_if(F.col("ticket_type") == "preventive").alias("preventive_tickets"),
        F.count_if(F.col("status") == "closed").alias("tickets_closed"),
        F.sum(took).alias("_us"),
        F.count(took).alias("_n"),
    )
    return g.select(
        "technician_name", "week_start",
        *[F.col(c).cast("long").alias(c) for c in ("tickets_opened", "corrective_tickets", "preventive_tickets", "tickets_closed")],
        ratio_half_up("_us", F.col("_n") * MICROS_PER_HOUR, 2).alias("avg_hours_to_close"),
    )
