"""Mixes sources to target weights: whole documents are repeated or left out by balanced (cube) sampling."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Units that a source's last block settles at once, besides the two that balancing leaves.
RESERVE = 12


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Adds ``target`` to ``sizes(source, source_size)``, one row per source.

    Sources in code-point order, null last, get the weights in turn. Together they
    share ``share`` times the total size, none above ``most`` times its own; what
    capped sources leave goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    known = sizes.withColumn("weight", turn).withColumn("cap", most * F.col("source_size")).withColumn("level", F.col("cap") / F.col("weight"))
    # in order of cap per weight, the sources before the water level are full
    order = Window.orderBy("level", F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(Window.partitionBy())
    tried = known.withColumn("water", (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    water = F.min(F.when(F.col("water") <= F.col("level"), F.struct("level", "water"))).over(Window.partitionBy())["water"]
    return tried.withColumn("found", water).select("source", "source_size", F.coalesce(F.least("cap", F.col("weight") * F.col("found")), "cap").alias("target"))


def flight(chance: list[float], size: list[int], rng: random.Random) -> list[float]:
    """Moves inclusion chances to 0 or 1 while their sum and their sum of sizes stay as they are.

    Three undecided units at a time move along the null space of the two
    constraints until one is decided. At most two units remain undecided.
    """
    chance, active = list(chance), []
    for unit, p in enumerate(chance):
        if not 0 < p < 1:
            continue
        active.append(unit)
        if len(active) < 3:
            continue
        a, b, c = (size[k] for k in active)
        way = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
        up = min((1 - chance[k]) / v if v > 0 else chance[k] / -v for k, v in zip(active, way) if v)
        down = min(chance[k] / v if v > 0 else (1 - chance[k]) / -v for k, v in zip(active, way) if v)
        move = up if rng.random() * (up + down) < down else -down
        for k, v in zip(active, way):
            p = chance[k] + move * v
            chance[k] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
        active = [k for k in active if 0 < chance[k] < 1]
    return chance


def landing(chance: list[float], size: list[int]) -> list[float]:
    """Decides the few units left: of all choices, the one that keeps the sum of sizes best, then the number of units."""
    left = [k for k, p in enumerate(chance) if 0 < p < 1]
    p, weight = np.array([chance[k] for k in left]), np.array([size[k] for k in left], dtype=float)
    choices = (np.arange(1 << len(left))[:, None] >> np.arange(len(left))) & 1
    best = choices[np.lexsort((np.abs(choices.sum(axis=1) - p.sum()), np.abs(choices @ weight - p @ weight)))[0]]
    out = list(chance)
    for k, take in zip(left, best.tolist()):
        out[k] = float(take)
    return out


def _decide(columns: list[str]):
    """Settles a block. The last block of a source keeps units of many sizes back for the landing, which then is nearly exact."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        last = rows["blocks"].iloc[0] == 1
        rows = rows.sort_values(["size", "order", "doc_id"], ascending=[False, True, True], kind="stable")
        sizes, chance = rows["size"].tolist(), rows["chance"].tolist()
        rng = random.Random(int(rows["order"].iloc[0]))
        open_units = [k for k, p in enumerate(chance) if 0 < p < 1]
        back = {k: chance[k] for k in open_units[:: 1 + len(open_units) // RESERVE]} if last else {}
        chance = flight([0.0 if k in back else p for k, p in enumerate(chance)], sizes, rng)
        for k, p in back.items():
            chance[k] = p
        return rows.assign(chance=landing(chance, sizes) if last else chance)[columns]

    return run


def mix_sources(docs: DataFrame, weights: list[int], share: float = 1.5, most: float = 2.0, block: int = 5_000) -> DataFrame:
    """Plans a corpus in which every source has its target number of words.

    ``docs`` needs an integer ``doc_id``, ``text`` and ``source``. Returns one row per
    input row: doc_id, source, size (words: runs of non-blank characters; null text: 0),
    source_size, target (the source's) and taken (size times the copies to use).

    Each source's rate target / source_size gives every document the whole part in
    copies and a chance of one more. Balanced sampling settles the chances so that
    both documents and words keep their expected totals. Blocks of about ``block`` documents are
    settled in parallel; the two or fewer left in each are settled together, until
    a source has one block, whose last few documents are chosen to meet the target. Reruns agree: order and draws come from a hash of doc_id.
    """
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(totals.select("source", "source_size"), weights, share, most).checkpoint()
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = targets.select(F.col("source").alias("name"), "source_size", "target", rate.alias("rate"))
    start = (
        sized.join(F.broadcast(rates) if rates.count() <= 100_000 else rates, F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "source", "size", "source_size", "target", F.floor("rate").alias("copies"), (F.col("rate") - F.floor("rate")).alias("chance"), F.xxhash64("doc_id", "size").alias("order"))
    )
    schema = start.schema
    waiting, settled = start, []
    while True:
        blocks = waiting.groupBy("source").agg(F.ceil(F.count("*") / block).alias("blocks")).select(F.col("source").alias("name"), "blocks").checkpoint()
        many = (blocks.agg(F.max("blocks")).first()[0] or 0) > 1
        placed = waiting.join(blocks, F.col("source").eqNullSafe(F.col("name"))).withColumn("part", F.pmod("order", "blocks"))
        done = placed.groupBy("source", "part").applyInPandas(_decide(schema.names), schema).checkpoint()
        if not many:
            settled.append(done)
            break
        settled.append(done.where("chance IN (0, 1)"))
        waiting = done.where("chance NOT IN (0, 1)")
    out = settled[0]
    for more in settled[1:]:
        out = out.union(more)
    return out.select("doc_id", "source", "size", "source_size", "target", ((F.col("copies") + F.col("chance")).cast("long") * F.col("size")).alias("taken"))
