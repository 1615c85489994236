"""Connected groups from bucketed candidates, without emitting all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most rows of a two-column id table that may be broadcast (about 10 MB in an executor; the driver builds it).
BROADCAST_ROWS = 200_000
#: Members of a bucket that meet one head, on average.
PART = 8
#: Times that buckets are dealt into parts before their members meet pairwise.
DRAWS = 2


def small(ids: DataFrame) -> DataFrame:
    """The table marked for broadcast if its counted rows allow it, else unchanged (a shuffle join)."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``: the smallest node that it reaches.

    Labels travel along edges and then jump to their label's label, so the
    number of steps grows with the logarithm of a group's diameter. Labels stay
    in executors; each step is a reliable checkpoint.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().toDF("node", "other").checkpoint()
    labels = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("component")).checkpoint()
    while True:
        near = both.join(labels.toDF("other", "c"), "other").groupBy("node").agg(F.min("c").alias("c"))
        spread = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "c").alias("component"))
        jump = labels.toDF("component", "further")
        step = spread.join(jump, "component").select("node", "before", F.least("component", "further").alias("component")).checkpoint()
        labels = step.select("node", "component")
        if step.where("component < before").isEmpty():
            return labels


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Edges that hold known groups together, one per member, and new links."""
    return groups.where("component <> node").select(F.col("component").alias("a"), F.col("node").alias("b")).union(links)


def link_buckets(
    keyed: DataFrame,
    sketches: DataFrame,
    near: Callable[[Column, Column], Column],
    meeting: Callable[[Column, Column], Column],
    confirm: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """(node, component) for nodes that a confirmed link joins to another node.

    ``keyed(key, node)`` has each node once per bucket key; nodes that share a key
    are candidates. ``near`` is a cheap first test on the sketches in
    ``sketches(node, sketch, bands)``, ``meeting`` finds from the bands the one of a
    pair's shared keys under which it counts, and
    ``confirm(pairs(a, b))`` returns the pairs that really are links.

    Each bucket is first dealt into small parts, by another draw for every key, and
    the members of a part only meet its smallest node. A document shares many
    buckets with its copies, so a few such draws join most groups with a few pairs
    per member. Members of one bucket that are still in different groups then meet
    pairwise, so no link that could change a group is missed.
    """
    full = keyed.groupBy("key").count().where("count > 1")
    apart = keyed.join(full, "key").withColumn("component", F.col("node")).checkpoint()
    light = sketches.select("node", "sketch")
    tried = groups = None
    for turn in range(DRAWS):
        part = F.pmod(F.xxhash64("key", "node", F.lit(turn)), F.ceil(F.col("count") / PART))
        parts = apart.select("key", part.alias("part"), "node", "component")
        heads = parts.groupBy("key", "part").agg(F.min(F.struct("component", "node")).alias("head"))
        star = parts.join(heads, ["key", "part"]).where("component <> head.component")
        pairs = star.select(F.least("node", "head.node").alias("a"), F.greatest("node", "head.node").alias("b")).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = pairs.join(light.toDF("a", "s"), "a").join(light.toDF("b", "t"), "b").where(near(F.col("s"), F.col("t"))).select("a", "b").checkpoint()
        found = confirm(pairs).select("a", "b").checkpoint()
        tried = pairs if tried is None else tried.union(pairs)
        if groups is None:
            groups = components(found)
        elif not found.isEmpty():
            groups = components(_joined(groups, found))
        placed = apart.drop("component").join(groups, "node", "left").select("key", "count", "node", F.coalesce("component", "node").alias("component"))
        split = placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("key")
        apart = placed.join(split, "key").checkpoint()

    sketched = apart.join(sketches, "node").checkpoint()
    x, y = sketched.alias("x"), sketched.alias("y")
    same = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & (F.col("x.node") < F.col("y.node"))
    cross = (
        x.join(y, same & near(F.col("x.sketch"), F.col("y.sketch")) & (F.col("x.key") == meeting(F.col("x.bands"), F.col("y.bands"))))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .join(tried, ["a", "b"], "left_anti")
        .checkpoint()
    )
    if cross.isEmpty():
        return groups
    more = confirm(cross).select("a", "b").checkpoint()
    return groups if more.isEmpty() else components(_joined(groups, more))
