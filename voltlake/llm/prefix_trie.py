"""Conversations that begin alike, as a tree of shared beginnings with totals for every branch."""

from __future__ import annotations

import hashlib
import heapq
import math
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.llm.linking import small

NODE = "struct<x: bigint, y: bigint>"
TOTALS = ("n_children", "n_leaves", "saved_tokens")


class TotalsQueue:
    """Sums on their way to later keys, smallest key first; what exceeds ``most`` entries waits in sorted runs on disk.

    The files belong to the running task alone and vanish with it.
    """

    def __init__(self, most: int = 1_000_000):
        self.most, self.heap, self.runs, self.fresh = most, [], [], 0

    def push(self, key: tuple, totals: tuple) -> None:
        heapq.heappush(self.heap, (key, totals, -1))
        self.fresh += 1
        if self.fresh > self.most:
            self._spill()

    def _spill(self) -> None:
        run = tempfile.TemporaryFile()
        for entry in sorted(x for x in self.heap if x[2] < 0):
            pickle.dump(entry[:2], run)
        run.seek(0)
        self.heap = [x for x in self.heap if x[2] >= 0]
        heapq.heapify(self.heap)
        self.runs.append(run)
        self.fresh = 0
        self._read(len(self.runs) - 1)

    def _read(self, number: int) -> None:
        """Brings a run's next entry into the heap."""
        try:
            heapq.heappush(self.heap, (*pickle.load(self.runs[number]), number))
        except EOFError:
            self.runs[number].close()

    def take(self, key: tuple) -> tuple:
        """The sum of everything sent to ``key``, which must not be below an earlier one."""
        sums = [0] * len(TOTALS)
        while self.heap and self.heap[0][0] == key:
            _, totals, number = heapq.heappop(self.heap)
            sums = [a + b for a, b in zip(sums, totals)]
            if number < 0:
                self.fresh -= 1
            else:
                self._read(number)
        return tuple(sums)


def _forward(most: int):
    """Adds up every subtree of nodes that come deepest level first, then by node: each sends its totals on to its parent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = TotalsQueue(most)
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            pair = lambda name: zip(*(columns[name].field(k).to_pylist() for k in (0, 1)))
            out = []
            given = zip(*(columns[name].to_pylist() for name in TOTALS))
            for depth, node, parent, top, own in zip(columns["depth"].to_pylist(), pair("node"), pair("parent"), columns["top"].to_pylist(), given):
                children, leaves, saved = (a + b for a, b in zip(own, queue.take((-depth, node))))
                leaves = leaves if children else 1
                out.append((children, leaves, saved))
                if not top:
                    queue.push((1 - depth, parent), (1, leaves, saved))
            for name, values in zip(TOTALS, zip(*out)):
                columns[name] = pa.array(values, pa.int64())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined texts of each node, whose blocks come one after the other."""
    schema = pa.schema([("node", pa.struct([("x", pa.int64()), ("y", pa.int64())])), ("ends_sha256", pa.string())])
    current, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if node == current:
                digest.update(b",")
            else:
                done.append({"node": current, "ends_sha256": digest.hexdigest()})
                current, digest = node, hashlib.sha256()
            digest.update(ids)
        yield pa.RecordBatch.from_pylist([x for x in done if x["node"]], schema=schema)
    if current:
        yield pa.RecordBatch.from_pylist([{"node": current, "ends_sha256": digest.hexdigest()}], schema=schema)


def _prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, size, last) for every beginning of every conversation, the empty one included.

    A node is named by 128 bits, combined from a hash of each turn at its place.
    """
    said = turns.select("conv_id", "turn", *(F.xxhash64(F.lit(k), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias(name) for k, name in enumerate("ab")), F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"), F.lit(1).alias("kind"))
    opening = ids.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), *(F.lit(0).cast("long").alias(name) for name in "ab"), F.lit(0).alias("size"), F.lit(0).alias("kind"))
    order = Window.partitionBy("conv_id").orderBy("kind", F.col("turn").asc_nulls_first(), "a", "b")
    ranked = said.union(opening).withColumn("depth", F.row_number().over(order) - 1).withColumn("last", F.lead("kind").over(order).isNull())
    mark = lambda name: F.when(F.col("depth") > 0, F.xxhash64("depth", "a", "b", F.lit(name))).otherwise(0)
    for name in "xy":
        ranked = ranked.withColumn(name, F.bit_xor(mark(name)).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    parent = F.struct(*(F.col(name).bitwiseXOR(mark(name)).alias(name) for name in "xy"))
    return ranked.select("conv_id", "depth", F.struct("x", "y").alias("node"), parent.alias("parent"), "size", "last")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, least_shard: int = 2_000, queue_entries: int = 1_000_000) -> DataFrame:
    """Every distinct beginning of the conversations, with what sharing it would save.

    ``turns`` needs an integer ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by ``turn`` (null
    first; equal ones in a fixed order), null roles and texts count as empty, and rows with a null conv_id are
    ignored. ``conversations(conv_id)`` names further ones that may have no turns. No conversation, no rows.

    Returns a row per node: conv_id (smallest member), depth (turns), parent_conv_id, n_convs (members), n_children,
    n_leaves (childless nodes in the subtree, which holds its top), saved_tokens (summed over the subtree: members but
    one, times the bytes of the node's last text) and ends_sha256 (of the comma-joined ids, in order, of the
    conversations that end there).

    Totals move from children to parents. Nodes with many members are few; each subtree below them has few members
    and belongs to one shard. A shard sorts its nodes deepest level first and passes totals on through a queue that
    spills; what the shards' tops send is summed by parent and goes through the nodes above in the same way.
    """
    turns = turns.where("conv_id IS NOT NULL").withColumn("conv_id", F.col("conv_id").cast("long"))
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    prefixes = _prefixes(turns, ids.distinct()).checkpoint()
    # a node above has more than `members` of these rows at its depth, so there are at most rows / members such nodes
    members = max(least_shard, math.isqrt(prefixes.count()))
    nodes = prefixes.groupBy("depth", "node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.any_value("parent").alias("parent"), F.any_value("size").alias("size")).checkpoint()
    above = nodes.where(F.col("n_convs") > members)
    known = small(above.select("node", F.lit(True).alias("above")))
    shards = prefixes.select("conv_id", "depth", "node").join(known, "node", "left").where("above IS NULL").groupBy("conv_id").agg(F.min(F.struct("depth", "node")).alias("shard"))

    zero = F.lit(0).cast("long")
    weighed = ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")
    fields = ["depth", "node", "parent", "conv_id", "n_convs"]
    columns = f"depth int, node {NODE}, parent {NODE}, conv_id long, n_convs long, top boolean, n_children long, n_leaves long, saved_tokens long"
    order = [F.col("depth").desc(), F.col("node")]
    lower = nodes.where(F.col("n_convs") <= members).join(shards, "conv_id")
    lower = lower.select(*fields, (F.col("depth") == F.col("shard.depth")).alias("top"), zero.alias("n_children"), zero.alias("n_leaves"), weighed, "shard")
    summed = lower.repartition("shard").drop("shard").sortWithinPartitions(*order).mapInArrow(_forward(queue_entries), columns).checkpoint()
    sent = summed.where("top AND depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("sent"))
    received = above.join(sent, "node", "left").select(
        *fields, (F.col("depth") == 0).alias("top"), F.coalesce("n_children", zero).alias("n_children"), F.coalesce("n_leaves", zero).alias("n_leaves"), (weighed + F.coalesce("sent", zero)).alias("saved_tokens")
    )
    upper = received.repartition(1).sortWithinPartitions(*order).mapInArrow(_forward(queue_entries), columns).checkpoint()

    # the parents of tops and of nodes above are among the few nodes above; other parents have few children
    owner = lambda frame: frame.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = summed.where("NOT top").join(owner(nodes), "parent").unionByName(summed.where("top").union(upper).join(small(owner(above)), "parent", "left"))
    blocks = prefixes.where("last").groupBy("node", F.shiftright("conv_id", 16).alias("block")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").cast("binary").alias("ids"))
    ends = blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(_digests, f"node {NODE}, ends_sha256 string")
    parent_id: Column = F.when(F.col("depth") > 0, F.col("parent_conv_id"))
    return named.join(ends, "node", "left").select("conv_id", F.col("depth").cast("long").alias("depth"), parent_id.alias("parent_conv_id"), "n_convs", *TOTALS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
