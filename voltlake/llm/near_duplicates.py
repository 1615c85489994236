"""Near-duplicate documents: MinHash keys made of pairs of small hash collections, links confirmed on full sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.linking import link_buckets, small
from voltlake.llm.text_arrays import SPACED_WORDS, chain_hash, mix64, text_chunks, word_hashes, word_spans


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes); a text with fewer words has one shingle, one without words none."""
    for first, end, data, offsets in text_chunks(texts):
        starts, ends, rows = word_spans(data, offsets, SPACED_WORDS)
        hashes = word_hashes(data, starts, ends)
        bounds = np.searchsorted(rows, np.arange(end - first + 1))
        chains = chain_hash(hashes, np.arange(max(0, len(hashes) - words + 1)), words)
        for row in range(end - first):
            lo, hi = bounds[row], bounds[row + 1]
            n = hi - lo
            if n >= words:
                yield first + row, np.unique(chains[lo : hi - words + 1])
            else:
                yield first + row, chain_hash(hashes, np.array([lo]), n) if n else np.zeros(0, dtype=np.uint64)


#: Shingles in a block of documents whose sets one task compares with another block's (8 bytes each).
BLOCK = 1_000_000
#: Minhashes that a sketch keeps one bit of, and the 64-bit numbers that hold them.
SKETCHED, LONGS = 512, 8


def _signatures(words: int, parts: int):
    """Per document: set size, a 128-bit identity of the set, a sketch, and two collections of ``parts`` hashed MinHash pairs."""
    seeds = (mix64(np.arange(1, SKETCHED + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    salt = mix64(np.array([SKETCHED], dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.zeros(len(batch), dtype=np.int64)
            identity = np.zeros((2, len(batch)), dtype=np.uint64)
            lows = np.full((len(batch), SKETCHED), 0xFFFFFFFF, dtype=np.uint32)
            for row, shingles in shingle_sets(batch.column("text"), words):
                sizes[row] = len(shingles)
                if len(shingles):
                    identity[0, row] = mix64(shingles).sum()
                    identity[1, row] = mix64(shingles ^ salt).sum()
                    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
                    for k in range(0, len(short), 512):
                        np.minimum(lows[row], (short[k : k + 512] * seeds).min(axis=0), out=lows[row])
            bits = (lows * np.uint32(0x9E3779B1)) >> np.uint32(31)
            sketch = np.packbits(bits.astype(bool), axis=1).view(np.int64)
            banded = lows[:, : 4 * parts].astype(np.uint64)
            pairs = mix64((banded[:, 0::2] << np.uint64(32)) | banded[:, 1::2]).view(np.int64)
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * parts)
            left, right = (pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(x).ravel())) for x in (pairs[:, :parts], pairs[:, parts:]))
            packed = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(sketch[:, k])) for k in range(LONGS)], names=[f"w{k}" for k in range(LONGS)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.array(identity[0].view(np.int64)), pa.array(identity[1].view(np.int64)), packed, left, right],
                names=["id", "n_shingles", "set_a", "set_b", "sketch", "left", "right"],
            )

    return run


def _alike(percent: int):
    """The pairs of two blocks of documents whose sets are alike enough."""

    def run(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        found: dict[int, list[np.ndarray]] = {}
        for k, x in zip(sets["id"].to_pylist(), (x for chunk in sets["shingles"].chunks for x in chunk)):
            found.setdefault(k, []).append(x.values.to_numpy())  # rows that repeat an id have a set each

        def linked(s: np.ndarray, t: np.ndarray) -> bool:
            both = len(np.intersect1d(s, t, assume_unique=True))
            return 100 * both >= percent * (len(s) + len(t) - both)

        ends = zip(pairs["a"].to_pylist(), pairs["b"].to_pylist())
        keep = [any(linked(s, t) for s in found[a] for t in found[b]) for a, b in ends]
        return pairs.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            for row, shingles in shingle_sets(batch.column("text"), words):
                yield pa.RecordBatch.from_arrays([ids.slice(row, 1), pa.array([shingles.view(np.int64)], pa.list_(pa.int64()))], names=["id", "shingles"])

    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, parts: int = 8) -> DataFrame:
    """Groups documents whose word-shingle sets have a Jaccard similarity of at least ``percent``.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored.
    Returns doc_id, n_shingles, component_id (smallest doc_id in the group) and
    kept (whether the document is that one). Words are runs of non-blank
    characters, A-Z lower-cased. Null, empty and blank texts have no shingles and
    stand alone; rows that repeat a doc_id share its group; a null doc_id joins the group of an equal text.

    Two collections of ``parts`` small bands (two minhashes each) are paired into
    parts^2 table keys, so 4 * parts minhashes do the work of 4 * parts^2. A pair at
    similarity s is missed with probability below 2 * (1 - s^2)^parts. Documents
    with equal sets are one candidate. Candidates whose sketches of minhashes are far
    apart are passed over (below 1 in 10,000 of true links); others are confirmed on whole sets.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    fields = ", ".join(f"w{k}: long" for k in range(LONGS))
    signed = texts.mapInArrow(_signatures(words, parts), f"id long, n_shingles long, set_a long, set_b long, sketch struct<{fields}>, left array<long>, right array<long>").checkpoint()
    classes = (
        signed.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("set_a", "set_b")
        .agg(F.min("id").alias("node"), F.any_value("n_shingles").alias("size"), F.any_value("sketch").alias("sketch"), F.any_value("left").alias("left"), F.any_value("right").alias("right"))
        .checkpoint()
    )
    keyed = (
        classes.select("node", "right", F.posexplode("left").alias("i", "x"))
        .select("node", "i", "x", F.posexplode("right").alias("j", "y"))
        .select(F.xxhash64("i", "x", "j", "y").alias("key"), "node")
    )

    def confirm(pairs: DataFrame) -> DataFrame:
        """Compares whole sets, block of documents by block; a set travels once to each block that it has a partner in."""
        ids = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().checkpoint()
        blocks = 1 + (classes.join(ids, "node").agg(F.sum("size")).first()[0] or 0) // BLOCK
        dealt = pairs.select("a", "b", *(F.pmod(F.xxhash64(x), F.lit(blocks)).alias(f"block_{x}") for x in ("a", "b")))
        met = ["block_a", "block_b"]
        sets = texts.join(small(ids.toDF("id")), "id", "left_semi").mapInArrow(_sets(words), "id long, shingles array<long>")
        needed = dealt.select(*met, F.col("a").alias("id")).union(dealt.select(*met, "b")).distinct().join(sets, "id").toDF("id", "x", "y", "shingles")
        return dealt.groupBy(met).cogroup(needed.groupBy("x", "y")).applyInArrow(_alike(percent), "a long, b long")

    def near(x: Column, y: Column) -> Column:
        """Whether at most ``most`` bits of two sketches differ."""
        return sum(F.bit_count(x[f"w{k}"].bitwiseXOR(y[f"w{k}"])) for k in range(LONGS)) <= most

    def meeting(x: Column, y: Column) -> Column:
        """The key of the first pair that two documents share in either collection."""
        first = lambda side: F.array_position(F.zip_with(x[side], y[side], lambda p, q: p == q), True).cast("int") - 1
        i, j = first("left"), first("right")
        return F.xxhash64(i, F.get(x["left"], i), j, F.get(x["right"], j))

    # a pair at the least similarity differs in so many bits on average, and rarely in four deviations more
    rate = (1 - percent / 100) / 2
    most = math.ceil(SKETCHED * rate + 4 * math.sqrt(SKETCHED * rate * (1 - rate)))
    sketches = classes.select("node", "sketch", F.struct("left", "right").alias("bands"))
    groups = link_buckets(keyed, sketches, near, meeting, confirm)
    named = classes.join(groups, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    return (
        signed.select("id", "n_shingles", "set_a", "set_b")
        .join(named, ["set_a", "set_b"], "left")
        .select(F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
