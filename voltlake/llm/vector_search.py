"""Nearest vectors by cosine: learned binary codes, each substring indexed, exact scores for what the index finds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 16
_BIT_COUNTS = np.array([bin(x).count("1") for x in range(1 << BITS)], dtype=np.uint8)
_MASKS = [np.flatnonzero(_BIT_COUNTS <= radius).astype(np.int64) for radius in range(BITS + 1)]


def learn_rotations(sample: np.ndarray, codes: int, steps: int = 20, seed: int = 7) -> np.ndarray:
    """``codes`` rotations whose signs lose least of the sample's directions, side by side.

    Each alternates between the nearest signs and the best rotation towards them,
    from its own random start.
    """
    rng = np.random.default_rng(seed)
    width = sample.shape[1]
    out = []
    for _ in range(codes):
        rotation = np.linalg.qr(rng.standard_normal((width, width)))[0]
        for _ in range(steps):
            signs = np.where(sample @ rotation >= 0, 1.0, -1.0)
            u, _, v = np.linalg.svd(sample.T @ signs)
            rotation = u @ v
        out.append(rotation)
    return np.concatenate(out, axis=1)


def substrings(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """The codes of unit vectors as 16-bit substrings; bits that don't fill the last one are left out."""
    signs = (vectors @ rotations >= 0)[:, : rotations.shape[1] // BITS * BITS]
    return np.packbits(signs, axis=1).view(">u2").astype(np.int64)


def probe(query: np.ndarray, orders: list[np.ndarray], bounds: list[np.ndarray], radius: int) -> np.ndarray:
    """Rows with a substring within ``radius`` bits of the query's: all whose codes differ in less than tables * (radius + 1) bits."""
    found = []
    for own, order, bound in zip(query, orders, bounds):
        buckets = own ^ _MASKS[radius]
        lo, size = bound[buckets], bound[buckets + 1] - bound[buckets]
        lo, size = lo[size > 0], size[size > 0]
        found.append(order[np.repeat(lo - np.cumsum(size) + size, size) + np.arange(size.sum())])
    return np.unique(np.concatenate(found))


def _block_search(rotations: np.ndarray, k: int, radius: int):
    def matrix(table: pa.Table) -> np.ndarray:
        values = table["embedding"].combine_chunks()
        return np.asarray(values.flatten() if not isinstance(values, pa.ChunkedArray) else pa.concat_arrays(values.chunks).flatten(), dtype=np.float64).reshape(len(table), -1)

    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(rows) and len(queries):
            ids, vectors = rows["vec_id"].to_numpy(), matrix(rows)
            asked, wanted = queries["vec_id"].to_numpy(), matrix(queries)
            lengths = np.sqrt((vectors * vectors).sum(axis=1))
            codes = substrings(vectors / lengths[:, None], rotations)
            orders = [np.argsort(codes[:, t], kind="stable") for t in range(codes.shape[1])]
            bounds = [np.searchsorted(codes[order, t], np.arange((1 << BITS) + 1)) for t, order in enumerate(orders)]
            norms = np.sqrt((wanted * wanted).sum(axis=1))
            for query, vector, norm, code in zip(asked, wanted, norms, substrings(wanted / norms[:, None], rotations)):
                reach = radius
                found = probe(code, orders, bounds, reach)
                while len(found) < min(len(ids), k + 1) and reach < BITS:
                    reach += 1
                    found = probe(code, orders, bounds, reach)
                found = found[ids[found] != query]
                scores = np.clip((vectors[found] * vector).sum(axis=1) / (lengths[found] * norm), -1.0, 1.0)
                best = np.lexsort((ids[found], -scores))[:k]
                out["query_id"] += [query] * len(best)
                out["vec_id"] += ids[found][best].tolist()
                out["score"] += scores[best].tolist()
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()), "score": pa.array(out["score"], pa.float64())})

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, codes: int = 8, radius: int = 3, sample: int = 4096, block: int = 16_384) -> DataFrame:
    """The ``k`` nearest found by cosine for every query, among all ``vectors`` but its own id.

    Both tables need an integer ``vec_id`` and ``embedding``, an array of numbers.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.
    Null or zero vectors, and those with null or non-finite components or another
    length than most, take no part; rows that repeat a vec_id count once per row.

    The codes are ``codes`` learned rotations of each vector, fitted on ``sample``
    rows and cut into 16-bit substrings. Every block of rows indexes each substring;
    a query looks up all values within ``radius`` bits, which finds every code
    within tables * (radius + 1) - 1 bits, and exact scores rank what it finds. A
    query that finds fewer than ``k`` rows of a block looks further. Rows and queries
    meet in a grid of blocks, so no task holds more than one block of either.
    """

    def usable(table: DataFrame) -> DataFrame:
        typed = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
        return typed.where(F.col("vec_id").isNotNull() & sound)

    rows, asked = usable(vectors), usable(queries)
    sizes = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).first()
    width, total = (sizes["width"], sizes["count"]) if sizes else (1, 0)
    rows, asked = (x.where(F.size("embedding") == width) for x in (rows, asked))
    some = np.array([r[0] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").collect()], dtype=np.float64).reshape(-1, width)
    rotations = learn_rotations(some / np.sqrt((some * some).sum(axis=1))[:, None], max(codes, -(-BITS // width))) if len(some) else np.eye(BITS)

    across, down = 1 + total // block, 1 + asked.count() // block
    left = rows.withColumn("r", F.pmod(F.xxhash64("vec_id"), F.lit(across)).cast("int")).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
    right = asked.withColumn("q", F.pmod(F.xxhash64("vec_id"), F.lit(down)).cast("int")).withColumn("r", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))
    found = left.groupBy("r", "q").cogroup(right.groupBy("r", "q")).applyInArrow(_block_search(rotations, k, radius), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
