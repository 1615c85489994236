"""Benchmark passages in training text, found in sorted suffix arrays of each block of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.text_arrays import LETTER_WORDS, chain_hash, text_chunks, word_hashes, word_spans

_LOW, _HIGH = b"\x00", b"\xff"
#: What a search adds to a document: counts, items, and the stretches of words inside passages.
FOUND = {"n_words": "long", "n_hit": "long", "longest_run": "long", "items": "array<long>", "starts": "array<long>", "stops": "array<long>"}


def _items(texts: pa.Array) -> list[np.ndarray]:
    """Word hashes of every text."""
    out = []
    for first, end, data, offsets in text_chunks(texts):
        starts, ends, rows = word_spans(data, offsets, LETTER_WORDS)
        hashes = word_hashes(data, starts, ends)
        bounds = np.searchsorted(rows, np.arange(end - first + 1))
        out += [hashes[bounds[k] : bounds[k + 1]] for k in range(end - first)]
    return out


def _prefixes(items: list[np.ndarray], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Test suffixes cut to ``window`` words: lowest and highest byte string with that prefix, item number, length."""
    low, high, owner, length = [], [], [], []
    for k, words in enumerate(items):
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            text = words[at : at + size].astype(">u8").tobytes()
            low.append(text.ljust(8 * window, _LOW))
            high.append(text.ljust(8 * window, _HIGH))
            owner.append(k)
            length.append(size)
    kind = f"S{8 * window}"
    return np.array(low, dtype=kind), np.array(high, dtype=kind), np.array(owner, dtype=np.int64), np.array(length, dtype=np.int64)


def _search(items: list[np.ndarray], item_ids: list, window: int):
    low, high, owner, length = _prefixes(items, window)
    # only suffixes that begin like a test suffix can match: on two words, or one for a one-word item
    opening = {k: np.unique(np.concatenate([np.zeros(0, np.uint64), *[chain_hash(x, np.arange(len(x) - k + 1), k) for x in items if (len(x) >= 2) == (k == 2) and len(x)]])) for k in (1, 2)}
    ids = np.array(item_ids, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_hit, longest = (np.zeros(len(batch), dtype=np.int64) for _ in range(3))
            found, run_starts, run_stops = ([np.zeros(0, np.int64)] * len(batch) for _ in range(3))
            for first, end, data, offsets in text_chunks(batch.column("text")):
                starts, ends, rows = word_spans(data, offsets, LETTER_WORDS)
                hashes = word_hashes(data, starts, ends)
                n = len(hashes)
                n_words[first:end] = np.bincount(rows, minlength=end - first)
                if not n or not len(low):
                    continue
                able = np.isin(chain_hash(hashes, np.arange(n), 1), opening[1]) if len(opening[1]) else np.zeros(n, dtype=bool)
                able[:-1] |= np.isin(chain_hash(hashes, np.arange(n - 1), 2), opening[2])
                at = np.flatnonzero(able)
                # suffix array of the block: suffixes in word order, cut at the window and at the document's end
                cells = at[:, None] + np.arange(window)
                inside = cells < np.searchsorted(rows, rows[at], side="right")[:, None]
                suffixes = np.where(inside, hashes[np.minimum(cells, n - 1)], np.uint64(0)).astype(">u8").view(f"S{8 * window}").ravel()
                order = np.argsort(suffixes, kind="stable")
                sorted_suffixes = suffixes[order]
                lo = np.searchsorted(sorted_suffixes, low, side="left")
                hi = np.searchsorted(sorted_suffixes, high, side="right")
                which = np.repeat(np.arange(len(low)), hi - lo)
                if not len(which):
                    continue
                place = at[order[np.arange(len(which)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + np.repeat(lo, hi - lo)]]
                cover = np.zeros(n + 1, dtype=np.int64)
                np.add.at(cover, place, 1)
                np.add.at(cover, place + length[which], -1)
                hit = np.cumsum(cover[:n]) > 0
                n_hit[first:end] = np.bincount(rows, weights=hit, minlength=end - first)
                runs = np.flatnonzero(hit & ~np.r_[False, hit[:-1] & (rows[1:] == rows[:-1])])
                stops = np.flatnonzero(hit & ~np.r_[hit[1:] & (rows[1:] == rows[:-1]), False]) + 1
                np.maximum.at(longest, first + rows[runs], stops - runs)
                pairs = np.unique(np.stack([rows[place], ids[owner[which]]]), axis=1)
                for row in np.unique(pairs[0]):
                    found[first + row] = pairs[1, pairs[0] == row]
                    own, begin = rows[runs] == row, np.searchsorted(rows, row)
                    run_starts[first + row], run_stops[first + row] = runs[own] - begin, stops[own] - begin
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (found, run_starts, run_stops)]
            keys = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keys), pa.array(n_words), pa.array(n_hit), pa.array(longest), *lists], names=[*keys, *FOUND])

    return run


def _merged(hits: DataFrame) -> DataFrame:
    """(row, n_hit, longest_run, items) from what each block of items found in a row; a word counts once."""
    spans = F.array_sort(F.flatten(F.collect_list(F.arrays_zip("starts", "stops"))))
    items = F.array_sort(F.array_distinct(F.flatten(F.collect_list("items"))))
    zero = F.lit(0).cast("long")

    def add(state: Column, span: Column) -> Column:
        start = F.when(span["starts"] <= state["stop"], state["start"]).otherwise(span["starts"])
        stop = F.greatest(state["stop"], span["stops"])
        fresh = F.greatest(zero, span["stops"] - F.greatest(state["stop"], span["starts"]))
        return F.struct(start.alias("start"), stop.alias("stop"), (state["n_hit"] + fresh).alias("n_hit"), F.greatest(state["longest_run"], stop - start).alias("longest_run"))

    begin = F.struct(*[zero.alias(name) for name in ("start", "stop", "n_hit", "longest_run")])
    grouped = hits.groupBy("row").agg(spans.alias("spans"), items.alias("items"))
    return grouped.select("row", F.aggregate("spans", begin, add).alias("sum"), "items").select("row", "sum.n_hit", "sum.longest_run", "items")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_items: int = 20_000) -> DataFrame:
    """Verbatim benchmark passages in every document.

    ``docs`` needs an integer ``doc_id`` and ``text``, ``benchmark`` an integer
    ``item_id`` and ``text``. Words are ASCII letters and digits and non-ASCII
    characters, A-Z lower-cased. A passage is ``window`` consecutive words of an
    item, or all words of a shorter item. Returns doc_id, n_words, n_hit (words
    inside any passage), longest_run (longest stretch of such words) and items
    (sorted item_ids that occur). Null texts have no words; a null item_id is
    ignored; repeated items count once.

    Each block of training text becomes a suffix array in its task, and every
    test suffix is looked up in it by binary search; training text is never
    shuffled. Up to ``max_items`` items go to every task at once. A larger test set is
    searched in blocks of about that many, each in a pass of its own over the
    training text, and what they find in a document is merged.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tests = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    found = ", ".join(f"{name} {kind}" for name, kind in FOUND.items())

    def search(part: DataFrame, frame: DataFrame, keys: str) -> DataFrame:
        rows = part.orderBy("item_id", "text").toArrow()
        return frame.mapInArrow(_search(_items(rows["text"]), rows["item_id"].to_pylist(), window), f"{keys}, {found}")

    blocks = -(-tests.count() // max_items)
    if blocks <= 1:
        return search(tests, texts, "doc_id long").drop("starts", "stops")
    # rows get a key, as ids may repeat or be null; the checkpoint keeps it the same in every pass
    keyed = texts.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    passes = [search(tests.where(block == 0), keyed, "doc_id long, row long").checkpoint()]
    for k in range(1, blocks):
        passes.append(search(tests.where(block == k), keyed, "doc_id long, row long").where("n_hit > 0").checkpoint())
    hits = passes[0].where("n_hit > 0")
    for more in passes[1:]:
        hits = hits.union(more)
    none = F.lit(0).cast("long")
    return (
        passes[0].select("doc_id", "row", "n_words")
        .join(_merged(hits.select("row", "starts", "stops", "items")), "row", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", none).alias("n_hit"), F.coalesce("longest_run", none).alias("longest_run"), F.coalesce("items", F.array().cast("array<long>")).alias("items"))
    )
