"""Token totals by source, language and tokenizer version, kept up to date by signed batches."""

from __future__ import annotations

import base64
import os
import time
import uuid
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.sources.publish import path_exists

#: The split pattern that belongs to the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]


@cache
def _encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def count_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """Adds ``tokens`` and ``tokenizer`` (the rank file's name) to doc_id, source and lang; null text has 0 tokens.

    The file is read where the job starts and travels with the tasks.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks).encode_ordinary
        for batch in batches:
            counts = [len(encode(text.as_py())) if text.is_valid else 0 for text in batch.column("text")]
            yield pa.record_batch([*(batch.column(k) for k in ("doc_id", "source", "lang")), pa.array(counts, pa.int64())], names=["doc_id", "source", "lang", "tokens"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"), "text")
    name = os.path.basename(rank_file).removesuffix(".tiktoken")
    return texts.mapInArrow(run, "doc_id long, source string, lang string, tokens long").withColumn("tokenizer", F.lit(name))


def signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that turn counted documents ``before`` into ``after``: a delete is -1 document, an insert +1, a revision both.

    Unchanged documents give no rows.
    """
    rows = [*KEYS, "doc_id", "tokens"]
    both = before.select(*rows, F.lit(-1).alias("sign")).union(after.select(*rows, F.lit(1)))
    return both.groupBy(rows).agg(F.sum("sign").alias("sign")).where("sign <> 0")


def commit_batch(changes: DataFrame, store: str, batch: str) -> None:
    """Adds one batch of ``changes`` (keys, tokens, sign) to the store; committing a batch again changes nothing, whatever it holds.

    Every attempt is one new file that appears whole and begins with a row without keys, so that a
    batch without changes counts as committed too. Nothing is overwritten, so a job that dies
    halfway can be rerun. If attempts run at the same time, readers use the one that began first.
    """
    spark = changes.sparkSession
    if path_exists(spark, os.path.join(store, "_SUCCESS")) and not spark.read.parquet(store).where(F.col("batch") == batch).isEmpty():
        return
    rollup = changes.groupBy(KEYS).agg(F.sum("sign").cast("long").alias("n_docs"), F.sum(F.col("sign") * F.col("tokens")).cast("long").alias("n_tokens"))
    begun = spark.range(1).select(*(F.lit(None).cast("string").alias(k) for k in KEYS), *(F.lit(0).cast("long").alias(n) for n in ("n_docs", "n_tokens")))
    attempt = f"{time.time_ns():020}-{uuid.uuid4().hex}"
    marked = rollup.union(begun).select("*", F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"))
    marked.coalesce(1).write.mode("append").parquet(store)


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """source, lang, tokenizer, n_docs, n_tokens over all committed batches; keys whose documents are all gone drop out."""
    deltas = spark.read.parquet(store)
    chosen = deltas.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    totals = deltas.join(chosen, ["batch", "attempt"]).groupBy(KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return totals.where("n_docs <> 0 OR n_tokens <> 0")
