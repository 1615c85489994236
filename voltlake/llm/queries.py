"""The corpus operators applied to the tables of a folder, one function per published result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.contamination import benchmark_matches
from voltlake.llm.licenses import scan_licenses
from voltlake.llm.line_dedup import dedupe_lines
from voltlake.llm.line_quality import score_quality, train_line_model
from voltlake.llm.near_duplicates import near_duplicates
from voltlake.llm.repeated_text import remove_repeated_text
from voltlake.llm.secrets import BASE, scan_secrets
from voltlake.llm.source_mix import mix_sources
from voltlake.llm.token_counts import commit_batch, count_tokens, signed_changes, token_totals
from voltlake.llm.toxicity import score_severity, train_severity
from voltlake.llm.vector_search import nearest_vectors
from voltlake.session import scratch_path, shared_dir

#: Sources take these weights in turn.
MIX_WEIGHTS = [3, 1, 2]
#: Key phrases of licence notices that are counted on their own.
COUNTED_NOTICES = ["cc by", "general public license", "all rights reserved"]


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the folder; makes sure that reliable checkpoints have a shared place."""
    shared_dir(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def fuzzy_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents without lines that another document, or an earlier line, already has."""
    return dedupe_lines(read(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = read(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without the 50-byte strings of earlier documents, as sizes and a digest."""
    cut = remove_repeated_text(read(spark, root, "documents"))
    return cut.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates(read(spark, root, "documents"), words=3, percent=85)


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of each document by kind, with their places; the source owns a document, each document is a repository."""
    found = scan_secrets(read(spark, root, "documents"), owner="source", repo="doc_id")
    base = F.filter("findings", lambda x: x["kind"].isin(BASE))
    placed = lambda items: F.array_join(F.transform(items, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    live = F.size(F.filter("findings", lambda x: x["live"])).cast("long")
    return found.select("doc_id", *map(count, BASE), F.sha2(placed(base), 256).alias("base_sha256"), placed(F.col("findings")).alias("spans"), live.alias("n_live"))


def line_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out of training."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_quality(docs, train_line_model(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "good_share", "n_lines")


def token_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and documents by source, language and tokenizer, committed as the first batch of a new store."""
    counted = count_tokens(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    store = scratch_path(spark, "token-totals")
    commit_batch(signed_changes(counted.limit(0), counted), store, "documents")
    return token_totals(spark, store)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    found = benchmark_matches(read(spark, root, "documents"), read(spark, root, "benchmark"))
    named = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(named, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest_run")


def toxicity_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected toxic severity of every document, learned from the labelled ones."""
    docs = read(spark, root, "documents")
    return score_severity(docs, train_severity(docs, read(spark, root, "labels"), "toxic")).withColumn("toxic", F.col("severity") >= 0.5)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mix_sources(read(spark, root, "documents"), MIX_WEIGHTS)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document: places of the three most frequent ones, and the labels of all."""
    found = scan_licenses(read(spark, root, "documents"))
    counted = F.filter("places", lambda x: x["key"].isin(COUNTED_NOTICES))
    words = F.transform(counted, lambda x: x["word"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    score = F.coalesce(F.array_max(F.transform("places", lambda x: x["share"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size(counted).cast("long").alias("n_base"), F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"), labels(counted).alias("base_labels"), labels(F.col("places")).alias("labels"), score.alias("score")
    )
