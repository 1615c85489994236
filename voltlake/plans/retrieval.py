"""Maintenance-text search: corpus, TF-IDF index, batched retrieval and answers.

Terms are lower-cased runs of two or more letters, digits or underscores,
with stop words removed before bigrams are formed. Weights are raw term counts
times idf = ln((1 + N) / (1 + df)) + 1, normalised per document. Retrieval
joins query terms to postings on the term, so only documents that share a
term are scored; zero-score documents fill the list from the lowest ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.functions import bounded
from voltlake.operators.ranking import top_k_per_group

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
MAX_TOP_K = 10
SNIPPET_CHARS = 220
NO_RESULT_ANSWER = "No maintenance documents are available to answer this question."

CORPUS_COLUMNS = ["document_id", "station_id", "ticket_id", "content", "source_type", "title"]


def default_stop_words(spark: SparkSession) -> list[str]:
    """Spark's built-in English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")


def read_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, text) of every Markdown file in a folder, one whole file per row."""
    return (
        spark.read.option("wholetext", True).option("pathGlobFilter", "*.md").text(folder)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text"))
    )


def build_corpus(notes: DataFrame, tickets: DataFrame, procedures: DataFrame | None = None) -> DataFrame:
    """Notes, ticket summaries and procedure documents as one document table."""
    e = F.lit("")
    n = notes.dropDuplicates().select(
        F.col("note_id").alias("document_id"), "station_id", "ticket_id", F.col("note_text").alias("content"),
        F.lit("maintenance_note").alias("source_type"), F.lit("Maintenance Note").alias("title"),
    )
    t = tickets.select(
        F.col("ticket_id").alias("document_id"), "station_id", "ticket_id",
        F.when(F.col("summary").isNull(), e).otherwise(
            F.concat(F.col("summary"), F.lit(" Resolution: "), F.coalesce(F.col("resolution_code"), F.lit("unknown")))
        ).alias("content"),
        F.lit("maintenance_ticket").alias("source_type"), F.lit("Maintenance Ticket").alias("title"),
    )
    parts = n.unionByName(t)
    if procedures is not None:
        stem = F.regexp_replace(F.col("file_name"), r"\.[^.]*$", "")
        p = procedures.select(
            stem.alias("document_id"), e.alias("station_id"), e.alias("ticket_id"), F.col("text").alias("content"),
            F.lit("sop").alias("source_type"), F.initcap(F.regexp_replace(stem, "_", " ")).alias("title"),
        )
        parts = parts.unionByName(p)
    return parts.select(*[F.coalesce(F.col(c), e).alias(c) for c in CORPUS_COLUMNS])


def corpus_stats(corpus: DataFrame) -> DataFrame:
    """Document count per source type plus a total row with a null source type."""
    return corpus.rollup("source_type").agg(F.count(F.lit(1)).cast("long").alias("document_count"))


def tokens_of(text: Column, stop_words: list[str]) -> Column:
    """Lower-cased tokens of a text column with stop words removed."""
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    return F.filter(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0), lambda t: ~F.array_contains(stops, t))


def terms_from_tokens(toks: Column) -> Column:
    """Unigrams followed by bigrams of adjacent tokens (``toks`` must be a column reference)."""
    bigrams = F.when(
        F.size(toks) >= 2,
        F.transform(F.sequence(F.lit(2), F.size(toks)), lambda i: F.concat(F.element_at(toks, i - 1), F.lit(" "), F.element_at(toks, i))),
    ).otherwise(F.array().cast("array<string>"))
    return F.concat(toks, bigrams)


def term_counts(df: DataFrame, id_col: str, text_col: str, stop_words: list[str]) -> DataFrame:
    """(id, term, tf). Tokens are computed once per row in their own projection,
    so building bigrams from them never re-runs the tokenizer."""
    toks = df.select(F.col(id_col), tokens_of(F.coalesce(F.col(text_col), F.lit("")), stop_words).alias("_toks"))
    exploded = toks.select(F.col(id_col), F.explode(terms_from_tokens(F.col("_toks"))).alias("term"))
    return exploded.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def tfidf_index(corpus: DataFrame, stop_words: list[str]) -> tuple[DataFrame, DataFrame]:
    """(vocabulary(term, df, idf), postings(document_id, term, weight))."""
    n_docs = corpus.agg(F.count(F.lit(1)).alias("n"))
    tf = term_counts(corpus, "document_id", "content", stop_words)
    vocab = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).crossJoin(F.broadcast(n_docs)).select(
        "term", F.col("df").cast("long").alias("df"),
        (F.log((1 + F.col("n")) / (1 + F.col("df"))) + 1).alias("idf"),
    )
    # a few MB of compressed text hold millions of terms, so neither side may be broadcast on the size of its files
    raw = tf.join(vocab.select("term", "idf").hint("merge"), "term").withColumn("_w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy("document_id")))
    postings = raw.select("document_id", "term", (F.col("_w") / norm).alias("weight")).filter(F.col("weight") > 0)
    return vocab, postings


def query_vectors(queries: DataFrame, vocab: DataFrame, stop_words: list[str]) -> DataFrame:
    """(query_id, term, qweight): known query terms, tf x idf normalised per query."""
    tf = term_counts(queries, "query_id", "text", stop_words)
    raw = tf.join(vocab.select("term", "idf").hint("merge"), "term").withColumn("_w", F.col("tf") * F.col("idf"))  # all terms: never broadcast
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy("query_id")))
    return raw.select("query_id", "term", (F.col("_w") / norm).alias("qweight"))


def retrieve_documents(queries: DataFrame, corpus: DataFrame, vocab: DataFrame, postings: DataFrame, stop_words: list[str]) -> DataFrame:
    """Top documents per query by cosine similarity; zero-score documents fill the list."""
    q = queries.select(
        F.col("query_id").cast("long").alias("query_id"), "text",
        bounded(F.coalesce(F.col("top_k").cast("long"), F.lit(3)), 1, MAX_TOP_K).alias("_k"),
    )
    qv = query_vectors(q, vocab, stop_words)
    scored = qv.join(postings, "term").groupBy("query_id", "document_id").agg(F.sum(F.col("qweight") * F.col("weight")).alias("score"))
    lowest = corpus.select("document_id").orderBy("document_id").limit(MAX_TOP_K)
    fill = q.select("query_id").crossJoin(F.broadcast(lowest)).withColumn("score", F.lit(0.0))
    cand = scored.unionByName(fill).groupBy("query_id", "document_id").agg(F.max("score").alias("score"))
    cand = cand.withColumn("_s9", F.round("score", 9))
    ranked = top_k_per_group(cand, ["query_id"], [F.col("_s9").desc(), F.col("document_id").asc()], MAX_TOP_K)
    ranked = ranked.join(q.select("query_id", "_k"), "query_id").filter(F.col("rank") <= F.col("_k"))
    meta = corpus.select("document_id", "title", "source_type", "content").hint("merge")  # all texts: never broadcast
    return ranked.join(meta, "document_id").select(
        "query_id", "rank", "document_id", "title", "source_type", F.round("score", 4).alias("score"), "content"
    )


def _hits_per_query(queries: DataFrame, hits: DataFrame, item: Column) -> DataFrame:
    per = hits.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct(F.col("rank"), item.alias("v"), F.col("document_id")))).alias("_h"))
    return queries.select(F.col("query_id").cast("long").alias("query_id"), F.col("text").alias("query")).join(per, "query_id", "left")


def extractive_answers(queries: DataFrame, hits: DataFrame) -> DataFrame:
    """Per query: snippets of each hit in rank order and their document ids."""
    snippet = F.concat(F.col("title"), F.lit(": "), F.substring(F.col("content"), 1, SNIPPET_CHARS))
    j = _hits_per_query(queries, hits, snippet)
    snippets = F.coalesce(F.array_join(F.transform("_h", lambda h: h["v"]), " | "), F.lit(""))
    has = F.coalesce(F.size("_h"), F.lit(0)) > 0
    answer = F.when(has, F.concat(F.lit('For "'), F.col("query"), F.lit('", the closest maintenance records say: '), snippets)).otherwise(F.lit(NO_RESULT_ANSWER))
    return j.select(
        "query_id", "query", answer.alias("answer"), F.when(has, snippets).otherwise(F.lit("")).alias("snippets"),
        F.coalesce(F.transform("_h", lambda h: h["document_id"]), F.array().cast("array<string>")).alias("sources"),
    )


def grounding_context(queries: DataFrame, hits: DataFrame) -> DataFrame:
    """Per query: the question, then each hit's title, source type and full text."""
    block = F.concat(F.col("title"), F.lit(" ["), F.col("source_type"), F.lit("]\n"), F.col("content"))
    j = _hits_per_query(queries, hits, block)
    blocks = F.transform(F.coalesce(F.col("_h"), F.array()), lambda h: h["v"])
    return j.select("query_id", F.array_join(F.concat(F.array(F.col("query")), blocks), "\n\n").alias("context"))


def save_index(corpus: DataFrame, vocab: DataFrame, postings: DataFrame, path: str) -> str:
    corpus.write.mode("overwrite").parquet(os.path.join(path, "documents"))
    vocab.write.mode("overwrite").parquet(os.path.join(path, "vocabulary"))
    postings.write.mode("overwrite").parquet(os.path.join(path, "postings"))
    return path


def load_or_build_index(spark: SparkSession, path: str, corpus_fn, stop_words: list[str]):
    """Reads a published index, building and publishing it on first use."""
    done = os.path.join(path, "postings", "_SUCCESS")
    if not _exists(spark, done):
        corpus = corpus_fn()
        vocab, postings = tfidf_index(corpus, stop_words)
        save_index(corpus, vocab, postings, path)
    r = spark.read
    return r.parquet(os.path.join(path, "documents")), r.parquet(os.path.join(path, "vocabulary")), r.parquet(os.path.join(path, "postings"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))
