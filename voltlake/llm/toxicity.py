"""Severity grades of toxic text by ordinal regression on the words it holds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.linking import small
from voltlake.llm.text_arrays import LETTER_WORDS, text_chunks, word_hashes, word_spans


@dataclass
class SeverityModel:
    """One weight per known word and ordered thresholds between grades: P(grade <= k) = sigmoid(threshold k - weight sum)."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, sums: np.ndarray) -> np.ndarray:
        return (1 / (1 + np.exp(np.clip(self.thresholds[None, :] - sums[:, None], -50, 50)))).sum(axis=1)


def word_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, row, word hash) for every distinct word of each text."""
    for first, end, data, offsets in text_chunks(texts):
        starts, ends, rows = word_spans(data, offsets, LETTER_WORDS)
        hashes = word_hashes(data, starts, ends)
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        new = np.r_[True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])] if len(rows) else np.zeros(0, dtype=bool)
        yield first, end, rows[new], hashes[new].view(np.int64)


def fit(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, width: int, steps: int = 400, penalty: float = 2e-4) -> tuple[np.ndarray, np.ndarray]:
    """Word weights and thresholds of the cumulative-link model, by gradient steps on its likelihood.

    ``rows`` and ``columns`` say which document holds which word. Gaps between
    thresholds are exponentials, so they stay in order.
    """
    n, top = len(grades), int(grades.max())
    shares = np.clip([(grades <= k).mean() for k in range(top)], 1e-3, 1 - 1e-3)
    start = np.log(shares / (1 - shares))
    x = np.r_[np.zeros(width), start[0], np.log(np.maximum(np.diff(start), 1e-2))]
    m, v = np.zeros_like(x), np.zeros_like(x)
    for t in range(1, steps + 1):
        gaps = np.exp(np.clip(x[width + 1 :], -20, 20))
        bounds = np.r_[-np.inf, x[width] + np.r_[0.0, np.cumsum(gaps)], np.inf]
        sums = np.bincount(rows, weights=x[columns], minlength=n)
        with np.errstate(over="ignore"):
            low, high = (1 / (1 + np.exp(sums - bounds[grades + k])) for k in (0, 1))
        mass = np.maximum(high - low, 1e-12)
        slope_low, slope_high = low * (1 - low) / mass, high * (1 - high) / mass
        by_bound = np.bincount(grades + 1, weights=slope_high, minlength=top + 2) - np.bincount(grades, weights=slope_low, minlength=top + 2)
        inner = by_bound[1 : top + 1]
        from_here = np.cumsum(inner[::-1])[::-1]
        g = np.r_[np.bincount(columns, weights=(slope_low - slope_high)[rows], minlength=width), from_here[0], from_here[1:] * gaps] / n
        g[:width] -= penalty * x[:width]
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x += 0.05 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-10)
    return x[:width], x[width] + np.r_[0.0, np.cumsum(np.exp(x[width + 1 :]))]


def train_severity(docs: DataFrame, labels: DataFrame, grade: str, sample: int = 40_000, vocabulary: int = 2_000, least_docs: int = 4) -> SeverityModel | None:
    """Fits on at most ``sample`` graded documents, chosen by a hash of their id.

    ``labels`` needs ``doc_id`` and whole grades from 0 in the ``grade`` column. The features are the
    ``vocabulary`` words of at least ``least_docs`` sampled documents whose mean grade is
    furthest above what chance explains. None if there is only one grade.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & (F.col(grade) >= 0)).select(F.col("doc_id").alias("id"), F.col(grade).cast("int").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample).checkpoint()
    texts = docs.join(small(chosen), F.col("doc_id") == F.col("id")).select("id", "grade", "text")
    overall = chosen.agg(F.avg("grade"), F.var_pop("grade"), F.max("grade")).first()
    if not overall[1]:
        return None

    def distinct_words(known: np.ndarray | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, _, rows, hashes in word_sets(batch.column("text")):
                    if known is not None:
                        spot = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                        rows, hashes = rows[known[spot] == hashes], hashes[known[spot] == hashes]
                    at = pa.array(first + rows)
                    yield pa.record_batch([batch.column("id").take(at), batch.column("grade").take(at), pa.array(hashes)], names=["id", "grade", "word"])

        return run

    schema = "id long, grade int, word long"
    counts = texts.mapInArrow(distinct_words(None), schema).groupBy("word").agg(F.count("*").alias("n"), F.sum("grade").alias("s")).where(F.col("n") >= least_docs)
    strength = (F.col("s") - F.col("n") * overall[0]) / F.sqrt(F.col("n") * F.lit(overall[1]))
    best = counts.withColumn("strength", strength).where("strength > 3").orderBy(F.desc("strength"), "word").limit(vocabulary)
    known = np.sort(best.select("word").toArrow()["word"].to_numpy())
    if not len(known):
        return None
    found = texts.mapInArrow(distinct_words(known), schema).toArrow()
    all_grades = chosen.join(texts.select("id").distinct(), "id").toArrow()
    ids, at = np.unique(all_grades["id"].to_numpy(), return_index=True)
    grades = all_grades["grade"].to_numpy()[at]
    weights, thresholds = fit(np.searchsorted(ids, found["id"].to_numpy()), np.searchsorted(known, found["word"].to_numpy()), grades, len(known))
    return SeverityModel(known, weights, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel | None) -> DataFrame:
    """doc_id, severity (expected grade) and n_known (distinct weighted words) for every document.

    Words are letters and digits, A-Z lower-cased. Null and empty texts have the severity of a text without known words;
    without a model it is 0. Each row is scored by its own text, whatever its id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, counts = np.zeros(len(batch)), np.zeros(len(batch), dtype=np.int64)
            for first, end, rows, hashes in word_sets(batch.column("text")) if model else ():
                spot = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
                hit = model.words[spot] == hashes
                sums[first:end] = np.bincount(rows[hit], weights=model.weights[spot[hit]], minlength=end - first)
                counts[first:end] = np.bincount(rows[hit], minlength=end - first)
            severity = model.expected(sums) if model else np.zeros(len(batch))
            yield pa.record_batch([batch.column("doc_id"), pa.array(severity), pa.array(counts)], names=["doc_id", "severity", "n_known"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, severity double, n_known long")
