"""Document quality from its lines: a linear-chain conditional random field marks each line good or bad."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.linking import small
from voltlake.llm.text_arrays import text_chunks

_NEWLINE, _BLANKS = 10, [32, 9, 11, 12, 13]
_CLASSES = [range(97, 123), range(65, 91), range(48, 58), _BLANKS, range(128, 256), b".,;:'?-", b"!\"", b"|#$%&*+/<=>@[\\]^_`{}~()"]
_KIND = np.zeros(256, dtype=np.int64)
for _k, _bytes in enumerate(_CLASSES):
    _KIND[list(_bytes)] = _k


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, bytes, row) of every line; each line also has the features of its neighbours in the document."""
    ends = np.flatnonzero(data == _NEWLINE)
    starts = np.unique(np.r_[offsets[:-1][np.diff(offsets) > 0], ends + 1])
    starts = starts[starts < len(data)]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    sizes = np.diff(np.r_[starts, len(data)])
    line = np.repeat(np.arange(len(starts)), sizes)
    counts = np.bincount(line * len(_CLASSES) + _KIND[data], minlength=len(starts) * len(_CLASSES)).reshape(-1, len(_CLASSES))
    shares = counts / np.maximum(sizes, 1)[:, None]
    sums = np.bincount(line, weights=data, minlength=len(starts))
    # a repeat of the line before, told by its length and sum of bytes
    same = np.r_[False, (sizes[1:] == sizes[:-1]) & (sums[1:] == sums[:-1]) & (rows[1:] == rows[:-1])] if len(starts) else np.zeros(0, dtype=bool)
    words = counts[:, 3] + 1
    own = np.column_stack([shares, np.sqrt(shares[:, 1:3]), np.sqrt(shares[:, 6:8]), np.log1p(sizes) / 10, np.log1p(sizes / words) / 5, same, shares[:, 7] * words / np.maximum(sizes, 1) * 5])
    inner = (rows[1:] == rows[:-1])[:, None] if len(starts) else np.zeros((0, 1), dtype=bool)
    none = np.zeros((min(1, len(starts)), own.shape[1]))
    features = np.hstack([own, np.vstack([none, own[:-1] * inner]), np.vstack([own[1:] * inner, none]), np.ones((len(starts), 1))])
    return features, sizes, rows


WIDTH = 3 * (len(_CLASSES) + 8) + 1


def marginals(unary: np.ndarray, rows: np.ndarray, switch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once: P(line is good), and the expected count of each (before, after) pair.

    ``unary`` holds each line's log odds of good, ``switch[before, after]`` the
    transition scores. Chains advance together, the longest first.
    """
    if not len(rows):
        return np.zeros(0), np.zeros((2, 2))
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    length = np.diff(np.r_[first, len(rows)])
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    alive = np.searchsorted(-length, -np.arange(1, length[0] + 1), side="right")
    ahead, back = unary.copy(), np.zeros(len(rows))
    add = np.logaddexp
    for step in range(1, length[0]):
        at = first[: alive[step]] + step
        ahead[at] += add(ahead[at - 1] + switch[1, 1], switch[0, 1]) - add(ahead[at - 1] + switch[1, 0], switch[0, 0])
    for step in range(length[0] - 1, 0, -1):
        at = first[: alive[step]] + step
        after = unary[at] + back[at]
        back[at - 1] = add(switch[1, 1] + after, switch[1, 0]) - add(switch[0, 1] + after, switch[0, 0])
    good = 1 / (1 + np.exp(-np.clip(ahead + back, -50, 50)))
    at = np.flatnonzero(rows[1:] == rows[:-1]) + 1
    after = unary[at] + back[at]
    scores = np.stack([np.full(len(at), switch[0, 0]), switch[0, 1] + after, ahead[at - 1] + switch[1, 0], ahead[at - 1] + switch[1, 1] + after])
    scores = np.exp(scores - scores.max(axis=0)) if len(at) else scores
    return good, (scores / np.maximum(scores.sum(axis=0), 1e-300)).sum(axis=1).reshape(2, 2)


@dataclass
class LineModel:
    """Line weights, transition scores and the two numbers that turn a share of good text into a probability."""

    weights: np.ndarray
    switch: np.ndarray
    scale: tuple[float, float]

    def good_share(self, features: np.ndarray, sizes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        """Length-weighted mean marginal of each document; 1 without lines."""
        good, _ = marginals(features @ self.weights, rows, self.switch)
        total = np.bincount(rows, weights=sizes, minlength=n)
        return np.where(total > 0, np.bincount(rows, weights=sizes * good, minlength=n) / np.maximum(total, 1), 1.0)

    def probability(self, share: np.ndarray) -> np.ndarray:
        slope, middle = self.scale
        return 1 / (1 + np.exp(-np.clip(slope * (share - middle), -50, 50)))


def _ascend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam on a gradient to climb."""
    x, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x += rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return x


def fit(features: np.ndarray, sizes: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> LineModel:
    """Learns from document labels only.

    Lines start with their document's label. After a first fit without
    transitions, the lines of bad documents that look good become good, except
    each one's worst; the chain is then fitted to those labels.
    """
    n, line_label = len(labels), labels[rows].astype(float)
    weight = np.where(line_label == 1, 1.0, max(1.0, (line_label == 1).sum() / max(1, (line_label == 0).sum())))
    alone = _ascend(lambda w: (features.T @ (weight * (line_label - 1 / (1 + np.exp(-np.clip(features @ w, -50, 50)))))) / len(rows) - 1e-4 * w, np.zeros(features.shape[1]), 300, 0.1)
    looks = features @ alone
    worst = np.full(n, np.inf)
    np.minimum.at(worst, rows, looks)
    target = np.where((line_label == 0) & (looks > 0) & (looks > worst[rows]), 1.0, line_label)
    at = np.flatnonzero(rows[1:] == rows[:-1]) + 1
    seen = np.bincount((2 * target[at - 1] + target[at]).astype(int), minlength=4).reshape(2, 2)

    def gradient(x: np.ndarray) -> np.ndarray:
        good, pairs = marginals(features @ x[:-4], rows, x[-4:].reshape(2, 2))
        return np.r_[features.T @ (target - good), (seen - pairs).ravel()] / len(rows) - 1e-4 * x

    x = _ascend(gradient, np.r_[alone, np.zeros(4)], 150, 0.1)
    model = LineModel(x[:-4], x[-4:].reshape(2, 2), (1.0, 0.0))
    share = model.good_share(features, sizes, rows, n)

    def fitted(s: np.ndarray) -> np.ndarray:
        off = labels - 1 / (1 + np.exp(-np.clip(s[0] * share + s[1], -50, 50)))
        return np.array([(off * share).mean(), off.mean()]) - 1e-5 * s

    slope, shift = _ascend(fitted, np.array([5.0, -2.5]), 1500, 0.05)
    slope = max(slope, 1e-3)
    model.scale = (slope, -shift / slope)
    return model


def train_line_model(docs: DataFrame, labels: DataFrame, sample: int = 6_000, longest: int = 100_000) -> LineModel | None:
    """Fits on at most ``sample`` labelled documents of at most ``longest`` bytes, chosen by a hash of their id.

    ``labels`` needs ``doc_id`` and ``quality`` (1 good, 0 bad; null: unlabelled). None if either grade is missing.
    """
    chosen = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    texts = docs.join(small(chosen.checkpoint()), F.col("doc_id") == F.col("id")).where(F.octet_length("text") <= longest).select("id", "text", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, label = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            for first, _, data, offsets in text_chunks(batch.column("text")):
                features, sizes, rows = line_features(data, offsets)
                flat = pa.array(features.astype(np.float32).ravel())
                cells = pa.FixedSizeListArray.from_arrays(flat, WIDTH).cast(pa.list_(pa.float32()))
                yield pa.record_batch([pa.array(ids[first + rows]), pa.array(np.arange(len(rows))), pa.array(label[first + rows].astype(np.int64)), pa.array(sizes), cells], names=["id", "line", "label", "size", "features"])

    found = texts.mapInArrow(run, "id long, line long, label long, size long, features array<float>").toArrow().sort_by([("id", "ascending"), ("line", "ascending")]).combine_chunks()
    ids, rows = np.unique(found["id"].to_numpy(), return_inverse=True)
    label = np.zeros(len(ids))
    label[rows] = found["label"].to_numpy()
    if not 0 < label.sum() < len(label):
        return None
    features = found["features"].combine_chunks().flatten().to_numpy().reshape(-1, WIDTH).astype(float)
    return fit(features, found["size"].to_numpy(), rows, label)


def score_quality(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """doc_id, n_lines, good_share and score (0 to 1, higher is better) for every document.

    Lines end at a line feed. Null and empty texts have no lines and a good share of 1. Without a
    model every score is 0.5. Each row is scored by its own text, whatever its id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_lines, share = np.zeros(len(batch), dtype=np.int64), np.ones(len(batch))
            for first, end, data, offsets in text_chunks(batch.column("text")):
                features, sizes, rows = line_features(data, offsets)
                n_lines[first:end] = np.bincount(rows, minlength=end - first)
                if model:
                    share[first:end] = model.good_share(features, sizes, rows, end - first)
            score = model.probability(share) if model else np.full(len(batch), 0.5)
            yield pa.record_batch([batch.column("doc_id"), pa.array(n_lines), pa.array(share), pa.array(score)], names=["doc_id", "n_lines", "good_share", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_lines long, good_share double, score double")
