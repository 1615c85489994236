"""Passages that an earlier document already holds, found with suffix arrays over shards of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.text_arrays import mix64, text_chunks

GRAM = 12
PIECES = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("size", pa.int32()), ("anchor", pa.uint8()), ("text", pa.binary())])
SPANS = "id long, start long, stop long"


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position."""
    n = len(data)
    raw = data.tobytes() + bytes(24)
    eights = np.empty(n + 8, dtype=np.uint64)
    for k in range(8):
        lane = eights[k::8]
        lane[:] = np.frombuffer(raw, dtype="<u8", offset=k, count=len(lane))
    x = (eights[:n] * np.uint64(0x9E3779B97F4A7C15) + eights[GRAM - 8 : n + GRAM - 8]) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    size, low = 1, values
    while 2 * size <= width:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    n = len(values) - width + 1
    return np.minimum(low[:n], low[width - size : width - size + n])


def _joined(ids: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping or touching spans of a document as one."""
    order = np.lexsort((starts, ids))
    ids, starts, stops = ids[order], starts[order], stops[order]
    if not len(ids):
        return ids, starts, stops
    fresh = np.r_[True, ids[1:] != ids[:-1]]
    document = np.cumsum(fresh) * (stops.max() + 1)
    reach = np.maximum.accumulate(stops + document) - document
    first = np.flatnonzero(fresh | np.r_[True, starts[1:] > reach[:-1]])
    return ids[first], starts[first], reach[np.r_[first[1:] - 1, len(ids) - 1]]


def _cut(length: int, shards: int):
    """Cuts every text into pieces, each holding the consecutive ``length``-byte strings that share an anchor.

    The anchor of a string is its 12-byte gram with the least hash, so equal
    strings always go to the same shard. A piece that a smaller document of the
    same run of rows also has is known to be repeated and travels without text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 9))
        for batch in batches:
            batch = batch.take(pa.array(np.argsort(batch.column("id").to_numpy(), kind="stable")))
            ids = batch.column("id").to_numpy()
            for first, end, data, offsets in text_chunks(batch.column("text"), 1_500_000):
                n = len(data) - length + 1
                if n <= 0:
                    continue
                grams = _gram_hashes(data)
                low = _window_minima(grams[: len(data) - GRAM + 1], length - GRAM + 1)
                whole = np.ones(n + 1, dtype=bool)
                whole[n] = False
                tails = np.maximum(offsets[1:, None] - np.arange(1, length), offsets[:-1, None])
                whole[tails[(tails < n) & (offsets[1:] > offsets[:-1])[:, None]]] = False
                turn = np.r_[True, (low[1:] != low[:-1]) | ~whole[: n - 1], True]
                starts = np.flatnonzero(turn[:n] & whole[:n])
                if not len(starts):
                    continue
                stops = np.flatnonzero(whole[:n] & (turn[1:] | ~whole[1:])) + length
                reach = np.arange(length - GRAM + 1)
                anchors = np.concatenate([grams[starts[k : k + 20_000, None] + reach].argmin(axis=1) for k in range(0, len(starts), 20_000)])
                rows = np.searchsorted(offsets, starts, side="right") - 1
                owner, origin = ids[first:end][rows], offsets[rows]
                raw = data.tobytes()
                texts = [raw[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
                seen: dict[bytes, int] = {}
                heads = np.array([seen.setdefault(text, k) for k, text in enumerate(texts)])
                repeated = owner[heads] < owner
                shard = (mix64(low[starts]) % np.uint64(shards)).astype(np.int64)
                done = _joined(owner[repeated], (starts - origin)[repeated], (stops - origin)[repeated])
                fresh = np.flatnonzero(~repeated)
                fresh = fresh[np.argsort(shard[fresh], kind="stable")]
                owners = np.r_[owner[fresh], done[0]]
                table = pa.record_batch(
                    [
                        pa.array(owners),
                        pa.array(np.r_[(starts - origin)[fresh], done[1]]),
                        pa.array(np.r_[np.zeros(len(fresh), np.int64), done[2] - done[1]], pa.int32()),
                        pa.array(np.r_[anchors[fresh], np.zeros(len(done[0]), np.int64)].astype(np.uint8)),
                        pa.array([texts[k] for k in fresh.tolist()] + [b""] * len(done[0]), pa.binary()),
                    ],
                    schema=PIECES,
                )
                # known spans need no partner, so they go wherever the last shard's block goes
                bounds = np.flatnonzero(np.r_[True, np.diff(shard[fresh]) != 0]) if len(fresh) else np.array([0])
                ends = np.r_[bounds[1:], len(owners)]
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, PIECES, options=options) as writer:
                    for a, b in zip(bounds.tolist(), ends.tolist()):
                        writer.write_batch(table.slice(a, b - a))
                # one message per shard; the schema, which comes first, would outweigh the pieces of a small block
                blocks = [message.serialize().to_pybytes() for message in pa.ipc.MessageReader.open_stream(sink.getvalue())][1:]
                yield pa.record_batch([pa.array(shard[fresh][bounds] if len(fresh) else np.array([0]), pa.int64()), pa.array(blocks, pa.binary())], names=["shard", "pieces"])

    return run


def _repeats(length: int):
    """Spans of a shard's pieces that also start in a smaller document."""

    def windows(ids: np.ndarray, starts: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The suffix array of some pieces, rows in document order.

        Suffixes count to ``length`` bytes, as only longer matches matter. In suffix
        order, equal strings then stand together by document; an entry is repeated if
        the first document of its run is smaller than its own.
        """
        _, bounds, data = texts.buffers()
        offsets = np.frombuffer(bounds, dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, dtype=np.uint8)
        counts = np.diff(offsets) - length + 1
        piece = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = offsets[piece] + within
        suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[at].view(f"S{length}").ravel()
        order = np.argsort(suffixes, kind="stable")
        runs = np.flatnonzero(np.r_[True, suffixes[order[1:]] != suffixes[order[:-1]]])
        owner = ids[piece]
        earliest = np.repeat(owner[order[runs]], np.diff(np.r_[runs, len(order)]))
        found = np.sort(order[earliest < owner[order]])
        begin = starts[piece[found]] + within[found]
        return _joined(owner[found], begin, begin + length)

    def run(table: pa.Table) -> pa.Table:
        pieces = pa.Table.from_batches([pa.ipc.read_record_batch(x.as_buffer(), PIECES) for x in table["pieces"]]).combine_chunks()
        pieces = pieces.take(pa.array(np.argsort(pieces["id"].to_numpy(), kind="stable")))
        ids, starts = (pieces[k].to_numpy() for k in ("id", "start"))
        texts = pieces["text"].combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        sizes = pc.binary_length(texts).to_numpy()
        stops = starts + sizes + pieces["size"].to_numpy()
        code = pc.dictionary_encode(texts).indices.to_numpy()
        _, heads = np.unique(code, return_index=True)
        whole = (sizes == 0) | (ids[heads][code] < ids)
        out = [_joined(ids[whole], starts[whole], stops[whole])]

        rest = np.flatnonzero(~whole)
        if len(rest):
            _, bounds, data = texts.buffers()
            offsets = np.frombuffer(bounds, dtype=np.int32)[texts.offset : texts.offset + len(texts)]
            at = offsets[rest].astype(np.int64) + pieces["anchor"].to_numpy()[rest]
            grams = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, dtype=np.uint8), GRAM)[at].view("<u4").astype(np.uint64)
            anchor = mix64(grams[:, 0] + mix64(grams[:, 1] + mix64(grams[:, 2])))
            order = np.argsort(anchor, kind="stable")
            rest, anchor = rest[order], anchor[order]
            first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
            counts = np.diff(np.r_[first, len(rest)])
            # within an anchor, pieces are in document order: one document alone has no earlier copy
            shared = np.repeat(ids[rest[first]] != ids[rest[first + counts - 1]], counts)
            load = np.cumsum(np.where(shared, sizes[rest], 0))
            part = np.repeat(load[first] // 4_000_000, counts)
            for k in np.unique(part[shared]):
                some = np.sort(rest[shared & (part == k)])
                out.append(windows(ids[some], starts[some], texts.take(pa.array(some))))
        ids, starts, stops = _joined(*(np.concatenate(x) for x in zip(*out)))
        return pa.table({"id": ids, "start": starts, "stop": stops})

    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compresses each text for the shuffle."""
    for batch in batches:
        texts = [x.as_py() or b"" for x in batch.column("text")]
        packed = [pa.compress(x, codec="zstd", asbytes=True) if x else b"" for x in texts]
        yield pa.record_batch([batch.column("id"), pa.array(map(len, texts), pa.int64()), pa.array(packed, pa.binary())], names=["id", "size", "text"])


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts spans out of compressed texts."""
    for batch in batches:
        texts, sizes, spans = batch.column("text"), batch.column("size").to_pylist(), batch.column("spans")
        kept, removed, counts = [], [], []
        for row in range(len(batch)):
            text = memoryview(pa.decompress(texts[row].as_buffer(), sizes[row], codec="zstd") if sizes[row] else b"")
            parts, at, cut, runs = [], 0, 0, 0
            if spans[row].is_valid:
                own = spans[row].values
                starts, stops = own.field(0).to_numpy(), own.field(1).to_numpy()
                _, starts, stops = _joined(np.zeros(len(starts), np.int64), starts, stops)
                for a, b in zip(starts.tolist(), stops.tolist()):
                    parts.append(text[at:a])
                    at, cut, runs = b, cut + b - a, runs + 1
            parts.append(text[at:])
            kept.append(b"".join(parts))
            removed.append(cut)
            counts.append(runs)
        yield pa.record_batch([batch.column("id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64())], names=["doc_id", "kept", "n_removed", "n_spans"])


def remove_repeated_text(docs: DataFrame, length: int = 50, shard_bytes: int = 4_000_000) -> DataFrame:
    """Removes every byte inside a ``length``-byte string that also starts in a document with a smaller id.

    ``docs`` needs an integer ``doc_id`` that is unique, and ``text``, taken as UTF-8
    bytes (null: empty). Returns doc_id, kept (the remaining bytes), n_removed and
    n_spans (maximal removed runs). Strings are judged on the input texts, never
    across documents; equal strings inside one document stay. Rows that repeat a
    doc_id don't remove each other's text; a null doc_id keeps its whole text.

    Texts are cut so that equal strings meet in one shard of about ``shard_bytes``
    of input text, whose suffix array one task builds. Identical pieces are
    reduced to the smallest document before any suffix is sorted.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spans = (
        texts.where("id IS NOT NULL")
        .mapInArrow(_cut(length, 1 + total // shard_bytes), "shard long, pieces binary")
        .groupBy("shard")
        .applyInArrow(_repeats(length), SPANS)
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    packed = texts.mapInArrow(_pack, "id long, size long, text binary")
    return packed.join(spans, "id", "left").mapInArrow(_keep, "doc_id long, kept binary, n_removed long, n_spans long")
