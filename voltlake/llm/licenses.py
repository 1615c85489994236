"""Licence notices in documents, found by their rarest words and the words at the right distance from those."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltlake.llm.text_arrays import LETTER_WORDS, text_chunks, word_hashes, word_spans


class Notice(NamedTuple):
    """A licence notice: ``key`` must stand in full, the rest of ``text`` around it adds to the score."""

    label: str
    key: str
    text: str


#: Common notices of public licences.
NOTICES = [
    Notice("cc-by", "cc by", "licensed under cc by"),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc 4.0"),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa 4.0"),
    Notice("cc-by", "creative commons attribution", "this work is licensed under a creative commons attribution 4.0 international license"),
    Notice("cc0", "cc0 1.0", "cc0 1.0 universal public domain dedication"),
    Notice("gpl", "general public license", "this work is licensed under the gnu general public license version"),
    Notice("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license"),
    Notice("agpl", "affero general public license", "under the terms of the gnu affero general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
    Notice("apache-2.0", "apache license version 2.0", "licensed under the apache license version 2.0"),
    Notice("mit", "mit license", "released under the mit license"),
    Notice("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("isc", "permission to use copy modify and or distribute this software", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Notice("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    Notice("epl", "eclipse public license", "made available under the terms of the eclipse public license"),
    Notice("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
]


def _words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, hash of every word, its row counted from the first) for runs of whole texts."""
    for first, end, data, offsets in text_chunks(texts):
        starts, ends, rows = word_spans(data, offsets, LETTER_WORDS)
        yield first, end, word_hashes(data, starts, ends), rows


def _hashed(text: str) -> np.ndarray:
    return next(_words(pa.array([text])))[2]


def _frequencies(vocabulary: np.ndarray):
    """Per run of rows, in how many of them each word of the sorted vocabulary stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for first, end, hashes, rows in _words(batch.column("text")):
                code = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[code] == hashes
                counts += np.bincount(np.unique(rows[known] * len(vocabulary) + code[known]) % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), pa.array(counts)], names=["word", "n"])

    return run


def _places(notices: list[Notice], weight: dict[int, float]):
    """Every place of every notice's key phrase, with the share of the notice's weight that stands around it."""
    plans = []
    for notice in notices:
        key, text = _hashed(notice.key), _hashed(notice.text)
        idf = np.array([weight[int(x)] for x in text])
        before = next(k for k in range(len(text)) if (text[k : k + len(key)] == key).all())
        rarest_first = np.argsort(-idf[before : before + len(key)], kind="stable")
        plans.append((notice, key, rarest_first, text, idf / idf.sum(), before))
    rare = np.unique([key[order[0]] for _, key, order, *_ in plans])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words = np.zeros(len(batch), dtype=np.int64)
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            for first, end, hashes, rows in _words(batch.column("text")):
                n = len(hashes)
                n_words[first:end] = np.bincount(rows, minlength=end - first)
                opening = np.searchsorted(rows, np.arange(end - first))
                lookup = np.flatnonzero(np.isin(hashes, rare))
                for notice, key, order, text, share, before in plans:
                    at = lookup[hashes[lookup] == key[order[0]]] - order[0]
                    at = at[(at >= 0) & (at + len(key) <= n)]
                    for k in order[1:]:
                        at = at[hashes[at + k] == key[k]]
                    at = at[rows[at] == rows[at + len(key) - 1]]
                    score = np.zeros(len(at))
                    for k in range(len(text)):
                        cell = at - before + k
                        inside = np.clip(cell, 0, n - 1)
                        score += share[k] * ((cell == inside) & (rows[inside] == rows[at]) & (hashes[inside] == text[k]))
                    for row, word, x in zip(rows[at].tolist(), (at - opening[rows[at]]).tolist(), score.tolist()):
                        found[first + row].append({"label": notice.label, "key": notice.key, "word": word, "share": min(x, 1.0)})
            places = pa.array(found, pa.list_(pa.struct([("label", pa.string()), ("key", pa.string()), ("word", pa.int64()), ("share", pa.float64())])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), places], names=["doc_id", "n_words", "places"])

    return run


def scan_licenses(docs: DataFrame, notices: list[Notice] = NOTICES) -> DataFrame:
    """Licence notices of every document.

    ``docs`` needs an integer ``doc_id`` and ``text``; each of its rows gives a row, whatever its id. Words are ASCII
    letters and digits and non-ASCII characters, A-Z lower-cased; null texts have none. Returns doc_id, n_words and
    places: label, key, word (where the notice's key phrase starts, from 0) and share (how much of the whole notice stands
    around the key phrase, weighed by the words' rarity, up to 1). Overlapping notices each count.

    A first pass counts in how many documents each word of the notices stands. The second looks up only the rarest
    word of each key phrase, and keeps the places where the other words, from rare to common, stand at their
    distance from it.
    """
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    vocabulary = np.unique(np.concatenate([_hashed(x.text) for x in notices]))
    counted = texts.select("text").mapInArrow(_frequencies(vocabulary), "word long, n long").groupBy("word").sum("n").collect()
    total = docs.count()
    known = {word % (1 << 64): n for word, n in counted}
    weight = {int(x): math.log1p((total + 1) / (known.get(int(x), 0) + 1)) for x in vocabulary}
    places = "array<struct<label: string, key: string, word: bigint, share: double>>"
    return texts.mapInArrow(_places(notices, weight), f"doc_id long, n_words long, places {places}")
