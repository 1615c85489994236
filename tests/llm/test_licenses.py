import re

import pytest

from voltlake.llm.licenses import NOTICES, Notice, scan_licenses


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_places(text: str | None) -> list[tuple]:
    said = words(text)
    keys = [(n.label, n.key, words(n.key)) for n in NOTICES]
    return sorted((label, phrase, k) for label, phrase, key in keys for k in range(len(said)) if said[k : k + len(key)] == key)


# made-up licence lines, whole and broken
ROWS = [
    (1, "Licensed under CC BY-NC 4.0.\nAll rights reserved. all RIGHTS, reserved"),
    (2, "GNU General Public"),
    (3, "License: General\nPublic   License"),
    (4, None),
    (5, ""),
    (5, "cc by cc by cc"),
    (None, "Released under the MIT License."),
    (6, "This work is licensed under the GNU General Public License, version 3."),
    (7, "ccby accby cc éby cc by"),
    (8, "cc"),
    (9, "by all rights"),
    (10, "filler " * 400_000 + "all rights reserved"),
    (11, "Permission is hereby granted, free of charge, to any person"),
]


def test_places_equal_plain_search(spark):
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in ROWS], "doc_id long, text string, places string, word int").coalesce(1)
    found = [(r.doc_id, r.n_words, sorted((p.label, p.key, p.word) for p in r.places)) for r in scan_licenses(docs).collect()]
    order = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted(found, key=order) == sorted([(k, len(words(t)), plain_places(t)) for k, t in ROWS], key=order)


def test_share_weighs_rare_words(spark):
    notice = [Notice("mit", "mit license", "released under the mit license")]
    texts = ["released under the mit license", "under the mit license", "released the mit license", "mit license"] + ["under the"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    share = {r.doc_id: r.places[0].share for r in scan_licenses(docs, notice).collect() if r.places}
    assert share[0] == pytest.approx(1.0)
    assert 1 > share[1] > share[2] > share[3] > 0.3


def test_empty_table(spark, empty):
    assert scan_licenses(empty).collect() == []
