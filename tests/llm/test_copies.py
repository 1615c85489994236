"""Repeated passages, near duplicates and repeated lines."""

import hashlib
import random

import brute
import pytest

from voltlake.llm.line_dedup import dedupe_lines
from voltlake.llm.linking import components
from voltlake.llm.near_duplicates import near_duplicates
from voltlake.llm.repeated_text import remove_repeated_text


@pytest.mark.parametrize("shard_bytes", [1_000_000, 3_000])
def test_repeated_text_is_removed_byte_for_byte(documents, texts, shard_bytes):
    got = {r.doc_id: (len(r.kept) + r.n_removed, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in remove_repeated_text(documents, shard_bytes=shard_bytes).collect()}
    assert got == brute.remove_repeats(texts)


def test_repeated_text_odd_rows(spark, empty):
    text = "a made-up sentence that is longer than fifty bytes, surely"
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (9, text + "!"), (9, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, len(r.kept)) for r in remove_repeated_text(docs).collect())
    assert got == [(0, len(text)), (3, len(text)), (3, len(text)), (9, 0), (9, 1)]
    assert remove_repeated_text(empty).count() == 0


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(documents, texts, words, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents, words, percent).collect()}
    assert got == brute.near_groups(texts, words, percent)


def test_near_duplicates_chain_without_a_common_head(spark):
    """Each text resembles only its neighbours, so no single member links the whole group."""
    words = [f"w{k}" for k in range(400)]
    docs = [(k, " ".join(words[4 * k : 4 * k + 100])) for k in range(40)]
    random.Random(1).shuffle(docs)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), 3, 85).collect()}
    assert got == brute.near_groups(docs, 3, 85) and {v[1] for v in got.values()} == {0}


def test_near_duplicates_odd_rows(spark, empty):
    docs = spark.createDataFrame([(None, "one two"), (4, "one two"), (4, "one two"), (2, "ONE\ttwo"), (7, None), (8, "")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, 2, False), (2, 2, True), (4, 2, False), (4, 2, False), (7, 7, True), (8, 8, True)]
    assert near_duplicates(empty).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(k + 1, k) for k in range(60)] + [(100, 101)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(61)} | {100: 100, 101: 100}


def test_lines_keep_their_first_occurrence(spark, empty):
    line = "the quick brown fox jumps over the lazy dog while the cat sleeps near the old stone well and nobody minds it at all today"
    docs = [
        (5, f"{line}\nonly here\n\n---"),
        (2, f"first\n{line.upper()}!\nfirst"),
        (9, line.replace("quick", "quick, ")),
        (11, None),
        (12, ""),
        (None, "first"),
    ]
    frame = spark.createDataFrame([(k, t, 1, 2) for k, t in docs], "doc_id long, text string, id int, gone int")
    out = dedupe_lines(frame)
    assert out.columns == ["doc_id", "text", "id", "gone", "lines_before", "lines_removed"]
    got = {r.doc_id: (r.text, r.lines_removed) for r in out.collect()}
    assert got == {2: (f"first\n{line.upper()}!", 1), 5: ("only here\n\n---", 1), 9: ("", 1), 11: (None, 0), 12: ("", 0), None: ("first", 0)}
    assert dedupe_lines(empty).count() == 0


def test_similar_lines_are_found_and_different_ones_stay(spark):
    """Long lines with one letter changed mostly go; unrelated lines never do."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    lines = [" ".join(word() for _ in range(120)) for _ in range(60)]
    docs = [(k, t) for k, t in enumerate(lines)] + [(100 + k, t[:-1] + "z") for k, t in enumerate(lines)]
    got = {r.doc_id: r.lines_removed for r in dedupe_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert not any(got[k] for k in range(60))
    assert sum(got[100 + k] for k in range(60)) >= 40


def test_similar_lines_of_ordinary_length_are_found(spark):
    """Made-up lines of 5 to 60 words with a word replaced or letters changed all over, against edit distances."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrst") for _ in range(rng.randint(3, 8)))

    def spread(line, share):
        letters = list(line)
        for k in rng.sample(range(len(line)), int(share * len(line))):
            letters[k] = rng.choice(["", "u", letters[k] + "v"]) if letters[k] != " " else " "
        return "".join(letters)

    lines = [[word() for _ in range(size)] for size in (5, 8, 12, 20, 31, 60) for _ in range(20)]
    kinds = {"word": [], "tenth": [], "limit": []}
    for words in lines:
        at = rng.randrange(len(words))
        kinds["word"].append(" ".join([*words[:at], word(), *words[at + 1 :]]))
        kinds["tenth"].append(spread(" ".join(words), 0.1))
        kinds["limit"].append(spread(" ".join(words), 0.2))
    pairs = [(kind, " ".join(words), copy) for kind, copies in kinds.items() for words, copy in zip(lines, copies)]
    frame = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "k long, kind string, a string, b string")
    alike = {r.k: r.kind for r in frame.where("5 * levenshtein(a, b) <= greatest(length(a), length(b))").collect()}
    docs = [(k, " ".join(words)) for k, words in enumerate(lines)] + [(1000 + k, copy) for k, (_, _, copy) in enumerate(pairs)]
    gone = {r.doc_id - 1000 for r in dedupe_lines(spark.createDataFrame(docs, "doc_id long, text string")).where("lines_removed = 1").collect()}
    assert min(gone) >= 0
    for kind, least in (("word", 1), ("tenth", 0.97), ("limit", 0.85)):
        wanted = {k for k, x in alike.items() if x == kind}
        assert len(wanted) > 60 and len(wanted & gone) >= least * len(wanted), (kind, len(wanted & gone), len(wanted))


def test_lines_exactly_at_the_limit_and_without_blanks(spark):
    docs = [(1, "abcde"), (2, "abcdx"), (3, "klmnopqrst"), (4, "klmnopqrzz"), (5, "klmnoyyyst")]
    got = {r.doc_id: r.lines_removed for r in dedupe_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 1, 5: 0}
