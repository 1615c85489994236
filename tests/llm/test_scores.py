"""Classifiers by held-out accuracy, token rollups and source mixes by their laws."""

import os
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from voltlake.llm.line_quality import marginals, score_quality, train_line_model
from voltlake.llm.source_mix import flight, mix_sources
from voltlake.llm.token_counts import commit_batch, count_tokens, signed_changes, token_totals
from voltlake.llm.toxicity import fit, score_severity, train_severity


def test_marginals_match_enumeration():
    rng = np.random.default_rng(4)
    rows, unary, switch = np.array([0, 0, 0, 2, 3, 3]), rng.normal(size=6), rng.normal(size=(2, 2))
    good, pairs = marginals(unary, rows, switch)
    total, want, count = 0, np.zeros(6), np.zeros((2, 2))
    for labels in product((0, 1), repeat=6):
        links = [(labels[k - 1], labels[k]) for k in range(1, 6) if rows[k] == rows[k - 1]]
        weight = np.exp(unary @ labels + sum(switch[x] for x in links))
        total, want = total + weight, want + weight * np.array(labels)
        for x in links:
            count[x] += weight
    assert np.allclose(good, want / total) and np.allclose(pairs, count / total)


def made_up(seed, n):
    """Made-up documents with labels: bad ones hold a line of junk, toxic ones one to three mild or harsh words."""
    rng, docs = random.Random(seed), []
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8)))
    for k in range(n):
        lines = [" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(rng.randint(2, 8))]
        bad, grade = rng.random() < 0.3, rng.choice([0, 0, 0, 1, 2])
        if bad:
            lines[rng.randrange(len(lines))] = " ".join(word() + "###$$" for _ in range(40))
        if grade:
            lines[0] += " " + " ".join(rng.choice([["xmild", "xmeh"], ["xharsh", "xvile"]][grade - 1]) for _ in range(rng.randint(1, 3)))
        docs.append((k, "\n".join(lines), int(not bad), grade))
    return docs


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(made_up(1, 900), "doc_id long, text string, quality int, grade int").cache()


def test_quality_on_held_out_documents(spark, labelled, documents, empty):
    docs, held = labelled.drop("quality", "grade"), "doc_id % 3 = 0"
    model = train_line_model(docs, labelled.where(f"NOT {held}"))
    scored = score_quality(docs.where(held), model).join(labelled, "doc_id").collect()
    assert np.mean([(r.score >= 0.7) == r.quality for r in scored]) > 0.95
    odd = score_quality(documents, model).collect()
    assert len(odd) == documents.count() and all(0 <= r.score <= 1 for r in odd)
    assert score_quality(empty, model).count() == 0
    assert train_line_model(docs, labelled.where("quality = 1")) is None
    assert {r.score for r in score_quality(documents, None).collect()} == {0.5}


def test_severity_on_held_out_documents(labelled, documents, empty):
    docs, held = labelled.drop("quality", "grade"), "doc_id % 3 = 0"
    model = train_severity(docs, labelled.where(f"NOT {held}"), "grade")
    scored = score_severity(docs.where(held), model).join(labelled, "doc_id").collect()
    assert len(model.thresholds) == 2 and model.thresholds[0] < model.thresholds[1]
    assert np.mean([round(r.severity) == r.grade for r in scored]) > 0.95
    assert score_severity(documents, model).count() == documents.count()
    assert score_severity(empty, model).count() == 0
    assert train_severity(docs, labelled.where("grade = 0"), "grade") is None
    assert {r.severity for r in score_severity(documents, None).collect()} == {0.0}


def test_ordinal_fit_orders_words():
    grades = np.repeat([0, 1, 2, 3], 50)
    weights, thresholds = fit(np.arange(200), grades, grades, 4)
    assert (np.diff(weights) > 0).all() and (np.diff(thresholds) > 0).all()


def test_token_totals_follow_inserts_deletes_and_revisions(spark, documents, scratch):
    counted = count_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).cache()
    store = f"{scratch}/totals"
    commit_batch(signed_changes(counted.limit(0), counted), store, "1")
    later = counted.where("doc_id % 3 <> 0").withColumn("tokens", counted["tokens"] + (counted["doc_id"] % 2))
    for _ in range(2):  # the second commit of a batch counts for nothing
        commit_batch(signed_changes(counted, later), store, "2")
    commit_batch(signed_changes(counted, later), store, "1")  # a known batch with other rows, and one that was committed without any
    commit_batch(signed_changes(counted, counted), store, "3")
    commit_batch(signed_changes(counted, later), store, "3")
    want = defaultdict(lambda: [0, 0])
    for r in later.collect():
        total = want[r.source, r.lang, r.tokenizer]
        total[0], total[1] = total[0] + 1, total[1] + r.tokens
    assert {(r.source, r.lang, r.tokenizer): [r.n_docs, r.n_tokens] for r in token_totals(spark, store).collect()} == dict(want)
    assert counted.where("text IS NULL" if "text" in counted.columns else "tokens = 0").count() >= 2
    commit_batch(signed_changes(counted.limit(0), counted.limit(0)), f"{scratch}/none", "1")
    assert token_totals(spark, f"{scratch}/none").count() == 0


def test_flight_keeps_both_totals():
    rng = random.Random(6)
    size, chance = [rng.randint(1, 500) for _ in range(400)], [rng.random() for _ in range(400)]
    out = flight(chance, size, rng)
    assert sum(0 < p < 1 for p in out) <= 2
    assert abs(sum(out) - sum(chance)) < 1e-6
    assert abs(sum(p * s for p, s in zip(out, size)) - sum(p * s for p, s in zip(chance, size))) < 1e-3


@pytest.mark.parametrize("block", [5000, 40])
def test_mix_meets_targets(spark, empty, block):
    rng = random.Random(9)
    docs = [(k, None if k % 50 == 0 else "w " * rng.randint(0, 300), rng.choice([None, "a", "b", "c", "é", "small"] if k % 40 == 0 else [None, "a", "b", "c", "é"])) for k in range(1500)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    got = mix_sources(frame, [3, 1, 2], block=block).collect()
    assert sorted(r.doc_id for r in got) == list(range(1500))
    assert all(r["size"] == len((docs[r.doc_id][1] or "").split()) and r.taken in (0, r["size"], 2 * r["size"]) for r in got)
    by = defaultdict(list)
    for r in got:
        by[r.source].append(r)
    total = sum(r["size"] for r in got)
    targets = {s: rows[0].target for s, rows in by.items()}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    # below their cap, targets stand in the ratio of the weights
    names = sorted((s for s in by if s), key=str) + [None]
    level = {targets[s] / [3, 1, 2][k % 3] for k, s in enumerate(names) if targets[s] < 2 * by[s][0].source_size - 1e-6}
    assert max(level) - min(level) < 1e-6
    for s, rows in by.items():
        assert rows[0].source_size == sum(r["size"] for r in rows)
        assert abs(sum(r.taken for r in rows) - targets[s]) <= 0.01 * targets[s] + 5
    again = mix_sources(frame.repartition(7), [3, 1, 2], block=block)
    assert {(r.doc_id, r.taken) for r in again.collect()} == {(r.doc_id, r.taken) for r in got}
    assert mix_sources(empty, [3, 1, 2]).count() == 0


def test_small_source_meets_its_target_beside_a_large_one(spark):
    """A source of one block is as exact as it is alone, whatever the size of others."""
    sizes = [20 + k * k % 181 for k in range(45)]
    rows = [(k, "w " * n, "small") for k, n in enumerate(sizes)] + [(1000 + k, "w " * (5 + k % 90), "large") for k in range(130)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), [1, 2], share=1.3, block=60)
    miss = {r.source: abs(r.taken - r.target) for r in mixed.groupBy("source").agg({"taken": "sum", "target": "max"}).toDF("source", "a", "b").selectExpr("source", "greatest(a, b) AS taken", "least(a, b) AS target").collect()}
    assert miss["small"] <= 1 and miss["large"] <= 1, miss
