"""TF-IDF index and batched retrieval on a worked example."""

from test_plans import plan_text
from voltlake.plans import retrieval


def _corpus(spark):
    rows = [("d1", "Reset the fan"), ("d2", "fan fan noise"), ("d3", "cable_cut 7")]
    return spark.createDataFrame(
        [(i, "", "", t, "maintenance_note", "Note") for i, t in rows], "document_id string, station_id string, ticket_id string, content string, source_type string, title string"
    )


def test_index_and_scores(spark):
    corpus = _corpus(spark)
    vocab, postings = retrieval.tfidf_index(corpus, ["the"])
    assert sorted(r.term for r in vocab.collect()) == sorted(["reset", "fan", "reset fan", "noise", "fan noise", "fan fan", "cable_cut"])
    norms = {r.document_id: r.s for r in postings.groupBy("document_id").agg({"weight": "sum"}).withColumnRenamed("sum(weight)", "s").collect()}
    assert set(norms) == {"d1", "d2", "d3"}
    sq = postings.selectExpr("document_id", "weight * weight AS w2").groupBy("document_id").sum("w2").collect()
    assert all(abs(r[1] - 1.0) < 1e-9 for r in sq)
    q = spark.createDataFrame([(1, "reset fan", 3), (2, "fan", 3), (3, "cable", 3), (4, "Fan", 1)], "query_id long, text string, top_k long")
    hits = retrieval.retrieve_documents(q, corpus, vocab, postings, ["the"]).collect()
    by_q = {}
    for h in hits:
        by_q.setdefault(h.query_id, []).append((h.rank, h.document_id, h.score))
    assert sorted(by_q[1]) == [(1, "d1", 1.0), (2, "d2", 0.3125), (3, "d3", 0.0)]
    assert sorted(by_q[2]) == [(1, "d2", 0.6599), (2, "d1", 0.4736), (3, "d3", 0.0)]
    assert sorted(by_q[3]) == [(1, "d1", 0.0), (2, "d2", 0.0), (3, "d3", 0.0)]
    assert sorted(by_q[4]) == [(1, "d2", 0.6599)]


def test_answers_and_context(spark):
    corpus = _corpus(spark)
    vocab, postings = retrieval.tfidf_index(corpus, ["the"])
    q = spark.createDataFrame([(1, "reset fan", 2)], "query_id long, text string, top_k long")
    hits = retrieval.retrieve_documents(q, corpus, vocab, postings, ["the"])
    a = retrieval.extractive_answers(q, hits).collect()[0]
    assert a.sources == ["d1", "d2"] and a.snippets == "Note: Reset the fan | Note: fan fan noise"
    assert '"reset fan"' in a.answer
    c = retrieval.grounding_context(q, hits).collect()[0]
    assert c.context == "reset fan\n\nNote [maintenance_note]\nReset the fan\n\nNote [maintenance_note]\nfan fan noise"
    empty = corpus.limit(0)
    v0, p0 = retrieval.tfidf_index(empty, ["the"])
    none = retrieval.extractive_answers(q, retrieval.retrieve_documents(q, empty, v0, p0, ["the"])).collect()[0]
    assert none.answer == retrieval.NO_RESULT_ANSWER and none.snippets == "" and none.sources == []


def test_corpus_rules(spark):
    # made-up notes and tickets for this test
    notes = spark.createDataFrame(
        [("n1", "t1", "A", "2024-01-01T00:00:00Z", "r", "p", "x", "  text\r\nline "), ("n1", "t1", "A", "2024-01-01T00:00:00Z", "r", "p", "x", "  text\r\nline "), ("n2", "t1", "A", "2024-01-01T00:00:00Z", "r", "p", "x", None)],
        "note_id string, ticket_id string, station_id string, note_ts_utc string, author_role string, sop_reference string, parts_used string, note_text string",
    )
    tickets = spark.createDataFrame(
        [("t1", "A", "", "preventive", "low", "closed", None, None, "x", None, "Checked."), ("t2", "A", "", "preventive", "low", "open", None, None, "x", "fixed", None)],
        "ticket_id string, station_id string, failure_event_id string, ticket_type string, priority string, status string, opened_at_utc string, closed_at_utc string, technician_name string, resolution_code string, summary string",
    )
    procs = spark.createDataFrame([("connector_reset.md", "# Reset\nsteps")], "file_name string, text string")
    c = {r.document_id: r for r in retrieval.build_corpus(notes, tickets, procs).collect()}
    assert len(c) == 5 and c["n1"].content == "  text\r\nline " and c["n2"].content == ""
    assert c["t1"].content == "Checked. Resolution: unknown" and c["t2"].content == ""
    assert c["connector_reset"].title == "Connector Reset" and c["connector_reset"].source_type == "sop"


def test_terms_of_small_files_are_not_broadcast(spark, scratch):
    _corpus(spark).write.parquet(f"{scratch}/corpus")
    corpus = spark.read.parquet(f"{scratch}/corpus")
    vocab, postings = retrieval.tfidf_index(corpus, ["the"])
    assert "BroadcastHashJoin [term" not in plan_text(postings)
    q = spark.createDataFrame([(1, "reset fan", 2)], "query_id long, text string, top_k long")
    assert "BroadcastHashJoin [document_id" not in plan_text(retrieval.retrieve_documents(q, corpus, vocab, postings, ["the"]))


def test_questions_do_not_broadcast_the_vocabulary(spark, scratch):
    _corpus(spark).write.parquet(f"{scratch}/corpus")
    vocab, _ = retrieval.tfidf_index(spark.read.parquet(f"{scratch}/corpus"), ["the"])
    vocab.write.parquet(f"{scratch}/vocabulary")
    q = spark.createDataFrame([(1, "reset fan")], "query_id long, text string")
    vectors = retrieval.query_vectors(q, spark.read.parquet(f"{scratch}/vocabulary"), ["the"])
    assert "BroadcastHashJoin [term" not in plan_text(vectors)
    assert {r.term for r in vectors.collect()} == {"reset", "fan", "reset fan"}
