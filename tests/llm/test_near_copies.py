"""Near copies among rows whose ids are null or repeat, and among texts that quote one passage."""

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import ngram_join


def test_null_and_shared_ids_keep_their_texts_apart(spark):
    words = [f"w{i}" for i in range(60)]
    one, near, other = " ".join(words), " ".join([*words[:-1], "x"]), " ".join(f"v{i}" for i in range(60))
    rows = [(5, one), (5, other), (None, near), (7, near), (7, near), (8, other), (9, None), (10, "")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_shingles int")
    found = ngram_join.similar_documents(docs).collect()
    got = sorted(((r.doc_id, r.n_shingles, r.component_id, r.is_first) for r in found), key=str)
    assert got == sorted([
        (5, 56, None, False), (None, 56, None, True), (7, 56, None, False), (7, 56, None, False),
        (5, 56, 5, True), (8, 56, 5, False), (9, 0, 9, True), (10, 0, 10, True),
    ], key=str)
    assert len({(r.doc_id, r.text_hash) for r in found}) == 7


def test_a_quoted_passage_does_not_make_documents_candidates(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FREQUENT", 1)
    compared = []
    connected = ngram_join.connected_components

    def seen(edges):
        compared.append({r[0] for r in edges.select(F.explode(F.array("a", "b"))).collect()})
        return connected(edges)

    monkeypatch.setattr(ngram_join, "connected_components", seen)
    passage = [f"p{i}" for i in range(60)]
    texts = [" ".join(passage + [f"w{n}x{i}" for i in range(150)]) for n in range(40)]
    copies = [" ".join([*(f"c{i}" for i in range(200)), f"end{n}"]) for n in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts + copies)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs).collect()}
    assert found == {n: n if n < 40 else 40 for n in range(80)}
    assert len(compared[0]) == 40


def test_sets_of_a_large_cluster_are_not_repeated_for_each_block(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 16)
    rows = []
    paired = ngram_join._in_pairs_of_blocks

    def seen(sets):
        found = paired(sets)
        if "grams" in found.columns:
            rows.append(found.count())
        return found

    monkeypatch.setattr(ngram_join, "_in_pairs_of_blocks", seen)
    copies = [" ".join([*(f"c{i}" for i in range(100)), f"end{n}"]) for n in range(100)]
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    assert {r.component_id for r in ngram_join.similar_documents(docs).collect()} == {0}
    assert rows == [100]


def test_sets_of_two_blocks_are_compared_across_them(monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 3)
    sets = [np.arange(start, start + 20, dtype=np.uint64) for start in (0, 100, 200, 300, 400, 102, 202, 1, 500, 104)]
    one, two = np.zeros(10, np.int32), np.array([0] * 5 + [1] * 5, np.int32)
    assert ngram_join.similar_sets(sets, one, 75).tolist() == [0, 1, 2, 3, 4, 1, 2, 0, 8, 1]
    assert ngram_join.similar_sets(sets, two, 75).tolist() == [0, 1, 2, 3, 4, 1, 2, 0, 8, 9]
