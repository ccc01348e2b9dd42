"""Phrases, whitened vectors and URL rules against brute force on small rows built here, odd rows included."""

import collections
import random
import re

import numpy as np
import pytest

from shelfwise.llm import phrases, url_rules, whitening


def _phrases(docs, least, most):
    """The same table by counting all phrases of each language in memory."""
    counts, words = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(piece)
            for size in (1, 2, 3):
                counts[lang].update(zip(*[piece[k:] for k in range(size)]))
    rows = []
    for lang, count in counts.items():
        found = []
        for phrase, a in count.items():
            inside = [b for longer, b in count.items() if len(longer) == 3 and b >= least and phrase in (longer[:2], longer[1:])]
            if len(phrase) > 1 and a >= least and not any(100 * b >= 50 * a for b in inside):
                score, k = min((1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        rows += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most])]
    return sorted(rows)


@pytest.mark.parametrize("suffixes", [phrases.SUFFIXES, 40])  # few groups, and many with heavy words cut deeper
def test_phrases_match_counts_in_memory(spark, monkeypatch, suffixes):
    monkeypatch.setattr(phrases, "SUFFIXES", suffixes)
    rng = random.Random(2)
    some = ["the", "The", "new", "york", "times", "é", "a-b", "\x00", "漢字", "x" * 300]
    text = lambda n: "".join(rng.choice(some[: rng.randint(2, 10)]) + rng.choice([" ", " ", " ", "\t", ", ", "\r\n"]) for _ in range(n))
    docs = [(text(rng.randint(0, 80)), rng.choice(["en", "de", "", None, "und"])) for _ in range(60)]
    docs += [(None, "en"), ("", "fr"), (" \n", None), docs[0], docs[0], ("new york times " * 3000, "en")]
    frame = spark.createDataFrame([(t, l, 1, "x") for t, l in docs], "text string, lang string, rank int, phrase string").repartition(3)
    for most in (5, 2000):
        got = sorted(tuple(r) for r in phrases.collocations(frame, per_language=most, least=3).collect())
        assert got == _phrases(docs, 3, most)


def test_no_phrases(spark):
    schema = "text string, lang string"
    assert phrases.collocations(spark.createDataFrame([], schema)).count() == 0
    assert phrases.collocations(spark.createDataFrame([("once only", "en"), (None, None)], schema)).count() == 0


VECTORS = "vec_id long, embedding array<float>, n string"


def _whitened(spark, vectors, components=4):
    frame = spark.createDataFrame([(i, v, "replaced") for i, v in enumerate(vectors)], VECTORS).repartition(3)
    return whitening.whiten(frame, components).collect()


@pytest.mark.parametrize("equal_axes", [False, True])
def test_whitened_vectors_have_unit_covariance(spark, equal_axes):
    rng = np.random.default_rng(6)
    if equal_axes:  # all directions have the same variance, so any are principal
        vectors = [[float(s * (k == i)) for k in range(6)] for i in range(6) for s in (-1, 1)]
    else:
        vectors = (rng.standard_normal((80, 6)) * [5, 4, 3, 2, 1, 0.5] + 7).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = _whitened(spark, vectors + odd + vectors[:9] * 5)
    assert len(rows) == 4 * (len(vectors) + 45) and {r.component for r in rows} == {1, 2, 3, 4}
    fit = np.unique(np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int), axis=0)
    total, variances = fit.sum(axis=0), np.linalg.eigvalsh(np.cov(fit.T, bias=True))[::-1]
    by_place = {(r.vec_id, r.component): r for r in rows}
    found = np.array([[by_place[i, k].whitened for k in (1, 2, 3, 4)] for i in range(len(vectors))])
    assert np.allclose(found.T @ found / len(found), np.eye(4), atol=1e-9)
    for (i, k), row in by_place.items():
        if i < len(vectors):
            x = np.floor(256 * np.array(vectors[i], np.float32).astype(float)).astype(int)
            assert int(row.deviation) == ((len(fit) * x - total) ** 2).sum() and row.n == len(fit)
        assert row.explained == pytest.approx(variances[k - 1] / variances.sum(), rel=1e-9) and row.identity_error < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    assert _whitened(spark, []) == _whitened(spark, [[1.0, 2.0]] * 3) == _whitened(spark, [None]) == []
    line = _whitened(spark, [[float(k), 2.0 * k, 0.0] for k in range(5)])
    assert {r.component for r in line} == {1} and line[0].explained == pytest.approx(1)


def test_a_large_deviation_is_exact(spark):
    rows = _whitened(spark, [[1e6, 0.0], [-1e6, 1.0], [3e6, 5.0]], 1)
    fit = [[256 * 10**6, 0], [-256 * 10**6, 256], [3 * 256 * 10**6, 1280]]
    total = [sum(c) for c in zip(*fit)]
    assert {r.vec_id: int(r.deviation) for r in rows} == {i: sum((3 * a - s) ** 2 for a, s in zip(x, total)) for i, x in enumerate(fit)}


def test_the_longest_rule_decides(spark):
    hosts, paths = ["com", "a.com", "b.a.com", "xa.com", "a.com.", "org", ".com", ""], ["", "/", "/x", "/x/y", "/xy", "/X?/x/y", "#/x"]
    urls = [f"HTTP://{h.upper() if k % 2 else h}{p}" for h in hosts for k, p in enumerate(paths)]
    urls += [None, "", "a.com/x", "https://a.com/x?u=http://org/x", "http://a.com/x\n/y", "http://user@a.com/x", urls[9]] + ["http://a.com/x/1"] * 300
    rules = [("com", "/", "block"), ("A.com", "/x", "allow"), ("b.a.com", "/x", "block"), ("a.com", "/x/y", "block"), ("org", None, "block"), ("com", "/x/y/z", "allow"), (None, "/", "block"), ("", "/", "block")]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    frame = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, frame, "unknown").collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fitting = [(len(h + (p or "")), len(p or ""), v, h.lower() + (p or "")) for h, p, v in rules if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p or "")]
        best = max(fitting, default=(0, 0, "unknown", None))
        assert got[i] == (host, path, best[3], best[2]), url
    none = frame.where("false")
    assert {r.verdict for r in url_rules.judge_urls(pages, none).collect()} == {"allow"}
    assert url_rules.judge_urls(pages.where("false"), frame).count() == 0
