"""Corpus operators against brute force on small rows built here, odd rows included."""

import hashlib
import math
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import byte_bpe, line_dedup, ngram_join, packing, piece_counts, quality, sharding, suffix_dedup, suffix_tree_lm, vector_dedup
from shelfwise.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, size long, shard string, ids string"


def _texts():
    """Made-up texts: shared passages, copies, near copies, empty, long and unusual ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["th", "an", "er", "ou", "é", "st", "Ing"]) for _ in range(rng.randint(1, 4)))
    prose = lambda n: " ".join(word() + rng.choice(["", "", ".\n"]) for _ in range(n))
    passage, base = prose(40), prose(200)
    near = base.split(" ")
    near[50], near[120] = "changed", "words"
    texts = [prose(rng.randint(1, 120)) for _ in range(25)] + [prose(60) + " " + passage + " " + prose(60) for _ in range(4)]
    texts += [base, " ".join(near), base, None, "", " \n\t ", "one", "a" * 3000, "x \n<|endoftext|>  y　z", "😀 漢字\x00 ▁▁ <s>", "same line\n" * 40]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, "s", 7, "x", "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows + [(None, "no id here", None, None, 1, "x", "y"), rows[0]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_ids_match_the_tokenizer_and_decode_to_the_text(docs, empty):
    from tokenizers import Tokenizer

    path = _tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = byte_bpe.decode(byte_bpe.encode(docs, path), path, out="decoded").collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    assert byte_bpe.encode(empty, path).count() == 0


def test_pieces_rebuild_every_document_without_padding(docs, empty):
    path = _tokenizer("byte_bpe_50k.json")
    ids = {r.doc_id: r.ids for r in byte_bpe.encode(docs, path).dropDuplicates(["doc_id"]).collect()}
    pieces = packing.pack(docs.dropDuplicates(["doc_id"]), path, longest=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length & (p.length - 1) == 0 and p.length <= 64 for p in pieces)
    for doc_id, expected in ids.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*expected, 0]
    assert packing.pack(empty, path).count() == 0


def test_transducer_counts_match_the_library_at_any_chunk_size(docs):
    import sentencepiece

    path = _tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in piece_counts.add_token_counts(docs, path).collect():
        expected = len(library.encode(row.text or ""))
        assert row.n_tokens == expected
        assert piece_counts.count_tokens(row.text or "", piece_counts.load(path), chunk=5) == expected


def test_shards_are_the_most_even_cut_and_keep_equal_texts_together(spark, docs, empty):
    rows = sharding.shard(docs, 4).collect()
    assert len(rows) == docs.count()
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    by_text = {}
    assert all(by_text.setdefault(r.text, r.shard) == r.shard for r in rows)
    sizes = [5, 1, 9, 2, 2, 7, 3, 8]
    slots = spark.createDataFrame(list(enumerate(sizes)), "slot long, bytes long")
    cuts = [(a, b) for a in range(1, 8) for b in range(a + 1, 8)]
    best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a, b in cuts)
    assert sharding.smallest_capacity_cuts(slots, 3).first()["capacity"] == best
    assert sharding.shard(empty, 4).count() == 0


def test_no_shard_stays_empty_beside_a_large_group(spark):
    for sizes, shards in (([3] * 20 + [60] + [3] * 20, 8), ([90, 30] + [1] * 30, 6), ([1] * 5, 4)):
        slots = spark.createDataFrame(list(enumerate(sizes)), "slot long, bytes long").coalesce(1)
        firsts = sharding.even_cuts(slots, shards)
        loads = [sum(sizes[a:b]) for a, b in zip(firsts, [*firsts[1:], len(sizes)])]
        assert len(firsts) == shards and firsts[0] == 0 and min(loads) > 0
        assert max(loads) == sharding.smallest_capacity_cuts(slots, shards).first()["capacity"]
    assert sorted(loads) == [1, 1, 1, 2]


def test_language_model_beats_uniform_and_base_scores_match_counts(spark, docs, empty):
    rows = suffix_tree_lm.score_texts(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), F.col("doc_id") % 5 != 1).collect()
    tokens = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in enumerate(_texts())}
    counts = {}
    for i, words in tokens.items():
        for w in words if i % 5 != 1 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for row in rows:
        expected = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in tokens[row.doc_id])
        assert row.base_score == pytest.approx(expected, rel=1e-9)
        assert (row.n_tokens, row.train_tokens) == (len(tokens[row.doc_id]), total)
        assert row.n_known == sum(w in counts for w in tokens[row.doc_id])
    held_out = [r for r in rows if not r.trained]
    assert sum(r.score for r in held_out) > sum(-math.log10(257) * len(suffix_tree_lm.stream(_texts()[r.doc_id])) for r in held_out)
    assert suffix_tree_lm.score_texts(empty, F.lit(True)).count() == 0


def _scores_of_next_bytes(spark, texts, times=1):
    """The probabilities of all 256 next bytes by the context that came before, in some training texts."""
    strings = suffix_tree_lm.strings(np.frombuffer(b"".join(map(suffix_tree_lm.stream, texts)), np.uint8)).astype(np.int64)
    string, n = np.unique(strings, return_counts=True)
    counted = dict.fromkeys(((string >> 8)[:, None] * 256 + np.arange(256)).ravel().tolist(), 0) | dict(zip(string.tolist(), (n * times).tolist()))
    rows = suffix_tree_lm.string_scores(spark.createDataFrame(list(counted.items()), "item long, n long")).collect()
    chances = {}
    for row in rows:
        chances.setdefault(row.string >> 8, {})[row.string & 255] = 10**row.score
    return chances


def test_next_byte_chances_sum_to_one(spark):
    for times in (1, 50):
        for chances in _scores_of_next_bytes(spark, ["the then than", "other thing"], times).values():
            assert len(chances) == 256
            assert sum(chances.values()) == pytest.approx(1, abs=1e-4)


def test_contexts_stay_in_a_larger_corpus(spark):
    # Made-up words: after "quartz" always comes "y", however much other text there is.
    common = ["".join(chr(97 + (i * k) % 26) for k in (1, 3, 5, 7)) for i in range(1, 26)]
    chances = _scores_of_next_bytes(spark, ["quartzy"] * 100 + [" ".join(common)] * 200_000)
    assert chances[int.from_bytes(b"quartz")][ord("y")] > 0.9


def test_scores_do_not_depend_on_the_held_strings(docs, monkeypatch):
    scores = lambda: sorted((r.doc_id, round(r.score, 2)) for r in suffix_tree_lm.score_texts(docs.where("doc_id is not null"), F.col("doc_id") % 5 != 1).collect())
    held = scores()
    monkeypatch.setattr(suffix_tree_lm, "HELD_STRINGS", 100)
    for (one, score), (other, joined) in zip(held, scores(), strict=True):
        assert (one, score) == (other, pytest.approx(joined, abs=0.05))


def test_scoring_stores_each_string_once(spark):
    # Made-up words, so that most strings of the texts differ.
    words = np.random.default_rng(5).integers(97, 123, (40_000, 6), np.uint8)
    texts = [b" ".join(map(bytes, part)).decode() for part in np.split(words, 40)]
    distinct = len(np.unique(suffix_tree_lm.strings(np.frombuffer(b"".join(map(suffix_tree_lm.stream, texts)), np.uint8))))
    stored = lambda: sum(f.stat().st_size for f in Path(shared_dir(spark).removeprefix("file:")).rglob("*") if f.is_file())
    before = stored()
    assert suffix_tree_lm.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.lit(True)).count() == 40
    assert 0 < stored() - before < 22 * distinct


def test_repeated_lines_go_and_first_ones_stay(spark, docs, empty):
    long = "a line that is long enough to count as a repeated passage on its own"
    rows = [(1, f"start\n{long}\nend"), (2, f"{long}\nother"), (3, "w\nx\ny\nz and some more text here to make the run of lines long enough!"), (4, "w\nx\ny\nz and some more text here to make the run of lines long enough!\nnew"), (5, "start\nfresh"), (6, None)]
    kept = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in kept} == {
        1: (rows[0][1], 0), 2: ("other", 1), 3: (rows[2][1], 0), 4: ("new", 4), 5: ("start\nfresh", 0), 6: (None, 0)
    }
    assert line_dedup.remove_repeated_lines(docs).count() == docs.count()
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_every_repeated_run_of_lines_goes_whatever_stands_around_it(spark):
    """Lists of a few common lines, against all pairs of runs."""
    rng = random.Random(4)
    common = [f"item {k} " + "x" * rng.choice([0, 4, 9, 30, 60]) for k in range(9)]
    lists = [[rng.choice(common) for _ in range(rng.randint(0, 14))] for _ in range(25)]
    shared = [common[k % 9] + str(k) for k in range(12)]
    lists += [rng.sample(shared, 12) for _ in range(30)] + [shared, shared + ["new"]]
    kept = line_dedup.remove_repeated_lines(spark.createDataFrame([(i, "\n".join(l)) for i, l in enumerate(lists)], "doc_id long, text string")).collect()
    seen = set()
    for row in sorted(kept):
        lines, gone = lists[row.doc_id], set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if sum(map(len, run)) >= line_dedup.LEAST_CHARS:
                    if run in seen:
                        gone |= set(range(start, end))
                    seen.add(run)
        assert row.text == "\n".join(line for i, line in enumerate(lines) if i not in gone)
    assert {r.doc_id: r.text for r in kept}[len(lists) - 1] == "new"


def test_repeated_strings_match_a_search_of_all_starts(docs, empty):
    rows = suffix_dedup.remove_repeats(docs.dropDuplicates(["doc_id"])).collect()
    seen = set()
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id)):
        data, gone = (row.text or "").encode(), set()
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone |= set(range(at, at + 100))
            seen.add(data[at : at + 100])
        assert row.kept == bytes(b for i, b in enumerate(data) if i not in gone)
        assert sum(s.length for s in row.spans) == len(gone)
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_similar_documents_match_all_pairs(docs, empty):
    rows = ngram_join.similar_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    sets = {}
    for i, text in enumerate(_texts()):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert any(i != g for i, g in group.items())
    assert ngram_join.similar_documents(empty).count() == 0


def test_quality_counts_and_verdicts(spark, empty):
    assert quality.repeated_words(b"a b c d a b c".split()) == 6
    assert quality.repeated_words(b"a a a a".split()) == 4
    rng = random.Random(3)
    good = [(i, " ".join(rng.choice(["sun", "moon", "star", "sky", "cloud", "rain"]) + str(rng.randint(0, 99)) for _ in range(80)), "en", "a") for i in range(40)]
    junk = [(90, "%%% ".join(t for t in good[0][1].split()), "en", "a"), (91, good[1][1].upper(), "en", "a"), (92, "too short", "en", "a"), (93, "same words again " * 30, "en", "a"), (94, None, None, None)]
    rows = quality.judge(spark.createDataFrame(good + junk, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in rows if not r.kept} == {90, 91, 92, 93, 94}
    assert quality.judge(empty).count() == 0


def test_a_long_text_may_repeat_a_few_lines(spark):
    # Made-up texts: 400 different lines, eight of them twice, and a short text of mostly one line.
    line = lambda i: f"item {i} costs {i * 7} and weighs {i * 3}"
    texts = ["\n".join(map(line, [*range(k, k + 400), *range(k, k + 8)])) for k in (0, 1000)]
    texts += ["\n".join(map(line, range(k, k + 20))) for k in range(5000, 6000, 50)] + ["\n".join(map(line, [*range(9000, 9012), *[9000] * 15]))]
    rows = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.judge(rows).collect() if not r.kept} == {len(texts) - 1}


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "LEAF", 40)  # so that small rows fill several leaves
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 16))
    vectors = [(c + 0.1 * rng.standard_normal(16)).tolist() for c in centres for _ in range(4)] + [centres[0].tolist()] * 3
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0], None), (904, [], 0)]
    found = {r.vec_id: r for r in vector_dedup.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(rows)) % 2
    linked = (units @ units.T >= 0.93) & (label[:, None] == label[None, :]) & ~np.eye(len(rows), dtype=bool)
    links = sum(found[i].n_links for i in range(len(rows)))
    assert 0.9 * linked.sum() <= links <= linked.sum()
    assert all(found[i].n_links <= linked[i].sum() for i in range(len(rows)))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 905))


def test_digest_of_ids_is_stable(spark):
    path = _tokenizer("byte_bpe_50k.json")
    row = byte_bpe.encode(spark.createDataFrame([("the end",)], "text string"), path).select(F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)).first()
    from tokenizers import Tokenizer

    ids = Tokenizer.from_file(path).encode("the end", add_special_tokens=False).ids
    assert row[0] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
