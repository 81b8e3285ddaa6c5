"""Classifiers, vector search, web archives and token counts."""

from __future__ import annotations

import gzip
import os
import random
from collections import Counter as Bag

import numpy as np
import pytest

from tillroll.llm import quality, toxicity, warc
from tillroll.llm.hashing import CHUNK_BYTES, WHITE_SPACE, words_of_texts
from tillroll.llm.labelled import held_out, training_texts
from tillroll.llm.neighbours import _shelves, nearest_neighbours
from tillroll.llm.token_counts import Counter, SegmentTree, apply_edits, count_tokens, redactions


def test_word_hashes_do_not_depend_on_place():
    texts = [b"a Bc  d", None, b"", b"x " * CHUNK_BYTES, b"bc\td a", b"y" * (CHUNK_BYTES + 5) + b" a"]
    got = dict(words_of_texts(texts, WHITE_SPACE))
    assert [len(got[i]) for i in range(6)] == [3, 0, 0, CHUNK_BYTES, 3, 2]
    assert got[0].tolist() == [got[4][2], got[4][0], got[4][1]] and got[5][1] == got[0][0]


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: insults mark toxic ones, shouting marks poor ones."""
    draw = random.Random(11)
    docs, labels = [], []
    for i in range(900):
        words = ["".join(draw.choice(["ta", "ri", "mo", "ne"]) for _ in range(draw.randint(1, 4))) for _ in range(draw.randint(20, 120))]
        toxic, good = draw.random() < 0.3, draw.random() < 0.6
        for _ in range(3 * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(["wretch", "wretched", "fiend", "fiendish"]))
        text = " ".join(words)
        docs.append((i, text if good else text.upper() + "!!"))
        labels.append((i, int(good), int(toxic)))
    docs += [(None, None), (900, ""), (901, "word " * 30_000), (5, docs[5][1])]
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_classifiers_are_right_on_held_out_texts(labelled, label):
    docs, labels = labelled
    examples = training_texts(docs, labels, label, 400)
    if label == "quality":
        scored, cut = quality.score_quality(docs, quality.train_quality(examples)), 0.5
    else:
        scored, cut = toxicity.score_toxicity(docs, toxicity.train_toxicity(examples)), toxicity.THRESHOLD
    assert scored.where("score between 0 and 1").count() == docs.count()
    rows = scored.where(held_out()).join(labels, "doc_id").collect()
    assert np.mean([(r.score >= cut) == r[label] for r in rows]) > 0.93


def test_classifiers_without_examples_score_all_rows(labelled):
    docs, labels = labelled
    examples = training_texts(docs, labels.where("false"), "toxic", 10)
    net = toxicity.train_toxicity(examples)
    assert toxicity.score_toxicity(docs, net).count() == docs.count()
    assert quality.score_quality(docs, quality.train_quality(examples)).count() == docs.count()
    assert toxicity.drop_toxic(docs, net).columns == docs.columns


def test_toxic_texts_are_dropped_few_at_a_time(spark, monkeypatch):
    """The stand-in score is toxic only where a worker holds more than 256 of the made-up texts at once."""
    monkeypatch.setattr(toxicity, "_scores", lambda texts, net, tables: np.full(len(texts), float(len(texts) > 256)))
    docs = spark.range(0, 1000, 1, 1).selectExpr("id AS doc_id", "concat('made up ', id) AS text")
    assert toxicity.drop_toxic(docs, toxicity.fit([], np.zeros(0))).count() == 1000


def test_factorisation_machine_scores_all_pairs():
    draw = np.random.default_rng(2)
    model = quality.FactorisationMachine(draw.normal(size=(10, 4)), 0.3)
    numbers, values = np.array([1, 4, 7]), np.array([0.5, 2.0, -1.0])
    want = 0.3 + values @ model.table[numbers, 0] + sum(
        values[i] * values[j] * (model.table[numbers[i], 1:] @ model.table[numbers[j], 1:]) for i in range(3) for j in range(i))
    assert model.scores(numbers, values, np.zeros(1, int))[0][0] == pytest.approx(want)


def test_network_gradients_match_differences():
    draw = np.random.default_rng(0)
    net = toxicity._empty_network(1)
    for name in ("vectors", "enter", "offset", "recur", "look", "leave", "bias"):
        setattr(net, name, getattr(net, name).astype(float) + draw.normal(0, 0.1, getattr(net, name).shape))
    inputs, labels = draw.integers(0, 50, (3, 6, 3)), np.array([1.0, 0, 1])
    slope, _ = toxicity.slopes(net, inputs, labels)
    loss = lambda: np.log1p(np.exp(-toxicity.slopes(net, inputs, labels)[1] * (2 * labels - 1))).mean()
    for name in ("enter", "offset", "recur", "look", "leave", "bias"):
        values, at = getattr(net, name), tuple(draw.integers(0, n) for n in getattr(net, name).shape)
        held = values[at]
        values[at] = held + 0.01
        above = loss()
        values[at] = held - 0.01
        assert (above - loss()) / 0.02 == pytest.approx(slope[name][at], abs=2e-4)
        values[at] = held


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 8))
    vectors = [(i, (centres[i % 12] + 0.3 * draw.normal(size=8)).tolist()) for i in range(1500)]
    vectors += [(1500 + i, vectors[0][1]) for i in range(60)]
    odd = [(2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8), (2060, [None] * 8), (2080, [1.0]), (None, vectors[1][1])]
    got = nearest_neighbours(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"), "vec_id % 20 = 0").collect()
    ids, table = np.array([v[0] for v in vectors]), np.array([v[1] for v in vectors])
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got}
    hits = total = 0
    for at in np.flatnonzero(ids % 20 == 0):
        scores = np.where(ids == ids[at], -np.inf, table @ table[at])
        want = ids[np.lexsort((ids, -scores.round(10)))][:20]
        mine = [found[ids[at], rank] for rank in range(1, 21)]
        assert all(score == pytest.approx(table[np.flatnonzero(ids == i)[0]] @ table[at]) for i, score in mine)
        assert mine == sorted(mine, key=lambda m: (-m[1], m[0]))
        hits, total = hits + len(set(want) & {i for i, _ in mine}), total + 20
    assert len(found) == total and hits / total >= 0.9
    few = nearest_neighbours(spark.createDataFrame(vectors[:3], "vec_id long, embedding array<double>"), "vec_id = 0").collect()
    assert {r.vec_id for r in few} == {1, 2}
    assert nearest_neighbours(spark.createDataFrame(odd[:4], "vec_id long, embedding array<double>"), "true").collect() == []


def test_pages_read_back_from_archives(spark):
    pages = [(1, "u", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "x\r\ny", None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\n\x00"), (6, "u", "z" * 300_000)]
    rows = {r.page_id: r for r in warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [(rows[i].record_type, rows[i].refers_to) for i in range(1, 7)] == [
        ("revisit", 2), ("response", None), ("revisit", 4), ("response", None), ("response", None), ("response", None)]
    for number, _, html in pages:
        body = (html or "").encode()
        assert (rows[number].payload_bytes, rows[number].payload_digest) == (len(body), warc.digest(body))


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_goes_on_after_damage(packed):
    records = [warc.build_record(i, "u", os.urandom(400), "", None, "2025-01-01T00:00:00Z") for i in range(6)]
    stored = [warc.compress(r) if packed else r for r in records]
    # Deliberately corrupted here: bytes inside the third record, junk after the fourth, a cut end.
    broken = bytearray(stored[2])
    broken[300:310] = b"\x00" * 10
    data = b"".join([*stored[:2], bytes(broken), stored[3], b"junk", stored[4], stored[5][:-9]])
    found = list(warc.salvage(data))
    assert [r["record_id"] for r in found if not r.get("problem")] == ["0", "1", "3", "4"]
    gaps = [(r["start"], r["end"]) for r in found if r.get("problem")]
    third, fifth = sum(map(len, stored[:2])), sum(map(len, stored[:4]))
    assert gaps == [(third, third + len(stored[2])), (fifth, fifth + 4), (len(data) - len(stored[5]) + 9, len(data))]
    if packed:
        assert gzip.decompress(b"".join(stored)) == b"".join(records)


@pytest.fixture(scope="module")
def ranks() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_edited_counts_equal_fresh_ones(ranks):
    counter, draw = Counter(ranks), random.Random(8)
    text = lambda longest: "".join(draw.choice(" ab'st1\n ,é") for _ in range(draw.randint(0, longest)))
    for _ in range(400):
        now = text(draw.choice([3, 60, 900]))
        tree = SegmentTree(*counter.blocks(now))
        for _ in range(4):
            start = draw.randint(0, len(now))
            now = tree.edit(now, start, draw.randint(start, len(now)), text(8), counter)
            assert (tree.chars[1], tree.tokens[1]) == (len(now), sum(counter.blocks(now)[1]))


def test_redacted_documents_are_counted_again(spark, ranks):
    # Made-up addresses and numbers.
    texts = [None, "", "mail ann@example.org or +00 123 456 7890 now", "nothing here", "é a.b@example.com" * 3, "word " * 5000 + "x@example.org"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = count_tokens(docs, ranks)
    edited = apply_edits(counted.withColumn("edits", redactions(counted["text"])), ranks).collect()
    counter = Counter(ranks)
    assert Bag(r.doc_id for r in edited) == Bag(range(6))
    for r in edited:
        assert "example" not in (r.text or "") and r.n_tokens == sum(counter.blocks(r.text or "")[1])
    last = next(r for r in edited if r.doc_id == 5)
    assert last.text.endswith("[redacted]") and 0 < last.n_encoded < 200


def test_long_runs_of_digits_are_redacted(spark):
    """A made-up text has more digits in a row than a recursive match has stack for."""
    digits = spark.range(1).selectExpr("concat('no. ', repeat('7', 50000), ' end') AS text")
    (edits,), = digits.select(redactions(digits["text"])).collect()
    assert [tuple(edit) for edit in edits] == [(4, 50004, "[redacted]")]


def test_equal_scores_come_by_smaller_id(spark):
    """Different vectors may score the same; the smallest ids must win, also across shelves."""
    draw = np.random.default_rng(3)
    rows = [(0, [1.0, 0.0, 0.0], "x")] + [(i, [0.5, *map(float, draw.normal(size=2))], "x") for i in range(1, 400)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, leaf string")
    found = nearest_neighbours(vectors, "vec_id = 0", recall=1.0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, 0.5) for i in range(1, 21)]


def test_shelves_hold_neighbouring_leaves_or_parts_of_one():
    assert _shelves({3: 100, 5: 3000, 6: 2000, 9: 10_000, 10: 5}) == {3: (0, 1), 5: (0, 1), 6: (1, 1), 9: (2, 3), 10: (5, 1)}


def test_windows_span_the_cuts_of_long_texts():
    """A long text scores as if it were read at once."""
    draw = np.random.default_rng(7)
    words = np.array([b"ab", b"cde", b"fghij", b"klmnopq", b"x"])
    texts = [b" ".join(draw.choice(words, count)) for count in (3, 700_000, 40, 400_000, 0)]
    assert sum(len(t) > CHUNK_BYTES for t in texts) == 2
    net = toxicity._empty_network(3)
    net.vectors[:-1] = draw.normal(size=net.vectors[:-1].shape)
    net.leave[:] = draw.normal(size=net.leave.shape)
    tables = net.tables()
    want = []
    for text in texts:
        inputs = np.concatenate([part for _, _, part in toxicity.word_inputs([text])])
        places, _ = toxicity.windows(np.array([len(inputs)]))
        want.append(max(toxicity.window_scores(net, inputs, places[at:at + 4096], tables).max() for at in range(0, len(places), 4096)))
    assert np.allclose(toxicity._scores(texts, net, tables), 1 / (1 + np.exp(-np.array(want) - net.shift)), atol=1e-6)
