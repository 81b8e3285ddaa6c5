"""Personal data, word use of sources and vector clusters, against plain Python on small rows made for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import personal_data, source_audit
from tillroll.llm.lookup_clusters import cluster_vectors
from tillroll.llm.personal_data import KINDS, exact_spans, find_personal_data, train_field
from tillroll.llm.source_audit import audit_sources

DOCS = "doc_id long, text string, lang string, source string, spans string, term string, value string, rank int"

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """The patterns as they are written, one search each."""
    found = []
    for kind, pattern in enumerate(PATTERNS.values()):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            if (kind == 0 or kind == 1 and all(int(part) <= 255 for part in m[0].split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and total % 10 == 0 or kind == 3 and 9 <= len(digits) <= 15):
                found.append((m.start(), m.end(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


def card(draw: random.Random) -> str:
    """An invented number that passes the check sum."""
    digits = "4" + "".join(draw.choice("0123456789") for _ in range(14))
    return next(digits + d for d in "0123456789" if personal_data.passes_luhn(digits + d))


@pytest.fixture(scope="module")
def private_texts() -> list[str]:
    """Invented contact details in invented sentences; none belongs to anybody."""
    draw = random.Random(3)
    texts = []
    for _ in range(400):
        number = f"+1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"
        made = [number, card(draw), f"ab.{draw.randint(1, 99)}@mail.example.com", ".".join(str(draw.randint(0, 255)) for _ in range(4))]
        texts.append(f"so {draw.choice(made)} and {draw.choice(['one', 'two'])} {draw.choice(made)} ok.")
    return texts


def test_fast_patterns_match_the_plain_ones(private_texts):
    draw = random.Random(4)
    parts = ["@", ".", "a", "b-c", "%", "1", "22", "255", "256", "003", " ", "-", "+", "(", ")", "é", "1.2.3.4", "x@y.z", "4111 1111 1111 1111", "+61 2 5550 1234", "\n", "٣"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 30))) for _ in range(20_000)]
    for text in texts + private_texts:
        assert exact_spans(text) == plain_spans(text), text


def test_best_runs_match_all_choices():
    draw = random.Random(6)
    for _ in range(300):
        scored = [(i := draw.randrange(6), draw.randint(i + 1, 6), draw.randrange(4), draw.uniform(-1, 3)) for _ in range(draw.randint(0, 7))]
        best = 0.0
        for chosen in range(1 << len(scored)):
            some = sorted(s for at, s in enumerate(scored) if chosen >> at & 1)
            if all(a[1] <= b[0] for a, b in zip(some, some[1:], strict=False)):
                best = max(best, sum(s[3] for s in some))
        found = personal_data.best_runs(6, scored)
        score = {}
        for i, j, kind, value in scored:
            score[i, j, kind] = max(value, score.get((i, j, kind), value))
        assert math.isclose(sum(score[run] for run in found), best, abs_tol=1e-9)


def test_context_finds_what_patterns_merge(spark, private_texts):
    draw = random.Random(9)
    merged = [f"pay +1 (314) 555-{draw.randint(1000, 9999)} {card(draw)} now" for _ in range(50)]
    plain = [f"on 2021-03-{draw.randint(10, 28)} 12:30 we sold {draw.randint(100, 999)},{draw.randint(100, 999)} of {draw.randint(1, 9)}.{draw.randint(0, 9)}" for _ in range(200)]
    texts = [None, "", *private_texts, *merged, *plain, merged[0]]
    docs = spark.createDataFrame([(i, text, "", "", "x", "x", "x", 1) for i, text in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in find_personal_data(docs, train_field(docs)).collect()}
    assert len(found) == len(texts)
    both = 0
    for i, text in enumerate(texts):
        base = [f"{KINDS[kind]}:{a}:{b}" for a, b, kind in plain_spans(text or "")]
        assert found[i].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [found[i][f"n_{kind}"] for kind in KINDS] == [sum(s.startswith(kind) for s in base) for kind in KINDS]
        spans = found[i].spans.split(",") if found[i].spans else []
        assert set(base) <= set(spans) and len(spans) == len(base) + found[i].n_added
        if text in merged:
            at = text.index(" ", 20)
            both += spans == [f"phone:4:{at}", f"card:{at + 1}:{len(text) - 4}"]
        if text in plain:
            assert not spans, text
    assert both >= 0.9 * (len(merged) + 1)


def test_long_runs_of_digits_take_time_in_proportion(private_texts):
    field = personal_data.fit(personal_data.invented_lines([(kind, text[a:b]) for text in private_texts for a, b, kind in exact_spans(text)], 300))
    long_text = "12 34 " * 20_000 + " ".join(private_texts * 5)
    assert len(field.added_spans(long_text, exact_spans(long_text))) < 50_000


def test_personal_data_of_no_documents(spark):
    docs = spark.createDataFrame([], DOCS)
    assert find_personal_data(docs, train_field(docs)).collect() == []
    assert find_personal_data(spark.createDataFrame([(1, "a (at) b.example 1234567890")], "doc_id long, text string"), train_field(docs)).first().spans == ""


def divergences(rows: list[tuple], top: int) -> Counter:
    """The audit of small rows, one number at a time."""
    groups, held, seen = defaultdict(set), defaultdict(Counter), defaultdict(set)
    for at, (_, text, lang, source, *_) in enumerate(rows):
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            held[lang, source][term] += 1
            held[lang, None][term] += 1
            seen[lang, term].add(at)
    want = Counter()
    for lang, sources in groups.items():
        kept = [term for term in held[lang, None] if len(seen[lang, term]) >= 3]
        share = {s: {t: 1 + 10**9 * (held[lang, s][t] + 1) // (sum(held[lang, s][k] for k in kept) + len(kept)) for t in kept} for s in [*sources, None]}
        value = lambda p, q: (p - q) ** 2 // q
        for source in sources:
            pairs = [(-sum(value(share[source][t], share[o][t]) for t in kept), o.encode()) for o in sources - {source}]
            terms = [(-value(share[source][t], share[None][t]), t.encode()) for t in kept if held[lang, source][t] and share[source][t] > share[None][t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                want.update((lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(items)[:most], 1))
    return want


def test_source_audit_matches_counting(spark):
    draw = random.Random(8)
    words = ["a", "The", "the", "été", "ÉTÉ", "x1y", "abcdefgh", "abcdefghi", "abcdefghij", "don't", "z" * 70 + "a", "z" * 70 + "b", "\0", "語"]
    rows = [(i, " ".join(draw.choice(words) for _ in range(draw.choice([0, 1, 5, 40]))), draw.choice(["en", "de", None]), draw.choice(["s", "t", "é", None]), "x", "x", "x", 1)
            for i in range(60)]
    rows += [rows[3], (None, None, "fr", "alone", "x", "x", "x", 1), (9, "once", "en", "no kept terms", "x", "x", "x", 1), (9, "9 - 9", "nl", "a", "x", "x", "x", 1), (9, "", "nl", "b", "x", "x", "x", 1)]
    found = audit_sources(spark.createDataFrame(rows, DOCS), top_terms=4)
    got, want = Counter(map(tuple, found.select("lang", "source", "part", "item", "value", "rank").collect())), divergences(rows, 4)
    assert sorted((got - want).elements()) == sorted((want - got).elements()) == []
    assert audit_sources(spark.createDataFrame([], DOCS)).collect() == []


def test_terms_of_slices_add_up(monkeypatch):
    """Texts longer than a slice are counted whole, and once as a document."""
    import pyarrow as pa

    monkeypatch.setattr(source_audit, "SLICE_BYTES", 50)
    draw = random.Random(2)
    texts = [" ".join(draw.choice(["Ab", "abc", "é", "abcdefghijk"]) for _ in range(n)) for n in (0, 3, 400, 1, 0, 30)]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 6), pa.array(list("aabbab")), pa.array([t.encode() for t in texts], pa.binary())], ["lang", "source", "text"])
    held, docs = Counter(), Counter()
    for part in source_audit._count_terms(iter([batch])):
        for row in part.to_pylist():
            held[row["source"], row["term"]] += row["held"]
            docs[row["source"], row["term"]] += row["docs"]
    want = [(source, word.lower()) for source, text in zip("aabbab", texts, strict=True) for word in text.split()]
    assert held == Counter(want)
    assert docs == Counter(pair for source, text in zip("aabbab", texts, strict=True) for pair in {(source, word.lower()) for word in text.split()})


def test_sorted_pointers_match_sorted_terms():
    draw = random.Random(1)
    terms = ["".join(draw.choice("ab") for _ in range(draw.choice([1, 2, 8, 9, 17, 64, 65, 90]))) for _ in range(3000)]
    terms += terms[:500]
    data = " ".join(terms).encode() + bytes(8)
    lengths = np.array([len(t) for t in terms])
    starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    order, begins = source_audit.sort_terms(data, starts, lengths)
    assert order.tolist() == sorted(range(len(terms)), key=lambda i: (terms[i], i))
    ordered = [terms[i] for i in order]
    assert begins.tolist() == [i == 0 or ordered[i] != ordered[i - 1] for i in range(len(terms))]


def plain_clusters(rows: list[tuple]) -> Counter:
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in kept[:16]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), at) for at, c in enumerate(centres))
    for _ in range(3):
        parts = defaultdict(list)
        for _, v in kept:
            parts[near(v)[1]].append(v)
        centres = [[sum(column) // len(parts[at]) for column in zip(*parts[at], strict=True)] if at in parts else c for at, c in enumerate(centres)]
    found = [(i, *near(v)[::-1]) for i, v in kept]
    within = Counter()
    for _, cluster, distance in found:
        within[cluster] += distance
    return Counter((i, c, d, within[c], sum(within.values()), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()) for i, c, d in found)


@pytest.mark.parametrize("count", [0, 5, 300])
def test_clusters_match_plain_rounds(spark, count):
    draw = np.random.default_rng(count)
    rows = [(i, [float(np.float32(x)) for x in draw.normal(draw.integers(3), 0.3, 64)], 1, "x") for i in range(count)]
    if count > 5:
        bad = [None, [], [1.0] * 63, [None] * 64, [float("nan")] * 64, [float("inf")] * 64]
        rows += [(1000 + i, vector, 1, "x") for i, vector in enumerate(bad)] + [rows[0], rows[0], (3, rows[7][1], 1, "x"), (2000, [0.0] * 64, 1, "x"), (2001, [900.5] * 64, 1, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int, point string")
    assert Counter(map(tuple, cluster_vectors(vectors).collect())) == plain_clusters(rows)
