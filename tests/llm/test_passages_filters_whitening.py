"""Repeated passages, the filter audit and whitening against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from merchflow.llm import filter_audit, substring_dedup, whitening
from merchflow.llm.bidiagonal import right_singular_vectors

WORDS = [a + b for a in "ba ce di fo gu ka le mi no pu".split() for b in "ran tel sim vok nud".split()]


# Repeated passages -----------------------------------------------------------------------------

def _passage_documents() -> list[tuple]:
    rng = random.Random(3)

    def words(n: int) -> list[str]:
        return [rng.choice(WORDS) for _ in range(n)]

    shared, other, few = words(200), words(60), ["ha"] * 130
    texts = [
        words(30) + shared[:90] + words(40),
        shared + words(20),
        words(5) + shared[40:89] + words(70),  # 49 words: too few
        words(5) + shared[40:90] + words(70),  # 50 words
        shared[100:160] + other + shared[20:75],
        other + other,
        few,
        few[:70] + words(10) + few[:60],
        [],
        shared[:49],
        words(3) + other[:55] + ["Ünï", "x y"] + shared[60:120],
    ]
    texts += [words(8) + shared[rng.randrange(100):][: rng.randrange(45, 100)] + words(9) for _ in range(40)]
    rows = [(i * 3, " \n\t".join(t) + " " * (i % 3)) for i, t in enumerate(texts)]
    rows += [(500, None), (501, " \t "), rows[1], (None, " ".join(shared)), (None, " ".join(words(60)))]
    rows += [(600, " ".join(other)), (600, " ".join([*other, *words(5)]))]  # two texts under one id
    rows += [(700, " ".join(words(10) + ["ba"] * 30_000 + few))]
    return rows


def _kept_by_brute_force(rows: list[tuple], window: int) -> Counter:
    place = [(2**63 if i is None else i, (t or "").encode().split()) for i, t in rows]
    first: dict = {}
    for i, words in place:
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            first[key] = min(first.get(key, i), i)
    result = Counter()
    for (i, words), (doc_id, _) in zip(place, rows, strict=True):
        gone = np.zeros(len(words), dtype=bool)
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < i:
                gone[k : k + window] = True
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()
        result[doc_id, len(words), int(gone.sum()), kept] += 1
    return result


def test_repeated_passages_equal_brute_force(spark):
    rows = _passage_documents()
    documents = spark.createDataFrame([(i, t, 1, "p", 2) for i, t in rows], "doc_id long, text string, start int, path string, source int")
    found = Counter(tuple(r) for r in substring_dedup.without_repeats(documents.repartition(5)).collect())
    assert found == _kept_by_brute_force(rows, 50)


def test_spans_hold_the_same_words_at_their_source(spark):
    rows = [r for r in _passage_documents() if r[0] is not None and r[0] < 600]
    texts = {i: (t or "").encode().split() for i, t in rows}
    spans = substring_dedup.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert spans
    for s in spans:
        here = texts[s.doc_id][s.start : s.start + s.n_words]
        assert s.source_id < s.doc_id and len(here) == s.n_words >= 50
        assert here == texts[s.source_id][s.source_start : s.source_start + s.n_words]


def test_no_documents_no_passages(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.without_repeats(empty).count() == 0
    assert substring_dedup.repeated_spans(empty).count() == 0


# Filter audit ----------------------------------------------------------------------------------

def _filter_documents() -> list[tuple]:
    rng = random.Random(7)
    texts = [None, "", " \n", "short", "$", "LOUD WORDS", " ".join(WORDS * 2), " ".join(WORDS * 3), " ".join(map(str, range(150)))]
    texts += [" ".join(map(str, range(100))) + s for s in ("", " #", " " + "A" * 60)]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(200)]
    return [*rows, rows[0], rows[5], (None, "short", "en"), (None, "only without an id", "en")]


def _failed(text: str) -> str:
    words = text.encode().split()
    failed = "A" if len(words) < 100 else ""
    failed += "B" if 100 * len(set(words)) < 80 * len(words) else ""
    failed += "C" if 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text) else ""
    return failed + ("D" if set(text) & set("#$%&*|") else "")


def test_filter_audit_equals_running_every_order(spark):
    rows = _filter_documents()
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 200, 4)] + [(4, None, None), (8, 1, 1)]
    marks: dict = {}
    for i, quality, toxic in labels:
        good, bad = marks.get(i, (False, False))
        marks[i] = (good or quality == 1, bad or toxic == 1)
    first: dict = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    judged = []
    for i, text, lang in rows:
        text = text or ""
        copy = text in first and (i is None or first[text] < i)
        judged.append((lang or "", _failed(text) + "E" * copy, *marks.get(i, (False, False))))

    expected = {}
    for order in map("".join, permutations("ABCDE")):
        for part in {j[0] for j in judged}:
            left = [j for j in judged if j[0] == part]
            everything = left
            for step, name in enumerate(order, 1):
                out = [j for j in left if name in j[1]]
                left = [j for j in left if name not in j[1]]
                failing = sum(name in j[1] for j in everything)
                expected[part, order, step] = [
                    len(left), len(out), failing - len(out), sum(j[1] == name for j in everything),
                    sum(j[2] for j in out), sum(j[3] for j in out),
                ]
    share = Counter()
    for (part, order, step), counts in expected.items():
        share[part, order[step - 1]] += counts[1]

    documents = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, lang string, mask int, n int")
    found = filter_audit.filter_interactions(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(found) == len(expected)
    for r in found:
        assert list(r)[3:] == [*expected[r.part, r.filter_order, r.step], share[r.part, r.filter_order[r.step - 1]]]


def test_no_documents_no_audit(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.filter_interactions(documents, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


# Whitening -------------------------------------------------------------------------------------

@pytest.mark.parametrize("name", ["random", "graded", "equal values", "clustered values", "low rank"])
def test_singular_vectors(name):
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.standard_normal((24, 24)))[0]
    matrix = {
        "random": rng.standard_normal((24, 24)),
        "graded": rng.standard_normal((24, 24)) * np.logspace(0, -9, 24),
        "equal values": np.diag([3.0] * 10 + [1.0] * 14),
        "clustered values": np.diag(np.repeat([3.0, 2.0, 1.0], 8) + np.arange(24) * 1e-13) @ turn,
        "low rank": rng.standard_normal((24, 10)) @ rng.standard_normal((10, 24)),
    }[name]
    values, vectors = right_singular_vectors(matrix, 10)
    assert np.allclose(values, np.linalg.svd(matrix)[1] ** 2, rtol=1e-12, atol=1e-13 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(10), atol=1e-12)
    assert np.allclose(matrix.T @ matrix @ vectors, vectors * values[:10], atol=1e-12 * values[0])


def test_whitening_equals_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).round(3).tolist()
    vectors += [vectors[0]] * 100
    rows = list(enumerate(vectors)) + [(None, vectors[1]), (7, vectors[7])]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 6), (904, [float("-inf")] * 6), (905, [1.0])]
    table = spark.createDataFrame([(*r, 5, 0) for r in rows + odd], "vec_id long, embedding array<double>, n int, x int")
    found = whitening.whiten(table.repartition(7), components=4).toPandas()
    assert len(found) == 4 * len(rows) and found.identity_error.max() < 1e-12 and found.identity_error.nunique() == 1

    on_grid = {i: np.floor(64 * np.array(v)).astype(int) + 1_000_000 for i, v in rows}
    fit = np.array(sorted({tuple(x) for x in on_grid.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    for j in range(1, 5):
        part = found[(found.component == j) & found.vec_id.notna()]
        x = np.array([on_grid[i] for i in part.vec_id])
        expected = (x - sums / n) @ directions[:, -j] / variances[-j] ** 0.5
        assert np.allclose(part.whitened * np.sign(part.whitened @ expected), expected, atol=1e-9)
        assert np.allclose(part.explained, variances[-j] / variances.sum())
        assert (part.deviation == ((n * x - sums) ** 2).sum(axis=1)).all() and (part.n == n).all()


def test_vectors_without_variance_give_no_directions(spark):
    for rows in ([], [(1, [0.5, 0.5])] * 3):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0
    line = spark.createDataFrame([(i, [float(i), 1.0, 2.0 * i]) for i in range(20)], "vec_id long, embedding array<float>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
