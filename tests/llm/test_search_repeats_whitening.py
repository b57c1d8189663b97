"""Ranked search, repeated passages and whitening against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from llm_rows import frame, words
from roadlake.llm.ranked_search import search
from roadlake.llm.repeated_passages import remove_repeats, repeat_groups
from roadlake.llm.whitening import count_below, leading_eigenpairs, whiten

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain_search(docs, items, top=10):
    """Score every document for every item."""
    docs = [(doc_id, terms, sum(terms.values())) for doc_id, terms in ((d, plain_terms(t)) for d, t in docs) if terms]
    count, total = len(docs), sum(n for *_, n in docs)
    df = Counter(term for _, terms, _ in docs for term in terms)
    result = []
    for item_id, text in items:
        scores = []
        for doc_id, terms, n in docs:
            m = 25 + 75 * n * count // total
            score = sum(
                repeats * math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1)))
                * (10**9 * terms[t] // (1000 * terms[t] + 8 * m))
                for t, repeats in plain_terms(text).items() if t in terms
            )
            if score:
                scores.append((-score, doc_id))
        result += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("block_terms", [3, 50_000])
def test_search(spark, odd_rows, block_terms):
    rng = random.Random(4)
    docs = [(d, t) for d, t, *_ in odd_rows]
    docs += [(100 + i, " ".join(rng.choices("red Green blue, über 日本 x1".split(), k=rng.randint(1, 30)))) for i in range(80)]
    # More than 64 different terms, repeated terms, ties, and items that find nothing.
    items = [(1, "red red green"), (2, None), (3, ""), (4, "unheard-of"), (5, "BLUE 日本 über x1"), (6, words(1, 300)), (7, "ab")]
    found = search(
        frame(spark, [(d, t, None, None) for d, t in docs]).repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
        block_terms=block_terms,
    )
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items)


def test_search_without_ids_or_rows(spark, no_docs):
    items = spark.createDataFrame([(None, "red"), (1, "red"), (1, "red")], "item_id long, text string")
    docs = frame(spark, [(None, "red red", None, None), (5, "red", None, None), (5, "red", None, None), (6, "blue", None, None)])
    found = search(docs, items).collect()
    assert sorted(Counter((r.item_id, r.doc_id) for r in found).items(), key=str) == sorted(
        {(None, None): 1, (None, 5): 2, (1, None): 2, (1, 5): 4}.items(), key=str
    )
    assert search(no_docs, items).count() == 0
    assert search(docs, items.where("false")).count() == 0


def plain_removal(texts, size):
    """Every window of ``size`` bytes that occurs again, marked byte by byte."""
    places = defaultdict(list)
    for at, text in enumerate(texts):
        for i in range(len(text) - size + 1):
            places[text[i : i + size]].append((at, i))
    marks = [bytearray(len(text)) for text in texts]
    for found in places.values():
        for at, i in found if len(found) > 1 else ():
            marks[at][i : i + size] = b"\1" * size
    return [
        (len(text), sum(mark), len(re.findall(b"\1+", mark)), hashlib.sha256(bytes(c for c, m in zip(text, mark) if not m)).hexdigest())
        for text, mark in zip(texts, marks)
    ]


def repetitive_texts(seed):
    """Made-up texts patched together from shared parts, some with very long runs."""
    rng = random.Random(seed)
    parts = ["".join(rng.choices("abé" if seed % 2 else "abcdefgh", k=rng.randint(0, 120))) for _ in range(6)]
    texts = [
        "".join(rng.choice(parts)[rng.randint(0, 20) : rng.randint(20, 120)] for _ in range(rng.randint(0, 4)))
        + rng.choice(["", "", "a" * rng.randint(0, 200), "ab\0" * rng.randint(0, 60)])
        for _ in range(25)
    ]
    return [None, *texts]


@pytest.mark.parametrize("seed, size, group_bytes", [(0, 25, 1 << 20), (1, 12, 300), (2, 40, 0), (3, 12, 1 << 20)])
def test_removed_repeats(spark, seed, size, group_bytes):
    texts = repetitive_texts(seed)
    docs = frame(spark, [(i, t, None, None) for i, t in enumerate(texts)]).repartition(3)
    found = remove_repeats(docs, size, group_bytes).drop("kept").collect()
    assert [tuple(r)[1:] for r in sorted(found)] == plain_removal([(t or "").encode() for t in texts], size)


def test_strings_that_repeat_within_themselves(spark):
    dashes, loop = "-" * 600, words(5, 40)[:150] * 4
    texts = [words(1, 90) + dashes + words(2, 90), words(3, 150) + loop, words(4, 200), dashes[:400]]
    for made_up in (texts[:3], texts):
        found = remove_repeats(frame(spark, [(i, t, None, None) for i, t in enumerate(made_up)])).drop("kept").collect()
        assert [tuple(r)[1:] for r in sorted(found)] == plain_removal([t.encode() for t in made_up], 400)


def test_repeats_of_odd_rows(spark, odd_rows, odd_docs, no_docs):
    found = remove_repeats(odd_docs).drop("kept").collect()
    expected = plain_removal([(t or "").encode() for _, t, *_ in odd_rows], 400)
    assert sorted(map(tuple, found)) == sorted((d, *row) for (d, *_), row in zip(odd_rows, expected))
    assert remove_repeats(no_docs).count() == repeat_groups(no_docs).count() == 0


def test_repeat_groups_list_all_occurrences(spark):
    passage, longer = "the quick brown fox jumps", "the quick brown fox jumps over"
    texts = [f"1{passage}!", f"2{passage}?", f"3{longer}#", f"4{longer}+", "nothing here is said twice"]
    docs = frame(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    found = repeat_groups(docs, len(passage)).collect()
    (inner,) = {r.repeat for r in found if r.length == len(longer)}
    (outer,) = {r.within for r in found if r.repeat == inner}
    assert sorted((r.doc_id, r.start) for r in found if r.repeat == inner) == [(2, 1), (3, 1)]
    assert sorted((r.doc_id, r.start) for r in found if r.repeat == outer) == [(0, 1), (1, 1)]


@pytest.mark.parametrize("size", [1, 3, 40])
def test_eigenpairs(size):
    rng = np.random.default_rng(size)
    sample = rng.standard_normal((3 * size + 3, size)) * np.geomspace(100, 1, size)
    equal, flat = np.eye(size) * 7, np.ones((size, size))
    for matrix in (sample.T @ sample, equal, flat):
        expected = np.linalg.eigvalsh(matrix)[::-1]
        assert count_below(matrix, expected[0] / 2) == (expected < expected[0] / 2).sum()
        values, vectors = leading_eigenpairs(matrix, 4)
        positive = expected[:4][expected[:4] > 1e-9]
        np.testing.assert_allclose(values, positive, rtol=1e-10)
        np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-9 * expected[0])
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert len(leading_eigenpairs(np.zeros((size, size)), 4)[0]) == 0


def test_whitening(spark):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((60, 6)) * [5, 4, 3, 2, 1, 0.5]).round(3).tolist()
    nan, infinite = float("nan"), float("inf")
    odd = [None, [], [None] + [1.0] * 5, [nan] * 6, [1.0] * 5 + [-infinite]]
    rows = [*enumerate(good), *enumerate(odd, 100), (None, good[0]), (3, good[3])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, x int")
    found = whiten(table.repartition(4)).collect()
    x = np.floor(256 * np.array(good)).astype(np.int64)
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = np.abs(centred @ vectors[:, ::-1] / np.sqrt(values[::-1]))
    assert len(found) == 4 * 62 and {r.n for r in found} == {n}
    for r in found:
        at = r.vec_id or 0
        assert r.deviation == int(((n * x[at] - x.sum(axis=0)) ** 2).sum())
        assert abs(abs(r.whitened) - expected[at, r.component - 1]) < 1e-9
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12 and r.identity_error < 1e-9
    assert whiten(table.where("vec_id >= 100")).count() == 0
    assert whiten(table.where("vec_id = 3")).count() == 0
    with pytest.raises(ValueError):
        whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>"))
