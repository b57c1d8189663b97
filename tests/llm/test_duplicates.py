"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from llm_rows import frame, words
from roadlake.llm import simhash
from roadlake.llm.exact_dedup import exact_duplicates
from roadlake.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_links
from roadlake.operators.components import connected_components


def plain_fingerprint(text, size=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + size]) for i in range(max(1, len(found) - size + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(nodes, linked):
    """The smallest node that each node reaches."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_exact_duplicates(odd_rows, odd_docs, no_docs):
    groups = {}
    for doc_id, text, *_ in odd_rows:
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()
        groups.setdefault(digest, []).append((-len(text or ""), doc_id))
    expected = sorted(
        (doc_id, min(g)[1], len(g), doc_id == min(g)[1], digest) for digest, g in groups.items() for _, doc_id in g
    )
    assert sorted(map(tuple, exact_duplicates(odd_docs).collect())) == expected
    # A filter that is full sends every row into the comparison and changes nothing.
    assert sorted(map(tuple, exact_duplicates(odd_docs, filter_bits=8).collect())) == expected
    assert exact_duplicates(no_docs).count() == 0


def test_near_duplicates(odd_rows, odd_docs, no_docs):
    prints = {doc_id: plain_fingerprint(text) for doc_id, text, *_ in odd_rows}
    label = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    expected = sorted((doc_id, f"{prints[doc_id]:016x}", label[doc_id]) for doc_id, *_ in odd_rows)
    assert sorted(map(tuple, near_duplicates(odd_docs).collect())) == expected
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label.values()))
    assert near_duplicates(no_docs).count() == 0


def test_one_row_stays_without_unique_ids(spark):
    first, second, third = words(1, 50), words(2, 50), words(3, 50)
    rows = [(None, first), (None, first), (7, second), (7, second), (None, second), (9, third), (8, third), (7, third)]
    kept = drop_near_duplicates(frame(spark, [(*r, "en", "s") for r in rows]).repartition(3)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(None, first), (7, second), (7, third)], key=str)


def test_fingerprint_blocks():
    text = " ".join(random.Random(3).choices("abcdefghij", k=40_000))
    assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(7, 7), (300, 299), (299, 300)]
    links += [tuple(rng.sample(range(400, 480), 2)) for _ in range(50)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = sorted({n for link in links for n in link})
    near = {*links, *((b, a) for a, b in links)}
    assert found == components(nodes, lambda a, b: (a, b) in near)


@pytest.mark.parametrize("crowded", [0, 3, 64])
def test_links_connect_what_brute_force_connects(spark, crowded):
    rng = random.Random(crowded)
    flip = lambda value, bits: value ^ sum(1 << bit for bit in rng.sample(range(64), bits))
    centre = rng.getrandbits(64)
    # A large group of near copies, chains of pairs one to three bits apart, and single ones.
    prints = {centre, 0, (1 << 64) - 1, *(flip(centre, rng.randint(1, 3)) for _ in range(150))}
    for _ in range(60):
        prints |= {one := rng.getrandbits(64), two := flip(one, rng.randint(1, 3)), flip(two, 2)}
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    label = components(sorted(signed), lambda a, b: (signed[a] ^ signed[b]).bit_count() <= 2)
    links = near_links(spark.createDataFrame([(p,) for p in signed], "fp long"), crowded)
    assert all((signed[r.a] ^ signed[r.b]).bit_count() in (1, 2) for r in links.collect())
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in signed} == label


def test_rows_without_ids_link_others(spark, monkeypatch):
    prints = {"a": 0, "b": 3, "c": 15, "d": 255}
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, words: docs.select(
        "doc_id", F.element_at(F.create_map(*[F.lit(x).cast(t) for p in prints.items() for x, t in zip(p, ("string", "long"))]), F.col("text")).alias("fp")))
    docs = frame(spark, [(5, "a", None, None), (None, "b", None, None), (1, "c", None, None), (None, "d", None, None)])
    found = {r.fingerprint[-2:]: r.component_id for r in near_duplicates(docs).collect()}
    assert found == {"00": 1, "03": 1, "0f": 1, "ff": None}
