"""Near duplicates and repeated passages, against a comparison of all pairs and windows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from yardline.llm import jaccard, queries, repeats
from yardline.llm.components import components

BLANKS = re.compile(r"[^\x20\x09-\x0D]+")


def joined(edges, nodes):
    """Smallest reachable node of every node."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def shingle_set(text):
    words = BLANKS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_links(docs):
    """Every linked pair, by comparing each set with all others that are not too small or large."""
    order = sorted(((len(s), i, s) for i, s in ((i, shingle_set(t)) for i, t in docs.items()) if s), key=lambda x: x[:2])
    for k, (n, i, s) in enumerate(order):
        for m, j, other in order[k + 1:]:
            if 100 * n < 80 * m:
                break
            both = len(s & other)
            if 100 * both >= 80 * (n + m - both):
                yield i, j


def without_repeats(docs, width=13):
    """Number of words, number removed and the digest of the rest, for every document."""
    words = {i: BLANKS.findall(t or "") for i, t in docs.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][k:k + width]), i)
    for i, ws in words.items():
        gone = {j for k in range(len(ws) - width + 1) if first[tuple(ws[k:k + width])] < i for j in range(k, k + width)}
        kept = " ".join(w for j, w in enumerate(ws) if j not in gone)
        yield i, len(ws), len(gone), hashlib.sha256(kept.encode()).hexdigest()


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    found = components(spark.createDataFrame(edges, "a long, b long"))
    expected = joined(edges, {n for a, b in edges if a != b for n in (a, b)})
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())


def test_rows_that_share_an_id_are_all_kept(spark, monkeypatch):
    """Each is cut by the documents with smaller ids only, however rows are dealt."""
    monkeypatch.setattr(repeats, "BYTES_PER_GROUP", 2_000)
    rng = random.Random(7)
    # Made-up texts: passages that many rows hold, and ids that several texts and some equal rows have.
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passages = [[word() for _ in range(20)] for _ in range(12)]
    rows = [(rng.randrange(-3, 12), " ".join([*rng.choice(passages), word(), *rng.choice(passages)])) for _ in range(60)]
    rows += rows[:15]
    windows = lambda text: [tuple(text.split()[k:k + 13]) for k in range(len(text.split()) - 12)]
    first = {}
    for i, text in sorted(rows):
        for w in windows(text):
            first.setdefault(w, i)
    expected = []
    for i, text in rows:
        gone = {j for k, w in enumerate(windows(text)) if first[w] < i for j in range(k, k + 13)}
        expected.append((i, [w for j, w in enumerate(text.split()) if j not in gone], len(gone)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for n in (1, 9):
        found = [(r["doc_id"], r["text"].split(), r["n_removed"]) for r in repeats.remove_repeats(docs.repartition(n)).collect()]
        assert sorted(found) == sorted(expected)


def test_near_copies_when_ids_repeat(spark):
    """Made-up texts: 5 stands for a copy of 3 and for a copy of 7."""
    a, b = (" ".join(f"{w}{i}" for i in range(40)) for w in "ab")
    docs = spark.createDataFrame([(3, a), (5, a), (5, b), (7, b), (None, a)], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["component_id"]) for r in jaccard.near_duplicates(docs).collect())
    assert found == [(0, 3), (3, 3), (5, 3), (5, 5), (7, 5)]
