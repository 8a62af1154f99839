"""Operators that need more than one document: quality, shards and fingerprints."""

from __future__ import annotations

import hashlib
import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from yardline.llm import merkle, quality, queries, shards


def test_hilbert_curve_visits_neighbours():
    order = sorted(itertools.product(range(8), repeat=3), key=lambda c: shards.hilbert_index(c, 3))
    assert [shards.hilbert_index(c, 3) for c in order] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(p, q, strict=True)) == 1 for p, q in itertools.pairwise(order))


def test_sources_with_a_common_beginning_stay_apart(spark, sf001):
    """Whole values are ordered, so a common beginning changes neither the curve nor the shards."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    longer = docs.withColumn("source", F.concat(F.lit("https://example.org/"), "source"))
    plain, prefixed = ({(r["doc_id"], r["curve"], r["shard"]) for r in shards.shard(d, 40).collect()} for d in (docs, longer))
    assert plain == prefixed
    of = {r["doc_id"]: r["source"] for r in docs.collect()}
    by_shard = [len({of[i] for i, _, s in plain if s == n}) for n in range(40)]
    assert sum(by_shard) / 40 < 0.6 * len(set(of.values()))


def test_edited_text_and_likeness(spark, sf001):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    order = sorted(docs, reverse=True)
    following = dict(zip(order, order[1:] + order[:1], strict=True))
    rows = {r["doc_id"]: r for r in queries.document_fingerprints(spark, sf001).collect()}
    assert rows.keys() == docs.keys()
    prints = {}
    for i, text in docs.items():
        half = len(text) // 2
        edited = text[:len(text) - half] + docs[following[i]][:half]
        assert (rows[i]["n_chars"], rows[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, rows[i]["fingerprint"]) == rows[i]["fingerprint"]
    assert len(set(prints.values())) == len(prints)
    assert np.mean([r["near_edited"] for r in rows.values()]) > np.mean([r["near_next"] for r in rows.values()]) + 0.3


def test_changed_branches(spark):
    """Only the section that was edited differs."""
    rows = spark.createDataFrame([("a. b.\nc\n\nd. e.\n\nf", "a. b.\nc\n\nd. x.\n\nf")], "a string, b string").select(
        *[merkle.fingerprint(F.col(c)).alias(c) for c in "ab"])
    assert rows.select(merkle.changed_sections(F.col("a"), F.col("b"))).first()[0] == [1]
    assert rows.select(merkle.changed_sections(F.col("a"), F.col("a"))).first()[0] == []


def test_long_texts_without_sentence_ends_keep_common_leaves(spark):
    rng = np.random.default_rng(4)
    # Made-up texts: words, letters without blanks, a script without blanks, characters beyond 16 bits, one character.
    texts = [" ".join(map(str, rng.integers(100, 9999, 4000))), "".join(rng.choice([*"abcdefgh"], 18_000)),
             "".join(map(chr, rng.integers(0x4E00, 0x9000, 3000))), "".join(map(chr, rng.integers(0x1F600, 0x1F640, 3000))),
             "x" * 5000]
    rows = [(i, t, t[: len(t) // 2] + "Y" * 7 + t[len(t) // 2:], t[: len(t) // 2] + "Z" * (len(t) // 2)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, inserted string, replaced string")
    parts = docs.select("doc_id", "text", merkle.pieces(F.col("text")).alias("parts")).collect()
    assert all("".join(r["parts"]) == r["text"] and max(map(len, r["parts"])) <= merkle.LEAF_CHARS for r in parts)
    assert all(len(r["parts"]) < len(r["text"]) / merkle.LEAST_CHARS for r in parts)
    prints = docs.select("doc_id", *[merkle.fingerprint(F.col(c)).alias(c) for c in ("text", "inserted", "replaced")])
    for r in prints.select("doc_id", merkle.likeness(F.col("text"), F.col("inserted")).alias("inserted"),
                           merkle.likeness(F.col("text"), F.col("replaced")).alias("replaced")).collect():
        assert r["inserted"] > (0.9 if r["doc_id"] < 4 else 0.3) and r["replaced"] > 0.3


def test_trees_learn_and_move_rows_like_a_plain_walk():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 2] > 0.5)).astype(float)
    model = quality.fit(x[:2000], y[:2000])
    scores = model.score(x[2000:])
    assert ((scores > 0.5) == y[2000:]).mean() > 0.95
    for row, score in zip(x[2000:2020], scores, strict=False):
        total = model.start
        for feature, threshold, value in zip(model.feature, model.threshold, model.value, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += value[node - len(feature)]
        assert score == pytest.approx(1 / (1 + np.exp(-total)))


def test_quality_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = queries.quality_scores(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    ranked = np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad])
    assert len(rows) > 50 and ranked > 0.9
