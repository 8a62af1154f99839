"""Documents stored in shards, and their manifest."""

from __future__ import annotations

import itertools

import pytest

from tests.support import assert_same, duck
from yardline.llm import manifest, queries


def test_manifest_matches_the_sql(spark, sf001):
    assert_same(queries.shard_manifest(spark, sf001), duck(sf001), manifest.SHARD_MANIFEST_SQL)


def test_shard_of_a_document_counts_the_bytes_before_it(spark):
    rows = [(i, "x" * 6, "en", "a", 6) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert [r["shard"] for r in manifest.with_shards(docs, 10).orderBy("doc_id").collect()] == [0, 0, 1]
