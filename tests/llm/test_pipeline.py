"""The stages from raw documents to training sequences."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.stored(stage(spark, docs, sf001), "test_stage")
        assert out.dtypes == docs.dtypes, name
        assert out.join(docs, "doc_id", "left_anti").isEmpty(), name
        sizes.append(out.count())
        docs = out
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] == sizes[4]
    assert not docs.where("text rlike 'AKIA[A-Z0-9]{16}'").count()
    packed = corpus_pipeline.pack_sequences(spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_rows_that_share_an_id_keep_every_text(spark, sf001):
    """Made-up texts A and B under repeated ids; other columns have the names of the operators' own."""
    a, b = (" ".join(f"{w}{i}" for i in range(40)) for w in "ab")
    names = "quality_score string, n_removed string, document_part string, document_key string, masked_text string, component_id string"
    docs = spark.createDataFrame([(i, t, 7, *["x"] * 6) for i, t in ((3, a), (5, a), (5, b), (7, b), (7, b), (9, None), (9, None))],
                                 f"doc_id long, text string, n_chars long, {names}")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, sf001)
    assert sorted((r["doc_id"], r["text"]) for r in kept.where("text is not null").collect()) == [(3, a), (5, b)]
    assert kept.where("text is null").count() == 1
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf001)
        assert out.dtypes == docs.dtypes and {tuple(r)[3:] for r in out.collect()} <= {("x",) * 6}
