"""The whole corpus pipeline on the odd tables, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, odd_dir, small_dir):
    for data_dir in (odd_dir, small_dir):
        docs = spark.read.parquet(f"{data_dir}/documents.parquet")
        counts = [docs.count()]
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = corpus_pipeline.materialize(stage(spark, docs, data_dir), "pipeline")
            assert out.dtypes == docs.dtypes
            counts.append(out.count())
            docs = out
        assert counts == sorted(counts, reverse=True) and counts[0] > counts[2] > 0
        encoded = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
        assert encoded.count() == counts[-1]


def test_a_shared_passage_stays_in_one_document(spark):
    """Made-up documents: three share a passage, and one of them has little else."""
    rng = random.Random(3)
    own = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) for n in (80, 90, 100, 5)]
    passage = " ".join(f"p{i}" for i in range(60))
    docs = spark.createDataFrame([(i, f"{text} {passage}" if i else text) for i, text in enumerate(own)],
                                 "doc_id bigint, text string")
    out = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_strings(spark, docs, "").collect()}
    assert sum(passage in text for text in out.values()) == 1
    assert out[0] == own[0] and own[1] in out[1] and own[2] in out[2]
    assert 3 not in out or passage in out[3]
