"""The corpus pipeline over the smallest tables: every stage's decisions take effect."""

from __future__ import annotations

import corpus_pipeline
from dugout.sources.sinks import cut_lineage
from support import data_dir


def test_stages_pass_on_documents_and_count_every_token(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name)
        sizes.append(docs.count())
        if name != "token_files":
            assert docs.columns == names
    whole, clean, single, apart, mixed, written = sizes
    assert whole > clean > single >= apart > 0 and mixed == written > 0
    ends = docs.selectExpr("max(start + n_tokens) as ends", "sum(n_tokens) as total").first()
    assert ends["ends"] == ends["total"]
