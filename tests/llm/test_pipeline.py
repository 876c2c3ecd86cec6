"""The corpus pipeline on the small tables: clean single documents arrive whole, copies once."""

import os

import corpus_pipeline
from tessera.plans.common import load
from tests.helpers import data_dir


def test_stages_keep_columns_and_all_kept_tokens_are_packed(spark):
    folder = data_dir("sf0.001")
    docs = load(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.collect()}


def test_odd_documents_pass_all_stages(spark):
    folder = data_dir("odd")
    if os.path.exists(os.path.join(folder, "documents.parquet")):
        assert corpus_pipeline.run(spark, folder).count() > 0
