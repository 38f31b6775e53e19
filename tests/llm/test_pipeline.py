"""The whole pipeline on a small folder with odd rows, and what single stages drop."""

from __future__ import annotations

import corpus_pipeline


def test_stages_only_drop_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    mixed = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert mixed.columns[:len(docs.columns)] == docs.columns
    kept = mixed.select(docs.columns)
    assert 0 < kept.count() < docs.count() and kept.exceptAll(docs).isEmpty()


def _documents(spark, data_root, texts):
    """The small corpus with made-up texts added under ids from -1 down."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    added = spark.createDataFrame([(-n, text) for n, text in enumerate(texts, 1)], "doc_id long, text string")
    return docs.unionByName(added, allowMissingColumns=True)


def test_language_stage_drops_texts_in_languages_never_learnt(spark, data_root):
    texts = ["Все люди рождаются свободными и равными в своем достоинстве и правах",
             "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności", "Όλοι οι άνθρωποι", "12 + 3", "",
             None]
    docs = _documents(spark, data_root, texts)
    kept = corpus_pipeline.known_language(spark, docs, f"{data_root}/sf0.001")
    dropped = {row.doc_id for row in docs.select("doc_id").exceptAll(kept.select("doc_id")).collect()}
    wordless = {row.doc_id for row in docs.where(r"not coalesce(text rlike '\\p{L}', false)").collect()}
    assert dropped == wordless | {-1, -2, -3} and {-4, -5, -6} <= wordless
