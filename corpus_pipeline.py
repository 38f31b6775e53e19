"""Clean and mix a text corpus in five stages, each a Spark job over all documents left.

Run it with `run(spark, folder)`, where the folder holds the tables documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.llm import decontamination, language_id, mixing, near_duplicates, quality
from matchframe.llm.removal import drop_documents
from matchframe.llm.tables import corpus_table, stored


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a letter, and those in none of the languages that the corpus names.

    Empty and null texts have no letter. Rows that repeat an id are judged alike and stay or go together.
    """
    found = language_id.learn_and_identify(docs)
    return drop_documents(docs, found.where(
        (found.lang_pred == "und") | (found.familiarity < language_id.LEAST_FAMILIARITY)))


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifiers reject."""
    model = quality.fit_quality(docs, quality.learnable_quality(spark, base_dir))
    return drop_documents(docs, quality.score_quality(docs, model).where("score < 0.5"))


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Of rows that repeat an id, one stays. Documents without a word are in no group and stay.
    """
    groups = stored(near_duplicates.near_duplicates(docs), "corpus_pipeline")
    repeated = groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null")
    return drop_documents(docs, groups.where("component_id != doc_id"), repeated)


def no_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return drop_documents(docs, decontamination.find_leaks(
        docs, corpus_table(spark, base_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sample what is left to the target shares of sources, languages and topics."""
    return mixing.mix_corpus(docs, keep=mixing.KEPT)


STAGES = [
    ("language ID", known_language),
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", no_benchmark),
    ("mixing sources to target weights", mixed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored for the next."""
    docs = corpus_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), "corpus_pipeline")
    return docs
