"""Cleaning of a text collection for training, stage by stage.

Each stage takes what the one before it kept, writes its result to the shared
work folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankpanel.llm import decontamination, line_runs, mixing, shingle_join, toxicity
from rankpanel.llm.common import settled
from rankpanel.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is probably toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels")).select(*COLUMNS)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that occurred earlier, and documents of which nothing is left."""
    return line_runs.drop_repeated_runs(docs).where("lines_removed = 0 OR trim(text) != ''").select(*COLUMNS)


def one_of_each_family(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each family of near-duplicates."""
    later = shingle_join.link_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(settled(later, "copies"), "doc_id", "left_anti").select(*COLUMNS)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(settled(found.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(*COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small sources gain weight."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", one_of_each_family),
    ("benchmark decontamination", without_benchmark),
    ("mixing sources to target weights", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
