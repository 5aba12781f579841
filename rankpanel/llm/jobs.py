"""One job per operator: a session and the tables folder in, the result out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankpanel.llm import (
    class_model,
    decontamination,
    language_id,
    line_runs,
    mixing,
    sentence_runs,
    shingle_join,
    toxicity,
    vector_links,
    web_archives,
)
from rankpanel.session import work_dir
from rankpanel.sources.tables import read_table


def vector_components(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.95 or more."""
    return vector_links.link_vectors(read_table(spark, root, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without the runs of lines that occurred earlier."""
    return line_runs.drop_repeated_runs(read_table(spark, root, "documents"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Shingle counts and near-duplicate components of all documents."""
    return shingle_join.link_documents(read_table(spark, root, "documents"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without the sentences of passages that occurred earlier."""
    return sentence_runs.drop_repeated_spans(read_table(spark, root, "documents"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, repeated or left out so that small sources gain weight."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages, written to web archives without repeated payloads and read back."""
    path = work_dir(spark, "archives")
    web_archives.write_archives(read_table(spark, root, "pages"), path)
    return web_archives.read_archives(spark, path)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_benchmark_passages(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of all documents, learned from two thirds of them."""
    docs = read_table(spark, root, "documents").withColumn("held_out", share("doc_id", 3) == 1)
    labelled = docs.where("NOT held_out")
    return (language_id.identify_languages(docs, labelled)
            .select("doc_id", F.coalesce(share("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score"))


def share(column: str, parts: int) -> Column:
    """The part, of ``parts``, that a row belongs to by the checksum of its id."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(parts))


def document_severity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic all documents are, learned from the labelled ones."""
    return toxicity.score_severity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of all documents under a class bigram model of nine tenths of them."""
    return class_model.score_texts(read_table(spark, root, "documents"), share("doc_id", 10) == 0)
