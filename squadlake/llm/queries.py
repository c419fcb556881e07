"""The operators of this subpackage applied to the stored tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.llm import decontamination, divergence, host_rules, line_runs, passages, quality, repeats, simhash
from squadlake.llm.mixing import SourceMix
from squadlake.llm.ngram_trie import score_texts
from squadlake.llm.search import SearchIndex
from squadlake.session import read_table

MIX_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5


def fold(doc_id: Column, n: int) -> Column:
    """Which of ``n`` folds a document belongs to, by the CRC-32 of its id as text; NULL ids go to fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % n, F.lit(0))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with sources weighing 3, 1, 2 in turn."""
    return SourceMix(read_table(spark, tables_dir, "documents"), MIX_WEIGHTS, MIX_SHARE).documents()


def quality_model(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    """The classifier learned from the labels of four folds in five; fold 0 is held out."""
    docs = read_table(spark, tables_dir, "documents").where(fold(F.col("doc_id"), 5) != 0)
    return quality.train(docs, read_table(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether it is accepted."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality.classify(docs, quality_model(spark, tables_dir))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", F.col("accepted").cast("int").alias("predicted")
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures of every document, whether it passes the rules, and whether its source's verdict keeps it."""
    return host_rules.apply_rules(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id in its component of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with later copies of passages of 50 words or more removed, line by line."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_runs.remove_repeated_runs(docs).withColumnRenamed("_n_removed", "n_removed_lines")


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the benchmark found in documents, allowing for changed words."""
    return decontamination.find_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document by a trigram model of six folds in seven, and by single words."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return score_texts(docs.withColumn("learned", ~held_out)).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred before, as a digest."""
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that also stand elsewhere, as a digest."""
    cut = passages.remove_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the vocabularies of the sources of each language lie apart, and each source's outstanding terms."""
    return divergence.compare_sources(read_table(spark, tables_dir, "documents"))


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their terms."""
    return SearchIndex(read_table(spark, tables_dir, "documents")).search(read_table(spark, tables_dir, "benchmark"))
