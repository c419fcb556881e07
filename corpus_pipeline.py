"""Turns the stored documents into a training corpus, stage by stage.

Low-quality documents, repeated passages, near-duplicates and documents that quote the benchmark are
removed; what is left is mixed from its sources by weight, in shards of fixed-length blocks. Every stage
is stored before the next one reads it, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.llm import decontamination, line_runs, quality, queries, simhash
from squadlake.llm.mixing import SourceMix
from squadlake.session import new_work_dir, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels of four folds in five."""
    model = quality.train(docs.where(queries.fold(F.col("doc_id"), 5) != 0), read_table(spark, sf_dir, "labels"))
    return quality.keep_accepted(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each passage of 50 words or more kept only where it stands first."""
    changed = line_runs.remove_repeated_runs(docs)
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_overlaps(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blocks of text in output shards, the sources weighing 3, 1, 2 in turn."""
    return SourceMix(docs, queries.MIX_WEIGHTS, queries.MIX_SHARE).blocks()


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_work_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
