"""Prepare a text corpus for training: a chain of stages, each stored before the next.

Every stage takes (spark, docs, folder of tables) and returns the documents it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.llm.decontamination import keep_clean_of_benchmark
from adpulse.llm.langid import keep_known_languages
from adpulse.llm.line_templates import keep_own_lines
from adpulse.llm.mixing import write_out_mix
from adpulse.llm.simhash import keep_one_of_each_group
from adpulse.llm.text import read_corpus
from adpulse.session import new_run_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that are in none of the corpus's languages."""
    return keep_known_languages(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that recur across documents."""
    return keep_own_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold passages of the benchmark."""
    return keep_clean_of_benchmark(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus out with its sources mixed to their target weights."""
    return write_out_mix(docs)


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_corpus(spark, sf_dir, "documents")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
