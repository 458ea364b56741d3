"""From raw documents to packed training sequences: each stage works on what the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adlake.llm.contamination import without_benchmark
from adlake.llm.jaccard import one_of_each_group
from adlake.llm.lines import without_repeated_lines
from adlake.llm.packing import pack_documents
from adlake.llm.quality import keep_good
from adlake.llm.storage import written
from adlake.session import run_dir
from adlake.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return keep_good(spark, docs, sf_dir)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of three lines or more stay only where they first occur."""
    return without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item go."""
    return without_benchmark(spark, docs, sf_dir)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each remaining document's ids in the training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", quality),
    ("line deduplication", lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("sequence packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs, work = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, sf_dir), work, f"stage-{k}")
    return docs
