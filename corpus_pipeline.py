"""From raw documents to packed training sequences, one stage after the other.

Each stage takes all documents that the one before it kept. Its result is
written to the shared state folder and read again, so a stage can be repeated
alone and a lost executor never costs earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import decontamination, line_dedup, packing, simhash, toxicity
from shelfwise.llm.tables import documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    chain = toxicity.fit_chain(toxicity.labelled_documents(spark, sf_dir))
    return toxicity.without_toxic_documents(docs, chain)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line only where it, or a line one word apart, occurs first."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with close fingerprints."""
    return simhash.one_of_each_group(docs, shingle=3, distance=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out contaminated documents and cut shorter benchmark passages."""
    return decontamination.without_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, laid out in sequences of 4096."""
    return packing.training_sequences(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a location."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
