"""From raw documents to token files: the stages of a training corpus in order.

Every stage works on all that the one before it kept. The last returns where
each document's token ids stand in the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.llm.decontamination import drop_contaminated
from roadlake.llm.language import keep_identified
from roadlake.llm.mixing import mixed_documents
from roadlake.llm.queries import encode_documents
from roadlake.llm.simhash import drop_near_duplicates
from roadlake.llm.staging import staged
from roadlake.plans.tables import load_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; texts of no recognizable language go."""
    return keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids of the mix and list them by document."""
    return encode_documents(spark, docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next one reads it."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
