"""A training corpus from raw documents, stage by stage.

Each stage takes what the one before it kept, so every stage can be rerun from the
table that it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradepanel.llm import decontamination, language_id, near_duplicates, packing, personal_data
from tradepanel.session import fresh_folder
from tradepanel.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, which are in no language; fill in missing languages.

    All others stay: a text in a language that no labelled document has gets the
    nearest of the labelled languages.
    """
    return language_id.label_documents(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put placeholders in place of personal data."""
    return personal_data.redact_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of the documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; what each keeps is written to the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
