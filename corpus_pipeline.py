"""From raw documents to packed training sequences.

Documents pass quality rules, lose lines that repeat across documents, lose
near duplicates, have personal data replaced, and are packed into sequences.
Each stage works on all that its predecessor kept, and starts from its stored
result, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaframe.llm.line_dedup import drop_repeated_lines
from voltaframe.llm.near_dedup import drop_near_duplicates
from voltaframe.llm.packing import pack
from voltaframe.llm.personal_data import redact
from voltaframe.llm.quality import keep_good_documents
from voltaframe.session import work_dir
from voltaframe.sources.tables import source_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose words and compression ratios are those of prose labelled as good."""
    return keep_good_documents(docs, spark.read.parquet(source_path(sf_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that a document with a smaller id holds too."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as pieces of full token sequences."""
    return pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables; each result is stored and read again."""
    docs = spark.read.parquet(source_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
