"""Corpus jobs over a folder of input tables: one function ``(spark, tables_dir)`` per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaframe.llm.bpe import encoding_digests
from voltaframe.llm.centroids import cluster
from voltaframe.llm.embedding_dedup import embedding_links
from voltaframe.llm.importance import resample
from voltaframe.llm.licenses import license_scan
from voltaframe.llm.line_dedup import line_dedup_digests
from voltaframe.llm.main_text import extract_main_text
from voltaframe.llm.near_dedup import duplicate_groups
from voltaframe.llm.packing import pack
from voltaframe.llm.permutation_index import nearest_neighbours
from voltaframe.llm.personal_data import personal_data_report
from voltaframe.llm.quality import quality_report
from voltaframe.llm.warc import archive_pages
from voltaframe.sources.tables import source_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(tables_dir, name))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of full token sequences, related documents side by side."""
    return pack(_table(spark, tables_dir, "documents"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every fetched page."""
    return extract_main_text(_table(spark, tables_dir, "pages"))


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once lines that repeat across documents are gone."""
    return line_dedup_digests(_table(spark, tables_dir, "documents"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return encoding_digests(_table(spark, tables_dir, "documents"))


def dedup_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link counts and groups of near-duplicate embeddings."""
    return embedding_links(_table(spark, tables_dir, "embeddings"))


def archive_fetched_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched page written to archives and read back, equal payloads stored once."""
    return archive_pages(_table(spark, tables_dir, "pages"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to."""
    return duplicate_groups(_table(spark, tables_dir, "documents"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences stated in every document."""
    return license_scan(_table(spark, tables_dir, "documents"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data_report(_table(spark, tables_dir, "documents"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word measures and quality verdict of every document."""
    return quality_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are those of the benchmark texts."""
    return resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), "vec_id % 100 = 0")


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its cluster."""
    return cluster(_table(spark, tables_dir, "embeddings"))
