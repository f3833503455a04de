"""Readers for the tables the jobs run over.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Only the columns a query selects are read: Parquet scans prune columns and
push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BUS_RECORDS = "post_records"
LANDED_LINES = "post_files"
POST_ARCHIVE = "post_statuses"
POST_STATE = "post_state"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def bus_records(spark: SparkSession, folder: str) -> DataFrame:
    """Message-bus records: key, value, topic, partition, offset, timestamp, timestampType."""
    return read_table(spark, folder, BUS_RECORDS)


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of landed JSON-lines files: file_path, file_mtime, line_no, line."""
    return read_table(spark, folder, LANDED_LINES)


def post_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Already parsed post captures, one row per capture, with ingested_at."""
    return read_table(spark, folder, POST_ARCHIVE)


def post_state(spark: SparkSession, folder: str) -> DataFrame:
    """The stored latest capture of each post, with the number of captures so far."""
    return read_table(spark, folder, POST_STATE)
