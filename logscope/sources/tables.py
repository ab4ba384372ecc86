"""Readers for the site's log tables and the shared event table.

All readers take the folder that holds the tables as an argument and return
lazily planned DataFrames, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCESS_LOG = "access_log"
LOG_LINES = "log_lines"
LOG_FILES = "log_files"
LOCKOUT_POLICIES = "lockout_policies"
EVENTS = "events"

ACCESS_LOG_COLUMNS = ("request_id", "server", "host", "ts", "tz_offset", "method", "resource",
                      "protocol", "status", "bytes", "received_at")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder, e.g. ``access_log``."""
    return spark.read.parquet(table_path(data_dir, name))


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCESS_LOG)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_LINES)


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_FILES)


def lockout_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOCKOUT_POLICIES)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVENTS)
