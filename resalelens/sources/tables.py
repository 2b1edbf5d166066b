"""Batch readers of the landed Parquet tables, always with a declared schema."""

from pyspark.sql import DataFrame, SparkSession

from resalelens.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the Parquet scan."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_rows")


def read_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_pages")


def read_collect_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collect_runs")


def read_search_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_categories")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")
