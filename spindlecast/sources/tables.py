"""Read tables from a data folder, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fleet's historical readings. The expected grain is one row per drive per day."""
    return read_table(spark, folder, "drive_readings")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed of new, late and corrected readings received after the history cutoff."""
    return read_table(spark, folder, "reading_feed")
