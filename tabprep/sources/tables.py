"""Parquet tables by name, and the schemas of the passenger and application tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PASSENGER_KEY = "passenger_id"
PASSENGER_TARGET = "survived"
APPLICATION_KEY = "application_id"
APPLICATION_TARGET = "target"

# The passenger register as typed: 14 columns in this order.
PASSENGER_SCHEMA = StructType(
    [
        StructField("passenger_id", LongType()),
        StructField("voyage_id", LongType()),
        StructField("survived", LongType()),
        StructField("pclass", LongType()),
        StructField("name", StringType()),
        StructField("sex", StringType()),
        StructField("age", DoubleType()),
        StructField("sibsp", LongType()),
        StructField("parch", LongType()),
        StructField("ticket", StringType()),
        StructField("fare", DoubleType()),
        StructField("cabin", StringType()),
        StructField("embarked", StringType()),
        StructField("recorded_at", TimestampNTZType()),
    ]
)

# The money columns of a credit application.
APPLICATION_MONEY_COLUMNS = ("income_total", "credit_amount", "annuity_amount", "goods_price")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def passengers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "passenger_manifest")


def applications(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loan_applications")


def manifest_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "manifest_lines")


def voyages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "voyages")
