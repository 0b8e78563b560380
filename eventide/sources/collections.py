"""In-memory collections and text files as DataFrames."""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_values(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """A bounded collection of literal rows with a declared schema (may be empty)."""
    return spark.createDataFrame(list(rows), schema)


def from_mapping(spark: SparkSession, mapping: Mapping, schema: StructType | str = "key STRING, value STRING") -> DataFrame:
    """One row per entry of ``mapping``."""
    return spark.createDataFrame(list(mapping.items()), schema)


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """An empty collection with the given schema."""
    return spark.createDataFrame([], schema)


def read_text(spark: SparkSession, path: str, stream: bool = False, whole_text: bool = False) -> DataFrame:
    """One row per line (column ``value``) of the text files under ``path``."""
    reader = spark.readStream if stream else spark.read
    return reader.option("wholetext", str(whole_text).lower()).text(path)
