"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers are lazy: only the columns and rows a query needs are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of the data folder ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
