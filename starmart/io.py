"""Reading the mart's raw inputs from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# File names of the three raw inputs inside a warehouse folder.
INPUT_FILES = {
    "sales": "order_feed",
    "customers": "customer_master",
    "products": "product_catalog",
}


def read_parquet_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_inputs(spark: SparkSession, base: str, files: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The three raw inputs (sales, customers, products) from ``base``."""
    files = {**INPUT_FILES, **(files or {})}
    return {name: read_parquet_table(spark, base, f) for name, f in files.items()}
