"""Tables stored as one Parquet dataset per name under a folder."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``; Parquet supplies its own schema."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
