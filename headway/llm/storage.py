"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from headway.session import work_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read again.

    Cuts the lineage, so that later steps neither recompute ``df`` nor depend
    on executors that may be lost meanwhile.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
