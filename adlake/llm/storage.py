"""Intermediate tables in the shared folder, so that a lost executor costs no more than its tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """`df` written as Parquet under a run's folder and read back."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
