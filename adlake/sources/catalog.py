"""SQL over loaded tables and table profiles from the session catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.sinks.fs import exists


def register_existing(spark: SparkSession, folder: str, names: Sequence[str]) -> list[str]:
    """Register `<folder>/<name>.parquet` as a temporary view for every name whose folder exists."""
    found = []
    for n in names:
        path = f"{folder.rstrip('/')}/{n}.parquet"
        if exists(spark, path):
            spark.read.parquet(path).createOrReplaceTempView(n)
            found.append(n)
    return found


def run_sql(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """Run SQL in Spark's dialect; analysis errors surface immediately."""
    df = spark.sql(query, args=args) if args else spark.sql(query)
    df.schema
    return df


def profile_tables(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """One row per name: exists, column names in table order, row count (NULLs for a missing table).

    Names resolve through the catalog, case-insensitively. Each count is a
    distributed aggregate; only the one-row results are unioned.
    """
    parts = []
    for n in names:
        if spark.catalog.tableExists(n):
            cols = spark.table(n).columns
            parts.append(
                spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(n).alias("table_name"), F.lit(True).alias("exists"),
                    F.array(*[F.lit(c) for c in cols]).alias("column_names"), "row_count",
                )
            )
        else:
            parts.append(
                spark.range(1).select(
                    F.lit(n).alias("table_name"), F.lit(False).alias("exists"),
                    F.lit(None).cast("array<string>").alias("column_names"), F.lit(None).cast("bigint").alias("row_count"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
