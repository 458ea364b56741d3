"""Table writers on any Hadoop-compatible path (Parquet tables, JSON Lines landing)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from adlake.operators.shape import align_to_schema, normalize_for_append, with_month
from adlake.schemas import INSIGHT_SCHEMA, MONTH_COLUMN
from adlake.sinks.fs import is_table

LANDING_PARTITIONS = ("run_id", "system_user_id")


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Rows with equal partition values brought together for writing, large partitions split among tasks."""
    return df.hint("rebalance", *[F.col(c) for c in columns])


def write_jsonl_landing(df: DataFrame, path: str, partitions: Sequence[str] = LANDING_PARTITIONS) -> None:
    """Write rows as JSON Lines, one folder per partition value, NULL fields written as null.

    Non-ASCII text is written as UTF-8, unescaped. Rewriting a partition
    replaces only that partition (dynamic overwrite).
    """
    (
        spread(df, *partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", False)
        .partitionBy(*partitions)
        .json(path)
    )


def read_jsonl_landing(spark: SparkSession, path: str, schema: T.StructType = INSIGHT_SCHEMA,
                       partitions: Sequence[str] = LANDING_PARTITIONS) -> DataFrame:
    """Read a landing folder back with the declared schema; partition values stay text (`007` stays `007`)."""
    full = T.StructType(list(schema.fields) + [T.StructField(p, T.StringType()) for p in partitions])
    return spark.read.schema(full).json(path)


def overwrite_staging(df: DataFrame, path: str, observation: Observation | None = None) -> None:
    """Replace a staging table's content with `df` (never appends)."""
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    df.write.mode("overwrite").parquet(path)


def create_table_as_select(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Create a table from `df`; fails without writing when the table already exists."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_month_partitioned(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store fact rows partitioned by the UTC month of `date_start`; NULL dates go to the NULL partition."""
    out = df if MONTH_COLUMN in df.columns else with_month(df)
    spread(out, MONTH_COLUMN).write.mode(mode).partitionBy(MONTH_COLUMN).parquet(path)


_MODES = {"append": "append", "fail": "errorifexists", "replace": "overwrite"}


def append_load(spark: SparkSession, df: DataFrame, path: str, if_exists: str = "append") -> bool:
    """Append a normalized batch: instants cut to whole seconds, nested values as JSON text.

    An empty batch writes nothing (returns False). `if_exists` is `append`,
    `fail` (error if the table exists) or `replace` (replace its content).
    """
    if df.isEmpty():
        return False
    norm = normalize_for_append(df)
    back = norm.select(
        *[F.col(f.name).cast(T.TimestampType()).alias(f.name) if isinstance(f.dataType, T.TimestampNTZType)
          else F.col(f.name) for f in norm.schema.fields]
    )
    if is_table(spark, path):
        back = align_to_schema(back, spark.read.parquet(path).schema)
    back.write.mode(_MODES[if_exists]).parquet(path)
    return True


def truncate_reload(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Replace every row of an existing table with `df`, keeping the table's schema and column order.

    Missing columns are padded with NULL. There is no empty-input guard: an
    empty batch empties the table.
    """
    schema = spark.read.parquet(path).schema
    align_to_schema(df, schema).write.mode("overwrite").parquet(path)
