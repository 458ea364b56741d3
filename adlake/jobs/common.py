"""Shared pieces of the jobs: table access, run folders and the reporting instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlake.session import prepare, run_dir
from adlake.sources.tables import read_table

# As-of instant of the recorded data set: just after the end of its span
# (2026-11-30 local time); loads stamp it as their extraction time.
REPORT_AS_OF = "2026-12-01T00:00:00Z"


def tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, folder, n) for n in names]


def new_run(spark: SparkSession, job: str) -> str:
    return run_dir(spark, job)
