"""Month-partitioned tables whose versions are switched by writing one small file.

A table's folder holds `load=<id>` folders, each with the months that one load wrote, and `_versions` with a numbered
file per version. A version names the folder of every month. Readers use the newest one, so a load becomes visible as a
whole when its version file is there, and a load that fails changes nothing. Months that a load doesn't touch
are taken over from the version before by name; their files are never rewritten, nor deleted: a query that
has started goes on reading the version it began with.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, types as T

from adlake.sinks.fs import create_text, list_folder, read_text, remove_owned
from adlake.sinks.tables import write_month_partitioned

LOAD = "load"


@dataclass(frozen=True)
class Version:
    """`months` maps the folder name of each month to that of the load that wrote it."""

    number: int
    months: dict[str, str]


def _newest(spark: SparkSession, table: str) -> tuple[Version | None, int]:
    """The newest version and the number of the next; a version file that was never finished only takes up its number."""
    names = sorted(list_folder(spark, f"{table}/_versions"), reverse=True)
    following = int(names[0]) + 1 if names else 1
    for name in names:
        try:
            return Version(int(name), json.loads(read_text(spark, f"{table}/_versions/{name}"))), following
        except ValueError:
            continue
    return None, following


def newest(spark: SparkSession, table: str) -> Version | None:
    """The table's newest version, or None if it has none."""
    return _newest(spark, table)[0]


def switch(spark: SparkSession, table: str, number: int, months: dict[str, str]) -> None:
    """Make `months` the version `number`; raises if another writer has taken it."""
    create_text(spark, f"{table}/_versions/{number:010d}", json.dumps(months, sort_keys=True))


def replace_months(rows: DataFrame, table: str, base: Version | None) -> None:
    """Write the months that `rows` holds and switch to a version with them and all others of `base`.

    If anything fails before the switch, the new files are removed and the table stays as it is. Raises if
    the table has moved on from `base`, since the rows were made from it.
    """
    spark, load = rows.sparkSession, f"{LOAD}={uuid.uuid4().hex[:12]}x"
    try:
        write_month_partitioned(rows, f"{table}/{load}")
        written = {name: load for name in list_folder(spark, f"{table}/{load}") if "=" in name}
        now, number = _newest(spark, table)
        if now != base:
            raise RuntimeError(f"{table} was changed by another writer")
        switch(spark, table, number, (base.months if base else {}) | written)
    except Exception:
        remove_owned(spark, f"{table}/{load}")
        raise


def read(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest version's rows; a filter on the month column leaves the other months' files unread."""
    version = newest(spark, table)
    if version is None:
        raise FileNotFoundError(f"{table} has no version")
    folders = [f"{table}/{load}/{month}" for month, load in sorted(version.months.items())]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*folders).select(*schema.fieldNames())


def unused_loads(spark: SparkSession, table: str, keep: int = 1) -> list[str]:
    """Folders that none of the last `keep` versions uses, which a clean-up may delete once no query reads them."""
    names = sorted(list_folder(spark, f"{table}/_versions"))[-keep:]
    used = {load for name in names for load in json.loads(read_text(spark, f"{table}/_versions/{name}")).values()}
    return [f"{table}/{name}" for name in list_folder(spark, table) if name.startswith(f"{LOAD}=") and name not in used]
