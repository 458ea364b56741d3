"""Resolution of a scheduler run's configuration entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

ENTRY = "ad_campaign_metrics_tmp"


def resolve_run_conf(runs: DataFrame, entry: str = ENTRY) -> DataFrame:
    """Per run: whether the conf names `entry`, and the entry's `run` flag.

    Conf is a JSON object; NULL or unparsable conf counts as `{}`. Without the
    entry the default `{"run": true}` applies. A present entry that is not an
    object, or lacks `run`, gives false. The flag never drops a run: the
    tasks execute either way and only log a skip.
    """
    conf = F.col("conf")
    keys = F.json_object_keys(conf)
    has = F.coalesce(F.array_contains(keys, entry), F.lit(False))
    value = F.from_json(conf, T.MapType(T.StringType(), T.StringType()))[entry]
    is_obj = F.coalesce(value.rlike(r"^\s*\{"), F.lit(False))
    flag = F.coalesce(F.get_json_object(value, "$.run") == "true", F.lit(False))
    return runs.select(
        "run_id", "logical_date", has.alias("has_entry"),
        F.when(has, is_obj & flag).otherwise(F.lit(True)).alias("run_flag"),
    )
