"""Session settings and the shared work folder used for tables a job writes."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ZONE = "Asia/Ho_Chi_Minh"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs rely on.

    Instants are rendered and cast in UTC, so results never depend on the
    host zone; partition overwrite stays static unless a writer asks for
    dynamic mode.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Jobs keep staging, rejects and result tables under it. When the setting is
    absent on a local session (tests, a laptop), a fresh folder is created and
    set; on a cluster the setting is required, since a machine-local folder
    would not be visible to executors.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    d = tempfile.mkdtemp(prefix="adlake-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared folder."""
    return f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
