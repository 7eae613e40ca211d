"""Session helpers: where jobs keep their working files, and how they read tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Sessions are expected to run with spark.sql.session.timeZone=UTC: every date derived
# from a timestamp in this library is a UTC calendar date.


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: the session's checkpoint directory.

    The cluster names it in ``spark.checkpoint.dir``; without it a job on a cluster fails.
    Only a local session gets a folder of its own, under the SQL warehouse directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/tillroll/{job}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder that holds one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder (survives executor loss)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
