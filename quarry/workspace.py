"""Where jobs put what they write: checkpoints, saved tables and quarantine
folders.

Everything lives under the folder the session names in ``spark.checkpoint.dir``,
which on a cluster is shared storage visible to every executor.  Only when the
session names none (a bare local session) do we pick a folder under the
warehouse directory and register it as the checkpoint directory.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, set up if missing."""
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no local context; the server
        # owns the checkpoint directory, named in its configuration.
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current.rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named and sc is not None:
        named = sc.getConf().get("spark.checkpoint.dir", None)
    if not named:
        if sc is not None and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        named = warehouse.rstrip("/") + "/_quarry_checkpoints"
    if sc is None:
        return named.rstrip("/")
    sc.setCheckpointDir(named)
    return (sc.getCheckpointDir() or named).rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, from
    which every later use reads it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; runs never share or reuse one."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/quarry/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder that is removed after the ``with`` block, for what only
    that block reads.  A remote session can't remove it."""
    folder = run_folder(spark, job)
    try:
        yield folder
    finally:
        jvm = getattr(spark, "_jvm", None) if hasattr(spark, "_jsc") else None
        if jvm is not None:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def unique_table_name(job: str) -> str:
    """A catalog table name that no earlier run used."""
    return f"{job}_{uuid.uuid4().hex[:12]}"
