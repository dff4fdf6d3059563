"""Spark session helpers and the shared work folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def get_spark(app_name: str = "adlens", master: str | None = None,
              shuffle_partitions: int | None = None) -> SparkSession:
    """Build or reuse a session with adaptive execution on.

    On a cluster the master and resources come from ``spark-submit``; passing
    ``master`` is meant for local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh folder is
    made under the system temp folder and registered as the checkpoint folder.
    On a cluster an absent setting is an error: executor-local folders are not
    shared and would lose data when an executor goes away.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        try:
            conf_dir = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf_dir = None
    current = sc.getCheckpointDir()
    if current:
        return current
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="adlens-ckpt-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir() or local
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running adlens jobs")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, below the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/adlens/{name}/{uuid.uuid4().hex}"


def side_by_side(*jobs: Callable[[], object]) -> list:
    """Run independent jobs at the same time, so that small ones don't wait for
    each other; returns their results in order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [running.result() for running in [pool.submit(job) for job in jobs]]
