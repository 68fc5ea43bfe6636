"""Session settings and the shared work folder used for snapshots and checkpoints."""

from __future__ import annotations

import hashlib
import os
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "epiwave", master: str | None = None, **conf) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def reach_workers(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder where this process found it.

    Machines that lack the folder need the package installed or sent along with the job.
    """
    root, env = str(Path(__file__).resolve().parents[1]), spark.sparkContext.environment
    paths = env.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])


_LOCAL_WORK: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for snapshots, tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint folder when only that is set). Only a local session with neither
    gets a fresh temporary folder, kept for the life of the application; a
    cluster session without one is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if path:
        path = path.rstrip("/")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path + "/rdd")
        return path
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for snapshots and checkpoints")
    if sc.applicationId not in _LOCAL_WORK:
        _LOCAL_WORK[sc.applicationId] = tempfile.mkdtemp(prefix="epiwave-work-")
        sc.setCheckpointDir(_LOCAL_WORK[sc.applicationId] + "/rdd")
    return _LOCAL_WORK[sc.applicationId]


def keyed_path(spark: SparkSession, kind: str, *parts) -> str:
    """A stable folder under the work folder for one job, its inputs, parameters and output format.

    The library version is part of the key, so outputs written by an older
    release are never taken for current snapshots.
    """
    from epiwave import __version__

    digest = hashlib.sha1(repr((__version__, parts)).encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/{kind}/{digest}"
