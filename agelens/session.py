"""Session helpers: shared work folder, checkpoints and recommended settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on; applied by `configure` only where the session has none.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

_RUN_DIRS: dict[str, str] = {}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings that the session does not already set.

    The time zone is always set to UTC, in which the jobs count days.
    """
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is set by the deployment and must be a shared file system;
    a cluster session without it fails. Only a local session without the
    setting falls back to a private temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")
        root = tempfile.mkdtemp(prefix="agelens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str = "run") -> str:
    """A folder private to this process under the checkpoint root.

    Jobs write their tables, models and stream checkpoints here. One folder is
    created per process and name, so nothing written by another run is replaced.
    """
    key = f"{spark.sparkContext.applicationId}:{name}"
    if key not in _RUN_DIRS:
        _RUN_DIRS[key] = join_path(checkpoint_root(spark), "agelens", f"{name}-{uuid.uuid4().hex[:12]}")
    return _RUN_DIRS[key]


def new_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused sub-folder of the run folder."""
    return join_path(run_dir(spark), f"{name}-{uuid.uuid4().hex[:8]}")


def join_path(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame into the reliable checkpoint folder.

    Unlike a local checkpoint this survives the loss of executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_by_value(*module_names: str) -> None:
    """Pickle the named modules' functions by value into Spark tasks.

    Code that runs inside tasks (Arrow batch functions, Python data sources)
    then needs only numpy, pandas and pyarrow on the executors, not this
    package.
    """
    import sys

    from pyspark import cloudpickle

    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
