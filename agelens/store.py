"""Tables and models that later runs use again, kept in numbered versions.

Every item has a folder under the shared folder that ``spark.checkpoint.dir``
names. A write makes a new version, and an empty ``.done`` file written last says
that it is complete. Readers take the newest complete version: it stands in for
all earlier ones, and neither a writer that stopped half-way nor a reader still
busy with the old version does harm. Old versions are left for their owner to delete.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from agelens.session import checkpoint_root, join_path

DONE = ".done"


def item(spark: SparkSession, *names: str) -> str:
    """The folder of one kept item; the same in every run."""
    return join_path(checkpoint_root(spark), "agelens", "kept", *names)


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def newest(spark: SparkSession, folder: str) -> str | None:
    """The newest complete version of an item, or None."""
    files, where = _file_system(spark, folder)
    if not files.exists(where):
        return None
    names = [status.getPath().getName() for status in files.listStatus(where)]
    done = [name.removesuffix(DONE) for name in names if name.endswith(DONE)]
    return join_path(folder, max(done)) if done else None


def keep(spark: SparkSession, folder: str, write: Callable[[str], object]) -> str:
    """Write a new version of an item with ``write(path)``; returns its path."""
    before = newest(spark, folder)
    number = int(before.rsplit("/", 1)[1].split("-")[0]) + 1 if before else 1
    path = join_path(folder, f"{number:09d}-{uuid.uuid4().hex[:8]}")
    write(path)
    files, marker = _file_system(spark, path + DONE)
    files.createNewFile(marker)
    return path


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a folder to a path that does not exist yet, in any file systems that Spark reads."""
    files, where = _file_system(spark, source)
    others, there = _file_system(spark, target)
    if others.exists(there):
        raise FileExistsError(target)
    others.mkdirs(there.getParent())
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(files, where, others, there, False, spark._jsc.hadoopConfiguration())


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Changes whenever a file under the paths is added, removed, resized or rewritten. Reads no contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    row = files.agg(F.count("path"), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return "-".join(f"{(value or 0) & (1 << 64) - 1:x}" for value in row)
