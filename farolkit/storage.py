"""Intermediate results that outlive the executors that made them."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines share: ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder; on a cluster that would lose
    data, so the setting is required there.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return shared
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
    shared = tempfile.mkdtemp(prefix="farolkit-")
    spark.conf.set("spark.checkpoint.dir", shared)
    return shared


def work_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder of its own in the shared folder."""
    return os.path.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex}")


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the shared folder, so that later steps
    neither repeat its work nor depend on the executors that did it."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; a fault of the storage is raised."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(place)


def numbered_folders(spark: SparkSession, path: str, name: str) -> dict[int, str]:
    """The `<name>=N` folders of ``path`` by number."""
    if not path_exists(spark, path):
        return {}
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    found = [entry.getPath() for entry in files.listStatus(place)]
    return {int(f.getName().split("=")[1]): f.toString() for f in found if f.getName().startswith(f"{name}=")}


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest finished version under ``path``, if there is one."""
    versions = numbered_folders(spark, path, "version")
    finished = [n for n, folder in versions.items() if path_exists(spark, f"{folder}/_SUCCESS")]
    return versions[max(finished)] if finished else None


def write_version(rows: DataFrame, path: str, partition_by=()) -> str:
    """Write ``rows`` as the next `version=N` folder of ``path`` and return that folder.

    Nothing written earlier is changed or removed: a rerun adds a version, and a write that
    was cut short is never read.
    """
    number = max(numbered_folders(rows.sparkSession, path, "version"), default=0) + 1
    folder = f"{path}/version={number}"
    rows.write.partitionBy(*partition_by).parquet(folder)
    return folder
