"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from revcycle.session import ensure_checkpoint_dir

RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path under `spark.checkpoint.dir`, which every executor can reach."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet to the shared folder and read it back.

    Later steps then read the files: work isn't repeated, an executor can be
    lost without losing rows, and Spark knows the table's real size.
    """
    path = shared_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class Scratch:
    """Intermediate tables that are deleted once later tables have been made from them.

    Each table's shuffle files are released as soon as it is written, too, so the disk
    holds what one step needs and not the sum of all steps.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: dict[str, list[str]] = {}

    def stored(self, frame: DataFrame, name: str) -> DataFrame:
        """Like `stored`; several tables may have one name and are deleted together."""
        path, before = shared_folder(self._spark, name), self._spark.conf.get(RELEASE)
        self._spark.conf.set(RELEASE, "true")
        try:
            frame.write.option("compression", "zstd").parquet(path)
        finally:
            self._spark.conf.set(RELEASE, before)
        self._made.setdefault(name, []).append(path)
        return self._spark.read.schema(frame.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete the tables stored under these names so far."""
        for name in names:
            for path in self._made.pop(name, []):
                folder = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
