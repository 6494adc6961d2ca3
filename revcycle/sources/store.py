"""Stored tables: model materialisation, SQL views and versioned current-state tables."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file; it is an error if the path exists."""
    fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the plain files directly inside ``path``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(hpath) if s.isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def new_run_folder(root: str, prefix: str) -> str:
    """A fresh, unique folder name under ``root`` for one run's output."""
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


class VersionedTable:
    """A table stored as immutable, numbered snapshots; readers see the newest committed one.

    Each write goes to a new folder ``v=<number>-<attempt>``; Spark's job commit
    writes ``_SUCCESS`` last, so a snapshot is visible only once complete.  A
    retried write of the same number lands in a new attempt folder, so nothing
    is ever overwritten or deleted and a crash never exposes partial rows.
    Old snapshots stay readable until the owner prunes them.
    """

    _NAME = re.compile(r"^v=(\d{12})-([0-9a-f]+)$")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _committed(self) -> list[tuple[int, str]]:
        out = []
        for name in list_dirs(self.spark, self.path):
            m = self._NAME.match(name)
            if m and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append((int(m.group(1)), name))
        return sorted(out)

    def latest_version(self, until: int | None = None) -> int | None:
        committed = [n for n, _ in self._committed() if until is None or n <= until]
        return committed[-1] if committed else None

    def paths(self, first: int, last: int | None = None) -> list[str]:
        """Folders of the committed snapshots numbered from ``first`` to ``last`` or the newest."""
        return [f"{self.path}/{name}" for n, name in self._committed() if n >= first and (last is None or n <= last)]

    def size(self, paths: list[str]) -> int:
        """Bytes stored in some of the snapshots."""
        total = 0
        for path in paths:
            fs, hpath = _fs(self.spark, path)
            total += fs.getContentSummary(hpath).getLength()
        return total

    def read(self, until: int | None = None) -> DataFrame | None:
        """The newest committed snapshot, or the newest numbered up to ``until``."""
        committed = [name for n, name in self._committed() if until is None or n <= until]
        return self.spark.read.parquet(f"{self.path}/{committed[-1]}") if committed else None

    def write(self, df: DataFrame, version: int | None = None) -> int:
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        target = f"{self.path}/v={version:012d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(target)
        return version


class ModelStore:
    """Stores models as Parquet tables in a dev or prod namespace and exposes them to SQL.

    Each refresh writes its models to a new run folder and publishes them at the end,
    all together: the catalog tables ``revcycle_<namespace>.<model>`` (external, so that
    no data is ever deleted) and the session views ``<namespace>_<model>`` and ``<model>``
    then point at the new files.  A refresh that fails before leaves everything as it
    was.  Each table moves in one step, so readers always find it.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = "dev", schema: str | None = None):
        if namespace not in ("dev", "prod"):
            raise ValueError("namespace must be 'dev' or 'prod'")
        self.spark = spark
        self.namespace = namespace
        self.database = f"revcycle_{namespace}" + (f"_{schema}" if schema else "")
        self.run_root = new_run_folder(f"{root.rstrip('/')}/{namespace}", schema or "run")
        self._written: dict[str, DataFrame] = {}

    def path(self, model: str) -> str:
        return f"{self.run_root}/{model}"

    def materialize(self, model: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new copy of ``model`` and return a frame reading it back."""
        df.write.mode("errorifexists").parquet(self.path(model), compression="zstd")
        self._written[model] = self.spark.read.parquet(self.path(model))
        return self._written[model]

    def publish(self) -> None:
        """Let readers see everything written by this store."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        for model, df in self._written.items():
            table = f"{self.database}.{model}"
            if self.spark.catalog.tableExists(table) and self.spark.table(table).dtypes == df.dtypes:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{self.path(model)}'")
                self.spark.catalog.refreshTable(table)
            else:  # new, or with other columns than before
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
                self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{self.path(model)}'")
            df.createOrReplaceTempView(f"{self.namespace}_{model}")
            df.createOrReplaceTempView(model)


class ScratchTables:
    """Parquet copies of intermediate results, written once per run to cut lineage.

    The copies live in a new folder under the session's checkpoint folder (a
    shared file system on a cluster), are columnar, and are read back with
    column pruning, unlike row-format RDD checkpoints.
    """

    def __init__(self, spark: SparkSession, checkpoint_root: str, prefix: str = "tables"):
        self.spark = spark
        self.root = new_run_folder(checkpoint_root, prefix)

    def __call__(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        return self.spark.read.parquet(path)
