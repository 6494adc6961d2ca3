"""Reading the raw landing tables.

The landing tables are Parquet datasets named after the entity (for example
``<root>/claims_and_billing.parquet``).  Business columns are text exactly as
delivered, followed by ``_source_file`` and ``_loaded_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle import schemas

RAW_TABLES = tuple(t.raw_table for t in schemas.TABLES)


def raw_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan one landing table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(raw_path(root, table))


def with_lineage(df: DataFrame, loaded_at: str, source_file=None) -> DataFrame:
    """Add ``_source_file`` and ``_loaded_at`` to rows read from delivered files.

    The file name comes from the scan's file metadata unless a column is given;
    the load time is one literal per load, so a test or a rerun can fix it.
    """
    source = F.col("_metadata.file_name") if source_file is None else F.col(source_file)
    return df.select("*", source.alias("_source_file"),
                     F.lit(loaded_at).cast("timestamp_ntz").alias("_loaded_at"))


def publish_views(frames: dict[str, DataFrame], prefix: str = "") -> None:
    """Expose each DataFrame to SQL as a session view named ``prefix + name``."""
    for name, df in frames.items():
        df.createOrReplaceTempView(prefix + name)


class RawTables:
    """Lazily opened landing tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_raw(self.spark, self.root, table)
        return self._frames[table]

    def all(self) -> dict[str, DataFrame]:
        return {t: self[t] for t in RAW_TABLES}
