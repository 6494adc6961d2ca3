"""Delivered CSV files on a file system: scan, header check and load into landing tables.

Files are UTF-8, comma-separated, optionally quoted (``""`` is a quote inside
a quoted field), with one header row, plain or gzip.  A quoted field may hold
commas, blanks, backslashes and line breaks.  Fields bind to the declared
columns by position; the header is checked separately, per file, against the
declared column list.  Scans use Spark's CSV reader with an explicit all-text
schema (never inference) and fail fast on a record with the wrong number of
fields.
"""

from __future__ import annotations

import traceback
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle import schemas
from revcycle.functions.parse import NULL_TOKENS
from revcycle.sources.raw import with_lineage
from revcycle.sources.inbound import BOM, LandingLoad, expected_columns, split_record, table_of
from revcycle.sources.store import list_files


def now() -> str:
    """The current time in UTC, as a load time."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def csv_scan(spark: SparkSession, paths, spec: schemas.TableSpec,
             loaded_at: str | None = None, multi_line: bool = True) -> DataFrame:
    """Raw rows of ``spec``'s table from CSV files, with null tokens as NULL and lineage added.

    Blanks around a field are dropped, those inside its quotes are kept, so that a
    quoted ``' NULL'`` stays text.  With ``multi_line``, quoted fields may span lines,
    and each file is read by one task, as gzip files are anyway.  Turn it off for
    large plain files whose records never span lines, so that Spark can split them.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    schema = ", ".join(f"`{c}` string" for c in spec.raw_columns)
    df = (spark.read.schema(schema)
          .option("header", True).option("quote", '"').option("escape", '"')
          .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
          .option("mode", "FAILFAST").option("multiLine", multi_line).option("encoding", "UTF-8")
          .csv(paths))
    rows = df.select(*[F.when(~F.col(c).isin(*NULL_TOKENS), F.col(c)).alias(c) for c in spec.raw_columns],
                     F.col("_metadata.file_name").alias("__file"))
    return with_lineage(rows, loaded_at or now(), source_file="__file").drop("__file")


def write_csv(rows: DataFrame, spec: schemas.TableSpec, folder: str) -> None:
    """Write the business columns of a raw table to a new folder of gzip CSV files.

    ``csv_scan`` reads back the same text: every value is quoted, NULL is an empty field.
    """
    (rows.select(*spec.raw_columns).write.option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("compression", "gzip").csv(folder))


def file_header_audit(spark: SparkSession, paths, table: str | None = None) -> DataFrame:
    """One row per file: file_name, table_name, found (first line) and ok, as for delivered lines.

    Only the first block of each file is read for its header: the first line
    is the smallest row id within that block.  Empty files appear with a NULL
    header and fail.  The table follows from the file name unless it is given.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    text = spark.read.text(paths)
    names = [p.rstrip("/").rsplit("/", 1)[-1] for p in text.inputFiles()]
    files = spark.createDataFrame([(n,) for n in sorted(set(names))], "file_name string")
    first = (text.where(F.col("_metadata.file_block_start") == 0)
             .select(F.col("_metadata.file_name").alias("file_name"), "value",
                     F.monotonically_increasing_id().alias("__pos"))
             .groupBy("file_name").agg(F.min_by("value", "__pos").alias("found")))
    audited = files.join(first, "file_name", "left").withColumn(
        "table_name", F.lit(table) if table else table_of(F.col("file_name")))
    header = F.regexp_replace(F.col("found"), "^" + BOM, "")
    parsed = F.transform(split_record(header), lambda n: F.trim(n))
    ok = F.coalesce(parsed == expected_columns(F.col("table_name")), F.lit(False))
    return audited.select("file_name", "table_name", "found", ok.alias("ok"))


def delivered_files(spark: SparkSession, csv_dir: str, table: str) -> dict[str, str]:
    """CSV files of a table by name: ``<table>_*`` in the folder, or any in its subfolder ``<table>``."""
    own = [f for f in list_files(spark, csv_dir) if f.rsplit("/", 1)[-1].startswith(table + "_")]
    own += list_files(spark, f"{csv_dir.rstrip('/')}/{table}")
    return {f.rsplit("/", 1)[-1]: f for f in own if f.endswith((".csv", ".csv.gz"))}


def load_csv_directory(spark: SparkSession, csv_dir: str, target_root: str,
                       loaded_at: str | None = None, multi_line: bool = True) -> DataFrame:
    """Load the delivered CSV files of a folder into the landing tables.

    Tables load in the declared order.  A table without files is skipped; a
    bad header or a malformed record fails the table, appends nothing of it and
    stops the run (later tables are not run).  Any other error is raised.
    The load time is the current time (UTC) unless given; to resume a load, give
    its load time again, and files it has appended are left out.
    """
    load = LandingLoad(spark, target_root, loaded_at or now())
    report, stopped = [], False
    for spec in schemas.TABLES:
        table = spec.raw_table
        files = {} if stopped else delivered_files(spark, csv_dir, table)
        if stopped or not files:
            report.append((table, len(files), "not_run" if stopped else "skipped", 0))
            continue
        done = {r["file_name"] for r in load.loaded_files(table).select("file_name").collect()}
        todo = sorted(files.keys() - done)
        stopped = not file_header_audit(spark, list(files.values()), table).where(~F.col("ok")).isEmpty()
        if todo and not stopped:
            names = spark.createDataFrame([(name,) for name in todo], "file_name string")
            rows = csv_scan(spark, [files[name] for name in todo], spec, load.loaded_at, multi_line)
            try:
                load.append(rows, names, table)
            except Exception as error:
                if "MALFORMED_RECORD" not in f"{error} {traceback.format_exc()}":
                    raise
                stopped = True
        report.append((table, len(files), "failed", 0) if stopped
                      else (table, len(files), "loaded", load.totals(table)[1]))
    return spark.createDataFrame(
        report, "table_name string, files bigint, status string, rows_loaded bigint")


def control_totals(load: LandingLoad) -> DataFrame:
    """What a load appended, per table and column, to compare with the sender's own totals.

    Columns: table_name, column_name, rows_loaded, filled (values that aren't NULL)
    and characters (their total length).  They are counted in the landed rows.
    """
    totals = None
    for spec in schemas.TABLES:
        sums = load.appended(spec.raw_table).agg(F.count(F.lit(1)).alias("rows"), *[
            F.struct(F.count(c).alias("filled"), F.coalesce(F.sum(F.length(c)), F.lit(0)).alias("characters")).alias(c)
            for c in spec.raw_columns])
        rows = sums.select(F.inline(F.array(*[
            F.struct(F.lit(spec.raw_table).alias("table_name"), F.lit(c).alias("column_name"), F.col("rows").alias("rows_loaded"),
                     F.col(f"{c}.filled").alias("filled"), F.col(f"{c}.characters").alias("characters"))
            for c in spec.raw_columns])))
        totals = rows if totals is None else totals.unionAll(rows)
    return totals
