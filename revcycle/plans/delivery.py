"""Taking in a delivery: its files join the raw tables, and the stored models follow.

The staging tables are recomputed for the delivered keys only; all other rows
are taken over from the stored copy.  The models above them read the new
staging tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle import schemas
from revcycle.plans.models import ALL_MODELS, STAGING_MODELS, RevenueModels
from revcycle.plans.staging import STAGING_BUILDERS, clean_column, stage
from revcycle.session import ensure_checkpoint_dir
from revcycle.sources.inbound import LandingLoad, file_summary, inbound_records, records_as_raw_rows
from revcycle.sources.store import ModelStore, ScratchTables


class GrownTables:
    """The raw tables together with everything that was loaded under a landing folder."""

    def __init__(self, raw_tables, load: LandingLoad):
        self.raw_tables = raw_tables
        self.load = load

    def __getitem__(self, table: str) -> DataFrame:
        return self.raw_tables[table].unionByName(self.load.read_table(table))


def append_accepted(load: LandingLoad, lines: DataFrame, accepted: DataFrame) -> None:
    """Append the records of the accepted files, table by table; files loaded before are passed over."""
    records = inbound_records(lines)
    for spec in (schemas.BY_RAW[STAGING_BUILDERS[model][0]] for model in STAGING_MODELS):
        files = (accepted.where(F.col("table_name") == spec.raw_table).select("file_name")
                 .join(load.loaded_files(spec.raw_table), "file_name", "left_anti"))
        if not files.isEmpty():
            load.append(records_as_raw_rows(records.join(files, "file_name", "left_semi"), spec, load.loaded_at),
                        files, spec.raw_table)


def updated_staging(stored: DataFrame, raw: DataFrame, delivered: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """The staging table after a delivery: delivered keys from their raw versions, the others as stored.

    Keys are compared trimmed, as staging shows them; missing keys count as one.
    """
    key = next(c for c in spec.columns if c.raw == spec.key)
    touched = delivered.select(clean_column(key).alias("_touched")).distinct()
    versions = (raw.withColumn("_key", clean_column(key))
                .join(touched, F.col("_key").eqNullSafe(F.col("_touched")), "left_semi").drop("_key"))
    kept = stored.join(touched, F.col(key.name).eqNullSafe(F.col("_touched")), "left_anti")
    return kept.unionByName(stage(versions, spec))


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows_before, rows_after, and by how many copies of equal rows the tables differ, added and removed.

    File names and load times don't count as columns.  Rows are told apart by 128
    bits of hashes over their values and missing values, so that wide rows aren't
    shuffled.
    """
    columns = [c for c in after.columns if c not in schemas.LINEAGE]
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    marks = [F.xxhash64(F.lit(seed), missing, *columns).alias(f"_mark{seed}") for seed in (0, 1)]
    rows = (before.select(*columns).select(*marks, F.lit(False).alias("_new"))
            .unionAll(after.select(*columns).select(*marks, F.lit(True).alias("_new")))
            .groupBy("_mark0", "_mark1").agg(F.count_if(~F.col("_new")).alias("_before"), F.count_if("_new").alias("_after")))
    more = F.col("_after") - F.col("_before")
    sums = {"rows_before": F.col("_before"), "rows_after": F.col("_after"),
            "added": F.greatest(more, F.lit(0)), "removed": F.greatest(-more, F.lit(0))}
    return rows.agg(*[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in sums.items()])


def delivery_refresh(spark: SparkSession, raw_tables, lines: DataFrame, load: LandingLoad, stored: RevenueModels,
                     store: ModelStore) -> DataFrame:
    """Take in the delivered lines and publish all fifteen models anew; report the changes in each.

    A file with a wrong header or a record of the wrong width is left out whole
    and listed in the published table `files_left_out`.  `stored` holds the models
    as they were.  A run that broke off can be repeated with the same load time:
    files already appended stay as they are, and their keys are updated again.
    """
    summary = ScratchTables(spark, ensure_checkpoint_dir(spark), "delivery")("files", file_summary(lines))
    sound = F.col("ok") & (F.col("ragged") == 0)
    append_accepted(load, lines, summary.where(sound))
    store.materialize("files_left_out", summary.where(~sound))

    grown, staging = GrownTables(raw_tables, load), {}
    for model in STAGING_MODELS:
        table = STAGING_BUILDERS[model][0]
        staging[model] = updated_staging(stored[model], grown[table], load.appended(table), schemas.BY_RAW[table])
    models = RevenueModels(grown, staging).materialize(store.materialize, ALL_MODELS)
    with ThreadPoolExecutor(max_workers=4) as pool:
        changes = list(pool.map(lambda name: row_changes(stored[name], models[name]).first(), ALL_MODELS))
    store.publish()
    return spark.createDataFrame([(name, *row) for name, row in zip(ALL_MODELS, changes)],
                                 "model string, rows_before bigint, rows_after bigint, added bigint, removed bigint")
