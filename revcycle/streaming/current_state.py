"""Streaming maintenance of current-version tables and their rollups.

Raw rows are read as a stream (any order, any batch size).  Each micro-batch
is merged into a stored current-version table (see ``plans.current``): the
winner of a key only changes when a row that ranks higher arrives, so a stale
version arriving after a newer one never overwrites it.  The stream's
checkpoint records which input has been processed, and every batch commits
under its batch id, so a restart neither loses nor repeats rows: a batch that
runs again starts from the state before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle import schemas
from revcycle.functions.ratios import money_sum
from revcycle.plans.claims import claim_payment_summary
from revcycle.plans.current import CurrentTable, Rollup, changed_rows
from revcycle.sources.store import VersionedTable, is_dir

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, not in the executors' memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def raw_stream(spark: SparkSession, path: str, spec: schemas.TableSpec,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landing table stored as a folder of Parquet files or as a single file.

    A file source watches a folder; a single-file table is read by watching its
    parent folder filtered to the file's name.
    """
    reader = spark.readStream.schema(spec.raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_dir(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run_current_table(spark: SparkSession, source_path: str, state_root: str,
                      spec: schemas.TableSpec, rollup: Rollup | None = None, available_now: bool = True,
                      max_files_per_trigger: int | None = 1000):
    """Stream ``source_path`` into the current table under ``state_root``.

    ``rollup``, if given, is kept up to date by what each batch changes: the rows of
    its keys before and after the merge.  Every batch stores its totals as a snapshot.
    A backlog is worked off in batches
    of ``max_files_per_trigger`` files, and a restart goes on after the last one.
    Returns the current table and the rollups.
    """
    current = CurrentTable(spark, f"{state_root}/current", spec)
    rollups = VersionedTable(spark, f"{state_root}/rollup")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if rollup is not None:
            before, after = changed_rows(current, batch, version)
            rollups.write(rollup.updated(rollups.read(version - 1), before, after), version)
        current.merge(batch, version)

    writer = (raw_stream(spark, source_path, spec, max_files_per_trigger).writeStream
              .foreachBatch(merge_batch)
              .option("checkpointLocation", f"{state_root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return current, rollups


def open_balance_by_payer(cleaned_claims: DataFrame) -> DataFrame:
    """Bills, outstanding money and open bills per payer over current bill versions."""
    payment = claim_payment_summary(cleaned_claims)
    return payment.groupBy("payer_name").agg(
        F.count(F.lit(1)).alias("bills"),
        money_sum("outstanding_amount").cast("decimal(29,2)").alias("outstanding"),
        F.count_if(F.col("outstanding_amount") > 0).alias("open_bills"))


def denials_by_week(cleaned_denials: DataFrame) -> DataFrame:
    """Denials and denied money per reason code and week (Monday start)."""
    dated = cleaned_denials.where(F.col("denial_date").isNotNull())
    return (dated.groupBy("denial_reason_code",
                          F.date_trunc("week", "denial_date").cast("date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("denials"),
                 money_sum("denied_amount").cast("decimal(28,2)").alias("denied_total")))


OPEN_BALANCE = Rollup(("payer_name",), open_balance_by_payer)
DENIALS_BY_WEEK = Rollup(("denial_reason_code", "week_start"), denials_by_week)


def load_monitor(spark: SparkSession, source_path: str, state_root: str,
                 spec: schemas.TableSpec = schemas.CLAIMS, watermark: str | None = None) -> DataFrame:
    """Rows and distinct raw keys per load hour and file, maintained by two stateful streams.

    Row counts are a streaming aggregation; distinct keys are a streaming
    de-duplication of (hour, file, key) followed by a count, both kept on disk in
    the state store under the checkpoint.  Without a watermark the de-duplication
    state keeps every distinct key, which is exact for any arrival order; a
    watermark bounds it when late rows older than the delay may be dropped.
    Each stream writes its running counts as snapshots; the result joins them.
    """
    from revcycle.functions.parse import raw_key
    stream = raw_stream(spark, source_path, spec)
    if watermark:
        stream = stream.withWatermark("_loaded_at", watermark)
    hour = F.window("_loaded_at", "1 hour")
    framed = stream.select(hour.start.alias("window_start"), hour.end.alias("window_end"),
                           "_source_file", raw_key(spec.key).alias("k"))
    groups = ["window_start", "window_end", "_source_file"]
    rows = framed.groupBy(*groups).agg(F.count(F.lit(1)).alias("rows"))
    keys = (framed.where(F.col("k").isNotNull()).dropDuplicates(groups + ["k"])
            .groupBy(*groups).agg(F.count(F.lit(1)).alias("keys")))
    tables = {}
    for name, agg in (("rows", rows), ("keys", keys)):
        table = VersionedTable(spark, f"{state_root}/{name}")
        tables[name] = table

        def upsert(batch: DataFrame, batch_id: int, table=table, name=name) -> None:
            previous = table.read()
            if previous is not None:
                batch = previous.join(batch.select(*groups), groups, "left_anti").unionByName(batch)
            table.write(batch, version=batch_id + 1)

        with state_on_disk(spark):
            (agg.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", f"{state_root}/checkpoint_{name}")
             .trigger(availableNow=True).start().awaitTermination())
    rows_t = tables["rows"].read()
    keys_t = tables["keys"].read()
    if keys_t is None:
        keys_t = spark.createDataFrame([], "window_start timestamp, window_end timestamp, "
                                          "_source_file string, keys bigint")
    if rows_t is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, window_end timestamp_ntz, "
                                         "_source_file string, rows bigint, keys bigint")
    return (rows_t.join(keys_t, groups, "left")
            .select("window_start", "window_end", "_source_file", "rows",
                    F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys")))
