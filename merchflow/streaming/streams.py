"""Structured Streaming jobs over arriving files.

Every job reads a folder of Parquet files as a stream with a declared schema and handles each
micro-batch in ``foreachBatch``. Writes are keyed by batch id (``<table>/batch=<id>``) and
overwrite that one folder, so a batch replayed after a failure replaces its own output instead
of duplicating it; the checkpoint records which batches are done, so a restart resumes after
the last committed batch. Rows need no watermark: each is handled on its own, however late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.distributed import materialize
from merchflow.operators import cleansing, intake, promotion
from merchflow.plans.publish import current_tables, latest_outcomes, publish_promotion
from merchflow.sources import schemas
from merchflow.sources.snapshots import SnapshotStore
from merchflow.sources.tables import ShopTables, conform, table_path


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows written by all batches."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    # with the schema declared, a folder whose first write never finished reads as empty
    return spark.read.schema(f"{schema}, batch bigint").parquet(path).drop("batch")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def table_source(spark: SparkSession, root: str, table: str) -> tuple[str, str | None]:
    """(folder, file filter) to stream ``<root>/<table>.parquet`` from, be it a folder or one file."""
    path = table_path(root, table)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return (path, None) if files.getFileStatus(jvm_path).isDirectory() else (root, f"{table}.parquet")


def file_stream(
    spark: SparkSession, source: str, table: str, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schemas.ALL_SCHEMAS[table])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Cleansing ------------------------------------------------------------------------------

QUARANTINE_SCHEMA = (
    "entry_id bigint, ok boolean, error string, customer_name string, insta_handle string, order_date date, "
    "paypal_reference string, variant_code string, quantity int, unit_price decimal(10,2), status string"
)


def stream_quarantine_entries(
    spark: SparkSession, source: str, out: str, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Clean arriving staging rows into ``<out>/clean`` and ``<out>/quarantined``.

    Returns both tables read back, one row per queued entry.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = conform(batch, "order_entry", schemas.ORDER_ENTRY)
        cleaned = cleansing.quarantine_entries(rows).persist()
        good, bad = cleansing.split_quarantine(cleaned)
        _write_batch(good, f"{out}/clean", batch_id)
        _write_batch(bad, f"{out}/quarantined", batch_id)
        cleaned.unpersist()

    run_stream(file_stream(spark, source, "order_entry", glob, max_files), handle, f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/clean", QUARANTINE_SCHEMA).unionByName(
        read_batches(spark, f"{out}/quarantined", QUARANTINE_SCHEMA)
    )


# Intake ---------------------------------------------------------------------------------

INTAKE_RESULT_SCHEMA = "request_id bigint, accepted boolean, error string"
STAGED_SCHEMA = ", ".join(
    ["request_id bigint"] + [f"{f.name} {f.dataType.simpleString()}" for f in schemas.ORDER_ENTRY.fields]
)


def stream_intake_requests(
    spark: SparkSession,
    source: str,
    catalog: ShopTables,
    out: str,
    glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Admit arriving form submissions exactly once, appending accepted ones to staging.

    Request ids already handled are kept as the stream's state, spread over its partitions, and the
    highest id of a staged row is handed from batch to batch. So a batch reads only what has arrived,
    however long the stream has run. Appended rows get ids above every staged one.
    """
    staged = catalog.order_entry.select(F.coalesce(F.max("id"), F.lit(0))).first()[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # written once, so that the state is asked once
        fresh = materialize(conform(batch, "intake_requests", schemas.INTAKE_REQUESTS))
        before = f"{out}/last_id/batch={batch_id - 1}"
        last = max(staged, spark.read.parquet(before).first()[0]) if batch_id else staged
        results, new_rows = intake.intake(fresh, catalog.replace(order_entry=spark.range(last, last + 1)))
        _write_batch(results, f"{out}/results", batch_id)
        _write_batch(new_rows, f"{out}/order_entry", batch_id)
        written = spark.read.schema(STAGED_SCHEMA).parquet(f"{out}/order_entry/batch={batch_id}")
        _write_batch(written.select(F.coalesce(F.max("id"), F.lit(last)).alias("id")), f"{out}/last_id", batch_id)

    requests = file_stream(spark, source, "intake_requests", glob, max_files).dropDuplicates(["request_id"])
    run_stream(requests, handle, f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/results", INTAKE_RESULT_SCHEMA)


# Promotion ------------------------------------------------------------------------------

def stream_promote_entries(
    spark: SparkSession,
    source: str,
    baseline: ShopTables,
    store: SnapshotStore,
    checkpoint: str,
    glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Promote arriving staging rows, each micro-batch against the stock earlier ones left.

    Each batch adds its rows to the staging table of the newest snapshot, promotes the whole
    queue (so earlier failures are retried) and publishes a snapshot keyed by the batch id.
    Returns each staged line's outcome from the last batch that selected it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_id = f"batch-{batch_id:08d}"
        if store.find(run_id) is not None:
            return
        t = current_tables(store, baseline)
        arriving = conform(batch, "order_entry", schemas.ORDER_ENTRY)
        fresh = arriving.join(t.order_entry.select("id"), "id", "left_anti")
        run = promotion.promote_entries(t.replace(order_entry=t.order_entry.unionByName(fresh)), "script")
        publish_promotion(store, t, run, run_id, {"batch_id": batch_id}, arrived=fresh)

    run_stream(file_stream(spark, source, "order_entry", glob, max_files), handle, checkpoint)
    return latest_outcomes(spark, store).select(
        F.col("line_key").alias("entry_id"), "processed", "error_note", "order_number", "insta_handle"
    )
