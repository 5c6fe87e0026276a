"""Structured Streaming jobs over the export tables.

Tables are read as file streams. Stateful work (latest row per key, running
counts) is a streaming aggregation whose state lives in the checkpointed state
store, so it counts every input row exactly once across restarts. Each
micro-batch's updated keys carry their full current values and are written
with a keyed replace into a bucketed parquet table (:mod:`..operators.upsert`);
replaying a batch after a failure writes the same values again, so the sink
is idempotent. No watermark is set: late rows, however late, still count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from personlink.config import LinkSettings
from personlink.operators import link as L
from personlink.operators.standardize import standardize_sources
from personlink.operators.upsert import replace_keys
from personlink.session import materialize

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet`` (a file or a folder of files) as a stream.

    All files that have arrived form one batch unless ``files_per_batch`` is given:
    each batch costs a pass over the kept table, so many small ones add up.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parque[t]"
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def _run(spark: SparkSession, stream_writer, checkpoint: str) -> None:
    """Runs a stream over all that has arrived, its state on disk unless the session names another store.

    A stream resumed from a checkpoint goes on with the store it began with.
    """
    chosen = spark.conf.get(STATE_STORE, None)
    if chosen is None or chosen.endswith(".HDFSBackedStateStoreProvider"):  # the default, which holds all keys in memory
        spark.conf.set(STATE_STORE, DISK_STORE)
    try:
        query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        if chosen is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, chosen)


def upsert_stream(
    aggregated: DataFrame, key: Sequence[str], table_path: str, checkpoint: str
) -> None:
    """Runs a streaming aggregation and keeps its current rows in ``table_path``."""
    key = list(key)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Each further use of the batch itself would read its files and update its state again.
        rows = materialize(batch)
        replace_keys(batch.sparkSession, table_path, rows.select(*key), rows, key)

    _run(aggregated.sparkSession, aggregated.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def latest_licences(stream: DataFrame) -> DataFrame:
    """Streaming current licence rows: latest updated_at, then latest row_no."""
    latest = F.max(F.struct("updated_at", "row_no", "profession", "license_status")).alias("_w")
    return (
        stream.where(F.col("license_id").isNotNull())
        .groupBy("license_id")
        .agg(latest)
        .select(
            "license_id",
            F.col("_w.row_no").alias("row_no"),
            F.col("_w.profession").alias("profession"),
            F.col("_w.license_status").alias("license_status"),
            F.col("_w.updated_at").alias("updated_at"),
        )
    )


def latest_verdicts(stream: DataFrame) -> DataFrame:
    """Streaming latest verdict per reviewed pair, with every review counted."""
    latest = F.max(F.struct("decided_at", "decision_id", "decision", "reviewer")).alias("_w")
    return stream.groupBy("record_id", "license_id").agg(latest, F.count(F.lit(1)).alias("n_reviews")).select(
        "record_id",
        "license_id",
        F.col("_w.decision").alias("decision"),
        F.col("_w.reviewer").alias("reviewer"),
        F.col("_w.decided_at").alias("decided_at"),
        "n_reviews",
    )


def daily_intake_state(stream: DataFrame) -> DataFrame:
    """Streaming row counts per (export day, student); rows without an ID share one key."""
    return stream.groupBy(
        utc_date(F.col("exported_at")).alias("export_day"),
        F.col("record_id").isNotNull().alias("has_id"),
        F.coalesce(F.col("record_id"), F.lit("")).alias("rid"),
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def daily_intake(state: DataFrame) -> DataFrame:
    """Rows and distinct students per export day, from the per-student counts."""
    return state.groupBy("export_day").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.count(F.when(F.col("has_id"), 1)).alias("n_records"),
    )


def link_stream(
    stream: DataFrame,
    targets: DataFrame,
    links_path: str,
    checkpoint: str,
    settings: LinkSettings = LinkSettings(),
) -> None:
    """Links each arriving batch of programme rows against fixed licence keys.

    Every source row links on its own, so how the stream is cut into batches
    does not change the links. Each batch's links go to their own
    ``batch_id`` partition, overwritten on replay, so a restart neither
    duplicates nor loses links.
    """

    def link_batch(batch: DataFrame, batch_id: int) -> None:
        links = L.link(materialize(standardize_sources(batch)), targets, settings).select(
            "src_row_no", "record_id", "tgt_row_no", "license_id", "match_score"
        )
        (
            links.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(links_path)
        )

    _run(stream.sparkSession, stream.writeStream.foreachBatch(link_batch), checkpoint)
