"""Structured Streaming monitors over a ledger that arrives as files.

Both monitors read new ledger files as they land, drop re-sent copies by
``entry_id`` and never drop a row for being late: rows can arrive months
after their invoice date, so no watermark bounds the deduplication state.
That state is kept in the checkpoint folder (RocksDB on each executor,
snapshotted to the checkpoint), so a stopped monitor restarted on the same
checkpoint continues where it left off and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlens.sources.tables import LEDGER_SCHEMA

ROCKSDB_PROVIDER = \
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ledger_stream(spark: SparkSession, source_dir: str, schema: StructType = LEDGER_SCHEMA,
                  files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files of ``source_dir`` as a stream, read with the declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def daily_totals(entries: DataFrame) -> DataFrame:
    """Invoices (distinct ``entry_id``) and spend per ``entry_date``.

    The deduplication runs before the aggregate, so a re-sent copy adds
    neither an invoice nor its amount; a NULL amount counts as an invoice
    and adds no spend.
    """
    return (entries.dropDuplicates(["entry_id"])
                   .groupBy("entry_date")
                   .agg(F.count(F.lit(1)).alias("invoices"),
                        F.sum("amount").alias("spend")))


def threshold_alerts(entries: DataFrame, low: str = "995", high: str = "1000") -> DataFrame:
    """One row per distinct entry with ``low <= amount < high``.

    The filter runs first, so the deduplication state holds only alert
    candidates, not every entry of the ledger.
    """
    lo, hi = F.lit(low).cast("decimal(13,2)"), F.lit(high).cast("decimal(13,2)")
    return (entries.where((F.col("amount") >= lo) & (F.col("amount") < hi))
                   .dropDuplicates(["entry_id"])
                   .select("entry_id", "vendor_id", "employee_id", "entry_date",
                           "amount", "loaded_at"))


def _use_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or \
            "HDFSBackedStateStoreProvider" in spark.conf.get(
                "spark.sql.streaming.stateStore.providerClass"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def start_daily_monitor(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                        out_path: str, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Keep ``out_path`` holding the current daily totals of the ledger stream.

    The totals are one row per invoice date, a small table, so every
    micro-batch rewrites it whole from the complete-mode result. A batch
    replayed after a restart writes the same table again, so the output is
    exactly-once even though the write itself is an overwrite.
    """
    _use_rocksdb(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = (daily_totals(ledger_stream(spark, source_dir, files_per_batch=files_per_batch))
              .writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(write))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_threshold_alerts(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                           out_path: str, files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Append each new alert once to the Parquet table at ``out_path``.

    The file sink records every committed batch in its own log beside the
    data, and readers of the folder see only committed files, so a batch
    replayed after a restart never writes an alert twice.
    """
    _use_rocksdb(spark)
    writer = (threshold_alerts(ledger_stream(spark, source_dir, files_per_batch=files_per_batch))
              .writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint_dir)
              .format("parquet")
              .option("path", out_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
