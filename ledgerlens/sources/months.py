"""A ledger stored by invoice month, where voids rewrite only the months they touch.

The store holds folders of Parquet files, one for each month and version, and a log.
The log names the folder that holds each month now, and what each restatement took
out of it. Voids write new folders for the months that lose entries and then enter
these in the log, all in one file, as the last step. So a stopped run changes
nothing and can be run again, files of other months stay as they are, and readers
that began before keep their files. One change is applied at a time.

Entries need a date.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.changes import ensure_table
from ledgerlens.sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA, distinct_entries

_LOG = ("position long, entry_month date, folder string, void_month date, removed long, "
        "removed_amount decimal(23,2), invoices_left long, spend_left decimal(23,2)")


def _log(spark: SparkSession, store: str) -> DataFrame:
    ensure_table(spark, f"{store}/log", spark.createDataFrame([], _LOG).schema)
    return spark.read.schema(_LOG).parquet(f"{store}/log")


def _folders(spark: SparkSession, store: str) -> dict:
    """The folder that holds each month now; months without entries have none."""
    last = _log(spark, store).groupBy("entry_month").agg(F.max(F.struct("position", "folder")).alias("last"))
    return {row["entry_month"]: row["last"]["folder"] for row in last.collect() if row["last"]["folder"]}


def _read(spark: SparkSession, store: str, folders: dict) -> DataFrame:
    """Entries of the given months, each with the month it is stored under."""
    if not folders:
        return spark.createDataFrame([], LEDGER_SCHEMA).withColumn("entry_month", F.lit(None).cast("date"))
    rows = spark.read.schema(LEDGER_SCHEMA).parquet(*[f"{store}/{folder}" for folder in folders.values()])
    return rows.withColumn("entry_month", F.trunc("entry_date", "month").cast("date"))


def _write(rows: DataFrame, store: str) -> str:
    """Writes months to a fresh folder. Large months are spread over tasks, small ones share them."""
    version = f"version-{uuid.uuid4().hex[:12]}"
    rows.hint("rebalance", "entry_month").write.partitionBy("entry_month").parquet(f"{store}/{version}")
    return version


def _folder(version: str):
    return F.concat(F.lit(f"{version}/entry_month="), F.col("entry_month").cast("string"))


def store_by_month(ledger: DataFrame, store: str) -> None:
    """Stores each entry of ``ledger`` once. A store that has entries already stays as it is."""
    spark = ledger.sparkSession
    if not _log(spark, store).isEmpty():
        return
    month = F.trunc("entry_date", "month").cast("date").alias("entry_month")
    version = _write(distinct_entries(ledger).select(*LEDGER_COLUMNS, month), store)
    months = spark.read.parquet(f"{store}/{version}").select("entry_month").distinct()
    _enter(months.select(F.lit(0).cast("long").alias("position"), F.col("entry_month").cast("date"),
                         _folder(version).alias("folder")), store)


def _enter(rows: DataFrame, store: str) -> None:
    schema = rows.sparkSession.createDataFrame([], _LOG)
    schema.unionByName(rows, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(f"{store}/log")


def stored_ledger(spark: SparkSession, store: str) -> DataFrame:
    """The ledger as it stands after all voids applied so far."""
    return _read(spark, store, _folders(spark, store)).select(*LEDGER_COLUMNS)


def apply_voids(store: str, voids: DataFrame) -> None:
    """Takes voided entries out of the store, by batches: the calendar months of ``voided_at``.

    Any number of batches can be applied in one go, with the same result as one after
    the other: an entry leaves with its earliest void, and each month that loses
    entries is rewritten once. Voids applied before, and those of entries that aren't
    stored, change nothing.
    """
    spark = voids.sparkSession
    folders = _folders(spark, store)
    first = voids.groupBy("entry_id").agg(F.trunc(F.min("voided_at"), "month").cast("date").alias("void_month"))
    hit = _read(spark, store, folders).select("entry_id", "entry_month").join(first, "entry_id", "left_semi")
    touched = {row["entry_month"]: folders[row["entry_month"]] for row in hit.select("entry_month").distinct().collect()}
    if not touched:
        return
    rows = _read(spark, store, touched).join(first, "entry_id", "left")
    version = _write(rows.where("void_month is null").drop("void_month"), store)

    # What is left after a batch is the month's total without this batch and those before it.
    sums = rows.groupBy("entry_month", "void_month").agg(
        F.count(F.lit(1)).alias("n"), F.count("amount").alias("priced"), F.sum("amount").alias("amount"))
    later = Window.partitionBy("entry_month").orderBy(F.col("void_month").desc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    month, kept = Window.partitionBy("entry_month"), F.col("void_month").isNull()
    report = sums.select(
        "*", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("invoices_left"),
        F.when(F.sum("priced").over(later) > 0, F.sum("amount").over(later)).alias("spend_left"),
        F.max(kept).over(month).alias("has_entries")).where(~kept)
    position = _log(spark, store).agg(F.max("position")).first()[0] + 1
    _enter(report.select(
        F.lit(position).cast("long").alias("position"), "entry_month",
        F.when(F.col("has_entries"), _folder(version)).alias("folder"), "void_month", F.col("n").alias("removed"),
        F.col("amount").cast("decimal(23,2)").alias("removed_amount"), "invoices_left",
        F.col("spend_left").cast("decimal(23,2)").alias("spend_left")), store)


def restatements(spark: SparkSession, store: str) -> DataFrame:
    """What each batch of voids took out of each invoice month, and what it left there."""
    found = _log(spark, store).where("void_month is not null").groupBy("void_month", "entry_month")
    last = F.max(F.struct("position", "invoices_left", "spend_left"))
    return found.agg(F.sum("removed").alias("removed"), F.sum("removed_amount").cast("decimal(23,2)").alias("removed_amount"),
                     last.alias("last")).select("void_month", "entry_month", "removed", "removed_amount",
                                                "last.invoices_left", "last.spend_left")
