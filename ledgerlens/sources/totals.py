"""A stored table of monthly spend per vendor, kept current delivery by delivery.

Entries and voids arrive in any split and order, and a delivery may come twice.
Each one adds a folder to the store: the entries it counted, the voids it brought
and the totals after it. The delivery counts from the moment that its folder is
entered in the store's log, which is the last step. What a stopped run left behind
is never entered, so running it again counts nothing twice. One delivery is applied
at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.changes import ensure_table

_LOG = "position long, folder string"
_COUNTED = "entry_id long, vendor_id long, month_start date, amount decimal(13,2)"
_VOIDS = "entry_id long"
_TOTALS = "vendor_id long, month_start date, invoices long, priced long, spend decimal(23,2)"


def delivery_folders(spark: SparkSession, store: str) -> list[str]:
    """Folders of the deliveries applied so far, oldest first."""
    ensure_table(spark, f"{store}/log", spark.createDataFrame([], _LOG).schema)
    rows = spark.read.schema(_LOG).parquet(f"{store}/log").orderBy("position").collect()
    return [f"{store}/{r.folder}" for r in rows]


def stored_part(spark: SparkSession, folders: list[str], part: str, schema: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/{part}" for folder in folders])


def enter_delivery(spark: SparkSession, store: str, position: int, folder: str) -> None:
    """Makes a written delivery count: the last step of applying it."""
    spark.createDataFrame([(position, folder)], _LOG).coalesce(1).write.mode("append").parquet(f"{store}/log")


def apply_delivery(spark: SparkSession, store: str, entries: DataFrame, voids: DataFrame) -> None:
    """Adds a delivery of ledger entries and voids, either of which may be empty.

    Only the delivery is aggregated. Stored entries are looked up by their id, to
    pass over those counted before and to take back those that are voided now.
    """
    done = delivery_folders(spark, store)
    folder = f"delivery-{uuid.uuid4().hex}"
    counted, voided = stored_part(spark, done, "entries", _COUNTED), stored_part(spark, done, "voids", _VOIDS)

    new_voids = voids.select("entry_id").distinct().join(voided, "entry_id", "left_anti")
    new_voids.write.parquet(f"{store}/{folder}/voids")
    new_voids = spark.read.schema(_VOIDS).parquet(f"{store}/{folder}/voids")
    fresh = (entries.select("entry_id", "vendor_id", F.trunc("entry_date", "month").alias("month_start"), "amount")
                    .dropDuplicates(["entry_id"])
                    .join(counted, "entry_id", "left_anti")
                    .join(voided.union(new_voids), "entry_id", "left_anti"))
    fresh.write.parquet(f"{store}/{folder}/entries")
    fresh = spark.read.schema(_COUNTED).parquet(f"{store}/{folder}/entries")

    taken_back = counted.join(new_voids, "entry_id", "left_semi")
    changes = [rows.select("vendor_id", "month_start", F.lit(sign).cast("long").alias("invoices"),
                           F.when(F.col("amount").isNotNull(), sign).otherwise(0).cast("long").alias("priced"),
                           (F.coalesce("amount", F.lit(0)) * sign).cast("decimal(23,2)").alias("spend"))
               for rows, sign in ((fresh, 1), (taken_back, -1))]
    totals = stored_part(spark, done[-1:], "totals", _TOTALS).union(changes[0]).union(changes[1])
    (totals.groupBy("vendor_id", "month_start")
           .agg(*[F.sum(c).alias(c) for c in ("invoices", "priced", "spend")]).where("invoices > 0")
           .withColumn("spend", F.col("spend").cast("decimal(23,2)")).write.parquet(f"{store}/{folder}/totals"))
    enter_delivery(spark, store, len(done), folder)


def vendor_totals(spark: SparkSession, store: str) -> DataFrame:
    """``vendor_id, month_start, invoices, spend``; spend is NULL when no invoice has an amount."""
    return stored_part(spark, delivery_folders(spark, store)[-1:], "totals", _TOTALS).select(
        "vendor_id", "month_start", "invoices", F.when(F.col("priced") > 0, F.col("spend")).alias("spend"))
