"""Trailing quartiles of invoice amounts, kept current as the ledger grows.

Each delivery adds one quantile sketch for each vendor and invoice month it holds.
Sketches merge, so the quartiles of any months follow from these summaries alone,
without reading their invoices again. Deliveries arrive in any split and order, and
may repeat entries: those counted before are passed over by their ids. A delivery
counts once it is in the store's log, as in ``ledgerlens.sources.totals``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.totals import delivery_folders, enter_delivery, stored_part

#: Values that a sketch keeps on its lowest level. Ranks are then off by about 0.1% at
#: most, and exact for groups of up to this size.
SKETCH_SIZE = 4096

_COUNTED = "entry_id long, vendor_id long, month_start date, cents long"
_SKETCHES = "vendor_id long, month_start date, n long, sketch binary"


def add_amounts(spark: SparkSession, store: str, entries: DataFrame) -> None:
    """Adds a delivery of ledger entries to the summaries."""
    done = delivery_folders(spark, store)
    folder = f"delivery-{uuid.uuid4().hex}"
    fresh = (entries.select("entry_id", "vendor_id", F.trunc("entry_date", "month").cast("date").alias("month_start"),
                            (F.col("amount") * 100).cast("long").alias("cents"))
                    .dropDuplicates(["entry_id"])
                    .join(stored_part(spark, done, "entries", _COUNTED).select("entry_id"), "entry_id", "left_anti"))
    fresh.write.parquet(f"{store}/{folder}/entries")
    (spark.read.schema(_COUNTED).parquet(f"{store}/{folder}/entries").groupBy("vendor_id", "month_start")
          .agg(F.count("cents").alias("n"), F.kll_sketch_agg_bigint("cents", SKETCH_SIZE).alias("sketch"))
          .write.parquet(f"{store}/{folder}/sketches"))
    enter_delivery(spark, store, len(done), folder)


def trailing_quartiles(spark: SparkSession, store: str, months: int = 12) -> DataFrame:
    """``vendor_id, month_start, n, q1, median, q3`` over each month and those before it, ``months`` in all.

    Months run up to the latest one of any entry. The quartiles are amounts from the
    window; one without amounts has no row.
    """
    sketches = stored_part(spark, delivery_folders(spark, store), "sketches", _SKETCHES)
    last = sketches.agg(F.max("month_start").alias("last"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    windows = (sketches.where("n > 0").crossJoin(last).withColumn("ahead", ahead)
                       .withColumn("month_start", F.add_months("month_start", F.col("ahead")))
                       .where("month_start <= last").groupBy("vendor_id", "month_start")
                       .agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")))
    ranks = F.array(*map(F.lit, (0.25, 0.5, 0.75)))
    found = windows.withColumn("at", F.kll_sketch_get_quantile_bigint("sketch", ranks))
    return found.select("vendor_id", "month_start", "n", *[
        (F.col("at")[i].cast("decimal(15,0)") / 100).cast("decimal(13,2)").alias(name)
        for i, name in enumerate(("q1", "median", "q3"))])
