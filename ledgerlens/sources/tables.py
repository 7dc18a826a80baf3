"""Reading the ledger tables.

A ledger folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import (DateType, DecimalType, LongType, StringType, StructField,
                               StructType, TimestampType)

#: Tables of a ledger folder, fact first.
LEDGER_TABLES = (
    "ledger_entries", "fleet_buses", "bus_models", "staff", "payees",
    "expense_categories", "payee_categories", "retirement_changes",
    "voided_entries",
)

#: Outside numeric sources used by the digit tests.
DIGIT_SOURCES = ("county_expenses", "area_populations", "stat_pages")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a ledger folder as a DataFrame (a lazy Parquet scan)."""
    return spark.read.parquet(table_path(root, name))


def distinct_entries(ledger: DataFrame, key: str = "entry_id") -> DataFrame:
    """One row per ledger entry.

    Re-sent rows repeat an entry whole (equal key means equal row), so keeping
    any one row per key is exact. Spark plans this as a partial aggregate before
    the shuffle, so repeated copies are dropped map-side.
    """
    return ledger.dropDuplicates([key])


#: Metadata of ``entry_id`` in a stored ledger that holds every entry once.
STORED_ONCE = "stored_once"


def mark_stored_once(ledger: DataFrame) -> DataFrame:
    """A ledger without copies, to be written as a table that says so.

    The mark is kept in the table's schema. ``ledger_entries`` then needn't move all
    rows by their entry each time the table is read. Rows added later must be new entries.
    """
    return ledger.withMetadata("entry_id", {STORED_ONCE: True})


def ledger_entries(spark: SparkSession, root: str, where: Column | None = None) -> DataFrame:
    """The ledger with one row per entry, keeping only rows that satisfy ``where``.

    Copies of an entry are equal rows, so filtering before the deduplication
    gives the same result as filtering after it. Filtering first lets the
    predicate reach the Parquet scan (row groups skipped by their
    statistics) and shuffles only the rows that pass.
    """
    table = read_table(spark, root, "ledger_entries")
    rows = table if where is None else table.where(where)
    return rows if table.schema["entry_id"].metadata.get(STORED_ONCE) else distinct_entries(rows)


#: Declared schema of a ledger table (money as decimal, times in UTC).
LEDGER_SCHEMA = StructType([
    StructField("entry_id", LongType()),
    StructField("entry_date", DateType()),
    StructField("bus_id", LongType()),
    StructField("vendor_id", LongType()),
    StructField("category_id", LongType()),
    StructField("employee_id", LongType()),
    StructField("countersigner_id", LongType()),
    StructField("amount", DecimalType(13, 2)),
    StructField("invoice_ref", StringType()),
    StructField("memo", StringType()),
    StructField("loaded_at", TimestampType()),
])

#: Declared schema of the fleet table.
FLEET_SCHEMA = StructType([
    StructField("bus_id", LongType()),
    StructField("model_id", LongType()),
    StructField("road_conditions", DecimalType(4, 3)),
    StructField("first_in_service", DateType()),
    StructField("retired_on", DateType()),
    StructField("depot", StringType()),
])

LEDGER_COLUMNS = tuple(f.name for f in LEDGER_SCHEMA.fields)
FLEET_COLUMNS = tuple(f.name for f in FLEET_SCHEMA.fields)
