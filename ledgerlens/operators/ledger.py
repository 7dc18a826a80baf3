"""Filters, projections, joins and period aggregates over a ledger.

Joins to dimension tables are plain equi-joins: Spark's planner, and adaptive
execution at runtime, broadcast a dimension only when its measured size is
under the broadcast threshold and fall back to a shuffle join otherwise, so
no side is broadcast on an unchecked guess.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import currency_text, full_name, in_band, years_between


# --- filters and reshaping -------------------------------------------------

def amount_band(df: DataFrame, amount: str, lo=None, hi=None) -> DataFrame:
    """Rows with ``lo <= amount < hi``; either bound may be omitted."""
    return df.where(in_band(amount, lo, hi))


def period_filter(df: DataFrame, date: str, ranges: Iterable[tuple[int, int]] = (),
                  years: Iterable[int] = ()) -> DataFrame:
    """Keep dates in a union of inclusive year ranges and single years.

    Written as bounds on the stored column, so the filter reaches the
    Parquet scan as pushed predicates.
    """
    spans = list(ranges) + [(y, y) for y in years]
    if not spans:
        return df.limit(0)
    cond = None
    for a, b in spans:
        c = (F.col(date) >= F.make_date(F.lit(a), F.lit(1), F.lit(1))) & \
            (F.col(date) < F.make_date(F.lit(b + 1), F.lit(1), F.lit(1)))
        cond = c if cond is None else cond | c
    return df.where(cond)


# --- joins -----------------------------------------------------------------

def resolve_bridge(bridge: DataFrame, left: DataFrame, left_key: str,
                   right: DataFrame, right_key: str) -> DataFrame:
    """Name both sides of a many-to-many table (inner joins)."""
    return bridge.join(left, left_key).join(right, right_key)


def attach_person(df: DataFrame, people: DataFrame, key: str, person_key: str,
                  prefix: str, first: str = "first_name", last: str = "last_name") -> DataFrame:
    """Left-join a person table in one role; adds ``<prefix>_first/_last/_name``.

    Missing or unknown ids give NULL names, never a blank string.
    """
    p = people.select(F.col(person_key).alias("_pk"), F.col(first).alias(f"{prefix}_first"),
                      F.col(last).alias(f"{prefix}_last"))
    out = df.join(p, F.col(key) == F.col("_pk"), "left").drop("_pk")
    return out.withColumn(f"{prefix}_name", full_name(f"{prefix}_first", f"{prefix}_last"))


def enrich_ledger(ledger: DataFrame, buses: DataFrame, models: DataFrame,
                  categories: DataFrame, vendors: DataFrame, staff: DataFrame) -> DataFrame:
    """Ledger rows with their bus, model, category, vendor and signer (inner joins),
    bus age in calendar years and the signer's full name."""
    s = staff.select("employee_id", full_name("first_name", "last_name").alias("employee_name"))
    return (ledger.join(buses.select("bus_id", "model_id", "road_conditions", "first_in_service"), "bus_id")
                  .join(models.select("model_id", "model_name", "model_quality"), "model_id")
                  .join(categories.select("category_id", "category_name"), "category_id")
                  .join(vendors.select("vendor_id", "vendor_name"), "vendor_id")
                  .join(s, "employee_id")
                  .withColumn("years_in_service", years_between("first_in_service", "entry_date")))


# --- aggregates ------------------------------------------------------------

def period_totals(df: DataFrame, date: str, amount: str,
                  grains: Sequence[str] = ("year", "month")) -> DataFrame:
    """Invoice count and spend per period for each grain, in one scan.

    Periods without rows are absent; spend is NULL where all amounts are.
    """
    periods = F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), F.trunc(F.col(date), g).alias("period_start"))
        for g in grains]))
    x = df.select(periods.alias("_p"), amount).select("_p.*", amount)
    return x.groupBy("grain", "period_start").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum(amount).cast("decimal(23,2)").alias("spend"))


def entity_period_totals(df: DataFrame, entity: str, date: str, amount: str) -> DataFrame:
    """Spend and invoice count per entity and calendar year."""
    return (df.groupBy(entity, F.year(date).alias("year"))
              .agg(F.count(F.lit(1)).alias("invoices"),
                   F.sum(amount).cast("decimal(23,2)").alias("spend")))


def feature_totals(ledger: DataFrame, buses: DataFrame, models: DataFrame) -> DataFrame:
    """Regression input: spend and invoices per period, bus, cohort and signer.

    Rows without an amount, or whose bus or model is unknown, drop out.
    """
    x = (ledger.where(F.col("amount").isNotNull())
               .join(buses.select("bus_id", "model_id", "road_conditions", "first_in_service"), "bus_id")
               .join(models.select("model_id", "model_quality"), "model_id"))
    keys = [F.year("entry_date").alias("year"), F.month("entry_date").alias("month"),
            "bus_id", "model_id", "model_quality", "road_conditions",
            years_between("first_in_service", "entry_date").alias("years_in_service"),
            "category_id", "vendor_id", "employee_id"]
    return x.groupBy(*keys).agg(F.sum("amount").cast("decimal(23,2)").alias("spend"),
                                F.count(F.lit(1)).alias("invoices"))


def list_members(df: DataFrame, by: str, col: str, sep: str = ",") -> DataFrame:
    """Distinct values per group, sorted by code point and joined by ``sep``."""
    return df.groupBy(by).agg(
        F.array_join(F.array_sort(F.collect_set(col)), sep).alias("members"))


# --- scalar column sets ----------------------------------------------------

def calendar_attributes(df: DataFrame, date: str, fiscal_start_month: int = 7) -> DataFrame:
    """Day, week (Sunday start), month, quarter, year and fiscal attributes of a date.

    A fiscal year starts on the first of ``fiscal_start_month`` and is named
    for the calendar year it ends in.
    """
    d = F.col(date)
    shift = (13 - fiscal_start_month) % 12
    shifted = F.add_months(d, shift)
    fy = F.year(shifted)
    fm = F.month(shifted)
    week_start = F.date_sub(d, F.dayofweek(d) - 1)
    q_start = F.trunc(d, "quarter")
    fy_start = F.make_date(fy - (1 if fiscal_start_month > 1 else 0), F.lit(fiscal_start_month), F.lit(1))
    return df.select(
        "*",
        F.dayofweek(d).cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        F.trunc(d, "month").alias("month_start"),
        F.last_day(d).alias("month_end"),
        q_start.alias("quarter_start"),
        F.last_day(F.add_months(q_start, 2)).alias("quarter_end"),
        week_start.alias("week_start"),
        F.date_add(week_start, 6).alias("week_end"),
        fy.cast("int").alias("fiscal_year"),
        fm.cast("int").alias("fiscal_month"),
        (F.floor((fm - 1) / 3) + 1).cast("int").alias("fiscal_quarter"),
        fy_start.alias("fiscal_year_start"),
    )


_TRIM_SPACE = r"(?U)^\s+|\s+$"


def text_keys(df: DataFrame, ref: str, memo: str) -> DataFrame:
    """Comparison keys from free text.

    ``ref_key`` keeps only ``[A-Za-z0-9_]`` and upper-cases; ``ref_digits`` keeps
    its digits; ``ref_all_digits`` tests for a non-empty all-digit key;
    ``memo_clean`` drops commas and line breaks and trims white space.
    """
    key = F.upper(F.regexp_replace(F.col(ref), r"[^A-Za-z0-9_]", ""))
    return df.select(
        "*",
        key.alias("ref_key"),
        F.regexp_replace(key, r"[^0-9]", "").alias("ref_digits"),
        key.rlike(r"^[0-9]+$").alias("ref_all_digits"),
        F.regexp_replace(F.regexp_replace(F.col(memo), r"[,\r\n]", ""), _TRIM_SPACE, "").alias("memo_clean"),
    )


# --- sorting, previews and combining ------------------------------------------

def sort_rows(df: DataFrame, order: Sequence[tuple[str, str]]) -> DataFrame:
    """Sort on several keys, each ``(column, "asc" | "desc")``.

    NULLs sort first ascending and last descending, as in SQL Server, so
    the placement is stated instead of left to the engine's default.
    """
    keys = [F.col(c).asc_nulls_first() if d.lower() == "asc" else F.col(c).desc_nulls_last()
            for c, d in order]
    return df.orderBy(*keys)


def preview(df: DataFrame, n: int, order: Sequence[tuple[str, str]]) -> DataFrame:
    """The first ``n`` rows in a stated order: a repeatable top-k.

    Spark plans ``orderBy`` followed by ``limit`` as a per-partition top-k
    merged once, so no full sort of the table happens. End ``order`` with a
    unique key for a result that never varies between runs.
    """
    return sort_rows(df, order).limit(int(n))


def combine_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of batches by column name; a column missing from a batch is NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def align_series(frames: Mapping[str, DataFrame], period: str) -> DataFrame:
    """Period series side by side: an inner join on the period column.

    Each frame holds ``period`` plus its measures; measure names are
    prefixed with the frame's key so equal names cannot collide.
    """
    out = None
    for name, f in frames.items():
        renamed = f.select(period, *[F.col(c).alias(f"{name}_{c}") for c in f.columns if c != period])
        out = renamed if out is None else out.join(renamed, period)
    return out


# --- arithmetic and display columns ---------------------------------------------

def math_columns(df: DataFrame, value: str) -> DataFrame:
    """Arithmetic of one numeric column: absolute value, rounding, floor,
    square root, logarithms and cosine; undefined results are NULL."""
    v = F.col(value).cast("double")
    return df.select(
        "*",
        F.abs(F.col(value)).alias(f"{value}_abs"),
        F.round(F.col(value), 0).alias(f"{value}_round"),
        F.floor(F.col(value)).alias(f"{value}_floor"),
        F.when(v >= 0, F.sqrt(v)).alias(f"{value}_sqrt"),
        F.when(v > 0, F.log(v)).alias(f"{value}_ln"),
        F.when(v > 0, F.log10(v)).alias(f"{value}_log10"),
        F.cos(v * F.lit(math.pi) / 180).alias(f"{value}_cos_deg"),
    )


def currency_columns(df: DataFrame, cols: Sequence[str], places: int = 2) -> DataFrame:
    """Dollar text with thousands separators for result tables, e.g. ``$1,234.50``."""
    return df.select("*", *[currency_text(c, places).alias(f"{c}_text") for c in cols])
