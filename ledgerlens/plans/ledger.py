"""Ledger listings, lookups and period totals for the bus-fleet ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import in_band, years_between
from ledgerlens.operators import ledger as ops
from ledgerlens.sources.tables import ledger_entries, read_table

APPROVAL_LIMIT = 1000


def _t(spark, root, name):
    return read_table(spark, root, name)


def _ledger(spark: SparkSession, root: str, where=None) -> DataFrame:
    return ledger_entries(spark, root, where)


def amount_band_listing(spark: SparkSession, root: str, vendor_id: int = 17,
                        lo: float | None = 995, hi: float | None = 1000) -> DataFrame:
    """One vendor's invoices in ``[lo, hi)`` with both signers named, for review."""
    rows = _ledger(spark, root, (F.col("vendor_id") == vendor_id) & in_band("amount", lo, hi))
    staff = _t(spark, root, "staff")
    rows = ops.attach_person(rows, staff, "employee_id", "employee_id", "employee")
    rows = ops.attach_person(rows, staff, "countersigner_id", "employee_id", "countersigner")
    return rows.select("entry_id", "entry_date", "amount", "employee_id", "employee_name",
                       "countersigner_id", "countersigner_name")


AMOUNT_BAND_LISTING_SQL = """
SELECT l.entry_id, l.entry_date, l.amount, l.employee_id,
  e.first_name || ' ' || e.last_name AS employee_name, l.countersigner_id,
  c.first_name || ' ' || c.last_name AS countersigner_name
FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries) l
LEFT JOIN staff e ON e.employee_id = l.employee_id
LEFT JOIN staff c ON c.employee_id = l.countersigner_id
WHERE l.vendor_id = 17 AND l.amount >= 995 AND l.amount < 1000
"""


def enrich_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice with its bus, model, category, vendor and signer."""
    out = ops.enrich_ledger(_ledger(spark, root), _t(spark, root, "fleet_buses"),
                            _t(spark, root, "bus_models"), _t(spark, root, "expense_categories"),
                            _t(spark, root, "payees"), _t(spark, root, "staff"))
    return out.select("entry_id", "entry_date", "amount", "bus_id", "model_name", "model_quality",
                      "road_conditions", "years_in_service", "category_name", "vendor_id",
                      "vendor_name", "employee_id", "employee_name", "countersigner_id")


ENRICH_LEDGER_SQL = """
SELECT l.entry_id, l.entry_date, l.amount, l.bus_id, m.model_name, m.model_quality,
  b.road_conditions, (year(l.entry_date) - year(b.first_in_service))::INT AS years_in_service,
  c.category_name, l.vendor_id, p.vendor_name, l.employee_id,
  s.first_name || ' ' || s.last_name AS employee_name, l.countersigner_id
FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries) l
JOIN fleet_buses b USING (bus_id) JOIN bus_models m ON m.model_id = b.model_id
JOIN expense_categories c USING (category_id) JOIN payees p USING (vendor_id)
JOIN staff s USING (employee_id)
"""


def attach_countersigner(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice with its optional countersigner's names."""
    out = ops.attach_person(_ledger(spark, root), _t(spark, root, "staff"),
                            "countersigner_id", "employee_id", "countersigner")
    return out.select("entry_id", "countersigner_id", "countersigner_first", "countersigner_last",
                      "countersigner_name")


ATTACH_COUNTERSIGNER_SQL = """
SELECT l.entry_id, l.countersigner_id, s.first_name AS countersigner_first,
  s.last_name AS countersigner_last, s.first_name || ' ' || s.last_name AS countersigner_name
FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries) l
LEFT JOIN staff s ON s.employee_id = l.countersigner_id
"""


def payee_offerings(spark: SparkSession, root: str) -> DataFrame:
    """The payee-category bridge with both names."""
    out = ops.resolve_bridge(_t(spark, root, "payee_categories"),
                             _t(spark, root, "payees").select("vendor_id", "vendor_name"), "vendor_id",
                             _t(spark, root, "expense_categories").select("category_id", "category_name"),
                             "category_id")
    return out.select("vendor_id", "vendor_name", "category_id", "category_name")


PAYEE_OFFERINGS_SQL = """
SELECT vendor_id, vendor_name, category_id, category_name
FROM payee_categories JOIN payees USING (vendor_id) JOIN expense_categories USING (category_id)
"""


def offering_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Number of categories each payee may bill, most first."""
    counts = (_t(spark, root, "payee_categories")
              .groupBy("vendor_id").agg(F.count_distinct("category_id").alias("categories"))
              .join(_t(spark, root, "payees").select("vendor_id", "vendor_name"), "vendor_id"))
    w = Window.orderBy(F.desc("categories"), F.asc("vendor_id"))
    return counts.select("vendor_id", "vendor_name", "categories",
                         F.row_number().over(w).cast("int").alias("rank"))


OFFERING_BREADTH_SQL = """
SELECT vendor_id, vendor_name, count(DISTINCT category_id) AS categories,
  row_number() OVER (ORDER BY count(DISTINCT category_id) DESC, vendor_id)::INT AS rank
FROM payee_categories JOIN payees USING (vendor_id) GROUP BY vendor_id, vendor_name
"""


def sole_source(spark: SparkSession, root: str) -> DataFrame:
    """Vendors per category (from the bridge) and per bus-year (from the ledger)."""
    cat = (_t(spark, root, "payee_categories").groupBy("category_id")
           .agg(F.count_distinct("vendor_id").alias("vendors"))
           .select(F.lit("category").alias("scope"), F.col("category_id").alias("unit_id"),
                   F.lit(None).cast("int").alias("year"), "vendors"))
    bus = (_t(spark, root, "ledger_entries")
           .groupBy("bus_id", F.year("entry_date").alias("year"))
           .agg(F.count_distinct("vendor_id").alias("vendors"))
           .select(F.lit("bus_year").alias("scope"), F.col("bus_id").alias("unit_id"),
                   F.col("year").cast("int"), "vendors"))
    return cat.unionByName(bus).withColumn("sole_source", F.col("vendors") == 1)


SOLE_SOURCE_SQL = """
SELECT 'category' AS scope, category_id AS unit_id, NULL::INT AS year,
  count(DISTINCT vendor_id) AS vendors, count(DISTINCT vendor_id) = 1 AS sole_source
FROM payee_categories GROUP BY category_id
UNION ALL
SELECT 'bus_year', bus_id, year(entry_date)::INT, count(DISTINCT vendor_id),
  count(DISTINCT vendor_id) = 1 FROM ledger_entries GROUP BY bus_id, year(entry_date)
"""


def period_totals(spark: SparkSession, root: str) -> DataFrame:
    """Invoice count and spend per year and per month."""
    return ops.period_totals(_ledger(spark, root), "entry_date", "amount").select(
        "grain", "period_start", "invoices", "spend")


PERIOD_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT ON (entry_id) * FROM ledger_entries)
SELECT 'year' AS grain, date_trunc('year', entry_date)::DATE AS period_start, count(*) AS invoices,
  sum(amount)::DECIMAL(23,2) AS spend FROM l GROUP BY 2
UNION ALL
SELECT 'month', date_trunc('month', entry_date)::DATE, count(*), sum(amount)::DECIMAL(23,2) FROM l GROUP BY 2
"""


def entity_period_totals(spark: SparkSession, root: str) -> DataFrame:
    """Spend and invoice count per bus and year."""
    out = ops.entity_period_totals(_ledger(spark, root), "bus_id", "entry_date", "amount")
    return out.select("bus_id", F.col("year").cast("int"), "invoices", "spend")


ENTITY_PERIOD_TOTALS_SQL = """
SELECT bus_id, year(entry_date)::INT AS year, count(*) AS invoices, sum(amount)::DECIMAL(23,2) AS spend
FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries) GROUP BY ALL
"""


def feature_totals(spark: SparkSession, root: str) -> DataFrame:
    """Regression input: spend and invoices per period, bus, cohort and signer."""
    out = ops.feature_totals(_ledger(spark, root), _t(spark, root, "fleet_buses"),
                             _t(spark, root, "bus_models"))
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"), "bus_id", "model_id",
                      "model_quality", "road_conditions", "years_in_service", "category_id",
                      "vendor_id", "employee_id", "spend", "invoices")


FEATURE_TOTALS_SQL = """
SELECT year(entry_date)::INT AS year, month(entry_date)::INT AS month, bus_id, b.model_id,
  m.model_quality, b.road_conditions,
  (year(entry_date) - year(b.first_in_service))::INT AS years_in_service,
  category_id, vendor_id, employee_id, sum(amount)::DECIMAL(23,2) AS spend, count(*) AS invoices
FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries) l
JOIN fleet_buses b USING (bus_id) JOIN bus_models m ON m.model_id = b.model_id
WHERE amount IS NOT NULL GROUP BY ALL
"""


def list_members(spark: SparkSession, root: str) -> DataFrame:
    """Per payee, its billable category names, sorted and comma-joined."""
    bridge = _t(spark, root, "payee_categories").join(
        _t(spark, root, "expense_categories").select("category_id", "category_name"),
        "category_id", "left")
    return ops.list_members(bridge, "vendor_id", "category_name").select(
        "vendor_id", F.col("members").alias("categories"))


LIST_MEMBERS_SQL = """
SELECT vendor_id, coalesce(string_agg(DISTINCT category_name, ',' ORDER BY category_name), '') AS categories
FROM payee_categories LEFT JOIN expense_categories USING (category_id) GROUP BY vendor_id
"""


def normalize_text_columns(spark: SparkSession, root: str) -> DataFrame:
    """Invoice references and memos cleaned into comparison keys."""
    out = ops.text_keys(_ledger(spark, root), "invoice_ref", "memo")
    return out.select("entry_id", "ref_key", "ref_digits", "ref_all_digits", "memo_clean")


def calendar_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Calendar and fiscal (July start) attributes of every invoice date."""
    dates = _t(spark, root, "ledger_entries").select("entry_date").distinct()
    return ops.calendar_attributes(dates, "entry_date", fiscal_start_month=7).select(
        "entry_date", "day_of_week", "day_name", "is_weekend", "day_of_year", "month", "month_name",
        "quarter", "year", "month_start", "month_end", "quarter_start", "quarter_end", "week_start",
        "week_end", "fiscal_year", "fiscal_month", "fiscal_quarter", "fiscal_year_start")


CALENDAR_ATTRIBUTES_SQL = """
WITH d AS (SELECT DISTINCT entry_date FROM ledger_entries),
f AS (SELECT entry_date, entry_date + INTERVAL 6 MONTH AS s FROM d)
SELECT entry_date, dayofweek(entry_date)::INT + 1 AS day_of_week, dayname(entry_date) AS day_name,
  dayofweek(entry_date) IN (0, 6) AS is_weekend, dayofyear(entry_date)::INT AS day_of_year,
  month(entry_date)::INT AS month, monthname(entry_date) AS month_name,
  quarter(entry_date)::INT AS quarter, year(entry_date)::INT AS year,
  date_trunc('month', entry_date)::DATE AS month_start, last_day(entry_date) AS month_end,
  date_trunc('quarter', entry_date)::DATE AS quarter_start,
  last_day(date_trunc('quarter', entry_date) + INTERVAL 2 MONTH) AS quarter_end,
  (entry_date - dayofweek(entry_date)::INT)::DATE AS week_start,
  (entry_date - dayofweek(entry_date)::INT + 6)::DATE AS week_end,
  year(s)::INT AS fiscal_year, month(s)::INT AS fiscal_month,
  ((month(s) - 1) // 3 + 1)::INT AS fiscal_quarter, make_date(year(s)::INT - 1, 7, 1) AS fiscal_year_start
FROM f
"""


def years_in_service(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice, the bus's age in calendar years at the invoice date."""
    buses = _t(spark, root, "fleet_buses").select("bus_id", "first_in_service")
    out = _ledger(spark, root).join(buses, "bus_id")
    return out.select("entry_id", "bus_id", F.year("entry_date").cast("int").alias("invoice_year"),
                      years_between("first_in_service", "entry_date").alias("years_in_service"))


YEARS_IN_SERVICE_SQL = """
SELECT entry_id, bus_id, year(entry_date)::INT AS invoice_year,
  (year(entry_date) - year(first_in_service))::INT AS years_in_service
FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries) JOIN fleet_buses USING (bus_id)
"""


def top_invoices(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` largest invoices; ties broken by entry id so the list repeats."""
    top = (_ledger(spark, root, F.col("amount").isNotNull())
           .orderBy(F.desc("amount"), F.asc("entry_id")).limit(n))
    w = Window.orderBy(F.desc("amount"), F.asc("entry_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "entry_id", "vendor_id",
                      "entry_date", "amount")


TOP_INVOICES_SQL = """
SELECT row_number() OVER (ORDER BY amount DESC, entry_id)::INT AS rank, entry_id, vendor_id,
  entry_date, amount
FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries) WHERE amount IS NOT NULL
ORDER BY amount DESC, entry_id LIMIT 100
"""
