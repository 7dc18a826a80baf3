"""Duplicates and approval-limit review of the bus-fleet ledger.

The approval limit is 1,000: invoices of 1,000 or more need a countersignature,
so amounts bunched just below it, repeated exact amounts and bursts of small
invoices on one day are the leads this review produces.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import in_band
from ledgerlens.operators import controls, digits, names
from ledgerlens.session import new_output_dir
from ledgerlens.sources.tables import distinct_entries, ledger_entries, read_table, table_path

APPROVAL_LIMIT = 1000


def _ledger(spark: SparkSession, root: str, where=None) -> DataFrame:
    return ledger_entries(spark, root, where)


def duplicate_multiplicity(spark: SparkSession, root: str) -> DataFrame:
    """How many (date, bus, vendor) groups hold 1, 2, 3... invoices."""
    out = controls.duplicate_multiplicity(_ledger(spark, root), ["entry_date", "bus_id", "vendor_id"])
    return out.select(F.col("group_size").cast("bigint"), "groups")


DUPLICATE_MULTIPLICITY_SQL = """
SELECT size AS group_size, count(*) AS groups FROM (
  SELECT entry_date, bus_id, vendor_id, count(*) AS size
  FROM (SELECT DISTINCT entry_id, entry_date, bus_id, vendor_id FROM ledger_entries)
  GROUP BY ALL) GROUP BY size
"""


def duplicate_senders(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor, (date, bus) groups with more than one invoice."""
    out = controls.duplicate_senders(_ledger(spark, root), ["entry_date", "bus_id"], "vendor_id")
    return out.select("vendor_id", "duplicate_groups", "surplus_invoices", "rank")


DUPLICATE_SENDERS_SQL = """
WITH g AS (
  SELECT vendor_id, entry_date, bus_id, count(*) AS size
  FROM (SELECT DISTINCT entry_id, entry_date, bus_id, vendor_id FROM ledger_entries)
  GROUP BY ALL HAVING count(*) > 1),
v AS (SELECT vendor_id, count(*) AS duplicate_groups, sum(size - 1)::BIGINT AS surplus_invoices
      FROM g GROUP BY vendor_id)
SELECT *, row_number() OVER (ORDER BY duplicate_groups DESC, vendor_id)::INT AS rank FROM v
"""


def invoice_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Vendor-days with three or more invoices under the limit, and such days per vendor."""
    out = controls.invoice_bursts(_ledger(spark, root), "vendor_id", "entry_date", "amount",
                                  APPROVAL_LIMIT, 3)
    return out.select("level", "vendor_id", "entry_date", "invoices", "amount")


INVOICE_BURSTS_SQL = """
WITH d AS (
  SELECT vendor_id, entry_date, count(*) AS invoices, sum(amount)::DECIMAL(23,2) AS amount
  FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries) WHERE amount < 1000
  GROUP BY ALL HAVING count(*) >= 3)
SELECT 'day' AS level, vendor_id, entry_date, invoices, amount FROM d
UNION ALL
SELECT 'vendor', vendor_id, NULL::DATE, count(*), NULL::DECIMAL(23,2) FROM d GROUP BY vendor_id
"""


def threshold_bands(spark: SparkSession, root: str) -> DataFrame:
    """Invoices per vendor and per employee in bands under the limit and at or over it."""
    out = controls.threshold_bands(_ledger(spark, root), "amount",
                                   controls.limit_bands(APPROVAL_LIMIT),
                                   {"vendor": "vendor_id", "employee": "employee_id"})
    return out.select("dimension", "member_id", "band", "invoices", "share", "rank")


THRESHOLD_BANDS_SQL = """
WITH l AS (SELECT DISTINCT ON (entry_id) * FROM ledger_entries),
m AS (SELECT 'vendor' AS dimension, vendor_id AS member_id, amount FROM l
      UNION ALL SELECT 'employee', employee_id, amount FROM l),
b AS (SELECT * FROM (VALUES ('from_850', 850, 1000), ('from_900', 900, 1000),
      ('from_995', 995, 1000), ('from_999', 999, 1000), ('at_or_over', 1000, NULL))
      t(band, lo, hi)),
base AS (SELECT dimension, member_id, count(amount) AS n FROM m GROUP BY ALL),
c AS (SELECT dimension, member_id, band, count(*) AS invoices FROM m JOIN b
      ON m.amount >= b.lo AND (b.hi IS NULL OR m.amount < b.hi) GROUP BY ALL)
SELECT c.dimension, c.member_id, band, invoices, invoices / n AS share,
  row_number() OVER (PARTITION BY c.dimension, band ORDER BY invoices DESC, c.member_id)::INT AS rank
FROM c JOIN base USING (dimension, member_id)
"""


def repeated_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Each exact amount in [900, 1000) per vendor, most repeated first."""
    out = controls.repeated_amounts(_ledger(spark, root, in_band("amount", 900, APPROVAL_LIMIT)), "amount",
                                     900, APPROVAL_LIMIT, ["vendor_id"])
    return out.select("vendor_id", "amount", "invoices", "rank")


REPEATED_AMOUNTS_SQL = """
SELECT vendor_id, amount, count(*) AS invoices,
  row_number() OVER (PARTITION BY vendor_id ORDER BY count(*) DESC, amount DESC)::INT AS rank
FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries)
WHERE amount >= 900 AND amount < 1000 GROUP BY vendor_id, amount
"""


def countersigner_load(spark: SparkSession, root: str) -> DataFrame:
    """Invoices countersigned by each employee; unsigned invoices form the NULL group."""
    out = controls.countersigner_load(_ledger(spark, root), "countersigner_id", "amount")
    return out.select("countersigner_id", "invoices", "amount")


COUNTERSIGNER_LOAD_SQL = """
SELECT countersigner_id, count(*) AS invoices, sum(amount)::DECIMAL(23,2) AS amount
FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries) GROUP BY countersigner_id
"""


def signer_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Count and spend per signer pair and vendor at or over the limit."""
    out = controls.signer_pairs(_ledger(spark, root, in_band("amount", APPROVAL_LIMIT)), "employee_id", "countersigner_id", "amount",
                                APPROVAL_LIMIT, ["vendor_id"])
    return out.select("vendor_id", "employee_id", "countersigner_id", "invoices", "amount",
                      "self_approved")


SIGNER_PAIRS_SQL = """
SELECT vendor_id, employee_id, countersigner_id, count(*) AS invoices,
  sum(amount)::DECIMAL(23,2) AS amount, coalesce(employee_id = countersigner_id, false) AS self_approved
FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries) WHERE amount >= 1000 GROUP BY ALL
"""


def rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger row (copies included) breaking the two-signature rule."""
    out = controls.rule_violations(read_table(spark, root, "ledger_entries"),
                                   "amount", "countersigner_id", APPROVAL_LIMIT)
    return out.select("entry_id", "amount", "employee_id", "countersigner_id", "violation")


RULE_VIOLATIONS_SQL = """
SELECT entry_id, amount, employee_id, countersigner_id,
  CASE WHEN amount >= 1000 THEN 'missing_countersigner' ELSE 'needless_countersigner' END AS violation
FROM ledger_entries WHERE (amount >= 1000) <> (countersigner_id IS NOT NULL)
"""


def write_duplicate_review(spark: SparkSession, ledger_path: str, out_path: str,
                           limit: float = APPROVAL_LIMIT) -> DataFrame:
    """Job entry point: read a ledger, write the per-vendor duplicates review."""
    ledger = distinct_entries(spark.read.parquet(ledger_path))
    review = controls.duplicate_review(ledger, limit=limit)
    review.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def duplicate_invoice_review(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor: repeated groups, burst days and invoices bunched under the limit."""
    return write_duplicate_review(spark, table_path(root, "ledger_entries"),
                                  new_output_dir(spark, "duplicate_review"))


DUPLICATE_INVOICE_REVIEW_SQL = """
WITH l AS (SELECT DISTINCT ON (entry_id) * FROM ledger_entries),
base AS (SELECT vendor_id, count(*) AS invoices,
  count(*) FILTER (amount >= 850 AND amount < 1000) AS under_limit_850,
  count(*) FILTER (amount >= 900 AND amount < 1000) AS under_limit_900,
  count(*) FILTER (amount >= 995 AND amount < 1000) AS under_limit_995,
  count(*) FILTER (amount >= 999 AND amount < 1000) AS under_limit_999,
  count(*) FILTER (amount >= 1000) AS at_or_over_limit FROM l GROUP BY vendor_id),
dup AS (SELECT vendor_id, count(*) AS duplicate_groups FROM
  (SELECT vendor_id FROM l GROUP BY vendor_id, entry_date, bus_id HAVING count(*) >= 2) GROUP BY ALL),
burst AS (SELECT vendor_id, count(*) AS burst_days FROM
  (SELECT vendor_id FROM l GROUP BY vendor_id, entry_date
   HAVING count(*) FILTER (amount < 1000) >= 3) GROUP BY ALL),
top AS (SELECT vendor_id, max(n) AS top_amount_count FROM
  (SELECT vendor_id, amount, count(*) AS n FROM l WHERE amount >= 850 AND amount < 1000 GROUP BY ALL)
  GROUP BY ALL)
SELECT vendor_id, invoices, coalesce(duplicate_groups, 0) AS duplicate_groups,
  coalesce(burst_days, 0) AS burst_days, under_limit_850, under_limit_900, under_limit_995,
  under_limit_999, at_or_over_limit, coalesce(top_amount_count, 0) AS top_amount_count
FROM base LEFT JOIN dup USING (vendor_id) LEFT JOIN burst USING (vendor_id) LEFT JOIN top USING (vendor_id)
"""


NEAR_DUPLICATE_MAX_DISTANCE = 3


def near_duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    """Payee pairs whose trimmed, lower-cased names are within three edits."""
    return names.near_duplicate_pairs(read_table(spark, root, "payees"), "vendor_id",
                                      "vendor_name", NEAR_DUPLICATE_MAX_DISTANCE)


def alike_payee_names(spark: SparkSession, root: str) -> DataFrame:
    """Payee pairs whose names sound alike or begin alike: perhaps one payee registered twice."""
    return names.alike_pairs(read_table(spark, root, "payees"), "vendor_id", "vendor_name")


def split_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Same vendor, bus and day: two or more under-limit invoices that together reach the limit."""
    out = controls.split_invoices(_ledger(spark, root, in_band("amount", None, APPROVAL_LIMIT)),
                                  ["vendor_id", "bus_id", "entry_date"],
                                  "amount", APPROVAL_LIMIT)
    return out.select("vendor_id", "bus_id", "entry_date", "invoices", "total", "largest")


SPLIT_INVOICES_SQL = """
SELECT vendor_id, bus_id, entry_date, count(*) AS invoices, sum(amount)::DECIMAL(23,2) AS total,
       max(amount) AS largest
FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries)
WHERE amount < 1000
GROUP BY vendor_id, bus_id, entry_date
HAVING count(*) >= 2 AND sum(amount) >= 1000
"""


def weekend_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor and per signer: invoices dated on a weekend, their share and amount."""
    return controls.weekend_share(_ledger(spark, root), "entry_date", "amount",
                                  {"vendor": "vendor_id", "employee": "employee_id"})


WEEKEND_INVOICES_SQL = """
WITH l AS (SELECT DISTINCT ON (entry_id) * FROM ledger_entries),
d AS (SELECT 'vendor' AS dimension, vendor_id AS member_id, entry_date, amount FROM l
      UNION ALL SELECT 'employee', employee_id, entry_date, amount FROM l)
SELECT dimension, member_id, count(*) AS invoices,
       count(*) FILTER (dayofweek(entry_date) IN (0, 6)) AS weekend_invoices,
       count(*) FILTER (dayofweek(entry_date) IN (0, 6)) / count(*) AS weekend_share,
       sum(amount) FILTER (dayofweek(entry_date) IN (0, 6))::DECIMAL(23,2) AS weekend_amount
FROM d GROUP BY dimension, member_id
"""

#: Days after the invoice date beyond which a posting counts as late.
LATE_POSTING_DAYS = 30


def late_postings(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor and year: invoices posted more than 30 days after their date."""
    ledger = _ledger(spark, root).withColumn("year", F.year("entry_date"))
    return controls.late_postings(ledger, "entry_date", "loaded_at", ["vendor_id", "year"],
                                  LATE_POSTING_DAYS)


LATE_POSTINGS_SQL = """
SELECT vendor_id, year(entry_date) AS year, count(*) AS invoices,
       count(*) FILTER (loaded_at::DATE - entry_date > 30) AS late_invoices,
       count(*) FILTER (loaded_at::DATE - entry_date > 30) / count(*) AS late_share,
       max(loaded_at::DATE - entry_date) AS max_delay_days
FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries)
GROUP BY vendor_id, year(entry_date)
"""


#: Scorecard signals, each a share where larger means more suspicious.
SCORECARD_SIGNALS = ("under_limit_share", "duplicate_share", "benford_mad", "round_share",
                     "weekend_share", "self_approved_share")


def vendor_risk_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor, the duplicate, limit, digit, round-number, weekend and
    self-approval signals side by side, ranked by their mean percentile.

    One aggregate pass over the ledger gives the counts, including the nine
    first-digit counts behind the Benford deviation; the duplicate groups
    come from one grouping on (vendor, date, bus). Percentiles run over the
    vendor table, one row per vendor.
    """
    ledger = _ledger(spark, root)
    digit = digits.first_digit("amount")
    weekend = F.dayofweek("entry_date").isin(1, 7)
    base = ledger.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("amount").cast("decimal(23,2)").alias("spend"),
        F.count_if(in_band("amount", 900, APPROVAL_LIMIT)).alias("_under"),
        F.count_if(digits.round_number_type("amount") >= 2).alias("_round"),
        F.count(F.col("amount")).alias("_priced"),
        F.count_if(weekend).alias("_weekend"),
        F.count_if(F.col("countersigner_id") == F.col("employee_id")).alias("_self"),
        F.count(digit).alias("_digits"),
        *[F.count_if(digit == d).alias(f"_d{d}") for d in range(1, 10)])
    dups = controls.duplicate_senders(ledger, ["entry_date", "bus_id"], "vendor_id") \
        .select("vendor_id", "duplicate_groups")
    def share(num, den):
        return F.try_divide(num if not isinstance(num, str) else F.col(num), F.col(den).cast("double"))

    mad = sum(F.abs(F.col(f"_d{d}") / F.col("_digits") - F.lit(math.log10(1 + 1 / d))) for d in range(1, 10)) / 9
    card = base.join(dups, "vendor_id", "left").select(
        "vendor_id", "invoices", "spend",
        F.coalesce("duplicate_groups", F.lit(0)).alias("duplicate_groups"),
        share("_under", "_priced").alias("under_limit_share"),
        share(F.coalesce("duplicate_groups", F.lit(0)), "invoices").alias("duplicate_share"),
        F.when(F.col("_digits") > 0, mad).alias("benford_mad"),
        share("_round", "_priced").alias("round_share"),
        share("_weekend", "invoices").alias("weekend_share"),
        share("_self", "invoices").alias("self_approved_share"))
    pct = [F.coalesce(F.percent_rank().over(Window.orderBy(F.col(s).asc_nulls_first())), F.lit(0.0))
           for s in SCORECARD_SIGNALS]
    scored = card.withColumn("risk_score", sum(pct) / len(pct))
    ranked = scored.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("risk_score"), F.asc("vendor_id"))).cast("int"))
    return ranked.select("vendor_id", "invoices", "spend", "duplicate_groups", *SCORECARD_SIGNALS,
                         "risk_score", "rank")


#: Share of a signer's yearly spend above which one vendor counts as concentrated.
CONCENTRATION_SHARE = 0.5


def signer_vendor_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per signer and year, each vendor's share of the spend the signer approved,
    flagging a vendor that takes more than half of it."""
    ledger = _ledger(spark, root).withColumn("year", F.year("entry_date"))
    return controls.concentration(ledger, "employee_id", "vendor_id", ["year"], "amount",
                                  CONCENTRATION_SHARE)


SIGNER_VENDOR_CONCENTRATION_SQL = """
WITH p AS (SELECT year(entry_date) AS year, employee_id, vendor_id, count(*) AS invoices,
                  sum(amount)::DECIMAL(23,2) AS amount
           FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries) WHERE amount IS NOT NULL
           GROUP BY ALL),
s AS (SELECT *, CASE WHEN sum(amount) OVER (PARTITION BY year, employee_id) <> 0
                     THEN amount::DOUBLE / sum(amount) OVER (PARTITION BY year, employee_id)::DOUBLE END AS share
      FROM p)
SELECT year, employee_id, vendor_id, invoices, amount, share,
       max(share) OVER (PARTITION BY year, employee_id) AS top_share,
       coalesce(share = max(share) OVER (PARTITION BY year, employee_id) AND share > 0.5, false) AS concentrated
FROM s
"""


def repeats_within_week(spark: SparkSession, root: str, max_days: int = 7) -> DataFrame:
    """Pairs of invoices from one vendor for one bus, dated 1 to ``max_days`` days apart."""
    rows = _ledger(spark, root).select("entry_id", "vendor_id", "bus_id", "entry_date", "amount")
    pairs = controls.repeats_within(rows, "entry_date", ["vendor_id", "bus_id"], max_days)
    return pairs.select(
        F.col("first.entry_id").alias("first_entry_id"), F.col("second.entry_id").alias("second_entry_id"),
        "first.vendor_id", "first.bus_id", F.col("first.entry_date").alias("first_date"), "days_apart",
        F.col("first.amount").alias("first_amount"), F.col("second.amount").alias("second_amount"),
        F.coalesce(F.col("first.amount") == F.col("second.amount"), F.lit(False)).alias("same_amount"))


REPEATS_WITHIN_WEEK_SQL = """
WITH l AS (SELECT DISTINCT entry_id, vendor_id, bus_id, entry_date, amount FROM ledger_entries)
SELECT a.entry_id AS first_entry_id, b.entry_id AS second_entry_id, a.vendor_id, a.bus_id, a.entry_date AS first_date,
  (b.entry_date - a.entry_date)::INT AS days_apart, a.amount AS first_amount, b.amount AS second_amount,
  coalesce(a.amount = b.amount, false) AS same_amount
FROM l a JOIN l b ON a.vendor_id = b.vendor_id AND a.bus_id = b.bus_id AND b.entry_date - a.entry_date BETWEEN 1 AND 7
"""


def wording_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Payee names and invoice memos that are alike but for one word."""
    payees = read_table(spark, root, "payees").select(F.lit("payee").alias("source"), F.col("vendor_name").alias("text"))
    memos = _ledger(spark, root, F.col("memo").isNotNull()).select(F.lit("memo").alias("source"), F.col("memo").alias("text"))
    return names.wording_patterns(payees.union(memos), "text", "source")


WORDING_PATTERNS_SQL = """
WITH t AS (SELECT 'payee' AS source, vendor_name AS text FROM payees
  UNION ALL SELECT 'memo', memo FROM (SELECT DISTINCT entry_id, memo FROM ledger_entries)),
w AS (SELECT source, list_filter(regexp_split_to_array(lower(text), '[ \\t\\r\\n]+'), lambda x: x <> '') AS words
  FROM t WHERE text IS NOT NULL),
u AS (SELECT source, words, count(*) AS holders FROM w WHERE len(words) > 1 GROUP BY ALL),
g AS (SELECT source, words, holders, unnest(range(1, len(words) + 1))::INT AS gap FROM u)
SELECT source, gap, concat_ws(' ', nullif(array_to_string(words[1:gap - 1], ' '), ''), '*',
    nullif(array_to_string(words[gap + 1:], ' '), '')) AS pattern,
  count(*) AS texts, sum(holders)::BIGINT AS holders
FROM g GROUP BY 1, 2, 3 HAVING count(*) > 1
"""
