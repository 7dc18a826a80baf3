"""Growth analysis of the bus-fleet ledger: spend against the fleet it serves.

Suspect years are 2019-2021; every other year, 2022 included, is baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import try_ratio
from ledgerlens.functions.ordering import materialize
from ledgerlens.operators import growth as ops
from ledgerlens.operators.ledger import entity_period_totals as _entity_totals
from ledgerlens.session import new_output_dir
from ledgerlens.sources.tables import ledger_entries, read_table

SUSPECT_YEARS = (2019, 2021)
SNAPSHOT_YEARS = (2011, 2022)
EXPOSURE_WINDOW = ("2011-01-01", "2023-01-01")


def _t(spark, root, name):
    return read_table(spark, root, name)


def _ledger(spark, root):
    return ledger_entries(spark, root)


def _is_suspect(year_col="year"):
    return F.col(year_col).between(*SUSPECT_YEARS)


def active_fleet_at(spark: SparkSession, root: str) -> DataFrame:
    """Buses in service on each 1 January, retirement day inclusive and exclusive."""
    buses = _t(spark, root, "fleet_buses")
    snaps = ops.snapshot_dates(spark, *SNAPSHOT_YEARS)
    parts = [ops.active_at(buses, "first_in_service", "retired_on", snaps, end_inclusive=inc)
             .select("snapshot", F.lit(inc).alias("end_inclusive"), F.col("active").alias("active_buses"))
             for inc in (True, False)]
    return parts[0].unionByName(parts[1])


ACTIVE_FLEET_AT_SQL = """
WITH s AS (SELECT make_date(y::INT, 1, 1) AS snapshot FROM range(2011, 2023) t(y)),
f AS (SELECT * FROM (VALUES (true), (false)) t(end_inclusive))
SELECT snapshot, end_inclusive, (SELECT count(*) FROM fleet_buses b WHERE b.first_in_service <= snapshot
  AND (b.retired_on IS NULL OR (end_inclusive AND b.retired_on >= snapshot)
       OR (NOT end_inclusive AND b.retired_on > snapshot))) AS active_buses
FROM s, f
"""


def started_before(spark: SparkSession, root: str) -> DataFrame:
    """Every (retirement-change date, bus in service strictly before it) pair."""
    dates = (_t(spark, root, "retirement_changes").where(F.col("retired_on").isNotNull())
             .select(F.col("retired_on").alias("change_date")).distinct())
    buses = _t(spark, root, "fleet_buses").select("bus_id", "first_in_service")
    # The distinct dates are bounded by the calendar (one row per day at most).
    return (buses.join(F.broadcast(dates), F.col("first_in_service") < F.col("change_date"))
                 .select("change_date", "bus_id", "first_in_service"))


STARTED_BEFORE_SQL = """
SELECT d.change_date, b.bus_id, b.first_in_service
FROM (SELECT DISTINCT retired_on AS change_date FROM retirement_changes WHERE retired_on IS NOT NULL) d
JOIN fleet_buses b ON b.first_in_service < d.change_date
"""


def exposure_grid(spark: SparkSession, root: str) -> DataFrame:
    """Bus-weekdays in service per year and model, 2011-2022."""
    return ops.exposure_grid(_t(spark, root, "fleet_buses"), "bus_id", "first_in_service", "retired_on",
                             *EXPOSURE_WINDOW, by=["model_id"]).select("year", "model_id", "bus_days", "buses")


EXPOSURE_GRID_SQL = """
WITH b AS (SELECT bus_id, model_id, greatest(first_in_service, DATE '2011-01-01') AS s,
  least(coalesce(retired_on, DATE '2023-01-01'), DATE '2023-01-01') AS e FROM fleet_buses),
d AS (SELECT bus_id, model_id, unnest(generate_series(s, e - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day
      FROM b WHERE s < e)
SELECT year(day)::INT AS year, model_id, count(*) AS bus_days, count(DISTINCT bus_id) AS buses
FROM d WHERE dayofweek(day) BETWEEN 1 AND 5 GROUP BY ALL
"""


def invoice_rates(spark: SparkSession, root: str) -> DataFrame:
    """Invoices and spend per 1,000 bus-weekdays, by year and bus model."""
    grid = exposure_grid(spark, root)
    buses = _t(spark, root, "fleet_buses").select("bus_id", "model_id")
    inv = (_ledger(spark, root).join(buses, "bus_id")
           .groupBy(F.year("entry_date").cast("int").alias("year"), "model_id")
           .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount").alias("spend")))
    x = grid.join(inv, ["year", "model_id"], "left")
    invoices = F.coalesce("invoices", F.lit(0)).cast("bigint")
    spend = F.coalesce("spend", F.lit(0)).cast("decimal(23,2)")
    return x.select("year", "model_id", "bus_days", invoices.alias("invoices"), spend.alias("spend"),
                    (1000.0 * invoices / F.col("bus_days")).alias("invoices_per_1000"),
                    (1000.0 * spend.cast("double") / F.col("bus_days")).alias("spend_per_1000"))


def yearly_fleet_table(spark: SparkSession, root: str) -> DataFrame:
    """Yearly invoices and spend beside buses in service on 1 January (retirement day counts)."""
    yearly = (_ledger(spark, root).groupBy(F.year("entry_date").cast("int").alias("year"))
              .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount").cast("decimal(23,2)").alias("spend")))
    snaps = yearly.select("year", F.make_date("year", F.lit(1), F.lit(1)).alias("snapshot"))
    active = ops.active_at(_t(spark, root, "fleet_buses"), "first_in_service", "retired_on", snaps,
                           end_inclusive=True)
    return (yearly.join(snaps, "year").join(active, "snapshot", "left")
                  .select("year", "invoices", "spend",
                          F.coalesce("active", F.lit(0)).cast("bigint").alias("active_buses")))


def growth_vs_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Growth analysis: yearly invoices, spend and buses in service, raw and scaled."""
    return write_growth_tables(spark, root, new_output_dir(spark, "growth_vs_fleet"))


def write_growth_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Writes ``yearly`` and ``correlations`` under ``out``; returns the yearly table."""
    measures = ["invoices", "spend", "active_buses"]
    ops.min_max_scale(yearly_fleet_table(spark, root), measures).select(
        "year", *measures, *[f"{m}_scaled" for m in measures]).write.parquet(f"{out}/yearly")
    yearly = spark.read.parquet(f"{out}/yearly")
    ops.correlation_matrix(yearly, measures).write.parquet(f"{out}/correlations")
    return yearly


GROWTH_VS_FLEET_SQL = """
WITH y AS (SELECT year(entry_date)::INT AS year, count(*) AS invoices, sum(amount)::DECIMAL(23,2) AS spend
  FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries) GROUP BY 1),
a AS (SELECT y.*, (SELECT count(*) FROM fleet_buses b WHERE b.first_in_service <= make_date(year, 1, 1)
  AND (b.retired_on IS NULL OR b.retired_on >= make_date(year, 1, 1))) AS active_buses FROM y)
SELECT year, invoices, spend, active_buses,
  CASE WHEN max(invoices) OVER () = min(invoices) OVER () THEN 0 ELSE
    (invoices - min(invoices) OVER ()) / (max(invoices) OVER () - min(invoices) OVER ()) END AS invoices_scaled,
  CASE WHEN max(spend) OVER () = min(spend) OVER () THEN 0 ELSE
    (spend::DOUBLE - min(spend) OVER ()) / (max(spend) OVER () - min(spend) OVER ()) END AS spend_scaled,
  CASE WHEN max(active_buses) OVER () = min(active_buses) OVER () THEN 0 ELSE
    (active_buses - min(active_buses) OVER ()) / (max(active_buses) OVER () - min(active_buses) OVER ())
  END AS active_buses_scaled
FROM a
"""


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations among yearly invoices, spend and buses in service."""
    return ops.correlation_matrix(yearly_fleet_table(spark, root), ["invoices", "spend", "active_buses"])


def period_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year change in invoices and spend, and spend per bus in service."""
    g = ops.period_growth(yearly_fleet_table(spark, root), "year", ["invoices", "spend"])
    return g.select("year", "invoices", F.col("invoices_change").cast("bigint"), "invoices_pct", "spend",
                    F.col("spend_change").cast("decimal(24,2)"), "spend_pct", "active_buses",
                    try_ratio("spend", "active_buses").alias("spend_per_bus"))


def bus_year_units(spark: SparkSession, root: str) -> DataFrame:
    """Spend and invoices per bus and year: the unit of the distribution tests."""
    return _entity_totals(_ledger(spark, root), "bus_id", "entry_date", "amount").withColumn(
        "year", F.col("year").cast("int"))


def min_max_scale(spark: SparkSession, root: str) -> DataFrame:
    """Bus-year invoices and spend scaled to [0, 1]."""
    return ops.min_max_scale(bus_year_units(spark, root), ["invoices", "spend"]).select(
        "bus_id", "year", "invoices_scaled", "spend_scaled")


MIN_MAX_SCALE_SQL = """
WITH u AS (SELECT bus_id, year(entry_date)::INT AS year, count(*)::DOUBLE AS invoices, sum(amount)::DOUBLE AS spend
  FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries) GROUP BY ALL)
SELECT bus_id, year,
  CASE WHEN max(invoices) OVER () = min(invoices) OVER () THEN 0 ELSE
    (invoices - min(invoices) OVER ()) / (max(invoices) OVER () - min(invoices) OVER ()) END AS invoices_scaled,
  CASE WHEN spend IS NULL THEN NULL WHEN max(spend) OVER () = min(spend) OVER () THEN 0 ELSE
    (spend - min(spend) OVER ()) / (max(spend) OVER () - min(spend) OVER ()) END AS spend_scaled
FROM u
"""


def qq_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Quantile-quantile pairs of scaled yearly invoices and spend.

    There is one pair for each year. A year without amounts has no scaled spend,
    so each side is interpolated at the same fractions of its own values.
    """
    yearly = (_ledger(spark, root).groupBy(F.year("entry_date").alias("year"))
              .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount").alias("spend")))
    sides = ops.min_max_scale(yearly, ["invoices", "spend"]).agg(
        F.array_sort(F.collect_list("invoices_scaled")).alias("xs"),
        F.array_sort(F.collect_list("spend_scaled")).alias("ys"))
    points = sides.select("xs", "ys", F.posexplode("xs").alias("i", "x"))

    def quantile(values: str) -> Column:
        last = F.size(values) - 1
        at = F.coalesce(try_ratio(F.col("i") * last, F.size("xs") - 1), F.lit(0.0))
        low = F.get(F.col(values), F.floor(at).cast("int"))
        high = F.get(F.col(values), F.ceil(at).cast("int"))
        return low + (at - F.floor(at)) * (high - low)

    return points.select("i", "x", quantile("ys").alias("y")).withColumn("distance", F.col("y") - F.col("x"))


QQ_PAIRS_SQL = """
WITH y AS (SELECT year(entry_date), count(*)::DOUBLE AS inv, sum(amount)::DOUBLE AS sp
  FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries) GROUP BY 1),
s AS (SELECT (inv - min(inv) OVER ()) / nullif(max(inv) OVER () - min(inv) OVER (), 0) AS x,
  (sp - min(sp) OVER ()) / nullif(max(sp) OVER () - min(sp) OVER (), 0) AS y FROM y),
a AS (SELECT (row_number() OVER (ORDER BY x) - 1)::INT AS i, coalesce(x, 0) AS x FROM s),
b AS (SELECT (row_number() OVER (ORDER BY y) - 1)::INT AS i, coalesce(y, 0) AS y FROM s)
SELECT i, x, y, y - x AS distance FROM a JOIN b USING (i)
"""


def ecdf(spark: SparkSession, root: str) -> DataFrame:
    """Empirical distribution of bus-year spend, suspect against baseline years."""
    units = bus_year_units(spark, root).withColumn(
        "period", F.when(_is_suspect(), "suspect").otherwise("baseline"))
    return ops.ecdf(units, "spend", ["period"]).select(
        "period", F.col("spend").alias("value"), "cum_count", "fraction")


ECDF_SQL = """
WITH u AS (SELECT CASE WHEN year(entry_date) BETWEEN 2019 AND 2021 THEN 'suspect' ELSE 'baseline' END AS period,
  bus_id, year(entry_date), sum(amount)::DECIMAL(23,2) AS spend
  FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries) GROUP BY ALL),
c AS (SELECT period, spend AS value, count(*) AS n FROM u WHERE spend IS NOT NULL GROUP BY ALL)
SELECT period, value, sum(n) OVER (PARTITION BY period ORDER BY value)::BIGINT AS cum_count,
  sum(n) OVER (PARTITION BY period ORDER BY value) / sum(n) OVER (PARTITION BY period) AS fraction FROM c
"""


def ks_two_sample(spark: SparkSession, root: str) -> DataFrame:
    """Kolmogorov-Smirnov test of bus-year spend, 2019-2021 against other years."""
    units = bus_year_units(spark, root)
    return ops.ks_two_sample(units, "spend", _is_suspect(), ~_is_suspect())


def depot_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per depot and day, buses in service beside the invoices and spend for the depot's buses."""
    first, last = _t(spark, root, "ledger_entries").agg(F.min("entry_date"), F.max("entry_date")).first()
    fleet = _t(spark, root, "fleet_buses").withColumn("depot", F.lower(F.trim("depot")))
    billed = _ledger(spark, root).join(fleet.select("bus_id", "depot"), "bus_id").groupBy(
        F.col("entry_date").alias("day"), "depot").agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount").alias("spend"))
    fleet = fleet if first else fleet.limit(0)
    service = ops.daily_in_service(fleet, "depot", "first_in_service", "retired_on",
                                   F.lit(first).cast("date"), F.lit(last).cast("date"))
    days = service.select("day", "depot", "in_service", F.lit(0).cast("long").alias("invoices"),
                          F.lit(0).cast("decimal(23,2)").alias("spend")).union(
        billed.select("day", "depot", F.lit(0), "invoices", "spend"))
    return days.groupBy("day", "depot").agg(
        F.sum("in_service").alias("buses_in_service"), F.sum("invoices").alias("invoices"),
        F.sum("spend").cast("decimal(23,2)").alias("spend")).where("buses_in_service > 0 or invoices > 0")


DEPOT_DAILY_ACTIVITY_SQL = """
WITH l AS (SELECT DISTINCT entry_id, entry_date, bus_id, amount FROM ledger_entries),
f AS (SELECT bus_id, lower(trim(depot)) AS depot, first_in_service, retired_on FROM fleet_buses),
d AS (SELECT unnest(range(min(entry_date), max(entry_date) + 1, INTERVAL 1 DAY))::DATE AS day FROM l),
s AS (SELECT day, depot, count(*) AS n FROM d JOIN f ON first_in_service <= day AND (retired_on IS NULL OR retired_on > day)
  GROUP BY ALL),
b AS (SELECT entry_date AS day, depot, count(*) AS invoices, sum(amount) AS spend FROM l JOIN f USING (bus_id) GROUP BY ALL)
SELECT coalesce(s.day, b.day) AS day, coalesce(s.depot, b.depot) AS depot, coalesce(n, 0)::BIGINT AS buses_in_service,
  coalesce(invoices, 0)::BIGINT AS invoices, coalesce(spend, 0)::DECIMAL(23,2) AS spend
FROM s FULL JOIN b ON s.day = b.day AND s.depot IS NOT DISTINCT FROM b.depot
"""


def _ledger_years(spark: SparkSession, root: str) -> list[int]:
    """All years from the first to the last one of the ledger."""
    first, last = _t(spark, root, "ledger_entries").agg(F.min(F.year("entry_date")), F.max(F.year("entry_date"))).first()
    return [] if first is None else list(range(first, last + 1))


def cohort_growth_tests(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor, category and signer's growth in the suspect years, and whether its spend per bus shifted."""
    baseline = sum(not SUSPECT_YEARS[0] <= year <= SUSPECT_YEARS[1] for year in _ledger_years(spark, root))
    member = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(f"{name}_id").alias("member_id"))
                                 for name in ("vendor", "category", "employee")]))
    units = materialize(
        _ledger(spark, root).where("amount is not null")
        .select(member.alias("_m"), "bus_id", F.year("entry_date").alias("year"), "amount")
        .groupBy("_m.dimension", "_m.member_id", "bus_id", "year").agg(F.sum("amount").alias("spend")), "member_years")
    by = ["dimension", "member_id"]

    def total(years):
        return F.coalesce(F.sum(F.when(years, F.col("spend"))), F.lit(0)).cast("double")

    yearly = units.groupBy(*by).agg(
        (total(_is_suspect()) / (SUSPECT_YEARS[1] - SUSPECT_YEARS[0] + 1)).alias("suspect_yearly"),
        try_ratio(total(~_is_suspect()), F.lit(baseline)).alias("baseline_yearly"))
    growth = F.when(F.col("baseline_yearly") > 0, F.col("suspect_yearly") / F.col("baseline_yearly"))
    tests = ops.ks_two_sample(units, "spend", _is_suspect(), ~_is_suspect(), by)
    return yearly.withColumn("growth", growth).join(tests, by)


def age_adjusted_spend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly spend beside what baseline rates would give for the size and the age of the fleet."""
    years = F.array(*map(F.lit, _ledger_years(spark, root))).cast("array<int>")
    fleet = _t(spark, root, "fleet_buses").select("bus_id", "first_in_service", "retired_on")
    year = F.col("year")
    start = F.greatest("first_in_service", F.make_date(year, F.lit(1), F.lit(1)))
    end = F.least("retired_on", F.make_date(year + 1, F.lit(1), F.lit(1)))
    age = (year - F.year("first_in_service")).alias("age")
    days = fleet.withColumn("year", F.explode(years)).where(start < end).groupBy("year", age).agg(
        F.sum(F.date_diff(end, start)).alias("days"))
    served = (F.col("entry_date") >= F.col("first_in_service")) & (
        F.col("retired_on").isNull() | (F.col("entry_date") < F.col("retired_on")))
    spend = (_ledger(spark, root).join(fleet, "bus_id").where(served).withColumn("year", F.year("entry_date"))
             .groupBy("year", age).agg(F.sum("amount").alias("spend")))
    cells = materialize(days.join(spend, ["year", "age"], "left").withColumn("spend", F.coalesce("spend", F.lit(0))), "ages")
    base = cells.where(~_is_suspect()).groupBy("age").agg(F.sum("days").alias("base_days"), F.sum("spend").alias("base_spend"))
    overall = base.agg((F.sum("base_spend").cast("double") / F.sum("base_days")).alias("overall"))
    rate = F.col("base_spend").cast("double") / F.col("base_days")
    found = cells.join(base, "age").crossJoin(overall).groupBy("year").agg(
        F.sum("days").alias("bus_days"), (F.sum(F.col("days") * F.col("age")) / F.sum("days")).alias("mean_age"),
        F.sum("spend").cast("decimal(23,2)").alias("spend"), (F.sum("days") * F.first("overall")).alias("by_fleet"),
        F.sum(F.col("days") * rate).alias("by_age"))
    return found.withColumn("ratio", try_ratio(F.col("spend").cast("double"), "by_age"))


AGE_ADJUSTED_SPEND_SQL = """
WITH y AS (SELECT unnest(range(min(year(entry_date)), max(year(entry_date)) + 1))::INT AS year FROM ledger_entries),
d AS (SELECT year, year - year(first_in_service) AS age,
    sum(least(coalesce(retired_on, '9999-01-01'), make_date(year + 1, 1, 1)) - greatest(first_in_service, make_date(year, 1, 1)))
      AS days
  FROM y, fleet_buses
  WHERE greatest(first_in_service, make_date(year, 1, 1)) < least(coalesce(retired_on, '9999-01-01'), make_date(year + 1, 1, 1))
  GROUP BY ALL),
s AS (SELECT year(entry_date) AS year, year(entry_date) - year(first_in_service) AS age, sum(amount) AS spend
  FROM (SELECT DISTINCT entry_id, entry_date, bus_id, amount FROM ledger_entries) JOIN fleet_buses USING (bus_id)
  WHERE entry_date >= first_in_service AND (retired_on IS NULL OR entry_date < retired_on) GROUP BY ALL),
c AS (SELECT year, age, days, coalesce(spend, 0) AS spend FROM d LEFT JOIN s USING (year, age)),
b AS (SELECT age, sum(spend)::DOUBLE / sum(days) AS rate FROM c WHERE year NOT BETWEEN 2019 AND 2021 GROUP BY age),
o AS (SELECT sum(spend)::DOUBLE / sum(days) AS overall FROM c WHERE year NOT BETWEEN 2019 AND 2021)
SELECT year, sum(days)::BIGINT AS bus_days, sum(days * age)::DOUBLE / sum(days) AS mean_age,
  sum(spend)::DECIMAL(23,2) AS spend, sum(days) * any_value(overall) AS by_fleet, sum(days * rate) AS by_age,
  sum(spend)::DOUBLE / nullif(sum(days * rate), 0) AS ratio
FROM c JOIN b USING (age), o GROUP BY year
"""
