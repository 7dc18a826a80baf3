"""Regression analysis of the bus-fleet ledger: expected spend and its excess.

The spend model predicts a month's spend per bus, category, vendor and signer
from period and bus features (year, month, road conditions, model quality,
bus age) and four factors (model, category, vendor, signer). Fitted on the
baseline years, it scores the suspect years 2019-2021; actual minus expected
spend is then attributed to employees, categories and vendors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.ordering import materialize
from ledgerlens.operators import models as ops
from ledgerlens.operators.ledger import feature_totals as _feature_totals
from ledgerlens.operators.sampling import holdout_flags
from ledgerlens.sources.tables import ledger_entries, read_table

NUMERIC = ["year", "month", "road_conditions", "model_quality", "years_in_service"]
FACTORS = ["model_id", "category_id", "vendor_id", "employee_id"]
KEYS = ["year", "month", "bus_id", "category_id", "vendor_id", "employee_id"]
SUSPECT_YEARS = (2019, 2021)
SPLIT_SEED = 3
MAX_TEST_ROWS = 30000
BOOST_SEED = 13


def _t(spark, root, name):
    return read_table(spark, root, name)


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Regression rows: feature totals with a known road condition, spend as double.

    The rows are written once to the shared folder: every fit reads them
    several times (factor levels, the Gram pass, scoring), and re-reading a
    small Parquet table is cheaper than re-running the ledger aggregation.
    """
    ft = _feature_totals(ledger_entries(spark, root), _t(spark, root, "fleet_buses"),
                         _t(spark, root, "bus_models"))
    rows = (ft.where(F.col("road_conditions").isNotNull())
              .withColumn("year", F.col("year").cast("int")).withColumn("month", F.col("month").cast("int"))
              .withColumn("spend", F.col("spend").cast("double")))
    return materialize(rows, "model_rows")


def split_rows(rows: DataFrame, max_test: int, seed: int, keys=KEYS) -> DataFrame:
    """Hold out least(max_test, floor(rows / 5)) rows in seeded hash order."""
    n_test = rows.agg(F.least(F.lit(max_test), F.floor(F.count(F.lit(1)) / 5)).alias("_n_test"))
    flagged = holdout_flags(rows.crossJoin(n_test), F.col("_n_test"), keys, seed)
    return flagged.drop("_n_test")


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded shuffle of the regression rows with a fixed-size test set."""
    return split_rows(model_rows(spark, root), MAX_TEST_ROWS, SPLIT_SEED).select(*KEYS, "split")


def fit_linear_spend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares spend model over all rows, with fitted values and residuals."""
    rows = model_rows(spark, root)
    fit = ops.fit_linear(rows, "spend", NUMERIC, FACTORS)
    out = rows.withColumn("predicted", fit.prediction())
    return out.select(*KEYS, "spend", "predicted", (F.col("spend") - F.col("predicted")).alias("residual"))


_COEF_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()), T.StructField("t", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("ci_low", T.DoubleType()),
    T.StructField("ci_high", T.DoubleType()), T.StructField("dropped", T.BooleanType()),
    T.StructField("n", T.LongType()), T.StructField("r2", T.DoubleType()), T.StructField("adj_r2", T.DoubleType())])


def coefficient_table(spark: SparkSession, root: str) -> DataFrame:
    """Per term of the spend model: estimate, standard error, t, p and 95% interval."""
    fit = ops.fit_linear(model_rows(spark, root), "spend", NUMERIC, FACTORS)
    return spark.createDataFrame(fit.coefficient_rows(), _COEF_SCHEMA)


def spend_model_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """F, log-likelihood, AIC and BIC of the spend model, and the shape of its residuals."""
    rows = model_rows(spark, root)
    fit = ops.fit_linear(rows, "spend", NUMERIC, FACTORS)
    return ops.fit_diagnostics(rows.withColumn("predicted", fit.prediction()), "spend", "predicted",
                               fit.n - fit.df_resid)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Fit quality of the spend model on its training rows and on held-out rows."""
    rows = materialize(split_rows(model_rows(spark, root), MAX_TEST_ROWS, SPLIT_SEED), "spend_split")
    fit = ops.fit_linear(rows.where(F.col("split") == "train"), "spend", NUMERIC, FACTORS)
    scored = rows.withColumn("predicted", fit.prediction())
    counts = scored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_if(F.col("predicted").isNull()).alias("unseen"))
    metrics = ops.regression_metrics(scored, "spend", "predicted", ["split"])
    return counts.join(metrics, "split", "left").select("split", "rows", "unseen", "label_mean", "mse", "rmse",
                                                        "mae", "r2")


def _score_suspect(spark, root):
    rows = model_rows(spark, root)
    suspect = F.col("year").between(*SUSPECT_YEARS)
    fit = ops.fit_linear(rows.where(~suspect), "spend", NUMERIC, FACTORS)
    scored = rows.where(suspect).withColumn("predicted", fit.prediction())
    return scored.select(*KEYS, "spend", "predicted", (F.col("spend") - F.col("predicted")).alias("residual"),
                         F.col("predicted").isNull().alias("unseen"))


def score_against_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Suspect-year rows with actual, expected (baseline model) and excess spend."""
    return _score_suspect(spark, root)


def excess_total(spark: SparkSession, root: str) -> DataFrame:
    """Total actual against expected spend in the suspect years."""
    s = _score_suspect(spark, root)
    seen = ~F.col("unseen")
    g = s.agg(F.sum(F.when(seen, F.col("spend"))).alias("actual"),
              F.sum(F.when(seen, F.col("predicted"))).alias("predicted"),
              F.count_if(seen).alias("rows"), F.count_if(F.col("unseen")).alias("rows_unseen"))
    return g.select("actual", "predicted", (F.col("actual") - F.col("predicted")).alias("excess"),
                    F.when(F.col("actual") != 0, (F.col("actual") - F.col("predicted")) / F.col("actual"))
                    .alias("excess_share"), "rows", "rows_unseen")


def _excess_by(scored: DataFrame) -> DataFrame:
    members = F.explode(F.array(
        F.struct(F.lit("employee").alias("dimension"), F.col("employee_id").alias("member_id")),
        F.struct(F.lit("category").alias("dimension"), F.col("category_id").alias("member_id")),
        F.struct(F.lit("vendor").alias("dimension"), F.col("vendor_id").alias("member_id"))))
    g = (scored.where(~F.col("unseen")).select(members.alias("_m"), "spend", "predicted", "residual")
         .select("_m.*", "spend", "predicted", "residual")
         .groupBy("dimension", "member_id")
         .agg(F.count(F.lit(1)).alias("rows"), F.sum("spend").alias("actual"),
              F.sum("predicted").alias("predicted"), F.sum("residual").alias("excess")))
    return g.withColumn("rank", ops.rank_within(g, ["dimension"], [F.desc("excess"), F.asc("member_id")]))


def excess_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Suspect-year excess spend per employee, category and vendor, largest first."""
    return _excess_by(_score_suspect(spark, root)).select("dimension", "member_id", "rows", "actual", "excess",
                                                          "rank")


def baseline_excess_spend(spark: SparkSession, root: str) -> DataFrame:
    """Regression analysis: the baseline model's excess in 2019-2021, in total and by cohort.

    One row at level 'total' plus one per (dimension, member), with actual,
    predicted and excess spend, the excess as a share of actual, and a rank
    within the dimension.
    """
    s = materialize(_score_suspect(spark, root), "suspect_scores")
    by = _excess_by(s).select(F.col("dimension").alias("level"), "member_id", "rows", "actual", "predicted",
                              "excess", "rank")
    seen = s.where(~F.col("unseen"))
    total = seen.agg(F.count(F.lit(1)).alias("rows"), F.sum("spend").alias("actual"),
                     F.sum("predicted").alias("predicted"), F.sum("residual").alias("excess")).select(
        F.lit("total").alias("level"), F.lit(None).cast("bigint").alias("member_id"), "rows", "actual",
        "predicted", "excess", F.lit(1).alias("rank"))
    out = total.unionByName(by)
    return out.withColumn("excess_share", F.when(F.col("actual") != 0, F.col("excess") / F.col("actual")))


def _split_and_levels(spark, root):
    rows = materialize(split_rows(model_rows(spark, root), MAX_TEST_ROWS, SPLIT_SEED), "spend_split")
    train = rows.where(F.col("split") == "train")
    return rows, train, ops.factor_levels(train, FACTORS)


def fit_boosted_spend(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees for monthly spend, trained on the train split, scored on the test rows."""
    rows, train, levels = _split_and_levels(spark, root)
    model, features = ops.fit_boosted(train, "spend", NUMERIC, levels, BOOST_SEED)
    test = rows.where(F.col("split") == "test")
    out = ops.boosted_predict(model, features, test, "predicted")
    return out.select(*KEYS, "spend", "predicted")


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Test-set RMSE of the linear and boosted spend models on one holdout."""
    rows, train, levels = _split_and_levels(spark, root)
    lin = ops.fit_linear(train, "spend", NUMERIC, FACTORS, levels=levels)
    model, features = ops.fit_boosted(train, "spend", NUMERIC, levels, BOOST_SEED)
    test = rows.where(F.col("split") == "test").where(lin.design.seen())
    scored = ops.boosted_predict(model, features, test.withColumn("linear", lin.prediction()), "boosted")
    e_l = F.col("spend") - F.col("linear")
    e_b = F.col("spend") - F.col("boosted")
    g = scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e_l * e_l)).alias("linear"),
                   F.sqrt(F.avg(e_b * e_b)).alias("boosted"))
    return g.select(F.explode(F.array(
        F.struct(F.lit("linear").alias("model"), F.col("n").alias("test_rows"), F.col("linear").alias("rmse")),
        F.struct(F.lit("boosted").alias("model"), F.col("n").alias("test_rows"), F.col("boosted").alias("rmse")),
    )).alias("_r")).select("_r.*")


COUNT_NUMERIC = ["year", "month", "road_conditions", "model_quality", "years_in_service"]
COUNT_KEYS = ["bus_id", "year", "month"]


def _count_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, dict[str, list]]:
    """Train and test rows of invoices per bus and month, and the factor levels in training."""
    ledger = ledger_entries(spark, root)
    buses = _t(spark, root, "fleet_buses").select("bus_id", "model_id", "road_conditions", "first_in_service")
    models = _t(spark, root, "bus_models").select("model_id", "model_quality")
    rows = (ledger.join(buses, "bus_id").join(models, "model_id")
            .groupBy("bus_id", F.year("entry_date").cast("int").alias("year"),
                     F.month("entry_date").cast("int").alias("month"), "model_id", "road_conditions",
                     "model_quality",
                     (F.year("entry_date") - F.year("first_in_service")).cast("int").alias("years_in_service"))
            .agg(F.count(F.lit(1)).alias("invoices"))
            .where(F.col("road_conditions").isNotNull()))
    rows = materialize(split_rows(rows, 4000, 5, COUNT_KEYS), "count_split")
    train = rows.where(F.col("split") == "train")
    return train, rows.where(F.col("split") == "test"), ops.factor_levels(train, ["model_id"])


def invoice_count_model(spark: SparkSession, root: str) -> DataFrame:
    """Invoices per bus and month modelled by least squares and boosted trees on one holdout."""
    train, test, levels = _count_split(spark, root)
    lin = ops.fit_linear(train, "invoices", COUNT_NUMERIC, ["model_id"], levels=levels)
    model, features = ops.fit_boosted(train, "invoices", COUNT_NUMERIC, levels, BOOST_SEED)
    test = test.withColumn("linear_pred", lin.prediction())
    out = ops.boosted_predict(model, features, test, "boosted_pred")
    return out.select("bus_id", "year", "month", "invoices", "linear_pred", "boosted_pred")


def invoice_count_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How much worse the boosted model of invoice counts gets when one feature's values are exchanged."""
    train, test, levels = _count_split(spark, root)
    model, features = ops.fit_boosted(train, "invoices", COUNT_NUMERIC, levels, BOOST_SEED)
    return ops.shuffled_errors(test, "invoices", [*COUNT_NUMERIC, "model_id"], COUNT_KEYS, BOOST_SEED,
                               lambda rows: ops.boosted_predict(model, features, rows, "predicted"))


def bus_like_for_like_cost(spark: SparkSession, root: str) -> DataFrame:
    """Each bus's mean invoice amount, plain and with month, category, vendor and signer taken out."""
    ledger = ledger_entries(spark, root).where("amount is not null").select(
        "amount", "bus_id", "category_id", "vendor_id", "employee_id", F.trunc("entry_date", "month").alias("month"))
    buses = ops.absorbed_effects(ledger, "amount", "bus_id", ["category_id", "vendor_id", "employee_id", "month"])
    overall = buses.agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("overall"))
    return buses.crossJoin(overall).select(
        "bus_id", F.col("n").alias("invoices"), F.col("mean").alias("mean_amount"),
        (F.col("overall") + F.col("effect")).alias("like_for_like"))
