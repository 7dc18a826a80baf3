"""The whole audit of one ledger delivery: load, correct, review, and list the leads.

A run has a folder of its own. Each stage writes its table there and is then
entered in the run's manifest, which is its last step. A run that was stopped goes
on after the last stage entered, so nothing is reviewed twice and no half-written
table is read. One run of a folder goes on at a time.

First the delivered entries are booked or rejected, voids and corrected retirement
dates are applied, and all tables are written as one ledger folder. Every review
then reads that folder. What a review finds becomes leads of one form: who or what
to look at, the money concerned, and the finding itself as evidence.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import cohorts, controls, digits, growth, models, payments, profile, sampling, signers
from ledgerlens.plans.loads import PARENT_TABLES
from ledgerlens.session import new_output_dir
from ledgerlens.sources import changes, ingest
from ledgerlens.sources.tables import DIGIT_SOURCES, LEDGER_TABLES, mark_stored_once, read_table, table_path

MANIFEST = "position long, stage string, folder string, rows long, finished_at timestamp"
LEADS = "review string, subject string, subject_id string, amount decimal(23,2), evidence string"


@dataclass(frozen=True)
class Review:
    """A query over a ledger folder, and which of its rows are leads.

    ``subject`` is an SQL expression for what a lead is about, ``ids`` the columns
    that name it and ``amount`` the money concerned. ``where`` picks the leads.
    With ``stands_out``, a row must also lie beyond the upper box-plot fence of that
    column over all rows: unusual among its peers, whatever is usual in this ledger.
    """

    name: str
    query: Callable[[SparkSession, str], DataFrame]
    subject: str
    ids: Sequence[str]
    amount: str = "null"
    where: str = "true"
    stands_out: str | None = None

    def leads(self, spark: SparkSession, root: str) -> DataFrame:
        found = self.query(spark, root).where(self.where)
        columns = found.columns
        if self.stands_out:
            quartiles = found.agg(F.percentile_approx(self.stands_out, [0.25, 0.75], 10_000).alias("_q"))
            fence = F.col("_q")[1] + 1.5 * (F.col("_q")[1] - F.col("_q")[0])
            found = found.crossJoin(quartiles).where(F.col(self.stands_out) > fence)
        return found.select(
            F.lit(self.name).alias("review"), F.expr(self.subject).alias("subject"),
            F.concat_ws("/", *[F.col(c).cast("string") for c in self.ids]).alias("subject_id"),
            F.expr(self.amount).cast("decimal(23,2)").alias("amount"), F.to_json(F.struct(*columns)).alias("evidence"))


#: Reviews of the delivery as it came.
DELIVERY_REVIEWS = (
    Review("broken_rules", profile.integrity_review, "'table'", ["table_name", "check_name", "column_name"],
           where="violations > 0"),
    Review("missing_numbers", sampling.sequence_gaps, "'entries'", ["gap_start", "gap_end"]),
)

#: Reviews of the corrected ledger.
REVIEWS = (
    # single invoices
    Review("two_signatures", controls.rule_violations, "'entry'", ["entry_id"], "amount"),
    Review("out_of_service", payments.out_of_service_billing, "'entry'", ["entry_id"], "amount"),
    Review("high_amounts", cohorts.cohort_outliers, "'entry'", ["entry_id"], "amount", "side = 'high'"),
    # invoices that repeat or belong together
    Review("repeated_numbers", payments.duplicate_payment_review, "'invoice number'", ["vendor_id", "ref_key"], "repeated"),
    Review("repeats_within_week", controls.repeats_within_week, "'entry'", ["first_entry_id", "second_entry_id"],
           "second_amount", "same_amount"),
    Review("split_invoices", controls.split_invoices, "'vendor'", ["vendor_id", "bus_id", "entry_date"], "total"),
    # vendors
    Review("bursts", controls.invoice_bursts, "'vendor'", ["vendor_id"], "amount", "level = 'vendor'", "invoices"),
    Review("under_limit", controls.threshold_bands, "dimension", ["member_id", "band"], where="band = 'from_995'",
           stands_out="share"),
    Review("repeated_groups", controls.duplicate_senders, "'vendor'", ["vendor_id"], stands_out="duplicate_groups"),
    Review("spend_runs", cohorts.unusual_periods, "'vendor'", ["vendor_id", "run_start"], "excess",
           "direction = 'high' and months > 2"),
    Review("first_digits", digits.benford_by_cohort, "'vendor'", ["vendor_id"], where="n >= 300", stands_out="mad"),
    Review("round_amounts", digits.round_numbers, "'vendor'", ["vendor_id", "type"], where="type > 1",
           stands_out="share"),
    Review("late_postings", controls.late_postings, "'vendor'", ["vendor_id", "year"], where="late_invoices > 2",
           stands_out="late_share"),
    Review("weekends", controls.weekend_invoices, "dimension", ["member_id"], "weekend_amount",
           "weekend_invoices > 2", "weekend_share"),
    Review("overall_risk", controls.vendor_risk_scorecard, "'vendor'", ["vendor_id"], "spend", stands_out="risk_score"),
    # employees, alone and with vendors
    Review("own_approval", controls.signer_pairs, "'employee'", ["employee_id", "vendor_id"], "amount", "self_approved"),
    Review("one_vendor", controls.signer_vendor_concentration, "'employee'", ["employee_id", "vendor_id", "year"],
           "amount", "concentrated"),
    Review("one_countersigner", signers.signer_pair_rotation, "'employee'", ["employee_id", "top_countersigner_id"],
           where="top_invoices > 2", stands_out="ratio"),
    Review("rings", signers.signer_rings, "'employees'", ["members", "vendor_id"], "inside_amount"),
    Review("growing_pairs", signers.signer_vendor_shift, "'employee'", ["employee_id", "vendor_id"], "suspect_spend",
           "suspect_spend >= 10000", "shift"),
    Review("focus_workload", cohorts.workload_shift, "'employee'", ["employee_id"], where="suspect_invoices > 2",
           stands_out="ratio"),
    # payees that may be one
    Review("near_names", controls.near_duplicate_names, "'payees'", ["vendor_id_a", "vendor_id_b"]),
    Review("alike_names", controls.alike_payee_names, "'payees'", ["vendor_id_a", "vendor_id_b"]),
    Review("reused_wording", controls.wording_patterns, "source", ["pattern"]),
    # the ledger as a whole
    Review("excess_spend", models.baseline_excess_spend, "level", ["member_id"], "excess",
           "excess > 0 and excess_share > 0.1"),
    Review("yearly_growth", growth.period_growth, "'year'", ["year"], "spend_change", "spend_pct > 0.25"),
    Review("growing_members", growth.cohort_growth_tests, "dimension", ["member_id"], "suspect_yearly - baseline_yearly",
           "exceeds and growth > 1.5", "growth"),
    Review("shifted_spend", growth.ks_two_sample, "'ledger'", [], where="exceeds"),
)


class Run:
    """The stages that a run has finished, and the folder that holds them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.manifest = f"{folder}/manifest"
        changes.ensure_table(spark, self.manifest, spark.createDataFrame([], MANIFEST).schema)
        rows = spark.read.schema(MANIFEST).parquet(self.manifest).collect()
        self.finished = {row["stage"]: f"{folder}/{row['folder']}" for row in rows}

    def stage(self, name: str, write: Callable[[str], int | None]) -> str:
        """The folder that ``write`` filled, now or in an earlier run. It returns the number of rows."""
        if name not in self.finished:
            folder = f"{name}-{uuid.uuid4().hex[:12]}"
            rows = write(f"{self.folder}/{folder}")
            entry = self.spark.createDataFrame([(len(self.finished), name, folder, rows)], MANIFEST.rsplit(",", 1)[0])
            (entry.withColumn("finished_at", F.current_timestamp()).coalesce(1)
                  .write.mode("append").parquet(self.manifest))
            self.finished[name] = f"{self.folder}/{folder}"
        return self.finished[name]

    def leads(self, name: str, find: Callable[[], DataFrame]) -> str:
        def write(folder: str) -> int:
            find().write.parquet(folder)
            return self.spark.read.schema(LEADS).parquet(folder).count()

        return self.stage(name, write)


def _book(spark: SparkSession, root: str) -> Callable[[str], None]:
    """Books the delivered entries that can be booked and rejects the others."""
    def write(folder: str) -> None:
        parents = {table: read_table(spark, root, table) for table in PARENT_TABLES}
        ingest.ingest_ledger(ingest.read_ledger_files(spark, table_path(root, "ledger_entries")), parents, folder)

    return write


def _correct(spark: SparkSession, root: str, booked: str) -> Callable[[str], None]:
    """Writes a ledger folder without voided entries and with the corrected fleet."""
    def write(folder: str) -> None:
        ledger = ingest.read_booked_ledger(spark, f"{booked}/outcome={ingest.BOOKED}")
        tables = {table: read_table(spark, root, table) for table in (*LEDGER_TABLES, *DIGIT_SOURCES)}
        kept, _ = changes.purge_entries(ledger, tables["voided_entries"])
        tables["ledger_entries"] = mark_stored_once(kept)  # booking has dropped the copies
        tables["fleet_buses"], _ = changes.apply_retirement_changes(tables["fleet_buses"], tables["retirement_changes"])
        for table, rows in tables.items():
            rows.write.parquet(table_path(folder, table))

    return write


def _rejected(spark: SparkSession, booked: str) -> DataFrame:
    found = ingest.read_quarantine(spark, f"{booked}/outcome={ingest.QUARANTINED}")
    return found.select(F.lit("rejected_entries").alias("review"), F.lit("entry").alias("subject"),
                        F.col("entry_id").cast("string").alias("subject_id"), F.col("amount").cast("decimal(23,2)"),
                        F.to_json(F.struct(*found.columns)).alias("evidence"))


def audit_delivery(spark: SparkSession, root: str, folder: str, reviews: Sequence[Review] = REVIEWS,
                   delivery_reviews: Sequence[Review] = DELIVERY_REVIEWS) -> DataFrame:
    """Audits the tables under ``root`` and returns all leads; ``folder`` is the run's own.

    Call it again with the same folder to go on with a run that was stopped.
    """
    run = Run(spark, folder)
    booked = run.stage("booked", _book(spark, root))
    tables = run.stage("tables", _correct(spark, root, booked))
    found = [run.leads("rejected_entries", lambda: _rejected(spark, booked))]
    for source, group in ((root, delivery_reviews), (tables, reviews)):
        found += [run.leads(review.name, lambda review=review, source=source: review.leads(spark, source))
                  for review in group]
    return spark.read.schema(LEADS).parquet(*found)


def ledger_audit(spark: SparkSession, root: str) -> DataFrame:
    """One run over the whole delivery, in a fresh folder."""
    return audit_delivery(spark, root, new_output_dir(spark, "audit"))
