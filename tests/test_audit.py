"""The whole audit finds planted faults and goes on after a stop; voids rewrite only the months they touch."""

import datetime
import json
import os
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import audit
from ledgerlens.session import new_output_dir
from ledgerlens.sources import months
from ledgerlens.sources.tables import LEDGER_SCHEMA, ledger_entries


def _planted(spark, root, folder):
    """The given tables with made-up invoices that break rules in known ways. Returns their ids."""
    ledger = spark.read.parquet(os.path.join(root, "ledger_entries.parquet"))
    start = ledger.agg(F.max("entry_id")).first()[0] + 1
    bus = spark.read.parquet(os.path.join(root, "fleet_buses.parquet")).where(
        "first_in_service < '2012-01-01' and retired_on is null").agg(F.min("bus_id")).first()[0]
    day, rows = datetime.date(2017, 3, 6), []

    def add(vendor, signer, approver, amount, days=0, ref=None, bus_id=bus):
        rows.append((start + len(rows), day + datetime.timedelta(days), bus_id, vendor, 1, signer, approver, amount, ref,
                     None, datetime.datetime(2017, 5, 1)))
        return rows[-1][0]

    found = {"two_signatures": add(9, 101, None, 5000),
             "repeats_within_week": [add(9, 101, None, 777, 1, "MADE-UP 1"), add(9, 101, None, 777, 4, "made-up1")],
             "rejected_entries": add(999_999, 101, None, 5), "own_approval": add(9, 102, 102, 2000)}
    for signer, approver in ((103, 107), (107, 105), (105, 103)):
        for i in range(60):
            add(13, signer, approver, 1500, 8 * i)
    rows = [(*r[:7], Decimal(r[7]), *r[8:]) for r in rows]
    for table in os.listdir(root):
        data = spark.read.parquet(os.path.join(root, table))
        if table == "ledger_entries.parquet":
            data = data.union(spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1))
        data.write.parquet(f"{folder}/{table}")
    return found


def test_audit_finds_planted_faults_and_goes_on_after_a_stop(spark, sf001):
    root, run = new_output_dir(spark, "planted"), new_output_dir(spark, "run")
    planted = _planted(spark, sf001, root)

    def stopped(spark, root):
        raise InterruptedError

    names = [review.name for review in audit.REVIEWS]
    at = names.index("rings")
    reviews = [replace(r, query=stopped) if i == at else r for i, r in enumerate(audit.REVIEWS)]
    with pytest.raises(InterruptedError):
        audit.audit_delivery(spark, root, run, reviews)
    before = {r.stage: r for r in spark.read.parquet(f"{run}/manifest").collect()}
    assert set(names[:at]) < set(before) and not set(names[at:]) & set(before)

    leads = audit.audit_delivery(spark, root, run).collect()
    after = {r.stage: r for r in spark.read.parquet(f"{run}/manifest").collect()}
    assert all(after[stage] == row for stage, row in before.items())
    assert set(names) < set(after) and sum(r.rows or 0 for r in after.values()) == len(leads)

    ids = {(lead.review, lead.subject_id) for lead in leads}
    for review in ("two_signatures", "rejected_entries"):
        assert (review, str(planted[review])) in ids
    assert ("repeats_within_week", "/".join(map(str, planted["repeats_within_week"]))) in ids
    assert ("repeated_numbers", "9/MADEUP1") in ids
    assert ("own_approval", "102/9") in ids
    ring = next(lead for lead in leads if lead.review == "rings" and lead.subject_id == "103,105,107/13")
    assert json.loads(ring.evidence)["inside"] >= 180 and ring.amount >= 270_000
    assert len({(lead.review, lead.subject, lead.subject_id) for lead in leads}) == len(leads)


def test_reviews_read_the_corrected_ledger_without_dropping_copies_again(spark, sf001):
    run = new_output_dir(spark, "run")
    audit.audit_delivery(spark, sf001, run, reviews=[], delivery_reviews=[])
    stages = {r.stage: r.folder for r in spark.read.parquet(f"{run}/manifest").collect()}
    corrected = ledger_entries(spark, f"{run}/{stages['tables']}")
    assert "Exchange" not in corrected._jdf.queryExecution().executedPlan().toString()
    assert 0 < corrected.count() == corrected.select("entry_id").distinct().count()

    delivered = ledger_entries(spark, sf001)
    assert delivered.count() == delivered.select("entry_id").distinct().count()



def _files(spark, store):
    """The files that hold each month now."""
    rows = months.stored_ledger(spark, store).select(F.trunc("entry_date", "month").alias("m"), F.input_file_name().alias("f"))
    files = {}
    for row in rows.distinct().collect():
        files.setdefault(row.m, set()).add(row.f)
    return files


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_voids_in_parts_rewrite_only_touched_months(spark, dataset):
    root = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    ledger, voids = (spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("ledger_entries", "voided_entries"))
    parts, whole = new_output_dir(spark, "parts"), new_output_dir(spark, "whole")
    months.store_by_month(ledger, parts)
    months.store_by_month(ledger.limit(0), parts)
    cut = voids.agg(F.trunc(F.percentile_approx("voided_at", 0.4), "month")).first()[0]
    early, late = voids.where(F.col("voided_at") < cut), voids.where(F.col("voided_at") >= cut)
    before = _files(spark, parts)
    months.apply_voids(parts, early)
    changed = {r.entry_month for r in months.restatements(spark, parts).collect()}
    after = _files(spark, parts)
    assert changed and len(changed) < len(before)
    assert {m for m in before if before[m] != after.get(m)} == changed
    for batch in (early, late, late, early):
        months.apply_voids(parts, batch)

    months.store_by_month(ledger, whole)
    months.apply_voids(whole, voids)
    assert sorted(months.restatements(spark, parts).collect()) == sorted(months.restatements(spark, whole).collect())
    left = months.stored_ledger(spark, parts)
    kept = ledger.dropDuplicates(["entry_id"]).join(voids, "entry_id", "left_anti")
    assert left.count() == kept.count() and left.exceptAll(kept.select(left.columns)).isEmpty()


def test_months_that_lose_everything(spark):
    day, at = datetime.date(2020, 1, 5), datetime.datetime(2021, 2, 3)
    rows = [(i, day, 1, 1, 1, 1, None, None, None, None, at) for i in (1, 2)]
    store = new_output_dir(spark, "emptied")
    months.store_by_month(spark.createDataFrame(rows, LEDGER_SCHEMA), store)
    months.apply_voids(store, spark.createDataFrame([(1, at), (2, at), (2, at), (9, at)], "entry_id long, voided_at timestamp"))
    assert months.stored_ledger(spark, store).count() == 0
    assert [tuple(r) for r in months.restatements(spark, store).collect()] == [
        (datetime.date(2021, 2, 1), datetime.date(2020, 1, 1), 2, None, 0, None)]
