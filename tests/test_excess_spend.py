"""A planted overspending vendor and signer must lead the excess-spend results."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import models
from ledgerlens.sources.tables import distinct_entries, read_table

VENDOR, SIGNER_RANK = 5, 3


@pytest.fixture(scope="module")
def planted(spark, sf001, tmp_path_factory):
    """A ledger whose chosen vendor and signer cost far more from 2019 to 2021 (made up)."""
    root = str(tmp_path_factory.mktemp("planted"))
    for name in ("fleet_buses", "bus_models"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    ledger = distinct_entries(read_table(spark, sf001, "ledger_entries"))
    signer = (ledger.groupBy("employee_id").count().orderBy(F.desc("count"), "employee_id")
              .limit(SIGNER_RANK).collect()[-1].employee_id)
    raised = F.when(F.year("entry_date").between(2019, 2021),
                    F.when(F.col("vendor_id") == VENDOR, 20000).when(F.col("employee_id") == signer, 20000))
    kind = ledger.schema["amount"].dataType
    ledger.withColumn("amount", (F.col("amount") + F.coalesce(raised, F.lit(0))).cast(kind)).write.parquet(
        os.path.join(root, "ledger_entries.parquet"))
    return root, signer


def test_planted_overspenders_rank_first(spark, planted):
    root, signer = planted
    rows = models.baseline_excess_spend(spark, root).collect()
    first = {r.level: r for r in rows if r["rank"] == 1}
    assert first["vendor"].member_id == VENDOR
    assert first["employee"].member_id == signer
    scored = [r for r in models.score_against_baseline(spark, root).collect() if not r.unseen]
    total = models.excess_total(spark, root).first()
    assert total.rows == len(scored) == first["total"]["rows"]
    assert total.actual == pytest.approx(sum(r.spend for r in scored))
    assert total.excess == pytest.approx(sum(r.spend - r.predicted for r in scored))
    by_cohort = {(r.dimension, r.member_id): r.excess for r in models.excess_by_cohort(spark, root).collect()}
    for level in ("vendor", "employee", "category"):
        assert sum(e for (d, _), e in by_cohort.items() if d == level) == pytest.approx(total.excess)


def test_metrics_equal_their_definitions(spark, sf001):
    got = {r.split: r for r in models.regression_metrics(spark, sf001).collect()}
    assert set(got) == {"train", "test"}
    for r in got.values():
        assert r.rows > r.unseen >= 0 and r.rmse == pytest.approx(r.mse ** 0.5) and r.mae <= r.rmse
    assert 0 < got["train"].r2 < 1
