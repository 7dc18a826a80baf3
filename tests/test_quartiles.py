"""Trailing quartiles stay within their rank error, however the ledger is split into deliveries."""

import datetime
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.session import new_output_dir
from ledgerlens.sources import quartiles


def _windows(rows, months=12):
    """All amounts of each vendor's trailing months."""
    entries = {r.entry_id: r for r in rows}.values()
    last = max(r.entry_date for r in entries)
    found = defaultdict(list)
    for r in entries:
        if r.amount is not None:
            start = r.entry_date.year * 12 + r.entry_date.month - 1
            for month in range(start, min(start + months, last.year * 12 + last.month)):
                found[r.vendor_id, datetime.date(month // 12, month % 12 + 1, 1)].append(r.amount)
    return found


@pytest.mark.parametrize("dataset,size", [("sf0.01", quartiles.SKETCH_SIZE), ("odd", 512)])
def test_quartiles_hold_their_bound_in_any_split(spark, monkeypatch, dataset, size):
    monkeypatch.setattr(quartiles, "SKETCH_SIZE", size)
    ledger = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], dataset, "ledger_entries.parquet"))
    store = new_output_dir(spark, "quartiles")
    for part in (2, 0, 2, 1):
        quartiles.add_amounts(spark, store, ledger.where(F.pmod(F.xxhash64("entry_id"), F.lit(3)) == part))
    windows = _windows(ledger.select("entry_id", "entry_date", "vendor_id", "amount").collect())
    rows = quartiles.trailing_quartiles(spark, store).collect()
    assert {(r.vendor_id, r.month_start): r.n for r in rows} == {key: len(a) for key, a in windows.items()}
    assert len(rows) == len(windows)
    for r in rows:
        amounts = windows[r.vendor_id, r.month_start]
        error = max(1, r.n / 100)
        for p, value in zip((0.25, 0.5, 0.75), (r.q1, r.median, r.q3), strict=True):
            assert value in amounts
            assert sum(a <= value for a in amounts) >= p * r.n - error
            assert sum(a < value for a in amounts) <= p * r.n + error


def test_quartiles_without_deliveries(spark):
    assert quartiles.trailing_quartiles(spark, new_output_dir(spark, "quartiles")).count() == 0
