"""Streaming monitors: the final result equals the batch result, across a restart."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from ledgerlens.sources.tables import LEDGER_SCHEMA
from ledgerlens.streaming import monitor


def _row(eid, day, amount, loaded):
    return (eid, day, 1, 2, 3, 4, None, amount, None, None, loaded)


def _batches():
    d1, d2 = dt.date(2021, 3, 1), dt.date(2021, 3, 2)
    t = dt.datetime(2021, 3, 3)
    late = dt.datetime(2021, 9, 1)
    first = [_row(1, d1, Decimal("995.00"), t), _row(2, d1, Decimal("10.50"), t),
             _row(3, d2, None, t), _row(4, d2, Decimal("999.99"), t)]
    # Made-up second delivery: re-sent copies of 1 and 4, a row months late, a NULL amount.
    second = [_row(1, d1, Decimal("995.00"), t), _row(4, d2, Decimal("999.99"), t),
              _row(5, d1, Decimal("1000.00"), late), _row(6, d1, Decimal("996.10"), late),
              _row(7, d2, None, late)]
    return first, second


def _run_twice(spark, start):
    scratch = tempfile.mkdtemp(prefix="ledgerlens-stream-")
    landing, ckpt, out = (os.path.join(scratch, n) for n in ("landing", "ckpt", "out"))
    first, second = _batches()
    spark.createDataFrame(first, LEDGER_SCHEMA).write.mode("append").parquet(landing)
    start(spark, landing, ckpt, out, files_per_batch=1).awaitTermination()
    spark.createDataFrame(second, LEDGER_SCHEMA).write.mode("append").parquet(landing)
    start(spark, landing, ckpt, out, files_per_batch=1).awaitTermination()
    # A third start with nothing new must leave the result unchanged.
    start(spark, landing, ckpt, out, files_per_batch=1).awaitTermination()
    return spark.read.parquet(out), spark.createDataFrame(first + second, LEDGER_SCHEMA)


def test_daily_monitor_equals_batch(spark):
    got, whole = _run_twice(spark, monitor.start_daily_monitor)
    want = monitor.daily_totals(whole)
    rows = sorted(tuple(r) for r in got.select("entry_date", "invoices", "spend").collect())
    assert rows == sorted(tuple(r) for r in want.collect())
    assert dict((r[0], r[1]) for r in rows) == {dt.date(2021, 3, 1): 4, dt.date(2021, 3, 2): 3}


def test_threshold_alerts_once_each(spark):
    got, whole = _run_twice(spark, monitor.start_threshold_alerts)
    ids = sorted(r.entry_id for r in got.collect())
    assert ids == [1, 4, 6]
    assert sorted(r.entry_id for r in monitor.threshold_alerts(whole).collect()) == ids
