"""Growth and distribution tests per group, and split reading of delimited files."""

import os
from collections import defaultdict

import numpy as np
import pytest
from ledgerlens.plans.growth import cohort_growth_tests, period_growth


def _distance(a, b):
    """The largest gap between two empirical distribution functions."""
    return max(abs(np.mean([x <= v for x in a]) - np.mean([x <= v for x in b])) for v in {*a, *b})


def test_growth_of_each_member(spark, odd):
    rows = {r.entry_id: r for r in spark.read.parquet(os.path.join(odd, "ledger_entries.parquet")).collect()}.values()
    years = range(min(r.entry_date.year for r in rows), max(r.entry_date.year for r in rows) + 1)
    others = sum(not 2019 <= year <= 2021 for year in years)
    spend = defaultdict(lambda: defaultdict(float))
    for r in rows:
        if r.amount is not None:
            for name, member in (("vendor", r.vendor_id), ("category", r.category_id), ("employee", r.employee_id)):
                spend[name, member][r.bus_id, r.entry_date.year] += float(r.amount)
    got = cohort_growth_tests(spark, odd).collect()
    assert sorted((r.dimension, r.member_id) for r in got) == sorted(spend)
    for r in got:
        units = spend[r.dimension, r.member_id]
        a = [round(v, 2) for (_, year), v in units.items() if 2019 <= year <= 2021]
        b = [round(v, 2) for (_, year), v in units.items() if not 2019 <= year <= 2021]
        assert (r.n, r.m) == (len(a), len(b))
        assert r.suspect_yearly == pytest.approx(sum(a) / 3) and r.baseline_yearly == pytest.approx(sum(b) / others)
        assert r.growth == (pytest.approx(sum(a) / 3 / (sum(b) / others)) if sum(b) > 0 else None)
        assert r.d == (pytest.approx(_distance(a, b)) if a and b else None)
        if a and b:
            assert r.exceeds == (r.d > 1.36 * (1 / r.n + 1 / r.m) ** 0.5)


def test_yearly_growth_of_the_ledger(spark, sf001):
    rows = {r.entry_id: r for r in spark.read.parquet(os.path.join(sf001, "ledger_entries.parquet")).collect()}.values()
    invoices, spend = defaultdict(int), defaultdict(int)
    for r in rows:
        invoices[r.entry_date.year] += 1
        spend[r.entry_date.year] += r.amount or 0
    for r in period_growth(spark, sf001).collect():
        assert (r.invoices, r.spend) == (invoices[r.year], spend[r.year])
        if r.year - 1 in invoices:
            assert r.invoices_change == invoices[r.year] - invoices[r.year - 1]
            assert r.spend_change == spend[r.year] - spend[r.year - 1]
            assert r.spend_pct == pytest.approx(float(r.spend_change) / float(spend[r.year - 1]))
        assert r.spend_per_bus == pytest.approx(float(r.spend) / r.active_buses)
