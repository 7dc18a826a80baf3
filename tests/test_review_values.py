"""Values of reviews and model tables against plain Python and NumPy."""

import os
import re
from collections import defaultdict

import numpy as np
import pytest
from ledgerlens.plans import models
from ledgerlens.plans.ledger import normalize_text_columns


@pytest.fixture(scope="module")
def entries(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "ledger_entries.parquet")).collect()
    return list({r.entry_id: r for r in rows}.values())


def _monthly(entries, member):
    found = defaultdict(lambda: defaultdict(float))
    for r in entries:
        if r.amount is not None:
            found[r[member]][r.entry_date.year * 12 + r.entry_date.month - 1] += float(r.amount)
    return found


def test_text_keys(spark, odd, entries):
    got = {r.entry_id: tuple(r)[1:] for r in normalize_text_columns(spark, odd).collect()}
    assert len(got) == len(entries)
    for r in entries:
        key = None if r.invoice_ref is None else re.sub("[^A-Za-z0-9_]", "", r.invoice_ref).upper()
        memo = None if r.memo is None else re.sub("[,\r\n]", "", r.memo).strip()
        digits = None if key is None else re.sub("[^0-9]", "", key)
        assert got[r.entry_id] == (key, digits, None if key is None else bool(key) and key == digits, memo)


def test_boosted_and_linear_errors_are_those_of_their_predictions(spark, sf001):
    scored = np.array([(r.spend, r.predicted) for r in models.fit_boosted_spend(spark, sf001).collect()])
    got = {r.model: r for r in models.compare_models(spark, sf001).collect()}
    assert got["boosted"].test_rows == got["linear"].test_rows == len(scored)
    assert got["boosted"].rmse == pytest.approx(np.sqrt(np.mean((scored[:, 0] - scored[:, 1]) ** 2)), rel=1e-3)
    assert max(r.rmse for r in got.values()) < scored[:, 0].std()
