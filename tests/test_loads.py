"""Loading and table-change jobs, checked by brute force and round trips."""

import datetime as dt
import os
import random
import re
import tempfile
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from ledgerlens.sources import  totals
from ledgerlens.sources.tables import LEDGER_SCHEMA


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="ledgerlens-test-"), name)


# --- near-duplicate names ------------------------------------------------------

def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _all_pairs(rows, k):
    out = set()
    for (i, a), (j, b) in combinations(sorted(rows), 2):
        if a is None or b is None:
            continue
        d = _levenshtein(a.strip().lower(), b.strip().lower())
        if d <= k:
            out.add((i, j, a, b, d))
    return out


# --- vendor totals kept current --------------------------------------------------

def test_vendor_totals_survive_repeats_voids_and_stops(spark):
    day, store = dt.date(2020, 5, 9), _fresh("totals")
    entries = lambda *rows: spark.createDataFrame(
        [(i, v, day, a and Decimal(a)) for i, v, a in rows],
        "entry_id long, vendor_id long, entry_date date, amount decimal(13,2)")
    voids = lambda *ids: spark.createDataFrame([(i,) for i in ids], "entry_id long")
    now = lambda: {r.vendor_id: (r.invoices, r.spend) for r in totals.vendor_totals(spark, store).collect()}
    assert now() == {}
    first = entries((1, 1, "5"), (1, 1, "5"), (2, 1, "7"), (3, 2, None), (4, 3, "1"))
    totals.apply_delivery(spark, store, first, voids(2, 2, 9))
    assert now() == {1: (1, 5), 2: (1, None), 3: (1, 1)}
    totals.apply_delivery(spark, store, first, voids(2, 9))
    assert now() == {1: (1, 5), 2: (1, None), 3: (1, 1)}
    spark.range(3).write.parquet(f"{store}/delivery-stopped/entries")  # left behind by a run that stopped
    totals.apply_delivery(spark, store, entries((9, 1, "8"), (5, 1, "2.50")), voids(4))
    assert now() == {1: (2, Decimal("7.50")), 2: (1, None)}
    totals.apply_delivery(spark, store, entries((4, 3, "1")), voids(3))
    assert now() == {1: (2, Decimal("7.50"))}


# --- amounts delivered as text ---------------------------------------------------

_NUM = re.compile(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _parse(text):
    """Plain-Python statement of the amount rules (value, unreadable)."""
    if text is None:
        return None, False
    t = text.strip(" \t\n\x0b\f\r")
    if t == "" or t.lower() == "n/a":
        return None, False
    if t.startswith("$"):
        t = t[1:]
    t = t.replace(",", "")
    neg = t.startswith("(") and t.endswith(")") and len(t) >= 2
    if neg:
        t = t[1:-1]
    if not _NUM.match(t):
        return None, True
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, True
    if len(v.as_tuple().digits) > 15:
        return None, True
    return (-v if neg else v), False


_ODD_AMOUNTS = ["1.005", "-0.005", "2.675", "(1,234.565)", "$1,234.56", "1.23456e+03",
                "1E2", ".5", "5.", "  n/A ", "\t42\n", "1,2,3", "--5", "$-5", "(-5)",
                "()", "1e", "abc", "$", "(12", "12)", "9" * 16, "1,234", "-1,234.50",
                "1.2345678901234e+05", "0.004999", None, "", "N/A"]


# --- typed CSV and text dates -------------------------------------------------------


# --- ledger load with quarantine ----------------------------------------------------

def _ledger_rows(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


# --- table changes ---------------------------------------------------------------
