"""Queries without a SQL statement, checked by brute force and by their laws."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from ledgerlens.functions.ordering import bucket_count, cumulative_weights
from ledgerlens.plans import growth, models
from oracle import duckdb_frame

DISTINCT_LEDGER = "SELECT DISTINCT ON (entry_id) * FROM ledger_entries"


def test_ks_statistic_and_p_value(spark, sf001):
    got = growth.ks_two_sample(spark, sf001).first()
    units = duckdb_frame(sf001, f"""
        SELECT year(entry_date) BETWEEN 2019 AND 2021 AS suspect, bus_id, year(entry_date) AS y,
               sum(amount)::DOUBLE AS spend
        FROM ({DISTINCT_LEDGER}) GROUP BY ALL""").dropna(subset=["spend"])
    a = np.sort(units[units.suspect]["spend"].to_numpy())
    b = np.sort(units[~units.suspect]["spend"].to_numpy())
    grid = np.union1d(a, b)
    d = np.max(np.abs(np.searchsorted(a, grid, side="right") / len(a)
                      - np.searchsorted(b, grid, side="right") / len(b)))
    assert (got.n, got.m) == (len(a), len(b))
    assert got.d == pytest.approx(d, abs=1e-12)
    z = d * math.sqrt(len(a) * len(b) / (len(a) + len(b)))
    p = 1.0 if z < 0.2 else min(1.0, max(0.0, 2 * sum(
        (-1) ** (j - 1) * math.exp(-2 * j * j * z * z) for j in range(1, 101))))
    assert got.p_value == pytest.approx(p, abs=1e-12)


def test_holdout_split_size_and_repeat(spark, sf001):
    a = models.holdout_split(spark, sf001)
    n = a.count()
    test = a.where("split = 'test'").count()
    assert test == min(30000, n // 5)
    b = models.holdout_split(spark, sf001)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.select(*models.KEYS).distinct().count() == n


def test_running_sums_do_not_depend_on_the_buckets(spark):
    rows = spark.createDataFrame([(g, v, v % 5 + 1) for g in (1, 2) for v in range(0, 900 * g, 3)], "g int, v int, w int")
    whole = cumulative_weights(rows, ["g"], "v", ["w"])
    assert sorted(cumulative_weights(rows, ["g"], "v", ["w"], bucket_rows=40).collect()) == sorted(whole.collect())


def test_buckets_grow_with_the_rows():
    assert [bucket_count(n) for n in (0, 10 ** 6, 10 ** 8, 10 ** 9)] == [1, 1, 100, 1000]
