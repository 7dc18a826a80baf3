"""Unusual but possible inputs: open table rows, empty tables, one-sided samples, odd text."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerlens.functions.ordering import materialize
from ledgerlens.plans import growth
from ledgerlens.session import remove_intermediates, shared_dir
from ledgerlens.sources.html import page_values
from ledgerlens.sources.tables import LEDGER_SCHEMA


def _entry(i, day, amount):
    return (i, day, 1, 1, 1, 1, None, amount and Decimal(amount), None, None, dt.datetime(2020, 1, 1))


@pytest.fixture
def small_root(spark, sf001, tmp_path):
    """A folder with the given tables, but a ledger written by the test."""
    def make(entries):
        for name in os.listdir(sf001):
            if name != "ledger_entries.parquet":
                os.symlink(os.path.join(sf001, name), tmp_path / name)
        spark.createDataFrame(entries, LEDGER_SCHEMA).write.parquet(str(tmp_path / "ledger_entries.parquet"))
        return str(tmp_path)
    return make


def test_table_rows_may_lack_end_tags():
    cells = "".join(f"<tr><td>1<td>2<td>3<td>{v}<td>5<td>6" for v in (10, 20, 30))
    assert len(page_values(f'<table class="wikitable sortable">{cells}</table>')) == 3


def test_one_pair_for_each_year_also_without_amounts(spark, small_root):
    rows = [_entry(i, dt.date(2011 + i, 3, 1), None if i == 2 else str(100 * i + 1)) for i in range(6)]
    pairs = growth.qq_pairs(spark, small_root(rows)).orderBy("i").collect()
    assert [p.i for p in pairs] == list(range(6))
    assert pairs[0].y == 0 and pairs[5].y == 1 and pairs[1].y == pytest.approx(0.16)


def test_growth_writes_correlations(spark, sf001, tmp_path):
    growth.write_growth_tables(spark, sf001, str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out" / "correlations"))
    assert sorted(written.collect()) == sorted(growth.correlation_matrix(spark, sf001).collect())


def test_intermediate_folders_are_removed(spark):
    before = set(os.listdir(shared_dir(spark).removeprefix("file:")))
    kept = materialize(spark.range(5), "test_rows")
    made = set(os.listdir(shared_dir(spark).removeprefix("file:"))) - before
    assert kept.count() == 5 and any(m.startswith("test_rows-") for m in made)
    remove_intermediates()
    assert not any(m.startswith("test_rows-") for m in os.listdir(shared_dir(spark).removeprefix("file:")))
