"""Sorting, previews, unions, series alignment and display columns."""

import math
import os
import tempfile
from decimal import Decimal

from ledgerlens.operators import ledger as ops


def _df(spark):
    return spark.createDataFrame(
        [(1, "b", Decimal("10.00")), (2, None, Decimal("-3.50")), (3, "a", None), (4, "b", Decimal("1234.56"))],
        "id bigint, tag string, amount decimal(13,2)")


def test_sort_rows_places_nulls(spark):
    rows = ops.sort_rows(_df(spark), [("tag", "asc"), ("id", "desc")]).collect()
    assert [r.id for r in rows] == [2, 3, 4, 1]
    rows = ops.sort_rows(_df(spark), [("amount", "desc")]).collect()
    assert [r.id for r in rows] == [4, 1, 2, 3]


def test_preview_is_top_k_in_order(spark):
    rows = ops.preview(_df(spark), 2, [("tag", "desc"), ("id", "asc")]).collect()
    assert [r.id for r in rows] == [1, 4]


def test_combine_batches_is_a_bag_union(spark):
    a = _df(spark)
    b = spark.createDataFrame([(1, "b")], "id bigint, tag string")
    out = ops.combine_batches([a, b, a])
    assert out.count() == 9
    assert out.where("id = 1 and amount is null").count() == 1


def test_align_series_joins_on_period(spark):
    x = spark.createDataFrame([(2019, 5), (2020, 6), (2021, 7)], "year int, n int")
    y = spark.createDataFrame([(2020, 1.5), (2021, 2.5), (2022, 3.5)], "year int, n double")
    rows = sorted(ops.align_series({"inv": x, "fleet": y}, "year").collect())
    assert [tuple(r) for r in rows] == [(2020, 6, 1.5), (2021, 7, 2.5)]


def test_math_and_currency_columns(spark):
    out = {r.id: r for r in ops.currency_columns(ops.math_columns(_df(spark), "amount"), ["amount"]).collect()}
    assert out[2].amount_sqrt is None and out[2].amount_ln is None
    assert out[2].amount_abs == Decimal("3.50")
    assert math.isclose(out[4].amount_log10, math.log10(1234.56))
    assert out[4].amount_text == "$1,234.56" and out[2].amount_text == "-$3.50"
    assert out[3].amount_text is None
