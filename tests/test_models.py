"""Expected-spend models against hand-worked and brute-force results."""

import math

import numpy as np
import pytest
from ledgerlens.operators import trees


def test_joined_bins_give_the_sums_and_leaves_of_each_feature():
    rng, widths, nodes = np.random.default_rng(3), [13, 64, 6, 50, 2000, 15], 3
    joined = trees.Joined.of(widths)
    assert len(joined.places) < len(widths) and sorted(sum(joined.places, [])) == list(range(len(widths)))
    bins = np.stack([rng.integers(0, width, 500) for width in widths])
    node, values = rng.integers(0, nodes, 500), rng.integers(-99, 99, 500)
    sums = np.zeros((2, len(joined.places), nodes, joined.size), np.int64)
    for group, numbers in enumerate(joined.bins(bins)):
        np.add.at(sums[0, group], (node, numbers), 1)
        np.add.at(sums[1, group], (node, numbers), values)
    for feature, numbers in enumerate(bins):
        want = np.zeros((2, nodes, 2000), np.int64)
        np.add.at(want[0], (node, numbers), 1)
        np.add.at(want[1], (node, numbers), values)
        assert (joined.sums(sums, feature, 2000) == want).all()
    tree = trees.Tree({f: rng.integers(0, 1 << 16, 2000).astype(np.uint16) for f in (0, 3, 4, 5)}, {})
    assert (joined.tree(tree).reached(joined.bins(bins)) == tree.reached(bins)).all()


def test_like_for_like_costs_equal_solving_for_all_effects(spark, odd):
    import os

    import pandas as pd

    from ledgerlens.plans.models import bus_like_for_like_cost
    rows = spark.read.parquet(os.path.join(odd, "ledger_entries.parquet")).dropDuplicates(["entry_id"]).dropna(
        subset=["amount"]).toPandas()
    y = rows["amount"].astype(float).to_numpy()
    rows["month"] = pd.to_datetime(rows["entry_date"]).dt.strftime("%Y-%m")
    x = pd.get_dummies(rows[["bus_id", "category_id", "vendor_id", "employee_id", "month"]].astype(str), dtype=float)
    design = np.column_stack([np.ones(len(y)), x])
    penalty = np.eye(design.shape[1])
    penalty[0, 0] = 0
    effects = dict(zip(x.columns, np.linalg.solve(design.T @ design + penalty, design.T @ y)[1:], strict=True))
    got = bus_like_for_like_cost(spark, odd).collect()
    assert sorted(r.bus_id for r in got) == sorted(rows["bus_id"].unique())
    for r in got:
        assert r.like_for_like == pytest.approx(y.mean() + effects[f"bus_id_{r.bus_id}"], rel=1e-8)
        assert r.mean_amount == pytest.approx(y[rows["bus_id"] == r.bus_id].mean())
    assert np.mean([r.like_for_like for r in got]) == pytest.approx(y.mean())
