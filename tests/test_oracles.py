"""Each query that has reference SQL beside it must equal that SQL's result."""

import importlib
import pkgutil

import pytest

import ledgerlens.plans
from oracle import assert_same, duckdb_frame


def _pairs():
    for info in pkgutil.iter_modules(ledgerlens.plans.__path__):
        mod = importlib.import_module(f"ledgerlens.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if fn is not None:
                    yield pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}")


@pytest.mark.parametrize("query,sql", list(_pairs()))
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, dataset):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    assert_same(query(spark, root), duckdb_frame(root, sql))
