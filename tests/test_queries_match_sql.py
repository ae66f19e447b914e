"""Test that every query with a reference SQL statement matches DuckDB's result for that statement."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_sql
from wardlight import queries


def _queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = vars(importlib.import_module(module_info.name))
        for name, query in members.items():
            if callable(query) and f"{name.upper()}_SQL" in members:
                yield pytest.param(query, members[f"{name.upper()}_SQL"], id=name)


@pytest.fixture(scope="module")
def setups(spark, splitting_spark, tiny_dir, awkward_dir):
    return {
        "sample_tables": (spark, tiny_dir),
        "awkward_tables_split_plans": (splitting_spark, awkward_dir),
    }


@pytest.fixture(scope="module")
def results(request, setups):
    """Submit all selected queries up front; on small data, planning dominates the runtime and parallelizes well."""

    def run_query(query, setup):
        return query(*setups[setup]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["query"], case["setup"]): pool.submit(
            run_query, case["query"], case["setup"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", ["sample_tables", "awkward_tables_split_plans"])
@pytest.mark.parametrize(("query", "statement"), list(_queries_with_sql()))
def test_query_matches_reference_sql(query, statement, setup, setups, results):
    _, data_dir = setups[setup]
    assert_same_rows(results[query, setup].result(), run_sql(data_dir, statement))
