"""Test each query that has reference SQL against it, on typical, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from operator import itemgetter

import pytest

from tests.helpers import assert_same_rows, run_sql

PLAN_MODULES = [
    "lines",
    "points",
    "clusters",
    "outliers",
    "distances",
    "fitting",
    "streams",
]


def get_queries_with_sql() -> list:
    params = []
    for module_name in PLAN_MODULES:
        query_module = import_module(f"strayfinder.plans.{module_name}")
        for name, sql in vars(
            import_module(f"strayfinder.plans.{module_name}_sql")
        ).items():
            if (
                name.isupper()
                and not name.startswith("_")
                and hasattr(query_module, name.lower())
            ):
                params.append(
                    pytest.param(
                        getattr(query_module, name.lower()), sql, id=name.lower()
                    )
                )
    return params


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected queries, run concurrently as one leaves most cores idle."""

    def run_query(query, data_dir):
        return query(spark.newSession(), data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (query, tables): pool.submit(run_query, query, request.getfixturevalue(tables))
        for query, tables in map(itemgetter("query", "tables"), cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), get_queries_with_sql())
@pytest.mark.parametrize("tables", ["typical", "odd", "empty"])
def test_query_matches_reference_sql(results, request, tables, query, sql):
    expected = run_sql(sql, request.getfixturevalue(tables))
    assert expected.num_rows or tables == "empty"
    assert_same_rows(results[query, tables].result(), expected)
