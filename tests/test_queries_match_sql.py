"""Check that every deterministic named query matches its reference SQL on typical, edge-case and empty tables."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.compare import assert_matches_sql
from tillroll import queries
from tillroll.queries import audits, cleaning, dashboard, estimates

# Other modules test these using brute force, error bounds, a round trip or held-out accuracy.
QUERIES_WITHOUT_SQL = {
    cleaning.pseudonymize_customers,
    audits.approx_numeric_summary,
    audits.audit_sample,
    audits.match_orphan_products,
    dashboard.unlisted_cities,
    dashboard.approx_customer_counts,
    estimates.predict_missing_category,
    estimates.estimate_missing_price,
    estimates.forecast_category_revenue,
    estimates.segment_customers,
}

# Every other query has reference SQL in the sibling `<module>_sql` module, under the uppercased query name.
SQL_BY_QUERY = {
    query: getattr(import_module(f"{query.__module__}_sql"), name.upper())
    for name, query in queries.get_queries().items()
    if query not in QUERIES_WITHOUT_SQL
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, large_scale, data_root, awkward_dir, empty_dir
) -> Iterator[dict[tuple, Future]]:
    """Submit the selected comparisons to a thread pool up front, since planning dominates small queries' runtime."""
    scenarios = {
        "ordinary": (spark, str(data_root / "sf0.01")),
        "awkward": (large_scale, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def compare_with_sql(tables: str, query: Callable) -> None:
        session, data_dir = scenarios[tables]
        assert_matches_sql(query(session, data_dir), SQL_BY_QUERY[query], data_dir)

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["tables"], case["query"]): pool.submit(compare_with_sql, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_its_sql(comparisons, tables, query):
    comparisons[tables, query].result()


def test_all_queries_are_covered():
    assert (
        set(queries.get_queries().values()) == set(SQL_BY_QUERY) | QUERIES_WITHOUT_SQL
    )
