"""Test corpus queries against their SQL equivalents, where available."""

import pytest

from tests.compare import assert_matches_sql
from tillroll.llm import queries, queries_sql


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_contamination, queries.line_quality, queries.url_verdicts],
)
def test_corpus_query_matches_sql(spark, data_root, query):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        query(spark, data_dir), getattr(queries_sql, query.__name__.upper()), data_dir
    )
