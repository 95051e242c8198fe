"""Test within-document repetition metrics and per-host boilerplate line removal."""

import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_text,
    read_stored_rows,
)
from tillroll.llm import queries, queries_sql
from tillroll.llm.line_rules import (
    METRIC_COLUMNS,
    LineRules,
    clean_documents,
    evaluate_documents,
)

COLUMNS = "doc_id bigint, text string, source string"


def test_metrics_match_brute_force_on_edge_cases(large_scale):
    repeated_phrase = "a b c d e " * 2
    texts = [
        "a\n\na\n \n \na \nA\na\r\n<#>|",
        "la " * 12,
        repeated_phrase + random_text(1, 40),
        repeated_phrase + random_text(2, 39),
    ]
    rows = [(*row, None) for row in [*enumerate(texts), *EDGE_CASE_ROWS]]
    results = (
        evaluate_documents(documents(large_scale, rows, COLUMNS))
        .select("doc_id", *METRIC_COLUMNS, "kept")
        .collect()
    )
    assert to_multiset(row[:-1] for row in results) == to_multiset(
        (doc_id, *brute_force.compute_text_metrics(text)) for doc_id, text, _ in rows
    )
    assert {row.doc_id for row in results if row.kept} == {2, 9006, 9008, 9009, None}


def test_line_is_removed_only_from_hosts_that_repeat_it(spark):
    def make_page(doc_id: int, num_words: int = 20) -> str:
        return f"{random_text(doc_id, num_words)}\n\n{' ' * doc_id}Page {doc_id} of THE site\nend {'x' * doc_id}"

    boilerplate_rows = [(doc_id, make_page(doc_id), None) for doc_id in (1, 2, 3)]
    short_row = (4, make_page(4, num_words=7), None)
    other_host_rows = [(1, make_page(1), "other"), (5, make_page(5), "other")]
    duplicate_rows = [(doc_id, random_text(0, 20), "other") for doc_id in range(10, 20)]
    docs_df = documents(
        spark,
        [
            *boilerplate_rows,
            short_row,
            *other_host_rows,
            *duplicate_rows,
            (30, None, "other"),
        ],
        COLUMNS,
    )
    cleaned = (
        clean_documents(docs_df, rules=LineRules(max_documents=2))
        .select("doc_id", "text", "source")
        .collect()
    )
    stripped_rows = [
        (doc_id, f"{random_text(doc_id, 20)}\n\nend {'x' * doc_id}", None)
        for doc_id in (1, 2, 3)
    ]
    assert to_multiset(cleaned) == to_multiset(
        stripped_rows + other_host_rows + duplicate_rows
    )


def test_line_frequency_threshold_is_independent_of_host_size(spark, tmp_path):
    footers = ["in fifty"] * 50 + ["in six"] * 6 + ["in five"] * 5
    pages = [
        (host, n)
        for host, size in (("small", 100), ("large", 100_000))
        for n in range(size)
    ]
    columns = {
        "doc_id": range(len(pages)),
        "text": [
            "\n".join([random_text(n, 10), *footers[n : n + 1]]) for _, n in pages
        ],
        "source": [host for host, _ in pages],
    }
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    stripped_df = queries.line_quality(spark, str(tmp_path)).filter(
        "n_removed_lines > 0"
    )
    actual = [
        (*pages[row.doc_id], row.n_removed_words) for row in stripped_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (host, n, 2) for host in ("small", "large") for n in range(56)
    )
    assert_matches_sql(
        stripped_df,
        f"FROM ({queries_sql.LINE_QUALITY}) WHERE n_removed_lines > 0",
        str(tmp_path),
    )


def test_max_host_share_allows_more_repeats_on_large_hosts(spark):
    rows = [
        (n, f"{random_text(n, 20)}\n{'rare' if n < 10 else 'common'} line", "host")
        for n in range(100)
    ]
    result_df = evaluate_documents(
        documents(spark, rows, COLUMNS), rules=LineRules(max_host_share=0.1)
    )
    assert to_multiset(
        result_df.select("doc_id", "removed_lines").collect()
    ) == to_multiset((n, [1] * (n >= 10)) for n in range(100))


def test_cleaning_empty_table_returns_no_rows(spark):
    assert clean_documents(documents(spark, [], COLUMNS)).collect() == []


def test_query_matches_brute_force_and_keeps_high_quality_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    results_by_id = {
        row.doc_id: row for row in queries.line_quality(spark, str(data_dir)).collect()
    }
    for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text"):
        num_words, *_, num_repeated = metrics = brute_force.compute_text_metrics(text)
        assert results_by_id[doc_id][1:7] == (
            *metrics,
            num_words < 10 or 100 * num_repeated > 20 * num_words,
        )
    high_quality_rows = [
        results_by_id[doc_id]
        for doc_id, quality in read_stored_rows(data_dir, "labels", "doc_id", "quality")
        if quality
    ]
    assert sum(
        not (row.kept or row.base_failed) for row in high_quality_rows
    ) <= 0.01 * len(high_quality_rows)
