"""Tests for benchmark decontamination, verified against a brute-force n-gram search."""

import pytest

from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_text,
    read_stored_rows,
)
from tillroll.llm import decontamination, queries
from tillroll.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    measure_contamination,
)

PASSAGE = random_text(1, 25).split()
ITEMS = [
    (10, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE)),
    (9, " ".join(PASSAGE[5:17])),
    (2, "Two Words"),
    (3, "漢字"),
    (4, "la di " * 8),
    (5, " ".join(LONG_TEXT.split()[-10:])),
    (None, random_text(9010, 12)),
    (6, random_text(9011, 7)),
    (7, None),
    (8, "?!"),
]
DOCS = EDGE_CASE_ROWS + [
    (1, ", ".join(PASSAGE).upper()),
    (2, " ".join(PASSAGE[:9])),
    (3, " ".join([*PASSAGE[:10], "gap", *PASSAGE[14:], *PASSAGE[:10]])),
    (4, "two-words two words, two"),
    (5, "di la " * 5),
    (6, "di la di la di la di la di"),
    (7, " ".join(PASSAGE[5:10] + PASSAGE[:5])),
]


def benchmark(spark, items):
    return make_df(spark, items, "item_id bigint, text string")


def test_contamination_matches_brute_force_on_edge_cases(large_scale):
    actual = measure_contamination(
        documents(large_scale, DOCS), benchmark(large_scale, ITEMS)
    ).collect()
    assert to_multiset(actual) == to_multiset(
        (*row, row[2] > 0) for row in brute_force.compute_contamination(DOCS, ITEMS)
    )
    assert {row.doc_id for row in actual if row.contaminated} == {
        1,
        3,
        4,
        5,
        9005,
        9006,
        9009,
        None,
    }


def test_drops_only_contaminated_rows_even_with_duplicate_ids(spark):
    docs = documents(spark, DOCS)
    clean_df = drop_contaminated(docs, benchmark(spark, ITEMS))
    expected = [
        row
        for row, (_, _, n_matched, _) in zip(
            DOCS, brute_force.compute_contamination(DOCS, ITEMS)
        )
        if not n_matched
    ]
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("doc_id", "text").collect()) == to_multiset(
        expected
    )


def test_lower_containment_threshold_tolerates_one_replaced_word(spark):
    edited_text = " ".join(PASSAGE).replace(PASSAGE[4], "other")
    edited_docs = [(1, edited_text), (2, edited_text.replace(PASSAGE[12], "other"))]
    rule = OverlapRule(window_words=25, shingle_words=2, min_containment_pct=90)
    overlaps_df = find_overlaps(
        documents(spark, edited_docs), benchmark(spark, ITEMS[:1]), rule
    )
    assert overlaps_df.select(
        "row_key.doc_id", "start", "end", "containment"
    ).collect() == [(1, 0, 25, 22 / 24)]


def test_common_phrase_is_filtered_before_join(spark, monkeypatch):
    join_input_counts = []
    original_lookup = decontamination.lookup

    def counting_lookup(df, *args, **kwargs):
        join_input_counts.append(df.count())
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(decontamination, "lookup", counting_lookup)
    docs = [
        (doc_id, " ".join(PASSAGE[:9] if doc_id else PASSAGE[:10]))
        for doc_id in range(200)
    ]
    assert (
        find_overlaps(
            documents(spark, docs), benchmark(spark, [(1, docs[0][1])])
        ).count()
        == 1
    )
    assert join_input_counts == [1]


@pytest.mark.parametrize(
    ("docs", "items", "expected"),
    [([], ITEMS, []), ([(1, "a b")], [], [(1, 2, 0, [], False)])],
)
def test_handles_empty_documents_or_benchmark(spark, docs, items, expected):
    assert (
        measure_contamination(documents(spark, docs), benchmark(spark, items)).collect()
        == expected
    )


def test_query_matches_brute_force(spark, data_root):
    sf_dir = data_root / "sf0.01"
    docs = read_stored_rows(sf_dir, "documents", "doc_id", "text")
    items = read_stored_rows(sf_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            brute_force.sha256(",".join(sorted(map(str, ids)))),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, ids in brute_force.compute_contamination(
            docs, items
        )
    ]
    assert to_multiset(
        queries.benchmark_contamination(spark, str(sf_dir)).collect()
    ) == to_multiset(expected)
