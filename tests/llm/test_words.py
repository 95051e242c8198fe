"""Test the shared primitives: word tokenization, hashing, text slicing and the join prefilter."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.builders import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents
from tillroll.llm import prefilter, tasks
from tillroll.llm.phrases import plain_words
from tillroll.llm.words import hash_spans


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("aAbé漢😀 \n.\x00", max_size=40), max_size=6), st.integers(1, 4)
)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, shingle_size):
    words = plain_words(pa.array(texts, pa.string()))
    expected = [brute_force.split_normalized_words(text) for text in texts]
    assert words.strings().to_pylist() == [
        word for doc_words in expected for word in doc_words
    ]

    start_indices, hashes = words.shingles(shingle_size)
    shingles = [
        window
        for doc_words in expected
        for window in brute_force.windows(doc_words, shingle_size)
    ]
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )
    assert (
        words.phrases(start_indices, np.full(len(start_indices), shingle_size)).tolist()
        == hashes.tolist()
    )


def test_hash_depends_on_every_byte_and_block_order():
    spans = [bytes(n) + b"x" + bytes(99 - n) for n in range(100)] + [
        bytes(n) for n in range(101)
    ]
    offsets = np.cumsum([0, *map(len, spans)])
    assert len(set(hash_spans(b"".join(spans), offsets[:-1], offsets[1:]))) == len(
        spans
    )


def test_slices_cover_all_texts_and_have_bounded_size():
    texts = pa.array(["x" * 1000] * 3000 + ["y" * 3_000_000, ""])
    chunks = [texts[text_slice] for text_slice in tasks.text_slices(texts)]
    assert pa.concat_arrays(chunks) == texts
    assert max(chunk[1:].nbytes for chunk in chunks) <= tasks.SLICE_BYTES


def test_udf_runs_once_when_column_is_filtered_and_selected(spark):
    counts_df = tasks.add_text_columns(
        documents(spark, [(1, "a")]), lambda texts: {"count": [1]}, "count int"
    )
    assert (
        get_physical_plan(
            counts_df.filter("count > 0").select("doc_id", "count")
        ).count("ArrowEvalPython")
        == 1
    )


def test_udf_receives_invalid_utf8_as_replacement_character(spark):
    # The text is deliberately invalid UTF-8.
    invalid_df = spark.range(1, numPartitions=1).select(
        lit(b"a\xff").cast("string").alias("text")
    )
    assert (
        tasks.add_text_columns(invalid_df, lambda texts: {"seen": texts}, "seen string")
        .first()
        .seen
        == "a\ufffd"
    )


def test_saturated_prefilter_does_not_change_join_result(spark, monkeypatch):
    monkeypatch.setattr(prefilter, "MOST_CELLS", 1)
    rows = EDGE_CASE_ROWS + [(doc_id, "plain") for doc_id in range(100)]
    docs_df = documents(spark, rows)
    flagged_df = docs_df.filter("doc_id IS NULL OR doc_id % 3 = 0")
    findings_df = flagged_df.select(
        prefilter.row_key().alias("row_key"), lit(1).alias("count")
    ).distinct()
    expected = [
        (doc_id, 1 if doc_id is None or doc_id % 3 == 0 else None) for doc_id, _ in rows
    ]
    assert to_multiset(
        prefilter.join_findings(docs_df, findings_df)
        .select("doc_id", "count")
        .collect()
    ) == to_multiset(expected)
