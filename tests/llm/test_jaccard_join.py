"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_text,
    read_stored_rows,
)
from tillroll.llm import jaccard_join, queries, segment_census
from tillroll.llm.arrays import sizes_to_offsets
from tillroll.llm.fragments import ShingleSets, Similarity
from tillroll.llm.jaccard_join import JaccardJoin, drop_near_duplicates


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"w{rng.random()}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_near_duplicate_rows() -> list[tuple]:
    """Build near-duplicates above and below any threshold, overlapping windows, and texts with a shared passage."""
    rng = random.Random(0)
    sizes = 2, 9, 26, 85, 190
    texts = [
        apply_random_edits(random_text(size, size), n % 7 * (1 + size // 60), rng)
        for size in sizes
        for n in range(30)
    ]
    chain_words = random_text(3, 200).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 5)]
    texts += [f"{random_text(4, 50)} {random_text(100 + n, n)}" for n in range(25)]
    texts += [LONG_TEXT[3000:].upper(), random_text(9011, 32), random_text(9010, 30)]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(("size", "min_pct"), [(3, 90), (1, 45)])
def test_links_and_components_match_brute_force(spark, monkeypatch, size, min_pct):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 8)
    monkeypatch.setattr(segment_census, "SEGMENTS_PER_FLUSH", 100)
    rows = make_near_duplicate_rows()
    join = JaccardJoin(documents(spark, rows), Similarity(size, min_pct))
    similar_pairs = brute_force.find_similar_pairs(
        {brute_force.shingle_set(text, size) for _, text in rows}, min_pct
    )
    expected = [
        (len(left & right), len(left & right) / len(left | right))
        for left, right in similar_pairs
    ]
    assert to_multiset(
        join.links().select("overlap", "similarity").collect()
    ) == to_multiset(expected)
    actual = join.components().select("doc_id", "n_shingles", "component_id").collect()
    assert to_multiset(actual) == to_multiset(
        brute_force.components(rows, size, min_pct)
    )


def test_link_counts_include_exact_duplicates_and_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    shingle_sets = [brute_force.shingle_set(text, 5) for _, text in rows]
    set_counts = Counter(filter(None, shingle_sets))
    link_counts = Counter(
        {shingles: count - 1 for shingles, count in set_counts.items()}
    )
    for left, right in brute_force.find_similar_pairs(set(shingle_sets), 80):
        link_counts.update({left: set_counts[right], right: set_counts[left]})
    actual = (
        JaccardJoin(documents(spark, rows))
        .link_counts()
        .select("doc_id", "n_links")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, link_counts[shingles])
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    )


def test_query_counts_each_link_once_across_tiles_and_clusters(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 8)
    rows = make_near_duplicate_rows()
    documents(spark, rows).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    shingle_sets = [brute_force.shingle_set(text, 3) for _, text in rows]
    set_counts = Counter(filter(None, shingle_sets))
    link_counts = Counter(
        {shingles: count - 1 for shingles, count in set_counts.items()}
    )
    for left, right in brute_force.find_similar_pairs(set(shingle_sets), 90):
        link_counts.update({left: set_counts[right], right: set_counts[left]})
    actual = (
        queries.near_duplicate_components(spark, str(tmp_path))
        .select("doc_id", "n_links")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, link_counts[shingles])
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.integers(1, 700), st.integers(20, 100), st.floats(0, 1), st.integers())
def test_sets_at_threshold_share_enough_segments(
    num_shared, min_pct, split_fraction, seed
):
    num_unshared = num_shared * (100 - min_pct) // min_pct
    words = [f"{seed}-{i}" for i in range(num_shared + num_unshared)]
    split_index = int(num_unshared * split_fraction)
    texts = pa.array(
        [" ".join(words[: num_shared + split_index]), " ".join(words[split_index:])]
    )
    signatures = ShingleSets(texts, Similarity(1, min_pct)).signatures()
    offsets = sizes_to_offsets(1 << signatures.level)
    runs = [
        (set(signatures.hashes[start:end]), min_matches)
        for start, end, min_matches in zip(offsets, offsets[1:], signatures.needed)
    ]
    num_left_runs = (signatures.text == 0).sum()
    assert any(
        len(a & b) >= max(m, n)
        for a, m in runs[:num_left_runs]
        for b, n in runs[num_left_runs:]
    )


def test_large_component_needs_linear_number_of_comparisons(spark, monkeypatch):
    pair_counts = []
    count_overlaps = JaccardJoin._count_overlaps

    def count_overlaps_spy(join, pairs):
        pair_counts.append(pairs.count())
        return count_overlaps(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_count_overlaps", count_overlaps_spy)
    rng = random.Random(1)
    base_text = random_text(1, 200)
    rows = [
        (doc_id, apply_random_edits(base_text, doc_id % 3, rng))
        for doc_id in range(1500)
    ]
    components_df = (
        JaccardJoin(documents(spark, rows))
        .components()
        .select("component_id", "component_size")
        .distinct()
    )
    assert components_df.collect() == [(0, 1500)]
    assert sum(pair_counts) < len(rows)


def test_deduplication_keeps_one_document_per_component(large_scale):
    words = random_text(1, 14).split()
    # Documents 2 and 1 share exactly 8/10 and 7/10 of document 3's shingles, respectively.
    rows = [
        (3, " ".join(words)),
        (2, " ".join(words[:12]).upper()),
        (1, " ".join(words[3:])),
        (None, " ".join(words)),
    ]
    deduplicated = (
        drop_near_duplicates(documents(large_scale, rows + EDGE_CASE_ROWS))
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(deduplicated) == to_multiset({*rows[1:3], *EDGE_CASE_ROWS})


def test_empty_table_has_no_components_or_links(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().collect() == join.link_counts().collect() == []


def test_query_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    actual = (
        queries.near_duplicate_components(spark, str(data_dir))
        .drop("component_size", "n_links")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        brute_force.components(
            read_stored_rows(data_dir, "documents", "doc_id", "text"), 3, 90
        )
    )
