"""Test distributed operators against brute-force references and on skewed data."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from tests.brute_force import components, edit_distance
from tests.builders import make_df, get_physical_plan
from tests.compare import assert_same_rows
from tillroll.operators import near_text
from tillroll.operators.components import connected_components
from tillroll.operators.lookup import lookup
from tillroll.operators.near_text import (
    match_nearest_name,
    find_one_edit_links,
    match_within_two_edits,
)
from tillroll.operators.running import as_of_join, exact_quantiles, running_aggregate


def random_texts(seed: int, count: int, longest: int) -> list[str]:
    """Generate distinct strings using a small alphabet and random edits, so many pairs have a low edit distance."""
    rng = random.Random(seed)
    texts = {
        "".join(rng.choices("ab🍵", k=rng.randrange(longest)))
        for _ in range(count // 4)
    } | {""}
    while len(texts) < count:
        text = rng.choice(sorted(texts))
        pos = rng.randrange(len(text) + 1)
        texts.add(
            text[:pos] + rng.choice(["", "a", "é"]) + text[pos + rng.randrange(2) :]
        )
    return rng.sample(sorted(texts), count)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_distributes_skewed_key_across_partitions(large_scale, hot_key):
    skewed_df = large_scale.range(120_000).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id % 5003) AS key"
    )
    lookup_df = large_scale.range(4000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup(skewed_df, lookup_df, "key", spread_by="id")
    aggs = ("count(*)", "count(value)", "sum(value * id)")
    assert (
        joined_df.selectExpr(*aggs).first()
        == skewed_df.join(lookup_df, "key", "left").selectExpr(*aggs).first()
    )
    sizes = [
        row[1]
        for row in joined_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max("value"))
        .collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 1.6 * 120_000 / 8
    assert "Join" not in get_physical_plan(joined_df.select("id"))


def test_lookup_broadcasts_small_table_without_salting(spark):
    df = spark.range(10**9).selectExpr("id", "id % 10 AS key")
    plan = get_physical_plan(
        lookup(
            df,
            spark.range(10).selectExpr("id AS key", "id AS value"),
            "key",
            spread_by="id",
        )
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_lookup_does_not_broadcast_large_table(spark):
    df = spark.range(2_000_000).selectExpr("id", "id AS key")
    assert "Broadcast" not in get_physical_plan(
        lookup(df, spark.range(10**12).toDF("key"), "key", spread_by="id")
    )


def test_running_sums_accumulate_across_partitions(large_scale):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, "hot", "hot", "hot", "a", "z"]), n, rng.randrange(-5, 9))
        for n in range(400)
    ]
    expected = []
    for group in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == group][::-1]
        sums = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group_rows, sums)
        ]
    df = make_df(large_scale, rows, "label string, n int, amount bigint")
    result_df = running_aggregate(
        df, "sum", ["amount"], order_by=[desc("n")], group_by=["label"]
    )
    assert_same_rows(result_df.collect(), expected)
    rows_with_partition = result_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows_with_partition if row.label == "hot"}) > 1


def test_exact_quantiles_match_numpy(large_scale):
    rng = random.Random(0)
    groups = {
        "one": [2.5],
        "two": [1.0, 2.0],
        "ties": rng.choices([0.1, 0.2, 7.0], k=50),
    }
    groups["many"] = [rng.gauss(0, 100) for _ in range(502)]
    rows = [(name, value) for name in groups for value in groups[name]]
    values_df = make_df(large_scale, rows, "name string, value double")
    probabilities = {
        "lowest": 0.0,
        "p25": 0.25,
        "p50": 0.5,
        "p99": 0.99,
        "highest": 1.0,
    }
    result_df = exact_quantiles(
        values_df.groupBy("name", "value").count(), ["name"], "value", probabilities
    )

    def compute_stats(group: list[float]) -> list:
        std = float(np.std(group, ddof=1)) if len(group) > 1 else None
        quantiles = np.quantile(group, list(probabilities.values())).tolist()
        return [
            len(group),
            float(np.mean(group)),
            std,
            min(group),
            *quantiles,
            max(group),
        ]

    assert_same_rows(
        result_df.collect(),
        [(name, *compute_stats(group)) for name, group in groups.items()],
    )


def test_as_of_join_returns_latest_change_at_or_before_each_event(large_scale):
    rng = random.Random(0)
    events = [
        (n, rng.choice([1, 1, 1, 2, 3]), rng.choice([9, 9, rng.randrange(30)]))
        for n in range(300)
    ]
    changes = [
        (rng.choice([1, 1, 2, 4]), rng.randrange(5, 25), n, rng.choice([None, n]))
        for n in range(40)
    ]
    joined_df = as_of_join(
        make_df(large_scale, events, "id int, key int, moment int"),
        make_df(
            large_scale,
            changes + changes[:5],
            "key int, since int, change_id int, value int",
        ),
        "key",
        "moment",
        ["since", "change_id"],
    )

    def get_latest_change(key: int, as_of: int) -> tuple | None:
        return max(
            (
                change[1:]
                for change in changes
                if change[0] == key and change[1] <= as_of
            ),
            default=None,
        )

    assert sorted(joined_df.collect()) == [
        (n, key, as_of, get_latest_change(key, as_of)) for n, key, as_of in events
    ]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    rng = random.Random(0)
    shuffled_chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(range(-100, 100), range(-99, 101)),
        *zip(shuffled_chain, shuffled_chain[1:]),
        *((2250, leaf) for leaf in range(2000, 2500)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)),
        (5000, 5000),
    ]
    actual = connected_components(
        make_df(spark, edges + edges[:20], "node bigint, neighbour bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in components(edges).items() if node != root
    )


@pytest.mark.parametrize("block_length", [256, 3, 1])
def test_one_edit_links_match_brute_force_components(spark, block_length):
    texts = random_texts(seed=0, count=240, longest=14)
    links = find_one_edit_links(
        make_df(spark, enumerate(texts), "node bigint, text string"), block_length
    ).collect()
    assert all(
        edit_distance(texts[node], texts[neighbour]) == 1 for node, neighbour in links
    )
    expected_links = [
        (a, b)
        for a in range(len(texts))
        for b in range(a)
        if edit_distance(texts[a], texts[b]) == 1
    ]
    assert components(links) == components(expected_links)


def test_one_edit_links_detect_edits_at_either_end_of_long_text(spark):
    body = "".join(random.Random(0).choices("abcdefgé", k=50_000))
    texts = [f"{body}xy", f"{body}xz", f"{body[1:]}xy", f"{body}pq"]
    links = find_one_edit_links(
        make_df(spark, enumerate(texts), "node bigint, text string")
    ).collect()
    assert components(links) == {0: 0, 1: 0, 2: 0}


def test_one_edit_link_count_is_linear_in_cluster_size(spark):
    texts = [f"tea {chr(code)}" for code in range(0x4E00, 0x4E00 + 500)]
    assert (
        find_one_edit_links(
            make_df(spark, enumerate(texts), "node bigint, text string")
        ).count()
        == 499
    )


@pytest.mark.parametrize(
    "pairs_per_bucket", [4096, 0], ids=["compared at once", "split to the end"]
)
def test_match_within_two_edits_finds_all_pairs(spark, pairs_per_bucket):
    texts = random_texts(seed=1, count=220, longest=24)
    probes, candidates = texts[:110], texts[90:]
    matches_df = match_within_two_edits(
        make_df(spark, zip(probes), "text string"),
        make_df(spark, enumerate(candidates), "id bigint, text string"),
        pairs_per_bucket,
    )
    distances = {
        (probe, n, edit_distance(probe, text))
        for probe in probes
        for n, text in enumerate(candidates)
    }
    expected = {pair for pair in distances if pair[2] <= 2}
    assert min(Counter(pair[2] for pair in expected).values()) >= 20
    assert set(map(tuple, matches_df.collect())) == expected


def collect_nearest_names(
    spark, probes: list[str], candidates: list[str]
) -> list[tuple]:
    dfs = (
        make_df(spark, enumerate(texts), "id bigint, name string")
        for texts in (probes, candidates)
    )
    return [
        row[1:]
        for row in sorted(
            match_nearest_name(*dfs, "name", "id")
            .select("id", "distance", "match")
            .collect()
        )
    ]


def test_nearest_name_matches_brute_force(large_scale):
    texts = random_texts(seed=2, count=400, longest=9)
    probes = [*texts[:200], "zzz"]
    candidates = texts[170:]
    nearest = [
        min((edit_distance(probe, text), n) for n, text in enumerate(candidates))
        for probe in probes
    ]
    assert {0, 1, 2, 3} <= {distance for distance, _ in nearest}
    expected = [best if best[0] <= 2 else (None, None) for best in nearest]
    assert collect_nearest_names(large_scale, probes, candidates) == expected


def test_candidate_pairs_grow_at_most_linearly_for_similar_model_codes(
    spark, monkeypatch
):
    pair_counts = []
    original_near_pairs = near_text._near_pairs

    def near_pairs_spy(*args):
        pair_counts.append((pairs_df := original_near_pairs(*args)).count())
        return pairs_df

    monkeypatch.setattr(near_text, "_near_pairs", near_pairs_spy)
    names = [
        f"acme kettle {code:05d}"
        for code in random.Random(0).sample(range(100_000), 8800)
    ]
    for size in (200, 800):
        assert all(
            distance <= 2
            for distance, _ in collect_nearest_names(
                spark, names[:size], names[size : 11 * size]
            )
        )
    assert pair_counts[1] <= 4 * pair_counts[0]
