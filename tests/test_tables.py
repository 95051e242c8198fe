"""Table commits are atomic, and loads are applied exactly once."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.builders import make_df, get_physical_plan
from tillroll.sources import keyed_tables, skipping, tables
from tillroll.sources.keyed_tables import KeyedTable
from tillroll.sources.scratch import materialize, get_shared_dir
from tillroll.sources.tables import StoredTable, publish_tables, reload_table

COLUMNS = "id bigint, month string, stamp int"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, COLUMNS)


@pytest.fixture
def keyed(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), "sales", "id", partition_by=["month"])
    table.replace(rows((1, "01", None), (2, "01", 5)))
    return table


def with_failing_column(df):
    return df.selectExpr("*", "IF(id > 0, raise_error('stopped'), 0) AS broken")


def test_round_trip_preserves_rows_and_column_order(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), "sales", partition_by=["month"])
    for values in ([(1, "01", 1), (2, None, 2)], [(3, "02", 3)], []):
        table.replace(rows(*values))
        stored_df = reload_table(spark, str(tmp_path), "sales")
        assert stored_df.dtypes == rows().dtypes
        assert sorted(stored_df.collect()) == values


@pytest.mark.parametrize(("most_gathered", "files"), [(1 << 20, 2), (100, 4)])
def test_only_small_tables_are_repartitioned_before_write(
    spark, tmp_path, rows, monkeypatch, most_gathered, files
):
    monkeypatch.setattr(tables, "MOST_GATHERED_BYTES", most_gathered)
    single_partition_df = materialize(rows((1, "01", 1), (2, "02", 2)).coalesce(1))
    stored_df = StoredTable(
        spark, str(tmp_path), "sales", partition_by=["month"]
    ).replace(single_partition_df.union(single_partition_df))
    assert sorted(stored_df.collect()) == [(1, "01", 1)] * 2 + [(2, "02", 2)] * 2
    assert len(list(tmp_path.glob("sales/_versions/*/month=*/*.parquet"))) == files


def test_publish_commits_nothing_if_any_write_fails(spark, tmp_path, rows):
    old_df = rows((1, "01", 1))
    new_df = rows((2, "02", 2))
    publish_tables(spark, {"a": old_df, "b": old_df}, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        publish_tables(
            spark, {"a": new_df, "b": with_failing_column(new_df)}, str(tmp_path)
        )
    assert [reload_table(spark, str(tmp_path), name).collect() for name in "ab"] == [
        old_df.collect()
    ] * 2


def test_old_versions_are_listed_as_unused_but_not_deleted(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), "sales")
    first_version_df = table.replace(rows((1, "01", 1)))
    table.replace(rows((2, "02", 2)))
    assert first_version_df.collect() == [(1, "01", 1)]
    assert spark.read.parquet(*table.unused_folders()).collect() == [(1, "01", 1)]


def test_plain_parquet_reader_does_not_combine_versions(spark, tmp_path, rows):
    for _ in range(2):
        StoredTable(spark, str(tmp_path), "sales").replace(rows((1, "01", 1)))
    assert pq.read_table(tmp_path / "sales").num_rows == 0


def test_commit_fails_on_concurrent_write_conflict(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), "sales")
    staged_version = table.stage(rows((1, "01", 1)))
    table.replace(rows((2, "02", 2)))
    with pytest.raises(FileExistsError):
        table.commit(staged_version)
    assert table.read().collect() == [(2, "02", 2)]


def test_reading_unpublished_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing"):
        reload_table(spark, str(tmp_path), "nothing")


@pytest.mark.parametrize(
    ("keep", "order", "expected"),
    [
        ("last", ["stamp"], [(1, "02", 3), (2, "01", 5), (3, "02", 3)]),
        ("first", ["stamp"], [(1, "01", None), (2, "02", 3), (3, "02", 3)]),
        ("last", [], [(1, "02", 3), (2, "02", 3), (3, "02", 3)]),
        ("first", [], [(1, "01", None), (2, "01", 5), (3, "02", 3)]),
    ],
)
def test_upsert_keeps_first_or_last_record_per_key(keyed, rows, keep, order, expected):
    keyed.upsert(rows((1, "02", 3), (2, "02", 3), (3, "02", 3)), keep=keep, order=order)
    assert sorted(keyed.read().collect()) == expected


def test_upsert_skips_committed_load_but_allows_retry_of_failed_load(keyed, rows):
    load_df = rows((3, "02", 1))
    with pytest.raises(Exception, match="stopped"):
        keyed.upsert(
            with_failing_column(load_df).filter("broken = 0"),
            keep="last",
            load_id="monday",
        )
    keyed.upsert(load_df, keep="last", load_id="monday")
    keyed.upsert(rows((4, "02", 1)), keep="last", load_id="monday")
    assert sorted(row.id for row in keyed.read().collect()) == [1, 2, 3]


def test_changes_returns_net_changes_since_version(keyed, rows):
    keyed.upsert(rows((2, "02", 6), (3, "02", 6)), keep="last")
    keyed.upsert(rows((3, "03", 7)), keep="last")
    latest = keyed.current()
    assert sorted(keyed.changes(1, latest).collect()) == [
        (2, "01", 5, False),
        (2, "02", 6, True),
        (3, "03", 7, True),
    ]
    assert sorted(keyed.changes(2, latest).collect()) == [
        (3, "02", 6, False),
        (3, "03", 7, True),
    ]
    assert keyed.changes(3, latest).collect() == []


def test_compaction_of_accumulated_loads_preserves_rows(spark, keyed, rows):
    keyed.compact_after = 1
    keyed.upsert(rows((1, "02", 1), (2, "02", 6)), keep="last", load_id="monday")
    previous_version = keyed.current().version
    keyed.upsert(rows((3, "03", 1)), keep="last", load_id="tuesday")
    latest = keyed.current()
    assert sorted(keyed.read().collect()) == [(1, "02", 1), (2, "02", 6), (3, "03", 1)]
    assert [
        partition_dir.name
        for partition_dir in Path(keyed.path_of(latest.folder)).glob("month=*")
    ] == ["month=02"]
    assert latest.loads == ["monday", "tuesday"]
    assert keyed.changes(previous_version, latest).collect() == [(3, "03", 1, True)]
    assert keyed.changes(previous_version - 1, latest) is None


def test_exceeding_updated_row_limit_disables_broadcast_and_triggers_compaction(
    large_scale, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "MOST_UPDATED_ROWS", 1)
    table = KeyedTable(large_scale, str(tmp_path), "sales", "id")
    for stamp in (1, 2):
        table.upsert(
            make_df(large_scale, [(1, "01", stamp), (2, "01", stamp)], COLUMNS),
            keep="last",
        )
    assert "Broadcast" not in get_physical_plan(table.read())
    table.upsert(make_df(large_scale, [(3, "01", 3)], COLUMNS), keep="last")
    assert not table.current().updates and [
        row.stamp for row in sorted(table.read().collect())
    ] == [2, 2, 3]


def test_range_predicate_covers_all_keys_and_excludes_widest_gaps(spark, monkeypatch):
    monkeypatch.setattr(skipping, "MOST_RANGES", 3)
    monkeypatch.setattr(skipping, "MOST_BLOCKS", 5)
    keys = [-(2**63), -1, 0, 1000, 2000, 10**6, 2**63 - 1]
    excluded_keys = [-(2**40), 2**40, None]
    predicate = skipping.build_range_predicate(
        make_df(spark, zip([*keys, None]), "id bigint"), "id"
    )
    assert [
        row.id
        for row in make_df(spark, zip(keys + excluded_keys), "id bigint")
        .filter(predicate)
        .collect()
    ] == keys


def test_reload_table_rejects_keyed_table_with_upserts(spark, keyed, rows):
    keyed.upsert(rows((3, "02", 1)), keep="last")
    with pytest.raises(ValueError, match="KeyedTable"):
        reload_table(spark, keyed.output_dir, keyed.name)


def test_month_filter_prunes_partitions(keyed):
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(
        keyed.read().filter("month = '02'")
    )


def test_materialize_writes_to_shared_dir(spark, rows):
    files = materialize(rows((1, "01", 1))).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
