"""Merge-on-read tables with one row per key, supporting upserts without a full rewrite.

Plain Parquet has no ``MERGE``, so a load joins against the existing keys and writes its inserts and updates to
a new delta directory. A read unions the base with the deltas and drops superseded rows with an anti join.
Files are sorted by key, so a load can skip data outside its own key ranges.
"""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, struct, when
from pyspark.sql.types import StructType

from tillroll.sizing import estimate_size_bytes
from tillroll.sources.manifests import Commit
from tillroll.sources.skipping import build_range_predicate
from tillroll.sources.tables import StoredTable

# Compact before a load once there are COMPACT_AFTER delta directories totaling COMPACT_SHARE of the base size,
# which bounds write amplification. At MOST_FOLDERS directories, compact regardless of their size.
COMPACT_AFTER = 32
COMPACT_SHARE = 0.1
MOST_FOLDERS = 2000

# Up to this many updated rows, their keys are broadcast to avoid a shuffle on read. Above this limit,
# the next load compacts the table.
MOST_UPDATED_ROWS = 5_000_000

KeepStrategy = Literal["first", "last"]


class KeyedTable(StoredTable):
    """A merge-on-read table: loads write only inserts and updates, and reads filter out superseded rows.

    ``sort_by`` may name a column functionally dependent on the key, to use instead for sorting and data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        key: str,
        partition_by: Sequence[str] = (),
        compact_after: int = COMPACT_AFTER,
        sort_by: str | None = None,
    ):
        super().__init__(spark, output_dir, name, partition_by, live=True)
        self.key = key
        self.sort_by = sort_by or key
        self.compact_after = compact_after

    def read(self, commit: Commit | None = None) -> DataFrame:
        commit = commit or self.require_current()
        base_df = self._read_base(commit)
        if not commit.inserts and not commit.updates:
            return base_df
        delta_df = self._read_loaded(commit, [*commit.inserts, *commit.updates])
        return self._drop_replaced(
            base_df.withColumn("_version", lit(0)).unionByName(delta_df), commit
        )

    def upsert(
        self,
        rows: DataFrame,
        *,
        keep: KeepStrategy,
        order: Sequence[str] = (),
        load_id: str | None = None,
        key_source: DataFrame | None = None,
        reflects: tuple[str, int] | None = None,
    ) -> None:
        """Insert rows with new keys, and update existing rows where the incoming row takes precedence.

        Only the key and ``order`` columns of existing rows are read. Ties keep the existing row, so
        loads are idempotent. Each load is committed atomically.

        Args:
            rows: The incoming rows, at most one per key, with the table's columns.
            keep: Whether to keep the first or last row by ``order``. Without ``order``, 'first' keeps the
                existing row and 'last' keeps the incoming row.
            load_id: An ID recorded with the commit. The load is skipped if its ID is already recorded.
            key_source: A DataFrame that contains all keys of ``rows`` and is cheaper to read.
            reflects: The name and version of the upstream table, committed together with the load.
        """
        commit = self.current()
        new_load_ids = [load_id] if load_id else []
        keep_strategy = keep if order else None
        lineage = dict(zip(("source", "source_version"), reflects or ()))
        if commit is None:
            self.commit(
                replace(
                    self.stage(rows), loads=new_load_ids, keep=keep_strategy, **lineage
                )
            )
            return
        if keep_strategy and commit.keep not in (None, keep_strategy):
            raise ValueError(
                f"{self.name} keeps each key's {commit.keep} row, so a load cannot keep the {keep}"
            )
        if load_id in commit.loads:
            return
        if self._is_due_for_compaction(commit):
            commit = self.compact()

        existing_df = self.rows_for(rows if key_source is None else key_source, commit)
        staged_commit = self._stage_load(
            self._winners(rows, existing_df, keep, order), commit
        )
        self.commit(
            replace(
                staged_commit,
                loads=commit.loads + new_load_ids,
                keep=keep_strategy or commit.keep,
                **lineage,
            )
        )

    def rows_for(self, keys_df: DataFrame, commit: Commit | None = None) -> DataFrame:
        """Return the existing rows whose key is in ``keys_df``, regardless of when they were written."""
        pruned_df = self.read(commit).filter(
            build_range_predicate(keys_df, self.sort_by)
        )
        # For a small load Spark broadcasts the keys, so existing rows are filtered without a shuffle.
        return pruned_df.join(
            keys_df.select(self.key).distinct(), self.key, "left_semi"
        )

    def compact(self) -> Commit:
        """Rewrite the current rows into a single base directory, so that reads need no join."""
        commit = self.require_current()
        staged_commit = self.stage(self.read(commit))
        preserved_fields = {
            name: getattr(commit, name)
            for name in ("loads", "keep", "source", "source_version")
        }
        compacted_commit = replace(
            staged_commit, base_version=commit.version, **preserved_fields
        )
        self.commit(compacted_commit)
        return compacted_commit

    def changes(self, since_version: int, commit: Commit) -> DataFrame | None:
        """Return the rows added (``added`` is true) and removed (false) after ``since_version``, up to ``commit``.

        Returns None if the change history is unavailable because the table was overwritten or compacted in between.
        """
        if not commit.base_version <= since_version <= commit.version:
            return None
        new_dirs = [
            delta_dir
            for delta_dir, version in (commit.inserts | commit.updates).items()
            if version > since_version
        ]
        added_df = self._drop_replaced(
            self._read_loaded(commit, new_dirs), commit
        ).withColumn("added", lit(True))
        update_dirs = [
            delta_dir for delta_dir in new_dirs if delta_dir in commit.updates
        ]
        if not update_dirs:
            return added_df
        start_commit = replace(
            commit,
            inserts={
                delta_dir: version
                for delta_dir, version in commit.inserts.items()
                if version <= since_version
            },
            updates={
                delta_dir: version
                for delta_dir, version in commit.updates.items()
                if version <= since_version
            },
        )
        removed_df = self.rows_for(self._read_loaded(commit, update_dirs), start_commit)
        return added_df.unionByName(removed_df.withColumn("added", lit(False)))

    def _winners(
        self,
        rows: DataFrame,
        existing_df: DataFrame,
        keep: KeepStrategy,
        order: Sequence[str],
    ) -> DataFrame:
        """Return the rows to write, with ``change`` set to 'insert' for new keys and 'update' for existing ones."""
        incoming_rank, existing_rank_expr = (
            (struct(*order), struct(*order)) if order else (lit(1), lit(0))
        )
        existing_rank = col("_held")
        should_update = (
            incoming_rank < existing_rank
            if keep == "first"
            else incoming_rank > existing_rank
        )
        return (
            rows.join(
                existing_df.select(self.key, existing_rank_expr.alias("_held")),
                self.key,
                "left",
            )
            .filter(existing_rank.isNull() | should_update)
            .select(
                *existing_df.columns,
                when(existing_rank.isNull(), "insert")
                .otherwise("update")
                .alias("change"),
            )
        )

    def _stage_load(self, changes_df: DataFrame, commit: Commit) -> Commit:
        """Write the changes to a new delta directory and return the pending commit that adds them to the table."""
        version = commit.version + 1
        delta_dir = self.new_folder()
        sorted_df = changes_df.withColumn(
            "_version", lit(version)
        ).sortWithinPartitions("change", self.sort_by)
        sorted_df.write.partitionBy("change").parquet(self.path_of(delta_dir))

        def get_partition_entry(change_type: str) -> dict[str, int]:
            partition_dir = f"{delta_dir}/change={change_type}"
            return (
                {partition_dir: version} if (self.root / partition_dir).exists() else {}
            )

        updates = get_partition_entry("update")
        return replace(
            commit,
            version=version,
            inserts=commit.inserts | get_partition_entry("insert"),
            updates=commit.updates | updates,
            updated_rows=commit.updated_rows
            + (self._read_loaded(commit, updates).count() if updates else 0),
        )

    def _lay_out(self, rows: DataFrame) -> DataFrame:
        return rows.orderBy(
            *self.partition_by, *dict.fromkeys([self.sort_by, self.key])
        )

    def _is_due_for_compaction(self, commit: Commit) -> bool:
        delta_dirs = [*commit.inserts, *commit.updates]
        if commit.updated_rows > MOST_UPDATED_ROWS:
            return True
        if len(delta_dirs) < self.compact_after:
            return False
        delta_bytes = estimate_size_bytes(self._read_loaded(commit, delta_dirs))
        base_bytes = estimate_size_bytes(self._read_base(commit))
        return (
            delta_bytes >= COMPACT_SHARE * base_bytes or len(delta_dirs) >= MOST_FOLDERS
        )

    def _read_loaded(self, commit: Commit, delta_dirs: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema).add("_version", "integer")
        return self.spark.read.schema(schema).parquet(*map(self.path_of, delta_dirs))

    def _drop_replaced(self, rows: DataFrame, commit: Commit) -> DataFrame:
        if commit.updates:
            updates_df = (
                self._read_loaded(commit, commit.updates)
                .select(self.key, "_version")
                .toDF("_key", "_newer")
            )
            is_superseded = (col(self.key) == col("_key")) & (
                col("_version") < col("_newer")
            )
            can_broadcast = commit.updated_rows <= MOST_UPDATED_ROWS
            rows = rows.join(
                broadcast(updates_df) if can_broadcast else updates_df,
                is_superseded,
                "left_anti",
            )
        return rows.drop("_version")
