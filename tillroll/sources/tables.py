"""Versioned Parquet tables with atomic commits, so readers never see partial writes or a mix of runs.

Each version is written to a new directory, and a manifest then records the current directory of every table::

    <output>/manifests/0000000002.json
    <output>/<table>/_versions/5f0c.../part-00000.parquet

An interrupted run leaves orphaned directories but does not change the tables. Parquet readers skip paths that
start with an underscore, so they cannot accidentally combine versions. Nothing is deleted:
`StoredTable.unused_folders` lists the directories that a retention job can remove.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.session import run_concurrently
from tillroll.sizing import estimate_source_bytes
from tillroll.sources.files import Location
from tillroll.sources.manifests import Commit, ManifestStore

MANIFEST_FOLDER = "manifests"

# Inputs up to this size are rebalanced by partition column to avoid small files. Larger inputs skip the shuffle,
# which takes three times the space of the stored data, so each task writes its own file per partition value.
MOST_GATHERED_BYTES = 32 << 20


class StoredTable:
    """A named, versioned table under an output directory.

    A ``live`` table is updated by incremental loads or streams and has its own manifests, so its job can run
    concurrently with the job that publishes the other tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        partition_by: Sequence[str] = (),
        live: bool = False,
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.name = name
        self.partition_by = tuple(partition_by)
        self.root = Location(spark, output_dir)
        live_manifest_dir = self.root / f"{name}/_manifests"
        self.manifests = ManifestStore(
            live_manifest_dir
            if live or live_manifest_dir.exists()
            else self.root / MANIFEST_FOLDER
        )
        self._last_read: tuple[str, DataFrame] | None = None

    def current(self) -> Commit | None:
        """Return the latest commit, or None if the table has no commits."""
        return self.manifests.current().get(self.name)

    def require_current(self) -> Commit:
        commit = self.current()
        if commit is None:
            raise FileNotFoundError(
                f"No table has been published at {self.path_of(self.name)}"
            )
        return commit

    def version(self, number: int) -> Commit:
        """Return the commit for a version. It stays readable until a retention job deletes its directories."""
        for manifest in self.manifests.history():
            if self.name in manifest and manifest[self.name].version == number:
                return manifest[self.name]
        raise FileNotFoundError(f"{self.name} has no version {number}")

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table at the given commit (default: latest), using the schema it was written with."""
        commit = commit or self.require_current()
        if commit.inserts or commit.updates:
            raise ValueError(
                f"{self.name} has taken in loads and must be read as a KeyedTable"
            )
        return self._read_base(commit)

    def _read_base(self, commit: Commit) -> DataFrame:
        # Version directories are immutable, so the file listing can be cached.
        if self._last_read is None or self._last_read[0] != commit.folder:
            schema = StructType.fromJson(commit.schema)
            df = self.spark.read.schema(schema).parquet(self.path_of(commit.folder))
            self._last_read = commit.folder, (
                df if df.columns == schema.names else df.to(schema)
            )
        return self._last_read[1]

    def stage(self, rows: DataFrame) -> Commit:
        """Write the next version without committing it, so it can be validated before readers see it."""
        folder = self.new_folder()
        self._lay_out(rows).write.partitionBy(*self.partition_by).parquet(
            self.path_of(folder)
        )
        current_commit = self.current()
        version = current_commit.version + 1 if current_commit else 1
        return Commit(
            version, rows.schema.toNullable().jsonValue(), folder, base_version=version
        )

    def _lay_out(self, rows: DataFrame) -> DataFrame:
        if self.partition_by and estimate_source_bytes(rows) <= MOST_GATHERED_BYTES:
            return rows.hint("rebalance", *self.partition_by)
        return rows

    def commit(self, commit: Commit) -> None:
        """Commit a staged version. Fails if another writer has committed since it was staged."""
        self.manifests.add({self.name: commit})

    def replace(self, rows: DataFrame) -> DataFrame:
        """Atomically overwrite the table with ``rows`` and return the committed data."""
        staged_commit = self.stage(rows)
        self.commit(staged_commit)
        return self.read(staged_commit)

    def current_folders(self) -> list[str]:
        """Return the current version's data directories. A table without incremental loads has exactly one."""
        commit = self.require_current()
        return [
            self.path_of(folder)
            for folder in (commit.folder, *commit.inserts, *commit.updates)
        ]

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and interrupted runs. Call only while no job is writing the table."""
        active_paths = self.current_folders()
        versions_dir = self.root / f"{self.name}/_versions"
        folders = [(versions_dir / name).path for name in versions_dir.names()]
        return sorted(
            folder
            for folder in folders
            if not any(path.startswith(folder) for path in active_paths)
        )

    def path_of(self, folder: str) -> str:
        return f"{self.root.path}/{folder}"

    def new_folder(self) -> str:
        return f"{self.name}/_versions/{uuid4().hex}"


# Table versions that have been written but not yet committed.
StagedCommits = dict[StoredTable, Commit]


def stage_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> StagedCommits:
    """Write the next version of several tables concurrently, without committing them."""
    targets = {name: StoredTable(spark, output_dir, name) for name in tables}
    staged_commits = run_concurrently(
        spark, {name: partial(targets[name].stage, df) for name, df in tables.items()}
    )
    return {targets[name]: commit for name, commit in staged_commits.items()}


def commit_tables(staged_commits: StagedCommits) -> dict[str, DataFrame]:
    """Atomically commit staged versions in one output directory and return the committed data by table name."""
    manifest_store, *other_stores = {
        table.manifests.folder.path: table.manifests for table in staged_commits
    }.values()
    if other_stores:
        raise ValueError(
            "Live tables and tables of different output folders cannot be committed together"
        )
    manifest_store.add({table.name: commit for table, commit in staged_commits.items()})
    return {table.name: table.read(commit) for table, commit in staged_commits.items()}


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite several tables in a single atomic commit."""
    return commit_tables(stage_tables(spark, tables, output_dir))


def reload_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the current version of a published table."""
    return StoredTable(spark, output_dir, name).read()


def reload_tables(
    spark: SparkSession, output_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read a consistent snapshot of several published tables, even while a job is overwriting them."""
    manifest = ManifestStore(Location(spark, output_dir) / MANIFEST_FOLDER).current()
    return {
        name: StoredTable(spark, output_dir, name).read(manifest.get(name))
        for name in names
    }
