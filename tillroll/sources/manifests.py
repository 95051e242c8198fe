"""JSON manifests that track the current Parquet directories of each table.

Manifests are immutable and sequentially numbered; the highest number is current. Any number of tables can
therefore be published atomically by creating a single file.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, field

from tillroll.sources.files import Location


@dataclass(frozen=True)
class Commit:
    """Metadata for one version of a table. Paths are relative to the output directory.

    Attributes:
        version: The version number, starting at 1.
        schema: The table schema in Spark's JSON format.
        folder: The base directory, containing a full snapshot of the table at ``base_version``.
        base_version: The version of the base snapshot.
        inserts: Directories of rows inserted since the snapshot, mapped to the version that added each.
        updates: Directories of rows updated since the snapshot, mapped to the version that added each.
        updated_rows: The total row count of the ``updates`` directories.
        loads: The IDs of completed loads.
        keep: Whether ordered loads keep the 'first' or 'last' row per key.
        source: For a summary table, the name of its upstream table.
        source_version: For a summary table, the upstream version it was computed from.
    """

    version: int
    schema: dict
    folder: str
    base_version: int
    inserts: dict[str, int] = field(default_factory=dict)
    updates: dict[str, int] = field(default_factory=dict)
    updated_rows: int = 0
    loads: list[str] = field(default_factory=list)
    keep: str | None = None
    source: str | None = None
    source_version: int | None = None


class ManifestStore:
    """A directory of manifests. Supports concurrent readers but only one writer at a time."""

    def __init__(self, folder: Location):
        self.folder = folder

    def current(self) -> dict[str, Commit]:
        """Return the current commit of each table as a consistent snapshot."""
        return self._read(self.folder.last_match("*.json"))[1]

    def history(self) -> Iterator[dict[str, Commit]]:
        """Yield the commits in each retained manifest, newest first."""
        for name in sorted(
            (name for name in self.folder.names() if name.endswith(".json")),
            reverse=True,
        ):
            yield self._read(self.folder / name)[1]

    def add(self, commits: Mapping[str, Commit]) -> None:
        """Publish the commits atomically. Fails if another writer has already committed the same or a newer version."""
        sequence_number, current_commits = self._read(self.folder.last_match("*.json"))
        for name, commit in commits.items():
            if (
                name in current_commits
                and current_commits[name].version >= commit.version
            ):
                raise FileExistsError(f"{name} already has a version {commit.version}")
        entries = {
            name: asdict(commit)
            for name, commit in {**current_commits, **commits}.items()
        }
        (self.folder / f"{sequence_number + 1:010d}.json").create_text(
            json.dumps({"number": sequence_number + 1, "tables": entries})
        )

    @staticmethod
    def _read(file: Location | None) -> tuple[int, dict[str, Commit]]:
        manifest = json.loads(file.read_text()) if file else {"number": 0, "tables": {}}
        return manifest["number"], {
            name: Commit(**commit) for name, commit in manifest["tables"].items()
        }
