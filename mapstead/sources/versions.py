"""An append-only commit log that records which folders make up a table.

Data is written once to a new folder and stays invisible to readers until a numbered marker file
references it. Creating that file is the commit. Nothing is renamed or modified, so this also works
on object stores. Each table supports only one writer at a time.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from mapstead.sources.folders import Folder
from mapstead.workspace import OwnedFolder

# A batch is identified by a delivery name or a streaming micro-batch ID.
Batch = str | int


@dataclass(frozen=True)
class Version:
    """A snapshot of a table at one commit. Folder paths are relative to the table root."""

    number: int = 0
    # The source release of the rows, and the update that ingested them.
    release: str | None = None
    update: str | None = None
    # Data folders: those already compacted, and those appended since.
    settled: Sequence[str] = ()
    recent: Sequence[str] = ()
    # Key columns and key folders: changes supersede older rows; the ledger only tracks versions.
    key: Sequence[str] = ()
    changes: Sequence[str] = ()
    ledger: Sequence[str] = ()
    # Metrics for each applied delivery, and the last applied micro-batch ID.
    deliveries: Mapping[str, Mapping | None] = field(default_factory=dict)
    stream_batch: int = -1

    @property
    def parts(self) -> list[str]:
        """All data folders."""
        return [*self.settled, *self.recent]

    def has(self, batch: Batch) -> bool:
        """Return whether a batch has been applied. Assumes micro-batches arrive in order."""
        return (
            batch <= self.stream_batch
            if isinstance(batch, int)
            else batch in self.deliveries
        )

    def adding(
        self, batch: Batch, data_folders: Sequence[str], metrics: Mapping | None = None
    ) -> "Version":
        """Return a copy with the batch marked as applied and its data folders appended."""
        if isinstance(batch, int):
            return replace(
                self, recent=[*self.recent, *data_folders], stream_batch=batch
            )
        deliveries = {**self.deliveries, batch: metrics}
        return replace(
            self, recent=[*self.recent, *data_folders], deliveries=deliveries
        )


class Versions:
    """Manages the commit markers and folders under a table's ``root``."""

    def __init__(self, root: Folder):
        self.root, self._last_seen = root, 0

    def current(self) -> Version:
        """Return the latest fully committed version, or version 0 if there is none."""
        for number in reversed(range(1, self.next_number())):
            try:
                return Version(**json.loads(self._marker(number).read_text()))
            except json.JSONDecodeError:
                continue
        return Version()

    def new_folder(self) -> OwnedFolder:
        """Return a new folder for the next commit, prefixed with its version number."""
        return OwnedFolder(self.root, f"v{self.next_number():06d}")

    def commit(self, version: Version) -> Version:
        """Commit a version under the next version number and return it."""
        version = replace(version, number=self.next_number())
        self._marker(version.number).write_text(json.dumps(asdict(version)))
        return version

    def unused(self) -> list[Folder]:
        """List folders from superseded or aborted writes, safe to delete once no job needs them."""
        version = self.current()
        referenced = {
            name.split("/")[0]
            for name in (*version.parts, *version.changes, *version.ledger)
        }
        return [
            folder
            for folder in self.root.glob("v[0-9]*-*")
            if folder.name not in referenced
        ]

    def next_number(self) -> int:
        """Return the next version number.

        Markers are numbered consecutively, so an exponential search avoids a directory listing.
        """
        step = 1
        while step:
            if self._marker(self._last_seen + step).exists():
                self._last_seen, step = self._last_seen + step, 2 * step
            else:
                step //= 2
        return self._last_seen + 1

    def _marker(self, number: int) -> Folder:
        return self.root / f"_versions/{number:06d}.json"
