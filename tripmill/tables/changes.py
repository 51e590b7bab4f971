"""A commit protocol for table files that can recover from an interruption at any point.

New rows are written once to a hidden staging folder in the table, then moved into place. A marker
file in that folder records the state of the change:

- no marker: the write is incomplete. The table is unchanged, and the folder is ignored.
- ``_SAVED``: the change is committed. The marker lists the partitions that lose rows and which of
  their files to retain. Retained files move to the staging folder while the catalog drops the partitions.
- ``_CLEARED``: the partitions are dropped, and the staged files still need to be moved into place.
- ``_APPLIED``: the change is complete.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable
from datetime import date
from typing import NamedTuple

from tripmill.sources.filesystem import StoragePath
from tripmill.tables.layout import Partition

CatalogUpdateFn = Callable[[Iterable[Partition]], None]

PENDING_FOLDER = "_pending"

_DRAFT = "_DRAFT"
_SAVED = "_SAVED"
_CLEARED = "_CLEARED"
_APPLIED = "_APPLIED"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StoredFile(NamedTuple):
    """A data file in a partitioned table."""

    partition: Partition
    name: str


def partition_folder(column: str, partition: Partition) -> str:
    """Return the Hive-style folder name for a partition."""
    return f"{column}={_NULL_PARTITION if partition is None else partition.isoformat()}"


def partition_of_folder(name: str) -> Partition:
    """Parse the partition value from a folder name produced by :func:`partition_folder`."""
    value = name.partition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


class PendingChange:
    """A change to the table at ``location``, with its new files staged in ``folder``."""

    def __init__(self, location: StoragePath, folder: StoragePath) -> None:
        self.location = location
        self.folder = folder

    def is_unfinished(self) -> bool:
        """Return whether the change is committed but not fully applied."""
        return self._mark() in (_SAVED, _CLEARED)

    def commit(
        self, cleared_folders: Collection[str], retained_files: Collection[str]
    ) -> None:
        """Commit the change by writing its manifest. Paths in both arguments are relative to the table location."""
        incoming_paths = [
            *retained_files,
            *(entry.name for entry in self.folder.children()),
        ]
        populated_folders = {
            path.partition("/")[0] for path in incoming_paths if "=" in path
        }
        manifest = {
            "cleared": list(cleared_folders),
            "kept": list(retained_files),
            "filled": list(populated_folders),
        }
        (self.folder / _DRAFT).write_line(json.dumps(manifest))
        self._advance(_DRAFT, _SAVED)

    def finish(
        self, drop_partitions: CatalogUpdateFn, add_partitions: CatalogUpdateFn
    ) -> None:
        """Apply the remaining steps of a committed change. Each step is idempotent."""
        marker = self._mark()
        manifest = json.loads((self.folder / marker).first_line())
        if marker == _SAVED:
            for path in manifest["kept"]:
                _move_entry(self.location / path, self.folder / path)
            drop_partitions(map(partition_of_folder, manifest["cleared"]))
            self._advance(_SAVED, _CLEARED)
        for entry in self.folder.children():
            _move_entry(entry, self.location / entry.name)
        add_partitions(map(partition_of_folder, manifest["filled"]))
        self._advance(_CLEARED, _APPLIED)

    def _mark(self) -> str | None:
        """Return the latest marker. An earlier one may remain on filesystems that rename by copy and delete."""
        return next(
            (
                marker
                for marker in (_APPLIED, _CLEARED, _SAVED)
                if (self.folder / marker).exists()
            ),
            None,
        )

    def _advance(self, marker: str, next_marker: str) -> None:
        _move_entry(self.folder / marker, self.folder / next_marker)


def _move_entry(source: StoragePath, target: StoragePath) -> None:
    """Move a file or folder, skipping files that already exist at the target."""
    if not target.exists():
        source.move_to(target)
    elif not target.is_file():
        for file in source.children():
            _move_entry(file, target / file.name)
