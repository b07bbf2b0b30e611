"""A table's commit log: one small JSON file per completed write, read without directory listings.

The latest commit is found by probing version numbers and a label by its own path, so lookups stay
fast as a stream's micro-batches accumulate.
"""

import json
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from footfall.sources.workspace import Folder

ENTRIES_PER_FOLDER = 1_000


class Part(NamedTuple):
    """A data folder, the commit version that created it, and the number of appends it contains."""

    folder: str
    version: int
    appends: int


@dataclass(frozen=True)
class Commit:
    """A snapshot of a table's state after a write. Version 0 precedes the first write.

    ``generation`` changes whenever the table is replaced, ``parts`` maps each day to its current
    parts, and ``notes`` holds caller-supplied commit metadata. If the write was an append,
    ``added`` is its folder. ``label`` is the idempotency key of the latest append.
    """

    version: int = 0
    generation: str = ""
    parts: Mapping[str, Sequence[Part]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    label: str | None = None
    added: str | None = None


class CommitLog:
    """Reads and writes the commits in a table's folder."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._latest = Commit()

    def latest(self) -> Commit:
        """Return the latest commit."""
        version, step = self._latest.version, 1
        while self._folder.contains(_commit_path(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._folder.contains(_commit_path(version + step))
        self._latest = self.at(version)
        return self._latest

    def at(self, version: int) -> Commit:
        """Return the commit with the given version."""
        if version == (cached_commit := self._latest).version:
            return cached_commit
        fields = json.loads(self._folder.read_text(_commit_path(version)))
        parts = {
            day: [Part(*part) for part in parts]
            for day, parts in fields["parts"].items()
        }
        return Commit(**fields | {"parts": parts})

    def find(self, label: str) -> Commit | None:
        """Return the append committed with this label since the table was last replaced, if any."""
        latest = self.latest()
        reserved_version = self._folder.read_text(_label_path(label))
        if not reserved_version or int(reserved_version) > latest.version:
            return None
        commit = self.at(int(reserved_version))
        is_current = (commit.label, commit.generation) == (label, latest.generation)
        return commit if commit.added and is_current else None

    def add(self, commit: Commit) -> None:
        """Publish a commit. Its label is reserved first and is valid once the commit exists."""
        if self._folder.contains(_commit_path(commit.version)):
            raise RuntimeError(
                f"Another writer has made version {commit.version} of the table."
            )
        if commit.added:
            self._folder.write_text(_label_path(commit.label), str(commit.version))
        self._folder.publish_text(
            _commit_path(commit.version), json.dumps(asdict(commit))
        )
        self._latest = commit


def _commit_path(version: int) -> str:
    return f"_commits/{version // ENTRIES_PER_FOLDER}/_{version}.json"


def _label_path(label: str) -> str:
    return f"_labels/{zlib.crc32(label.encode()) % ENTRIES_PER_FOLDER}/_{label}"
