"""Version folders that make table writes atomic.

Overwriting a folder in place loses data if the job fails midway. Instead, every write is a regular
Spark write to a new version folder, which is committed by adding a marker file::

    raw_bars/version=000001.replace..5f1c09aa/day=2025-05-30/part-....parquet
    raw_bars/version=000002.append.run-0602.b07e41d3/day=2025-06-02/part-....parquet
    raw_bars/version=000002.append.run-0602.b07e41d3/_PUBLISHED

This also lets a job validate a version before publishing it, read a table while overwriting it, and
detect an already committed write by its label. Each table supports one writer at a time.
"""

import re
import uuid
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import StrEnum

from candlemill.folders import Folder

FOLD_EVERY = 16

_VERSION_PREFIX = "version="
_PUBLISHED_MARKER = "_PUBLISHED"
_REPLACED_PARTITIONS_FILE = "_REPLACED_PARTITIONS"


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table while a version was being prepared."""


class WriteMode(StrEnum):
    """How a version affects the table's existing rows."""

    APPEND = "append"
    REPLACE_PARTITIONS = "patch"
    REPLACE = "replace"
    # A compaction, which supersedes the versions since the last compaction of the same size.
    FOLD = "fold"


@dataclass(frozen=True, order=True)
class Version:
    """The output of one write. ``attempt`` distinguishes it from the output of failed attempts."""

    number: int
    effect: WriteMode
    label: str
    attempt: str

    @property
    def name(self) -> str:
        """The value of the partition column ``version``."""
        return f"{self.number:06d}.{self.effect}.{self.label}.{self.attempt}"

    @property
    def folder(self) -> str:
        """The name of the version's folder."""
        return _VERSION_PREFIX + self.name

    @property
    def builds_on(self) -> int:
        """The number of the latest earlier version that this one does not supersede, or 0."""
        if self.effect is WriteMode.FOLD:
            return self.number - compaction_size(self.number)
        return 0 if self.effect is WriteMode.REPLACE else self.number - 1


def compaction_size(number: int) -> int:
    """Return how many versions a compaction at version ``number`` spans, including itself.

    Compactions are tiered to limit write amplification.
    """
    return (
        1 if number % FOLD_EVERY else FOLD_EVERY * compaction_size(number // FOLD_EVERY)
    )


class VersionLog:
    """The version history stored in a table's folder."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._own: set[str] = set()

    def all(self) -> list[Version]:
        """Return every version that has a folder, published or not, oldest first."""
        return self._find("*")

    def published(self) -> list[Version]:
        """Return the published versions, oldest first.

        A version starts only after its predecessor is published, so most need no marker check.
        """
        versions = self.all()
        attempts = Counter(version.number for version in versions)
        return [
            version
            for version in versions
            if (attempts[version.number] == 1 and attempts[version.number + 1])
            or self.folder.has(f"{version.folder}/{_PUBLISHED_MARKER}")
        ]

    def live(self) -> list[Version]:
        """Return the published versions that have not been superseded, oldest first."""
        live: list[Version] = []
        for version in reversed(self.published()):
            if not live or version.number <= live[-1].builds_on:
                live.append(version)
        return live[::-1]

    def last_number(self) -> int:
        """Return the latest published version's number, or 0 if there is none."""
        return max((version.number for version in self.published()), default=0)

    def last_label(self) -> str:
        """Return the latest published version's label, or an empty string if there is none."""
        published = self.published()
        return published[-1].label if published else ""

    def labelled(self, label: str) -> list[Version]:
        """Return the published versions with this label. An empty label matches nothing."""
        return (
            self._find(f"*.*.{_validate_label(label)}.*/{_PUBLISHED_MARKER}")
            if label
            else []
        )

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been published."""
        return bool(self.labelled(label))

    def finished_draft(self, label: str) -> Version | None:
        """Return a fully written draft with this label that can still be published, if any."""
        pattern = f"{self.last_number() + 1:06d}.*.{_validate_label(label)}.*/_SUCCESS"
        return min(self._find(pattern), default=None) if label else None

    def new(self, mode: WriteMode, label: str) -> Version:
        """Allocate the version for the next write."""
        version = Version(
            self.last_number() + 1, mode, _validate_label(label), uuid.uuid4().hex[:8]
        )
        self._own.add(version.folder)
        return version

    def note_replaced(self, version: Version, partitions: Iterable[str]) -> None:
        """Record which earlier partitions a draft partition overwrite or compaction replaces."""
        self.folder.create(
            f"{version.folder}/{_REPLACED_PARTITIONS_FILE}", "\n".join(partitions)
        )

    def replaced_by(self, *versions: Version) -> list[str]:
        """Return the partitions of earlier versions that any of ``versions`` replaces."""
        replacing = (
            v
            for v in versions
            if v.effect in (WriteMode.REPLACE_PARTITIONS, WriteMode.FOLD)
        )
        manifests = (
            self.folder.text_of(f"{version.folder}/{_REPLACED_PARTITIONS_FILE}")
            for version in replacing
        )
        return sorted(
            {partition for manifest in manifests for partition in manifest.split()}
        )

    def publish(self, version: Version) -> None:
        """Commit a written version by creating its marker file."""
        if version.number != self.last_number() + 1:
            raise ConcurrentWriteError(f"{self.folder.path} changed during the write.")
        self.folder.create(f"{version.folder}/{_PUBLISHED_MARKER}")

    def superseded_versions(self) -> list[str]:
        """Return the folders of failed attempts and superseded versions."""
        live = self.live()
        older = (v for v in self.all() if live and v.number < live[-1].number)
        return [version.folder for version in older if version not in live]

    def superseded(self) -> list[str]:
        """Return all version and partition folders that new readers no longer need."""
        folders = self.superseded_versions()
        replaced = set()
        for version in reversed(self.live()):
            for depth in {path.count("/") + 1 for path in replaced}:
                partition_paths = self.folder.find(version.folder + "/*=*" * depth)
                folders += [
                    path
                    for path in partition_paths
                    if path.partition("/")[2] in replaced
                ]
            replaced.update(self.replaced_by(version))
        return sorted(folders)

    def remove_own(self, folders: Iterable[str]) -> None:
        """Delete the superseded ``folders`` that were written through this instance."""
        for path in folders:
            if path.partition("/")[0] in self._own:
                self.folder.remove(path)

    def _find(self, pattern: str) -> list[Version]:
        folders = (
            path.split("/")[0] for path in self.folder.find(_VERSION_PREFIX + pattern)
        )
        parts = (folder.removeprefix(_VERSION_PREFIX).split(".") for folder in folders)
        return sorted(
            Version(int(number), WriteMode(mode), *rest)
            for number, mode, *rest in parts
        )


def list_superseded_folders(root: Folder) -> list[str]:
    """List the superseded folders of all tables in a warehouse or stream, for retention cleanup."""
    versions = root.find(f"*/{_VERSION_PREFIX}*") + root.find(
        f"landing/*/{_VERSION_PREFIX}*"
    )
    tables = (
        f"{root.path}/{name}" for name in {path.rpartition("/")[0] for path in versions}
    )
    return sorted(
        f"{table}/{path}"
        for table in tables
        for path in VersionLog(Folder(root.spark, table)).superseded()
    )


def _validate_label(label: str) -> str:
    if not re.fullmatch(r"[\w-]*", label):
        raise ValueError(
            f"A label may hold only letters, digits, '_' and '-': {label!r}"
        )
    return label
