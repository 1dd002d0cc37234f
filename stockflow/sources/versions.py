"""Publish results so that an interrupted job never exposes partial data to readers.

Spark's overwrite mode deletes the old files before the new ones are complete. Instead, each write
goes to a new numbered folder that becomes visible only once its commit marker exists. A label
identifies the batch or run behind a write. Writes with an already committed label are skipped,
making retries and restarts idempotent. Each path supports a single writer and concurrent readers.

Superseded folders beyond the retention limit are deleted if the current application run created
them. Folders from earlier runs are only reported, for manual cleanup.
"""

import re
import uuid
from collections.abc import Callable, Iterable
from itertools import islice
from typing import NamedTuple

from pyspark.sql import SparkSession

from stockflow.sources.filesystem import Folder

FULL_WRITE = "full"

# Number of superseded versions to retain for in-flight readers.
RETENTION = 4

_MARKER_DIR = "_published"
_COPY_MARKER = "_COPY-"
_SUPERSEDED_MARKER = "_SUPERSEDED"
_VERSION_NAME_PATTERN = re.compile(r"version=(\d{8})-[a-z]+(?:-([\w.-]+))?")


class Version(NamedTuple):
    """Metadata identifying a single write."""

    number: int
    label: str | None
    name: str
    path: str


class VersionedFolder:
    """A folder that stores each write under ``version=<number>-<kind>-<label>``.

    Commit markers are kept in a separate folder, so labels are still tracked after their data has expired.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def publish(
        self,
        write_fn: Callable[[Version], None],
        kind: str = FULL_WRITE,
        label: str | None = None,
    ) -> Version:
        """Write a new version with ``write_fn`` and commit it, unless ``label`` is already committed."""
        if label and (existing_version := self.find(label)):
            return existing_version
        next_number = 1 + max(
            (attempt.number for attempt in self._parse(self._folder.names())), default=0
        )
        [version] = self._parse(
            [f"version={next_number:08d}-{kind}{_label_suffix(label)}"]
        )
        (self._folder / version.name).claim()
        write_fn(version)
        (self._folder / _MARKER_DIR).touch(version.name)
        return version

    def published(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return self._parse((self._folder / _MARKER_DIR).names())

    def find(self, label: str) -> Version | None:
        """Return the committed version with this label, if any."""
        return next(
            (version for version in self.published() if version.label == label), None
        )

    def newest(self, before: str | None = None) -> Version | None:
        """Return the latest committed version, or the version preceding the label ``before``."""
        latest = None
        for version in self.published():
            if before and version.label == before:
                break
            latest = version
        return latest

    def _parse(self, names: list[str]) -> list[Version]:
        matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, names))
        return [
            Version(int(match[1]), match[2], match[0], (self._folder / match[0]).path)
            for match in matches
        ]


class UnversionedFolder:
    """A folder containing only the latest completed write, for tools that are not version-aware.

    Staged and superseded copies are stored in the sibling folder ``_<name>.copies``. Promoting a
    staged copy takes two renames, between which the path briefly does not exist. Readers never see
    partial output, provided the file system renames folders atomically.
    """

    def __init__(
        self, spark: SparkSession, path: str, retention: int = RETENTION
    ) -> None:
        self._folder = Folder(spark, path)
        self._retention = retention
        parent, _, name = self._folder.full_path.rpartition("/")
        self._copies = Folder(spark, f"{parent}/_{name}.copies")

    def publish(
        self, write_fn: Callable[[str], None], label: str | None = None
    ) -> None:
        """Call ``write_fn`` with a staging path, then replace the folder with its output."""
        self.promote(self.stage(write_fn, label))

    def stage(self, write_fn: Callable[[str], None], label: str | None = None) -> str:
        """Write a staged copy and return its name, or return the current copy's name if it already has ``label``."""
        current = self._current()
        if label and current and current.split("-", 2)[2:] == [label]:
            return current
        prefixes = (name[:8] for name in [current or "", *self._copies.names()])
        next_number = 1 + max(map(int, filter(str.isdecimal, prefixes)), default=0)
        name = f"{next_number:08d}-{uuid.uuid4().hex}{_label_suffix(label)}"
        staging_folder = (self._copies / name).claim()
        write_fn(staging_folder.path)
        staging_folder.touch(_COPY_MARKER + name)
        return name

    def promote(self, staged_name: str) -> list[str]:
        """Move a staged copy to the output path, then :meth:`expire` old copies."""
        if (current := self._current()) != staged_name:
            if self._folder.exists():
                self._folder.move_to(
                    self._copies / (current or f"empty-{uuid.uuid4().hex}")
                )
            (self._copies / staged_name).move_to(self._folder)
            if current:
                (self._copies / current).touch(_SUPERSEDED_MARKER)
        return self.expire()

    def expire(self) -> list[str]:
        """Delete this run's unpromoted copies and its superseded copies beyond the retention limit.

        Returns the paths of such copies created by other runs, which are not deleted.
        """
        names = self._copies.names()[::-1]
        superseded = (
            name
            for name in names
            if (self._copies / name / _SUPERSEDED_MARKER).exists()
        )
        retained = set(islice(superseded, self._retention))
        return remove_folders_created_this_run(
            self._copies / name for name in names if name not in retained
        )

    def _current(self) -> str | None:
        names = self._folder.names()
        current = next(
            (
                name.removeprefix(_COPY_MARKER)
                for name in names
                if name.startswith(_COPY_MARKER)
            ),
            None,
        )
        if names and not current:
            raise FileExistsError(
                f"{self._folder.path} holds files that no export wrote. Choose another path."
            )
        return current


def remove_folders_created_this_run(folders: Iterable[Folder]) -> list[str]:
    """Delete any of ``folders`` created by the current run and return the paths of the rest."""
    return [folder.path for folder in folders if not folder.remove_if_own()]


def _label_suffix(label: str | None) -> str:
    if label and not re.fullmatch(r"[\w.-]+", label):
        raise ValueError(
            f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )
    return f"-{label}" if label else ""
