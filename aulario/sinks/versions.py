"""Atomic output replacement using versioned subfolders.

Overwriting a folder deletes the old data before the new data exists. Instead, each write goes to a
new numbered subfolder and is committed only once Spark writes its ``_SUCCESS`` marker. If the
application crashes, the last committed version stays current and readers never see partial output.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrameWriter

from aulario.storage import Folder

_LABEL = "[A-Za-z0-9][A-Za-z0-9_-]*"
_VERSION_NAME = re.compile(rf"v([0-9]+)\.(full|part|from[0-9]+)(?:\.({_LABEL}))?")

FULL, PART = "full", "part"


@dataclass(frozen=True)
class Version:
    """A single write: a ``full`` snapshot, an incremental ``part``, or a ``from<N>`` compaction of versions N onward."""

    number: int
    kind: str
    label: str | None

    @property
    def name(self) -> str:
        name = f"v{self.number:06d}.{self.kind}"
        return name if self.label is None else f"{name}.{self.label}"

    @property
    def first_number(self) -> int:
        """The number of the oldest write that this version covers."""
        if self.kind == PART:
            return self.number
        return 0 if self.kind == FULL else int(self.kind.removeprefix("from"))


def validate_label(label: str) -> str:
    """Return ``label`` if it is safe to use in a folder name; otherwise raise ``ValueError``."""
    if not re.fullmatch(_LABEL, label):
        raise ValueError(
            f"{label!r} must be letters and digits, with '-' or '_' between them"
        )
    return label


def _started(folder: Folder) -> list[Version]:
    matches = filter(None, map(_VERSION_NAME.fullmatch, folder.names()))
    versions = [Version(int(match[1]), match[2], match[3]) for match in matches]
    return sorted(versions, key=lambda version: version.number, reverse=True)


def iter_complete_versions(
    folder: Folder, label: str | None = None
) -> Iterator[Version]:
    """Yield the committed versions in ``folder``, newest first, optionally filtered by ``label``."""
    for version in _started(folder):
        if label in (None, version.label) and folder.holds(f"{version.name}/_SUCCESS"):
            yield version


def list_live_versions(folder: Folder) -> list[Version]:
    """List the versions in the current snapshot, oldest first, without accessing superseded ones."""
    live_versions = []
    for version in _started(folder):
        if (
            not live_versions or version.number < live_versions[-1].first_number
        ) and folder.holds(f"{version.name}/_SUCCESS"):
            live_versions.append(version)
    return live_versions[::-1]


def list_older_version_paths(folder: Folder, version_name: str) -> list[str]:
    """List the paths of all versions older than ``version_name``."""
    all_versions = _started(folder)
    (number,) = (
        version.number for version in all_versions if version.name == version_name
    )
    return [
        (folder / version.name).path
        for version in all_versions
        if version.number < number
    ]


def superseded_paths(folder: Folder) -> list[str]:
    """List the paths of stored table versions that a retention job may delete.

    A version's name records that its batch was applied. The latest batch's version is never listed,
    since a stream may replay it at any time. Retain the others for as long as their batches could be resent.
    """
    live_versions = list_live_versions(folder)
    if not live_versions:
        return []
    latest_batch_version = next(
        (version for version in iter_complete_versions(folder) if version.label), None
    )
    older_versions = (
        version
        for version in _started(folder)
        if version.number < live_versions[-1].number
    )
    return [
        (folder / version.name).path
        for version in older_versions
        if version not in (*live_versions, latest_batch_version)
    ]


def write_version(
    folder: Folder, writer: DataFrameWriter, label: str | None, kind: str
) -> str:
    """Write the next version using ``writer`` and return its path. Concurrent writers aren't supported."""
    number = max((version.number for version in _started(folder)), default=0) + 1
    version = Version(number, kind, None if label is None else validate_label(label))
    path = (folder / version.name).path
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(path)
    return (folder / version.name).mark_as_own().path


def replace_output(
    folder: Folder, writer: DataFrameWriter, label: str | None = None
) -> str:
    """Replace the output with a full snapshot from ``writer`` and return its path.

    The write is skipped if the latest version is a full snapshot with the same ``label``, as in a retried run.
    """
    latest = next(iter_complete_versions(folder), None)
    if (
        label is not None
        and latest is not None
        and latest.kind == FULL
        and latest.label == label
    ):
        return (folder / latest.name).path
    return write_version(folder, writer, label, FULL)
