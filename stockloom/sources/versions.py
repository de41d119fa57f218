"""Atomic replacement of a multi-file table or release.

Each version is written to its own folder, which is never moved or modified. It becomes visible
when a small commit file pointing to it is renamed into ``_commits``. A job that fails before that
rename has no visible effect, and readers of earlier versions are never affected.
"""

import json
import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

from stockloom.sources import markers

_VERSION_DIR_PATTERN = re.compile("([0-9]+)-[0-9a-f]+")
_COMMIT_FILE_PATTERN = re.compile(r"([0-9]+)\.json")


class ConcurrentCommitError(RuntimeError):
    """Another job committed a version while this one was being prepared."""


class Version(NamedTuple):
    """A version's number (starting at 1), folder path and writer-supplied metadata."""

    number: int
    path: str
    notes: dict


class VersionLog:
    """The commit log for ``<folder>/<name>``. The highest-numbered commit is the current version."""

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self.spark = spark
        self.folder, self.name = folder, name
        self.path = markers.child_path(folder, name)

    def numbers(self) -> list[int]:
        names = markers.list_child_names(self.spark, f"{self.path}/_commits")
        return sorted(
            int(match[1])
            for match in map(_COMMIT_FILE_PATTERN.fullmatch, names)
            if match
        )

    def get(self, number: int | None = None) -> Version:
        """Return the given version, defaulting to the current one."""
        numbers = [n for n in self.numbers() if number in (None, n)]
        if not numbers:
            raise FileNotFoundError(f"{self.path} has no version {number or 'yet'}")
        metadata = json.loads(markers.read_text(self.spark, self._record(numbers[-1])))
        return Version(numbers[-1], f"{self.path}/{metadata.pop('folder')}", metadata)

    def begin(self) -> Version:
        """Start the next version with a unique output path. It is not visible until ``commit``."""
        markers.claim_output_path(self.spark, self.folder, self.name)
        number = max(self.numbers(), default=0) + 1
        return Version(number, f"{self.path}/{number:06d}-{uuid.uuid4().hex[:12]}", {})

    def commit(self, version: Version) -> None:
        """Make a version current, failing if another job has already committed the same number."""
        commit_path = self._record(version.number)
        staging_path = markers.new_staging_path(self.folder, self.name)
        metadata = {"folder": version.path.rpartition("/")[2], **version.notes}
        markers.write_text(
            self.spark, staging_path, json.dumps(metadata, indent=1, default=str)
        )
        try:
            markers.move(self.spark, staging_path, commit_path)
        except OSError as error:
            if markers.path_exists(self.spark, commit_path):
                raise ConcurrentCommitError(
                    f"Another job has written {commit_path}"
                ) from error
            raise

    def expirable(self, keep: int) -> list[str]:
        """List the folders not referenced by the latest ``keep`` versions, without deleting them.

        Folders of failed or rejected jobs are included once another job commits their number.
        """
        numbers = self.numbers()
        retained_paths = {self.get(number).path for number in numbers[-max(keep, 1) :]}
        matches = filter(
            None,
            map(
                _VERSION_DIR_PATTERN.fullmatch,
                markers.list_child_names(self.spark, self.path),
            ),
        )
        candidate_paths = {
            f"{self.path}/{match[0]}" for match in matches if int(match[1]) in numbers
        }
        return sorted(candidate_paths - retained_paths)

    def _record(self, number: int) -> str:
        return f"{self.path}/_commits/{number:06d}.json"
