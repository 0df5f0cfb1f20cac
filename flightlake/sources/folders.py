"""Versioned output directories with atomic commits.

Each write goes to a new subdirectory and becomes visible only once a commit file references it. Commits alternate
between two files, so an interrupted commit leaves the previous one intact. Renames are avoided because they are not
atomic on object stores.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from flightlake.session import resolve_hadoop_path

COMMIT_MARKER = "_published"

CommitMetadata = Mapping[str, Any]

# Exceptions raised when reading a file that is still being written.
_INCOMPLETE_WRITE_ERRORS = (
    "FileNotFoundException",
    "EOFException",
    "ChecksumException",
)


class Version(NamedTuple):
    """A committed write, with the metadata accumulated over all commits up to and including it."""

    number: int
    path: str
    notes: CommitMetadata


class VersionedFolder:
    """A directory on any Hadoop file system with one subdirectory per write. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark

    def latest(self) -> Version | None:
        commits = [commit for commit in map(self._read, (0, 1)) if commit is not None]
        if commits == [{}, {}]:
            raise RuntimeError(
                f"Neither file in {self.path}/{COMMIT_MARKER} can be read."
            )
        versions = (
            Version(c["number"], f"{self.path}/{c['folder']}", c["notes"])
            for c in commits
            if c
        )
        return max(versions, default=None)

    @contextmanager
    def new_version(self, metadata: CommitMetadata | None = None) -> Iterator[str]:
        """Yield an output path and commit it if the block exits without an error.

        ``metadata`` is read only at commit time and overrides earlier metadata with the same keys.
        """
        previous = self.latest()
        version_number, previous_metadata = (
            (previous.number + 1, previous.notes) if previous else (1, {})
        )
        version_dir = f"write={version_number:08d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{version_dir}"

        if self.latest() != previous:
            raise RuntimeError(
                f"Another job wrote to {self.path} in the meantime; run this one again."
            )
        commit = {
            "number": version_number,
            "folder": version_dir,
            "notes": {**previous_metadata, **(metadata or {})},
        }
        fs, hadoop_path = resolve_hadoop_path(
            self._spark, f"{self.path}/{COMMIT_MARKER}/{version_number % 2}.json"
        )
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(json.dumps(commit).encode())

    def _read(self, slot: int) -> CommitMetadata | None:
        """Read one of the two commit files. Return None if it is missing, or an empty dict if it is incomplete."""
        fs, hadoop_path = resolve_hadoop_path(
            self._spark, f"{self.path}/{COMMIT_MARKER}/{slot}.json"
        )
        if not fs.exists(hadoop_path):
            return None
        try:
            with closing(fs.open(hadoop_path)) as stream:
                return json.loads(stream.readAllBytes())
        except ValueError:
            return {}
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                not in _INCOMPLETE_WRITE_ERRORS
            ):
                raise
            return {}
