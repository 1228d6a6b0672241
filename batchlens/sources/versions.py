"""Versioned output directories for results that a job replaces repeatedly."""

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from batchlens.sources import files

_COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{10})-[0-9a-f]{32}")


class Version(NamedTuple):
    number: int
    path: str
    notes: dict

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class VersionedFolder:
    """Stores results as numbered versions instead of overwriting them in place.

    Each version is written to a new subdirectory and is visible only once its commit marker exists,
    so a job that fails mid-write leaves the previous version current. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: list[Version] = []

    def newest_first(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in reversed(files.list_names(self.spark, self.path)):
            match = _VERSION_NAME_PATTERN.fullmatch(name)
            marker_path = f"{self.path}/{name}/{_COMMIT_MARKER}"
            if match and files.exists(self.spark, marker_path):
                notes = json.loads(files.read_text(self.spark, marker_path))
                yield Version(int(match[1]), f"{self.path}/{name}", notes)

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def next_number(self) -> int:
        latest = self.latest()
        return latest.number + 1 if latest else 0

    @contextmanager
    def commit(self, version_number: int, **notes) -> Iterator[str]:
        """Yield a new version's directory, and commit it if the block exits without error."""
        staged = self.draft(version_number)
        yield staged.path
        self.finish(staged, **notes)

    def draft(self, version_number: int) -> Version:
        """Return a staged version to write to. It is not visible until :meth:`finish` commits it."""
        return Version(
            version_number, f"{self.path}/v{version_number:010d}-{uuid.uuid4().hex}", {}
        )

    def finish(self, staged: Version, **notes) -> None:
        files.write_text(
            self.spark, f"{staged.path}/{_COMMIT_MARKER}", json.dumps(notes)
        )
        self._written.append(staged)

    def publish(self, df: DataFrame, **notes) -> None:
        """Commit ``df`` as the current version, retaining the previous one for active readers."""
        version_number = self.next_number()
        with self.commit(version_number, **notes) as version_dir:
            df.write.parquet(version_dir)
        self.discard_before(version_number - 1)

    def read(self) -> DataFrame:
        """Read the latest version. If it has several tables, its metadata names the ``main`` one."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"Nothing has been published in {self.path}.")
        return self.spark.read.parquet(f"{latest.path}/{latest.notes.get('main', '')}")

    def discard_before(self, version_number: int) -> None:
        self.discard(lambda version: version.number < version_number)

    def discard(self, is_outdated: Callable[[Version], bool]) -> None:
        """Delete outdated versions written by this instance, never those from earlier runs."""
        for version in list(filter(is_outdated, self._written)):
            files.delete(self.spark, version.path)
            self._written.remove(version)
