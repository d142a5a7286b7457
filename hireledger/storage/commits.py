"""Atomic commits for tables stored as plain folders of files.

Every Spark write goes to a new folder. A versioned JSON manifest then lists the folders that make
up each table. Readers use the latest version, so changes become visible atomically and the output
of a failed run is never read. Nothing is overwritten or deleted.
"""

import json
import threading
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from hireledger.storage.files import FileSystem

# Matches folder names from ``Commit.new_folder``: a version and a random suffix.
FOLDER_GLOB = "[0-9]" * 10 + "-" + "[0-9a-f]" * 12

# HDFS rejects a rename onto an existing file, but the local file system doesn't. This lock prevents
# streams in the same application from publishing the same version on any file system.
_PUBLISH_LOCK = threading.Lock()


class ConcurrentChangeError(RuntimeError):
    """Another writer committed first. Nothing was changed, and the job is safe to retry."""


@dataclass
class Commit:
    """A versioned manifest of table folders, input progress and row counts."""

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    counts: dict[str, dict[str, int]] = field(default_factory=dict)

    def successor(self) -> "Commit":
        """Return a draft of the next commit with a copy of this one's folders and progress."""
        folders = {name: list(paths) for name, paths in self.folders.items()}
        return Commit(self.version + 1, folders, dict(self.progress))

    def rebased(self, old_prefix: str, new_prefix: str) -> "Commit":
        """Return a copy with ``old_prefix`` replaced by ``new_prefix`` in the folder paths."""
        folders = {
            name: [
                (
                    new_prefix + path.removeprefix(old_prefix)
                    if path.startswith(old_prefix)
                    else path
                )
                for path in paths
            ]
            for name, paths in self.folders.items()
        }
        return replace(self, folders=folders)

    def new_folder(self, parent: str) -> str:
        """Generate a unique path under ``parent``. Paths sort by commit version."""
        return f"{parent}/{self.version:010d}-{uuid.uuid4().hex[:12]}"


def parse_folder_version(folder: str) -> int:
    """Extract the commit version from a path generated by ``Commit.new_folder``."""
    return int(folder.rsplit("/", 1)[1].split("-")[0])


class CommitLog:
    """The commit log for the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        self._latest = Commit()

    def latest(self) -> Commit:
        """Return the latest commit, or an empty one if nothing has been committed."""
        version, stride = self._latest.version, 1
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        while stride:
            if self._files.exists(self._file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._latest.version:
            self._latest = self.read(version)
        return self._latest

    def read(self, version: int) -> Commit:
        """Read the commit for ``version``. Versions start at 1."""
        commit = Commit(**json.loads(self._files.read_text(self._file(version))))
        return commit.rebased("./", f"{self.root}/")

    def publish(self, commit: Commit) -> None:
        """Publish ``commit``, raising ``ConcurrentChangeError`` if its version already exists."""
        # Store paths under the root as relative paths so that the root can be moved or copied.
        text = json.dumps(asdict(commit.rebased(f"{self.root}/", "./")), indent=1)
        temp_path = commit.new_folder(f"{self.root}/_commits") + ".draft"
        try:
            with _PUBLISH_LOCK:
                self._files.publish_text(self._file(commit.version), temp_path, text)
        except FileExistsError as error:
            raise ConcurrentChangeError(
                f"{self.root} was changed by another writer"
            ) from error

    def _file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"
