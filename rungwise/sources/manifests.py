"""JSON metadata files and versioned manifests that track the current data directories.

Output is always written to a new directory and becomes visible once a manifest references it.
Renaming the manifest into place is the only step readers can observe, so a job that fails at any
point leaves the previous state intact. Each root directory supports one writer at a time.
"""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has published first."""


class Folder:
    """A root directory on any file system Spark can access. All paths are relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._files = self._path("").getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _path(self, relative_path: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{relative_path}")

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names_in(self, path: str) -> list[str]:
        statuses = self._files.listStatus(self._path(path))
        return sorted(status.getPath().getName() for status in statuses)

    def read_json(self, path: str) -> dict:
        stream = self._files.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: dict) -> None:
        """Write a JSON file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> None:
        """Move a file or directory, failing if the destination already exists."""
        if self.exists(dst) or not self._files.rename(self._path(src), self._path(dst)):
            raise ConcurrentWriteError(f"{self.root}/{src} could not become {dst}")


class Manifests(Folder):
    """Versioned manifests stored under ``root/_manifests``."""

    def latest_version(self) -> int:
        """Return the latest version, or 0 if there is none.

        Versions are contiguous, so an exponential search avoids a large directory listing.
        """
        latest, step = 0, 1
        while step:
            if self.exists(_manifest_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def load(self, version: int) -> dict:
        """Read the manifest for the given version."""
        return self.read_json(_manifest_path(version))

    def publish(self, version: int, manifest: dict) -> None:
        """Publish ``manifest`` as the given version, which must not already exist."""
        staging_path = f"_manifests/draft-{uuid4().hex}"
        self.write_json(staging_path, manifest)
        self.rename(staging_path, _manifest_path(version))


def _manifest_path(version: int) -> str:
    return f"_manifests/{version:012d}.json"
