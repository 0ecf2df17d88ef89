"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import hashlib
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. All names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the named file or directory exists. Defaults to this directory."""
        return self._files.exists(self._locate(name))

    def is_file(self, name: str) -> bool:
        """Return whether ``name`` is a regular file."""
        return self._files.isFile(self._locate(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted basenames of all paths matching a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching basename, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if len(matches) else None

    def data_files(self, name: str) -> dict[str, str]:
        """Return the file paths Spark would read under ``name``, keyed by a hash of path, size and mtime."""
        paths_by_hash = {}
        pending_paths = [self._locate(name)]
        while pending_paths:
            for status in self._files.listStatus(pending_paths.pop()):
                path = status.getPath()
                path_str = path.toString()
                if path_str.rpartition("/")[2].startswith(("_", ".")):
                    continue
                if status.isDirectory():
                    pending_paths.append(path)
                else:
                    fingerprint = (
                        f"{path_str} {status.getLen()} {status.getModificationTime()}"
                    )
                    paths_by_hash[
                        hashlib.sha256(fingerprint.encode()).hexdigest()[:24]
                    ] = path_str
        return paths_by_hash

    def set_aside(self, name: str, subdir: str) -> None:
        """Move a file or directory into ``subdir``."""
        self._files.mkdirs(self._locate(subdir))
        if not self._files.rename(self._locate(name), self._locate(f"{subdir}/{name}")):
            raise OSError(f"{self.path}/{name} couldn't be moved into {subdir}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        target_path = self._locate(name)
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def _matches(self, pattern: str):
        return self._files.globStatus(self._locate(pattern)) or []

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class StagingFolder(Folder):
    """A subdirectory with a newly generated unique name, which makes it the only kind that is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def discard(self) -> None:
        """Delete the directory and everything this run has written to it."""
        self._files.delete(self._locate(""), True)
