"""Read and write small control files (schemas, markers) on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A path on shared storage, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def absolute(self) -> SharedPath:
        """Return the fully qualified path, including its scheme, so that all readers resolve it consistently."""
        file_system, path = self._resolve()
        return SharedPath(self.spark, file_system.makeQualified(path).toString())

    def names(self) -> list[str]:
        """List sorted entry names, skipping hidden (in-progress) files. Empty if the directory does not exist."""
        return sorted(
            name
            for entry in self._entries()
            if not (name := entry.getPath().getName()).startswith(".")
        )

    def count(self) -> int:
        """Count the files and subdirectories in this directory."""
        return len(self._entries())

    def find(self, pattern: str) -> list[str]:
        """Recursively find directories and non-empty files whose names match a glob pattern."""
        file_system, _ = self._resolve()
        paths, glob_prefix = [], self
        while len(file_system.globStatus((glob_prefix / "*")._resolve()[1]) or ()):
            matches = file_system.globStatus((glob_prefix / pattern)._resolve()[1])
            paths += [
                entry.getPath().toString()
                for entry in matches
                if entry.isDirectory() or entry.getLen()
            ]
            glob_prefix /= "*"
        return paths

    def read_json(self) -> dict | None:
        """Parse a JSON control file. Returns None if the file is missing, truncated or otherwise malformed."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except ValueError:
            return None
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Replace the file atomically by writing to a temporary file and renaming it."""
        file_system, path = self._resolve()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        write_path = (
            hadoop.Path(path.getParent(), f".{uuid.uuid4().hex}.tmp") if text else path
        )
        stream = file_system.create(write_path, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        # A plain rename overwrites an existing file only on some file systems.
        if text and not file_system.rename(write_path, path):
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                file_system.getUri(), file_system.getConf()
            )
            context.rename(write_path, path, options)

    def delete(self) -> None:
        """Delete the path recursively. Intended for scratch directories created by this run."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def delete_on_exit(self) -> None:
        """Schedule the path for deletion when the Spark application exits."""
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)

    def _entries(self):
        file_system, path = self._resolve()
        return file_system.listStatus(path) if file_system.exists(path) else []

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        file_system = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        # Bypass local checksums: Hadoop stores them in a sidecar file, and two files cannot be replaced atomically.
        is_local = file_system.getUri().getScheme() == "file"
        return (file_system.getRawFileSystem() if is_local else file_system), path
