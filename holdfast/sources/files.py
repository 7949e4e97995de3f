"""Small-file I/O and directory listing on any storage Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import json
import re
from typing import Any

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names_after(self, prefix: str) -> list[str]:
        """List the names of direct children that start with `prefix`, with the prefix removed."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = (
            status.getPath().toString()
            for status in self._files.globStatus(self._child(pattern)) or ()
        )
        return ["/".join(path.split("/")[-depth:]) for path in matches]

    def arrow_uri(self) -> str:
        """Return a `pyarrow.fs`-compatible URI for use in tasks, qualified with the file system Spark resolves."""
        return re.sub(
            "^s3[an]:",
            "s3:",
            self._files.makeQualified(self._root).toUri().toASCIIString(),
        )

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file, failing if it already exists."""
        temp_path = self._child(f"{name}.draft")
        target_path = self._child(name)
        if self._files.exists(target_path):
            raise FileExistsError(target_path.toString())
        stream = self._files.create(temp_path)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, target_path):
            raise OSError(f"cannot create {target_path.toString()}")

    def _child(self, name: str) -> Any:
        return self._path_class(self._root, name)
