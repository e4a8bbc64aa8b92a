"""A log of commits in a folder: small JSON files, each there as a whole or not at all.

Writers prepare their data first, where no reader looks, and then append one entry that
says where it lies. Files go through Hadoop's file systems, so the log works wherever
Spark can write.
"""

from __future__ import annotations

import json
import time
import uuid
from typing import Any

from pyspark.sql import SparkSession


class CommitLog:
    def __init__(self, spark: SparkSession, path: str):
        context = spark.sparkContext
        self._jvm = context._jvm
        self._folder = self._path(path)
        self._files = self._folder.getFileSystem(context._jsc.hadoopConfiguration())
        self._known: dict[str, dict[str, Any]] = {}

    def _path(self, *parts: Any) -> Any:
        return self._jvm.org.apache.hadoop.fs.Path(*parts)

    def move(self, folder: str, target: str) -> None:
        """Give a finished folder of data its lasting place, which must be free."""
        place = self._path(target)
        self._files.mkdirs(place.getParent())
        if self._files.exists(place) or not self._files.rename(self._path(folder), place):
            raise OSError(f"{folder} could not be moved to {target}")

    def entries(self) -> list[dict[str, Any]]:
        """All commits in the order in which they were made, those of other sessions included."""
        if self._files.exists(self._folder):
            for status in self._files.listStatus(self._folder):
                name = status.getPath().getName()
                if name.endswith(".json") and name not in self._known:
                    self._known[name] = self._read(status.getPath())
        return [self._known[name] for name in sorted(self._known)]

    def _read(self, path: Any) -> dict[str, Any]:
        stream = self._files.open(path)
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def append(self, entry: dict[str, Any]) -> None:
        """Add a commit after all others. The entry gets its name only once it is written in full."""
        self.entries()
        latest = max((int(name.split("-")[0]) for name in self._known), default=0)
        name = f"{max(time.time_ns(), latest + 1):020d}-{uuid.uuid4().hex[:8]}.json"
        draft = self._path(self._folder, f"_{name}.draft")
        stream = self._files.create(draft, False)
        stream.write(json.dumps(entry).encode())
        stream.close()
        if not self._files.rename(draft, self._path(self._folder, name)):
            raise OSError(f"commit {name} could not be written")
        self._known[name] = entry
