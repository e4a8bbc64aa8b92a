"""Writing one text file for each row, so that a failed task leaves no partial file.

Tasks write drafts under names of their own. Only after all tasks have ended are the
drafts moved to their places; after a failure they are removed. Files go through
``pyarrow.fs``: local folders, HDFS and object stores (``s3a://`` is opened as ``s3://``).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType


def _opened(root: str) -> tuple[fs.FileSystem, str]:
    root = root.replace("s3a://", "s3://", 1)
    scheme, _, path = root.partition(":")
    if scheme == "file" or "://" not in root:
        return fs.LocalFileSystem(), "/" + (path if scheme == "file" else root).lstrip("/")
    return fs.FileSystem.from_uri(root)


@dataclass
class Drafts(WriterCommitMessage):
    """Files that a task has written: the draft's name and the place it is meant for."""

    files: list[tuple[str, str]]


class TextFileWriter(DataSourceWriter):
    def __init__(self, root: str):
        self.root, self.drafts = root.rstrip("/"), f"_drafts-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[Row]) -> Drafts:
        files, root = _opened(self.root)
        written = []
        files.create_dir(f"{root}/{self.drafts}", recursive=True)
        for row in iterator:
            draft = f"{root}/{self.drafts}/{uuid.uuid4().hex}"
            with files.open_output_stream(draft) as out:
                out.write((row["text"] or "").encode("utf-8"))
            written.append((draft, row["path"]))
        return Drafts(written)

    def commit(self, messages: list[Drafts | None]) -> None:
        files, root = _opened(self.root)
        for draft, path in (file for message in messages if message for file in message.files):
            files.create_dir(f"{root}/{path}".rsplit("/", 1)[0], recursive=True)
            files.move(draft, f"{root}/{path}")
        self._clear(files, root)

    def abort(self, messages: list[Drafts | None]) -> None:
        self._clear(*_opened(self.root))

    def _clear(self, files: fs.FileSystem, root: str) -> None:
        """Remove this write's own drafts."""
        if files.get_file_info(f"{root}/{self.drafts}").type != fs.FileType.NotFound:
            files.delete_dir(f"{root}/{self.drafts}")


class TextFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "starloom_text_files"

    def schema(self) -> str:
        return "path string, text string"

    def writer(self, schema: StructType, overwrite: bool) -> TextFileWriter:
        return TextFileWriter(self.options["path"])


def write_text_files(texts: DataFrame, root: str) -> None:
    """Write the ``text`` of each row as UTF-8 to ``<root>/<path>``; NULL text gives an empty file."""
    texts.sparkSession.dataSource.register(TextFiles)
    texts.select("path", "text").write.format(TextFiles.name()).mode("append").save(root)
