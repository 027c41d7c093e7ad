"""Write each row of a table as a file of its own.

    write_files(files, folder)

`files` has the columns `path` and `content`. A file lies at its path below `root`
and replaces an earlier one. It is written under another name first and then
moved, so a file is whole or absent, whatever happens to its task. Folders
may be local or in any store that pyarrow's file systems reach.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from pawline.sources.feature_files import read_feature_folder


@dataclass
class Written(WriterCommitMessage):
    """How many files a task wrote."""

    files: int


class FilePerRowWriter(DataSourceArrowWriter):
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        # Made here once: a task that outlives its job finds it gone, and writes nothing.
        self.unfinished = f"{self.root}/_unfinished-{uuid.uuid4().hex}"
        system, folder = self._place(self.unfinished)
        system.create_dir(folder)

    def _place(self, path: str) -> tuple[fs.FileSystem, str]:
        # Hadoop writes local paths with one slash, which is no URI elsewhere.
        return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = self._place(self.root)
        part = f"{self._place(self.unfinished)[1]}/{uuid.uuid4().hex}"
        folders, n = set(), 0
        for batch in iterator:
            for path, content in zip(batch.column("path"), batch.column("content")):
                target = f"{root}/{path.as_py().lstrip('/')}"
                with system.open_output_stream(part) as out:
                    out.write(content.as_buffer())
                folder = target.rpartition("/")[0]
                if folder not in folders:
                    system.create_dir(folder)
                    folders.add(folder)
                system.move(part, target)
                n += 1
        return Written(n)

    def _remove_unfinished(self) -> None:
        system, folder = self._place(self.unfinished)
        if system.get_file_info(folder).type == fs.FileType.Directory:
            system.delete_dir(folder)

    def commit(self, messages: list[Written | None]) -> None:
        self._remove_unfinished()

    def abort(self, messages: list[Written | None]) -> None:
        self._remove_unfinished()


class FilePerRow(DataSource):
    @classmethod
    def name(cls) -> str:
        return "one_file_per_row"

    def schema(self) -> str:
        return "path string, content string"

    def writer(self, schema: StructType, overwrite: bool) -> FilePerRowWriter:
        if {"path", "content"} - set(schema.names):
            raise ValueError("the columns path and content are needed")
        return FilePerRowWriter(self.options["root"])


def register(spark: SparkSession) -> None:
    """Make the format known to a session."""
    spark.dataSource.register(FilePerRow)


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write (path, content) rows as one file each below ``root``, and read them back."""
    register(files.sparkSession)
    files.write.format("one_file_per_row").mode("append").option("root", root).save()
    below = F.substring_index("path", root.rstrip("/").rpartition("/")[2], -1)
    return read_feature_folder(files.sparkSession, root, recursive=True).select(below.alias("path"), "content")
