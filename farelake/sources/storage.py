"""File operations on local, HDFS and object store paths via the Hadoop FileSystem API."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@dataclass(frozen=True, order=True)
class StoredFile:
    """File metadata from a directory listing. `modified` is in epoch milliseconds."""

    path: str
    size: int
    modified: int


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rpartition("/")[2]


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Storage:
    """Wrapper around the Hadoop file systems available to a Spark session."""

    def __init__(self, spark: SparkSession):
        self._io = spark._jvm.java.io
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as it appears in listings."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def arrow_uri(self, path: str) -> str:
        """Convert a path to a PyArrow file system URI for use in Python tasks."""
        return quote(self.qualified(path), ":/@").replace("s3a://", "s3://", 1)

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        fs, hadoop_path = self._resolve(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def folder_size(self, folder: str) -> int:
        """Return the total size in bytes of all files under `folder`."""
        fs, hadoop_path = self._resolve(folder)
        return fs.getContentSummary(hadoop_path).getLength()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def files(self, folder: str, suffix: str = "") -> list[StoredFile]:
        """List the files directly in `folder` that end with `suffix`, sorted by name."""
        return sorted(
            StoredFile(path, status.getLen(), status.getModificationTime())
            for path, status in self._entries(folder)
            if path.endswith(suffix) and status.isFile()
        )

    def folders(self, folder: str) -> list[str]:
        """List the paths of the immediate subdirectories of `folder`, sorted by name."""
        return sorted(
            path for path, status in self._entries(folder) if status.isDirectory()
        )

    def _entries(self, folder: str) -> list[tuple[str, Any]]:
        fs, hadoop_path = self._resolve(folder)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return [(status.getPath().toString(), status) for status in statuses]

    def first_line(self, path: str) -> tuple[int, str | None]:
        """Return the 0-based index and text of a UTF-8 file's first line with non-space content."""
        fs, hadoop_path = self._resolve(path)
        stream_reader = self._io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
        with closing(self._io.BufferedReader(stream_reader)) as reader:
            lines = (
                line.removeprefix(BYTE_ORDER_MARK)
                for line in iter(reader.readLine, None)
            )
            return next(
                (entry for entry in enumerate(lines) if entry[1].strip(" ")), (0, None)
            )

    def move(self, source: str, target: str) -> None:
        """Move a fully written file to `target`, overwriting any existing file."""
        fs, source_path = self._resolve(source)
        target_path = self._path_class(target)
        fs.mkdirs(target_path.getParent())
        if fs.getScheme() == "file":
            # Use the raw local file system to avoid leaving a checksum file next to the target.
            if not fs.getRawFileSystem().rename(source_path, target_path):
                raise OSError(f"Could not move {source} to {target}")
            return
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = rename_enum.values()[:1]
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._settings)
        context.rename(source_path, target_path, options)

    def _new_folder(self, parent: str, prefix: str) -> tuple[str, Any, Any]:
        folder = f"{parent}/{prefix}{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(folder)
        fs.mkdirs(hadoop_path)
        return folder, fs, hadoop_path

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a new directory under `parent`, hidden from readers and deleted after the block."""
        folder, fs, hadoop_path = self._new_folder(parent, "_writing-")
        try:
            yield folder
        finally:
            fs.delete(hadoop_path, True)

    @contextmanager
    def recovery_folder(self, parent: str) -> Iterator[str]:
        """Yield a new directory under `parent` that is deleted only if the block succeeds."""
        folder, fs, hadoop_path = self._new_folder(parent, "")
        yield folder
        fs.delete(hadoop_path, True)

    def folder_until_exit(self, parent: str, prefix: str) -> str:
        """Create a directory under `parent` that is deleted on application exit."""
        folder, fs, hadoop_path = self._new_folder(parent, prefix)
        fs.deleteOnExit(hadoop_path)
        return folder

    def read_json(self, path: str, default: Any = None) -> Any:
        """Parse a single-line JSON file, or return `default` if it does not exist."""
        return json.loads(self.first_line(path)[1]) if self.exists(path) else default

    def write_json(self, path: str, value: Any) -> None:
        """Write a small JSON file atomically, so that a crash never leaves a partial file."""
        with self.temporary_folder(path.rpartition("/")[0]) as temp_dir:
            temp_path = f"{temp_dir}/draft.json"
            fs, hadoop_path = self._resolve(temp_path)
            with closing(fs.create(hadoop_path)) as stream:
                stream.write(bytearray(json.dumps(value), "utf-8"))
            self.move(temp_path, path)
