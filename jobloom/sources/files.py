"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(folder: str, *segments: str) -> str:
    """Append path ``segments`` to ``folder``."""
    return "/".join([str(folder).rstrip("/"), *segments])


class FileStore:
    """Hadoop FileSystem wrapper for ``location``. Use it for listings and small control files, never for table data."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(str(location)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, location: str) -> bool:
        return self._fs.exists(self._path(location))

    def any_match(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        return bool(self._fs.globStatus(self._path(pattern)))

    def file_size(self, location: str) -> int | None:
        """Return the file size in bytes, or None if ``location`` is a folder."""
        status = self._fs.getFileStatus(self._path(location))
        return status.getLen() if status.isFile() else None

    def folder_size(self, folder: str) -> int:
        """Return the total size in bytes of all files under ``folder``."""
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def qualified(self, location: str) -> str:
        """Return the fully qualified URI of ``location``, which resolves the same way in any session."""
        return self._fs.makeQualified(self._path(str(location))).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path(folder))
        )
        if not paths:
            return []
        # One Py4J call per entry is slow for large listings, so fetch all paths as one string: "{path,path,...}".
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(
            f",{listing[1:-1]}".split(
                f",{join_path(paths[0].getParent().toString(), '')}"
            )[1:]
        )

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def read_text(self, location: str) -> str:
        stream = self._fs.open(self._path(location))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, location: str, text: str) -> None:
        _write_and_close(self._fs.create(self._path(location)), text)

    def swap_text(self, location: str, text: str) -> None:
        """Atomically replace a file's contents so that readers never see a partial write."""
        hadoop = self._jvm.org.apache.hadoop.fs
        temp_path = self._path(f"{location}.{uuid.uuid4().hex}")
        target = self._path(location)
        # Bypass local checksums: they are stored in a sidecar file that cannot be replaced atomically with the data.
        fs = (
            self._fs.getRawFileSystem()
            if self._fs.getUri().getScheme() == "file"
            else self._fs
        )
        _write_and_close(fs.create(temp_path), text)
        if not fs.rename(temp_path, target):
            options = self._gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
                temp_path, target, options
            )

    def rename(self, source: str, target: str) -> None:
        """Rename a file, raising ``FileExistsError`` if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove_own_folder(self, folder: str) -> None:
        """Recursively delete ``folder``. Use only for uniquely named folders the caller created during this run."""
        self._fs.delete(self._path(folder), True)


def _write_and_close(stream: JavaObject, text: str) -> None:
    try:
        stream.write(text.encode())
    finally:
        stream.close()
