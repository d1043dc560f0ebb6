"""Directory listings and small metadata files on any Hadoop-compatible file system."""

import dataclasses
import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path_class(self.path).getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified URI, as it appears in the file paths Spark reports."""
        return self._files.makeQualified(self._path_class(self.path)).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in ``subfolder``, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        statuses = self._files.listStatus(self._child(subfolder))
        return sorted(status.getPath().getName() for status in statuses)

    def files(self, subfolder: str) -> Iterator[str]:
        """Recursively yield the paths of all files under ``subfolder``, relative to it."""
        for name in self.names(subfolder):
            if self._files.getFileStatus(
                self._child(f"{subfolder}/{name}")
            ).isDirectory():
                yield from (
                    f"{name}/{file}" for file in self.files(f"{subfolder}/{name}")
                )
            else:
                yield name

    def last_byte(self, name: str) -> bytes:
        """Return the last byte of a file, or empty bytes if the file is empty."""
        size = self._files.getFileStatus(self._child(name)).getLen()
        stream = self._files.open(self._child(name))
        try:
            stream.seek(max(size - 1, 0))
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Atomically create a JSON file, failing if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self.has(new_name) or not self._files.rename(self._child(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique temporary folder path under ``parent``, deleting only that folder on exit."""
    folder = Folder(spark, parent)
    name = f"scratch-{uuid.uuid4().hex}"
    try:
        yield f"{folder.path}/{name}"
    finally:
        folder._files.delete(folder._child(name), True)


def pin_settings(spark: SparkSession, path: str, **settings) -> None:
    """Record an output folder's settings on first use and reject different ones on later runs.

    Resuming with a different cutoff or different rules would mix incompatible results.
    """

    def to_serializable(value):
        return (
            dataclasses.asdict(value) if dataclasses.is_dataclass(value) else str(value)
        )

    folder = Folder(spark, path)
    requested = json.loads(json.dumps(settings, default=to_serializable))
    if not folder.has("_settings.json"):
        folder.create_json("_settings.json", requested)
    elif (pinned := folder.read_json("_settings.json")) != requested:
        raise ValueError(
            f"{path} was begun with {pinned}; other settings need a new output folder"
        )


class VersionLog:
    """Versioned JSON records under ``_versions``. The latest describes a folder's current state."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._newest: dict = {}

    def newest(self) -> dict:
        """Return the latest record, including its ``version``, or an empty dict if there is none.

        Versions are contiguous, so an exponential search finds it in a few existence checks.
        """
        version = cached_version = self._newest.get("version", 0)
        step = 1
        while step:
            if self.folder.has(self._file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != cached_version:
            self._newest = self.folder.read_json(self._file(version))
        return self._newest

    def add(self, record: dict, after: int | None = None) -> None:
        """Commit the next version. Fail if ``after`` is given and is no longer the latest."""
        version = (self.newest().get("version", 0) if after is None else after) + 1
        record = {**record, "version": version}
        self.folder.create_json(self._file(version), record)
        self._newest = record

    @staticmethod
    def _file(version: int) -> str:
        return f"_versions/{version:08d}.json"
