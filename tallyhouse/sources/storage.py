"""File system helpers for any Hadoop-compatible storage. None of them moves table data."""

import uuid

from pyspark import SparkContext

# Write options that skip the _SUCCESS file, for output that readers already know to be complete.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class TemporaryFolder:
    """A new, uniquely named folder that is deleted on `discard` or at application exit."""

    def __init__(self, parent: str, prefix: str):
        self.location = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._made = _resolve_hadoop_path(self.location)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def discard(self) -> None:
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)


def exists(location: str) -> bool:
    file_system, path = _resolve_hadoop_path(location)
    return file_system.exists(path)


def is_file(location: str) -> bool:
    file_system, path = _resolve_hadoop_path(location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def size(location: str) -> int:
    """Return the total size in bytes of all files at or under a location."""
    file_system, path = _resolve_hadoop_path(location)
    return file_system.getContentSummary(path).getLength()


def qualify_path(location: str) -> str:
    """Return the fully qualified path (absolute, with its scheme), as Spark reports it."""
    file_system, path = _resolve_hadoop_path(location)
    return file_system.makeQualified(path).toString()


def glob(pattern: str) -> list[str]:
    file_system, path = _resolve_hadoop_path(pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def make_folder(location: str) -> None:
    file_system, path = _resolve_hadoop_path(location)
    file_system.mkdirs(path)


def write_text(location: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    file_system, path = _resolve_hadoop_path(location)
    temp_path = path.suffix(".draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, path):
        raise OSError(f"could not create {location}")


def read_text(location: str) -> str:
    file_system, path = _resolve_hadoop_path(location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_hadoop_path(location: str):
    context = SparkContext.getOrCreate()
    path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path
