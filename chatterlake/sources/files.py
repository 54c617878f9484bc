"""File utilities built on the Hadoop FileSystem API, so they work with any path that Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def count_row_groups(spark: SparkSession, path: str) -> int | None:
    """Return the number of row groups in a Parquet file, or ``None`` if the path is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.isDirectory(hadoop_path):
        return None
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return reader.readFooter(fs.getConf(), hadoop_path).getBlocks().size()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Raises ``OSError`` if ``new_path`` exists or the rename fails."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, new_path)[1]
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


class TemporaryFolder:
    """A new, uniquely named folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}_{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, including hidden ones."""
    fs, glob_path = _get_fs_and_path(spark, pattern)
    return _java_array_to_strings(
        spark,
        _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(fs.globStatus(glob_path)),
    )


def walk(spark: SparkSession, root: str) -> Iterator[tuple[str, list[str]]]:
    """Recursively yield ``(folder, file_names)`` pairs. Subfolder paths are relative to ``root`` and end in a slash.

    Unlike :func:`glob`, this supports any name, including names with colons. Yields nothing if ``root`` is missing.
    """
    stack = [""] if exists(spark, root) else []
    while stack:
        folder, file_names = stack.pop(), []
        fs, hadoop_path = _get_fs_and_path(spark, f"{root}/{folder}")
        statuses = fs.listStatus(hadoop_path)
        paths = _java_array_to_strings(
            spark, _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(statuses)
        )
        for path, status in zip(paths, _java_array_to_strings(spark, statuses)):
            name = path.rpartition("/")[2]
            if f"path={path}; isDirectory=true" in status:
                stack.append(f"{folder}{name}/")
            else:
                file_names.append(name)
        yield folder, file_names


def _java_array_to_strings(spark: SparkSession, array: JavaObject | None) -> list[str]:
    # Fetching one joined string from the JVM is much faster than making a Py4J call per file.
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(array)
        .mkString("\0")
        .split("\0")
        if array
        else []
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or ``None`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class FileBuilder:
    """A writer that appends text and the contents of other files to an open output stream."""

    def __init__(self, spark: SparkSession, stream: JavaObject):
        self._spark = spark
        self._stream = stream

    def write(self, text: str) -> None:
        """Append UTF-8 encoded text."""
        self._stream.write(text.encode())

    def copy(self, path: str, skip: int = 0) -> bool:
        """Append a file from byte offset ``skip``, using constant memory. Return whether any bytes were copied."""
        fs, hadoop_path = _get_fs_and_path(self._spark, path)
        if fs.getFileStatus(hadoop_path).getLen() <= skip:
            return False
        with closing(fs.open(hadoop_path)) as source:
            source.seek(skip)
            _get_hadoop_class(self._spark, "io.IOUtils").copyBytes(
                source, self._stream, _COPY_BUFFER_BYTES
            )
        return True


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[FileBuilder]:
    """Write to a temporary file and rename it to ``path``, so readers see either the old file or the new one."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.isDirectory(hadoop_path):
        raise IsADirectoryError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    try:
        with closing(fs.create(temp_path)) as stream:
            yield FileBuilder(spark, stream)
    except BaseException:
        fs.delete(temp_path, False)
        raise
    if not fs.rename(temp_path, hadoop_path):
        # HDFS requires the OVERWRITE option to rename onto an existing file.
        rename_enum = _get_hadoop_class(spark, "fs.Options$Rename")
        rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context = _get_hadoop_class(spark, "fs.FileContext").getFileContext(
            fs.getUri(), fs.getConf()
        )
        file_context.rename(temp_path, hadoop_path, rename_options)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or replace a small text file."""
    with replacing(spark, path) as file:
        file.write(text)
