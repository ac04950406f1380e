"""Directory listing and small-file (JSON, text) utilities for any Hadoop-compatible file system."""

import json
import re
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    """Metadata of a file or directory. `modified` is in milliseconds since the epoch."""

    name: str
    size: int
    modified: int


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def entries(spark: SparkSession, path: str) -> list[FileStatus]:
    """List a directory, sorted by name. A file returns its own status; a missing path, `[]`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        FileStatus(
            status.getPath().getName(), status.getLen(), status.getModificationTime()
        )
        for status in fs.listStatus(hadoop_path)
    )


def get_dir_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(_read(spark, path))


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Create a JSON file via a temporary file and rename, so readers never see a partial write."""
    _write(spark, f"{path}.draft", json.dumps(document, indent=1), replace=False)
    rename(spark, f"{path}.draft", path)


def read_hint(spark: SparkSession, path: str) -> str:
    """Read a hint file. The text may be truncated, and is empty if missing or being rewritten."""
    try:
        return _read(spark, path) if exists(spark, path) else ""
    except Py4JJavaError:
        return ""


def write_hint(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a hint file, which is only a read optimisation. The write is not atomic."""
    _write(spark, path, text, replace=True)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"Could not rename {path} to {new_path}")


def copy(spark: SparkSession, path: str, new_path: str) -> None:
    """Copy a small file or directory. The destination must not exist."""
    if exists(spark, new_path):
        raise FileExistsError(new_path)
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    src_dst_args = *resolve_hadoop_path(spark, path), *resolve_hadoop_path(
        spark, new_path
    )
    file_util.copy(*src_dst_args, False, spark._jsc.hadoopConfiguration())


def _read(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _write(spark: SparkSession, path: str, text: str, replace: bool) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, replace)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
