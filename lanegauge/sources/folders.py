"""Helpers for paths and small control files on any Hadoop-compatible file system.

These helpers never delete or overwrite existing data.
"""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Separators, scheme colons, glob characters and control characters.
_INVALID_NAME_CHARS = re.compile(r"[/\\:*?\[\]{}\x00-\x1f]")


class FileInfo(NamedTuple):
    name: str
    path: str
    size: int
    modified_ms: int


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def child_path(folder: str, name: str) -> str:
    """The path of ``name`` directly under ``folder``; refuses a name that would lead elsewhere."""
    if name in ("", ".", "..") or _INVALID_NAME_CHARS.search(name):
        raise ValueError(f"{name!r} does not name an entry directly under {folder}")
    return join(folder, name)


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def unique_name() -> str:
    """Generate a unique name, prefixed so Spark never infers it as numeric."""
    return f"w{uuid.uuid4().hex}"


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """List the file or files at ``path`` non-recursively, including empty files."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"no such file or folder: {path}")
    files = (
        (status.getPath(), status)
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    )
    return [
        FileInfo(
            file_path.getName(),
            file_path.toString(),
            status.getLen(),
            status.getModificationTime(),
        )
        for file_path, status in files
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a query or a manifest."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"no such file: {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that appears whole or not at all; fails if it already exists."""
    staging_path = f"{path}.{unique_name()}.draft"
    fs, hadoop_path = resolve(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    commit_path(spark, staging_path, path)


def commit_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a fully written staging file or folder to its final path, which must not exist."""
    fs, source = resolve(spark, staging_path)
    _, target = resolve(spark, path)
    if not fs.exists(target.getParent()):
        fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"another writer has created {path}")
