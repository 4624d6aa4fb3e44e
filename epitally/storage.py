"""Utilities for small files and working folders on any file system Spark is configured to use."""

import json
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterable
from itertools import batched
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_LINES_PER_WRITE = 10_000


def join_path(folder: str, *parts: str) -> str:
    return posixpath.join(folder, *parts)


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _remove_on_exit(spark: SparkSession, own_folder: str) -> None:
    file_system, hadoop_path = _locate(spark, own_folder)
    file_system.deleteOnExit(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def first_data_file(spark: SparkSession, location: str) -> str | None:
    """Return the name of the first non-hidden file at or under a location, for format detection."""
    file_system, hadoop_path = _locate(spark, location)
    if not file_system.exists(hadoop_path):
        return None
    root = file_system.makeQualified(hadoop_path).toString()
    files = file_system.listFiles(hadoop_path, True)
    while files.hasNext():
        path = files.next().getPath().toString()
        if not any(
            name.startswith(("_", ".")) for name in path.removeprefix(root).split("/")
        ):
            return posixpath.basename(path)
    return None


def is_within_folder(spark: SparkSession, path: str, folder: str) -> bool:
    """Check whether ``path`` is ``folder`` or is inside it, comparing fully qualified paths."""

    def qualify_path(location: str) -> str:
        file_system, hadoop_path = _locate(spark, location)
        return file_system.makeQualified(hadoop_path).toString() + "/"

    return qualify_path(path).startswith(qualify_path(folder))


def escape_glob(path: str) -> str:
    """Escape wildcard characters in a path for readers that accept glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def write_file(spark: SparkSession, path: str, blocks: Iterable[bytes]) -> None:
    """Write to a temporary file and rename it to ``path``, so readers never see a partial write."""
    folder, name = posixpath.split(path)
    file_system, temp_path = _locate(
        spark, join_path(folder, f".{name}.{uuid.uuid4().hex}")
    )
    stream = file_system.create(temp_path, False)
    try:
        for block in blocks:
            stream.write(block)
    finally:
        stream.close()
    rename_enum = _hadoop_class(spark, "Options$Rename")
    context_class = _hadoop_class(spark, "FileContext")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = context_class.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    file_context.rename(temp_path, _locate(spark, path)[1], options)


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write lines to a single UTF-8 text file."""
    chunks = batched(lines, _LINES_PER_WRITE)
    write_file(
        spark,
        path,
        ("".join(f"{line}\n" for line in chunk).encode() for chunk in chunks),
    )


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_lines(spark, path, [json.dumps(value, indent=1)])


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def shared_dir(spark: SparkSession) -> str:
    """Return the working folder shared by all executors.

    It must be configured on a cluster. In local mode it defaults to a temporary folder that is
    deleted when the application exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="epitally-")
        _remove_on_exit(spark, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


class FreshFolder:
    """A new, uniquely named folder. The library only deletes folders that it created."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = join_path(parent, self.name)
        file_system, hadoop_path = _locate(spark, self.path)
        file_system.mkdirs(hadoop_path)

    def size(self) -> int:
        file_system, hadoop_path = _locate(self._spark, self.path)
        return file_system.getContentSummary(hadoop_path).getLength()

    def publish(self, path: str) -> None:
        """Rename the completed folder to its final path, which must not already exist."""
        file_system, hadoop_path = _locate(self._spark, self.path)
        if not file_system.rename(hadoop_path, _locate(self._spark, path)[1]):
            raise OSError(f"Could not rename {self.path} to {path}")

    def remove(self) -> None:
        file_system, hadoop_path = _locate(self._spark, self.path)
        file_system.delete(hadoop_path, True)

    def remove_on_exit(self) -> None:
        _remove_on_exit(self._spark, self.path)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a folder under :func:`shared_dir` that is deleted when the application exits."""
    folder = FreshFolder(spark, shared_dir(spark), label)
    folder.remove_on_exit()
    return folder.path
