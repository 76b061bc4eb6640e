"""File-system steps that a DataFrame writer cannot express: test for output, list a
folder, and rename or remove files this library made in the same run.

They go through Hadoop's ``FileSystem`` from the driver, so they work on any store
Spark can write to. They touch metadata only; data never passes through the driver.
Where a folder is mounted on all machines, ``mounted`` gives its plain path, and tasks can
do such steps for many files at once.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import cache

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


@cache
def _path_class(jvm):
    """Hadoop's ``Path``, looked up once: each part of a Java name costs a call."""
    return jvm.org.apache.hadoop.fs.Path


def _fs(spark: SparkSession, path: str):
    p = _path_class(spark.sparkContext._jvm)(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def mounted(spark: SparkSession, folder: str) -> str | None:
    """The plain path of a folder in a file system that machines mount, or None for other stores."""
    p, fs = _fs(spark, folder)
    uri = fs.makeQualified(p).toString()
    return uri.removeprefix("file:") if uri.startswith("file:") else None


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether anything stands at a path with wildcards."""
    p, fs = _fs(spark, pattern)
    return bool(fs.globStatus(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def modified_at(spark: SparkSession, path: str) -> datetime:
    p, fs = _fs(spark, path)
    return datetime.fromtimestamp(fs.getFileStatus(p).getModificationTime() / 1000, UTC)


def _without_checksums(spark: SparkSession, fs):
    """The plain local file system, which keeps no checksum file beside a file; others stay."""
    local = is_instance_of(spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem")
    return fs.getRawFileSystem() if local else fs


def rename(spark: SparkSession, src: str, dst: str) -> None:
    p, fs = _fs(spark, src)
    q, _ = _fs(spark, dst)
    if not _without_checksums(spark, fs).rename(p, q):
        raise OSError(f"could not rename {src} to {dst}")


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``, making the folders above ``dst``."""
    parent, fs = _fs(spark, dst.rsplit("/", 1)[0])
    fs.mkdirs(parent)
    rename(spark, src, dst)


def make_folder(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.mkdirs(p)


def create_empty(spark: SparkSession, path: str) -> None:
    """Make an empty file, and the folders above it."""
    p, fs = _fs(spark, path)
    fs.create(p, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Make a small text file, and the folders above it."""
    p, fs = _fs(spark, path)
    out = fs.create(p, False)
    out.write(text.encode())
    out.close()


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Rename the file ``src`` to ``dst`` in one step, over a file that stands there."""
    jvm = spark.sparkContext._jvm
    source, fs = _fs(spark, src)
    target, _ = _fs(spark, dst)
    plain = _without_checksums(spark, fs)
    if plain is not fs:
        # The plain local file system renames over files.
        if not plain.rename(source, target):
            raise OSError(f"could not rename {src} to {dst}")
        return
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target, overwrite)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the calling job created earlier in the same run."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)
