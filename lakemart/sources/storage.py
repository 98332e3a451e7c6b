"""File-system operations on lake paths, through Hadoop's FileSystem API.

Spark names its output files itself. Landing jobs that must give a file or
folder a fixed name write to a fresh staging folder and then move the
finished files into place with these helpers. They work on any URI scheme
the session's Hadoop configuration knows, and run on the driver: they touch
file metadata only, never data.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MOVES_AT_ONCE = 16
NO_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
                     "fs.file.impl.disable.cache": "true"}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def listing_by_cores(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, scans of many folders list their files in one task
    for each core. Spark would otherwise start a task for every folder."""
    return _settings(spark, {LISTING_TASKS: str(spark.sparkContext.defaultParallelism)})


def without_checksum_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Writes that start within this block put no checksum file beside each
    file on a local disk, which takes longer than a small file itself. Other
    storage keeps checksums of its own and isn't affected."""
    return _settings(spark, NO_CHECKSUM_FILES)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def is_nonempty_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and len(fs.listStatus(hpath)) > 0


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Data files directly in ``folder`` (hidden and marker files skipped)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append(status.getPath().toString())
    return sorted(out)


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly in ``folder``."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)
                  if status.isDirectory())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move one file to ``target``, creating its parent folder."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def move_dir(spark: SparkSession, source: str, target: str) -> bool:
    """Move folder ``source`` to ``target`` in one rename, creating the
    parent. Returns False, moving nothing, when ``target`` already exists."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    if fs.exists(dst):
        return False
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")
    return True


def merge_dir(spark: SparkSession, source: str, target: str) -> None:
    """Put the files of folder ``source`` into ``target``: in one rename if
    ``target`` is new, else file by file beside those it holds."""
    if not move_dir(spark, source, target):
        for path in list_files(spark, source):
            move(spark, path, f"{target}/{path.rpartition('/')[2]}")


def merge_dirs(spark: SparkSession, folders: list[tuple[str, str]]) -> None:
    """:func:`merge_dir` for many pairs ``(source, target)`` of one storage.
    The storage is looked up and each parent made only once."""
    if not folders:
        return
    fs, _ = _fs(spark, folders[0][1])
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for parent in {target.rpartition("/")[0] for _, target in folders}:
        fs.mkdirs(new_path(parent))

    def merge(folder: tuple[str, str]) -> None:
        source, target = folder
        place = new_path(target)
        if fs.exists(place):
            merge_dir(spark, source, target)
        elif not fs.rename(new_path(source), place):
            raise OSError(f"could not move {source} to {target}")

    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(merge, folders))


def remove_staging(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this job created in the same run, after its
    files have been moved out. Never call it on any other path."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
