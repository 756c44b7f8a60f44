"""File system helpers for shared storage: scratch space, checkpoints and atomic writes.

Output is written to a staging folder and then renamed into place, so readers never see partial output and a
failed run leaves the previous output intact. Like Structured Streaming, this requires a file system with atomic
renames. Replaced output is archived under ``_superseded``: the only folders ever deleted are staging and
scratch folders that the same call created.
"""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, closing, contextmanager
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_CONCURRENT_WRITES = 6


def _get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _make_unique_name(name: str) -> str:
    return f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file and return its fully qualified path. The file must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in a folder that match a glob pattern, or an empty list if the folder is missing."""
    fs, hadoop_pattern = _get_filesystem_and_path(
        spark, posixpath.join(folder, pattern)
    )
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_pattern) or ()
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, from ``spark.checkpoint.dir``.

    A single-machine session that names none gets a temporary one. A cluster has to name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="patronage-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def checkpoint_to_shared_storage(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, so it is computed once and executor loss cannot change it."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a path under the shared root that is unique to this run."""
    return posixpath.join(get_shared_root(spark), _make_unique_name(name))


@contextmanager
def _temporary_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a unique folder path under the parent, and delete the folder on exit if it exists."""
    folder = posixpath.join(parent, _make_unique_name(name))
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def scratch_folder(spark: SparkSession, name: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary folder under the shared root."""
    return _temporary_folder(spark, get_shared_root(spark), name)


def staging_folder(spark: SparkSession, parent: str) -> AbstractContextManager[str]:
    """Return a context manager for a folder that stages output for :func:`put_in_place`, hidden from readers."""
    return _temporary_folder(spark, posixpath.join(parent, "_drafts"), "draft")


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def _split(path: str) -> tuple[str, str]:
    return posixpath.split(path.rstrip("/"))


def _get_backup_path(target: str) -> str:
    """Return the path that holds the previous output while the target is being replaced."""
    parent, name = _split(target)
    return posixpath.join(parent, "_replacing", name)


def recover_replacement(spark: SparkSession, target: str) -> None:
    """Finalize a possibly interrupted replacement: archive the backup if the target exists, else restore it."""
    parent, name = _split(target)
    if exists(spark, _get_backup_path(target)):
        archive_path = posixpath.join(parent, "_superseded", _make_unique_name(name))
        _rename(
            spark,
            _get_backup_path(target),
            archive_path if exists(spark, target) else target,
        )


def put_in_place(spark: SparkSession, draft: str, target: str) -> None:
    """Rename staged output to the target, archiving any previous output in the sibling ``_superseded`` folder."""
    recover_replacement(spark, target)
    if exists(spark, target):
        _rename(spark, target, _get_backup_path(target))
    try:
        _rename(spark, draft, target)
    finally:
        recover_replacement(spark, target)


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging folder that is renamed to the target if the ``with`` block succeeds."""
    recover_replacement(spark, target)
    with staging_folder(spark, _split(target)[0]) as staging_path:
        yield staging_path
        put_in_place(spark, staging_path, target)


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_tables(
    spark: SparkSession, tables: Mapping[str, Callable[[], DataFrame]], folder: str
) -> None:
    """Build and write several tables under a folder concurrently, so small jobs do not leave the cluster idle."""

    @inheritable_thread_target(spark)
    def build_and_write(name: str) -> None:
        tables[name]().write.parquet(posixpath.join(folder, name))

    with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
        list(pool.map(build_and_write, tables))


def publish_parquet(rows: DataFrame, target: str) -> DataFrame:
    """Publish a DataFrame as a Parquet folder, replacing any previous output, and read it back."""
    spark = rows.sparkSession
    with publishing(spark, target) as staging_path:
        rows.write.parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(target)
