"""Parquet sinks with completion markers.

Spark's file committer only publishes a table's files, and its ``_SUCCESS``
marker, when every task has finished, and readers skip names beginning
with ``_``. A folder holding ``_SUCCESS`` is therefore a complete table; a
folder without it was stopped part-way and must be written again. Paths go
through Hadoop's FileSystem, so they may live on any cluster file system.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import scratch_path

SUCCESS_MARKER = "_SUCCESS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a fully committed table."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names directly below ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def write_table(
    frame: DataFrame,
    path: str,
    single_file: bool = False,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``frame`` as a new Parquet table at ``path`` and return the path.

    The folder must not exist yet (nothing is overwritten). Tasks write in
    parallel; ``single_file`` merges the output into one file, for small
    result tables only.
    """
    out = frame.coalesce(1) if single_file else frame
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_rows(frame: DataFrame, folder: str) -> None:
    """Add the rows of ``frame`` to the Parquet table at ``folder``, which need not exist yet.

    A stopped append may leave some of its rows, so append only what may be repeated: readers
    must take the latest or largest row of each key.
    """
    frame.write.mode("append").parquet(folder)


def appended_rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The columns of ``schema`` of every row below ``folder``; no rows if it does not exist."""
    empty = spark.createDataFrame([], schema)
    if not exists(spark, folder):
        return empty
    return spark.read.schema(schema).parquet(folder).select(*empty.columns)


def saved(frame: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Write ``frame`` as a new table at ``out`` and return it, read back.

    ``out`` defaults to a fresh folder below the shared working folder.
    """
    spark = frame.sparkSession
    return spark.read.parquet(write_table(frame, out or scratch_path(spark, name)))


def written_as_table(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make ``query(spark, root)`` write its result as a table, at ``out`` if given; see :func:`saved`."""

    @wraps(query)
    def job(spark: SparkSession, root: str, out: str | None = None, **params) -> DataFrame:
        return saved(query(spark, root, **params), query.__name__, out)

    return job


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Every data file below ``folder``, recursively, skipping the hidden and
    bookkeeping names (``_*``, ``.*``) that Spark's readers skip too."""
    fs, root = _fs_path(spark, folder)
    if not fs.exists(root):
        return []
    found = []
    pending = [root]
    while pending:
        for status in fs.listStatus(pending.pop()):
            name = status.getPath().getName()
            if name.startswith("_") or name.startswith("."):
                continue
            if status.isDirectory():
                pending.append(status.getPath())
            else:
                found.append(status.getPath().toString())
    return sorted(found)


def file_size(spark: SparkSession, path: str) -> int:
    """The number of bytes in the file at ``path``."""
    fs, file = _fs_path(spark, path)
    return fs.getFileStatus(file).getLen()


def complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first complete ``attempt-*`` or ``attempt=*`` folder below ``folder``, or None."""
    for name in list_children(spark, folder):
        if name.startswith(("attempt-", "attempt=")) and is_complete(spark, f"{folder}/{name}"):
            return f"{folder}/{name}"
    return None


def latest_attempt(spark: SparkSession, folder: str) -> str | None:
    """The complete ``attempt-*`` folder finished last, or None."""
    finished = []
    for name in list_children(spark, folder):
        fs, marker = _fs_path(spark, f"{folder}/{name}/{SUCCESS_MARKER}")
        if name.startswith("attempt-") and fs.exists(marker):
            finished.append((fs.getFileStatus(marker).getModificationTime(), name))
    return f"{folder}/{max(finished)[1]}" if finished else None


def input_version(*frames: DataFrame) -> str:
    """A digest of the files behind ``frames``: their paths, sizes and times.

    Spark lists the files and adds up their hashes; contents aren't read. Frames
    that come from no files count as unchanged.
    """
    files = sorted({unquote(file) for frame in frames for file in frame.inputFiles()})
    if not files:
        return "0"
    listed = frames[0].sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true").load(files)
    code = F.xxhash64("path", "length", "modificationTime")
    found = listed.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(code).alias("code")).first()
    return f"{found.n:x}x{found.code % 2**64:x}"


def write_current(
    spark: SparkSession, build: Callable[[], DataFrame], folder: str, version: str, single_file: bool = False
) -> str:
    """The table made from ``version`` of its inputs below ``folder``, written unless it is the latest one.

    A changed input gives a new attempt that replaces the earlier one for readers of
    :func:`latest_attempt`; nothing is deleted. ``build`` is called only if there is something to write.
    """
    folder = folder.rstrip("/")
    latest = latest_attempt(spark, folder)
    if latest is not None and latest.rsplit("/", 1)[1].startswith(f"attempt-{version}-"):
        return latest
    return write_table(build(), f"{folder}/attempt-{version}-{uuid.uuid4().hex}", single_file=single_file)


def write_attempt(
    frame: DataFrame,
    folder: str,
    single_file: bool = False,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``frame`` as a new ``attempt-<id>`` below ``folder``; return its path.

    A stopped write leaves an attempt without a marker, which readers of
    :func:`complete_attempt` never see; nothing is overwritten or deleted.
    """
    path = f"{folder.rstrip('/')}/attempt-{uuid.uuid4().hex}"
    return write_table(frame, path, single_file=single_file, partition_by=partition_by)
