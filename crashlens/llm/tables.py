"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from crashlens.session import scratch_path

#: The folder behind every table that this process has stored.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` once as Parquet below the shared folder and read it back.

    This cuts the lineage: whatever reads the result no longer repeats the
    work behind it, and a lost executor costs only the tasks it was running.
    """
    path = scratch_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def dropped(*tables: DataFrame) -> None:
    """Delete tables made by :func:`stored` that nothing reads any more."""
    for table in tables:
        context, path = table.sparkSession.sparkContext, _FOLDERS.pop(table)
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
