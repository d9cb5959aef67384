"""Intermediate tables written once to the shared checkpoint folder.

A staged table cuts the lineage, so an executor lost later costs no earlier
step, and its size is known to the planner.  Every folder written here gets a
fresh name and is removed by ``clear_staged`` or, at the latest, when the
Python process ends.
"""

from __future__ import annotations

import atexit
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardwatch.session import scratch_dir

_written: list[tuple[SparkSession, str]] = []


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), target


def staged(frame: DataFrame, purpose: str, parts: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` as Parquet to a fresh shared folder, stored by the columns ``parts``, and read it back.

    The shuffle files behind it are of no more use; Spark removes them once the
    driver's JVM has collected its garbage, so that is asked for here instead of
    waiting for the half-hourly one.
    """
    spark = frame.sparkSession
    path = scratch_dir(spark, purpose)
    if parts:
        # Rebalancing spreads a large part over several tasks and files.
        frame.hint("rebalance", *parts).write.partitionBy(*parts).parquet(path)
    else:
        frame.write.parquet(path)
    _written.append((spark, path))
    spark._jvm.System.gc()
    return spark.read.schema(frame.schema).parquet(path)


def staged_file(spark: SparkSession, content: bytes, purpose: str) -> str:
    """Write ``content`` to a fresh file in the shared folder and return its path."""
    path = scratch_dir(spark, purpose)
    system, target = _file_system(spark, path)
    out = system.create(target)
    out.write(bytearray(content))
    out.close()
    _written.append((spark, path))
    return path


def drop_staged(frame: DataFrame) -> None:
    """Remove the folders that ``frame`` reads, if they were staged by this process."""
    files = frame.inputFiles()
    for spark, path in [x for x in _written if any(f"/{x[1].rsplit('/', 1)[-1]}/" in name for name in files)]:
        system, target = _file_system(spark, path)
        system.delete(target, True)
        _written.remove((spark, path))


def clear_staged() -> None:
    """Remove every table staged by this process; frames that read them are no longer usable."""
    while _written:
        spark, path = _written.pop()
        system, target = _file_system(spark, path)
        system.delete(target, True)


@atexit.register
def _clear_at_exit() -> None:
    try:
        clear_staged()
    except Exception:  # the JVM may have ended first; its scratch folders then stay
        _written.clear()
