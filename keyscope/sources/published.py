"""Replaceable outputs that readers never see half-written.

A location holds any number of generations, each in its own folder
``g=<generation>/``, and an append-only commit log ``_commits/`` holding one
small marker per version. Writing a new output means writing a fresh generation
and then its marker; readers take the latest version, found from a listing of
the markers alone, so opening an index costs no Spark job. A stop before the
commit leaves the previous version in force, and a rerun simply commits a new
generation with the same content.

A version may keep earlier generations beside its newest one, so that an index
grows without being written again. ``release`` frees what no version needs any
more.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"

# Folders of generations and markers that this process has written, the only ones
# it removes.
_written_here: set[str] = set()


def new_generation() -> str:
    """A fresh generation name that sorts after all earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def generation_path(location: str, generation: str, table: str | None = None) -> str:
    path = f"{location.rstrip('/')}/g={generation}"
    return f"{path}/{table}" if table else path


def commit(spark: SparkSession, location: str, generation: str,
           kept: list[str] | None = None) -> None:
    """Make ``generation`` the current content of ``location``.

    Earlier generations in ``kept`` stay part of it. The marker is a one-line
    text output in a folder named by the time of the commit and the generations,
    so the last commit wins whenever its build began; the output committer moves
    its single file into place at the end, so a marker is either absent or whole.
    """
    folder = _marker_path(location, f"{new_generation()}={generation}")
    _written_here.update((generation_path(location, generation), folder))
    marker = spark.createDataFrame([(generation,)], "value string")
    marker.coalesce(1).write.mode("errorifexists").text("/".join([folder, *(kept or [])]))


def _marker_path(location: str, marker: str) -> str:
    return f"{location.rstrip('/')}/{COMMITS}/{marker}"


def _versions(spark: SparkSession, location: str) -> dict[str, list[str]]:
    """The generations of every committed version by its marker, oldest first.

    Only the file listing of the commit log is read, on the driver. The folders
    that hold a marker's file name its generations.
    """
    try:
        files = (spark.read.option("recursiveFileLookup", "true")
                 .text(f"{location.rstrip('/')}/{COMMITS}").inputFiles())
    except AnalysisException as exc:
        raise FileNotFoundError(f"no committed output at {location}") from exc
    found = sorted(f.rpartition(f"/{COMMITS}/")[2].split("/")[:-1] for f in files)
    if not found:
        raise FileNotFoundError(f"no committed output at {location}")
    return {marker: [marker.partition("=")[2], *kept] for marker, *kept in found}


def current_generations(spark: SparkSession, location: str) -> list[str]:
    """The generations of the current version, the newest first; raises without one."""
    return list(_versions(spark, location).values())[-1]


def latest_generation(spark: SparkSession, location: str) -> str:
    """The most recently committed generation; raises if there is none."""
    return current_generations(spark, location)[0]


def read_current(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read ``table`` of the newest generation at ``location``."""
    gen = latest_generation(spark, location)
    return spark.read.parquet(generation_path(location, gen, table))


def release(spark: SparkSession, location: str) -> list[str]:
    """Free the storage of replaced generations at ``location``.

    Removes those that this process has written, and then their markers, so that
    the commit log stays short. Returns the folders of all others, which are left
    to the owner of the location. Results that still read a replaced version must
    be done by then.
    """
    def release_folder(folder: str) -> bool:
        """Remove a folder of this process; returns whether it is gone."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if folder in _written_here:
            files.delete(path, True)
            _written_here.discard(folder)
            return True
        return not files.exists(path)

    versions = _versions(spark, location)
    _, current = versions.popitem()
    replaced = {g for version in versions.values() for g in version} - set(current)
    left = {g for g in replaced if not release_folder(generation_path(location, g))}
    for marker, generations in versions.items():
        # A marker is all that names the generations that are left.
        if left.isdisjoint(generations):
            release_folder(_marker_path(location, marker))
    return [generation_path(location, g) for g in sorted(left)]
