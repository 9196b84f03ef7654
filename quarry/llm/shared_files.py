"""Files that tasks write to and read from the folder shared by the cluster.

A task writes under a name of its own and reports the name only once the file
is complete, so a task that is lost or run twice leaves nothing that is read.
"""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

from quarry.sources.lake import new_work_dir


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI or absolute path, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def own_file(folder: str, suffix: str) -> str:
    """A name for a new file in `folder` that no other task attempt uses."""
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


@contextmanager
def passing_folder(spark: SparkSession, purpose: str):
    """A new shared folder that is deleted, with what was written to it, after use."""
    folder = new_work_dir(spark, purpose)
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    try:
        yield folder
    finally:
        store.delete_dir(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession):
    """Within it, the shuffle files of each query are deleted when the query ends.

    By default they stay until the driver's memory is next cleaned, so a job of
    many steps would hold the files of them all.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
