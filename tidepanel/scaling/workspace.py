"""Shared scratch storage and reliable checkpoints that survive executor loss."""

from __future__ import annotations

import functools
import posixpath
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidepanel.sources.filesystem import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, under the configured checkpoint root.

    The root is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if not (current_dir or "").startswith(
                Folder(spark, configured_dir).qualified()
            ):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(_get_process_temp_dir().name)
        return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return posixpath.join(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def pin(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as a reliable checkpoint so repeated reads do not recompute it."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as it finishes.

    A chain of checkpointed steps then needs only enough shuffle disk space for its largest step.
    """
    return session_setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. Other threads see it too, so it must not affect results."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tidepanel-", ignore_cleanup_errors=True)
