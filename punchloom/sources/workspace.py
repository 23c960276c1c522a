"""Checkpoint and staging directories on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from punchloom.sources.folders import Folder
from punchloom.sources.formats import PARQUET

_TEMP_STAGING_FOLDERS: ContextVar[list[Folder]] = ContextVar("short_lived_stages")


@cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="punchloom-")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return _local_temp_dir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/punchloom/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new staging folder on shared storage and return a scan of it.

    Use this when a result is reused or a loop would grow the query plan. Unlike caching, it
    survives executor loss and gives the optimizer accurate size statistics. The folder is deleted
    when Spark shuts down, or when an enclosing :func:`short_lived_stages` block exits.
    """
    spark = rows.sparkSession
    path = new_checkpoint_path(spark, "stage")
    rows.write.parquet(path, mode="errorifexists", **PARQUET.write_options)
    staging_folder = Folder(spark, path)
    staging_folder.remove_at_exit()
    _TEMP_STAGING_FOLDERS.get([]).append(staging_folder)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """On exit, delete the staging folders that :func:`materialize` created within the block."""
    staging_folders: list[Folder] = []
    token = _TEMP_STAGING_FOLDERS.set(staging_folders)
    try:
        yield
    finally:
        _TEMP_STAGING_FOLDERS.reset(token)
        for folder in staging_folders:
            folder.remove_early()


def run_stage(build: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize ``build(*args)``, then delete the intermediate results ``build`` materialized."""
    outer_context = copy_context()
    with short_lived_stages():
        return outer_context.run(materialize, build(*args))
