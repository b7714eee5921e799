"""Helpers for materializing intermediate results and running independent writes concurrently.

Results are stored in the shared directory set by ``spark.checkpoint.dir``, so data that downstream
steps depend on survives executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import folders

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_job_folder(
    spark: SparkSession, job: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{shared_folder(spark)}/tillwatch/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint so that it can be reused without recomputing."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Prefer this to :func:`materialize` for iterative joins: a checkpoint inherits the size
    estimate of its plan, which multiplies with every join, whereas files report their actual size.
    """
    spark = df.sparkSession
    path = resolve_job_folder(spark, "scratch")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Context manager for the temporary Parquet tables of an iterative job, deleted on exit."""

    def __init__(self):
        self._folders: dict[DataFrame, ExitStack] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(
        self,
        df: DataFrame,
        replacing: DataFrame | None = None,
        writer_options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Store ``df`` like :func:`materialize_to_parquet`, then release ``replacing`` if given."""
        spark = df.sparkSession
        with ExitStack() as cleanup:
            parent = f"{shared_folder(spark)}/tillwatch"
            path = f"{cleanup.enter_context(folders.temporary_folder(spark, parent))}/table"
            df.write.options(**(writer_options or {})).parquet(path)
            table = spark.read.schema(df.schema).parquet(path)
            self._folders[table] = cleanup.pop_all()
        if replacing is not None:
            self.release(replacing)
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).close()


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize_to_parquet`, but also cache the table and delete it on exit."""
    with Scratch() as scratch:
        table = scratch.store(df).persist()
        try:
            yield table
        finally:
            table.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
