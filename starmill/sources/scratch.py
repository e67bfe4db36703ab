"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmill.sources.location import Location, OwnedFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temporary_folders: ContextVar[list[OwnedFolder]] = ContextVar("temporary_folders")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starmill-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create a scratch folder unique to this run."""
    folder = OwnedFolder(
        Location(spark, _get_checkpoint_dir(spark)) / "starmill", purpose
    )
    _temporary_folders.get([]).append(folder)
    return folder


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete the scratch folders created within the block on exit.

    Jobs return DataFrames that may still read from scratch folders, so consume them inside the block.
    """
    token = _temporary_folders.set([])
    try:
        yield
    finally:
        for folder in _temporary_folders.get():
            folder.discard()
        _temporary_folders.reset(token)


def resolve_output_folder(spark: SparkSession, target: str | None) -> Location:
    """Return a job's output folder: `target` if given, otherwise a new scratch folder for a trial run."""
    return Location(spark, target) if target else create_scratch_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage and providing size statistics."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
