"""Materialize corpus-sized intermediate tables in shared scratch storage, so losing an executor reruns only its tasks."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmill.session import session_settings
from starmill.sources.location import Location
from starmill.sources.scratch import create_scratch_folder

# A single row can be several megabytes, so keep row groups small and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes a query's shuffle files when it ends, not on garbage collection.

    The setting is session-wide, so it also applies to queries in other threads. Their results are not affected.
    """
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to scratch storage and read them back, freeing the upstream shuffle files."""
    return write_table(rows, create_scratch_folder(rows.sparkSession, "corpus"))


def store_uncompressed(rows: DataFrame) -> DataFrame:
    """Like `store`, but uncompressed, for tables whose file size determines whether they are broadcast.

    Results for a million duplicates of one text would compress to a few megabytes yet take gigabytes of memory.
    With compression and dictionary encoding disabled, the file size bounds the broadcast size.
    """
    return write_table(
        rows,
        create_scratch_folder(rows.sparkSession, "corpus"),
        **_UNCOMPRESSED_OPTIONS
    )


@contextmanager
def interim(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `store`, but as a context manager that discards the table on exit."""
    folder = create_scratch_folder(rows.sparkSession, "corpus")
    try:
        yield write_table(rows, folder)
    finally:
        folder.discard()


def write_table(rows: DataFrame, folder: Location, **options: str) -> DataFrame:
    """Write `rows` to a new folder as Parquet, with any extra writer options, and read them back."""
    with eager_shuffle_cleanup(rows.sparkSession):
        rows.write.options(**(_PARQUET_OPTIONS | options)).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
