"""Base class for streaming jobs: file source, checkpointing and replay of a staging table."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from starmill.plans.intake.store_names import build_staged_store_lookup
from starmill.sources.scratch import resolve_output_folder, temporary_scratch
from starmill.sources.staging import Staging
from starmill.sources.tables import StoredTable, Table, save_result

MAX_BATCH_BYTES = 8 << 30


class StreamJob(ABC):
    """Streams Parquet files from a landing folder and incrementally updates one stored table.

    Spark retries a micro-batch if the job stopped before it was committed, so `store` must be
    idempotent. No watermark is set, so late data is never dropped. The store registry, aliases and
    bridge table are read once per job from the staging folder `source`.
    A backlog is processed in micro-batches of up to `max_batch_bytes`, or of one file if that is larger.
    """

    # Table definitions for the input files and the output table.
    arrivals: Table
    output: Table

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ):
        self.spark = spark
        self.max_batch_bytes = max_batch_bytes
        self.staging = Staging(spark, source)
        self.root = resolve_output_folder(spark, target)
        self.table = StoredTable(self.root, self.output)
        self.state = self.root / "_streams" / self.output.name

    @cached_property
    def directory(self) -> DataFrame:
        return save_result(
            build_staged_store_lookup(self.staging), self.state, "store_directory"
        )

    def stream_session(self) -> SparkSession:
        """Return the session whose configuration the streaming query uses."""
        return self.spark

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches the `foreachBatch` sink."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_no: int) -> None:
        """Apply one micro-batch to the output table."""

    def _store_and_tidy(self, batch: DataFrame, batch_no: int) -> None:
        with temporary_scratch():
            self.store(batch, batch_no)

    def result(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.table.read()

    def start(self, landing: str, **trigger) -> StreamingQuery:
        """Start streaming from `landing` and its subfolders, resuming from the last checkpoint."""
        self.table.prepare()
        stream = (
            self.stream_session()
            .readStream.schema(self.arrivals.schema)
            .options(recursiveFileLookup=True, maxBytesPerTrigger=self.max_batch_bytes)
            .parquet(landing)
        )
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.state / "checkpoint").path)
            .foreachBatch(self._store_and_tidy)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, landing: str) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(landing, availableNow=True).awaitTermination()

    def replay(self, num_deliveries: int = 3) -> DataFrame:
        """Replay the full staging table through the job in several file deliveries and return the result.

        Use this to check the stream against the batch load before going live. Rows are distributed
        round-robin regardless of event time, so most arrive out of order, and the query restarts
        between deliveries.
        """
        outbox = self.state / "outbox"
        landing = self.state / "landing"
        if landing.exists():
            # An earlier replay may have been interrupted mid-delivery.
            self.catch_up(landing.path)
        else:
            delivery_no = monotonically_increasing_id() % num_deliveries
            input_df = self.staging.read(self.arrivals).withColumn(
                "delivery", delivery_no
            )
            input_df.write.partitionBy("delivery").parquet(
                outbox.path, mode="overwrite"
            )
            self.table.prepare()
            landing.make_folder()
        for name in outbox.names():
            if name.startswith("delivery="):
                (outbox / name).move_to(landing / name)
                self.catch_up(landing.path)
        return self.result()
